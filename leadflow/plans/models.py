"""Jobs that learn lead-conversion propensities and score recent leads."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from leadflow.operators import propensity
from leadflow.plans.silver import clean_funnel_silver
from leadflow.sources.store import session_store


def _propensity(spark: SparkSession, tables_dir: str, label: str, output: str, cutoff: dt.datetime, leads: DataFrame | None) -> DataFrame:
    leads = clean_funnel_silver(spark, tables_dir) if leads is None else leads
    model = propensity.fit(leads, label, cutoff)
    store = session_store(spark)
    folder = store.folder(f"{output}_model")
    model.write().save(folder)
    store.replace(spark.createDataFrame([(folder,)], "folder string"), f"{output}_model")
    return propensity.score(model, leads, label, output, cutoff)


def load_model(spark: SparkSession, output: str) -> PipelineModel:
    """The model stored last for ``output`` ('mql_probability' or 'sal_probability'), for ``propensity.score``."""
    return PipelineModel.load(session_store(spark).read(f"{output}_model").first()["folder"])


def mql_propensity_model(spark: SparkSession, tables_dir: str,
                         cutoff: dt.datetime = propensity.DEFAULT_CUTOFF, leads: DataFrame | None = None) -> DataFrame:
    """Fit on leads created before the cutoff, store the model, score later leads' MQL chance.

    ``leads`` is the silver table, if it is stored already; else it is built first.
    """
    return _propensity(spark, tables_dir, "converted_to_mql", "mql_probability", cutoff, leads)


def sal_propensity_model(spark: SparkSession, tables_dir: str,
                         cutoff: dt.datetime = propensity.DEFAULT_CUTOFF, leads: DataFrame | None = None) -> DataFrame:
    """Fit on leads created before the cutoff, store the model, score later leads' SAL chance.

    ``leads`` is the silver table, if it is stored already; else it is built first.
    """
    return _propensity(spark, tables_dir, "converted_to_sal", "sal_probability", cutoff, leads)
