"""Propensity models: the chance that a lead converts, learnt from past leads.

Features are only what is known when the lead is created: its campaign,
e-mail piece, account, ICP grade, lead type and country (NULL as its own
level), and its local creation hour, weekday and month.  Levels are hashed to a
fixed number of columns, so no list of them is kept and new ones need no care.  A logistic regression is fitted with Spark MLlib on leads
created before a cutoff and scores the leads created on or after it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATEGORICAL = ("campaign_last_touch", "identifier_last_touch", "account_last_touch", "icp_score", "lead_type",
               "country")
NULL_LEVEL = "<missing>"
HASHED_COLUMNS = 1 << 16
DEFAULT_CUTOFF = dt.datetime(2024, 7, 1)


def features(silver: DataFrame, label: str) -> DataFrame:
    """Creation-time features and the label of leads that have a creation time."""
    df = silver.where(F.col("lead_created_at").isNotNull())
    cats = {f"{c}_level": F.coalesce(F.col(c), F.lit(NULL_LEVEL)) for c in CATEGORICAL}
    return df.select(
        "lead_id",
        "lead_created_at",
        *[v.alias(k) for k, v in cats.items()],
        F.hour("lead_created_at").cast("double").alias("hour"),
        F.dayofweek("lead_created_at").cast("double").alias("weekday"),
        F.month("lead_created_at").cast("double").alias("month"),
        F.col(label).cast("double").alias("label"),
    )


def pipeline(categorical: Sequence[str] = CATEGORICAL, reg_param: float = 0.01) -> Pipeline:
    columns = [f"{c}_level" for c in categorical] + ["hour", "weekday", "month"]
    return Pipeline(stages=[
        FeatureHasher(inputCols=columns, categoricalCols=columns, numFeatures=HASHED_COLUMNS, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=100),
    ])


def split_at(feats: DataFrame, cutoff: dt.datetime = DEFAULT_CUTOFF) -> tuple[DataFrame, DataFrame]:
    """Leads created (local time) before the cutoff, and those on or after it."""
    edge = F.lit(cutoff).cast("timestamp_ntz")
    return feats.where(F.col("lead_created_at") < edge), feats.where(F.col("lead_created_at") >= edge)


def fit(silver: DataFrame, label: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> PipelineModel:
    train, _ = split_at(features(silver, label), cutoff)
    hasher, regression = pipeline().getStages()
    # The regression reads its input more than once, and hashing takes longer than reading.
    hashed = hasher.transform(train).select("features", "label").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return PipelineModel([hasher, regression.fit(hashed)])
    finally:
        hashed.unpersist()


def score_all(models: dict[str, PipelineModel], silver: DataFrame, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """lead_id and, under the name of each model, its probability, for leads created on or after the cutoff."""
    _, rows = split_at(features(silver, "converted_to_mql"), cutoff)
    inputs = rows.columns
    for i, (name, model) in enumerate(models.items()):
        done = list(models)[:i]
        rows = model.transform(rows).select(*inputs, *done, vector_to_array("probability")[1].alias(name))
    return rows.select("lead_id", *models)


def score(model: PipelineModel, silver: DataFrame, label: str, output: str,
          cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """lead_id and the probability of the positive class for leads created on or after the cutoff."""
    _, scored = split_at(features(silver, label), cutoff)
    out = model.transform(scored)
    return out.select("lead_id", vector_to_array("probability")[1].alias(output))
