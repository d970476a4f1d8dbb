"""Jobs that work on what earlier runs stored: reports, scores from stored models, and erasing leads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.operators import propensity
from leadflow.operators.goals import build_daily_goals
from leadflow.operators.metrics import delivery_metrics
from leadflow.operators.ranking import stage_counts, top_k
from leadflow.plans.delivery import GOLD_TABLE
from leadflow.plans.gold import REFRESH_LOCK, funnel_refresh_gated
from leadflow.plans.history import HISTORY_TABLE, SILVER_TABLE, STATE_TABLE
from leadflow.plans.ingest import QUARANTINE_TABLE
from leadflow.plans.models import load_model, mql_propensity_model, sal_propensity_model
from leadflow.plans.reports import PAIR
from leadflow.plans.silver import clean_funnel_silver, silver
from leadflow.schema import GOLD_COLUMNS
from leadflow.session import configure, stored_midway
from leadflow.sources.export import export_csv
from leadflow.sources.files import REJECTED
from leadflow.sources.lock import exclusive
from leadflow.sources.store import TableStore, session_store

# Stored tables with a row for a lead or one of its records, and the column with its id.
LEAD_TABLES = {"raw_funnel": "id", SILVER_TABLE: "lead_id", HISTORY_TABLE: "lead_id", STATE_TABLE: "id"}
LINE_TABLES = (QUARANTINE_TABLE, f"raw_funnel{REJECTED}")


def deliverables(store: TableStore, k: int = 5) -> DataFrame:
    """Answer both business questions from the stored leads and export the stored delivery table.

    ``question`` 'campaign_icp' has the ``k`` pairs of campaign and grade with the most leads; 'hand_raise' the
    ``k`` campaigns with the most hand-raise leads.  The export is a new folder ``delivery_metrics_csv_...`` of the store.
    """
    leads = store.read(SILVER_TABLE)
    pairs = top_k(stage_counts(leads, PAIR, distinct=False), "total_leads", k, tiebreak=PAIR)
    raised = leads.where("lead_type = 'HR'").groupBy("campaign_last_touch").agg(F.count("*").alias("total_leads"))
    raised = top_k(raised, "total_leads", k, tiebreak=("campaign_last_touch",))
    export_csv(store.read(GOLD_TABLE).select(*GOLD_COLUMNS), store.folder("delivery_metrics_csv"), sep=";")
    answers = pairs.select(F.lit("campaign_icp").alias("question"), *PAIR, "total_leads", "total_mql", "total_sal")
    return answers.unionByName(raised.select(F.lit("hand_raise").alias("question"), "*"), allowMissingColumns=True)


def deliverables_from_stored_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both business questions and the export, from what the last refresh stored; refreshes only if nothing is stored."""
    configure(spark)
    store = session_store(spark)
    if not (store.exists(SILVER_TABLE) and store.exists(GOLD_TABLE)):
        funnel_refresh_gated(spark, tables_dir)
    return deliverables(store)


def score_leads_with_stored_models(spark: SparkSession, tables_dir: str, since: dt.datetime = propensity.DEFAULT_CUTOFF) -> DataFrame:
    """The MQL and SAL chance of each lead created on or after ``since``, by the models stored last.

    A model is trained only if none is stored yet.  Then the leads are built and stored once, for training and scoring.
    """
    store = session_store(spark)
    jobs = {"mql_probability": mql_propensity_model, "sal_probability": sal_propensity_model}
    missing = [train for output, train in jobs.items() if not store.exists(f"{output}_model")]
    leads = clean_funnel_silver(spark, tables_dir) if missing else silver(spark, tables_dir)
    for train in missing:
        train(spark, tables_dir, leads=leads)
    return propensity.score_all({output: load_model(spark, output) for output in jobs}, leads, since)


def erase_leads(store: TableStore, requests: DataFrame) -> DataFrame:
    """Erase the leads whose ids are in ``requests`` (``id``) from all stored tables, and correct the delivery counts.

    Ids match exactly; unknown and repeated ones change nothing.  Quarantined lines go if one of their fields is such
    an id.  Older versions of the tables are dropped, so that no stored file holds an erased lead.  Delivery counts
    follow from the remaining leads and the stored goals (``raw_metas``).  Returns ``table_name``, ``rows_before`` and
    ``rows_after`` of the raw, silver and delivery tables.  Stopped halfway, it can be run again.
    No refresh runs meanwhile, as it could bring erased leads back.
    """
    with exclusive(store, REFRESH_LOCK):
        return _erase(store, requests)


def _erase(store: TableStore, requests: DataFrame) -> DataFrame:
    ids = stored_midway(requests.where("id is not null").select(F.col("id").alias("_erased")).distinct())
    report = ("raw_funnel", SILVER_TABLE, GOLD_TABLE)
    before = {table: store.read(table).count() for table in report}
    for table, key in LEAD_TABLES.items():
        if store.exists(table):
            store.keep_rows(table, lambda rows: rows.join(ids, F.col(key) == F.col("_erased"), "left_anti"))
    for table in LINE_TABLES:
        if store.exists(table):
            field = F.explode(F.split(F.replace("line", F.lit('"'), F.lit("")), ",")).alias("_field")
            hit = store.read(table).select("file_name", "line_no", field).join(ids, F.col("_field") == F.col("_erased"), "left_semi")
            store.keep_rows(table, lambda rows: rows.join(hit, ["file_name", "line_no"], "left_anti"))
    gold = delivery_metrics(store.read(SILVER_TABLE), build_daily_goals(store.read("raw_metas")))
    store.replace(gold, GOLD_TABLE, partition_by=store.partition_columns(GOLD_TABLE))
    counts = [(table, before[table], store.read(table).count()) for table in report]
    return store.spark.createDataFrame(counts, "table_name string, rows_before bigint, rows_after bigint")
