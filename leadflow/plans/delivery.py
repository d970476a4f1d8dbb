"""Delivering the gold table: CSV exports, month-partitioned storage and single-month backfills."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.functions.calendar import local_day, month_start
from leadflow.operators.goals import build_daily_goals
from leadflow.operators.metrics import delivery_metrics
from leadflow.plans.gold import gold
from leadflow.plans.silver import silver
from leadflow.schema import GOLD_COLUMNS, GOLD_DDL
from leadflow.sources import bronze
from leadflow.sources.export import export_csv, read_export
from leadflow.sources.store import session_store

GOLD_TABLE = "tb_delivery_metrics"
MONTH_COLUMN = "referencia_mes"


def _export(spark: SparkSession, tables_dir: str, sep: str, sort: bool) -> DataFrame:
    """Store gold, then export the stored table.

    Exporting from the stored table means the sort's sampling pass and the
    write both scan Parquet instead of recomputing gold from the raw records.
    """
    store = session_store(spark)
    stored = store.replace(gold(spark, tables_dir), GOLD_TABLE).select(*GOLD_COLUMNS)
    path = store.folder("delivery_metrics_csv")
    export_csv(stored, path, sep=sep, newest_first_by="referencia_data" if sort else None)
    return read_export(spark, path, GOLD_DDL, sep=sep)


def delivery_csv_export_sorted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export gold as comma-separated CSV, newest day first; returns the file's rows read back."""
    return _export(spark, tables_dir, ",", sort=True)


def delivery_csv_export_semicolon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export gold as semicolon-separated CSV in no order; returns the file's rows read back."""
    return _export(spark, tables_dir, ";", sort=False)


def delivery_metrics_partitioned_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store gold partitioned by reference month (NULL month its own partition); returns it read back."""
    stored = session_store(spark).replace(gold(spark, tables_dir), GOLD_TABLE, partition_by=[MONTH_COLUMN])
    return stored.select(*GOLD_COLUMNS)


def month_rows(silver_df: DataFrame, goals: DataFrame, month: dt.date) -> DataFrame:
    """The gold rows of one reference month, from that month's leads and goals only."""
    local_month = month_start(local_day("lead_created_at"))
    leads = silver_df.where(local_month == F.lit(month))
    return delivery_metrics(leads, goals.where(F.col("mes_meta") == F.lit(month)))


def delivery_metrics_month_backfill(spark: SparkSession, tables_dir: str,
                                    month: dt.date = dt.date(2024, 3, 1)) -> DataFrame:
    """Recompute and replace one reference month of the stored gold table.

    Only the month's partition is overwritten; other months, the NULL month
    included, keep their stored rows.  A table stored in another layout is
    first stored again by month, row for row, and an absent one is built.
    Returns the month's new rows.
    """
    store = session_store(spark)
    if not store.exists(GOLD_TABLE):
        store.replace(gold(spark, tables_dir), GOLD_TABLE, partition_by=[MONTH_COLUMN])
    elif store.partition_columns(GOLD_TABLE) != [MONTH_COLUMN]:
        store.replace(store.read(GOLD_TABLE), GOLD_TABLE, partition_by=[MONTH_COLUMN])
    rows = month_rows(silver(spark, tables_dir), build_daily_goals(bronze.raw_metas(spark, tables_dir)), month)
    stored = store.replace_partitions(rows, GOLD_TABLE, MONTH_COLUMN, [month])
    return stored.where(F.col(MONTH_COLUMN) == F.lit(month)).select(*GOLD_COLUMNS)
