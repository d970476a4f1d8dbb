"""Jobs over the raw lead records that produce or inspect the silver lead table.

Each job takes a session and the folder holding the bronze tables as Parquet
(``raw_funnel.parquet``, ``raw_metas.parquet``, ``funnel_csv_lines.parquet``)
and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadflow.functions.instants import to_local
from leadflow.functions.missing import normalize_missing
from leadflow.functions.parsing import parse_flag, parse_ymd_date
from leadflow.operators.cleaning import (
    LEAD_UTC,
    MQL_UTC,
    SAL_UTC,
    build_silver,
    keep_latest,
    require_key,
    stage_order_ok,
    with_instants,
)
from leadflow.plans.sqltext import CLEAN_FUNNEL_CTE, TYPED_RAW_CTE, flag, instant, local, nz, with_ctes
from leadflow.schema import LEAD_FIELDS, RAW_FUNNEL_COLUMNS
from leadflow.session import configure
from leadflow.sources import bronze
from leadflow.sources.store import session_store


def silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The silver lead table computed from the bronze lead records (not stored)."""
    configure(spark)
    return build_silver(bronze.raw_funnel(spark, tables_dir))


def clean_funnel_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the silver table and replace the stored ``clean_funnel`` with it."""
    store = session_store(spark)
    return store.replace(silver(spark, tables_dir), "clean_funnel")


def missing_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lead records with missing-value tokens turned into NULL; all rows kept."""
    configure(spark)
    raw = bronze.raw_funnel(spark, tables_dir)
    return normalize_missing(raw, LEAD_FIELDS).select(*RAW_FUNNEL_COLUMNS)


def lead_key_present(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lead records that carry a lead id, unchanged; repeated rows stay repeated."""
    configure(spark)
    return require_key(bronze.raw_funnel(spark, tables_dir)).select(*RAW_FUNNEL_COLUMNS)


def latest_lead_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest whole raw record of each lead id, its 15 columns unchanged.

    Newest by lead instant (NULL lowest), then by latest arrival.
    """
    configure(spark)
    keyed = with_instants(require_key(bronze.raw_funnel(spark, tables_dir)))
    picked = keep_latest(keyed.select(*RAW_FUNNEL_COLUMNS, LEAD_UTC), "id", [LEAD_UTC, "received_at"])
    return picked.select(*RAW_FUNNEL_COLUMNS)


def stage_order_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records whose MQL and SAL instants are not before the lead instant, unchanged."""
    configure(spark)
    typed = with_instants(bronze.raw_funnel(spark, tables_dir))
    return typed.where(stage_order_ok(LEAD_UTC, MQL_UTC, SAL_UTC)).select(*RAW_FUNNEL_COLUMNS)


def localized_instants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw record's three instants as São Paulo wall-clock time."""
    configure(spark)
    typed = with_instants(bronze.raw_funnel(spark, tables_dir))
    return typed.select(
        "id",
        "received_at",
        to_local(LEAD_UTC).alias("lead_created_at"),
        to_local(MQL_UTC).alias("mql_created_at"),
        to_local(SAL_UTC).alias("sal_created_at"),
    )


def typed_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw record's flags as booleans and lead month as a date."""
    configure(spark)
    raw = normalize_missing(
        bronze.raw_funnel(spark, tables_dir), ["lead_created_month", "converted_to_mql", "converted_to_sal"])
    return raw.select(
        "id",
        "received_at",
        parse_ymd_date("lead_created_month", "lead month").alias("lead_created_month"),
        parse_flag("converted_to_mql", "MQL flag").alias("converted_to_mql"),
        parse_flag("converted_to_sal", "SAL flag").alias("converted_to_sal"),
    )


# Plain-SQL statements of the same results over the bronze tables.

RAW_COLUMN_LIST = ", ".join(RAW_FUNNEL_COLUMNS)

CLEAN_FUNNEL_SQL = with_ctes(CLEAN_FUNNEL_CTE, select="SELECT * FROM clean_funnel")

MISSING_VALUES_SQL = (
    "SELECT " + ", ".join(f"{nz(c)} AS {c}" for c in LEAD_FIELDS) + ", source_file, received_at FROM raw_funnel"
)

LEAD_KEY_PRESENT_SQL = f"SELECT {RAW_COLUMN_LIST} FROM raw_funnel WHERE {nz('id')} IS NOT NULL"

LATEST_LEAD_RECORD_SQL = f"""
SELECT {RAW_COLUMN_LIST} FROM (
    SELECT *, row_number() OVER (
        PARTITION BY id ORDER BY {instant(nz('lead_created_date'))} DESC NULLS LAST, received_at DESC) AS rn
    FROM raw_funnel WHERE {nz('id')} IS NOT NULL
) WHERE rn = 1"""

STAGE_ORDER_RECORDS_SQL = f"""
SELECT {RAW_COLUMN_LIST} FROM (
    SELECT *, {instant(nz('lead_created_date'))} AS li, {instant(nz('mql_created_date'))} AS mi,
           {instant(nz('sal_created_date'))} AS si
    FROM raw_funnel
) WHERE (mi IS NULL OR mi >= li) AND (si IS NULL OR si >= li)"""

LOCALIZED_INSTANTS_SQL = with_ctes(
    TYPED_RAW_CTE,
    select=f"SELECT raw_id AS id, received_at, {local('li')} AS lead_created_at, {local('mi')} AS mql_created_at, "
           f"{local('si')} AS sal_created_at FROM typed_raw",
)

TYPED_FLAGS_SQL = with_ctes(
    TYPED_RAW_CTE,
    select="SELECT raw_id AS id, received_at, CAST(strptime(lcm, '%Y-%m-%d') AS DATE) AS lead_created_month, "
           f"{flag('fm')} AS converted_to_mql, {flag('fs')} AS converted_to_sal FROM typed_raw",
)
