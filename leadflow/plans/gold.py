"""Jobs that build the goal tables and the daily delivery (gold) table, and the gated refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.functions.calendar import local_day, month_start, time_of_day
from leadflow.functions.missing import normalize_missing
from leadflow.functions.parsing import parse_dmy_date
from leadflow.operators import metrics
from leadflow.operators.cleaning import build_silver
from leadflow.operators.contracts import contract_counts, enforce_contract
from leadflow.operators.goals import attach_goals, build_daily_goals, pivot_goals, typed_goals
from leadflow.plans.silver import silver
from leadflow.plans.sqltext import CLEAN_FUNNEL_CTE, nz, with_ctes
from leadflow.schema import DAILY_METRIC_COLUMNS, GOLD_KEY
from leadflow.session import configure
from leadflow.sources import bronze
from leadflow.sources.lock import exclusive
from leadflow.sources.store import TableStore, session_store


def goals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly and daily goals per goal date, account and ICP grade."""
    configure(spark)
    return build_daily_goals(bronze.raw_metas(spark, tables_dir))


def goal_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Goals pivoted into one summed column per stage (first six goal columns)."""
    configure(spark)
    return pivot_goals(typed_goals(bronze.raw_metas(spark, tables_dir)))


def goal_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct goal-date text with its parsed date."""
    configure(spark)
    raw = normalize_missing(bronze.raw_metas(spark, tables_dir), ["data"])
    return raw.select("data").distinct().select("data", parse_dmy_date("data").alias("mes_meta"))


def calendar_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cleaned lead's local day, month start and time of day."""
    s = silver(spark, tables_dir)
    day = local_day("lead_created_at")
    return s.select(
        "lead_id",
        day.alias("referencia_data"),
        month_start(day).alias("referencia_mes"),
        time_of_day("lead_created_at").alias("time_of_day"),
    )


def last_lead_time_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest lead creation time of day per local day and account."""
    s = silver(spark, tables_dir)
    agg = s.groupBy(local_day("lead_created_at").alias("referencia_data"),
                    F.col("account_last_touch").alias("account")).agg(
        F.max("lead_created_at").alias("_last"))
    return agg.select("referencia_data", "account", time_of_day("_last").alias("ultimo_horario_conversao"))


def daily_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily actual counts per local day and dimensions."""
    return metrics.daily_metrics(silver(spark, tables_dir)).select(*DAILY_METRIC_COLUMNS)


def actuals_vs_goals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily actuals with their month's monthly and daily goals attached."""
    daily = metrics.daily_metrics(silver(spark, tables_dir))
    out = attach_goals(daily, goals(spark, tables_dir))
    return out.select(*DAILY_METRIC_COLUMNS, "meta_leads_diaria", "meta_mql_diaria", "meta_sal_diaria",
                      "meta_leads_mensal", "meta_mql_mensal", "meta_sal_mensal")


def month_to_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running month-to-date totals of each daily group."""
    daily = metrics.daily_metrics(silver(spark, tables_dir))
    return metrics.month_to_date(daily).select(*GOLD_KEY, "mtd_leads", "mtd_mql", "mtd_sal")


def conversion_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily lead-to-MQL and MQL-to-SAL rates of each daily group."""
    daily = metrics.daily_metrics(silver(spark, tables_dir))
    return metrics.conversion_rates(daily).select(*GOLD_KEY, "taxa_conv_lead_mql", "taxa_conv_mql_sal")


def gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily delivery table computed from the bronze tables (not stored)."""
    return metrics.delivery_metrics(silver(spark, tables_dir), goals(spark, tables_dir))


def delivery_metrics_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the gold table and replace the stored ``tb_delivery_metrics`` with it."""
    return session_store(spark).replace(gold(spark, tables_dir), "tb_delivery_metrics")


def contract_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the three-rule contract on the silver table; raises when any rule is broken."""
    return enforce_contract(silver(spark, tables_dir))


def refresh(store: TableStore, raw_funnel: DataFrame, raw_metas: DataFrame) -> DataFrame:
    """The gated daily refresh over given bronze DataFrames.

    Replaces silver, runs the contract on the silver just stored, and only
    when it passes replaces gold from that stored silver.  A failed contract
    raises ``DataContractError``: silver stays replaced and gold keeps its
    previous contents.  Everything is recomputed whole, so a rerun after any
    stop ends with the same tables.
    """
    stored_silver = store.replace(build_silver(raw_funnel), "clean_funnel")
    enforce_contract(stored_silver)
    new_gold = metrics.delivery_metrics(stored_silver, build_daily_goals(raw_metas))
    return store.replace(new_gold, "tb_delivery_metrics")


REFRESH_LOCK = "refresh_lock"


def refresh_exclusive(store: TableStore, raw_funnel: DataFrame, raw_metas: DataFrame,
                      wait_seconds: float | None = None) -> DataFrame:
    """The gated refresh, holding the namespace's refresh lock for its whole length.

    A retried refresh that starts while an earlier one is still writing waits
    for it to finish and then runs whole, so silver and gold always come from
    one run and never from two interleaved ones.
    """
    with exclusive(store, REFRESH_LOCK, wait_seconds):
        gold_rows = refresh(store, raw_funnel, raw_metas)
    return gold_rows


def overlapping_refresh_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gated refresh under the refresh lock; returns the new gold rows."""
    configure(spark)
    store = session_store(spark)
    return refresh_exclusive(store, bronze.raw_funnel(spark, tables_dir), bronze.raw_metas(spark, tables_dir))


def funnel_refresh_gated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily entry point from the bronze tables: silver, contract, then gold, under the refresh lock."""
    configure(spark)
    return refresh_exclusive(session_store(spark), bronze.raw_funnel(spark, tables_dir), bronze.raw_metas(spark, tables_dir))


def contract_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three contract counts on the silver table, without stopping."""
    return contract_counts(silver(spark, tables_dir))


GOAL_DATES_SQL = (f"SELECT data, CAST(strptime(data, '%d/%m/%Y') AS DATE) AS mes_meta FROM "
                  f"(SELECT DISTINCT {nz('data')} AS data FROM raw_metas)")

CALENDAR_PARTS_SQL = with_ctes(
    CLEAN_FUNNEL_CTE,
    select="SELECT lead_id, CAST(lead_created_at AS DATE) AS referencia_data, "
           "CAST(date_trunc('month', CAST(lead_created_at AS DATE)) AS DATE) AS referencia_mes, "
           "strftime(lead_created_at, '%H:%M:%S.%f') AS time_of_day FROM clean_funnel",
)

LAST_LEAD_TIME_SQL = with_ctes(
    CLEAN_FUNNEL_CTE,
    select="SELECT CAST(lead_created_at AS DATE) AS referencia_data, account_last_touch AS account, "
           "strftime(MAX(lead_created_at), '%H:%M:%S.%f') AS ultimo_horario_conversao "
           "FROM clean_funnel GROUP BY 1, 2",
)


CONTRACT_GATE_SQL = with_ctes(
    CLEAN_FUNNEL_CTE,
    select="SELECT CAST(COUNT(*) FILTER (WHERE lead_id IS NULL) AS BIGINT) AS null_ids, "
           "CAST(COUNT(*) FILTER (WHERE mql_created_at < lead_created_at) AS BIGINT) AS temporal_errors, "
           "CAST(COUNT(*) FILTER (WHERE icp_score IS NOT NULL AND icp_score NOT IN ('A', 'B', 'C', 'D')) AS BIGINT) "
           "AS domain_errors, 'Data Contract: Passed' AS status FROM clean_funnel",
)
