"""Analytics jobs: goal attainment, cohorts, latencies, rankings and approximate measures."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from leadflow.operators import analytics, planning
from leadflow.operators.cleaning import build_silver_with_utc, require_key, with_instants
from leadflow.operators.goals import build_daily_goals
from leadflow.plans.gold import goals, gold
from leadflow.plans.history import clean_funnel_as_of
from leadflow.plans.silver import silver
from leadflow.plans.sqltext import CLEAN_FUNNEL_CTE, with_ctes
from leadflow.session import configure
from leadflow.sources import bronze


def _silver_utc(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return build_silver_with_utc(bronze.raw_funnel(spark, tables_dir))


def monthly_goal_attainment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly actuals against monthly goals per account and ICP grade."""
    return analytics.monthly_goal_attainment(gold(spark, tables_dir))


def cohort_monthly_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversion per monthly creation cohort and lead type."""
    return analytics.cohort_conversion(silver(spark, tables_dir))


def stage_latency_by_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average real hours from lead to MQL and to SAL per account."""
    return analytics.stage_latency(_silver_utc(spark, tables_dir))


def account_monthly_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts ranked by leads within each local month."""
    return analytics.account_monthly_ranking(silver(spark, tables_dir))


def approx_daily_distinct_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct lead ids per local creation day, with exact record counts."""
    configure(spark)
    keyed = require_key(bronze.raw_funnel(spark, tables_dir))
    return analytics.approx_daily_distinct(with_instants(keyed))


def approx_stage_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile hours from lead to MQL per account."""
    return analytics.approx_latency_quantiles(_silver_utc(spark, tables_dir))


def daily_goal_gap_alerts(spark: SparkSession, tables_dir: str, threshold: float = 0.8, min_days: int = 3) -> DataFrame:
    """Accounts and ICP grades whose month-to-date results stay behind the goal for several days in a row."""
    return planning.goal_gaps(silver(spark, tables_dir), goals(spark, tables_dir), threshold, min_days)


def goals_lost_to_spelling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leads that miss their goal only because the account is spelled differently in the goal table."""
    return planning.lost_to_spelling(silver(spark, tables_dir), goals(spark, tables_dir))


def monthly_lead_forecast(spark: SparkSession, tables_dir: str, start: dt.date = dt.date(2024, 7, 1)) -> DataFrame:
    """Each account's expected leads in the three months from ``start`` on, from what had arrived by then."""
    known = clean_funnel_as_of(spark, tables_dir, dt.datetime.combine(start, dt.time()))
    return planning.forecast_leads(known, start)


COHORT_MONTHLY_CONVERSION_SQL = with_ctes(
    CLEAN_FUNNEL_CTE,
    select="SELECT CAST(date_trunc('month', CAST(lead_created_at AS DATE)) AS DATE) AS referencia_mes, lead_type, "
           "COUNT(*) AS leads, COUNT(*) FILTER (WHERE converted_to_mql) AS mql, "
           "COUNT(*) FILTER (WHERE converted_to_sal) AS sal, "
           "CAST(COUNT(*) FILTER (WHERE converted_to_mql) AS DOUBLE) / COUNT(*) AS rate_lead_mql, "
           "CASE WHEN COUNT(*) FILTER (WHERE converted_to_mql) = 0 THEN NULL ELSE "
           "CAST(COUNT(*) FILTER (WHERE converted_to_sal) AS DOUBLE) / COUNT(*) FILTER (WHERE converted_to_mql) END "
           "AS rate_mql_sal FROM clean_funnel GROUP BY 1, 2",
)

STAGE_LATENCY_BY_ACCOUNT_SQL = CLEAN_FUNNEL_CTE.replace(
    "clean_funnel AS (\n    SELECT id AS lead_id,", "clean_funnel AS (\n    SELECT li, mi, si, id AS lead_id,")
STAGE_LATENCY_BY_ACCOUNT_SQL = with_ctes(
    STAGE_LATENCY_BY_ACCOUNT_SQL,
    select="SELECT account_last_touch, COUNT(mi - li) AS leads_with_mql, "
           "AVG((epoch_us(mi) - epoch_us(li)) / 3600000000.0) AS avg_hours_to_mql, "
           "COUNT(si - li) AS leads_with_sal, AVG((epoch_us(si) - epoch_us(li)) / 3600000000.0) AS avg_hours_to_sal "
           "FROM clean_funnel GROUP BY 1",
)

ACCOUNT_MONTHLY_RANKING_SQL = with_ctes(
    CLEAN_FUNNEL_CTE,
    select="SELECT *, CAST(dense_rank() OVER (PARTITION BY referencia_mes ORDER BY leads DESC) AS INTEGER) "
           "AS rank_in_month FROM (SELECT CAST(date_trunc('month', CAST(lead_created_at AS DATE)) AS DATE) "
           "AS referencia_mes, account_last_touch AS account, COUNT(*) AS leads FROM clean_funnel "
           "WHERE lead_created_at IS NOT NULL GROUP BY 1, 2)",
)


def goal_pacing_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily month-to-date actuals against the prorated monthly goal per account and ICP grade."""
    return analytics.goal_pacing(gold(spark, tables_dir))


def weekly_stage_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leads, MQLs and SALs with conversion rates per local week and account."""
    return analytics.weekly_funnel(silver(spark, tables_dir))


WEEKLY_STAGE_FUNNEL_SQL = with_ctes(
    CLEAN_FUNNEL_CTE,
    select="SELECT CAST(date_trunc('week', lead_created_at) AS DATE) AS week_start, account_last_touch AS account, "
           "COUNT(*) AS leads, COUNT(*) FILTER (WHERE converted_to_mql) AS mql, "
           "COUNT(*) FILTER (WHERE converted_to_sal) AS sal, "
           "CAST(COUNT(*) FILTER (WHERE converted_to_mql) AS DOUBLE) / COUNT(*) AS rate_lead_mql, "
           "CASE WHEN COUNT(*) FILTER (WHERE converted_to_mql) = 0 THEN NULL ELSE "
           "CAST(COUNT(*) FILTER (WHERE converted_to_sal) AS DOUBLE) / COUNT(*) FILTER (WHERE converted_to_mql) END "
           "AS rate_mql_sal FROM clean_funnel WHERE lead_created_at IS NOT NULL GROUP BY 1, 2",
)


def campaign_goal_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each campaign's monthly leads, MQLs and SALs as a share of its account and grade's goals."""
    goals = build_daily_goals(bronze.raw_metas(spark, tables_dir))
    return analytics.campaign_goal_share(silver(spark, tables_dir), goals)
