"""Business reports over the silver lead table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.operators.ranking import stage_counts, top_k, top_k_per_group
from leadflow.plans.silver import silver
from leadflow.plans.sqltext import CLEAN_FUNNEL_CTE, with_ctes

PAIR = ("campaign_last_touch", "icp_score")


def campaign_icp_stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leads, MQLs and SALs for every (campaign, ICP grade) pair over all time."""
    return stage_counts(silver(spark, tables_dir), PAIR, distinct=False)


def _top_pairs(spark: SparkSession, tables_dir: str, metric: str, k: int = 5) -> DataFrame:
    counts = campaign_icp_stage_counts(spark, tables_dir)
    return top_k(counts, metric, k, tiebreak=PAIR)


def top_campaigns_by_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five (campaign, ICP grade) pairs with the most leads."""
    return _top_pairs(spark, tables_dir, "total_leads")


def top_campaigns_by_mql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five (campaign, ICP grade) pairs with the most MQLs."""
    return _top_pairs(spark, tables_dir, "total_mql")


def top_campaigns_by_sal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five (campaign, ICP grade) pairs with the most SALs."""
    return _top_pairs(spark, tables_dir, "total_sal")


def top_hand_raise_campaigns(spark: SparkSession, tables_dir: str, lead_type: str = "HR", k: int = 5) -> DataFrame:
    """The five campaigns with the most hand-raise leads (lead type exactly 'HR')."""
    s = silver(spark, tables_dir).where(F.col("lead_type") == F.lit(lead_type))
    counts = s.groupBy("campaign_last_touch").agg(F.count(F.lit(1)).alias("total_leads_hr"))
    return top_k(counts, "total_leads_hr", k, tiebreak=("campaign_last_touch",))


def top_campaigns_per_icp(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The five campaigns with the most leads within each ICP grade."""
    counts = campaign_icp_stage_counts(spark, tables_dir)
    top = top_k_per_group(counts, ["icp_score"], "total_leads", k, tiebreak=("campaign_last_touch",))
    return top.select("icp_score", "campaign_last_touch", "total_leads", "total_mql", "total_sal")


def campaign_conversion_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time funnel counts and conversion rates per campaign."""
    counts = stage_counts(silver(spark, tables_dir), ["campaign_last_touch"], distinct=False,
                          names=("leads", "mql", "sal"))
    return counts.select(
        "campaign_last_touch", "leads", "mql", "sal",
        F.try_divide(F.col("mql").cast("double"), F.col("leads").cast("double")).alias("rate_lead_mql"),
        F.try_divide(F.col("sal").cast("double"), F.col("mql").cast("double")).alias("rate_mql_sal"),
    )


CAMPAIGN_CONVERSION_SUMMARY_SQL = with_ctes(
    CLEAN_FUNNEL_CTE,
    select="SELECT campaign_last_touch, COUNT(*) AS leads, COUNT(*) FILTER (WHERE converted_to_mql) AS mql, "
           "COUNT(*) FILTER (WHERE converted_to_sal) AS sal, "
           "CAST(COUNT(*) FILTER (WHERE converted_to_mql) AS DOUBLE) / COUNT(*) AS rate_lead_mql, "
           "CASE WHEN COUNT(*) FILTER (WHERE converted_to_mql) = 0 THEN NULL ELSE "
           "CAST(COUNT(*) FILTER (WHERE converted_to_sal) AS DOUBLE) / COUNT(*) FILTER (WHERE converted_to_mql) END "
           "AS rate_mql_sal FROM clean_funnel GROUP BY 1",
)
