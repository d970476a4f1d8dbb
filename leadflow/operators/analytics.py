"""Funnel analytics over the silver and gold tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadflow.functions.calendar import local_day, month_start, safe_rate
from leadflow.functions.instants import elapsed_hours, to_local
from leadflow.operators.cleaning import LEAD_UTC, MQL_UTC, SAL_UTC

# Log2 of the register count of the distinct-count sketch (DataSketches HLL):
# about 0.8% relative standard error on large counts, and small counts are
# kept as a list of 26-bit coupons, where collisions are negligible.
DISTINCT_LG_K = 14
# Accuracy parameter of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000


def monthly_goal_attainment(gold: DataFrame) -> DataFrame:
    """Monthly actuals against monthly goals per account and ICP grade.

    Goals repeat on every gold row of the month, so they are taken once per
    group, never summed.
    """
    g = gold.where(F.col("referencia_mes").isNotNull())
    agg = g.groupBy("referencia_mes", "account", "icp_score").agg(
        F.sum("qtd_leads").alias("leads"),
        F.sum("qtd_mql").alias("mql"),
        F.sum("qtd_sal").alias("sal"),
        F.max("meta_leads_mensal").alias("goal_leads"),
        F.max("meta_mql_mensal").alias("goal_mql"),
        F.max("meta_sal_mensal").alias("goal_sal"),
    )
    return agg.select(
        "*",
        safe_rate("leads", "goal_leads").alias("attainment_leads"),
        safe_rate("mql", "goal_mql").alias("attainment_mql"),
        safe_rate("sal", "goal_sal").alias("attainment_sal"),
    )


def cohort_conversion(silver: DataFrame) -> DataFrame:
    """Funnel counts and rates per local creation month and lead type (cohort counting)."""
    month = month_start(local_day("lead_created_at"))
    agg = silver.groupBy(month.alias("referencia_mes"), "lead_type").agg(
        F.count(F.lit(1)).alias("leads"),
        F.count_if("converted_to_mql").alias("mql"),
        F.count_if("converted_to_sal").alias("sal"),
    )
    return agg.select("*", safe_rate("mql", "leads").alias("rate_lead_mql"),
                      safe_rate("sal", "mql").alias("rate_mql_sal"))


def stage_latency(silver_utc: DataFrame) -> DataFrame:
    """Mean real hours from lead creation to MQL and to SAL per account.

    Uses the UTC instants, so a clock change never adds or removes an hour.
    """
    to_mql = elapsed_hours(LEAD_UTC, MQL_UTC)
    to_sal = elapsed_hours(LEAD_UTC, SAL_UTC)
    return silver_utc.groupBy("account_last_touch").agg(
        F.count(to_mql).alias("leads_with_mql"),
        F.avg(to_mql).alias("avg_hours_to_mql"),
        F.count(to_sal).alias("leads_with_sal"),
        F.avg(to_sal).alias("avg_hours_to_sal"),
    )


def account_monthly_ranking(silver: DataFrame) -> DataFrame:
    """Accounts ranked by leads within each local month (dense rank, most first).

    The window runs over one row per (month, account), already aggregated.
    """
    month = month_start(local_day("lead_created_at"))
    counts = silver.where(F.col("lead_created_at").isNotNull()).groupBy(
        month.alias("referencia_mes"), F.col("account_last_touch").alias("account")).agg(
        F.count(F.lit(1)).alias("leads"))
    w = Window.partitionBy("referencia_mes").orderBy(F.col("leads").desc())
    return counts.withColumn("rank_in_month", F.dense_rank().over(w).cast("int"))


def approx_daily_distinct(keyed_typed: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Estimated distinct ids and exact records per local creation day.

    An HLL sketch per day is built and merged map-side, so the cost stays that
    of one small aggregate however many records a day holds, and no (day, id)
    pairs are shuffled.  Sketches can also be stored and merged across runs.
    """
    day = local_day(to_local(LEAD_UTC))
    agg = keyed_typed.groupBy(day.alias("lead_day")).agg(
        F.hll_sketch_agg("id", lg_k).alias("_sketch"),
        F.count(F.lit(1)).alias("records"),
    )
    return agg.select("lead_day", F.hll_sketch_estimate("_sketch").cast("double").alias("approx_distinct_ids"),
                      "records")


def approx_latency_quantiles(silver_utc: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of real hours from lead to MQL per account."""
    hours = elapsed_hours(LEAD_UTC, MQL_UTC)
    with_both = silver_utc.where(F.col(LEAD_UTC).isNotNull() & F.col(MQL_UTC).isNotNull())
    agg = with_both.groupBy("account_last_touch").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(hours, [0.5, 0.9], accuracy).alias("_q"),
    )
    return agg.select("account_last_touch", "n", F.col("_q")[0].alias("p50_hours"),
                      F.col("_q")[1].alias("p90_hours"))


def goal_pacing(gold: DataFrame) -> DataFrame:
    """Month-to-date actuals against the goal prorated to each day, per account and ICP grade.

    Goals exist per (month, account, grade), so actuals are first summed over
    lead types and countries per day, then accumulated within the month.  The
    goal to date is the daily goal times the day of the month.  Only days with
    leads and a matching goal appear; pacing is NULL when the goal to date is 0.
    """
    keys = ["referencia_mes", "account", "icp_score"]
    with_goal = gold.where(F.col("meta_leads_mensal").isNotNull() & F.col("referencia_data").isNotNull())
    daily = with_goal.groupBy("referencia_data", *keys).agg(
        F.sum("qtd_leads").alias("leads"),
        F.sum("qtd_mql").alias("mql"),
        F.sum("qtd_sal").alias("sal"),
        F.max("meta_leads_diaria").alias("_gl"),
        F.max("meta_mql_diaria").alias("_gm"),
        F.max("meta_sal_diaria").alias("_gs"),
    )
    w = Window.partitionBy(*keys).orderBy("referencia_data").rowsBetween(Window.unboundedPreceding,
                                                                         Window.currentRow)
    day = F.dayofmonth("referencia_data").cast("double")
    out = daily.select(
        "referencia_data", *keys,
        F.sum("leads").over(w).alias("mtd_leads"),
        F.sum("mql").over(w).alias("mtd_mql"),
        F.sum("sal").over(w).alias("mtd_sal"),
        (F.col("_gl") * day).alias("goal_leads_to_date"),
        (F.col("_gm") * day).alias("goal_mql_to_date"),
        (F.col("_gs") * day).alias("goal_sal_to_date"),
    )
    return out.select(
        "*",
        safe_rate("mtd_leads", "goal_leads_to_date").alias("pacing_leads"),
        safe_rate("mtd_mql", "goal_mql_to_date").alias("pacing_mql"),
        safe_rate("mtd_sal", "goal_sal_to_date").alias("pacing_sal"),
    )


def weekly_funnel(silver: DataFrame) -> DataFrame:
    """Leads, MQLs and SALs per local ISO week (starting Monday) of creation and account."""
    week = F.date_trunc("week", F.col("lead_created_at")).cast("date")
    agg = silver.where(F.col("lead_created_at").isNotNull()).groupBy(
        week.alias("week_start"), F.col("account_last_touch").alias("account")).agg(
        F.count(F.lit(1)).alias("leads"),
        F.count_if("converted_to_mql").alias("mql"),
        F.count_if("converted_to_sal").alias("sal"),
    )
    return agg.select("*", safe_rate("mql", "leads").alias("rate_lead_mql"),
                      safe_rate("sal", "mql").alias("rate_mql_sal"))


def campaign_goal_share(silver: DataFrame, goals: DataFrame) -> DataFrame:
    """Each campaign's leads, MQLs and SALs in a local month as a share of its
    account and ICP grade's monthly goals.

    Counts are per (month, account, grade, campaign); the goal row is matched
    with plain equality on (month, account, grade), as the delivery table
    does, so a goal not dated the 1st or a NULL grade never matches and the
    shares are NULL.  Shares of one goal add up over the campaigns.
    """
    month = month_start(local_day("lead_created_at"))
    counts = silver.where(F.col("lead_created_at").isNotNull()).groupBy(
        month.alias("referencia_mes"), F.col("account_last_touch").alias("account"), "icp_score",
        "campaign_last_touch",
    ).agg(
        F.count(F.lit(1)).alias("leads"),
        F.count_if("converted_to_mql").alias("mql"),
        F.count_if("converted_to_sal").alias("sal"),
    )
    g = goals.select(F.col("mes_meta").alias("_m"), F.col("conta").alias("_a"), F.col("perfil").alias("_p"),
                     "goal_leads", "goal_mql", "goal_sal")
    cond = ((F.col("referencia_mes") == F.col("_m")) & (F.col("account") == F.col("_a"))
            & (F.col("icp_score") == F.col("_p")))
    joined = counts.join(g, cond, "left").drop("_m", "_a", "_p")
    return joined.select(
        "*",
        safe_rate("leads", "goal_leads").alias("share_of_lead_goal"),
        safe_rate("mql", "goal_mql").alias("share_of_mql_goal"),
        safe_rate("sal", "goal_sal").alias("share_of_sal_goal"),
    )
