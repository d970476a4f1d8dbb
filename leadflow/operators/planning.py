"""Goals in practice: runs of days behind a goal, leads that miss theirs by spelling, and a forecast to set new ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadflow.functions.calendar import local_day, month_start
from leadflow.operators.goals import DAYS_PER_MONTH, GOAL_STAGES

AMOUNT = "decimal(24,6)"  # amounts are compared exactly, free of floating-point noise


def _stage_counts(*names: str) -> list[Column]:
    """Leads, and those with the MQL and the SAL flag, under the given names."""
    flags = (F.lit(True), F.col("converted_to_mql"), F.col("converted_to_sal"))
    return [F.count_if(flag).alias(name) for flag, name in zip(flags, names)]


def goal_gaps(silver: DataFrame, goals: DataFrame, threshold: float = 0.8, min_days: int = 3) -> DataFrame:
    """Unbroken runs of at least ``min_days`` days on which a month's results are below ``threshold`` of the goal to date.

    ``goals`` are daily goals as ``build_daily_goals`` gives them.  Each goal above 0 that is dated a 1st is
    followed through every calendar day of its month, also those without leads, up to the latest day with a lead.
    The goal to date is the monthly goal / 30 times the day of the month.
    """
    group = ["referencia_mes", "account", "icp_score", "stage"]
    targets = F.array(*[F.struct(F.lit(stage).alias("stage"), F.col(column).cast(AMOUNT).alias("goal")) for stage, column in GOAL_STAGES])
    goals = goals.where("day(mes_meta) = 1 and conta is not null and perfil is not null")
    goals = goals.select(F.col("mes_meta").alias("referencia_mes"), F.col("conta").alias("account"), F.col("perfil").alias("icp_score"), F.inline(targets))
    dated = silver.where("lead_created_at is not null")
    last = dated.agg(F.max(local_day("lead_created_at")).alias("last"))
    # The last day is one row, so this join adds a column and no rows.
    goals = goals.where("goal > 0").join(F.broadcast(last)).where("referencia_mes <= last")
    days = F.sequence("referencia_mes", F.least(F.last_day("referencia_mes"), "last"))
    days = goals.select(*group, "goal", F.explode(days).alias("day"))

    counts = dated.groupBy(local_day("lead_created_at").alias("day"), F.col("account_last_touch").alias("account"), "icp_score")
    counts = counts.agg(*_stage_counts(*[stage for stage, _ in GOAL_STAGES]))
    counts = counts.unpivot(["day", "account", "icp_score"], [stage for stage, _ in GOAL_STAGES], "stage", "n")
    to_date = Window.partitionBy(*group).orderBy("day")
    results = days.join(counts, ["day", "account", "icp_score", "stage"], "left").select(
        *group, "day", "goal", F.coalesce(F.sum("n").over(to_date), F.lit(0)).alias("actual"))
    expected = F.col("goal") * F.dayofmonth("day")
    short = results.where((F.col("actual") * DAYS_PER_MONTH).cast(AMOUNT) < expected * F.lit(Decimal(str(threshold))))
    # Days of one run are as far from the month's start as from their own place among the short days.
    runs = short.withColumn("_run", F.dayofmonth("day") - F.row_number().over(to_date)).groupBy(*group, "_run").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count("*").cast("int").alias("days"),
        F.max("actual").alias("actual"), (F.max(expected).cast("double") / DAYS_PER_MONTH).alias("expected"),
    )
    return runs.where(F.col("days") >= min_days).drop("_run")


def _loose(text: str) -> Column:
    """A text without regard to letter case and white space at its ends."""
    return F.lower(F.regexp_replace(text, r"(?U)^\s+|\s+$", ""))


def lost_to_spelling(silver: DataFrame, goals: DataFrame) -> DataFrame:
    """Leads without a goal that would have one if their account were spelled as the goal's, by pair of spellings.

    Spellings are ``account`` and ``conta``; they differ in letter case or white space at the ends.  A lead that
    fits several spellings counts once under each.
    """
    month = month_start(local_day("lead_created_at"))
    leads = silver.groupBy(month.alias("month"), "icp_score", F.col("account_last_touch").alias("account")).agg(*_stage_counts("leads", "mql", "sal"))
    keys = goals.select(F.col("mes_meta").alias("month"), F.col("perfil").alias("icp_score"), "conta").distinct()
    missing = leads.join(keys.withColumnRenamed("conta", "account"), ["month", "icp_score", "account"], "left_anti")
    near = missing.withColumn("_loose", _loose("account")).join(keys.withColumn("_loose", _loose("conta")), ["month", "icp_score", "_loose"])
    return near.groupBy("account", "conta").agg(*[F.sum(c).alias(c) for c in ("leads", "mql", "sal")])


def forecast_leads(silver: DataFrame, start: dt.date, months: int = 3, history: int = 12) -> DataFrame:
    """Expected leads of each account in the ``months`` months from ``start`` on, from the ``history`` months before.

    The leads of all accounts follow the straight line through their monthly totals, and an account gets the share of
    them that it had over the whole period: single accounts have too few leads a month for a trend of their own.
    """
    month = month_start(local_day("lead_created_at"))
    place = F.months_between(month, F.lit(start)).cast("int") + history
    recent = F.when((place >= 0) & (place < history), place)
    counts = silver.groupBy(F.col("account_last_touch").alias("account"), recent.alias("place")).agg(F.count("*").alias("n"))
    accounts = counts.groupBy("account").agg(F.coalesce(F.sum(F.when(F.col("place").isNotNull(), F.col("n"))), F.lit(0)).alias("n"))
    calendar = silver.sparkSession.range(history).withColumnRenamed("id", "place")
    totals = calendar.join(counts.where("place is not null").groupBy("place").agg(F.sum("n").alias("n")), "place", "left").fillna(0)
    line = totals.agg(F.regr_slope("n", "place").alias("slope"), F.regr_intercept("n", "place").alias("level"), F.sum("n").alias("total"))
    # One row with the line, and a row for each account and month.
    ahead = accounts.join(F.broadcast(line)).withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(months - 1))))
    expected = F.greatest(F.col("level") + F.col("slope") * (F.col("ahead") + history), F.lit(0.0)) * F.col("n") / F.col("total")
    return ahead.select(F.add_months(F.lit(start), F.col("ahead")).alias("referencia_mes"), "account",
                        F.when(F.col("total") > 0, expected).otherwise(0.0).alias("expected_leads"))
