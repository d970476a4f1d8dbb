"""Monthly goals: parsing, pivot by stage, daily proration and attachment to actuals."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.functions.missing import MISSING_TOKENS, normalize_missing
from leadflow.functions.parsing import parse_dmy_date, parse_number
from leadflow.schema import GOAL_FIELDS, GOAL_STAGES

# The daily goal is the monthly goal over a fixed 30-day month, whatever the month's length.
DAYS_PER_MONTH = 30


def typed_goals(raw: DataFrame, tokens: Iterable[str] = MISSING_TOKENS) -> DataFrame:
    """Goal rows with missing tokens as NULL, ``mes_meta`` parsed from ``data`` and ``meta`` as double.

    The goal date is kept as given (a goal dated the 15th stays the 15th).
    """
    df = normalize_missing(raw, [c for c in GOAL_FIELDS if c in raw.columns], tokens)
    return df.withColumns(
        {"mes_meta": parse_dmy_date("data", "goal date"), "meta_value": parse_number("meta", "goal amount")}
    )


def pivot_goals(typed: DataFrame, keys: Sequence[str] = ("mes_meta", "conta", "perfil"),
                stages: Sequence[tuple[str, str]] = GOAL_STAGES) -> DataFrame:
    """Long to wide: one summed goal column per stage for each key.

    A row of another stage adds 0 and a NULL amount is skipped, so a stage
    goal is 0 when the group has no row of it and NULL only when every row of
    the group is that stage with a NULL amount.  Repeated rows add up.  A
    conditional sum is used rather than ``pivot`` because ``pivot`` leaves
    absent stages NULL.
    """
    sums = [
        F.sum(F.when(F.col("etapa") == F.lit(stage), F.col("meta_value")).otherwise(F.lit(0.0))).alias(out)
        for stage, out in stages
    ]
    return typed.groupBy(*keys).agg(*sums)


def daily_goals(pivoted: DataFrame, days: int = DAYS_PER_MONTH) -> DataFrame:
    """Add the daily goals: each monthly stage goal divided by ``days``, unrounded."""
    return pivoted.select(
        "mes_meta",
        "conta",
        "perfil",
        "goal_leads",
        "goal_mql",
        "goal_sal",
        (F.col("goal_leads") / F.lit(float(days))).alias("meta_leads_diaria"),
        (F.col("goal_mql") / F.lit(float(days))).alias("meta_mql_diaria"),
        (F.col("goal_sal") / F.lit(float(days))).alias("meta_sal_diaria"),
    )


def build_daily_goals(raw_goals: DataFrame, tokens: Iterable[str] = MISSING_TOKENS,
                      days: int = DAYS_PER_MONTH) -> DataFrame:
    """One row per (goal date, account, ICP grade) with monthly and daily goals per stage."""
    return daily_goals(pivot_goals(typed_goals(raw_goals, tokens)), days)


def attach_goals(daily: DataFrame, goals: DataFrame) -> DataFrame:
    """Left-join each daily actuals row to its month's goals.

    Plain equality on (month, account, ICP grade): NULL never matches and a goal
    not dated the 1st never matches.  The goal side has at most one row per
    key, so no actuals row is duplicated or lost.  No broadcast hint is given:
    adaptive execution broadcasts the goal side when its measured size is
    small and keeps a shuffle join otherwise.
    """
    g = goals.select(
        F.col("mes_meta").alias("_g_mes"),
        F.col("conta").alias("_g_conta"),
        F.col("perfil").alias("_g_perfil"),
        "meta_leads_diaria",
        "meta_mql_diaria",
        "meta_sal_diaria",
        F.col("goal_leads").alias("meta_leads_mensal"),
        F.col("goal_mql").alias("meta_mql_mensal"),
        F.col("goal_sal").alias("meta_sal_mensal"),
    )
    cond = (
        (F.col("referencia_mes") == F.col("_g_mes"))
        & (F.col("account") == F.col("_g_conta"))
        & (F.col("icp_score") == F.col("_g_perfil"))
    )
    joined = daily.join(g, cond, "left")
    return joined.drop("_g_mes", "_g_conta", "_g_perfil")


