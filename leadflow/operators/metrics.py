"""Daily actuals, month-to-date sums, conversion rates and the gold table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadflow.functions.calendar import local_day, month_start, safe_rate, time_of_day
from leadflow.operators.goals import attach_goals
from leadflow.schema import GOLD_COLUMNS, GOLD_KEY, MONTH_GROUP


def with_calendar(silver: DataFrame) -> DataFrame:
    """Add the local day and month start of each lead's creation time."""
    return silver.withColumns(
        {
            "referencia_data": local_day("lead_created_at"),
            "referencia_mes": month_start(local_day("lead_created_at")),
        }
    )


def daily_metrics(silver: DataFrame) -> DataFrame:
    """Actual leads, MQLs and SALs per local day, account, ICP grade, lead type and country.

    Counts are by cohort: an MQL or SAL counts on the lead's creation day, from
    its flag.  NULLs form groups.  The cleaned table holds one row per lead
    id, so plain counts equal distinct-lead counts and plan as one partial
    and one final hash aggregate around a single shuffle.  The latest creation
    time is taken as a max of the timestamp and formatted afterwards.
    """
    df = with_calendar(silver).withColumn("account", F.col("account_last_touch"))
    agg = df.groupBy(*GOLD_KEY).agg(
        F.count(F.lit(1)).alias("qtd_leads"),
        F.count_if(F.col("converted_to_mql")).alias("qtd_mql"),
        F.count_if(F.col("converted_to_sal")).alias("qtd_sal"),
        F.max("lead_created_at").alias("_last_lead_at"),
    )
    return agg.select(
        *GOLD_KEY,
        "qtd_leads",
        "qtd_mql",
        "qtd_sal",
        F.col("qtd_leads").alias("qtd_emails_unicos"),
        time_of_day("_last_lead_at").alias("ultimo_horario_conversao"),
    )


def month_to_date(daily: DataFrame, measures: Sequence[tuple[str, str]] = (
        ("qtd_leads", "mtd_leads"), ("qtd_mql", "mtd_mql"), ("qtd_sal", "mtd_sal"))) -> DataFrame:
    """Running sums within each month group, by day.

    Partitions are (month, account, ICP grade, lead type, country), which group
    NULL with NULL; days without leads have no row and the total carries over
    them.  The window runs over aggregated daily rows, so a partition holds at
    most one row per day of the month.
    """
    w = Window.partitionBy(*MONTH_GROUP).orderBy("referencia_data").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return daily.withColumns({out: F.sum(src).over(w) for src, out in measures})


def conversion_rates(daily: DataFrame) -> DataFrame:
    """Lead-to-MQL and MQL-to-SAL rates of the day's counts; NULL when the divisor is 0."""
    return daily.withColumns(
        {
            "taxa_conv_lead_mql": safe_rate("qtd_mql", "qtd_leads"),
            "taxa_conv_mql_sal": safe_rate("qtd_sal", "qtd_mql"),
        }
    )


def delivery_metrics(silver: DataFrame, goals: DataFrame) -> DataFrame:
    """The daily delivery table: actuals, goals, month-to-date sums and rates."""
    daily = daily_metrics(silver)
    out = conversion_rates(month_to_date(attach_goals(daily, goals)))
    return out.select(*GOLD_COLUMNS)
