"""The versions that cleaned leads have had, each with the time for which it was valid.

Records are followed in order of arrival.  A record counts from its arrival on if no earlier
arrival has a newer lead instant; the lead then has that record's silver row, or none if the
record breaks the stage order.  A version lasts until the row changes.

Everything that a record needs from its neighbours is found in two steps: among the arrivals of
the same lead and day, and among the lead's days.  So a lead with a large share of all records
is worked on by as many tasks as it has days.  These steps compare digests of the rows; the rows
themselves are joined to the versions found.  A lead that arrived only once has no neighbours to
look at, and its row is its only version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadflow.functions.calendar import local_day, month_start
from leadflow.functions.instants import utc_wall_clock
from leadflow.operators.cleaning import LEAD_UTC, MQL_UTC, SAL_UTC, keep_latest, silver_values, stage_order_ok, type_lead_records
from leadflow.schema import REPORT_ZONE, SILVER_COLUMNS, TIE_BREAKERS
from leadflow.session import stored_midway

COUNTED = ("lead_created_at", "converted_to_mql", "converted_to_sal")  # the columns that ``month_close`` reads
ORDER = {False: F.asc, True: F.desc}


def _beside(rows: DataFrame, value: str, name: str, later: bool = False) -> DataFrame:
    """Add ``name``: the ``value`` (never NULL) of the lead's row before in order of arrival, or after it if ``later``."""
    edge = (F.min_by if later else F.max_by)(value, "received_at").alias("_edge")
    days = Window.partitionBy("id").orderBy(ORDER[later]("day"))
    outside = rows.groupBy("id", "day").agg(edge).select("id", "day", F.lag("_edge").over(days).alias("_outside"))
    day = Window.partitionBy("id", "day").orderBy(ORDER[later]("received_at"))
    return rows.join(outside, ["id", "day"]).withColumn(name, F.coalesce(F.lag(value).over(day), "_outside")).drop("_outside")


def _counting(rows: DataFrame) -> DataFrame:
    """Rows whose ``age`` is at least that of all earlier arrivals of the lead."""
    before = (Window.unboundedPreceding, -1)
    days = Window.partitionBy("id").orderBy("day").rowsBetween(*before)
    outside = rows.groupBy("id", "day").agg(F.max("age").alias("_top")).select("id", "day", F.max("_top").over(days).alias("_outside"))
    inside = F.max("age").over(Window.partitionBy("id", "day").orderBy("received_at").rowsBetween(*before))
    newest = rows.join(outside, ["id", "day"]).withColumn("_inside", inside)
    return newest.where("(_inside is null or age >= _inside) and (_outside is null or age >= _outside)").drop("_inside", "_outside")


def _digest(columns: Sequence[Column]) -> Column:
    """A digest of a row's values, NULL unlike any text."""
    return F.unhex(F.md5(F.to_json(F.array(*[c.cast("string") for c in columns]))))


def lead_versions(raw: DataFrame, zone: str = REPORT_ZONE, columns: Sequence[str] = SILVER_COLUMNS[1:]) -> DataFrame:
    """``lead_id`` and the silver ``columns`` with ``valid_from`` and ``valid_to`` (NULL: still valid), one row per version.

    The rows with ``valid_from`` before an instant and ``valid_to`` not before it are silver as it was
    built from the records that had arrived before that instant.  Only changes of ``columns`` start a version.
    """
    typed = type_lead_records(raw).where("id is not null and received_at is not null")
    ties = [LEAD_UTC, *[c for c in TIE_BREAKERS if c in typed.columns and c != "received_at"]]
    lead = [value for name, value in zip(SILVER_COLUMNS[1:], silver_values(zone)) if name in columns]
    once = typed.groupBy("id").agg(F.min("received_at").alias("received_at"), F.max("received_at").alias("_last")).where("received_at = _last")
    latest = keep_latest(typed, ("id", "received_at"), ties).join(once, ["id", "received_at"], "left")
    arrivals = stored_midway(latest.select(
        "id",
        "received_at",
        F.to_date(utc_wall_clock("received_at")).alias("day"),
        F.struct(F.col(LEAD_UTC).isNotNull().alias("known"), F.col(LEAD_UTC).alias("at")).alias("age"),
        F.when(stage_order_ok(LEAD_UTC, MQL_UTC, SAL_UTC), F.struct(*lead)).alias("lead"),
        F.col("_last").isNotNull().alias("once"),
    ))
    several = arrivals.where("not once")
    digest = F.when(F.col("lead").isNotNull(), _digest([F.col(f"lead.{c}") for c in SILVER_COLUMNS[1:] if c in columns]))
    newest = stored_midway(_counting(several.select("id", "received_at", "day", "age", F.struct(digest.alias("lead")).alias("state"))).drop("age"))
    changes = stored_midway(_beside(newest, "state", "old").where("not state.lead <=> old.lead").drop("old"))
    valid = _beside(changes, "received_at", "valid_to", later=True).where("state.lead is not null").select("id", "received_at", "valid_to")
    versions = several.select("id", "received_at", "lead").join(valid, ["id", "received_at"])
    only = arrivals.where("once and lead is not null").select("id", "received_at", "lead", F.lit(None).cast("timestamp").alias("valid_to"))
    return versions.unionByName(only).select(
        F.col("id").alias("lead_id"), *[f"lead.{c}" for c in columns], F.col("received_at").alias("valid_from"), "valid_to")


def month_close(versions: DataFrame, wait_days: Sequence[int], zone: str = REPORT_ZONE) -> DataFrame:
    """Leads, MQLs and SALs of each month as known some days after its end, and as known now.

    Each version meets the cutoffs of its own month alone: midnight in ``zone`` on the first day after
    the month, plus each number of days.  So one pass answers all cutoffs.
    """
    month = month_start(local_day("lead_created_at"))
    dated = versions.where("lead_created_at is not null").withColumn("referencia_mes", month)
    waits = dated.withColumn("wait_days", F.explode(F.array(*[F.lit(int(days)) for days in wait_days])))
    midnight = F.date_add(F.add_months("referencia_mes", 1), F.col("wait_days")).cast("timestamp_ntz")
    cutoff = F.convert_timezone(F.lit(zone), F.lit("UTC"), midnight)
    then = (utc_wall_clock("valid_from") < cutoff) & (F.col("valid_to").isNull() | (utc_wall_clock("valid_to") >= cutoff))
    final = F.col("valid_to").isNull()

    def count(when: Column, flag: str | None = None) -> Column:
        return F.count_if(when & F.col(flag) if flag else when)

    stages = {"leads": None, "mql": "converted_to_mql", "sal": "converted_to_sal"}
    counts = [count(side, flag).alias(f"{stage}_{name}") for stage, flag in stages.items() for name, side in (("then", then), ("final", final))]
    return waits.groupBy("referencia_mes", "wait_days").agg(*counts).where("leads_then > 0 or leads_final > 0")
