"""Arrival history: silver as of a past cutoff, changes between cutoffs,
restated gold rows, and merging deliveries into a kept state."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.operators.cleaning import keep_latest, silver_from_latest, type_lead_records, LEAD_UTC
from leadflow.schema import GOLD_KEY, SILVER_COLUMNS, TIE_BREAKERS


def utc_instant_literal(value: str | dt.datetime) -> Column:
    """An instant given as UTC wall-clock text or naive datetime, independent of the session zone."""
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else str(value)
    return F.lit(text.replace(" ", "T") + "Z").cast("timestamp")


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant, independent of the session zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    days = F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int")
    return F.date_add(F.lit(dt.date(1970, 1, 1)), days)


def arrived_before(raw: DataFrame, cutoff: str | dt.datetime, column: str = "received_at") -> DataFrame:
    """Raw records that arrived strictly before the UTC cutoff."""
    return raw.where(F.col(column) < utc_instant_literal(cutoff))


def change_feed(before: DataFrame, after: DataFrame, key: str = "lead_id",
                columns: Sequence[str] = SILVER_COLUMNS) -> DataFrame:
    """Keys inserted, updated or deleted between two versions of a keyed table.

    A full outer join on the key; a row counts as updated when any other
    column differs, NULL equal to NULL.  Other columns come from the newer
    version, or from the older one for deletes.
    """
    others = [c for c in columns if c != key]
    b = before.select(F.col(key).alias("_bk"), F.struct(*others).alias("_b"))
    a = after.select(F.col(key).alias("_ak"), F.struct(*others).alias("_a"))
    j = b.join(a, F.col("_bk") == F.col("_ak"), "full_outer")
    change = (F.when(F.col("_bk").isNull(), F.lit("insert"))
              .when(F.col("_ak").isNull(), F.lit("delete"))
              .when(~F.col("_b").eqNullSafe(F.col("_a")), F.lit("update")))
    row = F.when(F.col("_ak").isNull(), F.col("_b")).otherwise(F.col("_a"))
    out = j.select(change.alias("change"), F.coalesce("_ak", "_bk").alias(key), row.alias("_r"))
    return out.where(F.col("change").isNotNull()).select("change", key, *[F.col(f"_r.{c}").alias(c) for c in others])


def restatements(before: DataFrame, after: DataFrame, key: Sequence[str] = GOLD_KEY,
                 measures: Sequence[str] = ("qtd_leads", "qtd_mql", "qtd_sal")) -> DataFrame:
    """Keys of two daily-count tables whose counts differ, a missing side counting 0.

    Keys match NULL to NULL.
    """
    b = before.select(*[F.col(k).alias(f"_b_{k}") for k in key], *[F.col(m).alias(f"{m}_before") for m in measures])
    a = after.select(*[F.col(k).alias(f"_a_{k}") for k in key], *[F.col(m).alias(f"{m}_after") for m in measures])
    cond = None
    for k in key:
        c = F.col(f"_b_{k}").eqNullSafe(F.col(f"_a_{k}"))
        cond = c if cond is None else cond & c
    j = b.join(a, cond, "full_outer")
    present_b = F.col(f"{measures[0]}_before").isNotNull()
    keys = [F.when(present_b, F.col(f"_b_{k}")).otherwise(F.col(f"_a_{k}")).alias(k) for k in key]
    vals = []
    for m in measures:
        vals += [F.coalesce(F.col(f"{m}_before"), F.lit(0)).alias(f"{m}_before"),
                 F.coalesce(F.col(f"{m}_after"), F.lit(0)).alias(f"{m}_after")]
    out = j.select(*keys, *vals)
    differs = None
    for m in measures:
        d = F.col(f"{m}_before") != F.col(f"{m}_after")
        differs = d if differs is None else differs | d
    return out.where(differs)


def state_records(raw: DataFrame) -> DataFrame:
    """Typed records with an id as the state keeps them: without the texts of the instants."""
    return type_lead_records(raw).where(F.col("id").isNotNull()).drop("lead_created_date", "mql_created_date", "sal_created_date")


def latest_state(raw: DataFrame, tiebreak: Sequence[str] = TIE_BREAKERS) -> DataFrame:
    """Typed records reduced to the newest per id: the state silver is derived from."""
    typed = type_lead_records(raw).where(F.col("id").isNotNull())
    order = [LEAD_UTC] + [c for c in tiebreak if c in typed.columns]
    return keep_latest(typed, "id", order)


def merge_state(state: DataFrame, delivery: DataFrame,
                tiebreak: Sequence[str] = TIE_BREAKERS) -> DataFrame:
    """Merge a delivery of raw records into the newest-record state.

    The newest record per id wins, whichever side it comes from, so merging is
    order-insensitive and merging the same delivery twice changes nothing.  A
    lead whose newest record breaks the stage order stays in the state (and
    out of silver), so an older record can never come back.
    """
    return merge_newest(state, latest_state(delivery, tiebreak).select(*state.columns), tiebreak)


def merge_newest(state: DataFrame, incoming: DataFrame, tiebreak: Sequence[str] = TIE_BREAKERS) -> DataFrame:
    """The newest record per id of two states."""
    return newest_records(state.unionByName(incoming), tiebreak)


def newest_records(records: DataFrame, tiebreak: Sequence[str] = TIE_BREAKERS, within: Sequence[str] = ()) -> DataFrame:
    """The newest of the typed records of each id.

    ``within`` names columns that follow from the id.  Records already dealt to tasks by them are not dealt again.
    """
    order = [LEAD_UTC] + [c for c in tiebreak if c in records.columns]
    return keep_latest(records, (*within, "id"), order)


def silver_of_state(state: DataFrame, *more: str) -> DataFrame:
    """The silver table of a newest-record state, with ``more`` of the state's columns."""
    return silver_from_latest(state, more=more).select(*SILVER_COLUMNS, *more)
