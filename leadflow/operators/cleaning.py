"""Cleaning steps: typing raw lead records, key checks, newest-record selection
and the stage-order rule, composed into the silver lead table."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.functions.instants import to_local, utc_instant
from leadflow.functions.missing import MISSING_TOKENS, normalize_missing, nullify_missing
from leadflow.functions.parsing import parse_flag, parse_ymd_date
from leadflow.schema import LEAD_FIELDS, REPORT_ZONE, SILVER_COLUMNS, TEXT_DIMENSIONS, TIE_BREAKERS

# Names of the typed helper columns added by ``type_lead_records``.
LEAD_UTC, MQL_UTC, SAL_UTC = "lead_utc", "mql_utc", "sal_utc"


def require_key(df: DataFrame, key: str = "id", tokens: Iterable[str] = MISSING_TOKENS) -> DataFrame:
    """Keep rows whose key is not NULL, empty or a missing token.  No trimming: ' ' is a key."""
    return df.where(nullify_missing(key, tokens).isNotNull())


def with_instants(raw: DataFrame, tokens: Iterable[str] = MISSING_TOKENS) -> DataFrame:
    """Add the UTC instants ``lead_utc``, ``mql_utc`` and ``sal_utc``, leaving the raw text as it is.

    Missing tokens count as NULL; unparseable text fails the job.
    """
    tokens = list(tokens)
    texts = {"_lead_text": "lead_created_date", "_mql_text": "mql_created_date", "_sal_text": "sal_created_date"}
    staged = raw.withColumns({tmp: nullify_missing(src, tokens) for tmp, src in texts.items()})
    typed = staged.withColumns(
        {
            LEAD_UTC: utc_instant("_lead_text", "lead instant"),
            MQL_UTC: utc_instant("_mql_text", "MQL instant"),
            SAL_UTC: utc_instant("_sal_text", "SAL instant"),
        }
    )
    return typed.drop(*texts)


def type_lead_records(raw: DataFrame, tokens: Iterable[str] = MISSING_TOKENS) -> DataFrame:
    """Raw lead records with missing tokens as NULL and typed helper columns.

    Adds ``lead_utc``, ``mql_utc`` and ``sal_utc`` (UTC wall-clock instants),
    and replaces ``lead_created_month`` by a date and the two flags by
    booleans.  Unparseable text fails the job.  Other columns pass through.
    """
    present = [c for c in LEAD_FIELDS if c in raw.columns]
    df = normalize_missing(raw, present, tokens)
    return df.withColumns(
        {
            LEAD_UTC: utc_instant("lead_created_date", "lead instant"),
            MQL_UTC: utc_instant("mql_created_date", "MQL instant"),
            SAL_UTC: utc_instant("sal_created_date", "SAL instant"),
            "lead_created_month": parse_ymd_date("lead_created_month", "lead month"),
            "converted_to_mql": parse_flag("converted_to_mql", "MQL flag"),
            "converted_to_sal": parse_flag("converted_to_sal", "SAL flag"),
        }
    )


def keep_latest(df: DataFrame, key: str | Sequence[str], newest_by: Sequence[str]) -> DataFrame:
    """Keep one whole record per key (one column or several): the greatest by ``newest_by``, NULL lowest.

    Remaining ties (exact copies, or records equal in every ordering column)
    are broken by the record's own values, so the choice is repeatable.  The
    pick is a max aggregate, which Spark combines map-side before the shuffle,
    so a key holding a large share of all rows never lands whole in one task.
    """
    order = []
    for i, name in enumerate(newest_by):
        order += [F.col(name).isNotNull().alias(f"_has{i}"), F.col(name).alias(f"_by{i}")]
    keys = [key] if isinstance(key, str) else list(key)
    # The ordering columns are not repeated among the others, as every row is shuffled with them.
    others = [c for c in df.columns if c not in keys and c not in newest_by]
    best = F.max(F.struct(*order, *others)).alias("_best")
    values = {name: F.col(f"_best._by{i}") for i, name in enumerate(newest_by)} | {name: F.col(f"_best.`{name}`") for name in others}
    return df.groupBy(*keys).agg(best).select(*[values.get(name, F.col(name)).alias(name) for name in df.columns])


def stage_order_ok(lead: Column | str, *stages: Column | str) -> Column:
    """True when every stage instant is NULL or at or after the lead instant.

    With a NULL lead instant it is true only when all stage instants are NULL.
    Stages are never compared with each other.
    """
    lead_c = F.col(lead) if isinstance(lead, str) else lead
    ok = F.lit(True)
    for s in stages:
        s_c = F.col(s) if isinstance(s, str) else s
        ok = ok & (s_c.isNull() | F.coalesce(s_c >= lead_c, F.lit(False)))
    return ok


def latest_lead_records(raw: DataFrame, tokens: Iterable[str] = MISSING_TOKENS,
                        tiebreak: Sequence[str] = TIE_BREAKERS) -> DataFrame:
    """Typed records reduced to the newest one per id (after dropping missing ids)."""
    typed = type_lead_records(raw, tokens)
    keyed = typed.where(F.col("id").isNotNull())
    order = [LEAD_UTC] + [c for c in tiebreak if c in keyed.columns]
    return keep_latest(keyed, "id", order)


def silver_values(zone: str = REPORT_ZONE) -> list[Column]:
    """The silver columns but ``lead_id``, from a typed lead record."""
    return [
        to_local(LEAD_UTC, zone).alias("lead_created_at"),
        to_local(MQL_UTC, zone).alias("mql_created_at"),
        to_local(SAL_UTC, zone).alias("sal_created_at"),
        *[F.col(c) for c in ("lead_created_month", *TEXT_DIMENSIONS, "converted_to_mql", "converted_to_sal")],
    ]


def silver_from_latest(latest: DataFrame, zone: str = REPORT_ZONE, keep_utc: bool = False,
                       more: Sequence[str] = ()) -> DataFrame:
    """Apply the stage-order rule to newest records and project the silver columns.

    With ``keep_utc`` the UTC instants ride along, for measures of real elapsed time; so do the columns ``more``.
    """
    valid = latest.where(stage_order_ok(LEAD_UTC, MQL_UTC, SAL_UTC))
    extra = [LEAD_UTC, MQL_UTC, SAL_UTC] if keep_utc else []
    return valid.select(
        F.col("id").alias("lead_id"),
        *silver_values(zone),
        *extra,
        *more,
    )


def build_silver_with_utc(raw: DataFrame, zone: str = REPORT_ZONE, tokens: Iterable[str] = MISSING_TOKENS,
                          tiebreak: Sequence[str] = TIE_BREAKERS) -> DataFrame:
    """The silver rows plus their UTC instants ``lead_utc``, ``mql_utc`` and ``sal_utc``."""
    return silver_from_latest(latest_lead_records(raw, tokens, tiebreak), zone, keep_utc=True)


def build_silver(raw: DataFrame, zone: str = REPORT_ZONE, tokens: Iterable[str] = MISSING_TOKENS,
                 tiebreak: Sequence[str] = TIE_BREAKERS) -> DataFrame:
    """The cleaned lead table: one typed row per lead id.

    Order matters and is kept: drop missing ids, keep each id's newest record
    (newest lead instant, then latest arrival), and only then drop the lead if
    that record breaks the stage order; an older valid record never takes its
    place.  Instants become wall-clock time in ``zone``.
    """
    out = silver_from_latest(latest_lead_records(raw, tokens, tiebreak), zone)
    return out.select(*SILVER_COLUMNS)
