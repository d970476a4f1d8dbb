"""Typed parsing of raw text fields.  Text that does not parse fails the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number such as '1', '1.0', '-2', '.5' or '1e3'.
NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
# Year-month-day with one- or two-digit month and day.
YMD = r"^\d{4}-\d{1,2}-\d{1,2}$"
# Day/month/year with one- or two-digit day and month and a four-digit year.
DMY = r"^\d{1,2}/\d{1,2}/\d{4}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _fail(what: str, t: Column) -> Column:
    return F.raise_error(F.concat(F.lit(f"unparseable {what} text: "), t))


def parse_flag(text: Column | str, what: str = "flag") -> Column:
    """A conversion flag: true exactly when the text is a non-zero number.

    NULL is false; text that is not a number fails the job.
    """
    t = _col(text)
    return (
        F.when(t.isNull(), F.lit(False))
        .when(t.isin("0", "0.0"), F.lit(False))
        .when(t.isin("1", "1.0"), F.lit(True))
        .when(t.rlike(NUMBER), t.cast("double") != F.lit(0.0))
        .otherwise(_fail(what, t))
    )


def parse_number(text: Column | str, what: str = "number") -> Column:
    """A decimal amount as double; NULL stays NULL, other text fails the job."""
    t = _col(text)
    return (
        F.when(t.isNull(), F.lit(None).cast("double"))
        .when(t.rlike(NUMBER), t.cast("double"))
        .otherwise(_fail(what, t))
    )


def _parse_date(t: Column, pattern: str, fmt: str, what: str) -> Column:
    parsed = F.try_to_date(t, fmt)
    return (
        F.when(t.isNull(), F.lit(None).cast("date"))
        .when(parsed.isNotNull() & t.rlike(pattern), parsed)
        .otherwise(_fail(what, t))
    )


def parse_ymd_date(text: Column | str, what: str = "month") -> Column:
    """'yyyy-M-d' text to a date; NULL stays NULL, other text fails the job.

    The shape is checked by pattern, then a plain cast (which reads one- or
    two-digit months and days) parses it; an impossible date fails.
    """
    t = _col(text)
    parsed = F.when(t.rlike(YMD), t.try_cast("date"))
    return F.when(t.isNull(), F.lit(None).cast("date")).otherwise(F.coalesce(parsed, _fail(what, t)))


def parse_dmy_date(text: Column | str, what: str = "goal date") -> Column:
    """'d/M/yyyy' text to a date, not moved to the month's first day."""
    return _parse_date(_col(text), DMY, "d/M/yyyy", what)
