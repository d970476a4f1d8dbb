"""Calendar parts of local wall-clock times, and safe ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_day(local_ts: Column | str) -> Column:
    """Calendar date of a wall-clock time."""
    return F.to_date(_col(local_ts))


def month_start(day: Column | str) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(_col(day), "month")


def time_of_day(local_ts: Column | str) -> Column:
    """Time of day as zero-padded 24-hour 'HH:mm:ss.SSSSSS' text."""
    return F.date_format(_col(local_ts), "HH:mm:ss.SSSSSS")


def safe_rate(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))
