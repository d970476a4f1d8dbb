"""Instants given as ISO text, and their wall-clock time in the report zone.

Instants are carried as ``timestamp_ntz`` values holding UTC wall-clock time.
That keeps every comparison and difference independent of the session time
zone; only the final step, ``to_local``, moves them to the report zone with
the zone's historical rules (São Paulo kept daylight saving until 2019).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadflow.schema import REPORT_ZONE


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _char(t: Column, pos: int) -> Column:
    return F.substring(t, pos, 1)


def utc_wall_clock(instant: Column | str) -> Column:
    """A ``timestamp`` as its UTC wall-clock time (``timestamp_ntz``), whatever the session's zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(instant)), F.expr("timestamp_ntz'1970-01-01 00:00:00'"))


def utc_instant(text: Column | str, what: str = "timestamp") -> Column:
    """Parse instant text into its UTC wall-clock time (``timestamp_ntz``).

    Accepted: an ISO date, alone (midnight) or with a time ('hh:mm:ss' after a
    space or 'T', with optional fraction), the latter followed by nothing
    (UTC), 'Z', ' UTC' or an offset as +hh, +hhmm or +hh:mm (or with '-').
    NULL stays NULL; any other text fails the job, naming the value.

    One cast reads time and zone together.  Text without a zone gets a 'Z'
    first, so the session's own zone never matters.
    """
    t = _col(text)
    date_and_time = ((_char(t, 5) == "-") & (_char(t, 8) == "-") & _char(t, 11).isin(" ", "T")
                     & (_char(t, 14) == ":") & (_char(t, 17) == ":"))
    zone = F.substring(t, F.lit(20), F.length(t))
    has_zone = zone.endswith("Z") | (zone == " UTC") | zone.contains("+") | zone.contains("-")
    instant = (F.when(date_and_time & (F.length(t) == 19), F.concat(t, F.lit("Z")))
               .when(date_and_time & ~F.substring(t, -2, 1).isin("+", "-") & ~t.endswith("."), F.when(has_zone, t).otherwise(F.concat(t, F.lit("Z"))))
               .when(F.length(t) == 10, F.concat(t, F.lit(" 00:00:00Z")))).try_cast("timestamp")
    utc = utc_wall_clock(instant)
    failure = F.raise_error(F.concat(F.lit(f"unparseable {what} text: "), t))
    return F.when(t.isNull(), F.lit(None).cast("timestamp_ntz")).otherwise(F.coalesce(utc, failure))


def to_local(utc: Column | str, zone: str = REPORT_ZONE) -> Column:
    """UTC wall-clock time to wall-clock time in ``zone``, by the zone's rules on that date."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), _col(utc))


def local_instant(text: Column | str, zone: str = REPORT_ZONE, what: str = "timestamp") -> Column:
    """Instant text straight to wall-clock time in ``zone``."""
    return to_local(utc_instant(text, what), zone)


def elapsed_hours(start_utc: Column | str, end_utc: Column | str) -> Column:
    """Real elapsed hours between two UTC wall-clock times (exact to the microsecond)."""
    micros = F.timestamp_diff("MICROSECOND", _col(start_utc), _col(end_utc))
    return micros / F.lit(3_600_000_000.0)
