"""Column expressions: token handling, instant parsing, typed parsing, calendar parts."""

from leadflow.functions.missing import MISSING_TOKENS, nullify_missing, normalize_missing
from leadflow.functions.instants import utc_instant, to_local, local_instant, elapsed_hours
from leadflow.functions.parsing import parse_flag, parse_number, parse_ymd_date, parse_dmy_date
from leadflow.functions.calendar import local_day, month_start, time_of_day, safe_rate

__all__ = [
    "MISSING_TOKENS",
    "nullify_missing",
    "normalize_missing",
    "utc_instant",
    "to_local",
    "local_instant",
    "elapsed_hours",
    "parse_flag",
    "parse_number",
    "parse_ymd_date",
    "parse_dmy_date",
    "local_day",
    "month_start",
    "time_of_day",
    "safe_rate",
]
