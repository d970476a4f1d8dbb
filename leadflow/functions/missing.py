"""Missing-value tokens.

The lead files are read the way a pandas CSV reader reads them by default, so
a field that is empty or exactly one of the reader's default missing-value
tokens becomes NULL.  Matching is exact: case and spaces count.  The country
code of Namibia, ``NA``, is lost by this rule; pass another token list to keep
it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Default missing-value tokens of the pandas CSV reader (pandas 2.x), plus the empty field.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def nullify_missing(col: Column | str, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """NULL when the text is NULL or exactly a missing token, else the text unchanged."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isin(list(tokens)), F.lit(None).cast("string")).otherwise(c)


def normalize_missing(df: DataFrame, columns: Iterable[str], tokens: Iterable[str] = MISSING_TOKENS) -> DataFrame:
    """Replace missing tokens by NULL in the given text columns, keeping column order."""
    tokens = list(tokens)
    return df.withColumns({name: nullify_missing(name, tokens).alias(name) for name in columns})
