"""CSV export of the delivery table for dashboards and spreadsheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def csv_options(sep: str, reading: bool = False) -> dict[str, str]:
    """Writer (or reader) options of the export dialect.

    A header line, the given separator, double quotes around fields holding
    the separator, a quote or a line break, inner quotes doubled, no trimming
    of spaces, and NULL as an empty field.
    """
    options = {
        "header": "true",
        "sep": sep,
        "quote": '"',
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "nullValue": "",
        "dateFormat": "yyyy-MM-dd",
        "encoding": "UTF-8",
    }
    if reading:
        # Only an unquoted empty field is NULL; a quoted "" is an empty text.
        options["nullValue"] = "\u0000"
    else:
        # An empty text is written as "" so that it reads back as text, not NULL.
        options["emptyValue"] = '""'
    return options


def _lines(df: DataFrame, sep: str) -> DataFrame:
    """One header line, then the rows as CSV lines in the order of their partitions."""
    options = {k: v for k, v in csv_options(sep).items() if k not in ("header", "encoding")}
    names = df.sparkSession.createDataFrame([tuple(df.columns)], ", ".join(f"_{i} string" for i in range(len(df.columns)))).coalesce(1)
    return names.select(F.to_csv(F.struct("*"), options).alias("value")).union(df.select(F.to_csv(F.struct("*"), options).alias("value")))


def export_csv(df: DataFrame, path: str, sep: str = ",", newest_first_by: str | None = None,
               single_file: bool = False) -> None:
    """Write ``df`` as CSV part files under the new folder ``path``; together, in order of their names, they are one file.

    The first part begins with the only header line.
    With ``newest_first_by`` the rows are globally sorted by that column
    descending, NULLs last: Spark range-partitions on the column, so part
    files are in order and each is sorted.  ``single_file`` merges the parts
    into one file (one writer task; only for outputs known to be small).
    """
    out = df
    if newest_first_by:
        out = out.orderBy(F.col(newest_first_by).desc_nulls_last())
    out = _lines(out, sep)
    if single_file:
        out = out.coalesce(1)
    out.write.mode("errorifexists").text(path)


def read_export(spark: SparkSession, path: str, schema: str, sep: str = ",") -> DataFrame:
    """Read an export back with the given schema; malformed rows fail the read."""
    fields = spark.createDataFrame([], schema).schema.fields
    texts = (spark.read.options(**csv_options(sep, reading=True)).option("header", "false").option("multiLine", "true")
             .option("mode", "FAILFAST").schema(", ".join(f"`{f.name}` string" for f in fields)).csv(path))
    # Only one of the files has the header line, so it is left out as a row.
    header = F.struct(*[F.lit(f.name) for f in fields])
    rows = texts.where(~F.struct(*texts.columns).eqNullSafe(header))
    return rows.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in fields])
