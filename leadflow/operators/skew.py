"""Helpers that keep hot groups from landing whole in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Copies generated by one row of a collapsed group in one task.
CHUNK = 65536


def replicate(df: DataFrame, count: str, chunk: int = CHUNK) -> DataFrame:
    """Expand each row into ``count`` identical rows (none when the count is 0 or less).

    This is the inverse of collapsing copies with a count: tables are
    aggregated map-side to (row, count) so a group of copies never travels
    whole, and only the output is expanded again.  Counts are cut into chunks
    that are spread over the cluster before expansion, so one huge group is
    generated by many tasks, never as one giant array.
    """
    cols = [c for c in df.columns if c != count]
    n = F.col(count).cast("long")
    starts = F.sequence(F.lit(0).cast("long"), n - 1, F.lit(chunk).cast("long"))
    chunks = df.where(n > 0).select(*cols, n.alias("_n"), F.explode(starts).alias("_start")).repartition("_start", *cols)
    copies = F.sequence(F.lit(1).cast("long"), F.least(F.lit(chunk).cast("long"), F.col("_n") - F.col("_start")))
    return chunks.select(*cols, F.explode(copies).alias("_copy")).select(*cols)
