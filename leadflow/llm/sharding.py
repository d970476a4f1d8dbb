"""Shards of bounded size by extendible hashing.

A document's key is the hash of its id and text.  All documents begin in one bucket.
A bucket over the byte limit is split by the next bit of its keys, others stay, so the
directory is deep only where there is much data.  A shard is named by its bits: ``s`` is
everything, ``s0`` and ``s1`` its halves, and so on.

The sizes of buckets on several next levels come from one aggregation over fine cells,
and each further round looks only at buckets that are still too large.

A document over the limit gets a shard of its own.  Exact repeats of a row have one key
and stay together, whatever their size.  Null texts have no bytes; null ids are fine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.llm.frames import cut, small_side
from leadflow.session import run_id

KEY_BITS = 64
MORE_BITS = 8  # levels that a further round looks at
FINE_BITS = 3  # levels of the first round below an even split


def _prefix(key: str, bits: int) -> Column:
    """The first ``bits`` (at least 1) of a hash."""
    return F.shiftrightunsigned(key, KEY_BITS - bits)


def _name(prefix: str, bits: str) -> Column:
    return F.concat(F.lit("s"), F.when(F.col(bits) > 0, F.lpad(F.bin(prefix), F.col(bits), "0")).otherwise(""))


def _round(sizes: DataFrame, begin: int, end: int, limit: int) -> DataFrame:
    """``cell`` (the first ``end`` bits) and ``shard``, null where a bucket of ``end`` bits is still too large.

    ``sizes`` holds the keys and bytes of buckets of ``begin`` bits that are too large, or everything.
    """
    cells = sizes.groupBy(_prefix("key", end).alias("cell")).agg(F.sum("bytes").alias("bytes"), F.min("key").alias("low"), F.max("key").alias("high"))
    levels = cells.withColumn("bits", F.explode(F.sequence(F.lit(begin), F.lit(end))))
    # A shift by 63 and one more, as a shift by all 64 bits shifts by none.
    levels = levels.withColumn("prefix", F.expr(f"shiftrightunsigned(shiftrightunsigned(cell, greatest({end} - bits - 1, 0)), int({end} > bits))"))
    buckets = levels.groupBy("bits", "prefix").agg(F.sum("bytes").alias("bytes"), F.min("low").alias("low"), F.max("high").alias("high"))
    fit = buckets.where((F.col("bytes") <= limit) | (F.col("low") == F.col("high"))).select("bits", "prefix")
    first = levels.join(fit, ["bits", "prefix"]).groupBy("cell").agg(F.min_by(_name("prefix", "bits"), "bits").alias("shard"))
    return cells.select("cell").join(first, "cell", "left")


def assign_shards(docs: DataFrame, max_bytes: int) -> DataFrame:
    """``docs`` with the column ``shard``, which replaces one of that name."""
    rows = docs.select(F.struct(*[c for c in docs.columns if c != "shard"]).alias("row"), F.xxhash64("doc_id", "text").alias("key"))
    sizes = cut(docs.select(F.xxhash64("doc_id", "text").alias("key"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("bytes")))
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    begin, end = 0, min((total // max_bytes).bit_length() + FINE_BITS, KEY_BITS)
    found = []
    while begin < end:
        cells = cut(_round(sizes, begin, end, max_bytes)).toDF(f"cell_{end}", f"shard_{end}")
        rows = rows.withColumn(f"cell_{end}", _prefix("key", end)).join(small_side(cells), f"cell_{end}", "left")
        found.append(f"shard_{end}")
        large = cells.where(F.col(found[-1]).isNull())
        if large.isEmpty():
            break
        sizes = sizes.withColumn(f"cell_{end}", _prefix("key", end)).join(small_side(large), f"cell_{end}", "left_semi").select("key", "bytes")
        begin, end = end, min(end + MORE_BITS, KEY_BITS)
    return rows.select("row.*", F.coalesce(*found).alias("shard"))


def write_shards(docs: DataFrame, max_bytes: int, folder: str) -> str:
    """Write ``docs`` as Parquet under a new subfolder of ``folder``, one partition for each shard, and return the subfolder."""
    target = f"{folder.rstrip('/')}/shards_{run_id()}"
    sharded = assign_shards(docs, max_bytes).select(*[c for c in docs.columns if c != "shard"], "shard")
    sharded.repartition("shard").write.partitionBy("shard").parquet(target)
    return target
