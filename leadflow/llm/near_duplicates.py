"""Near-duplicate documents: MinHash bands find candidates, full shingle sets confirm them, components group them.

1. Each document becomes the set of its ``words_per_shingle``-word shingles (white
   space separates words, A-Z read as a-z; a shorter text is one shingle) and a
   signature: the least value of each of 128 universal hash functions over the set.
2. Documents with equal sets form a class; its smallest id stands for it.
3. Classes that agree in a band of 4 signature values share a bucket.  Each member
   is compared with the smallest of its bucket, if their signatures agree in two bands,
   by their full sets.  Components are formed of the links found.
4. Documents around one smallest member can then still be in different components.
   Those outside the largest are compared with all the others by an index of their
   shingles, in blocks of bounded size, and a link counts if it joins two components.

So a group of copies costs one comparison for each member and those of its few outliers,
no pairs within the group are written out, and no link that matters is passed over but
those that share no bucket: a pair at a similarity of 0.8 has a chance of 1e-6 of that.

Null and empty texts have no shingles and are linked with nothing.  Rows that
repeat an id are judged as one document and each get its result.  Rows without an
id are compared with nothing and kept.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.llm.components import components
from leadflow.llm.frames import cut, key_runs, small_side, text_bytes, text_slices
from leadflow.llm.words import hash_runs, hash_words, mix

BANDS, ROWS = 32, 4
_random = np.random.default_rng(7)
_FACTORS = _random.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _random.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32)
_BAND_FACTORS = _random.integers(0, 1 << 63, (BANDS, ROWS), dtype=np.uint64) | np.uint64(1)
_BAND_SHIFTS = _random.integers(0, 1 << 63, BANDS, dtype=np.uint64)
LEAST_PERCENT = 55  # less similar pairs too often share no band
_BLOCK = 4096  # shingles hashed at once
OUTLIERS, COMPARED = 1024, 8192  # documents of a group that one step holds, and that it compares them with

SIGNATURES = "doc_id long, n_shingles long, digest_a long, digest_b long, bands array<long>"


def shingle_sets(texts: pa.Array, words_per_shingle: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words = hash_words(*text_bytes(texts), lower=True)
    runs = hash_runs(words.hashes, words_per_shingle)
    for begin, end in zip(words.first[:-1], words.first[1:]):
        count = end - begin
        if count >= words_per_shingle:
            yield np.unique(runs[begin : end - words_per_shingle + 1])
        else:
            yield hash_runs(words.hashes[begin:end], count) if count else np.zeros(0, np.uint64)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a set that isn't empty."""
    keys = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_FACTORS), np.iinfo(np.uint32).max, np.uint32)
    for i in range(0, len(keys), _BLOCK):
        values = np.multiply.outer(_FACTORS, keys[i : i + _BLOCK])
        values += _SHIFTS[:, None]
        np.minimum(least, values.min(axis=1), out=least)
    return least


def _signatures(words_per_shingle: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches):
        for batch in text_slices(batches):
            counts, digests = np.zeros(batch.num_rows, np.int64), np.zeros((2, batch.num_rows), np.uint64)
            least = np.zeros((batch.num_rows, BANDS, ROWS), np.uint64)
            for i, shingles in enumerate(shingle_sets(batch.column("text"), words_per_shingle)):
                counts[i] = len(shingles)
                if len(shingles):
                    digests[:, i] = shingles.sum(), mix(shingles).sum()
                    least[i] = signature(shingles).reshape(BANDS, ROWS)
            bands = mix((least * _BAND_FACTORS).sum(axis=2) + _BAND_SHIFTS).view(np.int64)
            arrays = pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32), bands.ravel())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts), *map(pa.array, digests.view(np.int64)), arrays],
                ["doc_id", "n_shingles", "digest_a", "digest_b", "bands"],
            )

    return run


def _similar(words_per_shingle: int, percent: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches):
        for batch in text_slices(text_slices(batches, "text_a"), "text_b"):
            sets = zip(shingle_sets(batch.column("text_a"), words_per_shingle), shingle_sets(batch.column("text_b"), words_per_shingle))
            links = []
            for x, y in sets:
                shared = len(np.intersect1d(x, y, assume_unique=True))
                links.append(shared > 0 and 100 * shared >= percent * (len(x) + len(y) - shared))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(links, pa.bool_()))

    return run


def _confirmed(pairs: DataFrame, classes: DataFrame, texts: DataFrame, words_per_shingle: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose signatures agree in two bands and whose full sets are similar enough."""
    bands = classes.select(F.col("class_id").alias("a"), F.col("bands").alias("bands_a"))
    near = (
        pairs.join(bands, "a").join(bands.toDF("b", "bands_b"), "b")
        .where(F.size(F.array_intersect("bands_a", "bands_b")) >= 2).select("a", "b")
    )
    both = near.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return both.mapInArrow(_similar(words_per_shingle, percent), "a long, b long")


def near_duplicates(docs: DataFrame, words_per_shingle: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` (the smallest id reachable over links) and ``kept`` for each row of ``docs``.

    Documents are linked when their sets share at least ``percent`` hundredths of their union.
    """
    if percent < LEAST_PERCENT:
        raise ValueError(f"the bands find pairs from a similarity of {LEAST_PERCENT}% on")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = cut(texts.mapInArrow(_signatures(words_per_shingle), SIGNATURES))
    digest = ["n_shingles", "digest_a", "digest_b"]
    classes = cut(signed.where("n_shingles > 0 and doc_id is not null").groupBy(*digest).agg(F.min("doc_id").alias("class_id"), F.first("bands").alias("bands")))

    members = classes.select("class_id", F.explode("bands").alias("band"))
    buckets = members.groupBy("band").agg(F.min("class_id").alias("first"), F.max("class_id").alias("last")).where("first < last")
    stars = members.join(buckets, "band").where("class_id <> first")
    stars = cut(stars.select(F.col("class_id").alias("a"), F.col("first").alias("b")).distinct())
    links = cut(_confirmed(stars, classes, texts, words_per_shingle, percent))

    more = _links_of_outliers(stars, components(links), texts, words_per_shingle, percent)
    found = components(links.union(more))

    class_of = classes.select(*digest, "class_id").join(found.withColumnRenamed("node", "class_id"), "class_id", "left")
    class_of = class_of.select(*digest, F.coalesce("component", "class_id").alias("component_id"))
    return (
        signed.drop("bands").join(class_of, digest, "left")
        .select("doc_id", "n_shingles", F.expr("if(doc_id is null, null, coalesce(component_id, doc_id))").alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


class Outliers:
    """An index of shingle sets that tells which of them a further set is similar to."""

    def __init__(self, ids: list[int], parts: list[int], sets: list[np.ndarray]):
        self.ids, self.parts, self.sizes = ids, parts, np.array([len(x) for x in sets])
        shingles, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), self.sizes)
        order = np.argsort(shingles, kind="stable")
        self.owners = owners[order]
        self.shingles, self.first = np.unique(shingles[order], return_index=True)
        self.first = np.append(self.first, len(shingles))

    def similar(self, shingles: np.ndarray, percent: int) -> np.ndarray:
        place = np.minimum(np.searchsorted(self.shingles, shingles), len(self.shingles) - 1)
        place = place[self.shingles[place] == shingles]
        counts = self.first[place + 1] - self.first[place]
        at = np.arange(counts.sum()) + np.repeat(self.first[place] - np.cumsum(counts) + counts, counts)
        shared = np.bincount(self.owners[at], minlength=len(self.sizes))
        return np.flatnonzero((shared > 0) & (100 * shared >= percent * (self.sizes + len(shingles) - shared)))


def _joining_links(words_per_shingle: int, percent: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links that join components; in each group, outliers come before the documents to compare them with."""

    def run(batches):
        group, held, index, joined = None, [], None, {}

        def top(part: int) -> int:
            while part in joined:
                part = joined[part]
            return part

        for (*key, is_outlier), rows in key_runs(text_slices(batches), ["pivot", "block", "slice", "is_outlier"]):
            if key != group:
                group, held, index, joined = key, [], None, {}
            documents = zip(rows.column("doc_id").to_pylist(), rows.column("component").to_pylist(), shingle_sets(rows.column("text"), words_per_shingle))
            if is_outlier:
                held += documents
                continue
            if not held:
                continue
            index = index or Outliers(*map(list, zip(*held)))
            links = []
            for doc_id, part, shingles in documents:
                for i in index.similar(shingles, percent):
                    if top(part) != top(index.parts[i]):
                        joined[top(part)] = top(index.parts[i])
                        links.append((doc_id, index.ids[i]))
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["a", "b"])

    return run


def _links_of_outliers(stars: DataFrame, found: DataFrame, texts: DataFrame, words_per_shingle: int, percent: int) -> DataFrame:
    """Links between documents around the same smallest member (``stars``: a around b) that are in different components."""
    around = stars.select(F.col("b").alias("pivot"), F.col("a").alias("doc_id"))
    around = around.union(stars.select("b", "b").distinct())
    around = around.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    around = cut(around.select("pivot", "doc_id", F.coalesce("component", "doc_id").alias("component")))
    parts = around.groupBy("pivot", "component").agg(F.count("*").alias("size"))
    groups = parts.groupBy("pivot").agg(
        F.max_by("component", F.struct("size", "component")).alias("largest"), F.max("size").alias("most"), F.sum("size").alias("all")
    )
    groups = groups.where("all > most").select(
        "pivot", "largest", F.expr(f"(all - most) div {OUTLIERS} + 1").alias("blocks"), F.expr(f"all div {COMPARED} + 1").alias("slices")
    )
    rows = around.join(groups, "pivot").withColumn("hash", F.xxhash64("doc_id"))
    every, own = (lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))), (lambda n: F.pmod("hash", n))
    outliers = rows.where("component <> largest").withColumn("block", own("blocks")).withColumn("slice", every("slices"))
    others = rows.withColumn("slice", own("slices")).withColumn("block", every("blocks"))
    columns = ["pivot", "block", "slice", "doc_id", "component"]
    dealt = outliers.select(*columns, F.lit(True).alias("is_outlier")).union(others.select(*columns, F.lit(False)))
    keys = ["pivot", "block", "slice"]
    dealt = dealt.join(texts, "doc_id").repartition(*keys).sortWithinPartitions(*keys, F.desc("is_outlier"))
    return dealt.mapInArrow(_joining_links(words_per_shingle, percent), "a long, b long")


def without_near_duplicates(docs: DataFrame, words_per_shingle: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` but for near copies of a document with a smaller id.

    Of rows that repeat an id with its text one stays, and of those without an id one for each text.
    """
    judged = near_duplicates(docs, words_per_shingle, percent)
    kept = docs.join(judged.where("not kept").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
    # Only repeated rows are gathered to drop all but one; the others stay where they are.
    key = F.struct(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.md5(F.coalesce("text", F.lit(""))))
    again = small_side(cut(docs.groupBy(key.alias("again")).count().where("count > 1").select("again")))
    single = kept.join(again, key == F.col("again"), "left_anti")
    return single.union(kept.join(again, key == F.col("again")).dropDuplicates(["again"]).select(docs.columns))
