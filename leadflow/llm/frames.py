"""Helpers shared by the corpus jobs: cutting lineage, and reading text columns inside tasks."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

import leadflow
from leadflow.session import shared_folder

# Text and rows handled at once inside a task. A longer text is handled alone.
SLICE_BYTES = 4 << 20
SLICE_ROWS = 2048

BROADCAST_ROWS = 50_000


def show_library(spark: SparkSession) -> None:
    """Let Python workers find this library where the driver has it, unless they have it installed."""
    root = str(Path(leadflow.__file__).resolve().parent.parent)
    environment = spark.sparkContext.environment
    paths = environment.get("PYTHONPATH", "").split(os.pathsep)
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join(filter(None, [*paths, root]))


def cut(df: DataFrame) -> DataFrame:
    """Write ``df`` to the cluster's checkpoint folder and return it without its lineage."""
    spark = df.sparkSession
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_folder(spark))
    return df.checkpoint()


def small_side(df: DataFrame) -> DataFrame:
    """``df``, a stored table of a few short columns, marked for broadcast if it has at most ``BROADCAST_ROWS`` rows."""
    return F.broadcast(df) if df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else df


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``limit`` bytes of text and ``SLICE_ROWS`` rows, or of one row."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(lengths.to_numpy(zero_copy_only=False), dtype=np.int64)
        start, done = 0, 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(ends, done + limit, side="right")))
            stop = min(stop, start + SLICE_ROWS)
            yield batch.slice(start, stop - start)
            start, done = stop, int(ends[stop - 1])


def key_runs(batches: Iterable[pa.RecordBatch], columns: list[str]) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Parts of the batches whose rows are equal in ``columns``, each with those values."""
    for batch in batches:
        keys = list(zip(*(batch.column(name).to_pylist() for name in columns)))
        cuts = [0, *(i for i in range(1, len(keys)) if keys[i] != keys[i - 1]), len(keys)]
        for begin, end in zip(cuts[:-1], cuts[1:]):
            if begin < end:
                yield keys[begin], batch.slice(begin, end - begin)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts of a column, and where each text starts in them, with the end last. Null is empty."""
    texts = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    if len(texts) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int) -> DataFrame:
    """``label`` and ``text`` of at most ``per_label`` documents for each label.

    ``labels`` has ``doc_id`` and ``label``.  The documents with the least hashes
    of their ids among a share of all are taken, so the sample is the same on every run.
    """
    labels = labels.where("doc_id is not null and label is not null").select("doc_id", "label")
    counts = small_side(cut(labels.groupBy("label").count()))
    # About twice the documents needed pass this test, so that no task has to sort all of a common label.
    part = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(1 << 30) * F.col("count") < 2 * per_label + 100
    order = Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = labels.join(counts, "label").where(part).withColumn("place", F.row_number().over(order))
    chosen = chosen.where(F.col("place") <= per_label).select("doc_id", "label")
    # At most per_label rows of two columns for each label, so the broadcast is small.
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "text")
