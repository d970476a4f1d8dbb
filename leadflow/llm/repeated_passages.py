"""Removal of long passages that already stand in an earlier document, by relative Lempel-Ziv parsing.

Every document is parsed against the passages of all documents.  A passage counts
from ``window`` words on.

1. Blocks.  Among the ten-word runs of each window, the one with the least hash is
   its anchor.  Consecutive windows with the same anchor form a block.  Anchors
   depend on the words alone, so equal windows have equal anchors in every document.
2. Index.  All blocks are grouped by anchor and content, with the smallest document
   that holds them.  A document copies each block that a smaller one holds; copied
   blocks in a row make up a factor.
3. Factor boundaries.  Where documents share an anchor but not the whole block, a
   factor starts or ends inside the block.  There the single windows are compared,
   in the first document of each such block only.

Only blocks that documents share reach the join with the texts.  Words are runs of
characters other than ASCII white space and are compared unchanged.  Null is an
empty text.  Rows without an id are compared with nothing and stay whole.  Rows that
repeat an id are expected to repeat its text; they don't count as earlier documents
of each other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.llm.frames import cut, text_bytes, text_slices
from leadflow.llm.words import hash_runs, hash_spans, hash_words, prefix_sums

ANCHOR_WORDS = 10
_PLACE_BITS = np.uint64(30)  # words of one slice of texts; the other bits of an anchor's rank are hash
_PLACES = (np.uint64(1) << _PLACE_BITS) - np.uint64(1)


def _least_ahead(ranks: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive ranks."""
    span = 1
    while 2 * span <= width:
        ranks = np.minimum(ranks[:-span], ranks[span:])
        span *= 2
    return np.minimum(ranks[: len(ranks) - (width - span)], ranks[width - span :])


def _blocks(window: int):
    def run(batches):
        for batch in text_slices(batches):
            words = hash_words(*text_bytes(batch.column("text")))
            if len(words.hashes) < window:
                continue
            runs = hash_runs(words.hashes, ANCHOR_WORDS)
            ranks = (runs & ~_PLACES) | np.arange(len(runs), dtype=np.uint64)
            anchors = (_least_ahead(ranks, window - ANCHOR_WORDS + 1) & _PLACES).astype(np.int64)
            text = np.repeat(np.arange(batch.num_rows), np.diff(words.first))[: len(anchors)]
            whole = np.arange(len(anchors)) + window <= words.first[text + 1]
            places = np.flatnonzero(whole)
            if not len(places):
                continue
            new = np.append(True, (np.diff(anchors[places]) != 0) | (np.diff(text[places]) != 0))
            begin, last = places[new], places[np.append(new[1:], True)]
            text = text[begin]
            content = hash_spans(*prefix_sums(words.hashes), begin, last + window)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(text)),
                    pa.array((begin - words.first[text]).astype(np.int32)),
                    pa.array((last - begin + 1).astype(np.int32)),
                    pa.array(runs[anchors[begin]].view(np.int64)),
                    pa.array(content.view(np.int64)),
                ],
                ["doc_id", "begin", "windows", "anchor", "content"],
            )

    return run


def _windows(window: int):
    def run(batches):
        for batch in text_slices(batches):
            words = hash_words(*text_bytes(batch.column("text")))
            sums, powers = prefix_sums(words.hashes)
            spans = batch.column("blocks")
            text = np.repeat(np.arange(batch.num_rows), spans.value_lengths().to_numpy(zero_copy_only=False))
            begin, count, anchor = (x.to_numpy(zero_copy_only=False).astype(np.int64) for x in spans.flatten().flatten())
            first = np.repeat(np.cumsum(count) - count, count)
            place = np.arange(count.sum()) - first + np.repeat(begin, count)
            text = np.repeat(text, count)
            at = place + words.first[text]
            hashes = hash_spans(sums, powers, at, at + window)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(text)),
                    pa.array(place.astype(np.int32)),
                    pa.array(np.repeat(anchor, count).astype(np.int32)),
                    pa.array(hashes.view(np.int64)),
                ],
                ["doc_id", "begin", "anchor", "content"],
            )

    return run


def _without(batches):
    """Each text without the words of its spans, the others joined by one space."""
    for batch in text_slices(batches):
        texts, counts, removed = [], [], []
        for text, spans in zip(batch.column("text"), batch.column("spans")):
            words = (text.as_py() or "").encode().split()
            counts.append(len(words))
            if spans.is_valid:
                begin, length = (x.to_numpy(zero_copy_only=False) for x in spans.values.flatten())
                steps = np.zeros(len(words) + 1, np.int64)
                np.add.at(steps, begin, 1)
                np.add.at(steps, begin + length, -1)
                words = [word for word, depth in zip(words, np.cumsum(steps)) if not depth]
            removed.append(counts[-1] - len(words))
            texts.append(b" ".join(words))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())],
            ["doc_id", "n_words", "n_removed", "kept_text"],
        )


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept_text`` of each document.

    A word is removed if it lies in ``window`` consecutive words that also stand
    in a document with a smaller id.  All documents are judged as they came in.
    """
    if window < ANCHOR_WORDS:
        raise ValueError(f"a passage has at least {ANCHOR_WORDS} words")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = texts.where("doc_id is not null")
    schema = "doc_id long, begin int, windows int, anchor long, content long"
    blocks = known.mapInArrow(_blocks(window), schema)

    # Shared anchors and blocks are stored before the joins, which lets adaptive execution split one that very many documents hold.
    held = [F.min("doc_id").alias("holder"), F.max("doc_id").alias("last")]
    anchors = blocks.groupBy("anchor").agg(*held, (F.min("content") < F.max("content")).alias("varied"))
    anchors = cut(anchors.where("holder < last").select("anchor", "varied"))
    # Where all blocks of an anchor are equal, their content is left out as 0: the anchor alone tells them.
    blocks = blocks.join(anchors, "anchor").withColumn("content", F.when(F.col("varied"), F.col("content")).otherwise(0))
    blocks = cut(blocks.drop("varied"))
    holders = cut(blocks.groupBy("anchor", "content").agg(*held).where("holder < last").drop("last"))
    blocks = blocks.join(holders, ["anchor", "content"], "left")
    copied = blocks.where("doc_id > holder").select("doc_id", "begin", (F.col("windows") + window - 1).alias("words"))

    # The texts are shuffled once: this join and the last one below read the same exchange.
    partial = blocks.where("content <> 0 and doc_id = coalesce(holder, doc_id)").withColumn("anchor", F.shiftright("anchor", 32).cast("int"))
    partial = partial.groupBy("doc_id").agg(F.collect_list(F.struct("begin", "windows", "anchor")).alias("blocks"))
    windows = known.join(partial, "doc_id").mapInArrow(_windows(window), "doc_id long, begin int, anchor int, content long")
    first = windows.groupBy("anchor", "content").agg(*held).where("holder < last")
    single = windows.join(first, ["anchor", "content"]).where("doc_id > holder").select("doc_id", "begin", F.lit(window).alias("words"))

    spans = copied.union(single).groupBy("doc_id").agg(F.collect_list(F.struct("begin", "words")).alias("spans"))
    result = "doc_id long, n_words long, n_removed long, kept_text string"
    unknown = texts.where("doc_id is null").withColumn("spans", F.lit(None).cast(spans.schema["spans"].dataType))
    # The two parts are put together last: a union before would keep the join from reading the exchange above.
    return known.join(spans, "doc_id", "left").mapInArrow(_without, result).union(unknown.mapInArrow(_without, result))
