"""Language of a text by its nearest centroid among n-gram vectors.

A text becomes a vector of its letter trigrams (UTF-8 bytes, A-Z read as a-z, other
ASCII signs as one space), hashed to ``DIMENSIONS``, damped by the logarithm,
weighted by inverse document frequency and scaled to length 1.  Each language has
several centroids, found by clustering its example texts.  The language of the
centroid with the largest cosine wins, the first in the alphabet on a tie.

A text that is null or has no letter is ``und``.  So is every text if there are no examples.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.llm.frames import labelled_sample, text_bytes, text_slices

DIMENSIONS = 4096
SAMPLE_PER_LANGUAGE = 300  # example texts of a language, at most
CENTROIDS = 3
SHARPNESS = 25.0  # how fast the score rises with the lead over other languages

_LETTERS = np.arange(256, dtype=np.uint32)
_LETTERS[:128] = 32
_LETTERS[ord("a") : ord("z") + 1] = _LETTERS[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


def trigram_counts(texts: pa.Array) -> np.ndarray:
    """Counts of hashed trigrams, one row for each text."""
    data, bounds = text_bytes(texts)
    codes = _LETTERS[data]
    keys = (codes[:-2] << 16) | (codes[1:-1] << 8) | codes[2:]
    places = (keys * np.uint32(2654435769)) >> np.uint32(20)
    places[keys == 0x202020] = 0
    counts = np.zeros((len(texts), DIMENSIONS), np.float32)
    for i, (begin, end) in enumerate(zip(bounds[:-1], bounds[1:])):
        if end - begin > 2:
            counts[i] = np.bincount(places[begin : end - 2], minlength=DIMENSIONS)
    counts[:, 0] = 0
    return counts


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _cluster(rows: np.ndarray, count: int) -> np.ndarray:
    """Centroids of unit vectors by k-means on cosines, begun from vectors far apart."""
    centroids = _unit(rows.mean(axis=0, keepdims=True))
    while len(centroids) < min(count, len(rows)):
        centroids = np.vstack([centroids, rows[np.argmin((rows @ centroids.T).max(axis=1))]])
    for _ in range(10):
        nearest = np.argmax(rows @ centroids.T, axis=1)
        centroids = _unit(np.stack([rows[nearest == j].mean(axis=0) for j in np.unique(nearest)]))
    return centroids


@dataclass
class LanguageModel:
    languages: list[str]  # sorted
    weights: np.ndarray  # inverse document frequency of each dimension
    centroids: np.ndarray
    owner: np.ndarray  # place in ``languages`` for each centroid

    def similarity(self, counts: np.ndarray) -> np.ndarray:
        """The largest cosine to a centroid of each language."""
        cosines = _unit(np.log1p(counts) * self.weights) @ self.centroids.T
        return np.stack([cosines[:, self.owner == j].max(axis=1) for j in range(len(self.languages))], axis=1)


def _examples(batches):
    """Trigram counts as sparse lists, to keep what goes to the driver small."""
    for batch in text_slices(batches):
        counts = trigram_counts(batch.column("text"))
        places = [np.flatnonzero(row) for row in counts]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("label"),
                pa.array(places, pa.list_(pa.int32())),
                pa.array([row[at] for row, at in zip(counts, places)], pa.list_(pa.float32())),
            ],
            ["label", "places", "counts"],
        )


def fit_languages(docs: DataFrame) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of at most ``SAMPLE_PER_LANGUAGE`` rows for each non-null ``lang``."""
    labels = docs.select("doc_id", F.col("lang").alias("label"))
    sample = labelled_sample(docs, labels, SAMPLE_PER_LANGUAGE)
    sample = sample.mapInArrow(_examples, "label string, places array<int>, counts array<float>").toPandas()
    sample = sample[sample.places.map(len) > 0]
    seen = np.bincount(np.concatenate([np.zeros(0, np.int64), *sample.places]).astype(np.int64), minlength=DIMENSIONS)
    weights = (np.log((1 + len(sample)) / (1 + seen)) + 0.1).astype(np.float32)
    languages, centroids, owner = sorted(sample.label.unique()), [np.zeros((0, DIMENSIONS), np.float32)], []
    for j, language in enumerate(languages):
        own = sample[sample.label == language]
        rows = np.zeros((len(own), DIMENSIONS), np.float32)
        for row, places, counts in zip(rows, own.places, own.counts):
            row[places] = np.log1p(counts)
        centroids.append(_cluster(_unit(rows * weights), CENTROIDS))
        owner += [j] * len(centroids[-1])
    return LanguageModel(languages, weights, np.vstack(centroids), np.array(owner, np.int64))


def detect_language(docs: DataFrame, model: LanguageModel, least_similarity: float = 0.1) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (0 to 1: lead over the other languages) and ``rejected`` for each document.

    ``rejected`` marks texts whose cosine to every centroid is under ``least_similarity``:
    none of the known languages may be theirs, though ``lang_pred`` names the nearest.
    """

    def run(batches):
        for batch in text_slices(batches):
            letters = np.array([any(map(str.isalpha, text.as_py() or "")) for text in batch.column("text")], bool)
            languages, score, rejected = np.full(batch.num_rows, "und", object), np.zeros(batch.num_rows), np.ones(batch.num_rows, bool)
            if len(model.languages) and letters.any():
                near = model.similarity(trigram_counts(batch.column("text")))
                best = near.max(axis=1)
                share = 1 / np.exp(SHARPNESS * (near - best[:, None])).sum(axis=1)
                languages[letters] = np.array(model.languages, object)[near.argmax(axis=1)][letters]
                score, rejected = np.where(letters, share, 0), ~letters | (best < least_similarity)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(languages, pa.string()), pa.array(score.astype(float)), pa.array(rejected)],
                ["doc_id", "lang_pred", "score", "rejected"],
            )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(run, "doc_id long, lang_pred string, score double, rejected boolean")
