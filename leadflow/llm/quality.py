"""Document quality by regularised quadratic discriminant analysis of text statistics.

Each class of labelled documents is a normal distribution over transformed
statistics of whole texts (lengths, shares of character kinds, repetition).  Its
covariance is shrunk towards its diagonal.  A document's score comes from the
difference of its log densities under the good and the poor class.

A null text counts as empty.  The score of an empty text comes from the same rule.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.llm.frames import labelled_sample, text_bytes, text_slices
from leadflow.llm.words import hash_runs, hash_words

SAMPLE_PER_LABEL = 5000  # labelled documents that a class is learnt from, at most
SHRINKAGE = 0.1

_KINDS = np.zeros(256, np.uint8)  # 0: other ASCII signs
_KINDS[ord("a") : ord("z") + 1] = 1
_KINDS[ord("A") : ord("Z") + 1] = 2
_KINDS[ord("0") : ord("9") + 1] = 3
_KINDS[[0x20, *range(0x09, 0x0E)]] = 4
_KINDS[[ord("."), ord(","), ord("'"), ord("-")]] = 5
_KINDS[128:] = 6
_N_KINDS = 7

# Every text is judged as if this much ordinary prose came before it, so that a short
# text is not taken for a poor one by a chance share: bytes of each kind, and words.
_PROSE = np.array([0, 160, 4, 0, 32, 4, 0])
_PROSE_WORDS = 32


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of transformed statistics for each text."""
    data, bounds = text_bytes(texts)
    words = hash_words(data, bounds)
    pairs = hash_runs(words.hashes, 2)
    rows = np.zeros((len(texts), _N_KINDS + 6))
    for i, (begin, end) in enumerate(zip(bounds[:-1], bounds[1:])):
        kinds = np.bincount(_KINDS[data[begin:end]], minlength=_N_KINDS)
        own = words.of(i)
        count = len(own) + _PROSE_WORDS
        _, times = np.unique(own, return_counts=True)
        follow = pairs[words.first[i] : max(words.first[i + 1] - 1, words.first[i])]
        rows[i, :_N_KINDS] = np.sqrt((kinds + _PROSE) / (end - begin + _PROSE.sum()))
        rows[i, _N_KINDS:] = (
            np.log1p(len(own)),
            np.log1p((end - begin - kinds[4] + 5 * _PROSE_WORDS) / count),
            (len(times) + 0.8 * _PROSE_WORDS) / count,
            np.sqrt((times.max(initial=0) + 1) / count),
            (len(np.unique(follow)) + _PROSE_WORDS) / (len(follow) + _PROSE_WORDS),
            np.log1p(100 * np.count_nonzero(data[begin:end] == 0x0A) / count),
        )
    return rows


@dataclass
class QualityModel:
    """Mean, inverse Cholesky factor of the covariance, and its log determinant, for the poor and the good class."""

    classes: list[tuple[np.ndarray, np.ndarray, float]]

    def score(self, rows: np.ndarray) -> np.ndarray:
        """0 to 1; higher: more like the good class. 0.5 everywhere if a class had no examples."""
        if len(self.classes) < 2:
            return np.full(len(rows), 0.5)
        poor, good = (-0.5 * (((rows - mean) @ factor.T) ** 2).sum(axis=1) - 0.5 * log_det for mean, factor, log_det in self.classes)
        return 1 / (1 + np.exp(np.clip(poor - good, -500, 500)))


def _fit_class(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    centred = rows - rows.mean(axis=0)
    covariance = centred.T @ centred / len(rows)
    spread = np.diag(np.diag(covariance) + 1e-4)
    cholesky = np.linalg.cholesky((1 - SHRINKAGE) * covariance + SHRINKAGE * spread + 1e-6 * np.eye(rows.shape[1]))
    return rows.mean(axis=0), np.linalg.inv(cholesky), 2 * float(np.log(np.diag(cholesky)).sum())


def _label_statistics(batches):
    for batch in text_slices(batches):
        rows = statistics(batch.column("text"))
        lists = pa.ListArray.from_arrays(np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32), rows.ravel())
        yield pa.RecordBatch.from_arrays([batch.column("label").cast(pa.int32()), lists], ["label", "statistics"])


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from ``labels`` (``doc_id``, ``quality`` 1 or 0) and the texts of those documents.

    At most ``SAMPLE_PER_LABEL`` documents of each class take part; their statistics go to the driver.
    """
    labels = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").alias("label"))
    sample = labelled_sample(docs, labels, SAMPLE_PER_LABEL).mapInArrow(_label_statistics, "label int, statistics array<double>").toPandas()
    groups = [np.stack(sample.statistics[sample.label == label]) for label in (0, 1) if (sample.label == label).any()]
    return QualityModel([_fit_class(rows) for rows in groups])


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` of each document."""

    def run(batches):
        for batch in text_slices(batches):
            scores = model.score(statistics(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, score double")


def keep_good(docs: DataFrame, model: QualityModel, least_score: float) -> DataFrame:
    """The rows of ``docs`` that score at least ``least_score``, with all their columns."""

    def run(batches):
        for batch in text_slices(batches):
            yield batch.filter(pa.array(model.score(statistics(batch.column("text"))) >= least_score))

    return docs.mapInArrow(run, docs.schema)
