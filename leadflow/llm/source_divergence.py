"""How far the sources of a language differ in the words they use.

A text becomes words in one pass over its bytes: a translation table lowers A-Z and turns every
other ASCII sign into a space, so that splitting at spaces leaves runs of letters and non-ASCII
bytes.  A counter for each document gives its terms and their numbers; they are added up in the
task, so only one row for each term, source and task's share is shuffled.

A language keeps the terms that enough of its documents have.  Every source, and the language as a
whole, gives a kept term the smoothed share 1 + floor(10^9 (count + 5) / (N + 5 V)), with N its
occurrences of all V kept terms.  All arithmetic is on whole numbers.

Null text, language and source are empty texts.  A source without any kept term still takes part,
with equal shares.  An empty table gives no rows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadflow.llm.frames import cut

WORD_BYTES = bytes(sign + 32 if 65 <= sign <= 90 else sign if 97 <= sign <= 122 or sign >= 128 else 32 for sign in range(256))
SPLIT_BYTES = 1 << 20  # text split at once
KEPT_TERMS = 300_000  # terms that a task adds up before it hands them on
MATRIX_CELLS = 1 << 20  # sources times terms compared at once
PRIOR = 5
SCALE = 1_000_000_000
SHARES = "bigint(1 + (cast({count} + {prior} as decimal(20, 0)) * {scale}L) div (cast({total} as decimal(20, 0)) + {prior}L * terms))"


def words(text: str) -> Iterator[list[bytes]]:
    """The words of a text, in lists of bounded size."""
    signs = text.encode().translate(WORD_BYTES)
    start = 0
    while start < len(signs):
        stop = signs.find(b" ", start + SPLIT_BYTES)
        stop = len(signs) if stop < 0 else stop
        yield signs[start:stop].split()
        start = stop


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term, and documents with it, for the sources in a task; an empty term stands for the source itself."""
    occurrences, documents = {}, {}

    def rows():
        for (lang, source), counts in occurrences.items():
            terms = list(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(terms)), pa.array([source] * len(terms)), pa.array(terms, pa.binary()).cast(pa.string()),
                 pa.array(counts.values(), pa.int64()), pa.array(map(documents[lang, source].__getitem__, terms), pa.int64())],
                ["lang", "source", "term", "n", "docs"],
            )

    for batch in batches:
        for lang, source, text in zip(*(batch.column(name).to_pylist() for name in ("lang", "source", "text"))):
            own = Counter()
            for some in words(text):
                own.update(some)
            own[b""] = 0
            counts = occurrences.setdefault((lang, source), Counter())
            counts.update(own)
            documents.setdefault((lang, source), Counter()).update(own.keys())
        if sum(map(len, occurrences.values())) > KEPT_TERMS:
            yield from rows()
            occurrences, documents = {}, {}
    yield from rows()


def _distances(key: tuple, shares: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
    """Sums of absolute differences over one part of a language's terms, for all pairs of its sources."""
    terms, names = pd.factorize(shares["term"]), sources["source"].to_numpy()
    table = np.repeat(sources["absent"].to_numpy(np.int64)[:, None], len(terms[1]), axis=1)
    table[pd.Index(names).get_indexer(shares["source"]), terms[0]] = shares["share"]
    sums = np.stack([np.abs(table - own).sum(axis=1) for own in table]) if len(names) else np.zeros((0, 0), np.int64)
    return pd.DataFrame({"lang": key[0], "source": np.repeat(names, len(names)), "item": np.tile(names, len(names)), "value": sums.ravel()})


def compare_sources(docs: DataFrame, min_documents: int = 30, top_terms: int = 50) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` for each source of each language.

    Part ``pair`` has a row for each other source, with the sum of the differences of their shares over all
    kept terms.  Part ``term`` has the ``top_terms`` terms that the source uses most above its language.
    Ranks count from 1, the largest value first, equal ones in order of their bytes.
    """
    rows = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = rows.mapInArrow(_count, "lang string, source string, term string, n long, docs long")
    counts = cut(counts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))

    of_term = Window.partitionBy("lang", "term")
    kept = counts.where("term <> ''").withColumns({"in_docs": F.sum("docs").over(of_term), "in_lang": F.sum("n").over(of_term)})
    kept = cut(kept.where(F.col("in_docs") >= min_documents).select("lang", "source", "term", "n", "in_lang"))
    langs = kept.groupBy("lang").agg(F.count_distinct("term").alias("terms"), F.sum("n").alias("lang_total"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = counts.where("term = ''").select("lang", "source").join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    sources = sources.fillna(0, ["total", "terms", "lang_total"])

    def share(count: str, total: str):
        return F.expr(SHARES.format(count=count, total=total, prior=PRIOR, scale=SCALE))

    members = F.count("*").over(Window.partitionBy("lang"))
    sources = sources.withColumns({"parts": F.ceil(F.col("terms") * members / MATRIX_CELLS), "absent": F.when(F.col("terms") > 0, share("0", "total"))})
    sources = cut(sources)
    shares = kept.join(sources, ["lang", "source"]).withColumns({"share": share("n", "total"), "usual": share("in_lang", "lang_total")})

    terms = shares.where("share > usual").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("share") - F.col("usual")).alias("value"))
    apart = shares.select("lang", "source", "term", "share", F.pmod(F.xxhash64("term"), "parts").alias("part")).groupBy("lang", "part")
    everywhere = sources.where("terms > 0").select("lang", "source", "absent", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    pairs = apart.cogroup(everywhere.toDF("lang", "source", "absent", "part").groupBy("lang", "part")).applyInPandas(_distances, "lang string, source string, item string, value long")
    # Languages without kept terms have their pairs too, at no distance.
    others = sources.where("terms = 0").select("lang", "source")
    none = others.join(others.withColumnRenamed("source", "item"), "lang").select("lang", "source", "item", F.lit(0).cast("long").alias("value"))
    pairs = pairs.union(none).where("source <> item").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value")

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    rank = F.row_number().over(order).alias("rank")
    return pairs.select("*", rank).union(terms.select("*", rank).where(F.col("rank") <= top_terms))
