"""License notices, source mixing and sharding on small invented rows."""

import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from leadflow.llm.licenses import PHRASES, scan_licenses
from leadflow.llm.mixing import mix_sources
from leadflow.llm.sharding import assign_shards, write_shards


def test_license_places_and_labels(spark):
    texts = [
        None, "", "nothing here", "The MIT-License, and mit license again", "GNU Lesser General Public License v2.1",
        "SPDX-License-Identifier: BSD-3-Clause", "see Apache  License; mitlicense; ümit license", "MIT License " * 500,
    ]
    rows = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        places = {label: [j for j in range(len(words)) if words[j : j + len(p.split())] == p.split()] for label, p in PHRASES.items()}
        every = sum(places.values(), [])
        expected = (len(words), len(every), min(every, default=None), max(every, default=None), ",".join(sorted(k for k, v in places.items() if v)))
        assert tuple(rows[i])[1:6] == expected
    assert [rows[i].labels for i in (2, 3, 5)] == ["", "mit", "bsd-3-clause"]
    assert rows[4].labels == "gpl,lgpl-2.1"  # the phrase keeps its label; the rules find the lesser licence only
    assert rows[2].score == 0 and rows[5].score == 1


@pytest.fixture
def docs(spark):
    rows = [(i, "w " * (i % 50), ["big", "big", "big", "small", None][i % 5], "x") for i in range(1000)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, pass string")


def test_mixture_uses_every_document_and_keeps_the_repeat_limit(docs):
    mixed = mix_sources(docs, max_repeats=2.0)
    times = Counter((r.doc_id, r.source) for r in mixed.collect())
    assert len(times) == 1000 and max(times.values()) <= 2
    assert {n for (_, source), n in times.items() if source == "big"} == {1}
    assert mixed.columns == ["doc_id", "text", "source", "pass", "block", "place"] and mix_sources(docs.limit(0)).count() == 0


def test_mixture_meets_a_budget(docs):
    tokens = {r.source: r.t for r in mix_sources(docs, max_repeats=9.0, budget=9000).groupBy("source").agg(F.sum(F.regexp_count("text", F.lit(r"\S+")) + 1).alias("t")).collect()}
    assert 8800 <= sum(tokens.values()) <= 9000 and max(tokens.values()) - min(tokens.values()) < 100


def test_blocks_hold_every_source_in_order(docs):
    tokens = lambda r: len((r.text or "").split()) + 1
    mixed = mix_sources(docs, max_repeats=3.0, block_tokens=1200).collect()
    blocks = max(r.block for r in mixed) + 1
    assert blocks >= 10 and all(0 <= r.place <= 1 for r in mixed)
    sources = {r.source for r in mixed}
    for source in sources:
        stream = sorted((r for r in mixed if r.source == source), key=lambda r: (r.block, r.place))
        part = sum(map(tokens, stream)) / blocks
        sums = Counter()
        for r in stream:
            sums[r.block] += tokens(r)
        assert len(sums) == blocks and all(abs(n - part) <= 100 for n in sums.values())
        passes = [r["pass"] for r in stream]
        assert passes == sorted(passes)
        # Every pass is a permutation of its own, and only the last may be cut short.
        orders = [[r.doc_id for r in stream if r["pass"] == p] for p in sorted(set(passes))]
        assert all(len(set(order)) == len(order) for order in orders) and all(sorted(order) == sorted(orders[0]) for order in orders[:-1])
        assert len(orders) == 1 or orders[0][:20] != orders[1][:20]


def test_shards_fit_and_split_only_where_needed(spark, docs):
    rows = docs.union(spark.createDataFrame([(None, None, None, "x"), (5000, "y" * 20000, "long", "x"), (1, "w ", "big", "x")], docs.schema))
    found = assign_shards(rows, max_bytes=5000).select("shard", F.coalesce(F.length("text"), F.lit(0)).alias("size")).collect()
    sizes, above = Counter(), Counter()
    for shard, size in found:
        sizes[shard] += size
        for i in range(1, len(shard)):
            above[shard[:i]] += size
    assert len(found) == 1003 and [s for s in sizes.values() if s > 5000] == [20000]
    assert all(size > 5000 for size in above.values()) and not set(above) & set(sizes)
    assert assign_shards(docs.limit(0), 5000).count() == 0


def test_shards_are_written_whole(spark, docs, tmp_path):
    folder = write_shards(docs, 5000, str(tmp_path))
    assert spark.read.parquet(folder).count() == 1000 and len([x for x in os.listdir(folder) if x.startswith("shard=")]) > 5
