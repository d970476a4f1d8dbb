"""Vector search, benchmark passages and token counts against plain versions."""

import os
import random

import numpy as np
import sentencepiece
from pyspark.sql import functions as F

from leadflow.llm import vector_search
from leadflow.llm.contamination import edit_distance, find_passages, without_passages, word_edits
from leadflow.llm.token_counts import PrefixCounter, count_tokens

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_nearest_vectors_match_all_products(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 150)
    monkeypatch.setattr(vector_search, "LEAF_ROWS", 16)
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in np.round(rng.normal(size=6), 1)]) for i in range(500)]
    rows += [(500 + i, [0.5] * 6) for i in range(30)] + [(600, None), (601, [0.1, None]), (602, [float("nan")] * 6), (603, [float("inf")] * 6), (604, [1e300] * 6)]
    whole = {i: [min(int(np.floor(256 * x)), 2**63 - 1) for x in v] for i, v in rows if i < 600 or i == 604}
    score = lambda a, b: min(max(sum(x * y for x, y in zip(a, b)), -(2**63)), 2**63 - 1)
    expected = set()
    for i in whole:
        if i % 50 == 0:
            best = sorted((-sum(x * y for x, y in zip(whole[i], v)), j) for j, v in whole.items() if j != i)[:5]
            expected |= {(i, rank + 1, j, score(whole[i], whole[j])) for rank, (_, j) in enumerate(best)}
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert set(map(tuple, vector_search.nearest_vectors(frame, F.col("vec_id") % 50 == 0).collect())) == expected
    assert vector_search.nearest_vectors(frame.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_edit_distance_matches_the_table_method():
    rng = random.Random(3)
    for _ in range(400):
        pattern, text = ("".join(rng.choices("abc", k=rng.randint(low, 14))) for low in (1, 0))
        column = list(range(len(pattern) + 1))
        least = column[-1]
        for sign in text:
            above, column[0] = column[0], 0
            for i in range(1, len(column)):
                above, column[i] = column[i], min(column[i] + 1, column[i - 1] + 1, above + (pattern[i - 1] != sign))
            least = min(least, column[-1])
        assert edit_distance(pattern, text) == least


def test_passages_are_found_with_edits(spark):
    item = "the quick brown fox jumps over the lazy dog while seven wizards quietly mix a very strange green potion"
    benchmark = spark.createDataFrame([(1, item), (1, item), (2, None), (3, ""), (4, "tiny")], "item_id long, text string")
    texts = {
        10: f"Before. {item.upper()}! After.", 11: "x " + item.replace("quick", "quack").replace("green", "gren") + " y", 12: item[:60],
        13: None, 14: "", 15: "destiny", 16: "a tiny one",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert set(map(tuple, find_passages(docs, benchmark).collect())) == {(10, 1, 0), (11, 1, 2), (16, 4, 0)}
    assert {r.doc_id for r in without_passages(docs, benchmark).collect()} == {12, 13, 14, 15}
    assert find_passages(docs, benchmark.limit(0)).count() == 0 and find_passages(docs.limit(0), benchmark).count() == 0


def test_passages_are_found_with_other_words(spark):
    item = "the quick brown fox jumps over the lazy dog while seven wizards quietly mix a very strange green potion"
    texts = {
        1: item.replace("wizards", "accountants"), 2: item.replace("quick", "extraordinarily").replace("potion", "marmalade"),
        3: item.replace("fox", "fox suddenly").replace("strange ", ""), 4: item.replace("the quick", "some unbelievably"),
        5: item.replace("quick", "sleepy").replace("wizards", "accountants").replace("potion", "marmalade"),
        6: item.replace("brown fox", "small hungry elephant"), 8: item.replace("quick", "sleepy").replace("dog", "cat").replace("wizards", "accountants").replace("potion", "marmalade"), 7: "seven wizards quietly mix a very strange green potion",
    }
    docs = spark.createDataFrame([(i, f"Before {text}, after.") for i, text in texts.items()], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = {r.doc_id: r.edits for r in find_passages(docs, benchmark).collect()}
    assert set(found) == {1, 2, 3, 4, 5, 6} and found[1] == edit_distance(item, texts[1]) > 0.05 * len(item)
    assert {r.doc_id for r in without_passages(docs, benchmark).collect()} == {7, 8}


def test_word_edits_match_the_table_method():
    rng = random.Random(4)
    for _ in range(400):
        words, others = (rng.choices("abc", k=rng.randint(0, 7)) for _ in range(2))
        column = list(range(len(words) + 1))
        least = column[-1]
        for other in others:
            above, column[0] = column[0], column[0] + 1
            for i in range(1, len(column)):
                above, column[i] = column[i], min(column[i] + 1, column[i - 1] + 1, above + (words[i - 1] != other))
            least = min(least, column[-1])
        assert min(word_edits(words, others, 2), 3) == min(least, 3)


def test_token_counts_of_every_prefix():
    with open(MODEL, "rb") as file:
        counter = PrefixCounter(file.read())
    encoder = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    for text in ["", " ", "a", "  two  spaces ", "line\none\ttab", "▁mark ▁▁ x▁", "été </s> <unk> \U0001f600 don't"]:
        table = counter.tables([text])[0]
        assert [counter.tokens(text, i, table) for i in range(len(text) + 1)] == [len(encoder.encode(text[:i])) for i in range(len(text) + 1)]


def test_token_counts_and_budget(spark):
    docs = spark.createDataFrame([(1, None), (2, "one two three " * 40), (3, "")], "doc_id long, text string")
    encoder = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    rows = {r.doc_id: r for r in count_tokens(docs, MODEL, limit=50, with_prefixes=True).collect()}
    text = "one two three " * 40
    assert (rows[1].n_tokens, rows[3].n_tokens, rows[2].n_tokens) == (0, 0, len(encoder.encode(text)))
    assert rows[2].over_limit and len(encoder.encode(text[: rows[2].fitting_characters])) <= 50
    assert rows[2].prefix_tokens[-1] == rows[2].n_tokens and rows[2].prefix_characters[-1] == len(text)
