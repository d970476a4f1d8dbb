"""Near copies and repeated passages against plain versions, on small invented texts."""

import random
import re

from leadflow.llm.components import components
from leadflow.llm.near_duplicates import near_duplicates, without_near_duplicates
from leadflow.llm.repeated_passages import remove_repeated_passages

SPACE = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "text string, doc_id long, component_id string"  # an extra column with a clashing name


def _texts(seed: int) -> list[str | None]:
    """Made-up documents: families of edited copies, shared passages, and odd texts."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(2, 5)))
    texts: list[str | None] = [None, "", " \n ", "One", "one", "two words", "TWO\twords", "word " * 3000]
    passage = [word() for _ in range(70)]
    for _ in range(6):
        base = [word() for _ in range(rng.randint(60, 160))]
        texts.append(" ".join(base))
        for _ in range(8):
            copy = list(base)
            for _ in range(rng.randint(0, 14)):
                copy[rng.randrange(len(copy))] = word()
            texts.append("  ".join(copy) if rng.random() < 0.2 else " ".join(copy))
        texts.append(" ".join([*base[:20], *passage, *base[20:30]]))
    return texts


def _rows(seed: int) -> list[tuple]:
    texts = _texts(seed)
    order = random.Random(seed).sample(range(len(texts)), len(texts))
    return [(text, number, "x") for text, number in zip(texts, order)]


def _expected_components(rows, size=2):
    sets = {}
    for text, doc_id, _ in rows:
        words = SPACE.findall((text or "").lower())
        sets[doc_id] = {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())
    part = {doc_id: doc_id for doc_id in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= 80 * len(sets[a] | sets[b]) and part[a] != part[b]:
                low, high = sorted((part[a], part[b]))
                part = {doc_id: low if p == high else p for doc_id, p in part.items()}
    return {doc_id: (len(sets[doc_id]), part[doc_id], part[doc_id] == doc_id) for doc_id in sets}


def test_near_duplicates_match_all_pairs_compared(spark):
    rows = _rows(1)
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA), words_per_shingle=2)
    assert {r.doc_id: tuple(r)[1:] for r in found.collect()} == _expected_components(rows)


def test_near_duplicates_of_odd_rows(spark):
    rows = [("a b c", None, ""), ("a b c", 5, ""), ("a b c", 5, ""), ("a b c", 9, "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = sorted(map(tuple, near_duplicates(docs, words_per_shingle=2).collect()), key=str)
    assert found == sorted([(None, 2, None, True), (5, 2, 5, True), (5, 2, 5, True), (9, 2, 5, False)], key=str)
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(str(r.doc_id) for r in kept.collect()) == ["5", "None"]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_chain_and_a_ring(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(50, 51), (51, 52), (52, 50), (60, 60)]
    found = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {**{i: 1 for i in range(2, 41)}, 51: 50, 52: 50}


def test_repeated_passages_match_all_windows_compared(spark):
    rows = _rows(2)
    words = {doc_id: SPACE.findall(text or "") for text, doc_id, _ in rows}
    first = {}
    for doc_id in sorted(words):
        for i in range(len(words[doc_id]) - 49):
            first.setdefault(tuple(words[doc_id][i : i + 50]), doc_id)
    expected = {}
    for doc_id, own in words.items():
        covered = set()
        for i in range(len(own) - 49):
            if first[tuple(own[i : i + 50])] < doc_id:
                covered |= set(range(i, i + 50))
        expected[doc_id] = (len(own), len(covered), " ".join(w for i, w in enumerate(own) if i not in covered))
    found = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA))
    assert {r.doc_id: tuple(r)[1:] for r in found.collect()} == expected
    assert sum(removed for _, removed, _ in expected.values()) > 500


def test_passages_of_rows_without_id_stay(spark):
    text = " ".join(map(str, range(60)))
    docs = spark.createDataFrame([(text, None, ""), (text, 1, ""), (text, 2, "")], SCHEMA)
    assert sorted((str(r.doc_id), r.n_removed) for r in remove_repeated_passages(docs).collect()) == [("1", 0), ("2", 60), ("None", 0)]
    assert remove_repeated_passages(docs.limit(0)).count() == 0
