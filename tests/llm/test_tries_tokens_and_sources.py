"""The prefix trie, token ids and the comparison of sources against plain versions."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece

from leadflow.llm import prefix_trie as tries
from leadflow.llm import source_divergence
from leadflow.llm.prefix_trie import number_turns, prefix_trie
from leadflow.llm.source_divergence import compare_sources
from leadflow.llm.token_ids import ChunkEncoder, PieceDecoder, decode_ids, encode_texts

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TURNS = "conv_id long, turn long, role string, text string, position string"


def plain_trie(conversations):
    """All prefixes of ``conversations`` (id to turns) with their numbers, each found by looking at all of them."""
    members = defaultdict(list)
    for i, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(i)
    rows = set()
    for path, ids in members.items():
        below = [p for p in members if p[: len(path)] == path]
        leaves = [p for p in below if not any(len(q) == len(p) + 1 and q[: len(p)] == p for q in below)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        ends = ",".join(str(i) for i in ids if len(conversations[i]) == len(path))
        rows.add((ids[0], len(path), members[path[:-1]][0] if path else None, len(ids), sum(len(p) == len(path) + 1 for p in below),
                  len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def test_trie_of_random_conversations(spark, monkeypatch):
    monkeypatch.setattr(tries, "IDS_AT_ONCE", 3)
    rng = random.Random(7)
    # Made-up turns of few different texts, so that conversations share their beginnings.
    turns = {i: [(rng.choice(["user", ""]), rng.choice(["é", "yes"])) for _ in range(rng.randint(1, 9))] for i in range(60)}
    turns |= {100 + i: [("user", "hello")] for i in range(20)} | {200: [("user", "on and on")] * 70}
    rows = [(i, j, role or None, text, "x") for i, own in turns.items() for j, (role, text) in enumerate(own)]
    rng.shuffle(rows)
    numbered = number_turns(spark.createDataFrame([*rows, (None, 1, "user", "of nobody", "x")], TURNS))
    assert set(map(tuple, prefix_trie(numbered).collect())) == plain_trie(turns)


def test_turns_are_ordered_with_null_first(spark):
    rows = [(1, 2, "a", "last", ""), (1, None, "a", "first", ""), (1, 0, None, None, ""), (1, 0, None, None, "")]
    numbered = number_turns(spark.createDataFrame(rows, TURNS)).orderBy("position").collect()
    assert [(r.position, r.n_turns, r.n_bytes) for r in numbered] == [(0, 4, 0), (1, 4, 5), (2, 4, 0), (3, 4, 0), (4, 4, 4)]
    assert numbered[2].said == numbered[3].said != numbered[1].said


def test_conversations_without_turns_and_no_conversations(spark):
    nobody = spark.createDataFrame([(5,), (12,)], "conv_id long").selectExpr("conv_id", "0L as n_turns")
    only = prefix_trie(tries.beginnings(nobody)).collect()
    assert [tuple(r) for r in only] == [(5, 0, None, 2, 0, 1, 0, hashlib.sha256(b"5,12").hexdigest())]
    assert prefix_trie(number_turns(spark.createDataFrame([], TURNS))).count() == 0


def odd_texts(count):
    """Made-up texts of signs that tokenizers often treat in ways of their own."""
    signs = [*"ab  ▁ \n\tÀß。 　​\0\x01\r﻿😀éﬁＡ", "<0xE2>", "</s>", "<s>", "<unk>", "the ", "  "]
    rng = random.Random(1)
    return ["".join(rng.choices(signs, k=rng.randint(0, 12))) for _ in range(count)]


def test_ids_and_texts_are_those_of_the_library():
    with open(MODEL, "rb") as file:
        model = file.read()
    library, encoder, decoder = sentencepiece.SentencePieceProcessor(model_proto=model), ChunkEncoder(model), PieceDecoder(model)
    texts = odd_texts(5000)
    ids, ends = encoder.encode(texts)
    assert [part.tolist() for part in np.split(ids, ends[:-1])] == library.encode(texts)
    rng = random.Random(2)
    runs = library.encode(texts, add_eos=True) + [[rng.choice([0, 1, 2, 35, 259, rng.randint(3, 258), rng.randint(259, 31999)]) for _ in range(5)] for _ in range(5000)]
    assert [decoder.decode(np.array(run, np.int64)) for run in runs] == [library.decode(run) for run in runs]


def test_new_words_go_to_the_library_many_at_a_time():
    with open(MODEL, "rb") as file:
        encoder = ChunkEncoder(file.read())
    library, given = encoder.processor, []

    class Counting:
        def encode(self, texts, **options):
            given.extend(texts)
            return library.encode(texts, **options)

    encoder.processor = Counting()
    texts = [" ".join(f"word{i}x{j}" for j in range(100)) for i in range(32)]
    ids, ends = encoder.encode(texts)
    assert [part.tolist() for part in np.split(ids, ends[:-1])] == library.encode(texts)
    assert len(given) == 100
    encoder.encode(texts)
    assert len(given) == 100


def test_documents_survive_encoding_and_decoding(spark):
    texts = [None, "", *odd_texts(50), "one long text " * 400_000, "x" * 300_000]
    docs = spark.createDataFrame([(i, text, "?") for i, text in enumerate(texts)], "doc_id int, text string, ids string")
    encoded = encode_texts(docs, MODEL)
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    assert {r.doc_id: r.ids for r in encoded.collect()} == {i: library.encode(text or "", add_eos=True) for i, text in enumerate(texts)}
    decoded = {r.doc_id: r.text for r in decode_ids(encoded, MODEL).collect()}
    assert decoded == {i: (text or "").replace("▁", " ") for i, text in enumerate(texts)}
    assert decode_ids(encode_texts(docs.limit(0), MODEL), MODEL).count() == 0


WORD = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain_comparison(docs, min_documents, top_terms):
    """The same rows worked out group by group; ``docs`` are language, source and text."""
    counts, having = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in ([value or "" for value in doc] for doc in docs):
        terms = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text))
        counts[lang, source].update(terms)
        having[lang].update(set(terms))
    rows = set()
    for lang in {lang for lang, _ in counts}:
        kept = [term for term, n in having[lang].items() if n >= min_documents]
        own = {source: counts[lang, source] for at, source in counts if at == lang}
        share = lambda c: {t: 1 + 10**9 * (c[t] + 5) // (sum(c[k] for k in kept) + 5 * len(kept)) for t in kept}
        usual, shares = share(sum(own.values(), Counter())), {source: share(c) for source, c in own.items()}
        for source, p in shares.items():
            pairs = sorted((-sum(abs(p[t] - q[t]) for t in kept), other.encode()) for other, q in shares.items() if other != source)
            terms = sorted((usual[t] - p[t], t.encode()) for t in kept if own[source][t] and p[t] > usual[t])[:top_terms]
            rows |= {(lang, source, part, item.decode(), -value, i + 1) for part, found in (("pair", pairs), ("term", terms)) for i, (value, item) in enumerate(found)}
    return rows


@pytest.mark.parametrize("cells", [7, 1 << 20])
def test_sources_compared_with_a_plain_version(spark, monkeypatch, cells):
    monkeypatch.setattr(source_divergence, "MATRIX_CELLS", cells)
    rng = random.Random(3)
    terms = ["Wort", "wort", "été", "ÉTÉ", "a", "b1c", "don't", "雨", "x-y", "\u0085", "z"]
    docs = [(rng.choice(["de", "fr", None]), rng.choice("PQRS"), " ".join(rng.choices(terms, k=rng.randint(0, 9)))) for _ in range(150)]
    docs += [("de", None, None), ("fr", "empty", ""), ("xx", "A", "rare"), ("xx", "B", None), ("de", "P", "long, " * 300_000)]
    frame = spark.createDataFrame([(*doc, 1) for doc in docs], "lang string, source string, text string, term int")
    found = compare_sources(frame, min_documents=8, top_terms=3)
    assert set(map(tuple, found.collect())) == plain_comparison(docs, 8, 3)
    assert compare_sources(frame.limit(0)).count() == 0
