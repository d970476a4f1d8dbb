"""Exact token counts of texts and of all their prefixes, for a SentencePiece BPE model.

No piece of such a vocabulary goes on past the end of a word, so a text's tokens are
those of its words, each with the spaces before it.  The count at a word's end is the
count at the end of the word before plus the word's own tokens.  This prefix table
tells where a text reaches a token budget without encoding it again; a prefix that
ends inside a word adds the tokens of that word's beginning.

Null is an empty text and has no tokens.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.llm.frames import text_slices

CACHED_WORDS = 600_000  # words whose counts a task remembers


def split_words(text: str) -> list[str]:
    """The words of a text, each without the first of the spaces before it, which the encoder adds again."""
    if " " in text[:1] + text[-1:] or "  " in text or "▁" in text:  # the model writes a space as U+2581
        return [word[1:] for word in re.findall("[ ▁]+[^ ▁]*", " " + text)]
    return text.split(" ") if text else []


@dataclass
class PrefixCounter:
    """Token counts of prefixes, from the bytes of a model file."""

    model: bytes
    known: dict[str, int] = field(default_factory=dict)

    def __post_init__(self):
        self.encoder = sentencepiece.SentencePieceProcessor(model_proto=self.model)
        pieces = map(self.encoder.id_to_piece, range(self.encoder.get_piece_size()))
        if any("▁" in piece.lstrip("▁") for piece in pieces):
            raise ValueError("the vocabulary has pieces that go on past the end of a word")
        self.single_space = len(self.encoder.encode("a ")) - len(self.encoder.encode("a"))

    def learn(self, words: set[str]) -> None:
        """Count the tokens of words not seen before."""
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        new = [word for word in words if word not in self.known]
        self.known.update(zip(new, map(len, self.encoder.encode(new, num_threads=1))))
        self.known[""] = self.single_space

    def tables(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each text the characters and the tokens up to each word's end, with 0 and 0 first."""
        words = [split_words(text) for text in texts]
        self.learn(set().union(*words))
        tables = []
        for own in words:
            steps = np.zeros((2, len(own) + 1), np.int64)
            steps[0, 1:] = np.fromiter(map(len, own), np.int64, len(own)) + 1
            steps[0, 1:2] -= 1
            steps[1, 1:] = np.fromiter(map(self.known.__getitem__, own), np.int64, len(own))
            tables.append(tuple(steps.cumsum(axis=1)))
        return tables

    def tokens(self, text: str, characters: int, table: tuple[np.ndarray, np.ndarray]) -> int:
        """Tokens of the first ``characters`` of ``text``, from its table."""
        if characters <= 0 or not text:
            return 0
        ends, counts = table
        word = int(np.searchsorted(ends[1:], min(characters, len(text))))
        begun = text[ends[word] + (word > 0) : characters]
        self.learn({begun})
        return int(counts[word]) + self.known[begun]


def count_tokens(docs: DataFrame, model_file: str, limit: int = 4096, with_prefixes: bool = False) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens``, ``over_limit`` and ``fitting_characters`` for each document.

    ``fitting_characters`` is the length of the longest prefix that ends with a word and
    has at most ``limit`` tokens.  ``with_prefixes`` adds the whole table as the arrays
    ``prefix_characters`` and ``prefix_tokens``.
    """
    with open(model_file, "rb") as file:
        model = file.read()

    def run(batches):
        counter = PrefixCounter(model)
        for batch in text_slices(batches):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            tables = counter.tables(texts)
            totals = np.array([tokens[-1] for _, tokens in tables], np.int64)
            fitting = [int(characters[np.searchsorted(tokens, limit, side="right") - 1]) for characters, tokens in tables]
            columns = {
                "doc_id": batch.column("doc_id"),
                "n_bytes": pa.array([len(text.encode()) for text in texts], pa.int64()),
                "n_tokens": pa.array(totals),
                "over_limit": pa.array(totals > limit),
                "fitting_characters": pa.array(fitting, pa.int64()),
            }
            if with_prefixes:
                columns["prefix_characters"] = pa.array([x for x, _ in tables], pa.list_(pa.int64()))
                columns["prefix_tokens"] = pa.array([x for _, x in tables], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, n_bytes long, n_tokens long, over_limit boolean, fitting_characters long"
    schema += ", prefix_characters array<long>, prefix_tokens array<long>" * with_prefixes
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)
