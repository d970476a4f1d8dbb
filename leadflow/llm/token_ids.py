"""Encoding texts to token ids and back, for a SentencePiece model whose pieces stay within words.

The model writes a space as the marker U+2581.  If no piece has a marker after another character,
a text's ids are those of its marked words one after another.  So each distinct marked word is
segmented once and kept in a table of chunks, and a text's ids are read from it by the places of
its words.  Decoding looks up the bytes of each piece in the same way.

Null is an empty text.  An empty table gives an empty table.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from leadflow.llm.frames import text_slices
from leadflow.llm.token_counts import split_words

KEPT_CHUNKS = 600_000  # distinct words that a task remembers
WORDS_AT_ONCE = 32  # new words that the library segments as one text
IDS_AT_ONCE = 1 << 20


class RaggedTable:
    """Runs of numbers of different lengths, stored one after another."""

    def __init__(self, dtype):
        self.values, self.starts, self.lengths = np.zeros(0, dtype), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, values: np.ndarray, lengths: np.ndarray) -> None:
        self.starts = np.concatenate([self.starts, len(self.values) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.values = np.concatenate([self.values, values])

    def read(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The runs ``rows`` one after another, and where each ends."""
        lengths = self.lengths[rows]
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        return self.values[np.arange(total) + np.repeat(self.starts[rows] - (ends - lengths), lengths)], ends


def _places_after_split(last: pa.Array) -> np.ndarray:
    """Where each row stands once those marked by ``last`` have been put after the others."""
    return np.argsort(np.argsort(last.to_numpy(zero_copy_only=False), kind="stable"))


def word_lists(texts: pa.Array) -> pa.Array:
    """The ``split_words`` of each text.  Texts with single spaces between their words are split as a whole column."""
    unusual = pc.match_substring_regex(texts, "^$|^ |  | $|▁")
    usual = pc.split_pattern(texts.filter(pc.invert(unusual)), " ")
    if len(usual) == len(texts):
        return usual
    others = pa.array([split_words(text) for text in texts.filter(unusual).to_pylist()], usual.type)
    return pa.concat_arrays([usual, others]).take(pa.array(_places_after_split(unusual)))


class ChunkEncoder:
    """Ids of texts, as the library gives them without begin and end, from the bytes of a model file."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.processor.id_to_piece(i) for i in range(self.processor.get_piece_size())]
        if any("▁" in piece.lstrip("▁") for piece in pieces):
            raise ValueError("the vocabulary has pieces that go on past the end of a word")
        self.begins_word = np.array([piece.startswith("▁") for piece in pieces])
        self.forget()

    def forget(self) -> None:
        # A space at the end of a text is a chunk of its own: what "a " has more than "a".
        alone = self.processor.encode("a ")[len(self.processor.encode("a")) :]
        self.known, self.chunks = pa.array([""], pa.large_string()), RaggedTable(np.int32)
        self.chunks.add(np.array(alone, np.int32), np.array([len(alone)]))

    def _learn(self, new: pa.Array) -> np.ndarray:
        """Segment words not seen before and return their places in the table.

        Those without a space or marker inside go to the library many at a time.
        """
        unusual = pc.match_substring_regex(new, "[ ▁]")
        words, others = new.filter(pc.invert(unusual)), new.filter(unusual)
        places = len(self.known) + _places_after_split(unusual)
        joined = pa.ListArray.from_arrays(pa.array([*range(0, len(words), WORDS_AT_ONCE), len(words)], pa.int32()), words)
        runs = self.processor.encode(pc.binary_join(joined, pa.scalar(" ", words.type)).to_pylist(), num_threads=1)
        ids = np.fromiter(chain.from_iterable(runs), np.int32)
        lengths = np.diff(np.append(np.flatnonzero(self.begins_word[ids]), len(ids)))
        self.chunks.add(ids, lengths)
        runs = self.processor.encode(others.to_pylist(), num_threads=1)
        self.chunks.add(np.fromiter(chain.from_iterable(runs), np.int32), np.array([len(run) for run in runs], np.int64))
        self.known = pa.concat_arrays([self.known, words, others])
        return places

    def encode(self, texts: list[str] | pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of all texts, and where each text ends."""
        words = word_lists(pa.array(texts, pa.large_string()) if isinstance(texts, list) else texts.cast(pa.large_string()))
        if len(self.known) > KEPT_CHUNKS:
            self.forget()
        # The known words come first, so each is numbered by its place in the table and new ones follow.
        seen = len(self.known)
        found = pa.concat_arrays([self.known, words.flatten()]).dictionary_encode()
        places = np.append(np.arange(seen), self._learn(found.dictionary[seen:]))
        ids, ends = self.chunks.read(places[found.indices.to_numpy()[seen:]])
        return ids, np.append(0, ends)[np.cumsum(pc.list_value_length(words).to_numpy())]


class PieceDecoder:
    """Texts of ids, as the library's ``decode`` gives them, from the bytes of a model file."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.processor.get_piece_size()
        self.pieces = pa.array([self._bytes(piece) for piece in range(size)], pa.binary())
        # Ids that the encoder doesn't give, but for an end id last; texts with them are left to the library.
        self.unusual = np.array([self.processor.is_control(piece) for piece in range(size)])
        self.unusual[[self.processor.unk_id(), self.processor.piece_to_id("<0x20>")]] = True

    def _bytes(self, piece: int) -> bytes:
        text = self.processor.id_to_piece(piece)
        return bytes([int(text[3:5], 16)]) if self.processor.is_byte(piece) else text.replace("▁", " ").encode()

    def _read(self, ids: np.ndarray) -> bytes:
        found = self.pieces.take(pa.array(ids))
        _, offsets, signs = found.buffers()
        return signs[: np.frombuffer(offsets, np.int32)[len(found)]].to_pybytes()

    def decode(self, ids: np.ndarray) -> str:
        if len(ids) and ids[-1] == self.processor.eos_id():
            ids = ids[:-1]
        if not self.unusual[ids].any():
            try:
                # The first space is the marker that the encoder puts before every text.
                return b"".join(self._read(ids[i : i + IDS_AT_ONCE]) for i in range(0, len(ids), IDS_AT_ONCE)).decode().removeprefix(" ")
            except UnicodeDecodeError:
                pass  # bytes that are no text, which the library replaces in its own way
        return self.processor.decode(ids.tolist())


def encode_texts(docs: DataFrame, model_file: str, end: bool = True) -> DataFrame:
    """``doc_id`` and ``ids`` of each document, with the model's end id last if ``end`` is true."""
    with open(model_file, "rb") as file:
        model = file.read()

    def run(batches):
        encoder = ChunkEncoder(model)
        for batch in text_slices(batches):
            ids, ends = encoder.encode(pc.fill_null(batch.column("text"), ""))
            if end:
                ids = np.insert(ids, ends, encoder.processor.eos_id())
                ends = ends + np.arange(1, len(ends) + 1)
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(ids, pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded`` with the column ``text``, which its ``ids`` stand for; it replaces one of that name. Null ids give null."""
    with open(model_file, "rb") as file:
        model = file.read()

    def run(batches):
        decoder = PieceDecoder(model)
        for batch in batches:
            texts = (None if ids is None else decoder.decode(np.asarray(ids.values, np.int32)) for ids in batch.column("ids"))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])

    rows = encoded.drop("text")
    return rows.mapInArrow(run, StructType([*rows.schema.fields, StructField("text", StringType())]))
