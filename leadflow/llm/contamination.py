"""Documents that hold passages of a benchmark, with a share of their characters or a few whole words changed.

By the pigeonhole principle, an item matched with at most k edits keeps at least one of
k + 1 pieces unchanged.  All pieces of all items are sought in one pass (Aho-Corasick),
and around each piece found the whole item is compared by Myers' bit-parallel edit distance.
In the same way, an item with at most w words replaced, added or left out keeps one of w + 1
runs of its words, whatever the length of the new words.  These runs are long and rarely
found by chance, and the words around them are compared one by one.

Texts are compared by their letters and digits in lower case, with single spaces between
words.  Items match from word start to word end only where they have no edit.  Items too
short for an edit match as whole words.  Null or empty texts and items match nothing;
repeated items count once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.llm.frames import text_slices

CHANGED_WORDS = 3
ITEMS_AT_ONCE = 20_000  # items of one search; more are sought in further passes over the documents

_SIGNS = bytes(x for x in range(128) if not chr(x).isalnum())
_TO_SPACE = bytes.maketrans(_SIGNS, b" " * len(_SIGNS))


def plain(text: str | None) -> str:
    """Lower-case words between single spaces, one character for each byte of UTF-8."""
    words = (text or "").lower().encode().translate(_TO_SPACE).split()
    return " ".join(["", *(b"\n".join(words).decode("latin-1").split("\n") if words else []), ""])


def edit_distance(pattern: str, text: str) -> int:
    """Fewest edits that turn ``pattern`` into any part of ``text`` (Myers, one bit for each character of the pattern)."""
    places: dict[str, int] = {}
    for i, sign in enumerate(pattern):
        places[sign] = places.get(sign, 0) | 1 << i
    every = (1 << len(pattern)) - 1
    last = 1 << (len(pattern) - 1)
    more, fewer, edits = every, 0, len(pattern)  # vertical steps of +1 and of -1 in the current column
    least = edits
    for sign in text:
        equal = places.get(sign, 0)
        flat = equal | fewer
        diagonal = ((equal & more) + more ^ more) | equal
        up, down = fewer | (every & ~(diagonal | more)), more & diagonal
        edits += bool(up & last) - bool(down & last)
        least = min(least, edits)
        up, down = up << 1 & every, down << 1 & every
        more, fewer = down | (every & ~(flat | up)), up & flat
    return least


def word_edits(words: list[str], others: list[str], limit: int) -> int:
    """Fewest words to replace, add or leave out to turn ``words`` into any beginning of ``others``, or more than ``limit``."""
    same = 0
    while same < min(len(words), len(others)) and words[same] == others[same]:
        same += 1
    if same == len(words) or limit == 0:
        return int(same < len(words))
    words, others = words[same:], others[same:]
    return 1 + min(word_edits(*rest, limit - 1) for rest in ((words[1:], others[1:]), (words[1:], others), (words, others[1:])))


def _words_around(text: str, begin: int, end: int, before: int, after: int) -> tuple[list[str], list[str], str]:
    """Up to ``before`` words that end at the space ``begin``, the last first, ``after`` words from the space ``end`` on, and the text from the first to the last."""
    left, right = [], []
    while len(left) < before and begin > 0:
        begin, last = text.rindex(" ", 0, begin), begin
        left.append(text[begin + 1 : last])
    while len(right) < after and end < len(text) - 1:
        end, last = text.index(" ", end + 1), end
        right.append(text[last + 1 : end])
    return left, right, text[begin : end + 1]


@dataclass
class PassageFinder:
    """Finds items (id, plain text) in plain texts with at most ``error_share`` of their characters edited.

    Items with at most ``CHANGED_WORDS`` words changed, and no more than a fifth of their words, are found too.
    """

    items: list[tuple[int, str]]
    error_share: float

    def __post_init__(self):
        self.pieces = ahocorasick.Automaton()
        self.runs = ahocorasick.Automaton()
        for number, (_, item) in enumerate(self.items):
            errors = int(len(item) * self.error_share)
            bounds = [len(item) * i // (errors + 1) for i in range(errors + 2)]
            for begin, end in zip(bounds[:-1], bounds[1:]):
                self.pieces.get(item[begin:end], None) or self.pieces.add_word(item[begin:end], [])
                self.pieces.get(item[begin:end]).append((number, end, errors))
            words = item.split()
            changes = min(CHANGED_WORDS, len(words) // 5)
            bounds = [len(words) * i // (changes + 1) for i in range(changes + 2)]
            for begin, end in zip(bounds[:-1], bounds[1:]) if changes else ():
                run = f" {' '.join(words[begin:end])} "
                self.runs.get(run, None) or self.runs.add_word(run, [])
                self.runs.get(run).append((number, words[:begin][::-1], words[end:], changes))
        for automaton in (self.pieces, self.runs):
            if len(automaton):
                automaton.make_automaton()

    def find(self, text: str) -> dict[int, int]:
        """The ids of the items found, each with its fewest edits."""
        found: dict[int, int] = {}
        tried = set()
        for last, pieces in self.pieces.iter(text) if len(self.pieces) else ():
            for number, end, errors in pieces:
                begin = last + 1 - end
                if (number, begin) not in tried:
                    tried.add((number, begin))
                    item_id, item = self.items[number]
                    if text.startswith(item, max(begin, 0)):
                        edits = 0
                    else:
                        edits = edit_distance(item, text[max(0, begin - errors) : begin + len(item) + errors]) if errors else 1
                    if edits <= errors:
                        found[item_id] = min(edits, found.get(item_id, edits))
        for last, runs in self.runs.iter(text) if len(self.runs) else ():
            for number, before, after, changes in runs:
                item_id, item = self.items[number]
                if found.get(item_id) == 0:
                    continue
                begin = last + 1 - (len(item) - sum(len(word) + 1 for word in before + after))
                left, right, around = _words_around(text, begin, last, len(before) + changes, len(after) + changes)
                changed = word_edits(before, left, changes)
                if changed <= changes and changed + word_edits(after, right, changes - changed) <= changes:
                    edits = edit_distance(item, around)
                    found[item_id] = min(edits, found.get(item_id, edits))
        return found


def _finders(benchmark: DataFrame, error_share: float) -> Iterator[PassageFinder]:
    """Finders of at most about ``ITEMS_AT_ONCE`` items each, for all of ``benchmark``."""
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text").distinct()
    parts = items.count() // ITEMS_AT_ONCE + 1
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect()
        plain_items = [(item_id, plain(text)) for item_id, text in sorted(map(tuple, rows))]
        yield PassageFinder([(item_id, text) for item_id, text in plain_items if text.strip()], error_share)


def find_passages(docs: DataFrame, benchmark: DataFrame, error_share: float = 0.05) -> DataFrame:
    """``doc_id``, ``item_id`` and ``edits`` for each document and each item of ``benchmark`` that it holds."""
    schema = "doc_id long, item_id long, edits int"
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = docs.sparkSession.createDataFrame([], schema)
    for finder in _finders(benchmark, error_share):

        def run(batches, items=finder.items):
            finder = PassageFinder(items, error_share)
            for batch in text_slices(batches):
                rows = [
                    (doc_id, item_id, edits)
                    for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"))
                    for item_id, edits in sorted(finder.find(plain(text.as_py())).items())
                ]
                columns = zip(*rows) if rows else ([], [], [])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, kind) for x, kind in zip(columns, (pa.int64(), pa.int64(), pa.int32()))], ["doc_id", "item_id", "edits"]
                )

        found = found.union(texts.mapInArrow(run, schema))
    return found


def without_passages(docs: DataFrame, benchmark: DataFrame, error_share: float = 0.05) -> DataFrame:
    """The rows of ``docs`` that hold no item of ``benchmark``, with all their columns."""
    for finder in _finders(benchmark, error_share):

        def run(batches, items=finder.items):
            finder = PassageFinder(items, error_share)
            for batch in text_slices(batches):
                yield batch.filter(pa.array([not finder.find(plain(text.as_py())) for text in batch.column("text")], pa.bool_()))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
