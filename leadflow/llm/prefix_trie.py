"""The trie of conversation prefixes: who shares which opening turns, and what storing them once would save.

The trie is built by a van Emde Boas recursion over depth.  A conversation's turns are cut at
half their depth, both halves again at half of theirs, and so on down to single turns.  A cut
takes the name of the turns above it: a digest that conversations share exactly if those turns
are the same.  A node's name joins the names of the few cuts above it, so all upper tries and
lower forests are named side by side, in one pass over the turns instead of one for each level.
Totals travel back the same way: what lies below a cut is summed once and grafted on the nodes
above it.

No step needs a whole conversation or a whole node in one task.  Each turn takes part in as many
cuts as the number of its conversation's turns has binary digits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadflow.llm.frames import cut

TURN_COLUMNS = ("conv_id", "position", "n_turns", "said", "n_bytes")
NODE = ("depth", "name_1", "name_2")
IDS_AT_ONCE = 50_000  # conversation ids joined to one text

# Depth at which a row's block is cut, for the blocks whose upper (lower) half holds the row.
_LEVELS = "sequence(0, length(bin(n_turns)) - 1)"
CUTS_BELOW = f"""filter(transform(filter({_LEVELS}, j -> shiftright(position, j) % 2 = 0),
    j -> (shiftright(position, j) + 1) * shiftleft(1L, j)), c -> c <= n_turns)"""
CUTS_ABOVE = f"transform(filter({_LEVELS}, j -> shiftright(position, j) % 2 = 1), j -> shiftright(position, j) * shiftleft(1L, j))"


def number_turns(turns: DataFrame) -> DataFrame:
    """Turns in order, as ``TURN_COLUMNS``: ``position`` counts from 1, ``said`` is a digest of role and text.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Turns are ordered by ``turn``, null
    first, those with the same number by their digests; repeated rows are turns of their own.
    Null role and text are empty.  Rows without ``conv_id`` are left out.  Each conversation also
    gets a row with position 0, which stands for its beginning.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(" "), role, text)))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", said.alias("said"), F.octet_length(text).cast("long").alias("n_bytes")
    )
    # Sorted over all tasks, so that a very long conversation spreads over several.
    order = ("conv_id", "turn", "said")
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = cut(rows.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place")))
    parts = rows.groupBy("conv_id", "part").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("conv_id")
    before = F.sum("n").over(whole.orderBy("part")) - F.col("n")
    parts = cut(parts.select("conv_id", "part", (F.col("first") - before).alias("first"), F.sum("n").over(whole).alias("n_turns")))
    numbered = rows.join(parts, ["conv_id", "part"]).withColumn("position", F.col("place") - F.col("first") + 1)
    return numbered.select(*TURN_COLUMNS).union(beginnings(parts.select("conv_id", "n_turns").distinct()))


def beginnings(conversations: DataFrame) -> DataFrame:
    """The rows with position 0 of conversations given as ``conv_id`` and ``n_turns``."""
    return conversations.selectExpr("conv_id", "0L as position", "n_turns", "cast(null as binary) as said", "0L as n_bytes")


def _named(turns: DataFrame) -> DataFrame:
    """Turns with the names of their node and of its parent."""
    digests = [F.when(F.col("position") == 0, F.lit(0)).otherwise(F.xxhash64(*key)).alias(name)
               for key, name in ((("position", "said"), "own_1"), (("said", "position"), "own_2"))]
    rows = turns.select("conv_id", "position", "n_turns", "n_bytes", *digests)
    cuts = rows.withColumn("cut", F.explode(F.expr(CUTS_BELOW))).groupBy("conv_id", "cut")
    cuts = cut(cuts.agg(F.bit_xor("own_1").alias("above_1"), F.bit_xor("own_2").alias("above_2")))
    above = rows.withColumn("cut", F.explode(F.expr(CUTS_ABOVE))).join(cuts, ["conv_id", "cut"])
    above = above.selectExpr("conv_id", "position", "n_turns", "0L as n_bytes", "0L as own_1", "0L as own_2", "above_1", "above_2")
    parts = rows.selectExpr("*", "0L as above_1", "0L as above_2").union(above).groupBy("conv_id", "position", "n_turns")
    names = parts.agg(F.max("n_bytes").alias("n_bytes"), *[F.bit_xor(c).alias(c) for c in ("own_1", "own_2", "above_1", "above_2")])
    return names.selectExpr(
        "conv_id", "position", "n_turns", "n_bytes", "position as depth", "own_1 ^ above_1 as name_1", "own_2 ^ above_2 as name_2",
        "above_1 as parent_1", "above_2 as parent_2",
    )


def _join_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of rows of one node as one row with their ids as text."""
    def row(node, ids):
        return pa.RecordBatch.from_pylist([dict(zip(NODE, node), first=ids[0], ids=",".join(map(str, ids)))], _IDS)

    node, ids = None, []
    for batch in batches:
        for *key, conversation in zip(*(batch.column(name).to_pylist() for name in (*NODE, "conv_id"))):
            if key != node or len(ids) == IDS_AT_ONCE:
                if ids:
                    yield row(node, ids)
                node, ids = key, []
            ids.append(conversation)
    if ids:
        yield row(node, ids)


_IDS = pa.schema([*((name, pa.int64()) for name in (*NODE, "first")), ("ids", pa.string())])


def _digest_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each node, over the texts of its rows with commas between."""
    def rows(found):
        return pa.RecordBatch.from_pylist([dict(zip(NODE, node), ends_sha256=digest.hexdigest()) for node, digest in found], _DIGESTS)

    open_nodes = []
    for batch in batches:
        for *node, ids in zip(*(batch.column(name).to_pylist() for name in (*NODE, "ids"))):
            if open_nodes and open_nodes[-1][0] == node:
                open_nodes[-1][1].update(b"," + ids.encode())
            else:
                open_nodes.append((node, hashlib.sha256(ids.encode())))
        yield rows(open_nodes[:-1])
        open_nodes = open_nodes[-1:]
    yield rows(open_nodes)


_DIGESTS = pa.schema([*((name, pa.int64()) for name in NODE), ("ends_sha256", pa.string())])


def _ends(rows: DataFrame) -> DataFrame:
    """For each node at which conversations end a digest of their ids, in order and joined by commas.

    Ids are sorted and joined to long texts by many tasks; only the digest of one node is the work of one task.
    """
    ends = rows.where("position = n_turns").select(*NODE, "conv_id").repartitionByRange(*NODE, "conv_id").sortWithinPartitions(*NODE, "conv_id")
    joined = ends.mapInArrow(_join_ids, "depth long, name_1 long, name_2 long, first long, ids string")
    joined = joined.repartition(*NODE).sortWithinPartitions(*NODE, "first")
    return joined.mapInArrow(_digest_ids, "depth long, name_1 long, name_2 long, ends_sha256 string")


def prefix_trie(turns: DataFrame) -> DataFrame:
    """One row for each distinct sequence of first turns, the empty one included.

    ``turns`` are the ``TURN_COLUMNS`` as ``number_turns`` gives them; a conversation without turns has
    only the row with position 0.  Returned are ``conv_id``, the smallest id of the conversations that
    begin so; ``depth``; ``parent_conv_id``; ``n_convs``; ``n_children``; ``n_leaves`` below, the node
    itself included; ``saved_tokens``, the bytes of text below that conversations share with another;
    ``ends_sha256``, a digest of the ids of those that end here.  No conversations give no rows.
    """
    rows = cut(_named(turns))
    nodes = rows.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        *[F.max(c).alias(c) for c in ("n_bytes", "parent_1", "parent_2")],
    )
    nodes = cut(nodes)
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent_1").alias("name_1"), F.col("parent_2").alias("name_2"))
    nodes = nodes.join(children.agg(F.count("*").alias("n_children")), list(NODE), "left").fillna(0, ["n_children"])
    nodes = cut(nodes.withColumns({"saved": F.expr("(n_convs - 1) * n_bytes"), "leaf": F.expr("bigint(n_children = 0)")}))

    # What lies below each cut of a node's first conversation, then grafted on the turns above the cut.
    owned = nodes.select("conv_id", F.col("depth").alias("position"), F.col("depth").alias("n_turns"), "saved", "leaf").where("saved > 0 or leaf > 0")
    below = owned.withColumn("cut", F.explode(F.expr(CUTS_ABOVE))).groupBy("conv_id", "cut")
    below = cut(below.agg(F.sum("saved").alias("saved"), F.sum("leaf").alias("leaf")))
    grafted = rows.withColumn("cut", F.explode(F.expr(CUTS_BELOW))).join(below, ["conv_id", "cut"])
    totals = grafted.select(*NODE, "saved", "leaf").union(nodes.select(*NODE, "saved", "leaf")).groupBy(*NODE)
    totals = totals.agg(F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))

    parents = nodes.selectExpr("depth + 1 as depth", "name_1 as parent_1", "name_2 as parent_2", "conv_id as parent_conv_id")
    found = nodes.join(totals, list(NODE)).join(_ends(rows), list(NODE), "left").join(parents, ["depth", "parent_1", "parent_2"], "left")
    return found.select(
        "conv_id", "depth", F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"), "n_convs", "n_children",
        "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
