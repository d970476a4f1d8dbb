"""A training mixture of sources by temperature, realised as passes over permuted blocks of documents.

A source with the share p of all tokens gets the weight p**a / sum of p**a.  The exponent a
lies between 1 (natural shares) and 0 (equal shares) and is found by bisection: the most
even mixture in which no source is repeated more than ``max_repeats`` times, or the one
with the entropy asked for.

The token budget is split by these weights, and the mixture is read block by block.  Each source runs through
its documents as often as its budget allows, every pass in a permutation of its own, and deals this stream to the
blocks in equal parts: so every block holds each source's share of tokens, to within a document, and a document's
second pass comes after its first.  A stream ends at the last document that fits the budget.

Without a budget, the mixture gets the least one that uses every document once.  A document's
tokens are its words and an end mark, so null and empty texts count one.  Null is a source of
its own.  Documents with the same id are taken or left together.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadflow.llm.frames import cut, small_side

STEPS = 20  # bisections; the exponent is then known to a millionth
KEY_BITS, CELL_BITS = 64, 10  # bits of a hash, and of those that name a cell: a part of a pass that one task sums up
SLACK = 1e-9  # passes that rounding may add or take


def _mixture(sources: DataFrame, exponent: float) -> tuple[float, float, float, float]:
    """Sum of the powers, entropy, and the largest and smallest ratio of weight to share."""
    power = F.pow("share", F.lit(exponent))
    total, logs, most, least = sources.agg(
        F.sum(power), F.sum(power * F.log("share")), F.max(power / F.col("share")), F.min(power / F.col("share"))
    ).first()
    return total, math.log(total) - exponent * logs / total, most / total, least / total


def find_exponent(sources: DataFrame, max_repeats: float, budget_share: float | None = None, target_entropy: float | None = None) -> float:
    """The exponent for ``sources`` with their token ``share``: by entropy (in nats) if that is given, else by repeats.

    ``budget_share`` is the budget as a multiple of all tokens.  Where natural shares miss the target too, the exponent is 1.
    """
    low, high = 0.0, 1.0
    for _ in range(STEPS):
        middle = (low + high) / 2
        _, entropy, most, least = _mixture(sources, middle)
        repeats = most / least if budget_share is None else most * budget_share
        too_even = entropy > target_entropy if target_entropy is not None else repeats > max_repeats
        low, high = (middle, high) if too_even else (low, middle)
    return high


def _passes(rows: DataFrame, doc_id: str) -> DataFrame:
    """Each row once for every pass that its source at least begins, with its ``hash``, which orders the pass."""
    count = F.ceil(F.col("budget") / F.col("all") - SLACK)
    rows = rows.where(count > 0).withColumn("pass", F.explode(F.sequence(F.lit(1).cast("long"), count)))
    return rows.withColumn("hash", F.xxhash64(doc_id, "pass"))


def _stretches(sizes: DataFrame, plan: DataFrame, blocks: int) -> DataFrame:
    """What each block takes of each source's passes: the hashes from ``first`` to ``last``.

    ``low`` and ``high`` tell where in the block the first and the last of them begin, as parts of 1.
    """
    cell = ["plan_source", "pass", "cell"]
    placed = _passes(sizes.join(plan, sizes.source.eqNullSafe(plan.plan_source)), "doc_id")
    placed = placed.withColumn("cell", F.shiftright("hash", KEY_BITS - CELL_BITS))
    cells = placed.groupBy(*cell).agg(F.sum("tokens").alias("in_cell"))
    before = F.sum("in_cell").over(Window.partitionBy("plan_source", "pass").orderBy("cell")) - F.col("in_cell")
    cells = small_side(cut(cells.select(F.struct(*cell).alias("key"), before.alias("before"))))
    # Rows with one hash, as those of a repeated document, are one.
    placed = placed.repartition(*cell).groupBy(*cell, "hash", "all", "budget").agg(F.sum("tokens").alias("tokens"))
    placed = placed.join(cells, F.struct(*cell).eqNullSafe(F.col("key")))
    end = (F.col("pass") - 1) * F.col("all") + F.col("before") + F.sum("tokens").over(Window.partitionBy(*cell).orderBy("hash"))
    placed = placed.withColumn("end", end).where(F.col("end") <= F.col("budget") * (1 + SLACK) + 0.5)
    part = F.col("budget") / blocks
    placed = placed.withColumn("begin", (F.col("end") - F.col("tokens")) / part)
    placed = placed.withColumn("block", F.least(F.floor("begin"), F.lit(blocks - 1)))
    taken = placed.groupBy("plan_source", "pass", "block").agg(*[f(c).alias(name) for f, c, name in (
        (F.min, "hash", "first"), (F.max, "hash", "last"), (F.min, "begin", "low"), (F.max, "begin", "high"))])
    return taken.withColumns({name: F.col(name) - F.col("block") for name in ("low", "high")})


def mix_sources(
    docs: DataFrame,
    max_repeats: float = 2.0,
    target_entropy: float | None = None,
    budget: int | None = None,
    block_tokens: int = 1_000_000,
) -> DataFrame:
    """The mixture: rows of ``docs``, each once for every pass that takes it, with ``pass`` (from 1), ``block`` and ``place``.

    Blocks are read in order, and the rows of a block in order of ``place``, which lies between 0 and 1 and mixes the
    sources evenly.  The three replace columns of their names.
    """
    tokens = F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("long") + 1
    sizes = cut(docs.select("doc_id", "source", tokens.alias("tokens")))
    sources = sizes.groupBy("source").agg(F.sum("tokens").alias("tokens"))
    all_tokens = sources.agg(F.sum("tokens")).first()[0] or 1
    sources = cut(sources.withColumn("share", F.col("tokens") / all_tokens))
    exponent, budget_share = 1.0, 1.0
    if not sources.isEmpty():
        budget_share = None if budget is None else budget / all_tokens
        exponent = find_exponent(sources, max_repeats, budget_share, target_entropy)
        total, _, _, least = _mixture(sources, exponent)
        budget_share = 1 / (least * total) if budget is None else budget_share / total
    budgets = F.pow("share", F.lit(exponent)) * all_tokens * budget_share
    plan = small_side(cut(sources.select(F.col("source").alias("plan_source"), F.col("tokens").alias("all"), budgets.alias("budget"))))

    blocks = int(all_tokens * budget_share) // block_tokens + 1
    # A row finds its stretch among the few that share the first bits of its hash.
    bits = max(blocks.bit_length() - 4, 1)
    near = F.sequence(F.shiftright("first", KEY_BITS - bits), F.shiftright("last", KEY_BITS - bits))
    stretches = _stretches(sizes, plan, blocks).withColumn("near", F.explode(near)).groupBy("plan_source", "pass", "near")
    stretches = stretches.agg(F.collect_list(F.struct("block", "first", "last", "low", "high")).alias("stretches"))
    stretches = small_side(cut(stretches.select(F.struct("plan_source", "pass", "near").alias("key"), "stretches")))

    rows = docs.select(F.struct(*[c for c in docs.columns if c not in ("pass", "block", "place")]).alias("row"))
    rows = _passes(rows.join(plan, F.col("row.source").eqNullSafe(F.col("plan_source"))), "row.doc_id")
    key = F.struct("plan_source", "pass", F.shiftright("hash", KEY_BITS - bits).alias("near"))
    rows = rows.join(stretches, key.eqNullSafe(F.col("key")))
    own = F.filter("stretches", lambda s: F.col("hash").between(s.first, s.last))
    rows = rows.select("row", "pass", "hash", F.get(own, F.lit(0)).alias("own")).where("own is not null")
    # As doubles, since the difference of two hashes can be too large for a long.
    inside = F.expr("coalesce(try_divide(double(hash) - double(own.first), double(own.last) - double(own.first)), 0D)")
    place = F.col("own.low") + (F.col("own.high") - F.col("own.low")) * inside
    return rows.select("row.*", "pass", "own.block", place.alias("place"))
