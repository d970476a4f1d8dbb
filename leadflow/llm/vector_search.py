"""Exact top-k search by inner product, with a KD-tree for each shard of vectors.

Vectors are dealt to shards of bounded size by a hash of their id.  A shard's tree
splits at the median of its widest dimension and keeps a tight box around each node.
No vector in a box can score more with a query than the box's bound, so a search
visits nodes from the best bound down and stops at the first that can't reach the
k-th best score so far.

Each query first searches its own shard.  The k-th score found there goes along to
all other shards, whose trees need to open only what may beat it.

Components are whole numbers, and scores are exact as long as they fit a long (else
they stop at its ends).  Null vectors, and those with null or non-finite components,
take no part.  A query meets only vectors of its own length and never its own id.
Of rows that repeat an id, the one with the smallest vector counts.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadflow.llm.frames import cut, key_runs

SHARD_ROWS = 16384
LEAF_ROWS = 128
_LONG = np.iinfo(np.int64)


class Tree:
    """KD-tree over the rows of an integer matrix."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.leaves: list[np.ndarray | None] = []
        self.children: list[tuple[int, int]] = []
        self.low: list[np.ndarray] = []
        self.high: list[np.ndarray] = []
        self._add(np.arange(len(ids)))

    def _add(self, rows: np.ndarray) -> int:
        own, node = self.vectors[rows], len(self.leaves)
        low, high = own.min(axis=0), own.max(axis=0)
        self.low.append(low)
        self.high.append(high)
        self.leaves.append(rows)
        self.children.append((0, 0))
        if len(rows) > LEAF_ROWS and (low < high).any():
            order = np.argsort(own[:, np.argmax(high - low)], kind="stable")
            self.leaves[node] = None
            self.children[node] = (self._add(rows[order[: len(rows) // 2]]), self._add(rows[order[len(rows) // 2 :]]))
        return node

    def search(self, ids: np.ndarray, queries: np.ndarray, floors: list[int | None], k: int) -> Iterator[list[tuple[int, int]]]:
        """For each query its k best (-score, id); results that ``floors`` rules out may be left out."""
        bounds = np.maximum(queries, 0) @ np.stack(self.high).T + np.minimum(queries, 0) @ np.stack(self.low).T
        for own, query, bound, floor in zip(ids, queries, bounds, floors):
            best: list[tuple[int, int]] = []
            least = -np.inf if floor is None else floor
            queue = [(-bound[0], 0)]
            while queue and -queue[0][0] >= least:
                _, node = heapq.heappop(queue)
                rows = self.leaves[node]
                if rows is None:
                    for child in self.children[node]:
                        if bound[child] >= least:
                            heapq.heappush(queue, (-bound[child], child))
                    continue
                scores = self.vectors[rows] @ query
                fit = (scores >= least) & (self.ids[rows] != own)
                best = sorted([*best, *zip((-scores[fit]).tolist(), self.ids[rows[fit]].tolist())])[:k]
                if len(best) == k:
                    least = max(least, -best[-1][0])
            yield best


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def _number_type(vectors: np.ndarray, queries: np.ndarray) -> type:
    """Floats where every sum is exact in them, which is nearly always and fast; else Python's integers."""
    largest = [max(-int(x.min(initial=0)), int(x.max(initial=0))) for x in (vectors, queries)]
    return float if largest[0] * largest[1] * max(vectors.shape[1], 1) < 1 << 53 else object


def _search_shards(k: int):
    """Search rows sorted by shard, in each its vectors before its queries."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, parts, tree, kind = None, [], None, None
        for (width, number, is_query), part in key_runs(batches, ["width", "shard", "is_query"]):
            if (width, number) != shard:
                shard, parts, tree = (width, number), [], None
            ids, rows = part.column("vec_id").to_numpy(), _matrix(part.column("vector"), width)
            if not is_query:
                parts.append((ids, rows))
                continue
            if not parts:
                continue
            needed = _number_type(np.vstack([x for _, x in parts]), rows)
            if tree is None or kind != needed:
                all_ids, first = np.unique(np.concatenate([x for x, _ in parts]), return_index=True)
                tree, kind = Tree(all_ids, np.vstack([x for _, x in parts])[first].astype(needed)), needed
            found = list(tree.search(ids, rows.astype(needed), part.column("floor").to_pylist(), k))
            yield pa.RecordBatch.from_pydict(
                {
                    "query_id": pa.array([own for own, best in zip(ids.tolist(), found) for _ in best], pa.int64()),
                    "vec_id": pa.array([other for best in found for _, other in best], pa.int64()),
                    "score": pa.array([min(max(-int(score), _LONG.min), _LONG.max) for best in found for score, _ in best], pa.int64()),
                }
            )

    return run


def _searched(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Search each of ``queries`` in the shard that it names."""
    rows = vectors.withColumns({"is_query": F.lit(False), "floor": F.lit(None).cast("long")})
    rows = rows.unionByName(queries.withColumn("is_query", F.lit(True)))
    dealt = rows.repartition("width", "shard").sortWithinPartitions("width", "shard", "is_query", "vec_id", "vector")
    return dealt.mapInArrow(_search_shards(k), "query_id long, vec_id long, score long")


def nearest_vectors(embeddings: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``: the k best other vectors for each row where ``is_query`` holds.

    ``embeddings`` has ``vec_id`` and ``embedding``.  A component x counts as floor(scale * x).
    Equal scores go to the smaller id.
    """
    sound = F.col("vec_id").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    kept = embeddings.where(sound).select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("vector"), is_query.alias("asks"))
    shards = kept.count() // SHARD_ROWS + 1
    kept = kept.withColumns({"width": F.size("vector"), "shard": F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")})
    vectors = kept.drop("asks")

    queries = kept.where("asks").drop("asks")
    near = cut(_searched(vectors, queries.withColumn("floor", F.lit(None).cast("long")), k))
    floors = near.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("floor"))
    others = F.array_except(F.sequence(F.lit(0), F.lit(shards - 1)), F.array(F.col("shard")))
    asked = queries.join(floors.withColumnRenamed("query_id", "vec_id"), "vec_id", "left").withColumn("shard", F.explode(others))
    far = _searched(vectors, asked.select("vec_id", "vector", "width", "shard", "floor"), k)

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = near.union(far).distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
