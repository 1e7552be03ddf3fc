"""Exact search for the vectors with the highest inner product, without random access.

Every dimension of a block of vectors is a list sorted by value.  A query reads all lists in
step, each from the end that helps it most.  What an unread entry can still give lies between
the list's far end and the value last read, so every vector has a lower and an upper bound of its
score.  Reading stops once few vectors can still reach the k-th best lower bound, and those few
get their exact scores.

Queries that have read equally far share what they read: two matrices hold, for every vector, the
values read so far and the bounds of the unread ones, and one product gives the bounds of all
these queries at once.

Queries and vectors meet in pairs of bounded blocks, so no task holds more than one block of
either at a time, and each block's k best are merged at the end.
"""

from __future__ import annotations

import math
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.session import stage

BLOCK_VECTORS = 4096
BLOCK_QUERIES = 4096
SCALE = 256
#: Queries that read the lists together.
TOGETHER = 256
#: Share of the lists read before each look at the bounds.
DEPTHS = (1 / 4, 1 / 2, 3 / 4, 1.0)


class SortedLists:
    """The integer vectors of one block (rows) as one sorted list per dimension."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.exact = vectors.astype(np.float64)
        self.lists = np.sort(self.exact, axis=0)
        self.read = cache(self.read)

    def read(self, depth: float) -> tuple[np.ndarray, np.ndarray]:
        """Least and most that every vector's components can be after reading this share of the lists.

        The left half of the columns is read from the high end, for positive weights; the right
        half from the low end, for negative ones.  Values equal to the last one are read too.
        """
        upto = math.ceil(len(self.lists) * depth)
        lowest, highest = self.lists[0], self.lists[-1]
        from_top, from_bottom = self.lists[-upto], self.lists[upto - 1]
        worst = [np.where(self.exact >= from_top, self.exact, lowest), np.where(self.exact <= from_bottom, self.exact, highest)]
        best = [np.maximum(self.exact, from_top), np.minimum(self.exact, from_bottom)]
        return np.hstack(worst), np.hstack(best)

    def candidates(self, queries: np.ndarray, k: int) -> list[np.ndarray]:
        """For each query, the positions of every vector that can be among its k best, ties included."""
        n = len(self.vectors)
        found = [np.arange(n)] * len(queries)
        if n <= 4 * k:
            return found
        weights = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)]).astype(np.float64)
        largest = np.abs(self.lists[[0, -1]]).max(axis=0)
        slack = 1e-12 * (np.abs(weights) @ np.tile(largest, 2))  # doubles round beyond 2**53
        reading = np.arange(len(queries))
        for depth in DEPTHS:
            worst, best = self.read(depth)
            low, high = weights[reading] @ worst.T, weights[reading] @ best.T
            bar = np.partition(low, n - k, axis=1)[:, n - k] - 2 * slack[reading]
            able = high >= bar[:, None]
            done = (able.sum(axis=1) <= max(4 * k, n // 8)) | (depth == DEPTHS[-1])
            for at in np.flatnonzero(done):
                found[reading[at]] = np.flatnonzero(able[at])
            reading = reading[~done]
            if not len(reading):
                break
        return found


def _best(lists: SortedLists, able: np.ndarray, rows: np.ndarray, ids: np.ndarray, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and exact scores of the k best vectors but the query's own row, ties to the smaller id."""
    able = able[rows[able] != own]
    scores = lists.vectors[able] @ query
    first = np.lexsort((ids[able], -scores))[:k]
    return able[first], scores[first]


def top_inner_products(
    spark: SparkSession,
    vectors: DataFrame,
    is_query: F.Column,
    k: int,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    block_vectors: int = BLOCK_VECTORS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """The k vectors with the highest inner product for every row of ``vectors`` that ``is_query`` marks.

    Components become ``floor(256 * x)``, so scores are exact integers.  Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``; equal scores rank by smaller ``vec_id``.  A query
    meets every row but its own, and a row that repeats its id counts as another row.  Rows take
    no part if their id or vector is null or if a component is null or not finite; only vectors
    of equal length are compared.  Fewer than k other rows are all returned.
    """
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col(vec_id).isNotNull() & F.col(embedding).isNotNull()).where(finite)
    rows = usable.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(vec_id).cast("long").alias("id"),
        F.transform(embedding, lambda x: F.floor(x.cast("double") * SCALE)).alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("asks"),
    )
    rows = stage(spark, rows.withColumn("size", F.size("vector")), "vectors")
    n, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    blocks, turns = max(1, math.ceil(n / block_vectors)), max(1, math.ceil(asking / block_queries))

    def every(count: int) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    names = ["held_size", "held_block", "held_turn", "held_row", "held_id", "held_vector"]
    offered = rows.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int")).select("size", "block", every(turns).alias("turn"), "row", "id", "vector").toDF(*names)
    queries = rows.where("asks").withColumn("turn", F.pmod(F.xxhash64("row"), F.lit(turns)).cast("int")).select("size", every(blocks).alias("block"), "turn", "row", "id", "vector")

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        row, id_, vector = table.columns[-3:]
        flat = vector.combine_chunks().flatten().to_numpy(zero_copy_only=False)
        return row.to_numpy(), id_.to_numpy(), flat.astype(np.int64).reshape(table.num_rows, -1)

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        found: dict[str, list] = {"query_row": [], "query_id": [], "vec_id": [], "score": []}
        if asked.num_rows and held.num_rows:
            own, own_ids, asks = matrix(asked)
            at, ids, values = matrix(held)
            lists = SortedLists(values)
            for start in range(0, len(asks), TOGETHER):
                group = slice(start, start + TOGETHER)
                able = lists.candidates(asks[group], k + 1)
                for row, query_id, query, near in zip(own[group], own_ids[group], asks[group], able):
                    best, scores = _best(lists, near, at, ids, query, row, k)
                    found["query_row"] += [row] * len(best)
                    found["query_id"] += [query_id] * len(best)
                    found["vec_id"] += ids[best].tolist()
                    found["score"] += scores.tolist()
        return pa.table({name: pa.array(values, pa.int64()) for name, values in found.items()})

    best = queries.groupBy("size", "block", "turn").cogroup(offered.groupBy(*names[:3])).applyInArrow(search, "query_row long, query_id long, vec_id long, score long")
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
