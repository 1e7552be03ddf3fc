"""Top inner products against all products."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorlake.llm.vector_search import SortedLists, top_inner_products


def brute(rows, k, every):
    whole = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = set()
    for at, (q, v) in enumerate(whole):
        if q % every == 0:
            others = [(-sum(a * b for a, b in zip(v, w)), i) for n, (i, w) in enumerate(whole) if n != at and len(w) == len(v)]
            found |= {(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(others)[:k], 1)}
    return found


@pytest.mark.parametrize("blocks", [(4096, 4096), (40, 3)])
def test_matches_all_products(spark, blocks):
    rng = np.random.default_rng(1)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(0, 0.2, (300, 8)).astype(np.float32))]
    rows += [(i, rows[3][1]) for i in range(300, 330)]  # copies tie
    rows += [(400, None), (None, rows[0][1]), (420, [float("nan")] * 8), (440, [float("inf")] * 8), (460, [None] * 8), (480, [0.1] * 3), (500, [0.2] * 3), (520, [0.0] * 8)]
    frame = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], "vec_id long, embedding array<float>, row string, rank int")
    found = top_inner_products(spark, frame, F.col("vec_id") % 20 == 0, 5, block_vectors=blocks[0], block_queries=blocks[1])
    found = [tuple(r) for r in found.select("query_id", "rank", "vec_id", "score").collect()]
    assert set(found) == brute(rows, 5, 20) and len(found) == len(set(found))


def test_few_or_no_rows(spark):
    one = spark.createDataFrame([(0, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert top_inner_products(spark, one, F.lit(True), 5).count() == 0
    assert top_inner_products(spark, one.where("false"), F.lit(True), 5).count() == 0


def test_reading_stops_early_and_loses_no_candidate():
    rng = np.random.default_rng(2)
    vectors = np.floor(rng.normal(0, 50, (4000, 6))).astype(np.int64)
    lists, left = SortedLists(vectors), []
    queries = np.floor(rng.normal(0, 50, (30, 6))).astype(np.int64)
    for query, able in zip(queries, lists.candidates(queries, 5)):
        scores = vectors @ query
        assert set(np.flatnonzero(scores >= np.sort(scores)[-5])) <= set(able)
        left.append(len(able))
    assert np.mean(left) < 400
