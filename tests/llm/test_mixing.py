"""The mix against a plain running total, and its targets against repeated sharing."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from sensorlake.llm.mixing import mix, mixed_documents


def shared_out(sizes, weights=(5, 2, 1), share=1.5, most=2.0):
    """Share the budget by weight again and again, until no source is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    fixed, free = {}, set(order)
    while free:
        rest = share * sum(sizes.values()) - sum(fixed.values())
        target = {s: rest * weight[s] / sum(weight[x] for x in free) for s in free}
        above = {s for s in free if target[s] > most * sizes[s]}
        if not above:
            return fixed | target
        fixed |= {s: most * sizes[s] for s in above}
        free -= above
    return fixed


def made_up_documents():
    rng = random.Random(4)
    sources = ["b", "a", None, "Z", "é", "hot", "empty"]
    rows = [(i, " ".join(["w"] * rng.randrange(0, 60)), rng.choice(sources[:5] + ["hot"] * 5)) for i in range(900)]
    return rows + [(1000, None, "empty"), (1001, "", "empty"), (1002, "x " * 5000, "a"), (None, "a b", "b"), *[(2000, "same row", "b")] * 3]


def test_budgets_are_met_to_the_word(spark):
    rows = made_up_documents()
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, source string, size int, target int")
    found = mix(spark, docs).collect()
    assert len(found) == len(rows)
    sizes = defaultdict(int)
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    expected = shared_out(sizes)
    taken, by_id = defaultdict(int), {r[0]: r[2] for r in rows}
    for r in found:
        source = by_id[r.doc_id]
        assert r.source_size == sizes[source] and r.target == pytest.approx(expected[source])
        assert 0 <= r.taken <= 2 * r.size
        taken[source] += r.taken
    assert all(abs(taken[s] - expected[s]) <= 0.5 for s in sizes)
    again = mix(spark, docs.repartition(7)).collect()
    key = lambda r: (r.doc_id or -1, r.text_key, r.taken)
    assert sorted(map(key, found)) == sorted(map(key, again))


def test_documents_stay_whole(spark):
    rows = made_up_documents()
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = {(r.doc_id, r.size): -(-r.taken // r.size) for r in mix(spark, docs).collect() if r.taken}
    mixed = mixed_documents(spark, docs)
    assert mixed.columns == docs.columns
    copies = defaultdict(int)
    for r in mixed.collect():
        assert (r.doc_id, r.text, r.source) in set(rows)
        copies[r.doc_id, len(r.text.split())] += 1
    assert {k: v for k, v in copies.items() if k[0] != 2000} == {k: v for k, v in taken.items() if k[0] != 2000}


def test_no_rows_and_no_words(spark):
    none = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mix(spark, none).count() == 0
    empty = spark.createDataFrame([(1, None, None), (2, "", "a")], "doc_id long, text string, source string")
    assert [(r.size, r.taken) for r in mix(spark, empty).collect()] == [(0, 0), (0, 0)]
