"""Groups of near-duplicates against every pair compared one by one."""

from __future__ import annotations

import itertools
import random

import pytest
import xxhash

from sensorlake.llm import near_duplicates as nd
from sensorlake.llm.components import smallest_reachable


def fingerprint(text, shingle=3):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    parts = [b" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(nodes, linked):
    """Smallest node that each node reaches."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in itertools.combinations(nodes, 2):
        if linked(a, b):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {n: find(n) for n in nodes}


def made_up_texts():
    """Invented texts: copies, texts with a changed word, and odd ones."""
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = [" ".join(rng.choices(vocabulary, k=200)) for _ in range(12)]
    for base in texts[:4]:
        words = base.split()
        for _ in range(6):
            changed = list(words)
            changed[rng.randrange(200)] = "changed"
            texts.append(" ".join(changed))
    return [*texts, texts[5], texts[5].upper(), None, "", " \n\t", "one", "One two", "one two three", "é È x"]


def test_groups_match_all_pairs(spark):
    texts = made_up_texts()
    rows = [(i + 10, t, "x", i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, root int")
    found = {r.doc_id: r for r in nd.near_duplicates(spark, docs).collect()}
    prints = {i + 10: fingerprint(t) for i, t in enumerate(texts)}
    expected = groups(sorted(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert {i: r.fingerprint % 2**64 for i, r in found.items()} == prints
    assert {i: r.component_id for i, r in found.items()} == expected
    assert len(set(expected.values())) < len(texts) - 10

    kept = nd.drop_near_duplicates(spark, docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected.values()))


def test_null_ids_and_repeated_rows(spark):
    rows = [(None, "a b c d"), (None, "e f g h"), (5, "i j k l"), (5, "i j k l"), (5, "m n o p")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert nd.near_duplicates(spark, docs).count() == 5
    kept = nd.drop_near_duplicates(spark, docs).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, "a b c d"), (0, "e f g h"), (5, "i j k l"), (5, "m n o p")]


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert nd.near_duplicates(spark, docs).count() == 0
    assert nd.drop_near_duplicates(spark, docs).count() == 0


@pytest.mark.parametrize("partitions", [2, 3])
def test_links_match_all_pairs(spark, partitions, monkeypatch):
    """Many fingerprints share the low half here, so their thresholds move to other partitions."""
    monkeypatch.setattr(nd, "FREQUENT", 5)
    rng = random.Random(partitions)
    prints = {rng.getrandbits(64) for _ in range(60)} | {rng.getrandbits(32) << 32 | 12345 for _ in range(60)}
    for p in list(prints)[:80]:
        for k in (1, 2, 3, 4):
            q = p
            for b in rng.sample(range(64), k):
                q ^= 1 << b
            prints.add(q)
    signed = [p - 2**64 if p >= 2**63 else p for p in prints]
    frame = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    found = {(r.a, r.b) for r in nd.near_links(spark, frame, 3, partitions).collect()}
    near = lambda a, b: ((a ^ b) % 2**64).bit_count() <= 3
    assert found == {(min(a, b), max(a, b)) for a, b in itertools.combinations(signed, 2) if near(a, b)}


def test_chains_stars_and_rings_find_their_smallest_node(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 260)] + [(50, 51), (51, 52), (52, 50), (9, 9)]
    found = smallest_reachable(spark, spark.createDataFrame(links, "a long, b long")).collect()
    expected = {i: 100 for i in range(100, 141)} | {i: 7 for i in [7, *range(200, 260)]} | {50: 50, 51: 50, 52: 50}
    assert {r.node: r.root for r in found} == expected and len(found) == len(expected)
