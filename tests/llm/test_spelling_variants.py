"""Spelling groups against a comparison of all words with all."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from sensorlake.llm import spelling_variants as sv


def one_apart(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    a, b = sorted((a, b), key=len)
    i = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a[i:] == b[i + 1 :] or a[i + 1 :] == b[i + 1 :]


def expected(texts, least_count):
    lower = str.maketrans(sv.CAPITALS, sv.CAPITALS.lower())
    counts = Counter(w for t in texts for w in re.findall(sv.LETTERS, (t or "").translate(lower)) if len(w) >= 6)
    n = {w: c for w, c in counts.items() if c >= least_count}
    near = {w: [x for x in n if one_apart(w, x)] for w in n}
    best = {w: min(near[w], key=lambda x: (-n[x], x)) for w in n if near[w]}
    form = {w: x for w, x in best.items() if n[x] >= 5 * n[w]}
    rows = set()
    for w in n:
        root = w
        while root in form:
            root = form[root]
        rows.add((w, form.get(w), root, n[w], len(near[w]), n.get(form.get(w))))
    return rows


def made_up_texts():
    rng = random.Random(13)
    stems = ["".join(rng.choice("abÉé") for _ in range(rng.randrange(6, 10))) for _ in range(30)]
    words = []
    for stem in stems:
        words += [stem] * rng.choice([1, 5, 30, 200])
        for _ in range(8):
            at = rng.randrange(len(stem) + 1)
            words += [stem[:at] + rng.choice(["", "a", "b"]) + stem[at + rng.randrange(2) :]] * rng.choice([1, 2, 6, 40])
    words += ["a" * k for k in (6, 7, 8, 60, 61, 3000, 3001) for _ in range(2)] + ["MiXed-caseword", "mixed,Caseword"] * 3
    rng.shuffle(words)
    return [" ".join(words[i : i + 50]) for i in range(0, len(words), 50)] + [None, "", "12 34"]


@pytest.mark.parametrize("long_list", [0, 3, 100])
def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch, long_list):
    monkeypatch.setattr(sv, "LONG_LIST", long_list)
    texts = made_up_texts()
    docs = spark.createDataFrame([(t, "clash", 1) for t in texts], "text string, word string, n int")
    found = [tuple(r) for r in sv.spelling_variants(spark, docs, least_count=2).collect()]
    assert len(found) == len(set(found))
    assert set(found) == expected(texts, 2)
    assert len({r[2] for r in found}) < len(found)


def test_no_words(spark):
    docs = spark.createDataFrame([(None,), ("short",)], "text string")
    assert sv.spelling_variants(spark, docs).collect() == []
    assert sv.spelling_variants(spark, docs.limit(0)).collect() == []
