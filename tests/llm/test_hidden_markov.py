"""Likelihoods against all state paths, and scores against direct sums."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorlake.llm.hidden_markov import HiddenMarkov, language_scores, rare_word_leanings


def small_model():
    rng = np.random.default_rng(1)
    start, moves, emits = rng.random(3), rng.random((3, 3)), rng.random((5, 3))
    return HiddenMarkov(start / start.sum(), moves / moves.sum(axis=1, keepdims=True), emits / emits.sum(axis=0))


def by_paths(model, symbols):
    """Weight of every state path."""
    for path in itertools.product(range(3), repeat=len(symbols)):
        p = model.start[path[0]] * model.emits[symbols[0], path[0]]
        for a, b, s in zip(path, path[1:], symbols[1:]):
            p *= model.moves[a, b] * model.emits[s, b]
        yield path, p


def test_forward_recursion_sums_all_paths():
    model, texts = small_model(), [np.array(t) for t in ([0, 1, 4, 2], [3], [2, 2, 2, 1, 0, 4], [1, 0])]
    expected = [math.log10(sum(p for _, p in by_paths(model, t))) for t in texts]
    assert np.allclose(model.log10_likelihood(texts), expected)


def test_expected_counts_sum_all_paths():
    model, rows = small_model(), np.array([[0, 1, 4, 2], [3, 3, 0, 1]])
    start, moves, emits = np.zeros(3), np.zeros((3, 3)), np.zeros((5, 3))
    for row in rows:
        total = sum(p for _, p in by_paths(model, row))
        for path, p in by_paths(model, row):
            start[path[0]] += p / total
            for t, s in enumerate(row):
                emits[s, path[t]] += p / total
                if t:
                    moves[path[t - 1], path[t]] += p / total
    a, b, c, _ = model.expected(rows)
    assert np.allclose(a, start) and np.allclose(b, moves) and np.allclose(c, emits)


@pytest.mark.parametrize("frequent", [5, 1000])
def test_scores(spark, frequent):
    rng = random.Random(11)
    tongues = [[f"{t}{i}" for i in range(40)] for t in ("a", "ö", "c")]
    texts = [" ".join(rng.choices(rng.choice(tongues), k=rng.randrange(1, 60))) for _ in range(300)]
    texts += [None, "", "unseen Words\nonly", "A1 a1", "a1 " * 3000]
    docs = spark.createDataFrame([(i, t, 0.0) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    found = {r.doc_id: r for r in language_scores(spark, docs, F.col("doc_id") % 5 != 1, states=3, frequent_words=frequent).collect()}
    tokens = [[*(t or "").lower().split(), ""] for t in texts]
    counts = Counter(w for i, t in enumerate(tokens) if i % 5 != 1 for w in t)
    total = sum(counts.values())
    gain = 0
    for i, t in enumerate(tokens):
        r = found[i]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in t)
        assert (r.learned, r.n_tokens, r.n_known, r.train_tokens) == (i % 5 != 1, len(t), sum(counts[w] > 0 for w in t), total)
        assert r.base_score == pytest.approx(base) and r.score < 0
        gain += (r.score - r.base_score) * (i % 5 == 1)
    assert gain > 0
    assert language_scores(spark, docs.where("false"), F.lit(True)).count() == 0


def test_probabilities_of_all_words_add_up(spark):
    """Within a rare symbol and state, the shares of all known words and of the unseen ones sum to one."""
    rng = random.Random(12)
    tongues = [[f"{t}{i}" for i in range(30)] for t in ("a", "ö")]
    texts = [" ".join(rng.choices(rng.choice(tongues), k=20)) for _ in range(200)]
    seen = sorted({w for t in texts for w in t.split()})
    coded, model = coded_by_hand(spark, texts)
    words, unseen, totals = rare_word_leanings(spark, coded, model)
    found = {bytes(r.word).decode(): (r["count"], np.frombuffer(r.leaning, np.uint8)) for r in words.collect()}
    counts = Counter(w for t in texts for w in t.split())
    assert {w: c for w, (c, _) in found.items()} == counts and sorted(found) == seen
    for symbol, of_symbol in enumerate(("a", "ö")):
        parts = sum((c + 0.5) * leaning for w, (c, leaning) in found.items() if w[0] == of_symbol)
        assert np.allclose((parts + 0.5 * unseen[symbol]) / totals[symbol], 1)
    # the made-up model emits the first symbol mostly in state 0
    assert found["a1"][1][0] > found["a1"][1][1] and found["ö1"][1][1] > found["ö1"][1][0]


def coded_by_hand(spark, texts):
    rows = []
    for text in texts:
        rare = [w.encode() for w in text.split()]
        rows.append((np.array([*(0 if w.isascii() else 1 for w in rare), 2], "<u2").tobytes(), rare))
    model = HiddenMarkov(np.array([0.5, 0.5]), np.array([[0.9, 0.1], [0.1, 0.9]]), np.array([[0.8, 0.1], [0.1, 0.8], [0.1, 0.1]]))
    return spark.createDataFrame(rows, "symbols binary, rare array<binary>").repartition(3), model
