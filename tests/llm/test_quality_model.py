"""The quality model: its arithmetic, and accuracy on texts it has not seen."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from sensorlake.llm import quality_model as qm


def test_linear_time_sum_equals_all_pairs():
    rng = np.random.default_rng(1)
    model = qm.FactorisationMachine(0.3, rng.normal(size=20), rng.normal(size=(20, 4)))
    at, value = np.array([1, 5, 7, 19, 2, 3]), rng.normal(size=6)
    pairs = lambda i: sum(value[a] * value[b] * model.factors[at[a]] @ model.factors[at[b]] for a in i for b in i if a < b)
    expected = [0.3 + sum(model.weights[at[a]] * value[a] for a in i) + pairs(i) for i in (range(4), range(4, 6))]
    assert np.allclose(model.raw(at, value, np.array([0, 4])), expected)


def made_up_texts(n, rng):
    vocabulary = [f"{a}{b}" for a in ("the", "or", "an", "tion", "wh") for b in ("sa", "re", "lo", "mi")]
    for i in range(n):
        words = rng.choices(vocabulary, k=rng.randrange(5, 200))
        good = i % 4 != 0
        yield i, " ".join(words) if good else rng.choice((" | ".join(words), " ".join(w + "%%%" for w in words), " ".join(words).upper() + "!!")), int(good)


def test_held_out_accuracy(spark):
    rows = list(made_up_texts(1200, random.Random(2)))
    docs = spark.createDataFrame([(i, t, 0.0) for i, t, _ in rows], "doc_id long, text string, label double")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows] + [(None, 1), (3, None), (5000, 1)], "doc_id long, quality int")
    model = qm.train(spark, docs, labels, F.col("doc_id") % 3 != 1)
    scored = qm.score(spark, docs, model).where("doc_id % 3 = 1").collect()
    truth = {i: q for i, _, q in rows}
    right = [(r.score >= 0.5) == bool(truth[r.doc_id]) for r in scored]
    assert np.mean(right) > 0.97
    odd = spark.createDataFrame([(1, None), (2, ""), (3, " \n"), (4, "word " * 200_000)], "doc_id long, text string")
    scores = [r.score for r in qm.score(spark, odd, model).collect()]
    assert all(0 <= s <= 1 for s in scores) and scores[0] == scores[1] == scores[2]


def test_no_labels_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    model = qm.train(spark, docs, none)
    assert len(qm.score(spark, docs, model).collect()) == 1
    assert qm.score(spark, docs.where("false"), model).count() == 0
