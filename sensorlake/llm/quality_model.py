"""A factorisation machine that tells good texts from bad ones.

A text's features are its hashed words and a few statistics of its make-up.  Besides a weight,
every feature has a short vector, and two features in one text interact by the product of their
vectors.  The sum over all pairs is taken in linear time: half of the squared sum less the sum of
squares.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_SLOTS = 2**16
FACTORS = 8
#: The model learns from at most this many labelled texts, chosen by a hash of their ids.
MOST_LABELLED = 8000
EPOCHS = 6
BATCH = 64
SEED = 11

_CLASS = np.zeros(256, dtype=np.int64)
for _k, _chars in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&|<>!@^~=_{}[]\\/", b".,;:?'\"()-", bytes(range(128, 256)), b"\t\n\v\f\r "), 1):
    _CLASS[list(_chars)] = _k
STATISTICS = 13


def statistics(text: bytes, words: list[bytes], counts: Counter) -> np.ndarray:
    """Shares and log lengths that describe a text's make-up, each about 0 to 1."""
    if not words:
        return np.zeros(STATISTICS)
    shares = np.bincount(_CLASS[np.frombuffer(text, dtype=np.uint8)], minlength=7) / len(text)
    lines = [x for x in text.split(b"\n") if x.strip()]
    return np.array([
        1.0,
        *(np.sqrt(shares[1:6])),
        np.log1p(len(words)) / 10,
        min(len(text) / len(words) / 20, 2.0),
        len(counts) / len(words),
        counts.most_common(1)[0][1] / len(words),
        len(set(lines)) / len(lines),
        np.log1p(len(words) / len(lines)) / 10,
        sum(len(w) == 1 for w in words) / len(words),
    ])


def features(text: bytes | None, slots: int = WORD_SLOTS) -> tuple[np.ndarray, np.ndarray]:
    """Feature positions and values; word values have length 1 together, statistics come last."""
    text = text or b""
    words = text.lower().split()
    counts = Counter(words)
    stats = statistics(text, words, counts)
    at = np.fromiter((crc32(w) % slots for w in counts), dtype=np.int64, count=len(counts))
    value = np.log1p(np.fromiter(counts.values(), dtype=np.float64, count=len(counts)))
    if len(counts):
        at, inverse = np.unique(at, return_inverse=True)
        value = np.bincount(inverse, value)
        value /= np.sqrt((value**2).sum())
    return np.concatenate([at, slots + np.arange(STATISTICS)]), np.concatenate([value, stats])


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def raw(self, at: np.ndarray, value: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Log odds of texts whose features lie one after the other, beginning at ``starts``."""
        scaled = self.factors[at] * value[:, None]
        sums, squares = np.add.reduceat(scaled, starts), np.add.reduceat(scaled**2, starts)
        return self.bias + np.add.reduceat(self.weights[at] * value, starts) + 0.5 * (sums**2 - squares).sum(axis=1)

    def probability(self, texts: list[bytes | None]) -> np.ndarray:
        if not texts:
            return np.zeros(0)
        found = [features(t) for t in texts]
        starts = np.concatenate(([0], np.cumsum([len(a) for a, _ in found])[:-1]))
        odds = self.raw(np.concatenate([a for a, _ in found]), np.concatenate([v for _, v in found]), starts)
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def fit(examples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, factors: int = FACTORS, epochs: int = EPOCHS, seed: int = SEED) -> FactorisationMachine:
    """Learn by stochastic gradients with a step size per weight; both labels count alike in total."""
    random = np.random.default_rng(seed)
    size = WORD_SLOTS + STATISTICS
    model = FactorisationMachine(0.0, np.zeros(size), random.normal(0, 0.05, (size, factors)))
    if not len(labels) or labels.min() == labels.max():
        model.bias = 0.0 if not len(labels) else 4.0 * (2 * labels[0] - 1)
        return model
    share = labels.mean()
    importance = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
    past_w, past_v = np.full(size, 1e-2), np.full((size, factors), 1e-2)
    for _ in range(epochs):
        for chosen in np.array_split(random.permutation(len(labels)), max(1, len(labels) // BATCH)):
            lengths = np.array([len(examples[i][0]) for i in chosen])
            at = np.concatenate([examples[i][0] for i in chosen])
            value = np.concatenate([examples[i][1] for i in chosen])
            starts = np.concatenate(([0], np.cumsum(lengths)[:-1]))
            odds = np.clip(model.raw(at, value, starts), -30, 30)
            error = (1 / (1 + np.exp(-odds)) - labels[chosen]) * importance[chosen] / len(chosen)
            each = np.repeat(error, lengths)
            scaled = model.factors[at] * value[:, None]
            sums = np.repeat(np.add.reduceat(scaled, starts), lengths, axis=0)
            slots, inverse = np.unique(at, return_inverse=True)
            step_w = np.bincount(inverse, each * value)
            by_factor = (each * value)[:, None] * (sums - scaled)
            step_v = np.stack([np.bincount(inverse, by_factor[:, f]) for f in range(factors)], axis=1)
            past_w[slots] += step_w**2
            past_v[slots] += step_v**2
            model.weights[slots] -= 0.2 * step_w / np.sqrt(past_w[slots])
            model.factors[slots] -= 0.05 * step_v / np.sqrt(past_v[slots])
            model.bias -= 0.1 * error.sum()
    return model


def train(spark: SparkSession, docs: DataFrame, labels: DataFrame, may_learn: Column | None = None, doc_id: str = "doc_id", text: str = "text", label: str = "quality", most: int = MOST_LABELLED) -> FactorisationMachine:
    """Fit the model on a sample of at most ``most`` labelled texts.

    ``may_learn`` is a condition on ``labels`` that holds rows back.  Rows with a null id or label
    teach nothing; a text that occurs under several ids counts for each.
    """
    usable = labels.where(F.col(doc_id).isNotNull() & F.col(label).isin(0, 1))
    if may_learn is not None:
        usable = usable.where(may_learn)
    usable = usable.select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label")).distinct()
    chosen = usable.orderBy(F.xxhash64("id"), "label").limit(most)
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).cast("binary").alias("text")).join(chosen, "id")

    @F.pandas_udf("at binary, value binary")
    def described(texts: pd.Series) -> pd.DataFrame:
        found = [features(t) for t in texts]
        return pd.DataFrame({"at": [a.astype("<u4").tobytes() for a, _ in found], "value": [v.astype("<f4").tobytes() for _, v in found]})

    found = rows.select("id", "label", described("text").alias("x")).select("id", "label", "x.*").collect()
    found.sort(key=lambda r: (r.id, r.label, r.at, r.value))
    examples = [(np.frombuffer(r.at, "<u4"), np.frombuffer(r.value, "<f4")) for r in found]
    return fit(examples, np.array([r.label for r in found], dtype=np.float64))


def score(spark: SparkSession, docs: DataFrame, model: FactorisationMachine, text: str = "text", into: str = "score") -> DataFrame:
    """Add the probability that a text is good; null texts score as empty ones."""
    shared = spark.sparkContext.broadcast((model.bias, model.weights, model.factors))

    @F.pandas_udf("double")
    def probability(texts: pd.Series) -> pd.Series:
        held, values = FactorisationMachine(*shared.value), list(texts)
        parts = [held.probability(values[i : i + 256]) for i in range(0, len(values), 256)]
        return pd.Series(np.concatenate(parts) if parts else np.zeros(0))

    return docs.withColumn(into, probability(F.col(text).cast("binary")))
