"""Score texts with a hidden Markov language model trained on the corpus.

The model walks through hidden states and emits a word in each.  Frequent words are symbols of
their own; while the states are trained, every other word is one of a few rare symbols.
Baum-Welch trains the model: tasks sum expected counts over their part of the corpus, and the sums
give the next parameters.  A last pass counts in which states each rare word stands, so that every
word of the corpus has its own probability in every state; unseen words share one.  The forward
recursion then yields each whole text's exact likelihood.

What is known of the words is a table, never held in one place: texts carry their rare words to it
by a join, and only the frequent words are shared with all tasks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.session import stage

STATES = 8
#: Words shared with all tasks; the others are a table as large as the vocabulary.
FREQUENT_WORDS = 60_000
PASSES = 2
#: Training reads the corpus in stretches of this many tokens.
STRETCH = 64
#: Expected counts start from guesses that a few passes over this many stretches have sharpened.
FIRST_STRETCHES = 4000
FIRST_PASSES = 25
MOST_HELD = 400_000
SEED = 5
#: A rare word leans to the states of its own occurrences as if it had this many more, average ones.
AVERAGE_OCCURRENCES = 2.0
#: Expected occurrences of rare words are whole numbers of such parts: they take little room in a shuffle,
#: and their sums are the same in whatever order tasks end.  Beside the average occurrences above, half a
#: part moves a leaning by less than one in a hundred.
PARTS = 32
END = b""


def words(text: bytes | None) -> list[bytes]:
    """Lower-cased words (A-Z only; runs of anything but ASCII white space) and the end token."""
    return [*(text or b"").lower().split(), END]


def rare_symbol(word: bytes) -> int:
    """Rare words with characters beyond ASCII are one symbol, the others another."""
    return 0 if word.isascii() else 1


RARE_SYMBOLS = 2


def token_counts(docs: DataFrame) -> DataFrame:
    """``word`` (binary) and ``count`` over the texts in column ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()

        def out() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.binary()), pa.array(held.values(), pa.int64())], ["word", "count"])

        for batch in batches:
            for text in batch.column(0):
                held.update(words(text.as_py()))
            if len(held) > MOST_HELD:
                yield out()
                held = Counter()
        yield out()

    parts = docs.select(F.col("text").cast("binary")).mapInArrow(count, "word binary, count long")
    return parts.groupBy("word").agg(F.sum("count").alias("count"))


@dataclass
class HiddenMarkov:
    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray  # symbol x state

    def posteriors(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        """State probabilities (position x stretch x state) of equally long stretches, expected moves and log likelihood."""
        n, length = symbols.shape
        ahead = np.empty((length, n, len(self.start)))
        scale = np.empty((length, n))
        now = self.start * self.emits[symbols[:, 0]]
        for t in range(length):
            if t:
                now = (now @ self.moves) * self.emits[symbols[:, t]]
            scale[t] = now.sum(axis=1)
            now = now / scale[t][:, None]
            ahead[t] = now
        back = np.ones((n, len(self.start)))
        moves = np.zeros_like(self.moves)
        for t in range(length - 1, -1, -1):
            posterior = ahead[t] * back
            if t:
                after = self.emits[symbols[:, t]] * back / scale[t][:, None]
                moves += ahead[t - 1].T @ after
                back = after @ self.moves.T
            ahead[t] = posterior
        return ahead, moves * self.moves, float(np.log(scale).sum())

    def expected(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
        """Expected starts, moves and emissions over equally long stretches, and their log likelihood."""
        ahead, moves, likelihood = self.posteriors(symbols)
        flat = symbols.T.ravel()
        emits = np.stack([np.bincount(flat, ahead[:, :, k].ravel(), minlength=len(self.emits)) for k in range(len(self.start))], axis=1)
        return ahead[0].sum(axis=0), moves, emits, likelihood

    @classmethod
    def from_counts(cls, start: np.ndarray, moves: np.ndarray, emits: np.ndarray, share: np.ndarray) -> HiddenMarkov:
        """Parameters from expected counts; every state also believes a little in the corpus as a whole."""
        start, moves = start + 1.0, moves + 1.0
        emits = emits + share[:, None] * (1.0 + 0.002 * emits.sum(axis=0))
        return cls(start / start.sum(), moves / moves.sum(axis=1, keepdims=True), emits / emits.sum(axis=0))

    def log10_likelihood(self, texts: list[np.ndarray]) -> np.ndarray:
        """Scaled forward recursion over whole texts, all texts of the batch in step."""
        lengths = np.array([len(t) for t in texts])
        order = np.argsort(-lengths, kind="stable")
        starts = np.concatenate(([0], np.cumsum(lengths[order])[:-1]))
        flat = np.concatenate([texts[i] for i in order])
        total = np.zeros(len(texts))
        going = np.searchsorted(-lengths[order], -np.arange(1, lengths.max() + 1), side="right")
        now = np.tile(self.start, (len(texts), 1))
        for t, n in enumerate(going):
            if t:
                now = now[:n] @ self.moves
            now = now * self.emits[flat[starts[:n] + t]]
            scale = now.sum(axis=1)
            total[:n] += np.log10(scale)
            now /= scale[:, None]
        result = np.empty(len(texts))
        result[order] = total
        return result


def _stretches(texts: Iterator[bytes], length: int = STRETCH) -> Iterator[np.ndarray]:
    """Symbols of many texts, end to end, in rows of equal length; the last row starts over to be full."""
    held, size = [], 0
    for text in texts:
        held.append(np.frombuffer(text, dtype="<u2"))
        size += len(held[-1])
        if size >= 4096 * length:
            flat = np.concatenate(held)
            cut = len(flat) // length * length
            yield flat[:cut].reshape(-1, length)
            held, size = [flat[cut:]], len(flat) - cut
    if size:
        yield np.resize(np.concatenate(held), (-(-size // length), length))


def fit(spark: SparkSession, coded: DataFrame, share: np.ndarray, states: int = STATES, passes: int = PASSES) -> HiddenMarkov:
    """Baum-Welch over column ``symbols`` (little-endian 16-bit symbols) of all rows.

    ``share`` is each symbol's share of the corpus.  Tasks return fixed-size sums.  The guess to
    start from comes from a few texts chosen by hash.
    """
    random = np.random.default_rng(SEED)
    size = len(share)
    model = HiddenMarkov.from_counts(
        np.ones(states), 20 * np.eye(states) + 1, size * share[:, None] * random.gamma(1.0, 1.0, (size, states)), share
    )
    first = stage(spark, coded.orderBy(F.xxhash64("row")).select("symbols").limit(FIRST_STRETCHES // 8), "first-texts")
    first = list(_stretches(iter([bytes(r[0]) for r in first.collect()])))
    if not first:
        return model
    sample = np.concatenate(first)[:FIRST_STRETCHES]
    for _ in range(FIRST_PASSES):
        *sums, _ = model.expected(sample)
        model = HiddenMarkov.from_counts(*sums, share)

    for _ in range(passes):
        shared = spark.sparkContext.broadcast((model.start, model.moves, model.emits))

        def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held = HiddenMarkov(*shared.value)
            start, moves, emits = np.zeros(states), np.zeros((states, states)), np.zeros((size, states))
            for some in _stretches(x.as_py() for b in batches for x in b.column(0)):
                a, b, c, _ = held.expected(some)
                start, moves, emits = start + a, moves + b, emits + c
            table = np.concatenate([start[None, :], moves, emits]).astype(np.float32)
            at = np.flatnonzero(table.any(axis=1))
            columns = {"at": at, **{f"k{k}": table[at, k].astype(np.float64) for k in range(states)}}
            yield pa.RecordBatch.from_pydict(columns)

        names = [f"k{k}" for k in range(states)]
        sums = coded.select("symbols").mapInArrow(expect, "at long, " + ", ".join(f"{k} double" for k in names))
        sums = sums.groupBy("at").agg(*[F.sum(k).alias(k) for k in names]).toPandas()
        table = np.zeros((1 + states + size, states))
        table[sums["at"]] = sums[names]
        model = HiddenMarkov.from_counts(table[0], table[1 : 1 + states], table[1 + states :], share)
    return model


def rare_word_states(spark: SparkSession, coded: DataFrame, model: HiddenMarkov) -> DataFrame:
    """``word``, ``count`` and expected occurrences in each state (``k0``, ``k1``, ..., in ``PARTS``) of all rare words.

    ``coded`` has the texts' ``symbols`` and, in order, the words behind the rare ones (``rare``).
    """
    shared = spark.sparkContext.broadcast((model.start, model.moves, model.emits))
    names = [f"k{k}" for k in range(len(model.start))]

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, waiting = HiddenMarkov(*shared.value), []

        def texts() -> Iterator[bytes]:
            for batch in batches:
                waiting.extend(batch.column(1).flatten().to_pylist())
                yield from batch.column(0).to_pylist()

        for some in _stretches(texts()):
            states = held.posteriors(some)[0].transpose(1, 0, 2)[some < RARE_SYMBOLS]
            met = pa.array(waiting[: len(states)], pa.binary()).dictionary_encode()
            del waiting[: len(states)]
            at = met.indices.to_numpy()
            size, states = len(met.dictionary), states[: len(at)]  # the last stretch starts over to be full
            sums = {name: np.rint(PARTS * np.bincount(at, states[:, k], minlength=size)).astype(np.int64) for k, name in enumerate(names)}
            yield pa.RecordBatch.from_pydict({"word": met.dictionary, "count": np.bincount(at, minlength=size), **sums})

    found = coded.select("symbols", "rare").mapInArrow(expect, "word binary, count long, " + ", ".join(f"{k} long" for k in names))
    return found.groupBy("word").agg(*[F.sum(c).alias(c) for c in ("count", *names)])


def rare_word_leanings(spark: SparkSession, coded: DataFrame, model: HiddenMarkov) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """How much each rare word leans to each state: a table, the unseen words' leanings and the totals.

    A word's ``leaning`` has one byte per state, from 1 to 255.  In a state, a rare symbol's
    probability is divided among its words by (count + 0.5) times leaning; unseen words count 0.
    """
    names = [f"k{k}" for k in range(len(model.start))]
    is_ascii = F.char_length(F.col("word").cast("string")) == F.octet_length("word")
    words_ = stage(spark, rare_word_states(spark, coded, model).withColumn("symbol", F.when(is_ascii, 0).otherwise(1)), "rare-words")
    average = np.full((RARE_SYMBOLS, len(names)), 1.0)
    for row in words_.groupBy("symbol").agg(*[F.sum(k).alias(k) for k in names]).collect():
        average[row["symbol"]] += [row[k] / PARTS for k in names]
    average /= average.sum(axis=1, keepdims=True)
    unseen = np.clip(np.round(255 * average), 1, 255)

    def leaning(k: int) -> Column:
        usual = F.when(F.col("symbol") == 0, float(average[0, k])).otherwise(float(average[1, k]))
        share = (F.col(names[k]) / PARTS + AVERAGE_OCCURRENCES * usual) / (F.col("count") + AVERAGE_OCCURRENCES)
        return F.least(F.greatest(F.round(255 * share), F.lit(1)), F.lit(255)).cast("int").alias(names[k])

    leaning_words = words_.select("word", "count", "symbol", *[leaning(k) for k in range(len(names))])
    totals = 0.5 * unseen
    for row in leaning_words.groupBy("symbol").agg(*[F.sum((F.col("count") + 0.5) * F.col(k)).alias(k) for k in names]).collect():
        totals[row["symbol"]] += [row[k] for k in names]
    packed = F.unhex(F.concat(*[F.lpad(F.hex(k), 2, "0") for k in names]))
    return leaning_words.select("word", "count", packed.alias("leaning")), unseen, totals


def language_scores(
    spark: SparkSession,
    docs: DataFrame,
    may_learn: Column,
    doc_id: str = "doc_id",
    text: str = "text",
    states: int = STATES,
    frequent_words: int = FREQUENT_WORDS,
    passes: int = PASSES,
) -> DataFrame:
    """One row per document with the log10 probability of its whole text.

    The model learns from the rows for which ``may_learn`` holds (null counts as no).  Returns
    ``doc_id``, ``learned``, ``n_tokens`` (words and one end token), ``n_known`` (tokens that occur
    in the texts learned from), ``train_tokens`` (N), ``base_score``, which gives every token its
    smoothed share (c + 0.5) / (N + 0.5 (V + 1)), and ``score``, the hidden Markov model's.  Null
    and empty texts are one end token; repeated rows count each time; no rows give no rows.
    """
    named = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.coalesce(may_learn, F.lit(False)).alias("learned"))
    counts = stage(spark, token_counts(named.where("learned")), "word-counts")
    train_tokens, kinds = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    top = stage(spark, counts.where(F.col("word") != F.lit(END)).orderBy(F.desc("count"), "word").limit(frequent_words), "frequent-words")
    top = sorted(((bytes(w), c) for w, c in top.collect()), key=lambda x: (-x[1], x[0]))
    ends = counts.where(F.col("word") == F.lit(END)).first()
    top = [(END, ends["count"] if ends else 0), *top]
    symbol = {w: RARE_SYMBOLS + i for i, (w, _) in enumerate(top)}
    known = np.array([0.0] * RARE_SYMBOLS + [c for _, c in top])
    shared = spark.sparkContext.broadcast((symbol, np.log10(known + 0.5)))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbols, logs = shared.value
        for batch in batches:
            rows = []
            for text in batch.column(0):
                tokens = words(text.as_py())
                found = list(map(symbols.get, tokens))
                rare = [w for w, s in zip(tokens, found) if s is None]
                if rare:
                    found = [rare_symbol(w) if s is None else s for w, s in zip(tokens, found)]
                coded = np.array(found, dtype="<u2")
                rows.append((coded.tobytes(), len(tokens), float(logs[coded[coded >= RARE_SYMBOLS]].sum()), rare))
            columns = list(zip(*rows)) or [[]] * 4
            kinds_ = [pa.binary(), pa.int64(), pa.float64(), pa.list_(pa.binary())]
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds_)]
            yield pa.RecordBatch.from_arrays([*arrays, batch.column(1), batch.column(2)], ["symbols", "n_tokens", "frequent", "rare", "doc_id", "learned"])

    id_type = dict(named.dtypes)["doc_id"]
    schema = f"symbols binary, n_tokens long, frequent double, rare array<binary>, doc_id {id_type}, learned boolean"
    coded = named.select(F.col("text").cast("binary"), "doc_id", "learned").mapInArrow(encode, schema)
    coded = stage(spark, coded.withColumn("row", F.monotonically_increasing_id()), "coded-texts")

    # what rare words weigh together, by symbol, for their shares within it
    listed = [w for w, _ in top]
    weighed = counts.select((F.col("count") + 0.5).alias("weight"), F.when(F.char_length(F.col("word").cast("string")) == F.octet_length("word"), 0).otherwise(1).alias("symbol"))
    mass = np.full(RARE_SYMBOLS, 0.5)
    for s, total in weighed.groupBy("symbol").agg(F.sum("weight")).collect():
        mass[s] += total
    for w, c in zip(listed, known[RARE_SYMBOLS:]):
        if c:
            mass[rare_symbol(w)] -= c + 0.5
    mass = np.maximum(mass, 0.5)

    share = np.concatenate([mass, known[RARE_SYMBOLS:] + 0.5])
    model = fit(spark, coded.where("learned"), share / share.sum(), states, passes)
    rare_words, unseen, totals = rare_word_leanings(spark, coded.where("learned"), model)
    trained = spark.sparkContext.broadcast((model.start, model.moves, model.emits, unseen, totals))

    @F.arrow_udf("double")
    def likelihood(texts: pa.Array, leanings: pa.Array) -> pa.Array:
        start, moves, emits, unseen, totals = trained.value
        scores = []
        for at in range(0, len(texts), 2000):
            some = [np.frombuffer(t, dtype="<u2") for t in texts[at : at + 2000].to_pylist()]
            flat = np.concatenate(some).astype(np.int64)
            ends = np.cumsum([len(t) for t in some])
            rare = np.flatnonzero(flat < RARE_SYMBOLS)
            leans = unseen[flat[rare]]
            listed = leanings[at : at + 2000]
            known = listed.flatten()
            first_rare = np.searchsorted(rare, np.concatenate(([0], ends[:-1])))
            of_text = np.repeat(first_rare, pc.fill_null(pc.list_value_length(listed), 0).to_numpy())
            known = np.frombuffer(b"".join(known.to_pylist()), dtype=[("pos", ">u4"), ("leaning", np.uint8, len(start))])
            leans[of_text + known["pos"]] = known["leaning"]
            # every rare token of these texts has its own row of emissions
            own = emits[flat[rare]] * leans / totals[flat[rare]]
            flat[rare] = len(emits) + np.arange(len(rare))
            scores.append(HiddenMarkov(start, moves, np.concatenate([emits, own])).log10_likelihood(np.split(flat, ends[:-1])))
        return pa.array(np.concatenate(scores) if scores else np.zeros(0))

    met = coded.select("row", F.posexplode("rare").alias("pos", "word")).join(rare_words, "word").groupBy("row").agg(
        F.sum(F.log10(F.col("count") + 0.5) - F.log10(F.lit(0.5))).alias("rare_gain"),
        F.collect_list(F.concat(F.unhex(F.lpad(F.hex("pos"), 8, "0")), "leaning")).alias("leanings"),
    )
    unseen_end = 0 if ends else 1
    scored = coded.select("row", "doc_id", "learned", "n_tokens", "frequent", F.size("rare").alias("n_rare"), "symbols")
    scored = scored.join(met, "row", "left").fillna(0, ["rare_gain"]).withColumn("rare_known", F.coalesce(F.array_size("leanings"), F.lit(0))).withColumn("path", likelihood("symbols", "leanings"))
    own = F.col("frequent") + F.col("n_rare") * F.log10(F.lit(0.5)) + F.col("rare_gain")
    every = float(np.log10(train_tokens + 0.5 * (kinds + 1)))
    return scored.select(
        "doc_id",
        "learned",
        "n_tokens",
        (F.col("n_tokens") - F.col("n_rare") - unseen_end + F.col("rare_known")).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (own - F.col("n_tokens") * every).alias("base_score"),
        (F.col("path") + own - F.col("frequent")).alias("score"),
    )
