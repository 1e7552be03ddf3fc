"""Pack tokenised documents into as few fixed-length sequences as possible.

Packing looks only at how many pieces there are of each length.  A configuration is a set of
lengths that fits one sequence; the linear program asks for the fewest configurations that cover
all lengths.  Multiplicative weights solve it: every length has a price, dynamic programming over
the sequence length finds the best-paid configurations, and lengths they serve get cheaper.  The
counts are rounded down, what is left is solved again, and a small rest goes to the fullest
sequence with room for it.

The tables that describe the packing are bounded by the sequence length, whatever the number of
documents.  Every piece finds its place by its rank among the pieces of its length.
"""

from __future__ import annotations

import os
import string
from collections import defaultdict
from collections.abc import Iterator
from struct import pack as pack_ids
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE

from sensorlake.session import stage

CAPACITY = 4096
END_ID = 1
VOCABULARY = "word_bpe_49k.json"
#: Words whose ids a process remembers at most.
MOST_WORDS = 500_000
PUNCTUATION = string.punctuation.encode()
#: A made-up text with what vocabularies treat differently: case, runs of white space, digits, accents, signs.
PROBE = "The cafés'  \n\tDon't  E-MAIL 12,5 x² (NAÏVE)... snake_case, a b\n 日本語。 end"
ROUNDS = 6
PRICE_STEPS = 5


def _byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


BYTE_LETTERS = _byte_letters()


class WordIds(dict):
    """Token ids of texts, as little-endian unsigned 32-bit bytes.

    A vocabulary that ignores case and never joins characters across white space, nor letters with
    punctuation, is asked word by word: a text's ids are its words' ids in order, and most words of
    a text have been met before.  Once full, the table keeps the words it has, which include the
    frequent ones.  Any other vocabulary gets whole texts.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.by_word = isinstance(self.model, BPE) and self.tokenizer.normalizer is not None
        if self.by_word:
            self.by_word = self.text(PROBE.encode()) == self.whole(PROBE)
        if self.by_word:
            self.model._resize_cache(0)  # this table is the cache

    def whole(self, text: str) -> bytes:
        """The ids of a text as the tokenizer itself gives them."""
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return pack_ids(f"<{len(ids)}I", *ids)

    def encode(self, word: bytes) -> bytes:
        """The ids of one word; letters go straight to the vocabulary's merges."""
        core = word.rstrip(PUNCTUATION)
        if len(core) < len(word) and (core.isalpha() or core.decode("utf-8", "replace").isalpha()):
            tail = word[len(core) :]
            found = (self.get(core) or self.encode(core)) + (self.get(tail) or self.encode(tail))
            if len(self) < MOST_WORDS // 2:
                self[word] = found
            return found
        text = word.decode("utf-8", "replace")
        if text.isascii():
            ids = [t.id for t in self.model.tokenize(text)] if text.isalpha() else self.tokenizer.encode(text, add_special_tokens=False).ids
        elif (plain := self.tokenizer.normalizer.normalize_str(text)).isalpha():
            ids = [t.id for t in self.model.tokenize("".join(map(BYTE_LETTERS.get, plain.encode())))]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        found = pack_ids(f"<{len(ids)}I", *ids)
        if len(self) < MOST_WORDS:
            self[word] = found
        return found

    def text(self, text: bytes | None) -> bytes:
        if not self.by_word:
            return self.whole((text or b"").decode("utf-8", "replace"))
        words = (text or b"").lower().split()
        found = list(map(self.get, words))
        if None in found:
            encode = self.encode
            found = [encode(w) if ids is None else ids for w, ids in zip(words, found)]
        return b"".join(found)


_known: dict[str, WordIds] = {}


def word_ids(path: str) -> WordIds:
    """The table of this process, which serves all tasks that run in it."""
    if path not in _known:
        _known[path] = WordIds(path)
    return _known[path]


def tokenised_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Cut every document's ids, closed by an end id, into pieces of at most ``capacity``.

    ``docs`` has ``doc_id`` and ``text``.  ``task`` and ``nth`` number the pieces of one length
    within the task that wrote them.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = word_ids(tokenizer)
        task = TaskContext.get().partitionId()
        met: dict[int, int] = defaultdict(int)
        end = np.array([END_ID], dtype="<u4").tobytes()
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                tokens = ids.text(text.as_py()) + end
                for piece, at in enumerate(range(0, len(tokens), 4 * capacity)):
                    part = tokens[at : at + 4 * capacity]
                    length = len(part) // 4
                    rows.append((doc, piece, at // 4, length, crc32(part), task, met[length]))
                    met[length] += 1
            columns = list(zip(*rows)) or [[]] * 7
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, nth long"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(cut, schema)


def _priced_configurations(prices: np.ndarray, lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, list[list[int]]]:
    """For each length, the best-paid configuration that holds it: its value and its lengths.

    ``value[c]`` is the most that lengths adding up to at most c are paid; ``last[c]`` is the
    length that reaches it, 0 if the room stays empty.
    """
    value, last = np.zeros(capacity + 1), np.zeros(capacity + 1, dtype=np.int64)
    for room in range(1, capacity + 1):
        n = np.searchsorted(lengths, room, side="right")
        value[room] = value[room - 1]
        if n:
            paid = value[room - lengths[:n]] + prices[:n]
            best = int(paid.argmax())
            if paid[best] > value[room]:
                value[room], last[room] = paid[best], lengths[best]
    full = np.maximum.accumulate(np.where(last > 0, np.arange(capacity + 1), 0)).tolist()
    taken = last.tolist()
    configurations = []
    for length in lengths.tolist():
        held, room = [length], full[capacity - length]
        while room:
            held.append(taken[room])
            room = full[room - taken[room]]
        configurations.append(sorted(held, reverse=True))
    return prices + value[capacity - lengths], configurations


def configurations(histogram: np.ndarray, capacity: int = CAPACITY) -> list[tuple[tuple[int, ...], int]]:
    """Configurations and how often each is used, so that every piece is placed exactly once.

    ``histogram[l]`` is the number of pieces of length l, up to ``capacity``.  Where full
    configurations can serve nearly all lengths, holding out for them wastes least; where lengths
    do not add up to the capacity, every configuration of the program counts.  Unless the first
    leaves next to no room empty, both are solved and the one with fewer sequences is taken.
    """

    def sequences(used: list[tuple[tuple[int, ...], int]]) -> int:
        return sum(times for _, times in used)

    full = rounded_program(histogram, capacity, capacity - 2)
    if (sequences(full) - 1) * capacity <= 1.001 * (histogram * np.arange(capacity + 1)).sum():
        return full
    return min(full, rounded_program(histogram, capacity, 0), key=sequences)


def rounded_program(histogram: np.ndarray, capacity: int, least: int) -> list[tuple[tuple[int, ...], int]]:
    """The linear program's configurations that hold ``least`` tokens or more, rounded, and best fit for the rest."""
    left = histogram.astype(np.int64).copy()
    used: dict[tuple[int, ...], int] = defaultdict(int)
    if left[capacity]:
        used[(capacity,)] += int(left[capacity])
        left[capacity] = 0
    for _ in range(ROUNDS):
        lengths = np.flatnonzero(left)
        if left.sum() < 64 or not len(lengths):
            break
        # the linear program over what is left: prices start at the room a length takes up
        prices, shares = lengths / capacity, defaultdict(float)
        slot = {l: i for i, l in enumerate(lengths.tolist())}
        for _ in range(PRICE_STEPS):
            values, found = _priced_configurations(prices, lengths, capacity)
            served = np.zeros(len(lengths))
            good = values >= 0.995 * values.max()
            for i in np.flatnonzero(good):
                share = left[lengths[i]] / PRICE_STEPS
                shares[tuple(found[i])] += share
                for l in found[i]:
                    served[slot[l]] += share
            burden = served / left[lengths] * PRICE_STEPS
            prices = prices * np.exp(-0.02 * np.clip(burden - 1, -1, 4))
        placed = 0
        for held, share in sorted(shares.items(), key=lambda x: (-sum(x[0]), -x[1], x[0])):
            if sum(held) < least:
                break
            need = defaultdict(int)
            for l in held:
                need[l] += 1
            times = min(int(np.ceil(share)), *(int(left[l]) // n for l, n in need.items()))
            if times > 0:
                used[held] += times
                placed += times * len(held)
                for l, n in need.items():
                    left[l] -= times * n
        if placed < 0.02 * left.sum():
            break
    for held, times in best_fit(left, capacity):
        used[held] += times
    return sorted(used.items())


def best_fit(left: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Place the longest pieces first, each in the fullest sequence that has room for it.

    Sequences with equal content are handled together, so the work follows the number of
    different lengths and not the number of pieces.
    """
    rooms: dict[int, dict[tuple[int, ...], int]] = defaultdict(lambda: defaultdict(int))
    free = np.zeros(capacity + 1, dtype=bool)
    for length in range(capacity, 0, -1):
        todo = int(left[length])
        while todo:
            at = length + int(free[length:].argmax())
            if not free[at]:
                fits = min(capacity // length, todo)
                times = todo // fits
                rooms[capacity - fits * length][(length,) * fits] += times
                free[capacity - fits * length] = True
                todo -= times * fits
                continue
            held = next(iter(rooms[at]))
            times = min(rooms[at][held], todo)
            rooms[at][held] -= times
            if not rooms[at][held]:
                del rooms[at][held]
                free[at] = bool(rooms[at])
            rooms[at - length][(*held, length)] += times
            free[at - length] = True
            todo -= times
    return [(held, times) for by_content in rooms.values() for held, times in by_content.items()]


def places(used: list[tuple[tuple[int, ...], int]]) -> dict[str, np.ndarray]:
    """Runs of ranks: pieces of one length with ranks from ``rank`` on go to sequences from ``sequence`` on."""
    runs, next_rank, sequence = [], defaultdict(int), 0
    for held, times in used:
        offset = 0
        for length in held:
            runs.append((length, next_rank[length], sequence, offset))
            next_rank[length] += times
            offset += length
        sequence += times
    runs.sort()
    columns = np.array(runs, dtype=np.int64).reshape(-1, 4).T
    return dict(zip(("length", "rank", "sequence", "offset"), columns))


def pack(
    spark: SparkSession,
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    tokenizer: str | None = None,
    capacity: int = CAPACITY,
) -> DataFrame:
    """One row per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id``, ``offset``.

    Sequences hold at most ``capacity`` tokens without gaps.  Only documents longer than that are
    cut.  ``tokenizer`` is the path of a vocabulary that every executor can read; by default it is
    looked up in the folder that ``TOKENIZER_DIR`` names.  Null and empty texts are one end token;
    repeated rows are packed as often as they occur; no rows give no rows.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    named = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    cut = stage(spark, tokenised_pieces(named, tokenizer, capacity), "pieces")

    counts = cut.groupBy("length", "task").agg(F.count("*").alias("n"))
    upto = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.withColumn("first", F.coalesce(F.sum("n").over(upto), F.lit(0))).drop("n")
    histogram = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in cut.groupBy("length").count().collect():
        histogram[length] = n
    runs = spark.sparkContext.broadcast(places(configurations(histogram, capacity)))

    @F.pandas_udf("sequence_id long, offset long")
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        table = runs.value
        base = 1 << 48
        run = np.searchsorted(table["length"] * base + table["rank"], lengths.to_numpy() * base + ranks.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": table["sequence"][run] + ranks.to_numpy() - table["rank"][run], "offset": table["offset"][run]})

    ranked = cut.join(firsts, ["length", "task"]).withColumn("at", place("length", F.col("first") + F.col("nth")))
    return ranked.select("doc_id", "piece", "start", "length", "ids_crc32", "at.sequence_id", "at.offset")
