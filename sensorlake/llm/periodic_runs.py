"""Passages that repeat themselves: maximal periodic runs of words.

A run's root is a Lyndon word under one of the two orders of the alphabet: the longest one that
starts at some place of the run.  Grouping suffixes the way Baier's suffix sorter does in its first
phase yields the longest Lyndon word at every place, without sorting the suffixes to the end.  Each
root is then extended to both sides as far as words one period apart agree.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_WORDS = 24
LEAST_PERIODS = 3
#: Odd factor that mixes the hashes of neighbouring blocks.
MIX = np.int64(-7046029254386353131)

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_FOUND = pa.struct([("runs", pa.list_(_RUN)), ("strongest", _RUN), ("collapsed", pa.string())])
_FOUND_SQL = (
    "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, "
    "strongest: struct<start: bigint, length: bigint, period: bigint>, collapsed: string>"
)


def lyndon_lengths(symbols: list[int]) -> list[int]:
    """Length of the longest Lyndon word that starts at each place.

    Places are grouped by the Lyndon word known so far, at first one symbol.  From the highest
    group down, each place of the group tells the nearest place before it that lies in a lower
    group that its word goes on with this group's: ``k`` such places in a row extend it ``k``
    times.  Extended places form new groups just above their old one.
    """
    first = {}
    for i, x in enumerate(symbols):
        first.setdefault(x, []).append(i)
    members = [first[x] for x in sorted(first)]
    size = [1] * len(members)
    below, above = list(range(-1, len(members) - 1)), [*range(1, len(members)), -1]
    group = [0] * len(symbols)
    for g, places in enumerate(members):
        for i in places:
            group[i] = g
    lower = list(range(len(symbols) + 1))  # place + 1 -> itself while in a lower group, else towards it
    lengths = [0] * len(symbols)
    g = len(members) - 1
    while g >= 0:
        places = [i for i in members[g] if group[i] == g]
        for i in places:
            lengths[i] = size[g]
            lower[i + 1] = i
        told = Counter()
        for i in places:
            at = i + 1
            while lower[at] != at:
                lower[at] = lower[lower[at]]
                at = lower[at]
            told[at - 1] += 1
        del told[-1]
        extended = {}
        for i, times in told.items():
            extended.setdefault((times, group[i]), []).append(i)
        for times, old in sorted(extended, reverse=True):
            new = len(members)
            members.append(extended[times, old])
            size.append(size[old] + times * size[g])
            below.append(old)
            above.append(above[old])
            below[above[old]] = new
            above[old] = new
            for i in members[new]:
                group[i] = new
        g = below[g]
    return lengths


def block_names(symbols: np.ndarray, longest: int) -> list[np.ndarray]:
    """For 1, 2, 4 ... words up to ``longest``: a number for the block from each place, equal for equal blocks."""
    names = [symbols]
    size = 1
    while 2 * size <= min(longest, len(symbols)):
        last = names[-1]
        pairs = last[:-size].astype(np.int64) * (int(last.max()) + 1) + last[size:]
        names.append(np.unique(pairs, return_inverse=True)[1].astype(np.int32))
        size *= 2
    return names


def common_length(names: list[np.ndarray], a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
    """How many words agree from places ``a`` and ``b`` on, going ahead (``step`` 1) or back (-1)."""
    agreed = np.zeros(len(a), dtype=np.int64)
    for k in reversed(range(len(names))):
        back = 0 if step > 0 else (1 << k) - 1
        x, y = a + step * agreed - back, b + step * agreed - back
        inside = (np.minimum(x, y) >= 0) & (np.maximum(x, y) < len(names[k]))
        same = inside & (names[k][np.where(inside, x, 0)] == names[k][np.where(inside, y, 0)])
        agreed += same << k
    return agreed


def repeating_stretches(words: list, block: int) -> list[tuple[int, int]]:
    """The stretches covered by blocks of words that the text holds more than once.

    ``block`` is rounded down to a power of two.  Of a run with at least two periods and ``block``
    words beyond one period, every word lies in such a block, so no run leaves its stretch.  Blocks
    are compared by hash: two that clash only make a stretch longer than needed.
    """
    blocks = np.fromiter(map(hash, words), dtype=np.int64, count=len(words))
    size = 1
    while 2 * size <= block:
        blocks = blocks[:-size] * MIX + (blocks[size:] ^ (blocks[size:] >> 29))
        size *= 2
    ordered = np.sort(blocks)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return []
    again = np.flatnonzero(np.isin(blocks, twice))
    cuts = np.flatnonzero(np.diff(again) > size)
    return list(zip(again[np.concatenate(([0], cuts + 1))].tolist(), (again[np.concatenate((cuts, [len(again) - 1]))] + size).tolist()))


def find_runs(words: list, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> list[tuple[int, int, int]]:
    """Start, length and period of every run of at least ``least_words`` words and ``least_periods`` periods."""
    if len(words) < max(2, least_words):
        return []
    found = set()
    for begin, end in repeating_stretches(words, math.ceil(least_words * (1 - 1 / least_periods))):
        if end - begin < least_words:
            continue
        numbers = {}
        part = np.array([numbers.setdefault(w, len(numbers)) for w in words[begin:end]], dtype=np.int32)
        names = block_names(part, len(part))
        places = np.arange(len(part))
        for order in (part, -part):
            period = np.array(lyndon_lengths(order.tolist()))
            i = places[places + period < len(part)]
            p = period[i]
            start = i - common_length(names, i - 1, i + p - 1, -1)
            length = i + p + common_length(names, i, i + p, 1) - start
            long = length >= np.maximum(least_words, least_periods * p)
            found.update(zip((start[long] + begin).tolist(), length[long].tolist(), p[long].tolist()))
    return sorted((s, n, p) for s, n, p in found)


def without_repeats(words: list, runs: list[tuple[int, int, int]]) -> list:
    """The words left when each run keeps only its first period."""
    if not runs:
        return words
    over = np.zeros(len(words) + 1, dtype=np.int64)
    for start, length, period in runs:
        over[start + period] += 1
        over[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(over[:-1]) == 0)]


def strongest_run(runs: list[tuple[int, int, int]]) -> tuple[int, int, int] | None:
    """The run with the most periods, compared without rounding; the first of equals."""
    best = None
    for run in runs:
        if best is None or run[1] * best[2] > best[1] * run[2]:
            best = run
    return best


def periodic_runs(docs: DataFrame, text: str = "text", least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> DataFrame:
    """Add each text's ``runs`` by start and period, the ``strongest`` one and the ``collapsed`` text.

    Words are runs of anything but ASCII white space.  A run is a stretch whose words equal those
    one period before, with the smallest such period, that cannot be extended; one of fewer than
    ``least_words`` words or ``least_periods`` (two or more) periods does not count.  The collapsed text keeps each
    run's first period, its words joined by one space.  Null and empty texts have no runs and an
    empty collapsed text.  Columns of these names are replaced.
    """

    @F.arrow_udf(_FOUND_SQL)
    def look(texts: pa.Array) -> pa.Array:
        rows = []
        as_run = lambda run: dict(zip(("start", "length", "period"), run))
        for value in texts:
            words = (value.as_py() or b"").split()
            runs = find_runs(words, least_words, least_periods)
            rows.append({
                "runs": [as_run(r) for r in runs],
                "strongest": as_run(strongest_run(runs)) if runs else None,
                "collapsed": b" ".join(without_repeats(words, runs)).decode(),
            })
        return pa.array(rows, type=_FOUND)

    found = docs.select(*[F.col(c) for c in docs.columns if c not in ("runs", "strongest", "collapsed")], look(F.col(text).cast("binary")).alias("_found"))
    return found.select(*[c for c in found.columns if c != "_found"], "_found.runs", "_found.strongest", "_found.collapsed")
