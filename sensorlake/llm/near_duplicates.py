"""SimHash near-duplicate groups, found by the generalised pigeonhole principle.

Every text gets a 64-bit fingerprint; texts whose fingerprints differ in few bits are linked,
and linked texts form a group.  Candidates come from partitions of the fingerprint's bits:

* bits that tend to be set together go into the same partition, so the partitions are close to
  independent of each other;
* each fingerprint gets its own distance threshold per partition, chosen by dynamic programming
  on the candidates each threshold is expected to bring.  If the thresholds add up to
  ``max_distance - partitions + 1``, every fingerprint within ``max_distance`` is within the
  threshold of at least one partition (-1 leaves a partition out);
* a fingerprint probes all values within its thresholds and each candidate's full distance is
  verified.

Equal fingerprints are collapsed first, so a large group of copies costs one probe.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.components import smallest_reachable
from sensorlake.session import stage

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
PARTITIONS = 2
SEED = 42
BITS = 64
#: A partition value shared by fewer fingerprints than this is not worth counting.
FREQUENT = 64


def simhash(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit fingerprint of a text's word shingles.

    A-Z are lower-cased; words are runs of anything but ASCII white space.  A shorter text is one
    shingle, and a text without words (or null) has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    digest = xxhash.xxh64_intdigest
    if len(words) <= shingle_words:
        return int(np.uint64(digest(joined, SEED)).astype(np.int64))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    spans = list(zip(starts[: len(words) - shingle_words + 1].tolist(), ends[shingle_words - 1 :].tolist()))
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(spans), 65536):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans[at : at + 65536]], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(spans), bitorder="little").view("<i8")[0])


def with_fingerprint(docs: DataFrame, text: str, into: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add the texts' fingerprints; only the text column goes through Python."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return docs.withColumn(into, fingerprint(F.col(text).cast("binary")))


def _bits(fingerprints: np.ndarray) -> np.ndarray:
    return np.unpackbits(np.ascontiguousarray(fingerprints, dtype="<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def correlated_groups(prints: DataFrame, partitions: int) -> list[list[int]]:
    """Split the 64 bit positions into equal groups of bits that are set together.

    ``prints`` holds distinct fingerprints in ``fingerprint``.  Every task sums its own 64 x 64
    table of common bits, and the sum of these fixed-size tables decides.
    """

    def common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS))
        n = 0
        for batch in batches:
            bits = _bits(batch.column(0).to_numpy()).astype(np.float32)
            total += bits.T @ bits
            n += len(bits)
        row, col = np.divmod(np.arange(BITS * BITS), BITS)
        yield pa.RecordBatch.from_pydict({"a": row, "b": col, "n": np.full(BITS * BITS, n), "both": total.ravel()})

    counts = (
        prints.select("fingerprint")
        .mapInArrow(common, "a long, b long, n long, both double")
        .groupBy("a", "b")
        .agg(F.sum("n").alias("n"), F.sum("both").alias("both"))
        .toPandas()
    )
    if counts.empty or not counts["n"].iloc[0]:
        return [list(g) for g in np.array_split(np.arange(BITS), partitions)]
    both = np.zeros((BITS, BITS))
    both[counts["a"], counts["b"]] = counts["both"] / counts["n"]
    share = np.diag(both)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    strength = np.abs(both - np.outer(share, share)) / np.outer(spread, spread)
    np.fill_diagonal(strength, 0)
    left, groups = set(range(BITS)), []
    for k in range(partitions):
        size = len(left) // (partitions - k)
        group = [max(left, key=lambda b: (strength[b, sorted(left)].sum(), -b))]
        left.remove(group[0])
        while len(group) < size:
            group.append(max(left, key=lambda b: (strength[b, group].sum(), -b)))
            left.remove(group[-1])
        groups.append(sorted(group))
    return groups


def _masks(width: int, distance: int) -> np.ndarray:
    """All changes of up to ``distance`` of the low ``width`` bits."""
    flips = [sum(1 << b for b in c) for d in range(distance + 1) for c in combinations(range(width), d)]
    return np.array(flips, dtype=np.int64)


def allocate(sharing: np.ndarray, masks: list[list[np.ndarray]], max_distance: int) -> np.ndarray:
    """Per fingerprint, the partition thresholds of least expected cost.

    ``sharing[i, p]`` is how many fingerprints share fingerprint i's value in partition p.  A
    threshold costs one unit per value probed and one per candidate expected among them; -1
    costs nothing.  Dynamic programming over the partitions picks the cheapest thresholds whose
    sum is ``max_distance - partitions + 1``.
    """
    n, parts = sharing.shape
    goal = max_distance - parts + 1
    lowest = -parts
    width = goal + parts - lowest + 1  # sums from -parts up to goal + parts
    best = np.full((n, width), np.inf)
    best[:, -lowest] = 0
    choices = []
    for p in range(parts):
        new, choice = np.full((n, width), np.inf), np.zeros((n, width), dtype=np.int8)
        for t in range(-1, max_distance + 1):
            cost = np.zeros(n) if t < 0 else len(masks[p][t]) + sharing[:, p] * (1.0 + t)
            shifted = np.full((n, width), np.inf)
            if t < 0:
                shifted[:, :-1] = best[:, 1:]
            elif t < width:
                shifted[:, t:] = best[:, : width - t]
            shifted += cost[:, None]
            better = shifted < new
            new[better], choice[better] = shifted[better], t
        best = new
        choices.append(choice)
    thresholds, at = np.zeros((n, parts), dtype=np.int8), np.full(n, goal - lowest)
    for p in reversed(range(parts)):
        thresholds[:, p] = choices[p][np.arange(n), at]
        at = at - thresholds[:, p]
    return thresholds


def near_links(spark: SparkSession, prints: DataFrame, max_distance: int = MAX_DISTANCE, partitions: int = PARTITIONS) -> DataFrame:
    """Pairs ``a < b`` of the distinct fingerprints in ``prints`` that differ in 1 to ``max_distance`` bits.

    Two partitions keep each one 32 bits wide, so candidates stay rare for billions of texts.
    """
    groups = correlated_groups(prints, partitions)

    def value(p: int) -> F.Column:
        bits = [F.shiftleft(F.shiftrightunsigned("fingerprint", b).bitwiseAND(F.lit(1).cast("long")), i) for i, b in enumerate(groups[p])]
        return reduce(lambda x, y: x.bitwiseOR(y), bits)

    values = stage(spark, prints.select("fingerprint", *[value(p).alias(f"v{p}") for p in range(partitions)]), "fingerprints")
    sharing = values
    for p in range(partitions):
        frequent = values.groupBy(f"v{p}").agg(F.count("*").alias(f"n{p}")).where(F.col(f"n{p}") >= FREQUENT)
        sharing = sharing.join(frequent, f"v{p}", "left")
    masks = [[_masks(len(g), t) for t in range(max_distance + 1)] for g in groups]

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                column = {n: part.column(i).to_numpy(zero_copy_only=False) for i, n in enumerate(part.schema.names)}
                known = np.stack([np.nan_to_num(column[f"n{p}"].astype(float), nan=1.0) for p in range(partitions)], axis=1)
                thresholds = allocate(known, masks, max_distance)
                for p in range(partitions):
                    for t in range(max_distance + 1):
                        rows = np.flatnonzero(thresholds[:, p] == t)
                        for some in np.array_split(rows, max(1, len(rows) * len(masks[p][t]) // 200_000)):
                            if len(some):
                                keys = column[f"v{p}"][some][:, None] ^ masks[p][t][None, :]
                                yield pa.RecordBatch.from_pydict({
                                    "part": np.full(keys.size, p, dtype=np.int32),
                                    "value": keys.ravel(),
                                    "a": np.repeat(column["fingerprint"][some], keys.shape[1]),
                                })

    counts = [f"n{p}" for p in range(partitions)]
    probes = sharing.select("fingerprint", *[f"v{p}" for p in range(partitions)], *counts).mapInArrow(probe, "part int, value long, a long")
    index = values.select(
        F.col("fingerprint").alias("b"),
        F.posexplode(F.array(*[f"v{p}" for p in range(partitions)])).alias("part", "value"),
    )
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    found = probes.join(index, ["part", "value"]).where((F.col("a") != F.col("b")) & near)
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_duplicates(
    spark: SparkSession,
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """One row per document: its id, text key, fingerprint and group.

    Returns ``doc_id``, ``text_key`` (a hash of the text, which tells apart rows that repeat an
    id), ``fingerprint``, ``root`` (the smallest fingerprint of the group, which names it even
    where ids are null) and ``component_id``, the group's smallest id.  Null and empty texts
    have fingerprint 0 and form one group; null ids are no group's smallest unless it has no
    other; repeated rows stay repeated; no rows give no rows.
    """
    plain = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    keyed = with_fingerprint(plain, "text", "fingerprint", shingle_words)
    keyed = stage(spark, keyed.select("doc_id", F.xxhash64("text").alias("text_key"), "fingerprint"), "near-duplicates")
    prints = stage(spark, keyed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    roots = smallest_reachable(spark, near_links(spark, prints, max_distance))
    linked = prints.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint")
    groups = linked.groupBy("root").agg(F.min("first_id").alias("group_id"))
    moved = linked.join(groups, "root").select("fingerprint", "root", "group_id")
    named = prints.join(moved, "fingerprint", "left").select(
        "fingerprint",
        F.coalesce("root", "fingerprint").alias("root"),
        F.coalesce("group_id", "first_id").alias("component_id"),
    )
    return keyed.join(named, "fingerprint").select("doc_id", "text_key", "fingerprint", "root", "component_id")


def drop_near_duplicates(
    spark: SparkSession,
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one whole document of each group: the one with the smallest id.

    Where rows repeat that id, the one with the smallest text key stays.  All columns are kept.
    """
    found = near_duplicates(spark, docs, doc_id, text, shingle_words, max_distance)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "text_key")).alias("first")
    kept = found.groupBy("root").agg(first).select(F.col("first.doc_id").alias("kept_id"), F.col("first.text_key").alias("kept_key"))
    ours = docs.join(kept, docs[doc_id].eqNullSafe(kept["kept_id"]) & (F.xxhash64(docs[text]) == kept["kept_key"]), "left_semi")
    return ours.dropDuplicates([doc_id, text])
