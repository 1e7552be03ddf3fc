"""Lines that many documents share, kept in the latest of them only.

What has been seen is stored as sorted runs of line hashes, in levels:

* every batch of documents is sorted by line hash, merged against the stored runs and rid of what
  they hold (``left_anti``), and the rest is written as a new run.  No document counts twice, even
  if a batch comes again;
* once a level has ``RUNS_PER_LEVEL`` runs, they are merged into one run of the next level, so a
  batch meets few runs, and each hash is rewritten once per level;
* all runs are bucketed and sorted by the same columns, so only the new batch is shuffled.

Everything is a Spark expression.  Texts are read twice and never stored.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.session import run_dir, stage

LEAST_CHARS = 40
LEAST_DOCUMENTS = 5
BATCHES = 4
RUNS_PER_LEVEL = 3
#: A line in more than one of this many of all lines is joined on its own: there are no more than this many.
HOT_SHARE = 1000

BLANKS = " \t\n\x0b\x0c\r"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SEEN = ("a", "b", "doc_id")

REPEATED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, generate_subscripts(l, 1) AS place, unnest(l) AS line
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS l FROM documents)
), keyed AS (
    SELECT *, translate(trim(line, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), shared AS (
    SELECT key, max(doc_id) AS latest FROM keyed WHERE length(key) >= 40
    GROUP BY key HAVING count(DISTINCT doc_id) >= 5
), marked AS (
    SELECT k.doc_id, k.place, k.line, s.key IS NOT NULL AND k.doc_id <> s.latest AS dropped
    FROM keyed k LEFT JOIN shared s USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""


def _lower(text: Column) -> Column:
    """A-Z in lower case; the faster ``lower`` does the same where all characters are ASCII."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, CAPITALS, CAPITALS.lower()))


def long_lines(docs: DataFrame, least_chars: int) -> DataFrame:
    """The long lines of ``doc_id``, ``text``: two hashes of the line, its place and its document.

    ``version`` tells rows with the same id and another text apart.
    """
    placed = docs.select("doc_id", F.xxhash64("text").alias("version"), F.posexplode(F.split("text", "\n")).alias("at", "line"))
    placed = placed.withColumn("line", F.btrim("line", F.lit(BLANKS))).where(F.length("line") >= least_chars)
    line = _lower(F.col("line"))
    return placed.select(F.xxhash64(line).alias("a"), F.xxhash64(F.lit(1), line).alias("b"), "doc_id", "version", "at")


class LineRuns:
    """The stored runs: managed tables of the session's catalog, bucketed and sorted by line and document."""

    def __init__(self, spark: SparkSession, runs_per_level: int = RUNS_PER_LEVEL):
        self.spark = spark
        self.runs_per_level = runs_per_level
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.name = f"line_runs_{uuid.uuid4().hex[:12]}"
        self.written = 0
        self.levels: list[list[str]] = []

    def _write(self, rows: DataFrame, level: int) -> None:
        table = f"{self.name}_{self.written}"
        self.written += 1
        rows.write.bucketBy(self.buckets, *SEEN).sortBy(*SEEN).saveAsTable(table)
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(table)

    def add(self, lines: DataFrame) -> None:
        """Store the lines that no run holds yet; lines of documents without an id are left out."""
        new = lines.select(*SEEN).where("doc_id IS NOT NULL").repartition(self.buckets, *SEEN).dropDuplicates()
        for run in sum(self.levels, []):
            new = new.join(self.spark.table(run).hint("merge"), list(SEEN), "left_anti")
        self._write(new, 0)
        level = 0
        while len(self.levels[level]) >= self.runs_per_level:
            merged, self.levels[level] = self.levels[level], []
            self._write(self._union(merged).repartition(self.buckets, *SEEN), level + 1)
            self._drop(merged)
            level += 1

    def _union(self, runs: list[str]) -> DataFrame:
        return reduce(DataFrame.union, [self.spark.table(run) for run in runs])

    def _drop(self, runs: list[str]) -> None:
        for run in runs:
            self.spark.sql(f"DROP TABLE {run}")

    def shared_lines(self, least_documents: int) -> DataFrame:
        """Lines in at least so many documents: their hashes, ``documents`` and the largest id, ``latest``."""
        counted = self._union(sum(self.levels, [])).groupBy("a", "b").agg(F.count("*").alias("documents"), F.max("doc_id").alias("latest"))
        return counted.where(F.col("documents") >= least_documents)

    def drop(self) -> None:
        """Remove the runs' tables."""
        self._drop(sum(self.levels, []))
        self.levels = []


def with_shared(lines: DataFrame, shared: DataFrame, total: int) -> DataFrame:
    """Join lines with the shared ones; those that a large part of all lines equal do not meet in one task.

    At most ``HOT_SHARE`` lines can each make up more than that share of ``total``, so they are broadcast.
    """
    hot = F.col("documents") * HOT_SHARE > total
    frequent = F.broadcast(shared.where(hot))
    rest = lines.join(frequent, ["a", "b"], "left_anti").join(shared.where(~hot), ["a", "b"])
    return lines.join(frequent, ["a", "b"]).unionByName(rest)


def drop_repeated_lines(
    spark: SparkSession,
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    least_chars: int = LEAST_CHARS,
    least_documents: int = LEAST_DOCUMENTS,
    batches: int = BATCHES,
) -> DataFrame:
    """``doc_id``, the text that is left in ``kept``, ``n_lines`` before and ``n_dropped``, one row per document.

    Lines are equal if they are after stripping ASCII white space and lower-casing A-Z.  Those with
    at least ``least_chars`` characters and in ``least_documents`` documents stay only in the
    document with the largest id.  A null or empty text is one empty line.  Rows with the same id
    are one document.  A document without an id loses lines that others share, but does not count as
    one that holds them.
    """
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    path = run_dir(spark, "long-lines")
    batch = F.pmod(F.xxhash64("doc_id"), F.lit(batches)).alias("batch")
    long_lines(docs, least_chars).select("*", batch).write.partitionBy("batch").parquet(path)
    lines = spark.read.schema(f"a long, b long, doc_id {docs.schema['doc_id'].dataType.simpleString()}, version long, at int, batch int").parquet(path)
    runs = LineRuns(spark)
    for k in range(batches):
        runs.add(lines.where(F.col("batch") == k))
    shared = stage(spark, runs.shared_lines(least_documents), "shared-lines")
    runs.drop()
    repeated = with_shared(lines, shared, lines.count()).where(~F.col("doc_id").eqNullSafe(F.col("latest")))
    places = repeated.groupBy("doc_id", "version").agg(F.collect_set("at").alias("dropped"))
    places = stage(spark, places, "dropped-lines").select(F.col("doc_id").alias("of"), F.col("version").alias("of_version"), "dropped")

    found = docs.join(places, F.col("doc_id").eqNullSafe(F.col("of")) & (F.xxhash64("text") == F.col("of_version")), "left")
    every = F.split(F.coalesce("text", F.lit("")), "\n")
    places_left = F.array_except(F.sequence(F.lit(0), F.size("every") - 1), "dropped")
    left = F.array_join(F.transform(places_left, lambda i: F.get("every", i)), "\n")
    return found.withColumn("every", every).select(
        "doc_id", F.when(F.col("dropped").isNull(), F.coalesce("text", F.lit(""))).otherwise(left).alias("kept"),
        F.size("every").cast("long").alias("n_lines"), F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )
