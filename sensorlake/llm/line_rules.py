"""Quality rules over words and lines, with lines that recur across a host's documents.

A line that appears in many different documents of one host is page furniture: a licence note, a
menu, a banner.  Such lines are removed, and a document that has little else is rejected.
Everything is a Spark expression; only line hashes are shuffled, never texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.session import stage

#: A line of at least so many words is furniture if more of its host's documents than this hold it.
LINE_DOCUMENTS = 10
LEAST_LINE_WORDS = 4
#: Documents are copies of one article if they have a long line and this many others in common with
#: many documents, and such lines make up more than this share of their words.
COPIED_LINES = 1
LONG_LINE_WORDS = 8
COPIED_SHARE = 0.5
#: A document needs this share of its words outside furniture, and this many words in all.
LEAST_SHARE = 0.2
LEAST_WORDS = 10
WINDOW_WORDS = 5
MOST_REPEATED = 20

SPACE = r"[\x20\x09-\x0D]+"


def words_of(text: Column) -> Column:
    """Runs of anything but ASCII white space."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def with_word_rules(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts that need one document alone.

    ``n_words``; ``word_chars``, their code points; ``n_symbols``, characters of ``#*$%&|<>``;
    ``n_dup_lines``, lines with a word that equal an earlier line; ``n_repeat_words``, words inside
    five-word windows that the text holds more than once.  Null and empty texts have zeros.
    """
    size = WINDOW_WORDS
    lines = F.filter(F.split(F.coalesce(F.col(text), F.lit("")), "\n"), lambda x: F.length(F.regexp_replace(x, SPACE, "")) > 0)
    base = docs.withColumns({"_words": words_of(F.col(text)), "_lines": lines})
    window = lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(size)])
    starts = F.when(F.size("_words") >= size, F.sequence(F.lit(0), F.size("_words") - size)).otherwise(F.array().cast("array<int>"))
    base = base.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.coalesce(F.regexp_count(text, F.lit("[#*$%&|<>]")), F.lit(0)).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_windows": F.transform(starts, window),
    }).drop("_words", "_lines")
    # only texts that repeat a window sort them, to find where the repeated ones stand
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    placed = F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
    base = base.withColumn("_sorted", F.when(repeats, placed)).drop("_windows")
    same = lambda x, other: F.coalesce(x["h"] == other["h"], F.lit(False))
    again = F.filter("_sorted", lambda x, i: same(x, F.get("_sorted", i + 1)) | same(x, F.get("_sorted", F.when(i > 0, i - 1).otherwise(-1))))
    base = base.withColumn("_at", F.array_sort(F.transform(again, lambda x: x["at"]))).drop("_sorted")
    covered = F.transform("_at", lambda at, i: F.least(F.lit(size), F.coalesce(F.get("_at", i + 1) - at, F.lit(size))))
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda a, x: a + x)
    return base.withColumn("n_repeat_words", F.coalesce(total, F.lit(0).cast("long"))).drop("_at")


def base_failed() -> Column:
    """Too few words, or over a fifth of them repeated."""
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))


def line_hashes(text: Column) -> Column:
    """A document's lines as hashes, each with its number of words.

    Lines are compared in lower case, with digits, punctuation and white space reduced to one
    space, so that a running number or date does not tell them apart.
    """
    plain = lambda x: F.regexp_replace(F.lower(x), r"[\s\p{Punct}\d]+", " ")
    count = lambda x: F.size(words_of(x))
    lines = F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: F.struct(F.xxhash64(plain(x)).alias("line"), count(x).alias("words")))
    return F.filter(lines, lambda x: x["words"] > 0)


def _only(lines: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of ``lines`` whose host and line are among the chosen ones; null hosts are one host."""
    chosen = chosen.select(F.col("host").alias("of"), F.col("line").alias("common"))
    return lines.join(chosen, F.col("host").eqNullSafe(F.col("of")) & (F.col("line") == F.col("common")), "left_semi")


def quality_rules(
    spark: SparkSession,
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    host: str = "source",
    line_documents: int = LINE_DOCUMENTS,
) -> DataFrame:
    """One row per document with its counts, ``furniture_words``, ``base_failed`` and ``kept``.

    A line's documents are counted per host, whatever its size.  Copies of one article would make
    furniture of its lines, so documents that mostly consist of the same several long lines count as
    one.  Null hosts are one host.  Null, empty and very short texts fail the base rules; no rows
    give no rows.
    """
    ruled = with_word_rules(docs.select(F.col(doc_id).alias("doc_id"), F.col(host).alias("host"), F.col(text).alias("text")), "text")
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    ruled = ruled.select(F.monotonically_increasing_id().alias("row"), "doc_id", "host", *counts, line_hashes(F.col("text")).alias("lines"))
    ruled = stage(spark, ruled, "line-hashes")

    once = F.array_distinct(F.filter("lines", lambda x: x["words"] >= LEAST_LINE_WORDS))
    held = ruled.select("row", "host", "n_words", F.explode(once).alias("x")).select("row", "host", "n_words", "x.line", "x.words")
    frequent = held.groupBy("host", "line").agg(F.count("*").alias("documents")).where(F.col("documents") > line_documents)
    held = stage(spark, _only(held, frequent), "frequent-lines")

    long = F.when(F.col("words") >= LONG_LINE_WORDS, F.col("line"))
    shared = held.groupBy("row").agg(F.array_sort(F.collect_set(long)).alias("long"), F.sum("words").alias("in_common"))
    others = F.array_remove("long", F.col("line"))
    copied = (F.size(others) >= COPIED_LINES) & (F.col("in_common") > COPIED_SHARE * F.col("n_words"))
    article = F.when(copied, F.get(others, F.lit(0))).otherwise(F.col("row")).alias("article")
    different = held.join(shared, "row").select("host", "line", article).distinct()
    furniture = different.groupBy("host", "line").agg(F.count("*").alias("documents")).where(F.col("documents") > line_documents)

    every = ruled.select("row", "host", F.explode("lines").alias("x")).select("row", "host", "x.line", "x.words")
    removed = _only(every, furniture).groupBy("row").agg(F.sum("words").alias("furniture_words"))
    judged = ruled.drop("lines").join(removed, "row", "left")
    judged = judged.withColumn("furniture_words", F.coalesce("furniture_words", F.lit(0)))
    depleted = F.col("n_words") - F.col("furniture_words") < LEAST_SHARE * F.col("n_words")
    return judged.select("doc_id", *counts, "furniture_words", base_failed().alias("base_failed"), (~base_failed() & ~depleted).alias("kept"))
