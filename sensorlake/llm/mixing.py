"""Mix sources to target weights by exact token budgets.

Every document gets a random but repeatable key.  Within each source, documents are taken in the
order of their keys until the source's budget is used up; a budget above the source's size takes
every document once or more and then starts over.  Running totals are distributed: each source's
keys fall into equal ranges, the sizes of the ranges add up to where each range begins, and only
the one range in which the budget ends is sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.session import stage

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_EPOCHS = 2.0
KEY_RANGES = 1024
SEED = 7
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: F.Column) -> F.Column:
    """Number of runs of anything but ASCII white space; null texts have none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most_epochs: float = MOST_EPOCHS) -> DataFrame:
    """Add each source's ``target`` to a table of one row per source with its ``source_size``.

    Sources in the order of their names' code points, null last, take the weights in turn.  They
    divide ``share`` times the total size by weight; a source stops at ``most_epochs`` times its
    own size, and the rest divides what that frees.  Sources reach their limit in the order of
    limit over weight, so one running total finds the level at which the budget is used up.
    """
    in_order = Window.orderBy(F.col("source").isNull(), F.encode(F.col("source"), "utf-8"))
    limit = F.col("source_size") * float(most_epochs)
    turn = F.pmod(F.row_number().over(in_order) - 1, F.lit(len(weights)))
    table = sizes.select(
        "source",
        "source_size",
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")).alias("weight"),
        limit.alias("limit"),
    )
    everything = Window.partitionBy()
    fills = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    before = fills.rowsBetween(Window.unboundedPreceding, -1)
    table = table.select(
        "*",
        (F.sum("source_size").over(everything) * float(share)).alias("budget"),
        F.coalesce(F.sum("limit").over(before), F.lit(0.0)).alias("full"),
        F.sum("weight").over(fills.rowsBetween(Window.currentRow, Window.unboundedFollowing)).alias("sharing"),
    )
    # the level if this source and all later ones are below their limits
    level = (F.col("budget") - F.col("full")) / F.col("sharing")
    open_level = F.min(F.when(level * F.col("weight") <= F.col("limit"), F.struct(F.col("full"), level.alias("level")))).over(everything)
    return table.select("source", "source_size", F.coalesce(F.least("limit", F.col("weight") * open_level["level"]), "limit").alias("target"))


def mix(
    spark: SparkSession,
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: tuple[float, ...] = WEIGHTS,
    share: float = SHARE,
    most_epochs: float = MOST_EPOCHS,
    seed: int = SEED,
) -> DataFrame:
    """How many words of every document the mix takes.

    Returns one row per document: ``doc_id``, ``text_key`` (a hash of the text), ``size`` in
    words, ``source_size``, the source's ``target`` and ``taken``, repeats counted.  The document
    in which a budget ends is taken in part, so each source's words meet its target to the word.
    Null sources are one source, null texts have size 0, and rows that are alike in id and text
    share one place in the order and follow each other.  No rows give no rows.
    """
    sized = docs.select(
        F.col(doc_id).alias("doc_id"),
        F.col(source).alias("source"),
        F.xxhash64(text).alias("text_key"),
        word_count(F.col(text)).alias("size"),
    )
    key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text_key"), 1)
    width = 2**63 // KEY_RANGES
    sized = stage(spark, sized.withColumn("key", key).withColumn("range", F.floor(F.col("key") / F.lit(width)).cast("int")), "sizes")

    ranges = sized.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    ranges = stage(spark, ranges, "key-ranges")
    targets = source_targets(ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")), weights, share, most_epochs)
    targets = targets.withColumn("budget", F.round("target").cast("long"))
    targets = targets.withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("budget") / F.col("source_size"))).otherwise(0))
    targets = stage(spark, targets.withColumn("rest", F.col("budget") - F.col("epochs") * F.col("source_size")), "targets")

    upto = Window.partitionBy("source").orderBy("range")
    starts = ranges.withColumn("start", F.sum("range_size").over(upto) - F.col("range_size"))
    cut = starts.withColumnRenamed("source", "of").join(targets, F.col("of").eqNullSafe(F.col("source")))
    cut = cut.where((F.col("start") <= F.col("rest")) & (F.col("rest") < F.col("start") + F.col("range_size")))
    cut = cut.select("of", F.col("range").alias("cut_range"), F.col("start").alias("cut_start"))
    plan = targets.join(cut, F.col("of").eqNullSafe(F.col("source")), "left")
    plan = plan.select("source", "source_size", "target", "epochs", "rest", "cut_range", "cut_start")
    # one row per source and range, so that a large source's documents spread over many tasks
    spread = ranges.select(F.col("source").alias("of"), F.col("range").alias("of_range"))
    plan = spread.join(plan, F.col("of").eqNullSafe(F.col("source"))).drop("source")

    placed = sized.join(plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("of_range")))
    columns = ["doc_id", "text_key", "size", "source_size", "target"]
    whole = F.col("size") * F.col("epochs")
    outside = placed.where(F.col("cut_range").isNull() | (F.col("range") != F.col("cut_range")))
    again = F.when(F.col("range") < F.col("cut_range"), F.col("size")).otherwise(0)
    outside = outside.select(*columns, (whole + again).alias("taken"))
    in_turn = Window.partitionBy("source").orderBy("key", "doc_id", "text_key").rowsBetween(Window.unboundedPreceding, -1)
    begins = F.col("cut_start") + F.coalesce(F.sum("size").over(in_turn), F.lit(0))
    inside = placed.where(F.col("range") == F.col("cut_range")).withColumn("begins", begins)
    part = F.greatest(F.lit(0), F.least("size", F.col("rest") - F.col("begins")))
    return outside.unionByName(inside.select(*columns, (whole + part).alias("taken")))


def mixed_documents(spark: SparkSession, docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", **options) -> DataFrame:
    """The mix as whole documents: every document as often as the mix takes it.

    All columns are kept.  The one document per source in which a budget ends is taken whole, and
    documents without words are left out.
    """
    taken = mix(spark, docs, doc_id, text, source, **options).where("taken > 0")
    copies = taken.groupBy("doc_id", "text_key").agg(F.max(F.ceil(F.col("taken") / F.col("size"))).cast("int").alias("_copies"))
    copies = copies.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "_copies")
    placed = docs.join(copies, docs[doc_id].eqNullSafe(copies["_id"]) & (F.xxhash64(docs[text]) == copies["_key"]))
    return placed.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*[docs[c] for c in docs.columns])
