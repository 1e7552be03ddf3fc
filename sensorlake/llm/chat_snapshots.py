"""Collapse logged snapshots of growing conversations and render what is left.

A chat log stores a conversation again each time it grows, so most logged conversations are the
beginning of a longer one.  A hash over each conversation's first turns, kept while reading its
turns in order, names every beginning; a conversation whose whole hash is also the beginning of a
longer one is dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.session import stage


def rendered_turn(role: Column, text: Column) -> Column:
    """``<|role|>`` and the text, closed by ``<|end|>``.

    A text's own ``<|`` gets a backslash in between, and one more if it has some already, so the
    rendering can be read back exactly.  Null roles are written as ``unknown``, null texts as
    empty ones.
    """
    plain = F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<$1\\|")
    return F.concat(F.lit("<|"), F.coalesce(role, F.lit("unknown")), F.lit("|>\n"), plain, F.lit("<|end|>\n"))


def latest_conversations(
    spark: SparkSession,
    turns: DataFrame,
    conv_id: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
) -> DataFrame:
    """One row per conversation that no longer one continues: ``conv_id``, ``n_turns``, ``chat``.

    Turns follow their number, null numbers last, and then role and text; rows repeated in full
    count once.  Of conversations with the same turns, the one with the smallest id stays.  Rows
    with a null ``conv_id`` form one conversation.  No rows give no rows.
    """
    rows = turns.select(F.col(conv_id).alias("conv_id"), F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"))
    rows = rows.groupBy("conv_id", "turn", "role", F.xxhash64("text").alias("text_key")).agg(F.first("text").alias("text"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text_key")
    rows = rows.withColumn("n", F.row_number().over(order))
    null = lambda c: F.col(c).isNull()
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for name, seed in (("h1", 1), ("h2", 2)):
        rows = rows.withColumn(name, F.bit_xor(F.xxhash64(F.lit(seed), "n", null("role"), "role", null("text"), "text")).over(upto))
    rows = stage(spark, rows.select("conv_id", "n", "h1", "h2", rendered_turn(F.col("role"), F.col("text")).alias("turn")), "turn-prefixes")

    whole = rows.groupBy("conv_id").agg(F.max(F.struct("n", "h1", "h2")).alias("last")).select("conv_id", "last.*")
    beginnings = rows.join(whole.select(F.col("conv_id").alias("of"), F.col("n").alias("n_turns")), F.col("conv_id").eqNullSafe(F.col("of")))
    beginnings = beginnings.where("n < n_turns").select("n", "h1", "h2").distinct()
    longest = whole.join(beginnings, ["n", "h1", "h2"], "left_anti").groupBy("n", "h1", "h2").agg(F.min("conv_id").alias("kept"))
    said = rows.select("conv_id", F.col("n").alias("at"), "turn").join(longest.select("kept", F.col("n").alias("n_turns")), F.col("conv_id").eqNullSafe(F.col("kept")))
    chat = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "turn"))), lambda x: x["turn"]), "")
    return said.groupBy("conv_id", "n_turns").agg(chat.alias("chat"))
