"""Connected components of a large graph, given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.session import stage


def smallest_reachable(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it reaches, for every node in links ``a``, ``b``.

    Alternates two steps until nothing changes: every node points its larger neighbours at the
    smallest node around it, then its smaller ones.  Each component ends as a star around its
    smallest node, after a number of rounds that grows with the logarithm of its size.  The
    smallest neighbour is an aggregate that combines before the shuffle, so a node with very many
    links does not meet in one task.  Every round is written to the shared folder.
    """

    def around(edges: DataFrame) -> DataFrame:
        return edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))

    links = stage(spark, links.select("a", "b").where("a <> b"), "links")
    before = None
    while True:
        both = links.select(F.col("a").alias("u"), F.col("b").alias("v")).union(links.select("b", "a"))
        large = both.join(around(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        large = stage(spark, large.where("u <> v").distinct(), "components-large")
        low = around(large)
        small = large.join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).union(low)
        links = stage(spark, small.where("u <> v").distinct().select(F.col("u").alias("a"), F.col("v").alias("b")), "components-small")
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())
