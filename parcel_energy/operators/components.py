"""Connected components of a link table, by joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcel_energy.session import fresh_path
from parcel_energy.sources.tables import save_and_reload


def _stored(spark: SparkSession, edges: DataFrame) -> DataFrame:
    return save_and_reload(spark, edges, fresh_path(spark, "links"))


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node reachable) for every node of ``links(a, b)``.

    Each round first links a node's larger neighbours to its smallest one, then a
    node and its smaller neighbours to the smallest.  Paths shorten by half or more, so
    the number of rounds grows with the logarithm of the longest path.  No node's
    neighbours are ever gathered in one place, and no links are broadcast: stored links
    take far less room than in memory, which misleads Spark's size check.
    """
    edges = _stored(spark, links.where("a <> b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least.hint("merge"), "u").select(
            F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = _stored(spark, large)
        least = large.groupBy("u").agg(F.min("v").alias("v"))
        moved = large.join(least.withColumnRenamed("v", "m").hint("merge"), "u").where("v > m").select(
            F.col("v").alias("u"), F.col("m").alias("v"))
        edges = _stored(spark, moved.unionByName(least).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            roots = edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
            return roots.unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
        state = now
