"""Assign records to weighted shards by rendezvous hashing, as column expressions.

Every shard draws a number for every key from a hash of both, scaled by the shard's
weight, and the best draw wins.  A new shard can only win records for itself; all
others stay where they are.

Defined results: equal keys share a shard, null keys too; repeated rows get a slot
each; an empty table gives an empty result; further columns are carried along.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from parcel_energy.llm.common import with_results

SHARDS = 16
#: Rows that are numbered in one sort; the number of such blocks grows with the table.
BLOCK_ROWS = 50_000


def rendezvous_shard(key: Column, weights: list[float]) -> Column:
    """The number of the shard that draws the least ``-ln(u) / weight`` for ``key``."""
    draws = []
    for shard, weight in enumerate(weights):
        u = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + 0.5) / float(1 << 53)
        draws.append(F.struct((-F.ln(u) / weight).alias("draw"), F.lit(shard).alias("shard")))
    return F.least(*draws)["shard"] if len(draws) > 1 else F.lit(0)


def with_slots(df: DataFrame, shard: str, spread: Column, rows: int) -> DataFrame:
    """``df`` with ``slot``, which numbers each shard's rows from 0 without gaps.

    Rows are dealt into blocks by the hash ``spread``; a row's slot is its place in
    its block after the shard's earlier blocks, so no shard is sorted as a whole.
    """
    blocks = max(1, -(-rows // BLOCK_ROWS))
    placed = df.withColumn("_block", F.pmod(spread, F.lit(blocks)))
    counts = placed.groupBy(shard, "_block").agg(F.count("*").alias("_rows"))
    before = Window.partitionBy(shard).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(shard, "_block", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy(shard, "_block").orderBy(spread)) - 1
    numbered = placed.withColumn("_place", place).join(starts, [shard, "_block"])
    return (with_results(numbered, slot=(F.col("_start") + F.col("_place")).cast("bigint"))
            .drop("_block", "_place", "_start"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, and its shard once there is one more."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    text = F.coalesce("text", F.lit(""))
    placed = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"), rendezvous_shard(docs["doc_id"], [1.0] * SHARDS).alias("shard"),
        rendezvous_shard(docs["doc_id"], [1.0] * (SHARDS + 1)).alias("grown_shard"))
    slotted = with_slots(placed, "shard", F.xxhash64("doc_id", "text_crc32", "size"), docs.count())
    return slotted.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
