"""Rendezvous sharding: moves on growth, weights, and gapless slots."""

from pyspark.sql import functions as F

from parcel_energy.llm.sharding import rendezvous_shard, with_slots


def test_growth_moves_rows_only_into_the_new_shard(spark):
    shards = spark.range(20_000).select("id", rendezvous_shard(F.col("id"), [1.0] * 16).alias("old"),
                                        rendezvous_shard(F.col("id"), [1.0] * 17).alias("new"))
    moved = shards.where("old <> new")
    assert moved.where("new <> 16").count() == 0
    assert 900 < moved.count() < 1500
    sizes = [r["count"] for r in shards.groupBy("old").count().collect()]
    assert len(sizes) == 16 and max(sizes) < 1.2 * min(sizes)


def test_weights(spark):
    counts = dict(spark.range(30_000).select(rendezvous_shard(F.col("id"), [1.0, 2.0]).alias("s"))
                  .groupBy("s").count().collect())
    assert 1.9 < counts[1] / counts[0] < 2.1


def test_slots_have_no_gaps(spark):
    rows = spark.range(3000).withColumn("shard", F.when(F.col("id") < 1000, F.lit(None)).otherwise(F.col("id") % 3))
    rows = rows.unionAll(rows.where("id % 7 = 0")).where("shard is not null")
    slotted = with_slots(rows, "shard", F.xxhash64("id"), 500_000)
    for row in slotted.groupBy("shard").agg(F.sort_array(F.collect_list("slot")).alias("slots")).collect():
        assert row["slots"] == list(range(len(row["slots"])))
    assert slotted.count() == rows.count()
    assert with_slots(rows.limit(0), "shard", F.xxhash64("id"), 0).count() == 0


def test_null_and_repeated_keys_share_a_shard(spark):
    keys = spark.createDataFrame([(None,), (None,), (4,), (4,)], "k bigint")
    assert keys.select("k", rendezvous_shard(F.col("k"), [1.0] * 5)).distinct().count() == 2
