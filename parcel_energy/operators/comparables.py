"""Comparable homes: the nearest by size within a neighbourhood and building period.

A neighbourhood may hold a large share of all homes, and many homes may have the same size.  So homes
are first reduced to sizes, each with the few homes that could be picked from it; sizes are numbered in
one global order and looked at in blocks of equal length.  No task holds a whole neighbourhood.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcel_energy.operators.ranking import numbered

COMPARABLES = 5
# Sizes looked at by one window; each block also sees the nearest sizes of the blocks beside it.
BLOCK = 4096

_SIZE = ["hood_cd", "vintage", "main_area"]


def valued_homes(keys: DataFrame, summary: DataFrame) -> DataFrame:
    """Homes that can be compared, with their appraised value per square foot."""
    values = (summary.where(F.col("hood_cd").isNotNull() & F.col("appraised_val").isNotNull() & (F.col("main_area") > 0))
              .select("prop_id", "hood_cd", "main_area", (F.col("appraised_val") / F.col("main_area")).alias("value_per_sqft")))
    return keys.where(F.col("vintage").isNotNull()).select("prop_id", "vintage").join(values, "prop_id")


def nearby_sizes(homes: DataFrame, wanted: int = COMPARABLES) -> DataFrame:
    """Per neighbourhood, vintage and size: ``near``, every home that one of this size could be compared with.

    The ``wanted`` nearest are among the next ``wanted`` sizes on either side, and within a size among
    those with the smallest ids; its own size lists one more, since a home is not compared with itself.
    """
    first = Window.partitionBy(*_SIZE).orderBy("prop_id")
    sizes = (homes.withColumn("_place", F.row_number().over(first)).where(F.col("_place") <= wanted + 1)
             .groupBy(*_SIZE).agg(F.collect_list(F.struct("prop_id", "main_area", "value_per_sqft")).alias("members")))
    placed = numbered(sizes, *_SIZE)
    block = lambda position: F.floor(position / BLOCK)
    position = F.col("position")
    seen = placed.withColumn("_block", F.explode(F.sequence(block(position - wanted), block(position + wanted))))
    beside = Window.partitionBy("_block").orderBy("position").rowsBetween(-wanted, wanted)
    around = F.collect_list(F.struct("hood_cd", "vintage", "members")).over(beside)
    same = F.filter("_around", lambda s: (s["hood_cd"] == F.col("hood_cd")) & (s["vintage"] == F.col("vintage")))
    return (seen.withColumn("_around", around).where(F.col("_block") == block(position))
            .select(*_SIZE, F.flatten(F.transform(same, lambda s: s["members"])).alias("near")))


def comparables(homes: DataFrame, wanted: int = COMPARABLES) -> DataFrame:
    """Each home with its ``wanted`` most similar neighbours and its value against their median."""
    others = F.transform(F.filter("near", lambda n: n["prop_id"] != F.col("prop_id")), lambda n: F.struct(
        F.abs(n["main_area"] - F.col("main_area")).alias("gap"), n["prop_id"].alias("prop_id"),
        n["value_per_sqft"].alias("value")))
    picked = homes.join(nearby_sizes(homes, wanted), _SIZE).withColumn("picked", F.slice(F.array_sort(others), 1, wanted))
    values, count = F.array_sort("picked.value"), F.size("picked")
    middle = (F.get(values, F.floor((count - 1) / 2).cast("int")) + F.get(values, F.floor(count / 2).cast("int"))) / 2
    return picked.withColumn("median_per_sqft", middle).select(
        "prop_id", "hood_cd", "vintage", "value_per_sqft", F.col("picked.prop_id").alias("comparables"), "median_per_sqft",
        F.try_divide("value_per_sqft", "median_per_sqft").alias("ratio"))
