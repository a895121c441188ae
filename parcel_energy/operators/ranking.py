"""Positions in a global order, without sorting a table in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcel_energy.session import fresh_path


def numbered(df: DataFrame, *order: Column) -> DataFrame:
    """``df`` with ``position``, each row's place from 1 in ``order``.

    Rows are dealt out by ranges and each range is sorted by itself; a row's position is its place there
    plus the rows of the ranges before.  The ranges are written once, so that they cannot shift in between.
    """
    path = fresh_path(df.sparkSession, "ordered")
    (df.repartitionByRange(*order).sortWithinPartitions(*order)
     .withColumn("_at", F.monotonically_increasing_id()).write.parquet(path))
    rows = df.sparkSession.read.parquet(path).withColumn("_range", F.shiftright("_at", 33))
    ranges = rows.groupBy("_range").agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    earlier = F.sum("_rows").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    ranges = ranges.select("_range", (F.coalesce(earlier, F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    return rows.join(ranges, "_range").select(*df.columns, (F.col("_at") + F.col("_shift")).alias("position"))
