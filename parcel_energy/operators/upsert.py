"""Keyed merges where the newest appraisal year wins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(rows: DataFrame, key: str = "prop_id", year: str = "prop_val_yr",
                   line: str = "_line") -> DataFrame:
    """One row per key: the largest year (null loses), then the greatest raw line.

    The ordering is total over distinct rows, so merging is order-insensitive
    and idempotent: the same batch twice, or batches in any order, give the
    same table.  It is one ``max_by`` aggregation, combined map-side.
    """
    payload = [c for c in rows.columns if c != key]
    order = F.struct(F.col(year).isNotNull(), F.col(year), F.col(line))
    picked = rows.groupBy(key).agg(F.max_by(F.struct(*[F.col(c) for c in payload]), order).alias("_r"))
    return picked.select(key, *[F.col(f"_r.{c}").alias(c) for c in payload]).select(*rows.columns)


def merge_latest(current: DataFrame | None, batch: DataFrame, key: str = "prop_id",
                 year: str = "prop_val_yr", line: str = "_line") -> DataFrame:
    """Upsert ``batch`` into ``current`` (may be None) keeping the latest row per key."""
    merged = batch if current is None else current.select(*batch.columns).unionByName(batch)
    return latest_per_key(merged, key, year, line)
