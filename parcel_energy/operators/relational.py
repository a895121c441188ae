"""Generic relational building blocks used by the jobs.

Top-1 per group is written as an aggregation (``min_by`` over an ordering
struct) rather than a window, so it combines map-side before the shuffle and a
group holding a large share of all rows never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcel_energy.operators.ranking import numbered

Order = tuple  # (Column or name, ascending: bool)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def order_key(order: Sequence[Order]) -> Column:
    """A struct that sorts ascending in the wanted order, nulls last.

    Descending keys must be numeric; they are negated.
    """
    parts = []
    for i, (expr, ascending) in enumerate(order):
        c = _col(expr)
        parts.append(c.isNull().alias(f"n{i}"))
        parts.append((c if ascending else -c).alias(f"v{i}"))
    return F.struct(*parts)


def top1(df: DataFrame, keys: Sequence[str], order: Sequence[Order],
         columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row that sorts first by ``order`` (nulls last).

    ``order`` should end with a unique column so ties have one answer.
    """
    columns = list(columns or df.columns)
    payload = [c for c in columns if c not in keys]
    picked = (df.groupBy(*keys)
              .agg(F.min_by(F.struct(*[F.col(c) for c in payload]), order_key(order)).alias("_top")))
    return picked.select(*keys, *[F.col(f"_top.{c}").alias(c) for c in payload]).select(*columns)


def dedupe_by_key(df: DataFrame, keys: Sequence[str], tiebreak: str) -> DataFrame:
    """One row per key: the row with the greatest ``tiebreak`` value.

    Identical repeated rows collapse to one; among differing rows of a key the
    choice is deterministic.
    """
    payload = [c for c in df.columns if c not in keys and c != tiebreak]
    picked = df.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in payload]), F.col(tiebreak)).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in payload])


def drop_ambiguous(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Keep only keys that occur once; every row of a repeated key is removed.

    Returns the keys and the single ``value``.
    """
    return (df.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("_n"), F.max(value).alias(value))
            .where(F.col("_n") == 1).drop("_n"))


def key_repeats(df: DataFrame, table_name: str, key_name: str, key_cols: Sequence[str]) -> DataFrame:
    """Rows, distinct keys (null is one value) and rows beyond the first per key."""
    per_key = df.groupBy(*key_cols).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_keys")).select(
        F.lit(table_name).alias("table_name"), F.lit(key_name).alias("key_name"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.col("distinct_keys").cast("bigint").alias("distinct_keys"),
        (F.coalesce(F.col("rows"), F.lit(0)) - F.col("distinct_keys")).cast("bigint").alias("extra_rows"))


def sorted_vocabulary(df: DataFrame, kind: str, value: str) -> DataFrame:
    """Distinct values of one column numbered from 1 in code-point order, null last."""
    distinct = df.select(F.col(value).alias("value")).distinct()
    return numbered(distinct, F.col("value").asc_nulls_last()).select(
        F.lit(kind).alias("kind"), "value", F.col("position").cast("int"))


def fixed_histogram(df: DataFrame, value: str, group_cols: Sequence[str], width: float,
                    bins: int, count_name: str, groups: DataFrame | None = None) -> DataFrame:
    """Counts in ``bins`` bins of ``width`` starting at 0; the top edge joins the last bin.

    Values below 0, above ``width * bins`` or null are not counted.  Every
    group present in ``groups`` (default: in ``df``) gets all bins, empty ones 0.
    """
    top = width * bins
    v = F.col(value)
    b = F.when(v == top, F.lit(bins)).otherwise(F.floor(v / F.lit(width)) + 1).cast("int")
    counted = (df.where(v.isNotNull() & (v >= 0) & (v <= top))
               .groupBy(*group_cols, b.alias("bin")).agg(F.count(F.lit(1)).alias(count_name)))
    base = groups if groups is not None else df.select(*group_cols).distinct()
    if not group_cols:
        base = df.sparkSession.range(1).select()
    frame = base.select(*group_cols, F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    # Null is a group of its own, so groups join null-safely.
    cond = [frame["bin"] == counted["bin"]] + [frame[g].eqNullSafe(counted[g]) for g in group_cols]
    joined = frame.join(counted, cond, "left").select(
        *[frame[g].alias(g) for g in group_cols], frame["bin"].alias("bin"), counted[count_name])
    return (joined
            .select(*group_cols, "bin",
                    ((F.col("bin") - 1) * F.lit(width)).alias("bin_start"),
                    (F.col("bin") * F.lit(width)).alias("bin_end"),
                    F.coalesce(F.col(count_name), F.lit(0)).cast("bigint").alias(count_name)))


def equal_width_histogram(df: DataFrame, value: str, bins: int, count_name: str) -> DataFrame:
    """Histogram of ``bins`` equal bins between the minimum and maximum value.

    Equal extremes widen by 0.5 each way.  The last bin also holds the
    maximum.  The extremes are one global aggregate (a single row) joined back.
    """
    v = F.col(value)
    spark = df.sparkSession
    vals = df.where(v.isNotNull()).select(v.cast("double").alias("v"), F.lit(1).alias("_one"))
    ext = vals.agg(F.min("v").alias("lo0"), F.max("v").alias("hi0")).select(
        F.lit(1).alias("_one"),
        F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
        F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"))
    w = (F.col("hi") - F.col("lo")) / F.lit(bins)
    raw_bin = F.floor((F.col("v") - F.col("lo")) / w).cast("int") + 1
    bin_col = F.least(F.greatest(raw_bin, F.lit(1)), F.lit(bins))
    # ``ext`` is a single aggregate row, so broadcasting it is bounded.
    counted = (vals.join(F.broadcast(ext), "_one").select(bin_col.alias("bin"))
               .groupBy("bin").agg(F.count(F.lit(1)).alias(count_name)))
    all_bins = ext.select("lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (all_bins.join(counted, "bin", "left")
            .select("bin",
                    (F.col("lo") + (F.col("bin") - 1) * w).alias("bin_start"),
                    (F.col("lo") + F.col("bin") * w).alias("bin_end"),
                    F.coalesce(F.col(count_name), F.lit(0)).cast("bigint").alias(count_name))
            .where(F.col("bin_start").isNotNull()))


def flag_repeats(df: DataFrame, keys: Sequence[str], order: Sequence[Order], flag: str = "repeated") -> DataFrame:
    """Mark every row after the first of its key, in the given order (nulls last).

    The first row of each key is found with an aggregation (combined map-side,
    so a hot key is not gathered into one task) and joined back.
    """
    ordered = df.withColumn("_order", order_key(order))
    first = ordered.groupBy(*keys).agg(F.min("_order").alias("_first"))
    cond = [ordered[k].eqNullSafe(first[k]) for k in keys]
    joined = ordered.join(first, cond, "left").select(ordered["*"], first["_first"])
    return joined.withColumn(flag, F.col("_order") != F.col("_first")).drop("_order", "_first")


def pivot_values(df: DataFrame, index: Sequence[str], column: str, values: Sequence, value: str,
                 on_duplicate: str = "raise", prefix: str = "") -> DataFrame:
    """One row per ``index`` and one column per listed value of ``column``, holding ``value``.

    Every cell should come from at most one row.  With ``on_duplicate='raise'``
    a repeated cell raises ``ValueError`` (found by one aggregate job); with
    ``'sum'`` repeated cells are added up.
    """
    if on_duplicate not in ("raise", "sum"):
        raise ValueError("on_duplicate must be 'raise' or 'sum'")
    if on_duplicate == "raise":
        repeated = (df.where(F.col(column).isin(list(values)))
                    .groupBy(*index, column).count().where(F.col("count") > 1).limit(1).collect())
        if repeated:
            raise ValueError(f"repeated cell in pivot: {repeated[0].asDict()}")
    pick = F.sum if on_duplicate == "sum" else F.max
    return df.groupBy(*index).agg(
        *[pick(F.when(F.col(column) == v, F.col(value))).alias(f"{prefix}{v}") for v in values])
