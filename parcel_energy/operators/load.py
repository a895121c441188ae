"""Modelled against metered load.

The modelled load of a ZIP is the sum over archetypes of (homes assigned the
archetype) x (its simulated hourly profile).  Homes are counted per (ZIP,
archetype) before they meet the profiles, and no row is made for a ZIP, archetype
and hour.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcel_energy.functions.calendar import common_year, mean_of_present
from parcel_energy.operators.matching import KEY_COLUMNS
from parcel_energy.operators.profile_sums import profile_sums

METER_YEARS = [2017, 2018, 2019, 2020, 2021]
TYPICAL_YEARS = [2017, 2018, 2019, 2020]
POOR_MATCH_BIN = "4000+"
SINGLE_FAMILY_CLASS = "single family"
# Profile columns of two end uses (kWh in the hour).
TOTAL_ELECTRICITY = "out_electricity_total_energy_consumption"
COOLING_ELECTRICITY = "out_electricity_cooling_energy_consumption"


def assigned_homes(assignment: DataFrame, remove_poor_matches: bool = False) -> DataFrame:
    """Homes with a picked archetype and a ZIP; optionally without the 4000+ area bin."""
    homes = assignment.where(F.col("selected_bldg_id").isNotNull() & F.col("situs_zip").isNotNull())
    if remove_poor_matches:
        homes = homes.where(F.col("area_bin").isNull() | (F.col("area_bin") != POOR_MATCH_BIN))
    return homes


def needed_profiles(profiles: DataFrame, homes: DataFrame) -> DataFrame:
    """Profile rows of the archetypes some home was assigned (a semi join)."""
    ids = homes.select(F.col("selected_bldg_id").alias("bldg_id")).distinct()
    return (profiles.join(ids, "bldg_id", "left_semi")
            .select("bldg_id", "timestamp", F.col(TOTAL_ELECTRICITY).alias("kwh")))


def missing_profiles(profiles: DataFrame, homes: DataFrame) -> DataFrame:
    """Assigned archetypes without any profile row, with homes and ZIPs depending on each."""
    have = profiles.select("bldg_id").distinct()
    return (homes.select(F.col("selected_bldg_id").alias("bldg_id"), "situs_zip")
            .join(have, "bldg_id", "left_anti")
            .groupBy("bldg_id").agg(F.count(F.lit(1)).alias("homes"),
                                    F.count_distinct("situs_zip").alias("zips")))


def zip_load(profiles: DataFrame, homes: DataFrame, value_column: str = TOTAL_ELECTRICITY) -> DataFrame:
    """Per ZIP and profile timestamp: modelled kWh, homes and contributing homes.

    ``modelled_kwh`` is null unless every home's archetype has a row at that
    timestamp, so gaps and missing profiles show as null.  ``value_column``
    picks the profile's end use (total electricity by default).
    """
    counts = (homes.groupBy("situs_zip", F.col("selected_bldg_id").alias("bldg_id"))
              .agg(F.count(F.lit(1)).alias("n")))
    prof = profiles.select("bldg_id", "timestamp", F.col(value_column).alias("kwh"))
    return profile_sums(prof, counts).select(
        "situs_zip", "timestamp", F.when(F.col("contributing_homes") == F.col("homes"), F.col("kwh_sum")).alias("modelled_kwh"),
        "homes", "contributing_homes")


def pick_uncertainty(profiles: DataFrame, matched: DataFrame, groups: DataFrame) -> DataFrame:
    """Per ZIP and timestamp: the load expected over all possible picks, and its standard deviation.

    Homes with the same winning (tier, key) draw from one candidate group, so mean and
    variance are taken once per group and hour, then weighted by the homes of each
    ZIP.  Homes are never joined to their candidates.  Both results are null where a
    candidate has no profile row.
    """
    homes = matched.where(F.col("tier").isNotNull() & F.col("situs_zip").isNotNull())
    counts = (homes.groupBy("situs_zip", "tier", *KEY_COLUMNS).agg(F.count("*").alias("n"))
              .join(groups.where(F.col("rank") == 0).select("tier", *KEY_COLUMNS, "first_id"), ["tier", *KEY_COLUMNS])
              .select("situs_zip", "tier", "first_id", "n"))
    members = (groups.select("tier", "first_id", "bldg_id", "group_size")
               .join(counts.select("tier", "first_id").distinct(), ["tier", "first_id"], "left_semi"))
    hours = (members.join(profiles.select("bldg_id", "timestamp", F.col(TOTAL_ELECTRICITY).alias("kwh")), "bldg_id")
             .groupBy("tier", "first_id", "timestamp")
             .agg(F.avg("kwh").alias("mean"), F.var_pop("kwh").alias("variance"),
                  (F.count("*") == F.max("group_size")).alias("whole")))
    n = F.col("n")
    load = (counts.join(hours, ["tier", "first_id"]).groupBy("situs_zip", "timestamp")
            .agg(F.sum(n * F.col("mean")).alias("mean"), F.sum(n * F.col("variance")).alias("variance"),
                 F.sum(F.when(F.col("whole"), n)).alias("covered")))
    totals = counts.groupBy("situs_zip").agg(F.sum("n").alias("homes"))
    known = F.col("covered") == F.col("homes")
    return load.join(totals, "situs_zip").select(
        "situs_zip", "timestamp", "homes", F.when(known, F.col("mean")).alias("expected_kwh"),
        F.when(known, F.sqrt("variance")).alias("sd_kwh"))


def yearly_use(profiles: DataFrame) -> DataFrame:
    """Each archetype's electricity over all its profile rows, and their number."""
    return profiles.groupBy("bldg_id").agg(F.sum(TOTAL_ELECTRICITY).alias("annual_kwh"), F.count("*").alias("profile_hours"))


def model_common_year(load: DataFrame) -> DataFrame:
    """Drop each ZIP's period-closing last stamp, then move stamps onto the common year."""
    last = load.groupBy("situs_zip").agg(F.max("timestamp").alias("_last"))
    return (load.join(last, "situs_zip")
            .where(F.col("timestamp") < F.col("_last"))
            .select("situs_zip", common_year(F.col("timestamp")).alias("ts"),
                    "modelled_kwh", "homes", "contributing_homes"))


def year_overlay(series: DataFrame, years: Sequence[int] = METER_YEARS) -> DataFrame:
    """Meter series on the common calendar, one kWh column per year."""
    staged = series.select("spid", "zip", "year", "kwh", common_year(F.col("ts")).alias("ts"))
    return staged.groupBy("spid", "ts").agg(
        F.max("zip").alias("zip"),
        *[F.max(F.when(F.col("year") == y, F.col("kwh"))).alias(f"kwh_{y}") for y in years]
    ).select("spid", "zip", "ts", *[f"kwh_{y}" for y in years])


def model_vs_meter(overlay: DataFrame, series: DataFrame, model: DataFrame) -> DataFrame:
    """Single-family meter rows beside the modelled load of their ZIP on the same stamp."""
    sf = (series.where(F.col("service_class") == SINGLE_FAMILY_CLASS)
          .select("spid").distinct())
    rows = overlay.join(sf, "spid", "left_semi")
    m = model.select(F.col("situs_zip").alias("zip"), "ts", "modelled_kwh")
    return rows.join(m, ["zip", "ts"], "left").select(*overlay.columns, "modelled_kwh")


def _periods(mvm: DataFrame, grain: str) -> DataFrame:
    """Every period from each group's first to last stamp."""
    bounds = mvm.groupBy("spid").agg(F.min("ts").alias("lo"), F.max("ts").alias("hi"))
    if grain == "day":
        seq = F.sequence(F.to_date("lo"), F.to_date("hi"), F.expr("INTERVAL 1 DAY"))
        return bounds.select("spid", F.explode(seq).alias("period"))
    seq = F.sequence(F.trunc("lo", "month"), F.trunc("hi", "month"), F.expr("INTERVAL 1 MONTH"))
    return bounds.select("spid", F.explode(seq).alias("m")).select("spid", F.last_day("m").alias("period"))


def resample(mvm: DataFrame, grain: str, how: str, value_cols: Sequence[str]) -> DataFrame:
    """Sum or mean of each value column per group and day or month.

    Empty periods are listed: a sum is 0 there and a mean null.  ``observations``
    counts the rows of each period.
    """
    period: Column = F.to_date("ts") if grain == "day" else F.last_day(F.to_date("ts"))
    if how == "sum":
        aggs = [F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in value_cols]
    else:
        aggs = [F.avg(c).alias(c) for c in value_cols]
    per = mvm.groupBy("spid", period.alias("period")).agg(*aggs, F.count(F.lit(1)).alias("observations"))
    spine = _periods(mvm, grain)
    filled = spine.join(per, ["spid", "period"], "left")
    empty = F.lit(0.0) if how == "sum" else F.lit(None).cast("double")
    return filled.select("spid", "period",
                         *[F.coalesce(F.col(c), empty).alias(c) for c in value_cols],
                         F.coalesce(F.col("observations"), F.lit(0)).cast("bigint").alias("observations"))


def typical_year(mvm: DataFrame, years: Sequence[int] = TYPICAL_YEARS) -> DataFrame:
    """Mean metered kWh over the chosen years per row, beside the modelled kWh."""
    return mvm.select("spid", "zip", "ts",
                      mean_of_present([F.col(f"kwh_{y}") for y in years]).alias("metered_typical"),
                      "modelled_kwh")


def compare_regions(typical: DataFrame, zip_a: str, zip_b: str) -> DataFrame:
    """Typical and modelled load of two ZIPs on the first ZIP's stamps.

    Each ZIP's series is its single-family group with the smallest spid.
    """
    first = typical.groupBy("zip").agg(F.min("spid").alias("spid"))
    chosen = typical.join(first, ["zip", "spid"])
    a = chosen.where(F.col("zip") == zip_a).select("ts", F.col("metered_typical").alias("typical_a"),
                                                   F.col("modelled_kwh").alias("modelled_a"))
    b = chosen.where(F.col("zip") == zip_b).select("ts", F.col("metered_typical").alias("typical_b"),
                                                   F.col("modelled_kwh").alias("modelled_b"))
    return a.join(b, "ts", "left").select("ts", "typical_a", "modelled_a", "typical_b", "modelled_b")


def monthly_gap(typical: DataFrame) -> DataFrame:
    """Per group and month: hours, metered and modelled energy and their ratio."""
    both = typical.where(F.col("metered_typical").isNotNull() & F.col("modelled_kwh").isNotNull())
    return (both.groupBy("spid", F.last_day(F.to_date("ts")).alias("month_end"))
            .agg(F.count(F.lit(1)).alias("hours"), F.sum("metered_typical").alias("metered"),
                 F.sum("modelled_kwh").alias("modelled"))
            .withColumn("ratio", F.try_divide(F.col("modelled"), F.col("metered"))))


def scaling(typical: DataFrame) -> DataFrame:
    """Per group: least-squares factor through the origin and Pearson correlation."""
    both = typical.where(F.col("metered_typical").isNotNull() & F.col("modelled_kwh").isNotNull())
    m, y = F.col("modelled_kwh"), F.col("metered_typical")
    out = both.groupBy("spid").agg(F.count(F.lit(1)).alias("hours"), F.sum(m * y).alias("my"),
                                   F.sum(m * m).alias("mm"), F.corr(m, y).alias("r"))
    return out.select("spid", "hours",
                      F.when(F.col("mm") != 0, F.col("my") / F.col("mm")).alias("scale"),
                      F.when(~F.isnan("r"), F.col("r")).alias("correlation"))


def is_spring_forward_hour(ts: Column) -> Column:
    """The local hour that does not exist: 02:00 on the second Sunday of March."""
    return ((F.month(ts) == 3) & (F.dayofweek(ts) == 1) & F.dayofmonth(ts).between(8, 14)
            & (F.hour(ts) == 2))


def gap_fill(series: DataFrame) -> DataFrame:
    """Every hour of each group's span with missing or null kWh filled from its typical hour.

    The span is the group's first to last stamp, hour by hour, without the
    spring-forward hour that local clocks skip.  A hole takes the mean of
    the group's non-null readings at the same month, day and hour in other
    years; ``filled`` marks it.  Output grows with groups x hours.
    """
    bounds = series.groupBy("spid").agg(F.min("ts").alias("lo"), F.max("ts").alias("hi"))
    spine = (bounds.select("spid", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("ts"))
             .where(~is_spring_forward_hour(F.col("ts"))))
    rows = spine.join(series.select("spid", "ts", "kwh"), ["spid", "ts"], "left")
    typical = (series.where(F.col("kwh").isNotNull())
               .groupBy("spid", common_year(F.col("ts")).alias("slot"))
               .agg(F.avg("kwh").alias("typical_kwh")))
    joined = rows.withColumn("slot", common_year(F.col("ts"))).join(typical, ["spid", "slot"], "left")
    hole = F.col("kwh").isNull()
    return joined.select("spid", "ts", F.coalesce("kwh", "typical_kwh").alias("kwh"),
                         (hole & F.col("typical_kwh").isNotNull()).alias("filled"))


def peak_hours(mvm: DataFrame, years: Sequence[int] = METER_YEARS) -> DataFrame:
    """Per group and year: the metered peak hour and the modelled peak hour, each with both loads.

    Rows are (group, year, hour) after unpivoting the year columns; each peak
    is a top-1 aggregation (ties to the earliest hour), so no group is
    gathered into one task.  A year without metered values has no row.
    """
    from parcel_energy.operators.relational import top1
    long = mvm.select("spid", "ts", "modelled_kwh", F.explode(F.array(*[
        F.struct(F.lit(y).alias("year"), F.col(f"kwh_{y}").alias("kwh")) for y in years])).alias("y")) \
        .select("spid", F.col("y.year").alias("year"), "ts", F.col("y.kwh").alias("kwh"), "modelled_kwh")
    metered = top1(long.where(F.col("kwh").isNotNull()), ["spid", "year"],
                   [(F.col("kwh"), False), (F.unix_micros(F.col("ts").cast("timestamp")), True)])
    modelled = top1(long.where(F.col("kwh").isNotNull() & F.col("modelled_kwh").isNotNull()), ["spid", "year"],
                    [(F.col("modelled_kwh"), False), (F.unix_micros(F.col("ts").cast("timestamp")), True)])
    m = metered.select("spid", "year", F.col("ts").alias("metered_peak_ts"), F.col("kwh").alias("metered_peak_kwh"),
                       F.col("modelled_kwh").alias("modelled_at_metered_peak"))
    d = modelled.select("spid", "year", F.col("ts").alias("modelled_peak_ts"),
                        F.col("modelled_kwh").alias("modelled_peak_kwh"), F.col("kwh").alias("metered_at_modelled_peak"))
    return m.join(d, ["spid", "year"], "left")


def borrowed_correction(model: DataFrame, typical: DataFrame) -> DataFrame:
    """Per ZIP and hour: the modelled load times the metered-to-modelled ratio of all other ZIPs.

    The others' totals are added up from both sides of the ZIP, never as a grand total less its own
    load, which would lose digits beside a large ZIP.  Every hour is its own window partition, of ZIPs
    with meters only; all others share one factor an hour.
    """
    groups = typical.groupBy("zip").agg(F.count_distinct("spid").alias("groups"))
    metered = (typical.groupBy("zip", "ts").agg(F.sum("metered_typical").alias("kwh"), F.count("metered_typical").alias("known"))
               .join(groups, "zip")
               .select(F.col("zip").alias("situs_zip"), "ts", F.when(F.col("known") == F.col("groups"), F.col("kwh")).alias("metered_kwh")))
    model = model.select("situs_zip", "ts", "modelled_kwh")
    # Meter labels name five-digit ZIPs, so there are never many of them.
    own = F.broadcast(groups.select(F.col("zip").alias("situs_zip")))
    rows = model.join(own, "situs_zip", "left_semi").join(metered, ["situs_zip", "ts"], "left")
    both = F.col("modelled_kwh").isNotNull() & F.col("metered_kwh").isNotNull()
    hour = Window.partitionBy("ts")
    sides = [hour.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
             for order in (F.asc("situs_zip"), F.desc("situs_zip"))]

    def others(value):
        before, after = (F.coalesce(F.sum(F.when(both, value)).over(side), F.lit(0)) for side in sides)
        return before + after

    totals = rows.select("*", others(F.lit(1)).alias("reference_zips"), others(F.col("metered_kwh")).alias("_metered"),
                         others(F.col("modelled_kwh")).alias("_modelled"))
    hourly = rows.where(both).groupBy("ts").agg(F.count("*").alias("reference_zips"), F.sum("metered_kwh").alias("_metered"),
                                                F.sum("modelled_kwh").alias("_modelled"))
    unmetered = (model.join(own, "situs_zip", "left_anti").join(F.broadcast(hourly), "ts", "left")
                 .withColumns({"metered_kwh": F.lit(None).cast("double"), "reference_zips": F.coalesce("reference_zips", F.lit(0))}))
    totals = totals.unionByName(unmetered)
    factor = F.when(F.col("reference_zips") > 0, F.try_divide("_metered", "_modelled"))
    return totals.withColumn("factor", factor).select(
        "situs_zip", "ts", "modelled_kwh", "metered_kwh", "reference_zips", "factor",
        (F.col("modelled_kwh") * F.col("factor")).alias("estimated_kwh"))
