"""Load jobs: meter ingest, modelled ZIP load and their comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcel_energy.operators import calibration as cal
from parcel_energy.operators import load as ld
from parcel_energy.operators.matching import catalogue_groups
from parcel_energy.plans.common import output_dir, save, staged
from parcel_energy.plans.matching import archetype_catalogue_select, assignment_frame, matched_homes
from parcel_energy.sources import meters
from parcel_energy.sources.tables import read_table, write_parquet

VALUE_COLUMNS = [f"kwh_{y}" for y in ld.METER_YEARS] + ["modelled_kwh"]
EXAMPLE_ZIP_A = "70000"
EXAMPLE_ZIP_B = "70001"


def _series(spark: SparkSession, data_dir: str) -> DataFrame:
    return staged(spark, data_dir, "meter_series",
                  lambda: meters.meter_series(read_table(spark, data_dir, "meter_readings")))


def meter_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean hourly meter series, stored as Parquet; unparsable rows go to a quarantine table."""
    raw = read_table(spark, data_dir, "meter_readings")
    write_parquet(meters.quarantined(raw), output_dir(spark, "meter_quarantine", data_dir))
    return save(spark, _series(spark, data_dir), "meter_series", data_dir)


def meter_lateness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group and month: late rows, revised hours and the largest delay."""
    return meters.lateness_report(read_table(spark, data_dir, "meter_readings"))


def meter_duplicate_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours holding more than one reading in their latest delivery."""
    return meters.duplicate_hours(read_table(spark, data_dir, "meter_readings"))


def meter_group_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total energy, hour count and period covered per meter group."""
    return meters.group_totals(_series(spark, data_dir))


def meter_load_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate hourly-load percentiles per meter group and year."""
    return meters.load_percentiles(_series(spark, data_dir))


def meter_clock_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter group and year: the skipped spring hour and the repeated autumn hour in the series."""
    return meters.clock_change_report(_series(spark, data_dir))


def meter_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly metered load per group with holes filled from the group's typical hour."""
    return ld.gap_fill(_series(spark, data_dir))


def year_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each meter group's hourly load on the common calendar, one column per year."""
    return ld.year_overlay(_series(spark, data_dir))


def _assigned(spark: SparkSession, data_dir: str, remove_poor_matches: bool = False) -> DataFrame:
    return ld.assigned_homes(assignment_frame(spark, data_dir), remove_poor_matches)


def _profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "load_profiles")


def needed_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile rows of just the archetypes some home was assigned."""
    return ld.needed_profiles(_profiles(spark, data_dir), _assigned(spark, data_dir))


def missing_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assigned archetypes without a profile, with the homes depending on each."""
    return ld.missing_profiles(_profiles(spark, data_dir), _assigned(spark, data_dir))


def _zip_load(spark: SparkSession, data_dir: str, remove_poor_matches: bool = False) -> DataFrame:
    name = "zip_load_clean" if remove_poor_matches else "zip_load"
    return staged(spark, data_dir, name, lambda: ld.zip_load(
        _profiles(spark, data_dir), _assigned(spark, data_dir, remove_poor_matches)))


def zip_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modelled hourly electricity load of each ZIP code."""
    return _zip_load(spark, data_dir)


def zip_load_pick_uncertainty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected hourly load of each ZIP code over all possible picks, with its standard deviation."""
    catalogue = archetype_catalogue_select(spark, data_dir)
    return ld.pick_uncertainty(_profiles(spark, data_dir), matched_homes(spark, data_dir), catalogue_groups(catalogue))


def zip_cooling_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modelled hourly cooling electricity of each ZIP code, beside its total modelled load.

    Same rules as the total: home counts per archetype times the archetype's
    cooling profile, null at a stamp where some home's archetype has no row.
    """
    homes = _assigned(spark, data_dir)
    cooling = ld.zip_load(_profiles(spark, data_dir), homes, ld.COOLING_ELECTRICITY)
    total = _zip_load(spark, data_dir).select("situs_zip", "timestamp", F.col("modelled_kwh").alias("total_kwh"))
    return (cooling.join(total, ["situs_zip", "timestamp"])
            .select("situs_zip", "timestamp", F.col("modelled_kwh").alias("cooling_kwh"), "total_kwh",
                    F.try_divide(F.col("modelled_kwh"), F.col("total_kwh")).alias("cooling_share"),
                    "homes", "contributing_homes"))


def model_common_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modelled ZIP load without its closing stamp, on the common calendar year."""
    return ld.model_common_year(_zip_load(spark, data_dir))


def _model_vs_meter(spark: SparkSession, data_dir: str, remove_poor_matches: bool = False) -> DataFrame:
    name = "model_vs_meter_clean" if remove_poor_matches else "model_vs_meter"

    def build() -> DataFrame:
        series = _series(spark, data_dir)
        # Most ZIP texts on record have no meters.
        homes = _assigned(spark, data_dir, remove_poor_matches).join(
            series.select(F.col("zip").alias("situs_zip")).distinct(), "situs_zip", "left_semi")
        model = ld.model_common_year(ld.zip_load(_profiles(spark, data_dir), homes))
        return ld.model_vs_meter(ld.year_overlay(series), series, model)

    return staged(spark, data_dir, name, build)


def model_vs_meter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modelled single-family load beside metered load per year, stored as Parquet."""
    return save(spark, _model_vs_meter(spark, data_dir), "model_vs_meter", data_dir)


def model_vs_meter_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """As model_vs_meter, leaving out homes in the 4000+ area bin; stored as Parquet."""
    return save(spark, _model_vs_meter(spark, data_dir, True), "model_vs_meter_clean", data_dir)


def daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sums of metered and modelled load per single-family group."""
    out = ld.resample(_model_vs_meter(spark, data_dir), "day", "sum", VALUE_COLUMNS)
    return out.withColumnRenamed("period", "day")


def monthly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sums of metered and modelled load per single-family group."""
    out = ld.resample(_model_vs_meter(spark, data_dir), "month", "sum", VALUE_COLUMNS)
    return out.withColumnRenamed("period", "month_end")


def mean_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily and monthly means of metered and modelled load per single-family group."""
    mvm = _model_vs_meter(spark, data_dir)
    parts = [ld.resample(mvm, grain, "mean", VALUE_COLUMNS).select(
        "spid", F.lit(grain).alias("grain"), "period", *VALUE_COLUMNS, "observations")
        for grain in ("day", "month")]
    return parts[0].unionByName(parts[1])


def _typical(spark: SparkSession, data_dir: str) -> DataFrame:
    return ld.typical_year(_model_vs_meter(spark, data_dir))


def typical_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical metered load per common-year hour beside the modelled load."""
    return _typical(spark, data_dir)


def meter_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per single-family meter group and year: metered and modelled peak hours with both loads."""
    return ld.peak_hours(_model_vs_meter(spark, data_dir))


def compare_regions(spark: SparkSession, data_dir: str, zip_a: str = EXAMPLE_ZIP_A,
                    zip_b: str = EXAMPLE_ZIP_B) -> DataFrame:
    """Typical metered and modelled load of two ZIPs side by side."""
    return ld.compare_regions(_typical(spark, data_dir), zip_a, zip_b)


def model_meter_monthly_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group and month: modelled against typical metered energy and their ratio."""
    return ld.monthly_gap(_typical(spark, data_dir))


def model_meter_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group: the factor scaling modelled onto metered load, and their correlation."""
    return ld.scaling(_typical(spark, data_dir))


def unmetered_zip_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ZIP's load as other ZIPs' meters correct the model, beside its own meters where it has any."""
    return ld.borrowed_correction(model_common_year(spark, data_dir), _typical(spark, data_dir))


def calibration_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best mix of archetypes per meter group, with its error and the least error possible."""
    typical, profiles = _typical(spark, data_dir), _profiles(spark, data_dir)
    archetypes = staged(spark, data_dir, "metered_archetypes",
                        lambda: cal.metered_archetypes(typical, _assigned(spark, data_dir), profiles))
    blocks = staged(spark, data_dir, "profile_blocks", lambda: cal.profile_blocks(profiles, archetypes))
    loads = staged(spark, data_dir, "load_blocks", lambda: cal.load_blocks(typical))
    return staged(spark, data_dir, "calibrated_mix", lambda: cal.calibrated_mix(loads, blocks, archetypes))


def archetype_mix_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per single-family meter group: homes per archetype that reproduce its load best, beside those assigned."""
    return calibration_frame(spark, data_dir).drop("least_rmse")


def coverage_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ZIP: homes against residential meters and against matched footprints."""
    from parcel_energy.operators.matching import homes as home_rows
    from parcel_energy.plans.appraisal import summary_frame
    from parcel_energy.plans.spatial import footprint_matching_frame

    homes = home_rows(summary_frame(spark, data_dir)).where(F.col("situs_zip").isNotNull())
    per_zip = homes.groupBy("situs_zip").agg(
        F.count(F.lit(1)).alias("homes"),
        F.count_if(F.col("yr_built") > 2020).cast("bigint").alias("recent_homes"))
    groups = (_series(spark, data_dir).where(F.col("service_class") == ld.SINGLE_FAMILY_CLASS)
              .groupBy("spid").agg(F.max("zip").alias("situs_zip"), F.max("meter_count").alias("meter_count")))
    meters_per_zip = groups.groupBy("situs_zip").agg(F.sum("meter_count").cast("bigint").alias("meters"))
    matches = (footprint_matching_frame(spark, data_dir).groupBy("situs_zip")
               .agg(F.count(F.lit(1)).alias("footprint_matches")))
    joined = per_zip.join(meters_per_zip, "situs_zip", "left").join(matches, "situs_zip", "left")
    fm = F.coalesce(F.col("footprint_matches"), F.lit(0)).cast("bigint")
    return joined.select("situs_zip", "homes", "recent_homes", "meters",
                         (F.col("homes") - F.col("meters")).alias("homes_minus_meters"),
                         fm.alias("footprint_matches"), (fm / F.col("homes")).alias("match_share"))
