"""Homes and parcels on the map: energy use per home, and parcels that no appraisal record explains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcel_energy.operators.load import yearly_use
from parcel_energy.operators.spatial import unlinked_parcels, unlinked_per_zip
from parcel_energy.plans.common import parsed_export, save
from parcel_energy.plans.matching import assignment_frame
from parcel_energy.plans.spatial import footprint_matching_frame, footprint_shapes
from parcel_energy.sources.tables import read_table


def home_energy_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every home with its modelled yearly electricity use and matched footprint; stored as Parquet.

    Use is joined once per archetype, and only the matched footprints' shapes travel.
    """
    use = yearly_use(read_table(spark, data_dir, "load_profiles")).withColumnRenamed("bldg_id", "selected_bldg_id")
    homes = (assignment_frame(spark, data_dir).select("prop_id", "situs_zip", "main_area", "vintage", "selected_bldg_id")
             .join(use, "selected_bldg_id", "left"))
    shapes = footprint_shapes(spark, data_dir).select("element_type", "osmid", "geometry")
    matches = (footprint_matching_frame(spark, data_dir).select("prop_id", "element_type", "osmid", "building")
               .join(shapes, ["element_type", "osmid"]))
    rows = homes.join(matches, "prop_id", "left").select(
        "prop_id", "situs_zip", "main_area", "vintage", "selected_bldg_id", "annual_kwh",
        F.coalesce("profile_hours", F.lit(0)).alias("profile_hours"),
        F.try_divide(F.col("annual_kwh"), F.col("main_area")).alias("kwh_per_sqft"),
        "element_type", "osmid", "building", "geometry")
    return save(spark, rows, "home_energy_map", data_dir)


def parcels_without_property(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and areas per ZIP of parcels without an appraisal record; the parcels are stored as Parquet."""
    parcels = read_table(spark, data_dir, "parcels").unionByName(read_table(spark, data_dir, "new_parcels"))
    found = unlinked_parcels(parcels, parsed_export(spark, data_dir, "PROP"))
    return unlinked_per_zip(save(spark, found, "parcels_without_property", data_dir))
