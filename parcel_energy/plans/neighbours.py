"""Homes beside their neighbours: comparable appraisals, attached buildings and the ZIP area around them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcel_energy.operators import comparables as cmp
from parcel_energy.operators import spatial as sp
from parcel_energy.operators.components import connected_components
from parcel_energy.plans.appraisal import summary_frame
from parcel_energy.plans.common import staged
from parcel_energy.plans.matching import home_match_keys
from parcel_energy.plans.spatial import RELABELLED_SRIDS, footprint_shapes, overlap_fraction, parcel_shapes
from parcel_energy.sources import geometry_io as gio
from parcel_energy.sources.tables import read_table

ZIP_DIGITS = 5


def appraisal_comparables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each home's five most similar neighbours, and whether it is appraised above them."""
    homes = staged(spark, data_dir, "valued_homes", lambda: cmp.valued_homes(
        home_match_keys(spark, data_dir), summary_frame(spark, data_dir)))
    return cmp.comparables(homes)


def attached_homes(spark: SparkSession, data_dir: str, min_share: float = 0.1) -> DataFrame:
    """Which homes stand in shared or adjoining buildings, such as townhouses, and how many form a block."""
    owned = staged(spark, data_dir, f"home_buildings_{min_share}", lambda: sp.home_buildings(
        overlap_fraction(spark, data_dir), summary_frame(spark, data_dir), min_share))
    links = sp.block_links(owned, footprint_shapes(spark, data_dir))
    return sp.home_blocks(owned, connected_components(spark, links))


def _zip_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ZIP areas whose coordinates fit the map."""
    def build() -> DataFrame:
        areas = read_table(spark, data_dir, "zip_areas").where(F.col("srid").isin(list(RELABELLED_SRIDS)))
        decoded = gio.decode_wkb(areas.select("zcta", "geometry"), "geometry").where(F.col("geometry").isNotNull())
        return sp.with_shape_columns(decoded)
    return staged(spark, data_dir, "zip_shapes", build)


def home_zip_from_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ZIP area that holds most of each home's parcel, beside the ZIP code on record."""
    homes = summary_frame(spark, data_dir).select("prop_id", F.col("situs_zip").alias("recorded_zip"))
    parcels = parcel_shapes(spark, data_dir).join(homes, "prop_id", "left_semi")
    found = sp.main_region(sp.region_shares(parcels, _zip_shapes(spark, data_dir)))
    return homes.join(found, "prop_id", "left").select(
        "prop_id", "recorded_zip", F.col("zcta").alias("map_zip"), "share",
        (F.substring("recorded_zip", 1, ZIP_DIGITS) == F.col("zcta")).alias("agrees"))
