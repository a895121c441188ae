"""Spatial jobs: parcel and footprint ingest, spatial joins and footprint matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcel_energy.functions import geometry as geo
from parcel_energy.operators import spatial as sp
from parcel_energy.plans.appraisal import summary_frame
from parcel_energy.plans.common import output_dir, save, staged
from parcel_energy.sources import geometry_io as gio
from parcel_energy.sources.tables import read_table, write_parquet

EXAMPLE_COUNTY = "Alderwood County"
# The example search rectangle (lon/lat degrees).
EXAMPLE_ENVELOPE = (-101.45, 29.05, -101.35, 29.15)
# Coordinate systems accepted for ZIP areas: NAD83 is relabelled as WGS84.
RELABELLED_SRIDS = {4269: 4326, 4326: 4326}

PARCEL_COLUMNS = ["objectid", "prop_id", "situs_zip", "geometry", "xmin", "ymin", "xmax", "ymax", "area"]


def _parsed_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw parcels with their parsed shape in ``_shape`` (null when unusable), staged once."""
    return staged(spark, data_dir, "parcels_parsed", lambda: read_table(spark, data_dir, "parcels").select(
        "*", gio.geojson_geometry(F.col("geometry")).alias("_shape")))


def parcel_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parcels with a usable shape, with bounds, area and edges (staged once)."""
    def build() -> DataFrame:
        ok = (_parsed_parcels(spark, data_dir).where(F.col("_shape").isNotNull())
              .select("objectid", "prop_id", "situs_zip", F.col("_shape").alias("geometry")))
        return sp.with_shape_columns(ok)
    return staged(spark, data_dir, "parcel_shapes", build)


def footprint_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Footprints, one row per element, decoded from WKB with bounds, area and edges (staged once)."""
    def build() -> DataFrame:
        rows = read_table(spark, data_dir, "footprints").dropDuplicates(["element_type", "osmid"])
        decoded = gio.decode_wkb(rows, "geometry").where(F.col("geometry").isNotNull())
        return sp.with_shape_columns(decoded)
    return staged(spark, data_dir, "footprint_shapes", build)


def parcel_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parcels parsed from GeoJSON with bounds and area; unusable shapes go to a quarantine table."""
    parsed = _parsed_parcels(spark, data_dir)
    write_parquet(parsed.where(F.col("_shape").isNull()).drop("_shape"),
                  output_dir(spark, "parcel_quarantine", data_dir))
    return save(spark, parcel_shapes(spark, data_dir).select(*PARCEL_COLUMNS), "parcels", data_dir)


def footprint_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Footprints decoded from WKB, list columns also as JSON text; stored as Parquet."""
    out = footprint_shapes(spark, data_dir).select(
        "element_type", "osmid", "building", "nodes", "ways",
        F.to_json("nodes").alias("nodes_json"), F.to_json("ways").alias("ways_json"),
        "geometry", "area")
    return save(spark, out, "footprints", data_dir)


def geometry_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounding box of every parsed parcel shape."""
    return parcel_shapes(spark, data_dir).select("objectid", "xmin", "ymin", "xmax", "ymax")


def envelope_filter(spark: SparkSession, data_dir: str, envelope=EXAMPLE_ENVELOPE) -> DataFrame:
    """Parcels whose shape shares a point with a closed lon/lat rectangle."""
    xmin, ymin, xmax, ymax = envelope
    edges, point = sp.rectangle_edges(xmin, ymin, xmax, ymax)
    shapes = parcel_shapes(spark, data_dir)
    boxed = shapes.where((F.col("xmin") <= xmax) & (F.col("xmax") >= xmin)
                         & (F.col("ymin") <= ymax) & (F.col("ymax") >= ymin))
    return boxed.where(geo.intersects("edges", "part_points", edges, point)).select("objectid", "prop_id")


def parcel_wkb_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed parcels with shapes as little-endian WKB; stored as Parquet."""
    shapes = parcel_shapes(spark, data_dir).select("objectid", "prop_id", F.lit(gio.MAP_SRID).alias("srid"),
                                                   "geometry")
    return save(spark, gio.encode_wkb(shapes), "parcels_wkb", data_dir)


def spatial_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (parcel piece, footprint) pair whose shapes intersect."""
    pairs = sp.spatial_join(parcel_shapes(spark, data_dir), footprint_shapes(spark, data_dir),
                            ["objectid", "prop_id"], ["element_type", "osmid"])
    return pairs.select(F.col("l_objectid").alias("objectid"), F.col("l_prop_id").alias("prop_id"),
                        F.col("r_element_type").alias("element_type"), F.col("r_osmid").alias("osmid"))


def _fractions(spark: SparkSession, data_dir: str) -> DataFrame:
    return staged(spark, data_dir, "overlap_fraction", lambda: sp.overlap_fractions(
        parcel_shapes(spark, data_dir), footprint_shapes(spark, data_dir)))


def overlap_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each intersecting footprint's area lying on each parcel."""
    return _fractions(spark, data_dir)


def best_parcel_per_building(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each footprint assigned to the parcel holding the largest share of it."""
    return sp.best_parcel_per_building(_fractions(spark, data_dir))


def _single_family(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary_frame(spark, data_dir).select("prop_id", "situs_zip")


def best_building_per_parcel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per single-family parcel, the assigned footprint lying most within it."""
    return sp.best_building_per_parcel(best_parcel_per_building(spark, data_dir),
                                       _single_family(spark, data_dir))


def best_building_per_parcel_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per single-family parcel, the largest footprint among those assigned to it."""
    return sp.best_building_per_parcel(best_parcel_per_building(spark, data_dir),
                                       _single_family(spark, data_dir), rank_by="area")


def footprint_matching_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched footprints per single-family parcel (staged once per application)."""
    def build() -> DataFrame:
        best = best_building_per_parcel(spark, data_dir)
        tags = footprint_shapes(spark, data_dir).select("element_type", "osmid", "building")
        zips = _single_family(spark, data_dir).dropDuplicates(["prop_id"])
        return best.join(zips, "prop_id", "left").join(tags, ["element_type", "osmid"], "left").select(
            "prop_id", "element_type", "osmid", "overlap_area", "footprint_area", "overlap_fraction",
            "situs_zip", "building")
    return staged(spark, data_dir, "footprint_matching", build)


def footprint_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """One matched footprint per single-family parcel, with its ZIP and tag; stored as Parquet."""
    return save(spark, footprint_matching_frame(spark, data_dir), "footprint_matching", data_dir)


def match_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parcels, footprints, pairs and repeats at each matching stage."""
    fr = _fractions(spark, data_dir)
    stages = [("pairs", fr), ("scored", fr.where(F.col("overlap_fraction").isNotNull())),
              ("best_parcel_per_building", best_parcel_per_building(spark, data_dir)),
              ("best_building_per_parcel", best_building_per_parcel(spark, data_dir))]
    out = None
    for name, df in stages:
        part = sp.stage_counts(name, df)
        out = part if out is None else out.unionByName(part)
    return out


def stable_footprint_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-to-one footprint assignment in which a losing footprint moves to its next-best parcel."""
    fr = (_fractions(spark, data_dir).where(F.col("overlap_fraction").isNotNull())
          .join(_single_family(spark, data_dir).select("prop_id").distinct(), "prop_id", "left_semi"))
    return sp.stable_assignment(fr)


def _region_areas(spark: SparkSession, data_dir: str, county: str) -> DataFrame:
    zips = read_table(spark, data_dir, "zip_areas")
    crosswalk = (read_table(spark, data_dir, "zip_county")
                 .where((F.col("county_name") == county) & F.col("zcta_geoid").isNotNull())
                 .select(F.col("zcta_geoid").alias("_zip")).distinct())
    return zips.join(crosswalk, zips["zcta"].try_cast("bigint") == crosswalk["_zip"], "left_semi")


def _relabel(srid):
    out = None
    for src, dst in RELABELLED_SRIDS.items():
        out = (F.when(srid == src, F.lit(dst)) if out is None else out.when(srid == src, F.lit(dst)))
    return out


def county_zip_polygons(spark: SparkSession, data_dir: str, county: str = EXAMPLE_COUNTY) -> DataFrame:
    """The county's ZIP areas in the map's coordinate system; other systems are quarantined."""
    areas = _region_areas(spark, data_dir, county).withColumn("_srid", _relabel(F.col("srid")))
    write_parquet(areas.where(F.col("_srid").isNull()).drop("_srid"),
                  output_dir(spark, "zip_area_quarantine", data_dir))
    return (areas.where(F.col("_srid").isNotNull())
            .select("zcta", F.col("_srid").cast("int").alias("srid"), "geometry").orderBy("zcta"))


def _region_shapes(spark: SparkSession, data_dir: str, county: str) -> DataFrame:
    def build() -> DataFrame:
        areas = county_zip_polygons(spark, data_dir, county)
        return sp.with_shape_columns(gio.decode_wkb(areas, "geometry", srid_col="srid")
                                     .where(F.col("geometry").isNotNull()))
    return staged(spark, data_dir, f"region_shapes_{county}", build)


def parcels_in_region(spark: SparkSession, data_dir: str, county: str = EXAMPLE_COUNTY) -> DataFrame:
    """Parcels intersecting the county's ZIP areas, one row per parcel and area; stored as Parquet."""
    pairs = sp.region_join(parcel_shapes(spark, data_dir), _region_shapes(spark, data_dir, county),
                           ["objectid", "prop_id"])
    out = pairs.select(F.col("l_objectid").alias("objectid"), F.col("r_zcta").alias("zcta"),
                       F.col("l_prop_id").alias("prop_id"))
    return save(spark, out, "region_parcels", data_dir)


def features_in_region(spark: SparkSession, data_dir: str, county: str = EXAMPLE_COUNTY) -> DataFrame:
    """Tagged footprints intersecting the county's ZIP areas, lists as JSON text; stored as Parquet."""
    tagged = footprint_shapes(spark, data_dir).where(F.col("building").isNotNull())
    pairs = sp.region_join(tagged, _region_shapes(spark, data_dir, county),
                           ["element_type", "osmid", "building", "nodes", "ways"])
    out = pairs.select(F.col("r_zcta").alias("zcta"), F.col("l_element_type").alias("element_type"),
                       F.col("l_osmid").alias("osmid"), F.col("l_building").alias("building"),
                       F.to_json("l_nodes").alias("nodes_json"), F.to_json("l_ways").alias("ways_json"))
    return save(spark, out, "region_footprints", data_dir)


def footprint_area_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched footprint area in square feet beside each home's appraised first-floor area."""
    return sp.footprint_area_check(footprint_matching_frame(spark, data_dir), footprint_shapes(spark, data_dir),
                                   summary_frame(spark, data_dir))
