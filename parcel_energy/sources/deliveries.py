"""Readers for raw deliveries: crosswalk CSV, meter CSV exports, GeoJSON pages, profile folders.

Each reader turns files as they are delivered into the table shape the jobs
read (``zip_county``, ``meter_readings``, ``parcels``, ``load_profiles``),
with an explicit schema so no job depends on type inference.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcel_energy.sources import meters
from parcel_energy.sources.tables import save_and_reload

# Crosswalk columns kept from the census relationship file, and their names here.
CROSSWALK_COLUMNS = {"GEOID_ZCTA5_20": "zcta_geoid", "GEOID_COUNTY_20": "county_geoid",
                     "NAMELSAD_COUNTY_20": "county_name", "AREALAND_PART": "land_part_m2"}

# Columns of the parcel table that are not text.
PARCEL_TYPES = {"objectid": "bigint", "prop_id": "bigint", "acres": "double", "shape_area": "double",
                "shape_length": "double"}


def read_crosswalk(spark: SparkSession, path: str, sep: str = "|") -> DataFrame:
    """ZIP-to-county rows from a delimited file with a header; bad numbers become null."""
    raw = spark.read.option("header", True).option("sep", sep).csv(path)
    present = [c for c in CROSSWALK_COLUMNS if c in raw.columns]
    cols = []
    for src in present:
        dst = CROSSWALK_COLUMNS[src]
        c = F.col(f"`{src}`")
        cols.append((c if dst == "county_name" else c.try_cast("bigint")).alias(dst))
    return raw.select(*cols)


def read_meter_csv(spark: SparkSession, path: str, labels: DataFrame) -> DataFrame:
    """Meter exports with columns ``-<spid> kWh DateTime``, ``-<spid> kWh Value`` and a spare field.

    The header is skipped and columns are taken by position, so a row carrying
    one more field than the header lands it in ``extra``.  The meter group id
    comes from the file name's first number, its label from ``labels(spid, group_label)``,
    the arrival time from the file's modification time.
    """
    schema = "reading_time string, kwh_value string, extra string"
    raw = (spark.read.option("header", True).option("mode", "PERMISSIVE").schema(schema).csv(path)
           .select("*", "_metadata.file_name", "_metadata.file_modification_time"))
    spid = F.regexp_extract(F.col("file_name"), r"([0-9]+)", 1).try_cast("bigint")
    return raw.withColumn("spid", spid).join(labels.select("spid", "group_label"), "spid", "left").select(
        "spid", "group_label",
        F.btrim(F.col("reading_time")).alias("reading_time"),
        F.btrim(F.col("kwh_value")).try_cast("double").alias("kwh_value"),
        F.col("extra"),
        F.col("file_modification_time").cast("timestamp_ntz").alias("received_at"))


def read_geojson_pages(spark: SparkSession, path: str, properties: dict[str, str]) -> DataFrame:
    """Parcel features stacked from GeoJSON FeatureCollection pages (one document per file).

    A page is a bounded document (the map service pages at 1,000 features), read
    whole and parsed with an explicit schema: the geometry stays GeoJSON text,
    as in the parcel table, so the shape parser and its quarantine apply
    unchanged.  ``properties`` maps the service's property names to the parcel
    table's columns; they are read as text and typed here.  ``delivered_in`` names each row's file.
    """
    page_schema = "struct<features: array<struct<geometry: string, properties: map<string, string>>>>"
    pages = spark.read.option("wholetext", True).text(path)
    features = pages.select(F.explode(F.from_json("value", page_schema)["features"]).alias("f"),
                            F.col("_metadata.file_name").alias("delivered_in"))
    cols = []
    for src, dst in properties.items():
        value = F.try_element_at(F.col("f.properties"), F.lit(src)).try_cast(PARCEL_TYPES.get(dst, "string"))
        cols.append(value.alias(dst))
    return features.select(*cols, F.col("f.geometry").alias("geometry"), "delivered_in")


def read_profile_folder(spark: SparkSession, path: str,
                        columns=("bldg_id", "timestamp", "out_electricity_total_energy_consumption")) -> DataFrame:
    """Stack the wanted columns of every profile file in a folder (one file per archetype)."""
    return spark.read.parquet(path).select(*columns)


def read_meter_groups(spark: SparkSession, path: str) -> DataFrame:
    """The labels of meter groups from a list with a header and the columns ``spid`` and ``zip``."""
    groups = spark.read.option("header", True).schema("spid bigint, zip string").csv(path)
    return groups.select("spid", F.concat(F.lit("ZIP "), "zip").alias("group_label"))


@dataclass(frozen=True)
class Delivery:
    """Where a delivery's files lie: folders of meter exports, profiles and parcel pages, and two lists."""

    meters: str
    meter_groups: str
    profiles: str
    parcel_pages: str
    crosswalk: str
    # Property names of the map service, and the columns they become.
    parcel_properties: dict[str, str]


def import_delivery(spark: SparkSession, delivery: Delivery, target: str) -> DataFrame:
    """Load all files of a delivery into tables in the folder ``target``, and report what each file gave.

    ``meter_series``, ``load_profiles``, ``parcels`` and ``zip_county`` have the columns that the jobs read.
    Profiles and parcels also name each row's file in ``delivered_in``; a meter file is its group's.
    """
    def stored(df: DataFrame, name: str) -> DataFrame:
        return save_and_reload(spark, df, f"{target}/{name}.parquet")

    groups = read_meter_groups(spark, delivery.meter_groups)
    series = stored(meters.meter_series(read_meter_csv(spark, delivery.meters, groups)), "meter_series")
    profiles = stored(spark.read.parquet(delivery.profiles).select("*", F.col("_metadata.file_name").alias("delivered_in")),
                      "load_profiles")
    parcels = stored(read_geojson_pages(spark, delivery.parcel_pages, delivery.parcel_properties), "parcels")
    crosswalk = stored(read_crosswalk(spark, delivery.crosswalk), "zip_county")

    def report(df: DataFrame, kind: str, key: Column, zip_code: str | None = None, kwh: str | None = None) -> DataFrame:
        return df.groupBy(key.cast("string").alias("file_key")).agg(
            (F.max(zip_code) if zip_code else F.lit(None).cast("string")).alias("zip"), F.count("*").alias("rows"),
            (F.sum(kwh) if kwh else F.lit(None).cast("double")).alias("kwh")).select(F.lit(kind).alias("kind"), "*")

    number = F.regexp_extract("delivered_in", "([0-9]+)", 1).cast("bigint")
    return (report(series, "meter", F.col("spid"), zip_code="zip", kwh="kwh")
            .unionByName(report(profiles, "profile", number, kwh="out_electricity_total_energy_consumption"))
            .unionByName(report(parcels, "parcels", number))
            .unionByName(report(crosswalk, "crosswalk", F.lit("all"))))
