"""Appraisal jobs: ingest the fixed-width exports and build the home summary.

Every job takes ``(spark, data_dir)``: it reads the raw tables from
``data_dir`` and returns a DataFrame.  Jobs whose output is a stored table write
it as Parquet under the session's shared storage folder (replacing an earlier
copy) and return the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcel_energy.operators import appraisal as ap
from parcel_energy.operators.relational import key_repeats, sorted_vocabulary
from parcel_energy.operators.upsert import merge_latest
from parcel_energy.plans.common import appraisal, layout, output_dir, parsed_export, save, staged
from parcel_energy.sources import fixed_width as fw
from parcel_energy.sources import versioned
from parcel_energy.sources.tables import read_table

# Parameters of the example ZIP selection.
EXAMPLE_ZIPS = ["70000", "70001"]


def fixed_width_scan(spark: SparkSession, data_dir: str, file_name: str = "IMP_INFO") -> DataFrame:
    """Cut the building export into untyped, trimmed text fields by its layout."""
    specs = fw.layout_fields(layout(spark, data_dir), file_name, prune=False)
    return fw.scan_fields(read_table(spark, data_dir, "improvement_lines"), specs)


def prune_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Property layout fields that survive the drop list and the name filter."""
    return (layout(spark, data_dir)
            .where((F.col("file_name") == "PROP") & fw.kept_property_field(F.col("field_name")))
            .select("field_name", "datatype", "start_pos", "end_pos"))


def layout_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Spark type each layout field is parsed into."""
    return fw.typed_layout(layout(spark, data_dir)).select(
        "file_name", "field_name", "datatype", "spark_type")


def ingest_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the property export (pruned fields) and store it as Parquet."""
    return save(spark, parsed_export(spark, data_dir, "PROP"), "properties", data_dir)


def ingest_improvements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the building export (all twelve fields) and store it as Parquet."""
    return save(spark, parsed_export(spark, data_dir, "IMP_INFO"), "improvements", data_dir)


def ingest_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the floor and component export (fixed layout) and store it as Parquet."""
    return save(spark, parsed_export(spark, data_dir, "IMP_DET"), "details", data_dir)


def ingest_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the attribute export and store it as Parquet."""
    return save(spark, parsed_export(spark, data_dir, "IMP_ATR"), "attributes", data_dir)


def ingest_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export and numeric field: non-blank texts that did not parse."""
    lay = layout(spark, data_dir)
    parts = []
    for file_name, table in [("PROP", "property_lines"), ("IMP_INFO", "improvement_lines"),
                             ("IMP_DET", "detail_lines"), ("IMP_ATR", "attribute_lines")]:
        lines = read_table(spark, data_dir, table)
        if file_name == "IMP_DET":
            parts.append(fw.parse_failures(lines, fw.detail_fields(), file_name, repair=False))
        else:
            parts.append(fw.parse_failures(lines, fw.layout_fields(lay, file_name), file_name))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def narrow_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per numeric property column: range, whether whole, and the narrowest type.

    One aggregation computes min, max and the whole-number test of every
    column at once.
    """
    props = parsed_export(spark, data_dir, "PROP")
    numeric = [(f.name, f.dataType.simpleString()) for f in props.schema.fields
               if f.dataType.typeName() in ("short", "integer", "long", "double", "decimal")]
    aggs = []
    for name, _ in numeric:
        c = F.col(name)
        aggs += [F.min(c.cast("double")).alias(f"{name}__min"), F.max(c.cast("double")).alias(f"{name}__max"),
                 F.bool_and(c == F.floor(c)).alias(f"{name}__whole")]
    profile = props.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.col(f"{name}__min").alias("min_value"),
                 F.col(f"{name}__max").alias("max_value"),
                 F.coalesce(F.col(f"{name}__whole"), F.lit(True)).alias("all_whole"),
                 F.lit(declared).alias("declared"))
        for name, declared in numeric]))
    p = profile.select(rows.alias("p")).select("p.*")
    lo, hi = F.col("min_value"), F.col("max_value")

    def fits(a: int, b: int):
        return (lo >= a) & (hi <= b)

    narrow = (F.when(lo.isNull(), F.col("declared"))
              .when(~F.col("all_whole"), F.lit("double"))
              .when(fits(-128, 127), F.lit("tinyint"))
              .when(fits(-32768, 32767), F.lit("smallint"))
              .when(fits(-2147483648, 2147483647), F.lit("int"))
              .when(fits(-9223372036854775808, 9223372036854775807), F.lit("bigint"))
              .otherwise(F.lit("double")))
    return p.select("column_name", "min_value", "max_value", "all_whole", narrow.alias("narrow_type"))


def property_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the property export into the current one-row-per-property table.

    The current table is versioned under the storage folder; merging the same
    export again leaves it unchanged.
    """
    batch = parsed_export(spark, data_dir, "PROP", keep_line=True)
    table_dir = output_dir(spark, "properties_current", data_dir)
    merged = merge_latest(versioned.read_current(spark, table_dir), batch)
    return versioned.commit(spark, merged, table_dir).drop("_line")


def appraisal_year_changes(spark: SparkSession, data_dir: str, year: int = ap.EXPORT_YEAR) -> DataFrame:
    """Per property in both the prior and the export year, the fields whose values changed."""
    return ap.year_changes(parsed_export(spark, data_dir, "PROP", keep_line=True), year)


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted vocabularies of ZIP codes, building types and detail types."""
    props = parsed_export(spark, data_dir, "PROP")
    bldgs = parsed_export(spark, data_dir, "IMP_INFO")
    dets = parsed_export(spark, data_dir, "IMP_DET")
    return (sorted_vocabulary(props, "zip_code", "situs_zip")
            .unionByName(sorted_vocabulary(bldgs, "bldg_type", "imprv_type_desc"))
            .unionByName(sorted_vocabulary(dets, "detail_type", "imprv_det_type_desc")))


def cascade_select(spark: SparkSession, data_dir: str, zip_codes=EXAMPLE_ZIPS,
                   bldg_types=ap.SINGLE_FAMILY, year: int = ap.EXPORT_YEAR) -> DataFrame:
    """What survives of each table when the cascade keeps the chosen ZIPs and types."""
    return ap.cascade_counts(appraisal(spark, data_dir).for_year(year).query(zip_codes, bldg_types))


def building_floors(spark: SparkSession, data_dir: str, year: int = ap.EXPORT_YEAR) -> DataFrame:
    """Floor and HVAC areas, floor count, highest floor, main area and year per building."""
    dets = parsed_export(spark, data_dir, "IMP_DET").where(F.col("prop_val_yr") == year)
    return ap.building_floors(dets)


def building_attributes(spark: SparkSession, data_dir: str, year: int = ap.EXPORT_YEAR) -> DataFrame:
    """Foundation, grade, roof, shape and ceiling codes per building."""
    tables = appraisal(spark, data_dir).for_year(year)
    return ap.building_attributes(tables.attributes, tables.details)


def summary_frame(spark: SparkSession, data_dir: str, zip_codes=None) -> DataFrame:
    """The single-family summary; the all-ZIP version is staged once per application."""
    if zip_codes:
        return ap.single_family_summary(appraisal(spark, data_dir), zip_codes=zip_codes)
    return staged(spark, data_dir, "single_family_summary",
                  lambda: ap.single_family_summary(appraisal(spark, data_dir)))


def single_family_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per single-family property: its largest single-family building, stored as Parquet."""
    return save(spark, summary_frame(spark, data_dir), "single_family_summary", data_dir)


def summary_for_zips(spark: SparkSession, data_dir: str, zip_codes=EXAMPLE_ZIPS) -> DataFrame:
    """The single-family summary for a short list of ZIP codes."""
    return summary_frame(spark, data_dir, zip_codes=zip_codes)


def summary_constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary columns holding at most one distinct non-null value."""
    return ap.constant_columns(summary_frame(spark, data_dir))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated keys in each parsed appraisal table and the parcel and footprint tables."""
    parts = [
        key_repeats(parsed_export(spark, data_dir, "PROP"), "properties", "prop_id", ["prop_id"]),
        key_repeats(parsed_export(spark, data_dir, "IMP_INFO"), "improvements", "imprv_id", ["imprv_id"]),
        key_repeats(parsed_export(spark, data_dir, "IMP_DET"), "details", "imprv_det_id", ["imprv_det_id"]),
        key_repeats(parsed_export(spark, data_dir, "IMP_ATR"), "attributes", "imprv_attr_id", ["imprv_attr_id"]),
        key_repeats(read_table(spark, data_dir, "parcels"), "parcels", "prop_id", ["prop_id"]),
        key_repeats(read_table(spark, data_dir, "footprints"), "footprints", "element_type+osmid",
                    ["element_type", "osmid"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
