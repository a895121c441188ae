"""Appraisal tables: cascade selection, floor and attribute rollups, summary.

Every step is a lazy DataFrame plan.  The shuffles are on ``prop_id`` (cascade
and summary), ``imprv_det_id`` (attribute pivot and its join to details) and
``imprv_id`` (floor and attribute rollups).  Rollups are aggregations with
map-side combining, so a property holding a large share of all buildings or
attribute rows is reduced before its rows cross the network.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcel_energy.operators.relational import dedupe_by_key, top1

# Detail codes of floors, lowest first, and of the HVAC component.
FLOOR_CODES = ["1ST", "2ND", "3RD", "4TH", "5TH", "ADDL"]
HVAC_CODE = "095"
FLOOR_COLUMNS = ["area_1st", "area_2nd", "area_3rd", "area_4th", "area_5th", "area_addl"]

# Floors that carry attributes (an added floor does not), lowest first.
ATTRIBUTE_FLOORS = ["1ST", "2ND", "3RD", "4TH", "5TH"]
FLOOR_FACTOR = "Floor Factor"
# Attribute names resolved per building, and the column each becomes.
BUILDING_ATTRIBUTES = [
    ("Foundation", "foundation"),
    ("Grade Factor", "grade_factor"),
    ("Roof Covering", "roof_covering"),
    ("Roof Style", "roof_style"),
    ("Shape Factor", "shape_factor"),
    ("Ceiling Factor", "ceiling_factor"),
]

SINGLE_FAMILY = "1 FAM DWELLING"
EXPORT_YEAR = 2023

# Columns of the building summary, in order.
PROPERTY_ADDRESS = ["situs_num", "situs_street_prefx", "situs_street", "situs_street_suffix",
                    "situs_unit", "situs_city", "situs_zip"]
BUILDING_COLUMNS = ["imprv_val", "imprv_state_cd", "imprv_homesite", "imprv_homesite_pct"]
SUMMARY_COLUMNS = (
    ["prop_id", "imprv_id", "prop_val_yr"] + PROPERTY_ADDRESS + ["appraised_val"]
    + FLOOR_COLUMNS + ["area_hvac", "num_floors", "highest_floor", "main_area", "yr_built"]
    + [c for _, c in BUILDING_ATTRIBUTES]
    + ["land_acres", "imprv_val", "imprv_state_cd", "abs_subdv_cd", "hood_cd", "block",
       "land_hstd_val", "land_non_hstd_val", "imprv_hstd_val", "imprv_non_hstd_val",
       "market_value", "ten_percent_cap", "assessed_val", "imprv_homesite",
       "imprv_homesite_pct", "en_exempt", "pc_exempt", "so_exempt", "eco_exempt"]
)


@dataclass(frozen=True)
class Appraisal:
    """The four appraisal tables, filtered together.  Each is a lazy DataFrame."""

    properties: DataFrame
    improvements: DataFrame
    details: DataFrame
    attributes: DataFrame

    def for_year(self, year: int | None = EXPORT_YEAR) -> "Appraisal":
        """Restrict every table to one appraisal year (``None`` keeps all)."""
        if year is None:
            return self
        y = F.col("prop_val_yr") == F.lit(year)
        return Appraisal(self.properties.where(y), self.improvements.where(y),
                         self.details.where(y), self.attributes.where(y))

    def query(self, zip_codes: str | Sequence[str] | None = None,
              bldg_types: str | Sequence[str] | None = None) -> "Appraisal":
        """The cascade: filter, then keep rows whose keys survive in every table."""
        return cascade(self, zip_codes, bldg_types)


def _as_list(values: str | Sequence[str] | None, name: str) -> list[str]:
    if values is None:
        return []
    if isinstance(values, str):
        return [values] if values else []
    if isinstance(values, (list, tuple, set, frozenset)):
        if not all(isinstance(v, str) for v in values):
            raise ValueError(f"{name} must be strings")
        return list(values)
    raise ValueError(f"{name} must be a string or a list of strings")


def filter_zip(df: DataFrame, zip_codes: str | Sequence[str] | None, column: str = "situs_zip") -> DataFrame:
    """Rows whose ZIP is one of ``zip_codes`` (exact text); empty means all."""
    codes = _as_list(zip_codes, "zip_codes")
    return df.where(F.col(column).isin(codes)) if codes else df


def filter_building_type(df: DataFrame, bldg_types: str | Sequence[str] | None,
                         column: str = "imprv_type_desc") -> DataFrame:
    """Rows whose building type is one of ``bldg_types`` (exact text); empty means all."""
    types = _as_list(bldg_types, "bldg_types")
    return df.where(F.col(column).isin(types)) if types else df


def cascade(tables: Appraisal, zip_codes=None, bldg_types=None) -> Appraisal:
    """Restrict the four tables together and drop orphans.

    K is the set of ``prop_id`` in both the ZIP-filtered properties and the
    type-filtered buildings; B the ``imprv_id`` of the filtered buildings.
    Properties keep ``prop_id`` in K; buildings, details and attributes keep
    ``prop_id`` in K and ``imprv_id`` in B (two separate semi joins).
    """
    props = filter_zip(tables.properties, zip_codes)
    bldgs = filter_building_type(tables.improvements, bldg_types)
    keys = props.select("prop_id").intersect(bldgs.select("prop_id"))
    bldg_ids = bldgs.select("imprv_id").distinct()

    def restrict(df: DataFrame) -> DataFrame:
        return df.join(keys, "prop_id", "left_semi").join(bldg_ids, "imprv_id", "left_semi")

    return Appraisal(
        props.join(keys, "prop_id", "left_semi"),
        # Filtered buildings are in B by construction; only a null id fails that test.
        bldgs.where(F.col("imprv_id").isNotNull()).join(keys, "prop_id", "left_semi"),
        restrict(tables.details),
        restrict(tables.attributes),
    )


def cascade_counts(tables: Appraisal) -> DataFrame:
    """Rows, distinct properties and distinct buildings kept in each table."""
    def counts(df: DataFrame, name: str, has_building: bool) -> DataFrame:
        return df.agg(
            F.count(F.lit(1)).alias("kept_rows"),
            F.count_distinct("prop_id").alias("distinct_props"),
            (F.count_distinct("imprv_id") if has_building else F.lit(None).cast("bigint"))
            .alias("distinct_buildings"),
        ).select(F.lit(name).alias("table_name"), "kept_rows", "distinct_props",
                 F.col("distinct_buildings").cast("bigint"))

    return (counts(tables.properties, "properties", False)
            .unionByName(counts(tables.improvements, "improvements", True))
            .unionByName(counts(tables.details, "details", True))
            .unionByName(counts(tables.attributes, "attributes", True)))


def building_floors(details: DataFrame) -> DataFrame:
    """Per building: area per floor code and HVAC, floor count, highest floor,
    main area and the earliest year built over floor and HVAC rows.

    One aggregation on ``imprv_id``; codes are pivoted with conditional sums.
    """
    code = F.col("imprv_det_type_cd")
    area = F.coalesce(F.col("imprv_det_area"), F.lit(0)).cast("bigint")
    kept = details.where(code.isin(FLOOR_CODES + [HVAC_CODE]))
    sums = [F.sum(F.when(code == c, area).otherwise(F.lit(0))).cast("bigint").alias(name)
            for c, name in zip(FLOOR_CODES + [HVAC_CODE], FLOOR_COLUMNS + ["area_hvac"])]
    agg = kept.groupBy("imprv_id").agg(*sums, F.min("yr_built").cast("int").alias("yr_built"))
    floors = F.array(*[F.col(c) for c in FLOOR_COLUMNS])
    highest: Column = F.lit(None).cast("string")
    for c, name in zip(FLOOR_CODES, FLOOR_COLUMNS):
        highest = F.when(F.col(name) != 0, F.lit(c)).otherwise(highest)
    main = F.col(FLOOR_COLUMNS[0])
    for name in FLOOR_COLUMNS[1:]:
        main = main + F.col(name)
    return agg.select(
        "imprv_id", *FLOOR_COLUMNS, "area_hvac",
        F.size(F.filter(floors, lambda a: a > 0)).cast("int").alias("num_floors"),
        highest.alias("highest_floor"),
        main.cast("bigint").alias("main_area"),
        "yr_built",
    )


def building_attributes(attributes: DataFrame, details: DataFrame) -> DataFrame:
    """Per building: foundation, grade, roof, shape and ceiling codes of its floors.

    1. Attribute keys that repeat are unknown: every row of such a key goes.
    2. Pivot to one row per detail; keep details whose floor factor is a floor.
    3. Attach the detail (building and area); per building and floor keep the
       largest detail, then the smallest id.
    4. Per building and column, the value of the lowest floor that has one.
    """
    keys5 = ["prop_id", "prop_val_yr", "imprv_id", "imprv_det_id", "imprv_attr_desc"]
    desc = F.col("imprv_attr_desc")
    names = [FLOOR_FACTOR] + [a for a, _ in BUILDING_ATTRIBUTES]
    # Both aggregations group by imprv_det_id (plus more), so one exchange serves both.
    single = (attributes.where(desc.isin(names))
              .select(*keys5, "imprv_attr_cd")
              .repartition("imprv_det_id")
              .groupBy(*keys5)
              .agg(F.count(F.lit(1)).alias("_n"), F.max("imprv_attr_cd").alias("cd"))
              .where(F.col("_n") == 1))
    pivot = single.groupBy("imprv_det_id").agg(
        F.max(F.when(desc == FLOOR_FACTOR, F.col("cd"))).alias("floor"),
        *[F.max(F.when(desc == a, F.col("cd"))).alias(c) for a, c in BUILDING_ATTRIBUTES])
    floor_rank = F.array_position(F.array(*[F.lit(f) for f in ATTRIBUTE_FLOORS]), F.col("floor"))
    per_detail = (pivot.where(F.col("floor").isin(ATTRIBUTE_FLOORS))
                  .join(details.select("imprv_det_id", "imprv_id", "imprv_det_area"), "imprv_det_id")
                  .withColumn("floor_rank", floor_rank.cast("int")))
    attr_cols = [c for _, c in BUILDING_ATTRIBUTES]
    # Both rollups group by imprv_id (plus the floor), so one exchange serves both.
    per_floor = top1(per_detail.repartition("imprv_id"), ["imprv_id", "floor_rank"],
                     [(F.col("imprv_det_area"), False), (F.col("imprv_det_id"), True)],
                     columns=["imprv_id", "floor_rank", "imprv_det_area", "imprv_det_id", *attr_cols])
    return per_floor.groupBy("imprv_id").agg(
        *[F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("floor_rank"))).alias(c)
          for c in attr_cols])


def single_family_summary(tables: Appraisal, zip_codes=None,
                          bldg_types: str | Sequence[str] | None = SINGLE_FAMILY,
                          year: int | None = EXPORT_YEAR) -> DataFrame:
    """One row per single-family property describing its largest single-family building.

    ``tables`` properties and improvements carry ``_line`` (the raw record),
    which makes the choice among differing repeated rows deterministic.
    """
    sel = tables.for_year(year).query(zip_codes, bldg_types)
    floors = building_floors(sel.details)
    attrs = building_attributes(sel.attributes, sel.details)
    bldgs = dedupe_by_key(sel.improvements.select("imprv_id", "prop_id", *BUILDING_COLUMNS, "_line"),
                          ["imprv_id"], "_line")
    scored = bldgs.join(floors, "imprv_id", "left")
    best = top1(scored, ["prop_id"], [(F.col("main_area"), False), (F.col("imprv_id"), True)])
    prop_cols = [c for c in SUMMARY_COLUMNS
                 if c not in set(best.columns) | set(attrs.columns) and c != "prop_id"]
    props = dedupe_by_key(sel.properties.select("prop_id", *prop_cols, "_line"), ["prop_id"], "_line")
    return (best.join(attrs, "imprv_id", "left")
            .join(props, "prop_id")
            .select(*SUMMARY_COLUMNS))


def constant_columns(summary: DataFrame, keep: Sequence[str] = ("prop_val_yr",)) -> DataFrame:
    """Summary columns holding at most one distinct non-null value.

    The least and greatest value of every column tell whether there is more than
    one; the result is one row per constant column with its count (0 when the
    column is all null).
    """
    cols = [c for c in summary.columns if c not in keep]
    counts = summary.agg(*[F.when(F.min(c).isNull(), 0).when(F.min(c) == F.max(c), 1).otherwise(2).alias(c)
                           for c in cols])
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("bigint").alias("distinct_values"))
        for c in cols])).alias("s")).select("s.*")
    return stacked.where(F.col("distinct_values") <= 1)


def drop_constant_columns(summary: DataFrame, keep: Sequence[str] = ("prop_val_yr",)) -> DataFrame:
    """The reduced summary: without columns that carry no information."""
    constant = [r.column_name for r in constant_columns(summary, keep).collect()]
    return summary.drop(*constant)


def year_changes(properties: DataFrame, year: int = EXPORT_YEAR, prior: int | None = None,
                 key: str = "prop_id", line: str = "_line") -> DataFrame:
    """Fields of properties in both years whose values changed: one row per property and field.

    Each year keeps one row per property (the greatest raw line), then the
    two years join on the key and every other field is compared null-safely
    as text.
    """
    prior = year - 1 if prior is None else prior
    fields = [c for c in properties.columns if c not in (key, line, "prop_val_yr")]

    def one_year(y: int) -> DataFrame:
        rows = properties.where(F.col("prop_val_yr") == y).select(key, *fields, line)
        return dedupe_by_key(rows, [key], line)

    old, new = one_year(prior).alias("o"), one_year(year).alias("n")
    pairs = old.join(new, key)
    diffs = F.array(*[F.struct(F.lit(c).alias("field_name"), F.col(f"o.{c}").cast("string").alias("old_value"),
                               F.col(f"n.{c}").cast("string").alias("new_value"),
                               (~F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}"))).alias("changed"))
                      for c in fields])
    return (pairs.select(key, F.explode(F.filter(diffs, lambda d: d["changed"])).alias("d"))
            .select(key, "d.field_name", "d.old_value", "d.new_value"))
