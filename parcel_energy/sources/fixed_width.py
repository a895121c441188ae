"""Fixed-width appraisal exports: layouts, field cutting and typed parsing.

An export is a text table with one record per line.  A layout row names a
field, its declared datatype and its 1-based inclusive character range.  The
reader cuts every field with ``substring``, trims spaces and tabs, turns blank
text into null and parses the text into the type the layout declares.  The
whole reader is narrow: no shuffle, whole-stage code generated, so it scales
with the number of input files.

Layouts are a few hundred rows of metadata.  They are collected to the driver
once to build the projection; data rows never are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text accepted as a number of each kind; anything else parses to null.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
DOUBLE_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# A declared datatype: a word, then a length or a precision and scale.
DATATYPE_PATTERN = r"^\s*([a-z_]+)\s*\(\s*([0-9]+)\s*(,\s*([0-9]+)\s*)?\)\s*$"

# Property fields always dropped, then name fragments dropped by the filter.
ALWAYS_DROPPED = ["filler", "mineral_lease_name", "mineral_lease_operator"]
DROPPED_FRAGMENTS = ["sup_", "flag", "mineral", "ag_", "rendition_", "timber_", "_agent_",
                     "py_", "jan1_", "appr_", "ex_", "mortgage_", "qualify_yr", "_prorate"]
# ``_exempt`` survives only directly after one of these two-letter prefixes.
EXEMPT_KEPT_AFTER = ["co", "en", "so", "pc"]

# The floor and component export has a fixed layout: names and widths in order.
DETAIL_FIELDS = [
    ("prop_id", 12, "bigint"),
    ("prop_val_yr", 4, "int"),
    ("imprv_id", 12, "bigint"),
    ("imprv_det_id", 12, "bigint"),
    ("imprv_det_type_cd", 10, "string"),
    ("imprv_det_type_desc", 25, "string"),
    ("imprv_det_class_cd", 10, "string"),
    ("yr_built", 4, "int"),
    ("depreciation_yr", 4, "int"),
    ("imprv_det_area", 15, "truncated"),
    ("imprv_det_val", 14, "bigint"),
]

NUMERIC_TYPES = ("smallint", "int", "bigint", "double")


@dataclass(frozen=True)
class FieldSpec:
    """One field of a layout: name, 1-based inclusive range and Spark type.

    ``spark_type`` ``truncated`` reads a decimal number and truncates it
    toward zero into a bigint.
    """

    name: str
    start: int
    end: int
    spark_type: str

    @property
    def is_numeric(self) -> bool:
        return self.spark_type in NUMERIC_TYPES or self.spark_type.startswith("decimal") \
            or self.spark_type == "truncated"


def layout_type(datatype: Column, field_name: Column) -> Column:
    """Spark type name produced for a declared layout datatype.

    ``int(n)``: smallint below 5, int below 10, else bigint.  ``numeric(n)``:
    smallint when the field name contains ``_yr``, else double.
    ``numeric(p,s)``: decimal(p,s).  Anything else is string.
    """
    dt = F.lower(datatype)
    word = F.regexp_extract(dt, DATATYPE_PATTERN, 1)
    length = F.regexp_extract(dt, DATATYPE_PATTERN, 2)
    scale = F.regexp_extract(dt, DATATYPE_PATTERN, 4)
    single = (length != "") & (scale == "")
    n = length.try_cast("int")
    return (
        F.when((word == "int") & single,
               F.when(n < 5, "smallint").when(n < 10, "int").otherwise("bigint"))
        .when((word == "numeric") & single,
              F.when(field_name.contains("_yr"), "smallint").otherwise("double"))
        .when((word == "numeric") & (scale != ""),
              F.concat(F.lit("decimal("), length.try_cast("int").cast("string"), F.lit(","),
                       scale.try_cast("int").cast("string"), F.lit(")")))
        .otherwise("string")
    )


def kept_property_field(field_name: Column, prune: bool = True) -> Column:
    """True for property layout fields the property reader keeps."""
    keep = ~field_name.isin(ALWAYS_DROPPED)
    if prune:
        fragments = "|".join(DROPPED_FRAGMENTS)
        exempt = "(?<!" + "|".join(EXEMPT_KEPT_AFTER) + ")_exempt"
        keep = keep & ~field_name.rlike(fragments) & ~field_name.rlike(exempt)
    return keep


def typed_layout(layout: DataFrame) -> DataFrame:
    """Layout rows with the Spark type of each field in ``spark_type``."""
    return layout.withColumn("spark_type", layout_type(F.col("datatype"), F.col("field_name")))


def layout_fields(layout: DataFrame, file_name: str, prune: bool | None = None) -> list[FieldSpec]:
    """Collect one export's layout, in start order, as field specs.

    ``prune`` applies the property drop list (default: only for ``PROP``).
    """
    rows = typed_layout(layout).where(F.col("file_name") == file_name)
    if prune is None:
        prune = file_name == "PROP"
    if prune:
        rows = rows.where(kept_property_field(F.col("field_name")))
    # A layout is metadata (hundreds of rows at most): order it on the driver.
    collected = rows.select("field_name", "start_pos", "end_pos", "spark_type").collect()
    specs = {r.field_name: FieldSpec(r.field_name, int(r.start_pos), int(r.end_pos), r.spark_type)
             for r in collected}
    return sorted(specs.values(), key=lambda s: (s.start, s.name))


def detail_fields() -> list[FieldSpec]:
    """Field specs of the fixed floor and component layout."""
    specs, start = [], 1
    for name, width, spark_type in DETAIL_FIELDS:
        specs.append(FieldSpec(name, start, start + width - 1, spark_type))
        start += width
    return specs


def cut_fields(lines: DataFrame, specs: list[FieldSpec], line_col: str = "line") -> DataFrame:
    """The line as ``_line`` and the trimmed text of each field, in order, as ``_0``, ``_1`` and so on.

    A field is characters ``start``..``end`` of the line; blank or absent is null.
    Counting characters reads all text before the field, so lines whose characters
    are single bytes are cut by bytes.
    """
    line = F.col(line_col)
    single = F.length(line) == F.octet_length(line)
    rows = lines.select(line.alias("_line"), F.when(single, line.cast("binary")).alias("_bytes"))

    def text(spec: FieldSpec) -> Column:
        by_bytes, by_characters = (F.substring(c, spec.start, spec.end - spec.start + 1) for c in ("_bytes", "_line"))
        return F.nullif(F.btrim(F.coalesce(by_bytes.cast("string"), by_characters), F.lit(" \t")), F.lit(""))

    return rows.select("_line", *[text(s).alias(f"_{i}") for i, s in enumerate(specs)])


def repairs_sign(spec: FieldSpec) -> bool:
    """Value fields lose every ``00-`` before parsing (``0000-1234`` reads 1234)."""
    return "_val" in spec.name and spec.is_numeric and spec.spark_type != "truncated"


def parse_text(text: Column, spark_type: str) -> Column:
    """Parse trimmed text as ``spark_type``; text that is not such a number is null."""
    if spark_type == "string":
        return text
    if spark_type in ("smallint", "int", "bigint"):
        return F.when(text.rlike(INTEGER_TEXT), text.try_cast(spark_type))
    if spark_type == "double":
        return F.when(text.rlike(DOUBLE_TEXT), text.try_cast("double"))
    if spark_type.startswith("decimal"):
        return F.when(text.rlike(DECIMAL_TEXT), text.try_cast(spark_type))
    if spark_type == "truncated":
        return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("decimal(38,10)")).cast("bigint")
    raise ValueError(f"unknown field type {spark_type!r}")


def field_value(text: Column, spec: FieldSpec, repair: bool = True, signed: bool = False) -> Column:
    """The typed value of one field's trimmed text.

    Value fields lose every ``00-`` before parsing, so ``0000-1234`` reads
    1234; with ``signed`` a zero-padded negative keeps its sign (-1234).
    """
    if repair and repairs_sign(spec):
        if signed:
            text = F.regexp_replace(text, r"^0*-", "-")
        text = F.replace(text, F.lit("00-"), F.lit(""))
    return parse_text(text, spec.spark_type)


def scan_fields(lines: DataFrame, specs: list[FieldSpec], line_col: str = "line") -> DataFrame:
    """Untyped scan: one trimmed string column per field, in layout order."""
    return cut_fields(lines, specs, line_col).select(*[F.col(f"_{i}").alias(s.name) for i, s in enumerate(specs)])


def read_export(lines: DataFrame, specs: list[FieldSpec], line_col: str = "line",
                repair: bool = True, keep_line: bool = False, signed: bool = False) -> DataFrame:
    """Typed scan: one column per field, parsed to its layout type."""
    cols = [field_value(F.col(f"_{i}"), s, repair, signed).alias(s.name) for i, s in enumerate(specs)]
    if keep_line:
        cols.append(F.col("_line"))
    return cut_fields(lines, specs, line_col).select(*cols)


def parse_failures(lines: DataFrame, specs: list[FieldSpec], file_name: str,
                   line_col: str = "line", repair: bool = True) -> DataFrame:
    """Per numeric field, how many non-blank texts failed to parse, and the smallest one.

    One scan of the lines; failures are exploded and counted with a partial
    aggregation, so the shuffle carries one row per field and partition.
    """
    numeric = [s for s in specs if s.is_numeric]
    texts = [F.col(f"_{i}") for i in range(len(numeric))]
    checks = F.array(*[
        F.struct(F.lit(s.name).alias("field_name"), text.alias("text"),
                 (text.isNotNull() & field_value(text, s, repair).isNull()).alias("failed"))
        for s, text in zip(numeric, texts)
    ])
    failed = cut_fields(lines, numeric, line_col).select(F.explode(F.filter(checks, lambda c: c["failed"])).alias("c"))
    return (failed.groupBy(F.col("c.field_name").alias("field_name"))
            .agg(F.count(F.lit(1)).alias("failures"), F.min("c.text").alias("example"))
            .select(F.lit(file_name).alias("file_name"), "field_name", "failures", "example"))


def narrowed(df: DataFrame, profile: DataFrame) -> DataFrame:
    """Cast each profiled column to its narrowest type.

    ``profile`` has one row per column (``column_name``, ``narrow_type``); it is
    metadata, so it is collected to build one ``select``.
    """
    types = {r.column_name: r.narrow_type for r in profile.select("column_name", "narrow_type").collect()}
    return df.select(*[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c) for c in df.columns])
