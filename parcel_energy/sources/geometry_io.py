"""Geometry columns: GeoJSON text and WKB in, WKB out.

The in-memory shape is a plain struct, so every Spark operator can carry it:

    struct<kind: string, srid: int,
           parts: array<array<array<struct<x: double, y: double>>>>>

``parts`` is a list of polygons, each a list of rings (shell first, then
holes), each a list of points in file order with the closing point kept.  A
point is one part holding one ring of one point.

GeoJSON is parsed on the JVM with ``from_json``.  WKB is binary with doubles,
which Spark SQL cannot decode, so it goes through ``mapInArrow``: each task
decodes its Arrow batches with a small per-row helper and hands Arrow back.
"""

from __future__ import annotations

import struct
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BinaryType, DoubleType, IntegerType, StringType,
                               StructField, StructType)

POINT_TYPE = StructType([StructField("x", DoubleType()), StructField("y", DoubleType())])
PARTS_TYPE = ArrayType(ArrayType(ArrayType(POINT_TYPE)))
GEOMETRY_TYPE = StructType([
    StructField("kind", StringType()),
    StructField("srid", IntegerType()),
    StructField("parts", PARTS_TYPE),
])
MAP_SRID = 4326

_ARROW_POINT = pa.struct([("x", pa.float64()), ("y", pa.float64())])
_ARROW_GEOMETRY = pa.struct([("kind", pa.string()), ("srid", pa.int32()),
                             ("parts", pa.list_(pa.list_(pa.list_(_ARROW_POINT))))])

# WKB geometry type codes.
WKB_POINT, WKB_POLYGON, WKB_MULTIPOLYGON = 1, 3, 6

# Tasks receive this module's decode and encode functions by value, so
# executors need only pyarrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once a row, however often it is used."""
    return F.transform(F.array(value), use)[0]


def geojson_geometry(text: Column, srid: int = MAP_SRID) -> Column:
    """A GeoJSON Polygon or MultiPolygon as a geometry struct; anything else is null.

    The result is null when the text does not parse, the type is another,
    a point lacks a coordinate, or there is no ring at all.
    """
    def as_point(p):
        return F.struct(F.try_element_at(p, F.lit(1)).alias("x"), F.try_element_at(p, F.lit(2)).alias("y"))

    def shape(kind, raw_parts, parts):
        usable = (parts.isNotNull() & (F.size(F.flatten(parts)) > 0)
                  & ~F.exists(raw_parts, lambda poly: poly.isNull() | F.exists(
                      poly, lambda ring: ring.isNull() | F.exists(ring, lambda p: p.isNull())))
                  & F.forall(F.flatten(F.flatten(parts)), lambda p: p["x"].isNotNull() & p["y"].isNotNull()))
        return F.when(usable, F.struct(kind.alias("kind"), F.lit(srid).cast("int").alias("srid"), parts.alias("parts")))

    def read(kind, coords):
        raw_parts = (F.when(kind == "Polygon", F.array(F.from_json(coords, "array<array<array<double>>>")))
                     .when(kind == "MultiPolygon", F.from_json(coords, "array<array<array<array<double>>>>")))
        return bound(raw_parts, lambda raw: bound(
            F.transform(raw, lambda poly: F.transform(poly, lambda ring: F.transform(ring, as_point))),
            lambda parts: shape(kind, raw, parts)))

    return bound(F.get_json_object(text, "$.type"), lambda kind: read(kind, F.get_json_object(text, "$.coordinates")))


# ---------------------------------------------------------------- WKB decode

def _wkb_shape(buf: bytes) -> tuple[str, list] | None:
    """Decode one WKB value into (kind, parts); None when it is not a supported shape."""
    pos = 0

    def header():
        nonlocal pos
        order = "<" if buf[pos] == 1 else ">"
        (code,) = struct.unpack_from(order + "I", buf, pos + 1)
        pos += 5
        return order, code

    def count(order):
        nonlocal pos
        (n,) = struct.unpack_from(order + "I", buf, pos)
        pos += 4
        return n

    def points(order, n):
        nonlocal pos
        vals = struct.unpack_from(order + "%dd" % (2 * n), buf, pos)
        pos += 16 * n
        return [{"x": vals[2 * i], "y": vals[2 * i + 1]} for i in range(n)]

    def polygon(order):
        return [points(order, count(order)) for _ in range(count(order))]

    order, code = header()
    if code == WKB_POINT:
        return "Point", [[points(order, 1)]]
    if code == WKB_POLYGON:
        return "Polygon", [polygon(order)]
    if code == WKB_MULTIPOLYGON:
        parts = []
        for _ in range(count(order)):
            sub_order, sub_code = header()
            if sub_code != WKB_POLYGON:
                return None
            parts.append(polygon(sub_order))
        return "MultiPolygon", parts
    return None


def _decode_batches(batches: Iterator[pa.RecordBatch], wkb_col: str, srid: int | None,
                    srid_col: str | None) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names = batch.schema.names
        wkb = batch.column(names.index(wkb_col)).to_pylist()
        srids = batch.column(names.index(srid_col)).to_pylist() if srid_col else None
        out = []
        for i, value in enumerate(wkb):
            shape = None
            if value is not None:
                try:
                    shape = _wkb_shape(bytes(value))
                except (struct.error, IndexError):
                    shape = None
            if shape is None:
                out.append(None)
            else:
                out.append({"kind": shape[0], "srid": srids[i] if srids is not None else srid,
                            "parts": shape[1]})
        columns = [batch.column(j) for j, n in enumerate(names) if n != wkb_col]
        kept = [n for n in names if n != wkb_col]
        yield pa.RecordBatch.from_arrays(columns + [pa.array(out, type=_ARROW_GEOMETRY)],
                                         names=kept + ["geometry"])


def decode_wkb(df: DataFrame, wkb_col: str = "geometry", srid: int = MAP_SRID,
               srid_col: str | None = None) -> DataFrame:
    """Replace the WKB column ``wkb_col`` by a ``geometry`` struct column (last).

    ``srid`` labels every shape unless ``srid_col`` names a column holding it.
    Undecodable values become null.
    """
    kept = [f for f in df.schema.fields if f.name != wkb_col]
    schema = StructType(kept + [StructField("geometry", GEOMETRY_TYPE)])
    return df.mapInArrow(lambda it: _decode_batches(it, wkb_col, srid, srid_col), schema)


# ---------------------------------------------------------------- WKB encode

def _wkb_bytes(geom: dict) -> bytes | None:
    """Little-endian 2D WKB of a Polygon or MultiPolygon struct."""
    def polygon(rings) -> bytes:
        out = [struct.pack("<BII", 1, WKB_POLYGON, len(rings))]
        for ring in rings:
            out.append(struct.pack("<I", len(ring)))
            out.append(struct.pack("<%dd" % (2 * len(ring)), *[v for p in ring for v in (p["x"], p["y"])]))
        return b"".join(out)

    kind, parts = geom["kind"], geom["parts"]
    if kind == "Polygon" and len(parts) == 1:
        return polygon(parts[0])
    if kind == "MultiPolygon":
        return struct.pack("<BII", 1, WKB_MULTIPOLYGON, len(parts)) + b"".join(polygon(p) for p in parts)
    return None


def _encode_batches(batches: Iterator[pa.RecordBatch], geom_col: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names = batch.schema.names
        geoms = batch.column(names.index(geom_col)).to_pylist()
        wkb = [None if g is None else _wkb_bytes(g) for g in geoms]
        columns = [batch.column(j) for j, n in enumerate(names) if n != geom_col]
        kept = [n for n in names if n != geom_col]
        yield pa.RecordBatch.from_arrays(columns + [pa.array(wkb, type=pa.binary())], names=kept + [geom_col])


def encode_wkb(df: DataFrame, geom_col: str = "geometry") -> DataFrame:
    """Replace the geometry struct column by its little-endian WKB (placed last)."""
    kept = [f for f in df.schema.fields if f.name != geom_col]
    schema = StructType(kept + [StructField(geom_col, BinaryType())])
    return df.mapInArrow(lambda it: _encode_batches(it, geom_col), schema)
