"""Geometry: areas, overlaps, intersection, the grid join and WKB round trips.

Shapes are small invented rectangles, holes and L shapes in a local frame.
"""

import random

from pyspark.sql import functions as F

from parcel_energy.operators import spatial as sp
from parcel_energy.sources import geometry_io as gio
from parcel_energy.sources.geometry_io import GEOMETRY_TYPE


def _poly(*rings):
    return {"kind": "Polygon", "srid": 4326, "parts": [[[{"x": float(x), "y": float(y)} for x, y in r] for r in rings]]}


def _rect(x0, y0, x1, y1):
    return [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]


def _shapes(spark, items, key="id"):
    df = spark.createDataFrame([(i, g) for i, g in items], f"{key} bigint, geometry {GEOMETRY_TYPE.simpleString()}")
    return sp.with_shape_columns(df)


def _pairs(spark, parcels, footprints, cell):
    left = _shapes(spark, parcels, "pid")
    right = _shapes(spark, footprints, "fid")
    pairs = sp.spatial_join(left, right, ["pid"], ["fid", "area"], cell=cell, with_overlap=True)
    return {(r.l_pid, r.r_fid): (r.overlap_area, r.r_area) for r in pairs.collect()}


PARCEL = _poly(_rect(0, 0, 10, 10))
HOLED = _poly(_rect(0, 0, 10, 10), list(reversed(_rect(4, 4, 6, 6))))
L_SHAPE = _poly([(0, 0), (10, 0), (10, 4), (4, 4), (4, 10), (0, 10), (0, 0)])


def test_overlap_cases(spark):
    got = _pairs(spark, [(1, PARCEL), (2, HOLED), (3, L_SHAPE)],
                 [(1, _poly(_rect(7, 2, 12, 4))), (2, _poly(_rect(10, 2, 12, 4))),
                  (3, _poly(_rect(3, 3, 7, 7))), (4, _poly(_rect(2, 2, 6, 6))), (5, _poly(_rect(6, 6, 8, 8)))],
                 cell=3.0)
    overlap, area = got[(1, 1)]
    assert abs(overlap - 6) < 1e-9 and abs(overlap / area - 0.6) < 1e-9
    assert abs(got[(1, 2)][0]) < 1e-12
    assert abs(got[(2, 3)][0] / got[(2, 3)][1] - 0.75) < 1e-9
    assert abs(got[(3, 4)][0] - 12) < 1e-9
    assert (3, 5) not in got


def test_ring_direction_does_not_matter(spark):
    clockwise = _poly(list(reversed(_rect(0, 0, 10, 10))))
    got = _pairs(spark, [(1, clockwise)], [(1, _poly(list(reversed(_rect(7, 2, 12, 4)))))], cell=5.0)
    assert abs(got[(1, 1)][0] - 6) < 1e-9
    assert _shapes(spark, [(1, HOLED)]).first().area == 96.0


def test_point_inside_has_no_area(spark):
    point = {"kind": "Point", "srid": 4326, "parts": [[[{"x": 5.0, "y": 5.0}]]]}
    on_edge = {"kind": "Point", "srid": 4326, "parts": [[[{"x": 10.0, "y": 5.0}]]]}
    got = _pairs(spark, [(1, PARCEL)], [(1, point), (2, on_edge)], cell=4.0)
    assert got[(1, 1)] == (0.0, 0.0) and (1, 2) in got


def test_grid_join_equals_brute_force(spark):
    rnd = random.Random(7)
    parcels = [(i, _poly(_rect(x, y, x + rnd.uniform(1, 6), y + rnd.uniform(1, 6))))
               for i, (x, y) in enumerate((rnd.uniform(0, 40), rnd.uniform(0, 40)) for _ in range(40))]
    feet = [(i, _poly(_rect(x, y, x + rnd.uniform(0.5, 3), y + rnd.uniform(0.5, 3))))
            for i, (x, y) in enumerate((rnd.uniform(0, 40), rnd.uniform(0, 40)) for _ in range(60))]

    def box(g):
        xs = [p["x"] for p in g["parts"][0][0]]
        ys = [p["y"] for p in g["parts"][0][0]]
        return min(xs), min(ys), max(xs), max(ys)

    expected = {}
    for pi, pg in parcels:
        a = box(pg)
        for fi, fg in feet:
            b = box(fg)
            w = min(a[2], b[2]) - max(a[0], b[0])
            h = min(a[3], b[3]) - max(a[1], b[1])
            if w >= 0 and h >= 0:
                expected[(pi, fi)] = w * h
    for cell in (0.7, 3.0, 25.0):
        got = _pairs(spark, parcels, feet, cell)
        assert set(got) == set(expected)
        assert all(abs(got[k][0] - v) < 1e-9 for k, v in expected.items())


def test_geojson_parsing_and_wkb_round_trip(spark):
    texts = ['{"type":"Polygon","coordinates":[[[0,0],[2,0],[2,2],[0,0]]]}',
             '{"type":"MultiPolygon","coordinates":[[[[0,0],[1,0],[1,1],[0,0]]],[[[5,5],[6,5],[6,6],[5,5]]]]}',
             '{"type":"Point","coordinates":[1,2]}', "not json", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id bigint, text string")
    parsed = df.select("id", gio.geojson_geometry(F.col("text")).alias("geometry"))
    ok = parsed.where(F.col("geometry").isNotNull())
    assert sorted(r.id for r in ok.collect()) == [0, 1]
    encoded = gio.encode_wkb(ok)
    back = gio.decode_wkb(encoded, "geometry")
    assert sorted(map(tuple, back.select("id", "geometry").collect())) == sorted(map(tuple, ok.collect()))
    again = gio.encode_wkb(back).collect()
    assert sorted((r.id, bytes(r.geometry)) for r in again) == sorted((r.id, bytes(r.geometry)) for r in encoded.collect())


def test_stable_assignment_moves_loser_to_next_best(spark):
    rows = [(1, "way", 10, 0.0, 1.0, 0.9), (2, "way", 10, 0.0, 1.0, 0.8), (2, "way", 11, 0.0, 1.0, 0.95),
            (1, "way", 12, 0.0, 1.0, 0.5), (3, "way", 11, 0.0, 1.0, 0.4)]
    fr = spark.createDataFrame(rows, "prop_id bigint, element_type string, osmid bigint, overlap_area double, "
                                     "footprint_area double, overlap_fraction double")
    got = {(r.prop_id, r.osmid) for r in sp.stable_assignment(fr).collect()}
    assert got == {(2, 11), (1, 10)}


def test_shed_beats_house_unless_ranked_by_area(spark):
    rows = [(1, "way", 1, 90.0, 100.0, 0.9), (1, "way", 2, 4.0, 4.0, 1.0)]
    best = spark.createDataFrame(rows, "prop_id bigint, element_type string, osmid bigint, overlap_area double, "
                                       "footprint_area double, overlap_fraction double")
    homes = spark.createDataFrame([(1,)], "prop_id bigint")
    assert sp.best_building_per_parcel(best, homes).first().osmid == 2
    assert sp.best_building_per_parcel(best, homes, rank_by="area").first().osmid == 1


def test_stable_assignment_follows_a_long_chain(spark):
    """Terraced houses: each footprint prefers the parcel that its neighbour takes first."""
    pairs = []
    for i in range(20):
        pairs += [(i, "way", i, 0.9 - i / 50), (i + 1, "way", i, 0.89 - i / 50)]
    fractions = spark.createDataFrame(
        pairs, "prop_id bigint, element_type string, osmid bigint, overlap_fraction double")
    taken, expected = set(), set()
    for prop, kind, osm, _ in sorted(pairs, key=lambda p: -p[3]):
        if ("p", prop) not in taken and ("f", osm) not in taken:
            taken |= {("p", prop), ("f", osm)}
            expected.add((prop, osm))
    assert {(r.prop_id, r.osmid) for r in sp.stable_assignment(fractions).collect()} == expected


def test_region_join_equals_the_edge_test_of_all_pairs(spark):
    """Small squares over two overlapping regions, one with a hole; many lie across borders."""
    def square(x, y, size, hole=None):
        ring = lambda a, b, s: [(a, b), (a + s, b), (a + s, b + s), (a, b + s), (a, b)]
        return ("Polygon", 4326, [[ring(x, y, size)] + ([ring(*hole)] if hole else [])])

    shape = "struct<kind: string, srid: int, parts: array<array<array<struct<x: double, y: double>>>>>"
    regions = sp.with_shape_columns(spark.createDataFrame(
        [("a", square(0.0, 0.0, 10.0, (4.0, 4.0, 2.0))), ("b", square(9.0, 3.0, 10.0))], f"zcta string, geometry {shape}"))
    lots = [(i * 100 + j, square(i * 0.7 - 1, j * 0.7 - 1, 0.25 + (i * j) % 3)) for i in range(30) for j in range(24)]
    lots = sp.with_shape_columns(spark.createDataFrame(lots, f"id int, geometry {shape}"))
    found = sorted(map(tuple, sp.region_join(lots, regions, ["id"]).collect()))
    assert found == sorted(map(tuple, sp.spatial_join(lots, regions, ["id"], ["zcta"], cell=2.5).collect()))
    assert len(found) > 300


def test_each_shape_text_is_parsed_once(spark):
    """A shape's coordinates are read by one expression for each kind of shape, however often they are used."""
    df = spark.createDataFrame([('{"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [1, 1], [0, 0]]]}',)], "text string")
    parsed = df.select(gio.geojson_geometry(F.col("text")).alias("geometry"))
    plan = parsed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 2 and parsed.first().geometry.kind == "Polygon"
