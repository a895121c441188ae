"""Homes beside their neighbours, against plain Python over all pairs."""

import os
import random
from collections import defaultdict

import pytest

from parcel_energy.operators import comparables as cmp
from parcel_energy.operators import spatial as sp
from parcel_energy.operators.components import connected_components
from parcel_energy.operators.load import borrowed_correction
from parcel_energy.plans import neighbours, spatial
from parcel_energy.plans.appraisal import summary_frame
from tests import test_spatial_bruteforce as brute
from tests.helpers import duckdb_result


def _blocks(pairs, nodes):
    """Smallest node reachable from every node."""
    beside = defaultdict(set)
    for a, b in pairs:
        beside[a].add(b)
        beside[b].add(a)
    root = {}
    for start in sorted(nodes):
        todo = [start]
        while todo:
            node = todo.pop()
            if node not in root:
                root[node] = start
                todo.extend(beside[node])
    return root


@pytest.mark.parametrize("block", [3, 4096])
def test_comparables_among_many_equal_sizes(spark, monkeypatch, block):
    monkeypatch.setattr(cmp, "BLOCK", block)
    draw = random.Random(5)
    homes = [(i, draw.choice("AB"), "1980s", draw.choice([1000, 1000, 1000, 1001, 1010, 1200, 1300, 900, 5000]), draw.randint(0, 9) / 2)
             for i in range(150)] + [(900, "alone", "1980s", 1000, 1.0), (901, "A", "1990s", 1000, 0.0), (902, "A", "1990s", 1000, 0.0)]
    columns = "prop_id bigint, hood_cd string, vintage string, main_area bigint, value_per_sqft double"
    got = {r.prop_id: r for r in cmp.comparables(spark.createDataFrame(homes, columns)).collect()}
    assert len(got) == len(homes)
    for pid, hood, vintage, area, value in homes:
        others = sorted((abs(a - area), p, v) for p, h, t, a, v in homes if (h, t) == (hood, vintage) and p != pid)[:5]
        values = sorted(v for _, _, v in others)
        middle = (values[(len(values) - 1) // 2] + values[len(values) // 2]) / 2 if values else None
        assert got[pid].comparables == [p for _, p, _ in others]
        assert got[pid].median_per_sqft == middle
        assert got[pid].ratio == (value / middle if middle else None)


def test_correction_leaves_out_a_zip_s_own_meters(spark):
    model = spark.createDataFrame([("1", 0, 10.0), ("2", 0, 20.0), ("3", 0, 1e17), ("4", 0, 5.0), ("5", 0, None), ("1", 1, 10.0)],
                                  "situs_zip string, ts int, modelled_kwh double")
    typical = spark.createDataFrame(
        [("a", "1", 0, 20.0), ("b", "1", 0, 10.0), ("c", "2", 0, 10.0), ("d", "3", 0, 3e17), ("e", "5", 0, 1.0), ("a", "1", 1, 7.0)],
        "spid string, zip string, ts int, metered_typical double")
    got = {(r.situs_zip, r.ts): r for r in borrowed_correction(model, typical).collect()}
    assert (got["3", 0].reference_zips, got["3", 0].factor) == (2, 40 / 30)
    assert got["4", 0].reference_zips == 3 and got["4", 0].metered_kwh is None and got["4", 0].estimated_kwh == pytest.approx(15.0)
    assert got["5", 0].estimated_kwh is None
    # One of the two meter groups has no value in the second hour.
    assert (got["1", 1].metered_kwh, got["1", 1].reference_zips, got["1", 1].factor) == (None, 0, None)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_attached_homes_equal_all_pairs(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    homes = {r.prop_id for r in summary_frame(spark, data_dir).collect()}
    feet = duckdb_result(data_dir, "SELECT DISTINCT ON (element_type, osmid) element_type, osmid, geometry FROM footprints")
    parts = {(et, int(oid)): brute._shape_from_wkb(g)[1] for et, oid, g in feet.itertuples(index=False)}
    owners = defaultdict(set)
    for r in spatial.overlap_fraction(spark, data_dir).collect():
        if r.prop_id in homes and r.overlap_fraction is not None and round(r.overlap_fraction, 9) >= 0.1:
            owners[r.element_type, r.osmid].add(r.prop_id)
    links = [(min(ids), other) for ids in owners.values() for other in ids]
    boxes = {b: brute._box(parts[b]) for b in owners}
    for a in owners:
        for b in owners:
            (x0, y0, x1, y1), (u0, v0, u1, v1) = boxes[a], boxes[b]
            if a < b and x0 <= u1 and u0 <= x1 and y0 <= v1 and v0 <= y1 and brute._intersects(parts[a], parts[b]):
                links.append((min(owners[a]), min(owners[b])))
    expected = _blocks(links, set().union(*owners.values()))
    got = {r.prop_id: r for r in neighbours.attached_homes(spark, data_dir).collect()}
    assert {p: r.block_id for p, r in got.items()} == expected
    sizes = defaultdict(int)
    for root in expected.values():
        sizes[root] += 1
    for pid, row in got.items():
        assert row.buildings == sum(pid in ids for ids in owners.values())
        assert row.block_homes == sizes[row.block_id]
        assert row.building_type == ("Single-Family Attached" if row.block_homes > 1 else "Single-Family Detached")


def _squares(spark, rows):
    """Made-up unit-high rectangles ``(element_type, osmid, x0, x1)`` with their shape columns."""
    data = [(t, i, {"parts": [[[{"x": float(x), "y": float(y)} for x, y in ((a, 0), (b, 0), (b, 1), (a, 1), (a, 0))]]]})
            for t, i, a, b in rows]
    schema = "element_type string, osmid bigint, geometry struct<parts: array<array<array<struct<x: double, y: double>>>>>"
    return sp.with_shape_columns(spark.createDataFrame(data, schema))


def test_a_row_of_touching_houses_is_one_block(spark):
    shapes = _squares(spark, [("way", i, i, i + 1) for i in range(40)] + [("way", 50, 60, 61), ("way", 51, 61, 62), ("way", 52, 70, 75)])
    owned = spark.createDataFrame([(100 + i, "way", i) for i in range(40)] + [(7, "way", 50), (7, "way", 51), (8, "way", 52), (9, "way", 52)],
                                  "prop_id bigint, element_type string, osmid bigint")
    got = {r.prop_id: (r.buildings, r.block_id, r.block_homes, r.building_type) for r in sp.home_blocks(
        owned, connected_components(spark, sp.block_links(owned, shapes))).collect()}
    assert all(got[100 + i] == (1, 100, 40, sp.ATTACHED) for i in range(40))
    assert got[7] == (2, 7, 1, sp.DETACHED)  # a house and its own shed
    assert got[8] == got[9] == (1, 8, 2, sp.ATTACHED)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_zip_from_map_equals_clipping(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    zips = [(z, brute._shape_from_wkb(g)[1]) for z, g in duckdb_result(
        data_dir, "SELECT zcta, geometry FROM zip_areas WHERE srid IN (4269, 4326)").itertuples(index=False)]
    pieces = defaultdict(list)
    for pid, text in duckdb_result(data_dir, "SELECT prop_id, geometry FROM parcels WHERE prop_id IS NOT NULL").itertuples(index=False):
        if rings := brute._rings_from_geojson(text):
            pieces[int(pid)].append(rings)
    compared = 0
    for row in neighbours.home_zip_from_map(spark, data_dir).collect():
        parts = pieces.get(row.prop_id, [])
        if not all(len(poly) == 1 and brute._convex(poly[0]) for piece in parts for poly in piece):
            continue
        shares, total = defaultdict(float), 0.0
        for piece in parts:
            x, y = piece[0][0][0]
            local = brute._shifted(piece, x, y)
            total += sum(brute._area(poly[0]) for poly in local)
            box = brute._box(piece)
            for zcta, area in zips:
                around = brute._box(area)
                if box[0] <= around[2] and around[0] <= box[2] and box[1] <= around[3] and around[1] <= box[3]:
                    shares[zcta] += brute._overlap(brute._shifted(area, x, y), local)
        best = min(((-round(s / total, 9), z) for z, s in shares.items()), default=(0, None)) if total else (0, None)
        assert row.map_zip == (best[1] if best[0] < 0 else None), row
        assert row.share == (pytest.approx(-best[0], abs=1e-7) if best[0] < 0 else None)
        known = row.map_zip is not None and row.recorded_zip is not None
        assert row.agrees == (row.recorded_zip[:5] == row.map_zip if known else None)
        compared += row.map_zip is not None
    assert compared > 10
