"""Spatial jobs against a plain-Python brute force over the small tables.

Every parcel is tested against every footprint (no grid), intersection by
segment and point tests, and overlap area by clipping against convex
footprints (Sutherland-Hodgman), a method independent of the edge-integral
formula the jobs use.
"""

import json
import math
import os
import struct
from collections import defaultdict

import pandas as pd
import pytest

from parcel_energy.plans import spatial
from tests.helpers import duckdb_result


def _rings_from_geojson(text):
    if not isinstance(text, str):
        return None
    try:
        g = json.loads(text)
    except (TypeError, ValueError):
        return None
    if not isinstance(g, dict):
        return None
    coords = g.get("coordinates")
    if g.get("type") == "Polygon":
        polys = [coords]
    elif g.get("type") == "MultiPolygon":
        polys = coords
    else:
        return None
    try:
        out = [[[(float(p[0]), float(p[1])) for p in ring] for ring in poly] for poly in polys]
    except (TypeError, IndexError, ValueError):
        return None
    return out if any(out) else None


def _shape_from_wkb(buf):
    buf = bytes(buf)
    pos = 0

    def read(fmt):
        nonlocal pos
        vals = struct.unpack_from(fmt, buf, pos)
        pos += struct.calcsize(fmt)
        return vals

    def header():
        order = "<" if buf[pos] == 1 else ">"
        (code,) = struct.unpack_from(order + "I", buf, pos + 1)
        return order, code

    def polygon(order):
        (nrings,) = read(order + "I")
        rings = []
        for _ in range(nrings):
            (n,) = read(order + "I")
            vals = read(order + "%dd" % (2 * n))
            rings.append([(vals[2 * i], vals[2 * i + 1]) for i in range(n)])
        return rings

    order, code = header()
    read("<B")
    read(order + "I")
    if code == 1:
        x, y = read(order + "dd")
        return "point", [[[(x, y)]]]
    if code == 3:
        return "polygon", [polygon(order)]
    (nparts,) = read(order + "I")
    parts = []
    for _ in range(nparts):
        sub_order, _ = header()
        read("<B")
        read(sub_order + "I")
        parts.append(polygon(sub_order))
    return "polygon", parts


def _segments(parts):
    for poly in parts:
        for ring in poly:
            for a, b in zip(ring, ring[1:]):
                yield a, b


def _orient(a, b, c):
    return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])


def _on_box(a, b, p):
    return min(a[0], b[0]) <= p[0] <= max(a[0], b[0]) and min(a[1], b[1]) <= p[1] <= max(a[1], b[1])


def _meet(a, b, c, d):
    d1, d2, d3, d4 = _orient(c, d, a), _orient(c, d, b), _orient(a, b, c), _orient(a, b, d)
    if ((d1 > 0 > d2) or (d1 < 0 < d2)) and ((d3 > 0 > d4) or (d3 < 0 < d4)):
        return True
    return ((d1 == 0 and _on_box(c, d, a)) or (d2 == 0 and _on_box(c, d, b))
            or (d3 == 0 and _on_box(a, b, c)) or (d4 == 0 and _on_box(a, b, d)))


def _inside_or_on(p, parts):
    crossings = 0
    for a, b in _segments(parts):
        if _orient(a, b, p) == 0 and _on_box(a, b, p):
            return True
        if (a[1] > p[1]) != (b[1] > p[1]) and p[0] < (b[0] - a[0]) * (p[1] - a[1]) / (b[1] - a[1]) + a[0]:
            crossings += 1
    return crossings % 2 == 1


def _intersects(pa, pb):
    sa, sb = list(_segments(pa)), list(_segments(pb))
    if any(_meet(a, b, c, d) for a, b in sa for c, d in sb):
        return True
    return (any(_inside_or_on(poly[0][0], pa) for poly in pb if poly and poly[0])
            or any(_inside_or_on(poly[0][0], pb) for poly in pa if poly and poly[0]))


def _area(ring):
    return abs(sum(a[0] * b[1] - b[0] * a[1] for a, b in zip(ring, ring[1:]))) / 2


def _clip(subject, convex):
    """Sutherland-Hodgman: the part of ``subject`` inside the counter-clockwise convex ring."""
    out = subject[:-1]
    for a, b in zip(convex, convex[1:]):
        if not out:
            break
        src, out = out, []
        for i, p in enumerate(src):
            q = src[(i + 1) % len(src)]
            pin, qin = _orient(a, b, p) >= 0, _orient(a, b, q) >= 0
            if pin:
                out.append(p)
            if pin != qin:
                den = (p[0] - q[0]) * (a[1] - b[1]) - (p[1] - q[1]) * (a[0] - b[0])
                t = ((p[0] - a[0]) * (a[1] - b[1]) - (p[1] - a[1]) * (a[0] - b[0])) / den
                out.append((p[0] + t * (q[0] - p[0]), p[1] + t * (q[1] - p[1])))
    return out + out[:1] if out else []


def _ccw(ring):
    s = sum(a[0] * b[1] - b[0] * a[1] for a, b in zip(ring, ring[1:]))
    return ring if s >= 0 else list(reversed(ring))


def _convex(ring):
    signs = set()
    pts = ring[:-1]
    for i in range(len(pts)):
        o = _orient(pts[i], pts[(i + 1) % len(pts)], pts[(i + 2) % len(pts)])
        if o != 0:
            signs.add(o > 0)
    return len(signs) <= 1


def _overlap(parcel_parts, foot_parts):
    total = 0.0
    for fpoly in foot_parts:
        clip = _ccw(fpoly[0])
        for ppoly in parcel_parts:
            for k, ring in enumerate(ppoly):
                piece = _clip(ring, clip)
                total += (_area(piece) if piece else 0.0) * (1 if k == 0 else -1)
    return total


def _shifted(parts, ox, oy):
    return [[[(x - ox, y - oy) for x, y in ring] for ring in poly] for poly in parts]


def _box(parts):
    pts = [p for poly in parts for ring in poly for p in ring]
    return min(p[0] for p in pts), min(p[1] for p in pts), max(p[0] for p in pts), max(p[1] for p in pts)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def shapes(request, data_root):
    data_dir = os.path.join(data_root, request.param)
    parcels = duckdb_result(data_dir, "SELECT objectid, prop_id, geometry FROM parcels")
    feet = duckdb_result(data_dir, "SELECT DISTINCT ON (element_type, osmid) element_type, osmid, geometry "
                                   "FROM footprints")
    p = []
    for oid, pid, text in parcels.itertuples(index=False):
        rings = _rings_from_geojson(text)
        if rings:
            p.append((int(oid), None if pd.isna(pid) else int(pid), rings))
    f = [(et, int(oid), *_shape_from_wkb(g)) for et, oid, g in feet.itertuples(index=False)]
    return data_dir, p, f


def _brute_pairs(p, f):
    pairs = {}
    for oid, pid, pparts in p:
        pb = _box(pparts)
        for et, fid, kind, fparts in f:
            fb = _box(fparts)
            if pb[0] > fb[2] or fb[0] > pb[2] or pb[1] > fb[3] or fb[1] > pb[3]:
                continue
            if _intersects(pparts, fparts):
                pairs[(oid, et, fid)] = (pid, kind, pparts, fparts)
    return pairs


def test_spatial_join_equals_all_pairs(spark, shapes):
    data_dir, p, f = shapes
    expected = set(_brute_pairs(p, f))
    got = {(r.objectid, r.element_type, r.osmid) for r in spatial.spatial_join(spark, data_dir).collect()}
    assert got == expected


def test_overlap_fraction_equals_clipping(spark, shapes):
    data_dir, p, f = shapes
    brute = _brute_pairs(p, f)
    expected = {}
    for (oid, et, fid), (pid, kind, pparts, fparts) in brute.items():
        if pid is None:
            continue
        # Measure in a frame at the footprint's first vertex: raw lon/lat products cancel badly.
        ox, oy = fparts[0][0][0]
        pparts, fparts = _shifted(pparts, ox, oy), _shifted(fparts, ox, oy)
        area = 0.0 if kind == "point" else sum(_area(poly[0]) - sum(_area(h) for h in poly[1:]) for poly in fparts)
        shared = 0.0 if kind == "point" else _overlap(pparts, fparts)
        key = (pid, et, fid)
        if key in expected:
            expected[key] = (expected[key][0] + shared, area, kind)
        else:
            expected[key] = (shared, area, kind)
    got = {(r.prop_id, r.element_type, r.osmid): r for r in spatial.overlap_fraction(spark, data_dir).collect()}
    assert set(got) == set(expected)
    convex = {(et, fid) for et, fid, kind, parts in shapes[2] if all(_convex(poly[0]) for poly in parts)}
    compared = 0
    for key, (shared, area, kind) in expected.items():
        r = got[key]
        if kind == "point":
            assert r.overlap_fraction is None
            continue
        assert math.isclose(r.footprint_area, area, rel_tol=1e-9)
        if key[1:] in convex:
            compared += 1
            assert math.isclose(r.overlap_fraction, min(1.0, max(0.0, shared / area)), abs_tol=1e-7), key
    assert compared >= 0.9 * sum(1 for v in expected.values() if v[2] != "point")


def _greedy(rows):
    rows = sorted(rows, key=lambda r: (-round(r.overlap_fraction, 9), r.prop_id, r.element_type, r.osmid))
    used_p, used_f, out = set(), set(), set()
    for r in rows:
        if r.prop_id in used_p or (r.element_type, r.osmid) in used_f:
            continue
        out.add((r.prop_id, r.element_type, r.osmid))
        used_p.add(r.prop_id)
        used_f.add((r.element_type, r.osmid))
    return out


def test_matching_passes_equal_python(spark, shapes):
    data_dir = shapes[0]
    fractions = [r for r in spatial.overlap_fraction(spark, data_dir).collect() if r.overlap_fraction is not None]
    best_parcel = {}
    for r in sorted(fractions, key=lambda r: (-round(r.overlap_fraction, 9), r.prop_id)):
        best_parcel.setdefault((r.element_type, r.osmid), r)
    got = {(r.element_type, r.osmid): r.prop_id for r in spatial.best_parcel_per_building(spark, data_dir).collect()}
    assert got == {k: v.prop_id for k, v in best_parcel.items()}

    homes = {r.prop_id for r in spatial._single_family(spark, data_dir).collect()}
    best_building = {}
    for r in sorted([r for r in best_parcel.values() if r.prop_id in homes],
                    key=lambda r: (-round(r.overlap_fraction, 9), r.element_type, r.osmid)):
        best_building.setdefault(r.prop_id, (r.element_type, r.osmid))
    got = {r.prop_id: (r.element_type, r.osmid) for r in spatial.best_building_per_parcel(spark, data_dir).collect()}
    assert got == best_building

    stable = {(r.prop_id, r.element_type, r.osmid)
              for r in spatial.stable_footprint_assignment(spark, data_dir).collect()}
    assert stable == _greedy([r for r in fractions if r.prop_id in homes])


@pytest.fixture(scope="module")
def county_areas(shapes):
    data_dir = shapes[0]
    zips = duckdb_result(data_dir, "SELECT zcta, srid, geometry FROM zip_areas")
    county = duckdb_result(data_dir, "SELECT zcta_geoid FROM zip_county WHERE county_name = 'Alderwood County' "
                                     "AND zcta_geoid IS NOT NULL")
    wanted = {int(z) for z in county.zcta_geoid}
    return [(z, _shape_from_wkb(g)[1]) for z, srid, g in zips.itertuples(index=False)
            if z.isdigit() and int(z) in wanted and srid in (4269, 4326)]


def test_region_joins_equal_all_pairs(spark, shapes, county_areas):
    data_dir, p, f = shapes
    expected = {(oid, z) for oid, pid, parts in p for z, zparts in county_areas if _intersects(parts, zparts)}
    got = {(r.objectid, r.zcta) for r in spatial.parcels_in_region(spark, data_dir).collect()}
    assert got == expected
    tags = duckdb_result(data_dir, "SELECT DISTINCT element_type, osmid FROM footprints WHERE building IS NOT NULL")
    tagged = {(et, int(o)) for et, o in tags.itertuples(index=False)}
    expected = {(z, et, fid) for et, fid, kind, parts in f if (et, fid) in tagged
                for z, zparts in county_areas if _intersects(parts, zparts)}
    got = {(r.zcta, r.element_type, r.osmid) for r in spatial.features_in_region(spark, data_dir).collect()}
    assert got == expected


def test_envelope_filter_equals_all_parcels(spark, shapes):
    data_dir, p, _ = shapes
    x0, y0, x1, y1 = spatial.EXAMPLE_ENVELOPE
    rect = [[[(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]]]
    expected = {oid for oid, pid, parts in p if _intersects(parts, rect)}
    assert {r.objectid for r in spatial.envelope_filter(spark, data_dir).collect()} == expected


def test_wkb_export_round_trips_to_parsed_shapes(spark, shapes):
    data_dir, p, _ = shapes
    exported = {r.objectid: _shape_from_wkb(r.geometry)[1] for r in spatial.parcel_wkb_export(spark, data_dir).collect()}
    assert exported == {oid: parts for oid, pid, parts in p}
    decoded = {(r.element_type, r.osmid): [[[(pt.x, pt.y) for pt in ring] for ring in poly]
                                          for poly in r.geometry.parts]
               for r in spatial.footprint_ingest(spark, data_dir).collect()}
    assert decoded == {(et, fid): parts for et, fid, kind, parts in shapes[2]}


def test_diagnostics_and_coverage_follow_their_inputs(spark, shapes):
    data_dir = shapes[0]
    from parcel_energy.plans import load

    def counts(rows):
        rows = list(rows)
        parcels = {r.prop_id for r in rows}
        feet = {(r.element_type, r.osmid) for r in rows}
        return len(rows), len(parcels), len(feet)

    fr = spatial.overlap_fraction(spark, data_dir).collect()
    stages = {"pairs": fr, "scored": [r for r in fr if r.overlap_fraction is not None],
              "best_parcel_per_building": spatial.best_parcel_per_building(spark, data_dir).collect(),
              "best_building_per_parcel": spatial.best_building_per_parcel(spark, data_dir).collect()}
    diag = {r.stage: r for r in spatial.match_diagnostics(spark, data_dir).collect()}
    for name, rows in stages.items():
        n, dp, df = counts(rows)
        r = diag[name]
        assert (r.rows, r.distinct_parcels, r.distinct_footprints, r.repeated_parcels, r.repeated_footprints) == \
            (n, dp, df, n - dp, n - df)

    homes = [h for h in spatial._single_family(spark, data_dir).collect()]
    from parcel_energy.plans.appraisal import summary_frame
    summary = {h.prop_id: h for h in summary_frame(spark, data_dir).collect()}
    matches = spatial.footprint_matching(spark, data_dir).collect()
    meters = {}
    for r in load.meter_ingest(spark, data_dir).collect():
        if r.service_class == "single family":
            meters[r.spid] = (r.zip, r.meter_count)
    per_zip = {}
    for spid, (z, m) in meters.items():
        per_zip[z] = per_zip.get(z, 0) + m
    cov = {r.situs_zip: r for r in load.coverage_reconciliation(spark, data_dir).collect()}
    kept = [h for h in homes if h.situs_zip is not None
            and (summary[h.prop_id].yr_built is None or summary[h.prop_id].yr_built != 0)]
    assert set(cov) == {h.situs_zip for h in kept}
    for z, r in cov.items():
        n = sum(1 for h in kept if h.situs_zip == z)
        recent = sum(1 for h in kept if h.situs_zip == z and (summary[h.prop_id].yr_built or 0) > 2020)
        fm = sum(1 for m in matches if m.situs_zip == z)
        assert (r.homes, r.recent_homes, r.meters, r.footprint_matches) == (n, recent, per_zip.get(z), fm)
        assert math.isclose(r.match_share, fm / n)


def test_area_ranked_choice_equals_python(spark, shapes):
    data_dir = shapes[0]
    best_parcel = spatial.best_parcel_per_building(spark, data_dir).collect()
    homes = {r.prop_id for r in spatial._single_family(spark, data_dir).collect()}
    expected = {}
    for r in sorted([r for r in best_parcel if r.prop_id in homes],
                    key=lambda r: (-r.footprint_area, r.element_type, r.osmid)):
        expected.setdefault(r.prop_id, (r.element_type, r.osmid))
    got = {r.prop_id: (r.element_type, r.osmid)
           for r in spatial.best_building_per_parcel_by_area(spark, data_dir).collect()}
    assert got == expected


def test_footprint_area_check_follows_its_inputs(spark, shapes):
    data_dir, _, feet = shapes
    from parcel_energy.plans.appraisal import summary_frame
    summary = {r.prop_id: r for r in summary_frame(spark, data_dir).collect()}
    areas = {(r.element_type, r.osmid): r for r in spatial.footprint_shapes(spark, data_dir).collect()}
    matches = spatial.footprint_matching(spark, data_dir).collect()
    got = {r.prop_id: r for r in spatial.footprint_area_check(spark, data_dir).collect()}
    assert set(got) == {m.prop_id for m in matches}
    ratios = defaultdict(list)
    for m in matches:
        shape = areas[(m.element_type, m.osmid)]
        lat = math.radians((shape.ymin + shape.ymax) / 2)
        sqft = shape.area * 111320.0 ** 2 * 10.7639 * math.cos(lat)
        r = got[m.prop_id]
        assert math.isclose(r.footprint_sqft, sqft, rel_tol=1e-9, abs_tol=1e-9)
        first = summary[m.prop_id].area_1st
        if first:
            assert math.isclose(r.ratio, sqft / first, rel_tol=1e-9, abs_tol=1e-12)
            ratios[m.situs_zip].append(r.ratio)
        else:
            assert r.ratio is None and r.plausible is None
    for z, values in ratios.items():
        values.sort()
        rows = [r for r in got.values() if r.situs_zip == z]
        median = rows[0].zip_median_ratio
        assert all(r.zip_median_ratio == median for r in rows)
        rank = values.index(median) + 1
        assert abs(rank - math.ceil(0.5 * len(values))) <= max(1, 0.01 * len(values))
        for r in rows:
            if r.ratio is not None:
                assert r.plausible == (0.5 <= r.ratio / median <= 2.0)
