"""Property tests: round trips and invariants that must hold for any input.

Generated rows and shapes are made up by Hypothesis.
"""

import os
from collections import defaultdict
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from parcel_energy.operators import matching as mt
from parcel_energy.plans import appraisal, load, matching, spatial
from parcel_energy.sources import fixed_width as fw
from parcel_energy.sources import geometry_io as gio
from parcel_energy.sources.geometry_io import GEOMETRY_TYPE

SPECS = [fw.FieldSpec("prop_id", 1, 12, "bigint"), fw.FieldSpec("situs_street", 13, 32, "string"),
         fw.FieldSpec("land_acres", 33, 52, "decimal(20,4)"), fw.FieldSpec("prop_val_yr", 53, 57, "smallint")]

texts = st.text(alphabet="ABCDEFGHIJ KLMNOPQ-éñ0123456789", min_size=0, max_size=20).map(str.strip)
rows = st.tuples(st.integers(0, 10**11), texts,
                 st.decimals(min_value=0, max_value=10**6, places=4, allow_nan=False, allow_infinity=False),
                 st.integers(1900, 2100))


@settings(max_examples=8, deadline=None)
@given(st.lists(rows, min_size=1, max_size=20))
def test_fixed_width_round_trip(spark, data):
    lines = ["%12d%-20s%20s%5d" % (p, s, f"{a:.4f}", y) for p, s, a, y in data]
    parsed = fw.read_export(spark.createDataFrame([(x,) for x in lines], "line string"), SPECS).collect()
    expected = [(p, s or None, Decimal(f"{a:.4f}"), y) for p, s, a, y in data]
    assert sorted(map(tuple, parsed), key=repr) == sorted(expected, key=repr)


points = st.tuples(st.floats(-180, 180, allow_nan=False), st.floats(-90, 90, allow_nan=False))
rings = st.lists(points, min_size=3, max_size=8).map(lambda r: r + r[:1])
shapes = st.lists(st.lists(rings, min_size=1, max_size=3), min_size=1, max_size=3)


@settings(max_examples=8, deadline=None)
@given(st.lists(shapes, min_size=1, max_size=5))
def test_wkb_round_trip(spark, polys):
    geoms = [{"kind": "Polygon" if len(p) == 1 else "MultiPolygon", "srid": 4326,
              "parts": [[[{"x": x, "y": y} for x, y in ring] for ring in poly] for poly in p]} for p in polys]
    df = spark.createDataFrame(list(enumerate(geoms)), f"id bigint, geometry {GEOMETRY_TYPE.simpleString()}")
    encoded = gio.encode_wkb(df)
    decoded = gio.decode_wkb(encoded, "geometry")
    assert sorted(map(tuple, decoded.collect())) == sorted(map(tuple, df.collect()))
    again = gio.encode_wkb(decoded).collect()
    assert sorted((r.id, bytes(r.geometry)) for r in again) == \
        sorted((r.id, bytes(r.geometry)) for r in encoded.collect())


def test_picks_survive_repartitioning(spark, small_dir):
    keys = matching.home_match_keys(spark, small_dir)
    catalogue = matching.archetype_catalogue_select(spark, small_dir)
    base = {r.prop_id: r.bldg_id for r in mt.seeded_pick(mt.tiered_match(keys, catalogue), catalogue).collect()}
    for n in (1, 3, 7):
        shuffled = keys.repartition(n, F.rand(n))
        picks = mt.seeded_pick(mt.tiered_match(shuffled, catalogue.repartition(n)), catalogue.repartition(n))
        assert {r.prop_id: r.bldg_id for r in picks.collect()} == base


def test_daily_sums_add_up_to_monthly(spark, small_dir):
    cols = [f"kwh_{y}" for y in (2017, 2018, 2019, 2020, 2021)] + ["modelled_kwh"]
    sums = defaultdict(lambda: [0.0] * (len(cols) + 1))
    for r in load.daily_load(spark, small_dir).collect():
        month = (r.spid, r.day.year, r.day.month)
        for i, c in enumerate(cols):
            sums[month][i] += r[c]
        sums[month][-1] += r.observations
    monthly = load.monthly_load(spark, small_dir).collect()
    assert len(monthly) == len(sums)
    for r in monthly:
        got = sums[(r.spid, r.month_end.year, r.month_end.month)]
        assert all(abs(got[i] - r[c]) <= 1e-6 * max(1.0, abs(r[c])) for i, c in enumerate(cols))
        assert got[-1] == r.observations


def test_one_summary_row_per_property_and_fractions_in_range(spark, data_root):
    for folder in ("sf0.001", "odd"):
        data_dir = os.path.join(data_root, folder)
        summary = appraisal.summary_frame(spark, data_dir)
        assert summary.count() == summary.select("prop_id").distinct().count()
        fr = spatial.overlap_fraction(spark, data_dir)
        bad = fr.where(F.col("overlap_fraction").isNotNull()
                       & ((F.col("overlap_fraction") < 0) | (F.col("overlap_fraction") > 1)))
        assert bad.count() == 0
        assert fr.where(F.col("overlap_area") > F.col("footprint_area") * (1 + 1e-9)).count() == 0
