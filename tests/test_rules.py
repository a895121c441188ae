"""Hand-computed cases for the parsing, rollup, matching, load and geometry rules.

All rows here are small invented examples built by the tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from parcel_energy.functions import bins
from parcel_energy.functions.calendar import common_year
from parcel_energy.functions.hashing import seeded_hash
from parcel_energy.operators import appraisal as ap
from parcel_energy.operators import load as ld
from parcel_energy.operators import matching as mt
from parcel_energy.operators.relational import equal_width_histogram, fixed_histogram
from parcel_energy.sources import fixed_width as fw
from parcel_energy.sources import meters


def test_fixed_width_fields(spark):
    specs = [fw.FieldSpec("code", 1, 4, "string"), fw.FieldSpec("far", 10, 12, "string"),
             fw.FieldSpec("blank", 5, 8, "string")]
    rows = fw.scan_fields(spark.createDataFrame([("095 \t   ",)], "line string"), specs).collect()
    assert rows[0].asDict() == {"code": "095", "far": None, "blank": None}


def test_fields_count_characters(spark):
    specs = [fw.FieldSpec("street", 1, 5, "string"), fw.FieldSpec("number", 6, 8, "int")]
    lines = spark.createDataFrame([("PEÑA  12",), ("PENA  12",), ("日本 \U0001f3e0  7",), ("PEÑ",), (None,)], "line string")
    assert [tuple(r) for r in fw.read_export(lines, specs).collect()] == [
        ("PEÑA", 12), ("PENA", 12), ("日本 \U0001f3e0", 7), ("PEÑ", None), (None, None)]


def test_detail_area_and_values(spark):
    line = " " * 93 + "1234.7".rjust(15) + "0000-1234".rjust(14)
    row = fw.read_export(spark.createDataFrame([(line,)], "line string"), fw.detail_fields(),
                         repair=False).collect()[0]
    assert row.imprv_det_area == 1234 and row.imprv_det_val is None


def test_value_repair_keeps_digits(spark):
    spec = fw.FieldSpec("imprv_val", 1, 9, "double")
    row = fw.read_export(spark.createDataFrame([("0000-1234",)], "line string"), [spec]).collect()[0]
    assert row.imprv_val == 1234.0


def test_property_field_pruning(spark):
    names = ["eco_exempt", "appraised_val", "hs_exempt", "py_owner_name", "filler", "en_exempt"]
    df = spark.createDataFrame([(n,) for n in names], "field_name string")
    kept = {r.field_name for r in df.where(fw.kept_property_field(F.col("field_name"))).collect()}
    assert kept == {"eco_exempt", "appraised_val", "en_exempt"}


def test_layout_types(spark):
    df = spark.createDataFrame([("int(4)", "a"), ("int(9)", "b"), ("INT(12)", "c"), ("numeric(5)", "prop_val_yr"),
                                ("numeric(15)", "x_val"), ("numeric(20,4)", "acres"), ("date", "d"), ("char(5)", "e")],
                               "datatype string, field_name string")
    got = [r.t for r in df.select(fw.layout_type(F.col("datatype"), F.col("field_name")).alias("t")).collect()]
    assert got == ["smallint", "int", "bigint", "smallint", "double", "decimal(20,4)", "string", "string"]


def _details(spark, rows):
    return spark.createDataFrame(rows, "prop_id bigint, prop_val_yr int, imprv_id bigint, imprv_det_id bigint, "
                                       "imprv_det_type_cd string, imprv_det_area bigint, yr_built int")


def test_building_floors_cases(spark):
    d = _details(spark, [
        (1, 2023, 10, 1, "1ST", 800, 1990), (1, 2023, 10, 2, "1ST", 200, 1990), (1, 2023, 10, 3, "2ND", 600, 1995),
        (1, 2023, 10, 4, "095", 1600, 1985), (1, 2023, 10, 5, "011", 50, 1970),
        (2, 2023, 20, 6, "1ST", 500, 2000), (2, 2023, 20, 7, "ADDL", 900, 2000),
        (3, 2023, 30, 8, "095", 700, 2001)])
    got = {r.imprv_id: r for r in ap.building_floors(d).collect()}
    a = got[10]
    assert (a.area_1st, a.area_hvac, a.num_floors, a.highest_floor, a.main_area, a.yr_built) == \
        (1000, 1600, 2, "2ND", 1600, 1985)
    b = got[20]
    assert (b.num_floors, b.highest_floor, b.main_area) == (2, "ADDL", 1400)
    c = got[30]
    assert (c.num_floors, c.highest_floor, c.main_area) == (0, None, 0)


def _attributes(spark, rows):
    return spark.createDataFrame(rows, "prop_id bigint, prop_val_yr int, imprv_id bigint, imprv_det_id bigint, "
                                       "imprv_attr_desc string, imprv_attr_cd string")


def test_building_attributes_cases(spark):
    d = _details(spark, [(1, 2023, 10, 1, "1ST", 900, 1990), (1, 2023, 10, 2, "2ND", 700, 1990),
                         (1, 2023, 20, 3, "1ST", 900, 1990), (1, 2023, 20, 4, "1ST", 300, 1990)])
    a = _attributes(spark, [
        (1, 2023, 10, 1, "Floor Factor", "1ST"), (1, 2023, 10, 1, "Roof Covering", "COMPOSITIO"),
        (1, 2023, 10, 1, "Roof Covering", "COMPOSITIO"), (1, 2023, 10, 1, "Foundation", "SLAB"),
        (1, 2023, 10, 2, "Floor Factor", "2ND"), (1, 2023, 10, 2, "Roof Covering", "METAL"),
        (1, 2023, 20, 3, "Floor Factor", "1ST"),
        (1, 2023, 20, 4, "Floor Factor", "1ST"), (1, 2023, 20, 4, "Foundation", "SLAB")])
    got = {r.imprv_id: r for r in ap.building_attributes(a, d).collect()}
    assert (got[10].roof_covering, got[10].foundation) == ("METAL", "SLAB")
    assert got[20].foundation is None


def test_summary_picks_largest_then_smallest_id(spark):
    from parcel_energy.operators.relational import top1
    df = spark.createDataFrame([(1, 7, 1600), (1, 5, 1600), (1, 2, None)], "prop_id bigint, imprv_id bigint, main_area bigint")
    best = top1(df, ["prop_id"], [(F.col("main_area"), False), (F.col("imprv_id"), True)]).collect()
    assert best[0].imprv_id == 5


def test_cascade_drops_property_without_building(spark):
    p = spark.createDataFrame([(1, "70000", 2023), (2, "70000", 2023)], "prop_id bigint, situs_zip string, prop_val_yr int")
    i = spark.createDataFrame([(1, 10, "1 FAM DWELLING", 2023)], "prop_id bigint, imprv_id bigint, imprv_type_desc string, prop_val_yr int")
    d = _details(spark, [(1, 2023, 10, 1, "1ST", 100, 2000), (9, 2023, 10, 2, "1ST", 100, 2000)])
    a = _attributes(spark, [(1, 2023, 10, 1, "Floor Factor", "1ST")])
    sel = ap.Appraisal(p, i, d, a).query()
    assert [r.prop_id for r in sel.properties.collect()] == [1]
    assert sel.details.count() == 1
    again = sel.query()
    assert again.details.count() == 1 and again.properties.count() == 1


def test_bins(spark):
    years = [1939, 1940, 2009, 2010, 2023, None]
    df = spark.createDataFrame([(y,) for y in years], "y int")
    assert [r.v for r in df.select(bins.vintage_bin(F.col("y")).alias("v")).collect()] == \
        ["<1940", "1940s", "2000s", "2010s", "2010s", None]
    areas = [499, 500, 750, 1000, 2999, 3000, 5999, 6000]
    df = spark.createDataFrame([(a,) for a in areas], "a bigint")
    assert [r.v for r in df.select(bins.area_bin(F.col("a")).alias("v")).collect()] == \
        ["0-499", "500-749", "750-999", "1000-1499", "2500-2999", "3000-3999", "3000-3999", "4000+"]


def test_seeded_hash_value(spark):
    assert spark.range(1).select(seeded_hash(2024, F.lit(7)).alias("h")).first().h == 494930184055466828


def _catalogue(spark, rows):
    return spark.createDataFrame(rows, "bldg_id bigint, vintage string, geometry_stories string, "
                                       "geometry_floor_area string, geometry_foundation_type string, roof_material string")


def _keys(spark, rows):
    return spark.createDataFrame(rows, "prop_id bigint, situs_zip string, vintage string, stories int, "
                                       "area_bin string, foundation_type string, roof_material string")


def test_tiers(spark):
    cat = _catalogue(spark, [(1, "1980s", "1", "1000-1499", "Ambient", "Metal, Dark"),
                             (2, "1980s", "1", "1000-1499", "Slab", "Wood Shingles"),
                             (3, "1990s", "2", "1500-1999", "Slab", None)])
    keys = _keys(spark, [(10, "70000", "1980s", 1, "1000-1499", "Slab", "Metal, Dark"),
                         (11, "70000", "1990s", 2, "1500-1999", "Slab", None),
                         (12, "70000", "1950s", 1, "1000-1499", "Slab", "Metal, Dark")])
    matched = mt.tiered_match(keys, cat)
    got = {r.prop_id: (r.tier, r.candidates) for r in matched.collect()}
    assert got == {10: (2, 1), 11: (3, 1), 12: (None, 0)}
    cands = {(r.prop_id, r.bldg_id) for r in mt.match_candidates(matched, cat).collect()}
    assert cands == {(10, 1), (11, 3)}
    picks = {r.prop_id: r.bldg_id for r in mt.seeded_pick(matched, cat).collect()}
    assert picks == {10: 1, 11: 3, 12: None}


def test_fixed_histogram_edges(spark):
    df = spark.createDataFrame([(-1.0,), (0.0,), (500.0,), (10000.0,), (10001.0,)], "v double")
    h = {r.bin: r.n for r in fixed_histogram(df, "v", [], 500, 20, "n").collect()}
    assert h[1] == 1 and h[2] == 1 and h[20] == 1 and sum(h.values()) == 3 and len(h) == 20


def test_equal_width_histogram_single_value(spark):
    df = spark.createDataFrame([(5.0,), (5.0,)], "v double")
    rows = equal_width_histogram(df, "v", 4, "n").orderBy("bin").collect()
    assert rows[0].bin_start == 4.5 and rows[-1].bin_end == 5.5 and sum(r.n for r in rows) == 2


def test_common_year_keeps_leap_day(spark):
    df = spark.createDataFrame([(dt.datetime(2020, 2, 29, 1, 15, 42),)], "t timestamp_ntz")
    assert df.select(common_year(F.col("t")).alias("c")).first().c == dt.datetime(1904, 2, 29, 1, 15)


def test_zip_load_counts_and_gaps(spark):
    t1, t2 = dt.datetime(2018, 1, 1, 1), dt.datetime(2018, 1, 1, 2)
    prof = spark.createDataFrame([(1, t1, 1.5), (2, t1, 2.0), (1, t2, 1.5)],
                                 "bldg_id bigint, timestamp timestamp_ntz, out_electricity_total_energy_consumption double")
    homes = spark.createDataFrame([(1, "70000", 1), (2, "70000", 1), (3, "70000", 2)],
                                  "prop_id bigint, situs_zip string, selected_bldg_id bigint")
    got = {r.timestamp: r for r in ld.zip_load(prof, homes).collect()}
    assert got[t1].modelled_kwh == 5.0 and got[t2].modelled_kwh is None and got[t2].contributing_homes == 2


def test_typical_year_mean_skips_nulls(spark):
    df = spark.createDataFrame([(1, "70000", dt.datetime(1904, 1, 1), 2.0, None, 4.0, 6.0, 100.0, None)],
                               "spid bigint, zip string, ts timestamp_ntz, kwh_2017 double, kwh_2018 double, "
                               "kwh_2019 double, kwh_2020 double, kwh_2021 double, modelled_kwh double")
    assert ld.typical_year(df).first().metered_typical == 4.0


def test_resample_empty_day(spark):
    rows = [(1, dt.datetime(1904, 1, 1, 0), 1.0), (1, dt.datetime(1904, 1, 3, 0), 2.0)]
    df = spark.createDataFrame(rows, "spid bigint, ts timestamp_ntz, kwh_2017 double")
    sums = {r.period: (r.kwh_2017, r.observations) for r in ld.resample(df, "day", "sum", ["kwh_2017"]).collect()}
    means = {r.period: r.kwh_2017 for r in ld.resample(df, "day", "mean", ["kwh_2017"]).collect()}
    assert sums[dt.date(1904, 1, 2)] == (0.0, 0) and means[dt.date(1904, 1, 2)] is None


def test_meter_revisions_and_fall_back_hour(spark):
    label = "ZIP 70000 residential single family aggregate, 2,527 meters"
    r1, r2 = dt.datetime(2018, 1, 2), dt.datetime(2018, 2, 1)
    raw = spark.createDataFrame([
        (1, label, "2018-01-01 01:00:00", 5.0, None, r1), (1, label, "2018-01-01 01:00:00", 7.0, None, r2),
        (1, label, "2018-11-04 01:00:00", 1.0, None, r1), (1, label, "2018-11-04 01:00:00", 2.0, None, r1),
        (1, label, "N/A", 3.0, None, r1), (1, label, "", 3.0, None, r1)],
        "spid bigint, group_label string, reading_time string, kwh_value double, extra string, received_at timestamp_ntz")
    series = {r.ts: r for r in meters.meter_series(raw).collect()}
    assert series[dt.datetime(2018, 1, 1, 1)].kwh == 7.0
    fb = series[dt.datetime(2018, 11, 4, 1)]
    assert (fb.kwh, fb.readings, fb.meter_count, fb.service_class) == (3.0, 2, 2527, "single family")
    assert meters.quarantined(raw).count() == 2


def test_property_upsert_idempotent_and_order_free(spark):
    from parcel_energy.operators.upsert import merge_latest
    schema = "prop_id bigint, prop_val_yr smallint, situs_zip string, _line string"
    a = spark.createDataFrame([(1, 2022, "70000", "a"), (2, None, "70001", "b")], schema)
    b = spark.createDataFrame([(1, 2023, "70001", "c"), (1, 2023, "70002", "d"), (2, 2022, "70000", "e")], schema)

    def rows(df):
        return sorted(tuple(r) for r in df.collect())

    ab = merge_latest(merge_latest(None, a), b)
    ba = merge_latest(merge_latest(None, b), a)
    again = merge_latest(ab, b)
    assert rows(ab) == rows(ba) == rows(again)
    assert rows(ab) == [(1, 2023, "70002", "d"), (2, 2022, "70000", "e")]


def test_signed_value_repair(spark):
    spec = fw.FieldSpec("imprv_val", 1, 9, "double")
    lines = spark.createDataFrame([("0000-1234",), ("000001234",)], "line string")
    assert [r.imprv_val for r in fw.read_export(lines, [spec], signed=True).collect()] == [-1234.0, 1234.0]
    assert [r.imprv_val for r in fw.read_export(lines, [spec]).collect()] == [1234.0, 1234.0]


def test_narrowed_casts_to_profiled_types(spark, small_dir):
    from parcel_energy.plans import appraisal
    props = appraisal.ingest_properties(spark, small_dir)
    profile = appraisal.narrow_types(spark, small_dir)
    narrow = fw.narrowed(props, profile)
    types = dict(narrow.dtypes)
    expected = {r.column_name: r.narrow_type for r in profile.collect()}
    assert all(types[c] == t for c, t in expected.items())
    assert narrow.count() == props.count()
    same = props.select(*[F.col(c).cast("double") for c in expected]).exceptAll(
        narrow.select(*[F.col(c).cast("double") for c in expected]))
    assert same.count() == 0


def test_year_changes(spark):
    from parcel_energy.operators.appraisal import year_changes
    # Made-up property rows for two export years.
    rows = [(1, 2022, "70000", 100.0, "a"), (1, 2023, "70001", 100.0, "b"), (1, 2023, "70001", 100.0, "b"),
            (2, 2022, None, 5.0, "c"), (2, 2023, None, 6.0, "d"), (3, 2023, "70000", 1.0, "e")]
    df = spark.createDataFrame(rows, "prop_id bigint, prop_val_yr smallint, situs_zip string, "
                                     "appraised_val double, _line string")
    got = sorted(tuple(r) for r in year_changes(df).collect())
    assert got == [(1, "situs_zip", "70000", "70001"), (2, "appraised_val", "5.0", "6.0")]


def test_scaled_conf_sizes_partitions():
    from parcel_energy.session import scaled_conf
    small = scaled_conf(10 << 20)
    assert small["spark.sql.shuffle.partitions"] == "200"
    big = scaled_conf(100 << 40)
    assert int(big["spark.sql.shuffle.partitions"]) == 2 * (100 << 40) // (256 << 20)
    assert int(scaled_conf(1 << 40)["spark.sql.shuffle.partitions"]) == 2 * (1 << 40) // (256 << 20)
    assert big["spark.sql.files.maxPartitionBytes"] == str(256 << 20)


def test_relational_helpers(spark):
    from parcel_energy.operators.relational import flag_repeats
    df = spark.createDataFrame([(1, "a", 3), (1, "b", 1), (2, "c", 5), (None, "d", 2), (None, "e", 1)],
                               "k bigint, v string, o int")
    flags = {r.v: r.repeated for r in flag_repeats(df, ["k"], [(F.col("o"), True), (F.col("v"), True)]).collect()}
    assert flags == {"b": False, "a": True, "c": False, "e": False, "d": True}


def test_pivot_values_duplicates(spark):
    import pytest
    from parcel_energy.operators.relational import pivot_values
    df = spark.createDataFrame([(1, 2017, 1.0), (1, 2018, 2.0), (1, 2018, 3.0), (2, 2017, 4.0)],
                               "spid bigint, year int, kwh double")
    with pytest.raises(ValueError):
        pivot_values(df, ["spid"], "year", [2017, 2018], "kwh")
    got = {r.spid: (r.kwh_2017, r.kwh_2018) for r in
           pivot_values(df, ["spid"], "year", [2017, 2018], "kwh", on_duplicate="sum", prefix="kwh_").collect()}
    assert got == {1: (1.0, 5.0), 2: (4.0, None)}
