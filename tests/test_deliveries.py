"""Readers for raw deliveries, on small files the tests write (all content made up)."""

import datetime as dt
import json

from parcel_energy.sources import deliveries, meters
from parcel_energy.sources.geometry_io import geojson_geometry
from pyspark.sql import functions as F


def test_crosswalk(spark, tmp_path):
    path = tmp_path / "crosswalk.txt"
    path.write_text("GEOID_ZCTA5_20|GEOID_COUNTY_20|NAMELSAD_COUNTY_20|AREALAND_PART|OTHER\n"
                    "70000|48001|Alderwood County|24934047|x\n"
                    "|48001|Alderwood County|5961033|y\n")
    rows = deliveries.read_crosswalk(spark, str(path)).collect()
    assert [tuple(r) for r in rows] == [(70000, 48001, "Alderwood County", 24934047),
                                        (None, 48001, "Alderwood County", 5961033)]


def test_meter_csv_feeds_the_series(spark, tmp_path):
    folder = tmp_path / "meters"
    folder.mkdir()
    (folder / "11000_2017-2021.csv").write_text(
        "-11000 kWh DateTime,-11000 kWh Value\n"
        "2018-01-01 01:00:00,5.5\n"
        "2018-11-04 01:00:00,1.0,\n"
        "2018-11-04 01:00:00,2.0\n"
        "N/A,3.0\n")
    (folder / "12000_2017-2021.csv").write_text("a,b\n2018-01-01 01:00:00,7\n")
    labels = spark.createDataFrame([(11000, "ZIP 70000 residential single family aggregate, 2,527 meters"),
                                    (12000, "ZIP 70001 residential single family aggregate, 900 meters")],
                                   "spid bigint, group_label string")
    raw = deliveries.read_meter_csv(spark, str(folder), labels)
    assert {(r.spid, r.group_label[4:9]) for r in raw.collect()} == {(11000, "70000"), (12000, "70001")}
    series = {r.ts: r for r in meters.meter_series(raw.where("spid = 11000")).collect()}
    assert series[dt.datetime(2018, 11, 4, 1)].kwh == 3.0 and series[dt.datetime(2018, 1, 1, 1)].kwh == 5.5
    assert meters.quarantined(raw).count() == 1


def test_geojson_pages_stack_and_parse(spark, tmp_path):
    folder = tmp_path / "pages"
    folder.mkdir()
    square = {"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [1, 1], [0, 1], [0, 0]]]}
    for page, ids in enumerate([(1, 2), (3,)]):
        doc = {"type": "FeatureCollection", "features": [
            {"type": "Feature", "geometry": square if i != 3 else None,
             "properties": {"Feature": i, "Account": 100 + i, "Zip": "70000", "Lot acres": 0.5, "Area()": 10.0}} for i in ids]}
        (folder / f"page{page}.json").write_text(json.dumps(doc))
    parcels = deliveries.read_geojson_pages(spark, str(folder), {
        "Feature": "objectid", "Account": "prop_id", "Zip": "situs_zip", "Lot acres": "acres", "Area()": "shape_area"})
    rows = {r.objectid: r for r in parcels.collect()}
    assert set(rows) == {1, 2, 3} and rows[1].prop_id == 101 and rows[1].shape_area == 10.0
    parsed = parcels.select("objectid", geojson_geometry(F.col("geometry")).alias("g"))
    usable = {r.objectid for r in parsed.where(F.col("g").isNotNull()).collect()}
    assert usable == {1, 2}


def test_profile_folder_stacks_the_wanted_columns(spark, tmp_path):
    folder = tmp_path / "profiles"
    for i in (1, 2):
        spark.createDataFrame([(i, dt.datetime(2018, 1, 1, 1), 0.5 * i, 9.0)],
                              "bldg_id bigint, timestamp timestamp_ntz, out_electricity_total_energy_consumption double, "
                              "other double").write.mode("append").parquet(str(folder))
    rows = deliveries.read_profile_folder(spark, str(folder)).collect()
    assert sorted(tuple(r) for r in rows) == [(i, dt.datetime(2018, 1, 1, 1), 0.5 * i) for i in (1, 2)]
