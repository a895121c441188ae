"""Modelled load by ZIP against plain sums, and how its rows are spread."""

import random
from datetime import datetime, timedelta

from parcel_energy.operators import load as ld

PROFILE = f"bldg_id bigint, timestamp timestamp_ntz, {ld.TOTAL_ELECTRICITY} double"


def test_no_row_per_zip_archetype_and_hour(spark):
    profiles = spark.createDataFrame([(1, datetime(2018, 1, 1, 1), 2.0)], PROFILE)
    homes = spark.createDataFrame([("70000", 1), ("70000", 1)], "situs_zip string, selected_bldg_id bigint")
    found = ld.zip_load(profiles, homes)
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in found.collect()] == [("70000", datetime(2018, 1, 1, 1), 4.0, 2, 2)]


def test_zips_without_meters_are_not_in_windows(spark):
    hour = datetime(2020, 1, 1)
    model = spark.createDataFrame([("a", hour, 2.0), ("b", hour, 4.0), ("c", hour, 8.0)],
                                  "situs_zip string, ts timestamp_ntz, modelled_kwh double")
    typical = spark.createDataFrame([(1, "a", hour, 3.0), (2, "b", hour, 9.0)],
                                    "spid bigint, zip string, ts timestamp_ntz, metered_typical double")
    found = ld.borrowed_correction(model, typical)
    assert "LeftAnti" in found._jdf.queryExecution().executedPlan().toString()
    assert {r["situs_zip"]: (r["metered_kwh"], r["reference_zips"], r["estimated_kwh"]) for r in found.collect()} == {
        "a": (3.0, 1, 2.0 * 9 / 4), "b": (9.0, 1, 4.0 * 3 / 2), "c": (None, 2, 8.0 * 12 / 6)}
