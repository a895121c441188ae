"""Physical plans of the heavy jobs: no Cartesian products, no nested-loop joins,
no row-at-a-time Python UDFs, and filters reach the Parquet scan."""

import pytest

from parcel_energy.plans import appraisal, load, matching, spatial
from parcel_energy.sources import fixed_width as fw

HEAVY = {
    "single_family_summary": appraisal.summary_frame,
    "building_attributes": appraisal.building_attributes,
    "tiered_match": matching.tiered_match,
    "seeded_pick": matching.seeded_pick,
    "zip_load": load.zip_load,
    "model_vs_meter": load.model_vs_meter,
    "spatial_join": spatial.spatial_join,
    "overlap_fraction": spatial.overlap_fraction,
    "parcels_in_region": spatial.parcels_in_region,
}
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(HEAVY))
def test_no_forbidden_operators(spark, small_dir, name):
    plan = _plan(HEAVY[name](spark, small_dir))
    assert not [op for op in FORBIDDEN if op in plan], plan


def test_year_filter_pushed_to_scan(spark, small_dir):
    plan = _plan(appraisal.building_floors(spark, small_dir))
    scan = [line for line in plan.split("\n") if "Scan parquet" in line][0]
    assert "EqualTo(prop_val_yr,2023)" in scan.split("PushedFilters:")[1]
    assert "ReadSchema: struct<prop_val_yr:int,imprv_id:bigint,imprv_det_type_cd:string,yr_built:int," \
           "imprv_det_area:bigint>" in scan


def test_fields_are_cut_once_and_by_bytes(spark):
    line = spark.createDataFrame([("  12",)], "line string")
    parsed = fw.read_export(line, [fw.FieldSpec("imprv_val", 1, 4, "double")])
    plan = parsed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("substring(") == 2 and "as binary" in plan, plan
