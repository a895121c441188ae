"""The map of homes against the jobs that it joins."""

import os

import pytest

from parcel_energy.plans import energy_map, load, matching, spatial


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_home_has_its_use_and_shape(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    rows = {r.prop_id: r for r in energy_map.home_energy_map(spark, data_dir).collect()}
    homes = matching.archetype_assignment(spark, data_dir).collect()
    assert len(rows) == len(homes)
    profiles = spark.read.parquet(f"{data_dir}/load_profiles.parquet").toPandas().groupby("bldg_id").out_electricity_total_energy_consumption
    use, hours = profiles.sum(), profiles.size()
    matches = {r.prop_id: r for r in spatial.footprint_matching(spark, data_dir).collect()}
    shapes = {(r.element_type, r.osmid): r.geometry for r in spatial.footprint_ingest(spark, data_dir).collect()}
    for home in homes:
        row, match = rows[home.prop_id], matches.get(home.prop_id)
        assert (row.situs_zip, row.main_area, row.vintage, row.selected_bldg_id) == (
            home.situs_zip, home.main_area, home.vintage, home.selected_bldg_id)
        known = home.selected_bldg_id in use.index
        assert row.profile_hours == (hours[home.selected_bldg_id] if known else 0)
        assert row.annual_kwh == (pytest.approx(use[home.selected_bldg_id]) if known else None)
        assert row.kwh_per_sqft == (pytest.approx(row.annual_kwh / home.main_area) if known and home.main_area else None)
        assert (row.element_type, row.osmid, row.building) == ((match.element_type, match.osmid, match.building) if match else (None,) * 3)
        assert row.geometry == (shapes[match.element_type, match.osmid] if match else None)
    assert len(matches) > 10


def test_use_per_zip_adds_up_to_the_modelled_load(spark, small_dir):
    homes = energy_map.home_energy_map(spark, small_dir).where("situs_zip is not null and selected_bldg_id is not null").toPandas()
    modelled = load.zip_load(spark, small_dir).toPandas().groupby("situs_zip").modelled_kwh
    whole = modelled.count() == modelled.size()
    used = homes.groupby("situs_zip").annual_kwh.sum()
    for zip_code in whole[whole].index:
        assert used[zip_code] == pytest.approx(modelled.sum()[zip_code])
