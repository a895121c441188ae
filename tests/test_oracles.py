"""Jobs against independent DuckDB SQL over the same raw tables."""

import os

import pytest

from parcel_energy.plans import appraisal, energy_map, load, matching, neighbours, spatial
from parcel_energy.plans.oracles import oracle_queries
from tests.helpers import assert_same_rows, duckdb_result

MODULES = [appraisal, load, matching, spatial, energy_map, neighbours]


def _job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(oracle_queries()))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_matches_sql(spark, data_root, name, folder):
    data_dir = os.path.join(data_root, folder)
    expected = duckdb_result(data_dir, oracle_queries()[name])
    assert_same_rows(_job(name)(spark, data_dir), expected)
