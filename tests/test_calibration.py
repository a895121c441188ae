"""Calibrated archetype mixes against an independent solver."""

import itertools

import numpy as np
import pandas as pd
import pytest

from parcel_energy.operators import calibration as cal
from parcel_energy.operators.calibration import least_error, nonnegative_weights
from parcel_energy.operators.load import TOTAL_ELECTRICITY
from parcel_energy.plans import load


def sums_of(x, y):
    columns = np.column_stack([x, np.ones(len(y)), y])
    return columns.T @ columns


def best_by_trying(x, y):
    """The least error over all sets of columns whose unrestricted weights are not negative."""
    least = np.sqrt(np.mean(y ** 2))
    for size in range(1, x.shape[1] + 1):
        for chosen in map(list, itertools.combinations(range(x.shape[1]), size)):
            w = np.linalg.lstsq(x[:, chosen], y, rcond=None)[0]
            if (w >= 0).all():
                least = min(least, np.sqrt(np.mean((y - x[:, chosen] @ w) ** 2)))
    return least


@pytest.mark.parametrize("seed", range(12))
def test_weights_are_the_best(seed):
    rng = np.random.default_rng(seed)
    shape = rng.random((200, 1))
    x = shape + rng.random((200, 7)) * rng.choice([0.01, 1.0])
    if seed % 3 == 0:
        x[:, 5] = x[:, 2]  # two archetypes with the same profile
    y = x @ np.maximum(rng.normal(size=7), 0) * 100 + rng.normal(size=200) * 5
    sums = sums_of(x, y)
    weights = nonnegative_weights(sums[:-2, :-2], sums[:-2, -1])
    error, best = np.sqrt(np.mean((y - x @ weights) ** 2)), best_by_trying(x, y)
    assert (weights >= 0).all() and error <= best * 1.0001
    assert best * 0.99 <= least_error(sums, weights) <= best * 1.000001


def test_loads_that_no_archetype_explains():
    x = np.array([[1.0, 0.0], [0.0, 0.0], [2.0, 0.0]])
    for y, expected in (([0.0, 0.0, 0.0], [0, 0]), ([-1.0, 0.0, -2.0], [0, 0]), ([3.0, 5.0, 6.0], [3, 0])):
        sums = sums_of(x, np.array(y))
        assert np.allclose(nonnegative_weights(sums[:-2, :-2], sums[:-2, -1]), expected)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_meter_groups_are_fitted(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    rows = load.calibration_frame(spark, data_dir).collect()
    typical = load.typical_year(spark, data_dir).toPandas().dropna(subset=["metered_typical"])
    profiles = load.needed_profiles(spark, data_dir).toPandas()
    profiles = profiles[profiles.timestamp < profiles.timestamp.max()]
    profiles["ts"] = profiles.timestamp.map(lambda t: t.to_pydatetime().replace(year=1904))
    wide = profiles.pivot(index="ts", columns="bldg_id", values="kwh")
    assert rows and {r.spid for r in rows} <= set(typical.spid)
    for spid in {r.spid for r in rows}:
        mine = sorted((r for r in rows if r.spid == spid), key=lambda r: r.bldg_id)
        metered = typical[typical.spid == spid].set_index("ts").metered_typical
        metered.index = metered.index.map(lambda t: t.to_pydatetime())
        table = wide[[r.bldg_id for r in mine]].dropna().join(metered, how="inner")
        x, y = table.iloc[:, :-1].to_numpy(), table.metered_typical.to_numpy()
        error = np.sqrt(np.mean((y - x @ [r.calibrated_homes for r in mine]) ** 2))
        assert all(r.calibrated_homes >= 0 and r.assigned_homes > 0 for r in mine)
        assert {r.hours for r in mine} == {len(y)} and all(np.isclose(r.rmse, error, rtol=1e-6) for r in mine)
        assert error <= 1.01 * max(best_by_trying(x, y), 1e-9) if len(mine) <= 12 else error <= 1.01 * mine[0].least_rmse


def test_many_archetypes_are_stored_once_and_fitted_in_rounds(spark):
    """Groups share the stored profiles, and archetypes left out at first still get their weight."""
    archetypes, hours, groups = 150, 500, 3
    rng = np.random.default_rng(5)
    kwh = rng.random((archetypes, hours)) + rng.random(hours)
    stamps = pd.date_range("2018-01-10 01:00", periods=hours, freq="h")
    profiles = pd.DataFrame({"bldg_id": np.repeat(np.arange(archetypes), hours), "timestamp": np.tile(stamps, archetypes),
                             TOTAL_ELECTRICITY: kwh.ravel()}).drop(index=7 * hours + 20)
    # Few homes have the archetypes that make up the load.
    homes = pd.DataFrame([("70000", i) for i in range(archetypes) for _ in range(1 if i >= 140 else 2)], columns=["situs_zip", "selected_bldg_id"])
    load_of = [kwh[140:].T @ rng.random(10) * 50 + rng.normal(size=hours) for _ in range(groups)]
    typical = pd.DataFrame({"spid": np.repeat(np.arange(groups), hours), "zip": "70000",
                            "ts": np.tile([t.replace(year=1904) for t in stamps], groups), "metered_typical": np.concatenate(load_of)})
    profiles, homes, typical = map(spark.createDataFrame, (profiles, homes, typical))
    members = cal.metered_archetypes(typical, homes, profiles).localCheckpoint()
    blocks, loads = cal.profile_blocks(profiles, members).localCheckpoint(), cal.load_blocks(typical).localCheckpoint()
    assert blocks.selectExpr("sum(size(profile))").first()[0] == archetypes * hours - 1
    assert loads.selectExpr("sum(size(load))").first()[0] == groups * hours
    rows = cal.calibrated_mix(loads, blocks, members).toPandas().sort_values(["spid", "bldg_id"])
    # Neither the closing stamp nor the hour that one archetype lacks is used.
    used = np.delete(np.arange(hours - 1), 20)
    assert len(rows) == groups * archetypes and set(rows.hours) == {len(used)}
    for spid, mine in rows.groupby("spid"):
        error = np.sqrt(np.mean((load_of[spid] - mine.calibrated_homes.to_numpy() @ kwh)[used] ** 2))
        assert (mine.calibrated_homes >= 0).all() and np.allclose(mine.rmse, error)
        assert error <= 1.01 * mine.least_rmse.iloc[0] and error < 1.1
