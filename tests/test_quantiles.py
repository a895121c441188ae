"""Approximate quantiles stay within the stated rank error of the exact order."""

import math
import os

from parcel_energy.plans import load, matching
from tests.helpers import duckdb_result
from parcel_energy.plans.oracles import METER_INGEST_SQL, _HOMES_SQL


def _check(groups: dict, rows, value_attr: str, count_attr: str, key):
    for r in rows:
        values = sorted(groups[key(r)])
        n = len(values)
        assert getattr(r, count_attr) == n
        v = getattr(r, value_attr)
        ranks = [i + 1 for i, x in enumerate(values) if x == v]
        target = math.ceil(r.q * n)
        assert ranks and min(abs(rank - target) for rank in ranks) <= max(1, 0.01 * n), (key(r), r.q, v)


def test_main_area_quantiles(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    homes = duckdb_result(data_dir, f"SELECT situs_zip, main_area FROM ({_HOMES_SQL}) WHERE main_area IS NOT NULL")
    groups = {}
    for z, a in homes.itertuples(index=False):
        groups.setdefault(None if z is None or z != z else z, []).append(int(a))
    rows = matching.main_area_quantiles_approx(spark, data_dir).collect()
    assert len(rows) == 5 * len(groups)
    _check(groups, rows, "main_area", "homes", lambda r: r.situs_zip)


def test_meter_percentiles(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    series = duckdb_result(data_dir, f"SELECT spid, year, kwh FROM ({METER_INGEST_SQL}) WHERE kwh IS NOT NULL")
    groups = {}
    for spid, year, kwh in series.itertuples(index=False):
        groups.setdefault((int(spid), int(year)), []).append(float(kwh))
    rows = load.meter_load_percentiles_approx(spark, data_dir).collect()
    assert len(rows) == 3 * len(groups)
    _check(groups, rows, "kwh", "hours", lambda r: (r.spid, r.year))


def test_clock_change_report(spark, data_root):
    import datetime as dt
    data_dir = os.path.join(data_root, "sf0.001")
    series = duckdb_result(data_dir, f"SELECT spid, ts, readings FROM ({METER_INGEST_SQL})")
    held = {(int(s), t.to_pydatetime()): int(n) for s, t, n in series.itertuples(index=False)}
    span = {}
    for (s, t) in held:
        lo, hi = span.get((s, t.year), (t, t))
        span[(s, t.year)] = (min(lo, t), max(hi, t))

    def sunday(year, month, nth):
        d = dt.date(year, month, 1)
        d += dt.timedelta(days=(6 - d.weekday()) % 7)
        return d + dt.timedelta(days=7 * (nth - 1))

    rows = {(r.spid, r.year): r for r in load.meter_clock_changes(spark, data_dir).collect()}
    assert set(rows) == set(span)
    for (s, y), (lo, hi) in span.items():
        r = rows[(s, y)]
        spring, fall = sunday(y, 3, 2), sunday(y, 11, 1)
        assert (r.spring_forward_day, r.fall_back_day) == (spring, fall)
        st = dt.datetime(spring.year, spring.month, spring.day, 2)
        ft = dt.datetime(fall.year, fall.month, fall.day, 1)
        assert r.spring_hour_present == ((s, st) in held if lo <= st <= hi else None)
        assert r.fall_back_readings == (held.get((s, ft), 0) if lo <= ft <= hi else None)


def test_gap_fill(spark, data_root):
    import datetime as dt
    from collections import defaultdict
    data_dir = os.path.join(data_root, "sf0.001")
    series = duckdb_result(data_dir, f"SELECT spid, ts, kwh FROM ({METER_INGEST_SQL})")
    held, slots, span = {}, defaultdict(list), {}
    for s, t, k in series.itertuples(index=False):
        s, t = int(s), t.to_pydatetime()
        k = None if k != k else float(k)
        held[(s, t)] = k
        if k is not None:
            slots[(s, t.month, t.day, t.hour)].append(k)
        lo, hi = span.get(s, (t, t))
        span[s] = (min(lo, t), max(hi, t))
    got = {(r.spid, r.ts): r for r in load.meter_gap_fill(spark, data_dir).collect()}
    expected_keys = set()
    for s, (lo, hi) in span.items():
        t = lo
        while t <= hi:
            skipped = t.month == 3 and t.weekday() == 6 and 8 <= t.day <= 14 and t.hour == 2
            if not skipped:
                expected_keys.add((s, t))
            t += dt.timedelta(hours=1)
    assert set(got) == expected_keys
    for key, r in got.items():
        s, t = key
        k = held.get(key)
        if k is not None:
            assert r.kwh == k and not r.filled
        else:
            values = slots.get((s, t.month, t.day, t.hour))
            if values:
                assert r.filled and abs(r.kwh - sum(values) / len(values)) <= 1e-9 * max(1, abs(r.kwh))
            else:
                assert r.kwh is None and not r.filled


def test_peak_hours(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    rows = load.model_vs_meter(spark, data_dir).collect()
    expected = {}
    for y in (2017, 2018, 2019, 2020, 2021):
        groups = {}
        for r in rows:
            if r[f"kwh_{y}"] is not None:
                groups.setdefault(r.spid, []).append((r.ts, r[f"kwh_{y}"], r.modelled_kwh))
        for spid, vals in groups.items():
            ts, kwh, mod = min(vals, key=lambda v: (-v[1], v[0]))
            both = [v for v in vals if v[2] is not None]
            peak = min(both, key=lambda v: (-v[2], v[0])) if both else (None, None, None)
            expected[(spid, y)] = (ts, kwh, mod, peak[0], peak[2], peak[1])
    got = {(r.spid, r.year): (r.metered_peak_ts, r.metered_peak_kwh, r.modelled_at_metered_peak,
                              r.modelled_peak_ts, r.modelled_peak_kwh, r.metered_at_modelled_peak)
           for r in load.meter_peak_hours(spark, data_dir).collect()}
    assert got == expected
