"""The meter upsert: replays are no-ops, split deliveries add up, late rows revise.

The readings are small made-up rows.
"""

import datetime as dt

import pytest

from parcel_energy.streaming.meter_stream import _apply_batch, current_months, current_series

SCHEMA = ("spid bigint, group_label string, reading_time string, kwh_value double, extra string, "
          "received_at timestamp_ntz")
LABEL = "ZIP 70000 residential single family aggregate, 1,200 meters"


def test_replay_split_delivery_and_late_revision(spark, tmp_path):
    first, late = dt.datetime(2018, 11, 5), dt.datetime(2019, 1, 20)
    (tmp_path / "checkpoint").mkdir()
    (tmp_path / "checkpoint" / "metadata").write_text('{"id": "one"}')
    apply = _apply_batch(str(tmp_path / "series"), str(tmp_path / "quarantine"), str(tmp_path / "checkpoint"))
    b0 = spark.createDataFrame([(1, LABEL, "2018-11-04 01:00:00", 1.0, None, first),
                                (1, LABEL, "2018-10-01 00:00:00", 4.0, None, first)], SCHEMA)
    b1 = spark.createDataFrame([(1, LABEL, "2018-11-04 01:00:00", 2.0, None, first),
                                (1, LABEL, "not a time", 9.0, None, first)], SCHEMA)
    b2 = spark.createDataFrame([(1, LABEL, "2018-10-01 00:00:00", 6.0, None, late)], SCHEMA)
    apply(b0, 0)
    apply(b1, 1)
    apply(b1, 1)
    apply(b2, 2)
    rows = {r.ts: r for r in current_series(spark, str(tmp_path / "series")).collect()}
    fall_back = rows[dt.datetime(2018, 11, 4, 1)]
    assert (fall_back.kwh, fall_back.readings) == (3.0, 2)
    revised = rows[dt.datetime(2018, 10, 1)]
    assert (revised.kwh, revised.readings, revised.received_at) == (6.0, 1, late)
    assert len(rows) == 2
    months = current_months(spark, str(tmp_path / "series"))
    assert sorted(months) == ["2018-10-01", "2018-11-01"]
    assert "batch=0000000002" in months["2018-10-01"] and "batch=0000000001" in months["2018-11-01"]


def test_half_written_manifest_and_lost_checkpoint(spark, tmp_path):
    series, checkpoint = tmp_path / "series", tmp_path / "checkpoint"
    checkpoint.mkdir()
    (checkpoint / "metadata").write_text('{"id": "one"}')
    (series / "_manifests").mkdir(parents=True)
    (series / "_manifests" / "0000000000.json.part").write_text('{"stre')
    apply = _apply_batch(str(series), str(tmp_path / "quarantine"), str(checkpoint))
    batch = spark.createDataFrame([(1, LABEL, "2018-10-01 00:00:00", 4.0, None, dt.datetime(2018, 11, 5))], SCHEMA)
    apply(batch, 0)
    assert current_series(spark, str(series)).count() == 1
    (checkpoint / "metadata").unlink()
    (checkpoint / ".metadata.crc").unlink(missing_ok=True)
    (checkpoint / "metadata").write_text('{"id": "two"}')
    with pytest.raises(ValueError, match="another stream"):
        apply(batch, 0)
