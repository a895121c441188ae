"""Stages follow their inputs, and stored tables outlive the application that wrote them."""

import os
import subprocess
import sys

from parcel_energy.plans import appraisal, matching

START = """
import sys
from parcel_energy.plans import appraisal, matching
from parcel_energy.session import build_session
spark = build_session("local[2]", shuffle_partitions=2, extra={"spark.checkpoint.dir": sys.argv[2]})
"""
UPSERT = START + """
print("rows", appraisal.property_upsert(spark, sys.argv[1]).count(),
      matching.archetype_catalogue_select(spark, sys.argv[1]).count())
"""

COUNT_CATALOGUE = "print('said', matching.archetype_catalogue_select(spark, sys.argv[1]).count())"
# Says how many homes were kept before the update, and how many are new, gone or changed by it.
REFRESH = """
report = matching.refresh_saved_assignment(spark, sys.argv[1], {year})
print('said', report.where("status = 'kept' and {year} = 2022").count(), report.where("status <> 'kept'").count())"""


def in_new_application(code, data, shared):
    """What ``code`` says in an application of its own that shares the folder of stored tables."""
    said = subprocess.run([sys.executable, "-c", START + code, str(data), str(shared)], capture_output=True, text=True, timeout=300,
                          env=os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)})
    assert said.returncode == 0, said.stderr[-3000:]
    return said.stdout.split("said ")[1]


def deliver(spark, small_dir, folder, part):
    """The small tables with one half of the property lines."""
    folder.mkdir(exist_ok=True)
    for name in os.listdir(small_dir):
        if name != "property_lines.parquet" and not (folder / name).exists():
            (folder / name).symlink_to(os.path.join(small_dir, name))
    lines = spark.read.parquet(f"{small_dir}/property_lines.parquet")
    half = lines.where(f"cast(substring(line, 1, 12) as bigint) % 2 = {part}")
    half.write.mode("overwrite").parquet(str(folder / "property_lines.parquet"))
    return half.count()


def test_jobs_see_a_replaced_table(spark, small_dir, tmp_path):
    data = tmp_path / "data"
    seen = []
    for part in (0, 1):
        rows = deliver(spark, small_dir, data, part)
        assert rows > 10
        assert appraisal.ingest_properties(spark, str(data)).count() == rows
        seen.append({r.prop_id for r in appraisal.single_family_summary(spark, str(data)).collect()})
    assert seen[0] and seen[1] and not seen[0] & seen[1]


def test_a_second_application_merges_into_the_first_ones_table(spark, small_dir, tmp_path):
    data, counts = tmp_path / "data", []
    for part in (0, 1):
        deliver(spark, small_dir, data, part)
        said = subprocess.run([sys.executable, "-c", UPSERT, str(data), str(tmp_path / "shared")], check=True,
                              capture_output=True, text=True, timeout=300, env=os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)})
        counts.append([int(x) for x in said.stdout.split("rows ")[1].split()])
    everything = appraisal.parsed_export(spark, small_dir, "PROP").select("prop_id").distinct().count()
    assert counts[0][0] < counts[1][0] == everything
    assert counts[0][1] == counts[1][1] > 0
    snapshots = list((tmp_path / "shared").glob("tables/*/catalogue/*/*/_SUCCESS"))
    assert len(snapshots) == 1


def test_the_catalogue_follows_its_source(spark, small_dir, tmp_path):
    data = tmp_path / "data"
    deliver(spark, small_dir, data, 0)
    before = {r.bldg_id for r in matching.archetype_catalogue_select(spark, str(data)).collect()}
    (data / "archetypes.parquet").unlink()
    half = spark.read.parquet(f"{small_dir}/archetypes.parquet").where("bldg_id % 2 = 0")
    half.write.parquet(str(data / "archetypes.parquet"))
    after = {r.bldg_id for r in matching.archetype_catalogue_select(spark, str(data)).collect()}
    assert after == {i for i in before if i % 2 == 0} and 0 < len(after) < len(before)
    said = in_new_application(COUNT_CATALOGUE, data, tmp_path / "shared")
    assert int(said) == len(after)


def test_a_saved_assignment_is_updated_by_a_later_application(spark, small_dir, tmp_path):
    shared = tmp_path / "shared"
    assert in_new_application(REFRESH.format(year=2022), small_dir, shared).split()[0] == "0"
    status = in_new_application(REFRESH.format(year=2023), small_dir, shared).split()
    assert int(status[1]) > 0
    (table,) = shared.glob("tables/*/saved_assignment")
    versions = sorted(table.iterdir())
    assert in_new_application(REFRESH.format(year=2023), small_dir, shared).split()[1] == "0"
    assert sorted(table.iterdir()) == versions and len(versions) == 2
    saved, wanted = spark.read.parquet(str(versions[-1])), matching.archetype_assignment(spark, small_dir)
    assert saved.exceptAll(wanted).isEmpty() and wanted.exceptAll(saved).isEmpty()
