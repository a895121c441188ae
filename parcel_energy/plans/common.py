"""Helpers shared by the end-to-end jobs: input tables and output locations."""

from __future__ import annotations

import hashlib
import os
import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from parcel_energy.operators.appraisal import Appraisal
from parcel_energy.session import fresh_path, output_root
from parcel_energy.sources import fixed_width as fw
from parcel_energy.sources import versioned
from parcel_energy.sources.tables import read_table, save_and_reload


def output_dir(spark: SparkSession, name: str, data_dir: str) -> str:
    """Where a job writes table ``name`` for the inputs in ``data_dir``.

    Outputs of different inputs never share a folder; rerunning a job on the
    same inputs replaces its earlier copy.
    """
    tag = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:10]
    return os.path.join(output_root(spark), tag, name)


def save(spark: SparkSession, df: DataFrame, name: str, data_dir: str) -> DataFrame:
    """Write ``df`` as Parquet under its job name and return the written table."""
    return save_and_reload(spark, df, output_dir(spark, name, data_dir))


_STAGED: dict[tuple[str, str, str, str], str] = {}
_STAGED_LOCK = threading.Lock()


def staged(spark: SparkSession, data_dir: str, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """``build()`` written once per application and state of the inputs, then read from storage.

    Stages shared by many jobs (parsed exports, the home summary, the
    assignment table) are computed once and read back as compact Parquet
    scans: later jobs skip the recomputation, keep pushdown and size
    statistics, and their plans stay small.  Once an input table changes, stages
    are built anew, in fresh folders.
    """
    key = (spark.sparkContext.applicationId, data_dir, versioned.state_of(spark, data_dir), name)
    with _STAGED_LOCK:
        path = _STAGED.get(key)
    if path is None:
        path = fresh_path(spark, name)
        build().write.mode("overwrite").parquet(path)
        with _STAGED_LOCK:
            _STAGED[key] = path
    return spark.read.parquet(path)


def layout(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "appraisal_layout")


def parsed_export(spark: SparkSession, data_dir: str, file_name: str,
                  keep_line: bool = False) -> DataFrame:
    """One export parsed by its layout (the property layout pruned), staged once."""
    parsed = staged(spark, data_dir, f"parsed_{file_name}",
                    lambda: parse_export(spark, data_dir, file_name, keep_line=True))
    return parsed if keep_line else parsed.drop("_line")


def parse_export(spark: SparkSession, data_dir: str, file_name: str,
                 keep_line: bool = False) -> DataFrame:
    """One export parsed by its layout, as a lazy plan over the raw lines."""
    lines_table = {"PROP": "property_lines", "IMP_INFO": "improvement_lines",
                   "IMP_DET": "detail_lines", "IMP_ATR": "attribute_lines"}[file_name]
    lines = read_table(spark, data_dir, lines_table)
    if file_name == "IMP_DET":
        specs = fw.detail_fields()
        return fw.read_export(lines, specs, repair=False, keep_line=keep_line)
    specs = fw.layout_fields(layout(spark, data_dir), file_name)
    return fw.read_export(lines, specs, keep_line=keep_line)


def appraisal(spark: SparkSession, data_dir: str) -> Appraisal:
    """The four parsed exports as lazy DataFrames.

    Properties and buildings carry their raw record in ``_line`` for
    deterministic de-duplication.
    """
    return Appraisal(
        parsed_export(spark, data_dir, "PROP", keep_line=True),
        parsed_export(spark, data_dir, "IMP_INFO", keep_line=True),
        parsed_export(spark, data_dir, "IMP_DET"),
        parsed_export(spark, data_dir, "IMP_ATR"),
    )
