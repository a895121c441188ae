"""Helpers shared by the corpus jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcel_energy.session import fresh_path

BLOCK_BYTES = 2 << 20
BATCH_ROWS = 1000

T = TypeVar("T")
_KEPT: dict[str, object] = {}


def per_worker(key: str, build: Callable[[], T]) -> T:
    """What ``build`` makes, kept under ``key`` while this worker process serves tasks of the same job."""
    if key not in _KEPT:
        _KEPT.clear()
        _KEPT[key] = build()
    return _KEPT[key]


def bound_batches(spark: SparkSession) -> None:
    """Send at most ``BATCH_ROWS`` rows at a time to Python workers, for this session.

    Texts are long: Spark's default of 10,000 rows takes hundreds of megabytes on either side.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= BATCH_ROWS:
        spark.conf.set(name, BATCH_ROWS)


def saved(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared scratch folder and read back.

    Later steps survive a lost executor without repeating the work, and a step
    with several readers runs once.
    """
    path = fresh_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def with_results(df: DataFrame, **results: Column) -> DataFrame:
    """``df`` with the columns ``results``; a column of ``df`` of the same name is kept as ``<name>_input``."""
    taken, names = {c.lower() for c in [*df.columns, *results]}, {}
    for name in df.columns:
        if name.lower() in results:
            names[name] = f"{name}_input"
            while names[name].lower() in taken:
                names[name] += "_input"
            taken.add(names[name].lower())
    return df.select(*(F.col(f"`{c}`").alias(names.get(c, c)) for c in df.columns),
                     *(column.alias(name) for name, column in results.items()))


def text_blocks(texts: pa.Array | pa.ChunkedArray, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Runs of whole texts of about ``limit`` bytes, each with its first row; a null is an empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_binary())
    first, size = 0, 0
    for row, length in enumerate(pa.compute.binary_length(texts).to_pylist()):
        if size and size + length > limit:
            yield first, texts.slice(first, row - first)
            first, size = row, 0
        size += length
    if first < len(texts):
        yield first, texts.slice(first)


def without_rows(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``doc_id`` and text digest are in ``dropped(doc_id, text_key)``."""
    keys = dropped.select(F.col("doc_id").alias("_dropped_id"), F.col("text_key").alias("_dropped_key")).distinct()
    matches = docs["doc_id"].eqNullSafe(keys["_dropped_id"]) & (text_key(docs["text"]) == keys["_dropped_key"])
    return docs.join(keys, matches, "left_anti")


def text_key(text: Column) -> Column:
    """A 64-bit digest that tells apart rows which share an id."""
    return F.xxhash64(F.coalesce(text, F.lit("")))
