"""Find benchmark passages inside documents by winnowed word fingerprints.

Of every window of ten words, the smallest hash of its five-word runs is kept.
Equal windows keep equal hashes, so a shared span of ten words or more always
meets in a join on them; neighbouring windows mostly keep the same one.  A
match is then extended: the whole window must agree word by word.

Defined results: a null text has no words; an item of fewer than ten words is
one window, an item without words is ignored; repeated items count once by
``item_id``, items without an id mark words but are not listed; rows that repeat a
``doc_id`` are judged each on its own text; an empty table gives an empty or clean
result; further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcel_energy.llm.common import bound_batches, saved, text_blocks, text_key, without_rows
from parcel_energy.llm.words import Words, fingerprints, hash_words

WINDOW = 10
#: Bits of the filter that keeps most document windows out of the join, whatever the benchmark's size.
FILTER_BITS = 1 << 25

_WINDOWS = pa.list_(pa.struct([("fingerprint", pa.int64()), ("first", pa.int32()), ("size", pa.int32()),
                               ("words", pa.string())]))
_WINDOWS_DDL = "array<struct<fingerprint: bigint, first: int, size: int, words: string>>"


def _window_column(words: Words, found: list[tuple[np.ndarray, np.ndarray, int]]) -> pa.Array:
    """The found windows (word numbers, fingerprints, size) as one list per text."""
    at = np.concatenate([x[0] for x in found] or [np.zeros(0, np.int64)]).astype(np.int64)
    prints = np.concatenate([x[1] for x in found] or [np.zeros(0, np.uint64)]).astype(np.uint64)
    sizes = np.concatenate([np.full(len(x[0]), x[2]) for x in found] or [np.zeros(0)]).astype(np.int32)
    order = np.argsort(at, kind="stable")
    at, prints, sizes = at[order], prints[order], sizes[order]
    text = np.searchsorted(words.offsets, at, "right") - 1
    structs = pa.StructArray.from_arrays([
        pa.array(prints.view(np.int64)), pa.array((at - words.offsets[text]).astype(np.int32)), pa.array(sizes),
        pa.array([words.joined(i, n) for i, n in zip(at.tolist(), sizes.tolist())], pa.string()),
    ], fields=list(_WINDOWS.value_type))
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(at, words.offsets).astype(np.int32)), structs)


def _with_windows(df: DataFrame, id_columns: list[str], find: Callable[[Words], list]) -> DataFrame:
    """``id_columns``, the word count and the windows that ``find`` picks, for each row's text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_blocks(batch.column("text")):
                words = hash_words(texts)
                ids = [batch.column(c).slice(first, len(texts)) for c in id_columns]
                yield pa.RecordBatch.from_arrays(
                    [*ids, pa.array(np.diff(words.offsets)), _window_column(words, find(words))],
                    names=[*id_columns, "n_words", "windows"])

    ids = ", ".join(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in id_columns)
    return df.select(*id_columns, "text").mapInArrow(run, f"{ids}, n_words bigint, windows {_WINDOWS_DDL}")


def _item_windows(words: Words) -> list:
    """All windows of benchmark items; a short item is one window."""
    room, lengths = words.room(), np.repeat(np.diff(words.offsets), np.diff(words.offsets))
    found = []
    for size in np.unique(np.minimum(lengths, WINDOW)).tolist():
        prints = fingerprints(words.hashes, size)
        at = np.flatnonzero((room >= size) & (np.minimum(lengths, WINDOW) == size))
        found.append((at, prints[at], size))
    return found


def benchmark_windows(spark: SparkSession, benchmark: DataFrame) -> DataFrame:
    """Every window of the benchmark: ``fingerprint``, ``size``, ``words``, ``item_id``."""
    items = _with_windows(benchmark, ["item_id"], _item_windows)
    windows = items.select("item_id", F.inline("windows")).drop("first").distinct()
    return saved(spark, windows, "benchmark-windows")


def _filter_words(windows: DataFrame) -> np.ndarray:
    """A bitmap of the benchmark's fingerprints, of fixed size."""
    slot = F.col("fingerprint").bitwiseAND(FILTER_BITS - 1)
    rows = (windows.select(F.shiftright(slot, 6).alias("word"),
                           F.expr(f"shiftleft(1L, cast(fingerprint & 63 as int))").alias("bit"))
            .groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow())
    bitmap = np.zeros(FILTER_BITS // 64, np.int64)
    bitmap[rows["word"].to_numpy()] = rows["bits"].to_numpy()
    return bitmap.view(np.uint64)


def find_contamination(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``text_key``, ``n_words``, ``n_hit`` and the sorted ``items`` found.

    ``n_hit`` counts the document's words inside any occurrence of a benchmark window.
    """
    bound_batches(spark)
    windows = benchmark_windows(spark, benchmark)
    sizes = sorted(r["size"] for r in windows.select("size").distinct().collect())
    bitmap = spark.sparkContext.broadcast(_filter_words(windows))

    def candidates(words: Words) -> list:
        room, found = words.room(), []
        for size in sizes:
            prints = fingerprints(words.hashes, size)
            slots = prints & np.uint64(FILTER_BITS - 1)
            known = (bitmap.value[slots >> np.uint64(6)] >> (slots & np.uint64(63))) & np.uint64(1)
            at = np.flatnonzero((known == 1) & (room[:len(prints)] >= size))
            found.append((at, prints[at], size))
        return found

    rows = docs.select("doc_id", "text", text_key(docs["text"]).alias("text_key"),
                       F.monotonically_increasing_id().alias("row"))
    read = saved(spark, _with_windows(rows, ["row", "doc_id", "text_key"], candidates), "document-windows")
    spans = (read.select("row", F.inline("windows"))
             .join(windows, ["fingerprint", "size", "words"])
             .groupBy("row")
             .agg(F.array_sort(F.collect_set(F.struct("first", "size"))).alias("spans"),
                  F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items")))
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda acc, s: F.struct(
            (acc["n"] + F.greatest(F.lit(0), s["first"] + s["size"] - F.greatest(acc["end"], s["first"]))).alias("n"),
            F.greatest(acc["end"], s["first"] + s["size"]).alias("end")),
        lambda acc: acc["n"].cast("bigint"))
    hits = spans.select("row", covered.alias("n_hit"), "items")
    return (read.drop("windows").join(hits, "row", "left")
            .select("doc_id", "text_key", "n_words", F.coalesce("n_hit", F.lit(0).cast("bigint")).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def remove_contaminated(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark window."""
    return without_rows(docs, find_contamination(spark, docs, benchmark).where("n_hit > 0"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each document repeats the benchmark, and which items."""
    found = find_contamination(spark, spark.read.parquet(f"{data_dir}/documents.parquet"),
                               spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
