"""Exact deduplication that shuffles only rows whose text may repeat.

The first pass sets two bits per text in a Bloom filter and notes which bits
were set by more than one row.  The second pass looks every text up: unless all
its bits were set repeatedly it has no copy and passes straight through.  Only
the others are shuffled and grouped by digest, which decides exactly.

Texts are equal when identical after lower-casing A-Z.  Defined results: null
counts as the empty text; the row with the largest ``doc_id`` of a group stays,
null ids come last, and of rows with the same id exactly one stays; an empty table
gives an empty result; further columns are carried along.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from parcel_energy.llm.common import bound_batches, saved

#: The filter has this many bits per row up to its greatest size of 2**28 bits (32 MB).  Beyond that,
#: more rows without a copy are shuffled; results stay the same.
BITS_PER_ROW = 16
LARGEST_FILTER = 1 << 28
SEGMENT = 1 << 18


@F.arrow_udf(BinaryType())
def text_digest(texts: pa.Array) -> pa.Array:
    """SHA-256 of the UTF-8 text with A-Z lower-cased."""
    return pa.array([hashlib.sha256((t or "").encode().lower()).digest() for t in texts.to_pylist()], pa.binary())


def _slots(digests: pa.Array, bits: int) -> np.ndarray:
    """Two filter positions per digest, as an array of two columns."""
    if isinstance(digests, pa.ChunkedArray):
        digests = digests.combine_chunks()
    words = np.frombuffer(b"".join(digests.to_pylist()), "<u8").reshape(-1, 4)
    return words[:, :2] & np.uint64(bits - 1)


def repeated_bits(spark: SparkSession, digests: DataFrame, rows: int) -> Broadcast:
    """The filter's bits that more than one row sets, as a broadcast bitmap of bounded size."""
    bits = 1 << max(18, min(int(math.log2(LARGEST_FILTER)), math.ceil(math.log2(max(1, rows) * BITS_PER_ROW))))

    def positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots, counts = np.unique(_slots(batch.column(0), bits), return_counts=True)
            cuts = np.flatnonzero(np.diff(slots // SEGMENT)) + 1
            for part, times in zip(np.split(slots, cuts), np.split(counts, cuts)):
                if len(part):
                    local = (part % SEGMENT).astype("<u4")
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([int(part[0]) // SEGMENT], pa.int32()), pa.array([local.tobytes()], pa.binary()),
                         pa.array([local[times > 1].tobytes()], pa.binary())], names=["segment", "seen", "again"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for segment, seen, again in zip(*(c.to_pylist() for c in batch.columns)):
                once, twice = segments.setdefault(segment, (np.zeros(SEGMENT, bool), np.zeros(SEGMENT, bool)))
                slots = np.frombuffer(seen, "<u4")
                twice[slots[once[slots]]] = True
                once[slots] = True
                twice[np.frombuffer(again, "<u4")] = True
        yield pa.RecordBatch.from_arrays(
            [pa.array(segments, pa.int32()),
             pa.array([np.packbits(twice, bitorder="little").tobytes() for _, twice in segments.values()], pa.binary())],
            names=["segment", "bits"])

    parts = (digests.mapInArrow(positions, "segment int, seen binary, again binary")
             .repartition("segment").mapInArrow(merge, "segment int, bits binary"))
    bitmap = np.zeros((bits // SEGMENT, SEGMENT // 8), np.uint8)
    for row in parts.toLocalIterator():
        bitmap[row["segment"]] = np.frombuffer(row["bits"], np.uint8)
    return spark.sparkContext.broadcast(bitmap.ravel())


def may_repeat(digest: Column, repeated: Broadcast) -> Column:
    """Whether a text with this digest may have a copy; false is certain."""
    @F.arrow_udf("boolean")
    def probe(digests: pa.Array) -> pa.Array:
        bitmap = repeated.value
        slots = _slots(digests, 8 * len(bitmap))
        return pa.array(((bitmap[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8)) & 1).all(axis=1))

    return probe(digest)


def copy_groups(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the text's ``digest``."""
    bound_batches(spark)
    rows = saved(spark, docs.select("doc_id", F.monotonically_increasing_id().alias("row"),
                                    text_digest("text").alias("digest")), "text-digests")
    repeated = repeated_bits(spark, rows.select("digest"), rows.count())
    rows = saved(spark, rows.withColumn("maybe", may_repeat(F.col("digest"), repeated)), "probed-digests")
    single = rows.where("not maybe").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"),
        F.lit(True).alias("kept"), "digest")
    shuffled = rows.where("maybe")
    groups = shuffled.groupBy("digest").agg(F.max(F.struct("doc_id", "row")).alias("keep"),
                                            F.count("*").alias("group_size"))
    # Stored first, the groups leave Spark free to split a large one in the join.
    groups = saved(spark, groups, "copy-groups")
    grouped = shuffled.join(groups, "digest").select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"), "digest")
    return single.unionByName(grouped)


def keep_one_copy(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents with one row of each group of equal texts."""
    bound_batches(spark)
    digests = saved(spark, docs.select(text_digest("text").alias("digest")), "text-digests")
    repeated = repeated_bits(spark, digests, digests.count())
    rows = docs.select(F.struct("*").alias("doc"), text_digest("text").alias("digest"))
    rows = rows.withColumn("maybe", may_repeat(F.col("digest"), repeated))
    kept = rows.where("maybe").groupBy("digest").agg(F.max_by("doc", F.struct("doc.doc_id")).alias("doc"))
    return rows.where("not maybe").select("doc.*").unionByName(kept.select("doc.*"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which row of each group of equal texts stays, for every document."""
    groups = copy_groups(spark, spark.read.parquet(f"{data_dir}/documents.parquet"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
