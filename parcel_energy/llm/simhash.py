"""Near-duplicate documents by 64-bit SimHash, within a few differing bits.

A fingerprint is cut into two halves.  Of two fingerprints that differ in at
most three bits, one half differs in at most one; so both share that half, or
share it once one bit is left out.  Each half is indexed whole and once per
left-out bit, an equality join finds the pairs, and the full distance is checked.
A left-out bit joins only zeros with ones, so a pair is not found again under
every bit that it shares.

Defined results: null and blank texts have fingerprint 0, linked like any other;
equal fingerprints are compared once, whatever their number of documents; a null
``doc_id`` never names a group unless it has no other; rows that repeat both id and
text are one document and stay or go together; an empty table gives an empty
result; further columns are carried along.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcel_energy.llm.common import bound_batches, saved, text_key, without_rows
from parcel_energy.operators.components import connected_components

SHINGLE = 3
DISTANCE = 3


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """The majority of each bit over the hashes of the text's word shingles."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    size = min(shingle, len(words))
    hashed = xxhash.xxh64_intdigest
    total, counts = len(words) - size + 1, np.zeros(64, np.int64)
    starts = [0, *ends]
    for first in range(0, total, 1 << 16):
        spans = zip(starts[first:min(total, first + (1 << 16))], ends[first + size - 1:])
        hashes = np.array([hashed(joined[s:e - 1], 42) for s, e in spans], ">u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
        counts += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > total).tobytes(), "big", signed=True)


def with_fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id``, ``text_key`` and the text's ``fingerprint``."""
    @F.arrow_udf("bigint")
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array((fingerprint((t.as_py() or "").encode(), shingle) for t in texts), pa.int64())

    return docs.select("doc_id", text_key(docs["text"]).alias("text_key"), prints("text").alias("fingerprint"))


def near_pairs(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Pairs ``a``, ``b`` of the distinct ``fingerprint`` values that differ in 1 to ``distance`` (3 at most) bits."""
    if not 0 <= distance <= 3:
        raise ValueError("two halves find pairs of up to three differing bits")
    # Of a half, keep its value with bit p left out for p = 0..31, and whole as p = 32.
    keys = """select fingerprint, half, p, value & ~(1L << p) as key, (value >> p) & 1 as side
              from (select fingerprint, inline(array(
                      struct(0 as half, fingerprint & 4294967295L as value),
                      struct(1 as half, shiftrightunsigned(fingerprint, 32) as value))) from {prints})
              lateral view explode(sequence(0, 32)) as p"""
    index = prints.sparkSession.sql(keys, prints=prints)
    packed = F.expr("(key << 7) | (half << 6) | p").alias("key")
    zeros = index.where("p = 32 or side = 0").select(packed, F.col("fingerprint").alias("a"))
    ones = index.where("p = 32 or side = 1").select(packed, F.col("fingerprint").alias("b"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    once = (F.col("key") % 64 != 32) | (F.col("a") < F.col("b"))
    # Never broadcast: Spark takes the size of the stored fingerprints for that of their many keys.
    return zeros.join(ones.hint("merge"), "key").where(near & once).select("a", "b")


def near_groups(spark: SparkSession, docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """One row per document: ``doc_id``, ``text_key``, ``fingerprint`` and ``keep``, the group's first document.

    ``keep`` has the ``doc_id`` and ``text_key`` of the row with the group's smallest id.
    """
    bound_batches(spark)
    rows = saved(spark, with_fingerprints(docs, shingle), "fingerprints")
    first = F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_key"))
    prints = saved(spark, rows.groupBy("fingerprint").agg(first.alias("least")), "distinct-fingerprints")
    linked = connected_components(spark, near_pairs(prints.select("fingerprint"), distance)).hint("merge")
    prints = saved(spark, prints.join(linked, prints["fingerprint"] == linked["node"], "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")), "linked-fingerprints")
    roots = prints.groupBy("root").agg(F.min("least").alias("keep"))
    # Stored first, the groups leave Spark free to split a common fingerprint in the join.
    keepers = saved(spark, prints.join(roots.hint("merge"), "root").select("fingerprint", "keep"), "near-groups")
    return rows.join(keepers.hint("merge"), "fingerprint")


def keep_one_of_near(spark: SparkSession, docs: DataFrame, shingle: int = SHINGLE,
                     distance: int = DISTANCE) -> DataFrame:
    """The documents without those that are a near-duplicate of their group's first document or linked to it."""
    groups = near_groups(spark, docs, shingle, distance)
    first = F.col("doc_id").eqNullSafe(F.col("keep.doc_id")) & (F.col("text_key") == F.col("keep.text_key"))
    return without_rows(docs, groups.where(~first))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_groups(spark, spark.read.parquet(f"{data_dir}/documents.parquet"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         F.col("keep.doc_id").alias("component_id"))
