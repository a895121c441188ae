"""Whitening of embeddings by their principal components, from exact integer sums.

Entries are rounded down to 1/1024.  Every task takes its rows in chunks, shifts each dimension
to start at 0, and packs each bit of it across the rows into words.  The set bits that
two dimensions' words have in common, weighted by their places, add up to the exact sum of their
products.  Spark adds up the tasks' sums, and the covariance is centred in integers before
the eigenvectors are taken, so nothing is lost to rounding however many rows there are.

Defined results: vectors that are null or hold a null or non-finite entry are left out, as
are those of another length than most; repeated rows and ids count and are returned each; directions
without variance have no component, so an empty table and equal vectors give an empty result; further
columns are ignored.  Entries must be within a trillion of 0.  A vector's ``deviation`` beyond the range
of a long is null.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcel_energy.llm.common import saved

#: An entry c becomes the integer floor(SCALE * c) + OFFSET.
SCALE, OFFSET = 1024, 100_000
COMPONENTS = 8
#: Rows whose bits are packed together.
CHUNK = 4096
#: Eigenvalues below this share of the largest are rounding errors of 0.
LEAST_SHARE = 1e-12


def whole_steps(df: DataFrame, id_column: str, vector: str) -> DataFrame:
    """``id`` and integer ``steps`` of all usable vectors."""
    usable = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    steps = F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE) + OFFSET)
    return df.where(usable).select(F.col(id_column).alias("id"), steps.alias("steps"))


def _matrix(steps: pa.Array) -> np.ndarray:
    return steps.flatten().to_numpy(zero_copy_only=False).reshape(len(steps), -1)


def cross_products(x: np.ndarray) -> np.ndarray:
    """The exact sums of products between the columns of ``x``, integers from 0, by their bits."""
    rows, dims = x.shape
    bits = max(1, int(x.max()).bit_length())
    planes = np.zeros((dims, bits, -(-rows // 64) * 64), bool)
    planes[:, :, :rows] = x.T[:, None] >> np.arange(bits)[:, None] & 1
    words = np.packbits(planes, axis=2).view(np.uint64)
    exact = np.int64 if 2 * bits + rows.bit_length() < 63 else object
    places = np.array([1 << b for b in range(bits)], exact)
    weights = np.multiply.outer(places, places)
    sums = np.zeros((dims, dims), exact)
    for i in range(dims):
        common = np.bitwise_count(words[i, :, None] & words[i:, None]).sum(axis=3, dtype=np.int64)
        sums[i, i:] = sums[i:, i] = (common * weights).sum(axis=(1, 2))
    return sums


def exact_sums(dims: int):
    """For ``mapInArrow``: a task's count, sums and sums of products, each with its place in that list."""
    upper = np.triu_indices(dims)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, sums, products = 0, np.zeros(dims, object), np.zeros((dims, dims), object)
        for batch in batches:
            for first in range(0, batch.num_rows, CHUNK):
                x = _matrix(batch.column(0).slice(first, CHUNK))
                least = x.min(axis=0)
                x = x - least
                least, shifted = least.astype(object), x.sum(axis=0).astype(object)
                shift = np.multiply.outer(least, shifted)
                products += cross_products(x) + shift + shift.T + len(x) * np.multiply.outer(least, least)
                sums += shifted + len(x) * least
                count += len(x)
        values = [count, *sums, *products[upper]]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(values)), pa.int32()), pa.array(map(int, values), pa.decimal128(38, 0))],
                                         names=["place", "value"])

    return run


class Whitening(NamedTuple):
    """What the workers need to whiten a vector; components are columns, the strongest first."""

    count: int
    sums: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    explained: list[float]


def fit(steps: DataFrame, dims: int) -> Whitening:
    """The strongest components of all ``steps``.  Only sums between dimensions reach the driver."""
    parts = steps.select("steps").mapInArrow(exact_sums(dims), "place int, value decimal(38,0)")
    sums = [int(r["value"]) for r in parts.groupBy("place").agg(F.sum("value").alias("value")).orderBy("place").collect()]
    count, first, products = sums[0], np.array(sums[1:dims + 1], object), np.zeros((dims, dims), object)
    products[np.triu_indices(dims)] = sums[dims + 1:]
    centred = count * products - np.triu(np.multiply.outer(first, first))
    covariance = (centred / count ** 2).astype(float)
    values, vectors = np.linalg.eigh(covariance, UPLO="U")
    strongest = [i for i in np.argsort(-values)[:COMPONENTS] if values[i] > LEAST_SHARE * values[-1]]
    return Whitening(count, first.astype(np.int64), vectors[:, strongest], values[strongest],
                     (values[strongest] / np.trace(covariance)).tolist())


def whitened(steps: DataFrame, model: Whitening) -> DataFrame:
    """Each vector's ``id``, exact squared ``deviation`` (times the squared count) and ``whitened`` components."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            centred = _matrix(batch.column("steps")) * model.count - model.sums
            beyond = np.square(centred, dtype=float).sum(axis=1) >= 2.0 ** 63
            projected = (centred / model.count) @ model.components / np.sqrt(model.eigenvalues)
            offsets = np.arange(len(projected) + 1, dtype=np.int32) * projected.shape[1]
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array(np.square(centred).sum(axis=1), mask=beyond),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(projected.ravel()))], names=["id", "deviation", "whitened"])

    return steps.mapInArrow(run, f"id {steps.schema['id'].dataType.simpleString()}, deviation bigint, whitened array<double>")


def identity_error(rows: DataFrame, components: int) -> float:
    """How far the covariance of the ``whitened`` components is from the identity, at most."""
    entry = lambda i: F.element_at("whitened", i + 1)
    means = rows.agg(*[F.avg(entry(i)) for i in range(components)]).first()
    pairs = [(i, j) for i in range(components) for j in range(i + 1)]
    found = rows.agg(*[F.avg((entry(i) - means[i]) * (entry(j) - means[j])) for i, j in pairs]).first()
    return max(abs(value - (i == j)) for value, (i, j) in zip(found, pairs))


def whiten(spark: SparkSession, df: DataFrame, id_column: str, vector: str) -> DataFrame:
    """One row per usable vector and component, with the fit's figures."""
    steps = whole_steps(df, id_column, vector)
    dims = steps.agg(F.mode(F.size("steps"), True)).first()[0]
    steps = steps.where(F.size("steps") == (dims or 0))
    model = fit(steps, dims) if dims else None
    if not model or not model.explained:
        return steps.limit(0).select("id", *[F.lit(None).cast(kind).alias(name) for name, kind in (
            ("component", "int"), ("n", "bigint"), ("deviation", "bigint"), ("whitened", "double"), ("explained", "double"),
            ("identity_error", "double"))])
    rows = saved(spark, whitened(steps, model), "whitened")
    return (rows.select("id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("id", (F.col("place") + 1).alias("component"), F.lit(model.count).cast("bigint").alias("n"), "deviation", "whitened",
                    F.element_at(F.lit(model.explained), F.col("place") + 1).alias("explained"),
                    F.lit(identity_error(rows, len(model.explained))).alias("identity_error")))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``embeddings`` along their eight strongest components, each with unit variance."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return whiten(spark, embeddings, "vec_id", "embedding").withColumnRenamed("id", "vec_id")
