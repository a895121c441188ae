"""Fit the mix of archetypes that best reproduces a meter group's load.

Each group's typical load is explained by its ZIP's archetypes, every one with a weight of at
least 0.  Few of them end with a weight, so each group is fitted to some of its archetypes first, and
those that would still lower its error join in the next round, until a proven bound shows that no
weights can do better.  Profiles and groups meet by blocks of two weeks: a task lays out one
block of all profiles and reads the groups as a stream.  What is shuffled are profiles once a round
and sums a group and block, never a group's profiles by hour.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcel_energy.functions.calendar import common_year
from parcel_energy.operators.load import TOTAL_ELECTRICITY
from parcel_energy.operators.profile_sums import Week
from parcel_energy.session import storage_root

# Tasks receive this module's functions by value, as executors need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


#: Days in a block of hours that profiles and loads meet by.
BLOCK_DAYS = 14
#: Archetypes that a group's fit starts with, and that may join in a round.
ENTERING = 64
#: A fit is finished when its error is at most this share above the proven bound.
TOLERANCE = 1e-3


def metered_archetypes(typical: DataFrame, homes: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per metered ZIP, ``members``: its homes' archetypes that have a profile, with their homes, by ``bldg_id``.

    ``last`` is the stamp that closes their profiles.
    """
    counts = (homes.join(typical.select(F.col("zip").alias("situs_zip")).distinct(), "situs_zip", "left_semi")
              .groupBy(F.col("situs_zip").alias("zip"), F.col("selected_bldg_id").alias("bldg_id"))
              .agg(F.count("*").alias("assigned_homes")))
    ends = profiles.groupBy("bldg_id").agg(F.max(F.col("timestamp").cast("timestamp_ntz")).alias("last"))
    return (counts.join(ends, "bldg_id").groupBy("zip")
            .agg(F.array_sort(F.collect_list(F.struct("bldg_id", "assigned_homes"))).alias("members"), F.max("last").alias("last")))


def _block(ts: Column) -> Column:
    return F.floor(F.dayofyear(ts) / BLOCK_DAYS).cast("int").alias("block")


def profile_blocks(profiles: DataFrame, archetypes: DataFrame) -> DataFrame:
    """Profiles of the metered ZIPs' archetypes, one row for each archetype and block of the common year."""
    needed = archetypes.select(F.explode("members.bldg_id").alias("bldg_id")).distinct()
    return (profiles.where(F.col("timestamp").isNotNull()).join(needed, "bldg_id", "left_semi")
            .groupBy(_block(common_year(F.col("timestamp"))), "bldg_id")
            .agg(F.collect_list(F.struct(F.col("timestamp").cast("timestamp_ntz").alias("timestamp"),
                                         F.col(TOTAL_ELECTRICITY).cast("double").alias("kwh"))).alias("profile")))


def load_blocks(typical: DataFrame) -> DataFrame:
    """Metered load, one row for each group and block of the common year."""
    return (typical.where(F.col("metered_typical").isNotNull()).groupBy("spid", "zip", _block(F.col("ts")))
            .agg(F.collect_list(F.struct(F.col("ts").cast("timestamp_ntz").alias("ts"), "metered_typical")).alias("load")))


def common_minutes(stamps: np.ndarray) -> np.ndarray:
    """Minutes since the start of a common year in which every month has 31 days."""
    months = stamps.astype("M8[M]")
    return months.astype(int) % 12 * (31 * 24 * 60) + (stamps - months).astype("m8[m]").astype(int)


def fitted_hours(block: Week, group: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray] | None:
    """A group's profiles, archetypes by hours, and load at the block's hours that have the load and one value of each archetype."""
    ids, load = group["ids"].flatten().to_numpy(), group["load"].flatten()
    at = np.minimum(np.searchsorted(block.ids, ids), len(block.ids) - 1)
    if (block.ids[at] != ids).any():
        return None
    stamps, metered = block.hours.to_numpy(), common_minutes(load.field("ts").to_numpy())
    order, minutes = np.argsort(metered), common_minutes(stamps)
    place = order[np.minimum(np.searchsorted(metered, minutes, sorter=order), len(order) - 1)]
    used = np.flatnonzero((metered[place] == minutes) & (stamps < group["last"].to_numpy(zero_copy_only=False)[0]))
    used = used[(block.known[np.ix_(at, used)] == 1).all(axis=0)]
    return (block.kwh[np.ix_(at, used)], load.field("metered_typical").to_numpy()[place[used]]) if len(used) else None


def product_sums(profiles: np.ndarray, load: np.ndarray, group: pa.RecordBatch) -> list[np.ndarray]:
    """Sums of products between the tried archetypes' profiles, ones and the load."""
    rows = np.vstack([profiles[group["tried"].flatten().to_numpy()], np.ones(len(load)), load])
    return [(rows @ rows.T).ravel()]


def residual_sums(profiles: np.ndarray, load: np.ndarray, group: pa.RecordBatch) -> list[np.ndarray]:
    """Sums of products of what the weights leave of the load, with all profiles and with ones, the load and itself."""
    residual = load - group["weights"].flatten().to_numpy() @ profiles[group["tried"].flatten().to_numpy()]
    rows = np.vstack([np.ones(len(load)), load, residual])
    return [profiles @ residual, profiles.sum(axis=1), (rows @ rows.T).ravel()]


def block_sums(batches: Iterator[pa.RecordBatch], sums: Callable, names: list[str]) -> Iterator[pa.RecordBatch]:
    """``sums`` of every group and block, from rows sorted by block, each block's profiles before the groups."""
    number, profiles, block = None, [], None
    for batch in batches:
        for row in (batch.slice(i, 1) for i in range(len(batch))):
            if row["block"][0].as_py() != number:
                number, profiles, block = row["block"][0].as_py(), [], None
            if not row["spid"][0].is_valid:
                profiles.append(row)
                continue
            if profiles:
                rows = pa.Table.from_batches(profiles).combine_chunks()
                hours, owner = rows["profile"].chunk(0).flatten(), pa.compute.list_parent_indices(rows["profile"].chunk(0))
                block, profiles = Week(pa.table({"bldg_id": rows["bldg_id"].chunk(0).take(owner), "timestamp": hours.field("timestamp"),
                                                 "kwh": hours.field("kwh")})), []
            found = block and fitted_hours(block, row)
            if found:
                yield pa.RecordBatch.from_arrays([row["spid"], *(pa.array([s]) for s in sums(*found, row))], names=["spid", *names])


def _summed(loads: DataFrame, profiles: DataFrame, groups: DataFrame, sums: Callable, names: list[str]) -> DataFrame:
    rows = profiles.unionByName(loads.drop("zip").join(groups, "spid"), allowMissingColumns=True)
    return (rows.repartition("block").sortWithinPartitions("block", F.asc_nulls_first("spid"))
            .mapInArrow(lambda batches: block_sums(batches, sums, names), ", ".join(["spid bigint", *(f"{n} array<double>" for n in names)])))


def nonnegative_weights(gram: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The ``w`` of at least 0 that minimises ``w.gram.w - 2 w.target``, by active sets."""
    scale = np.sqrt(np.where(np.diag(gram) > 0, np.diag(gram), 1))
    gram, target = gram / np.outer(scale, scale), target / scale
    weights, used, tried = np.zeros(len(target)), np.zeros(len(target), bool), np.zeros(len(target), bool)
    for _ in range(20 * len(target)):
        slope = np.where(used | tried, -np.inf, target - gram @ weights)
        entering = int(slope.argmax())
        if slope[entering] <= 1e-12 * np.abs(target).max():
            break
        used[entering] = True
        while used.any():
            best = np.zeros(len(target))
            best[used] = np.linalg.lstsq(gram[np.ix_(used, used)], target[used], rcond=1e-14)[0]
            falling = used & (best <= 0)
            if not falling.any():
                break
            step = np.min(weights[falling] / (weights[falling] - best[falling] + 1e-300))
            weights = weights + step * (best - weights)
            used &= ~(falling & (weights <= 1e-14 * weights.max()))
            weights[~used] = 0
        # One that falls out at once would come back for ever, so it waits until others have moved.
        tried = tried | (np.arange(len(target)) == entering) if not used[entering] else np.zeros(len(target), bool)
        weights = best * used
    return weights / scale


def error_bound(slope: np.ndarray, totals: np.ndarray, products: np.ndarray) -> float:
    """A root mean square error that no weights of at least 0 can go below.

    The residual of any weights, lowered until it agrees with no profile, separates the load from
    all mixes: its share of the load is missing from each of them.  ``slope`` and ``totals`` are the
    profiles' products with the residual and with ones; ``products`` those of ones, load and residual.
    """
    if (slope[totals <= 0] > 0).any():
        return 0.0
    lowered = max(0.0, np.max(slope[totals > 0] / totals[totals > 0], initial=0.0))
    shared = products[1, 2] - lowered * products[0, 1]
    length = products[2, 2] - 2 * lowered * products[0, 2] + lowered ** 2 * products[0, 0]
    return float(np.sqrt(shared ** 2 / length / products[0, 0])) if shared > 0 and length > 0 else 0.0


def least_error(sums: np.ndarray, weights: np.ndarray) -> float:
    """The bound of ``error_bound`` from the sums of products between profiles, ones and load."""
    residual = np.concatenate([-weights, [0, 1]])
    rows = np.vstack([np.eye(len(sums))[-2:], residual])
    return error_bound((sums @ residual)[:-2], sums[:-2, -2], rows @ sums @ rows.T)


def solved(parts: pa.Table) -> pa.Table:
    """Weights of one group's tried archetypes from its blocks' sums."""
    sums = np.sum([s.values.to_numpy() for s in parts["sums"]], axis=0)
    sums = sums.reshape(int(len(sums) ** 0.5), -1)
    return pa.table({"spid": parts["spid"].slice(0, 1), "weights": [nonnegative_weights(sums[:-2, :-2], sums[:-2, -1])]})


def reviewed(parts: pa.Table) -> pa.Table:
    """One group's hours, error, bound, and the places of archetypes that would lower the error most."""
    slope, totals, products = (np.sum([s.values.to_numpy() for s in parts[c]], axis=0) for c in ("slope", "totals", "products"))
    products = products.reshape(3, 3)
    gain = np.where(totals > 0, slope / np.where(totals > 0, totals, 1), np.where(slope > 0, np.inf, 0))
    best = np.argsort(-gain)[:2 * ENTERING]
    best = best[gain[best] > 1e-12 * np.sqrt(products[1, 1] / products[0, 0])]
    return pa.table({"spid": parts["spid"].slice(0, 1), "hours": [round(products[0, 0])],
                     "rmse": [np.sqrt(products[2, 2] / products[0, 0])], "least_rmse": [error_bound(slope, totals, products)],
                     "entering": pa.array([best], pa.list_(pa.int32()))})


def calibrated_mix(loads: DataFrame, profiles: DataFrame, archetypes: DataFrame) -> DataFrame:
    """Per meter group and archetype: homes assigned and homes that fit the load best, with the group's error.

    ``rmse`` is measured over the hours; ``least_rmse`` is the proven bound.  ``loads`` and ``profiles``
    are stored blocks.  Groups leave the rounds as soon as they are fitted.
    """
    storage_root(loads.sparkSession)
    most_homes = F.array_sort(F.transform("members", lambda m, i: F.struct((-m["assigned_homes"]).alias("n"), i.alias("place"))))
    groups = (loads.select("spid", "zip").distinct().join(archetypes, "zip")
              .select("spid", F.col("members.bldg_id").alias("ids"), "last", F.slice(most_homes["place"], 1, ENTERING).alias("tried"),
                      F.lit(float("inf")).alias("before")).checkpoint())
    fits = []
    while not groups.isEmpty():
        weights = _summed(loads, profiles, groups, product_sums, ["sums"]).groupBy("spid").applyInArrow(
            lambda table: solved(table), "spid bigint, weights array<double>")
        fitted = groups.join(weights, "spid").checkpoint()
        review = _summed(loads, profiles, fitted, residual_sums, ["slope", "totals", "products"]).groupBy("spid").applyInArrow(
            lambda table: reviewed(table), "spid bigint, hours bigint, rmse double, least_rmse double, entering array<int>")
        new = F.slice(F.array_except("entering", "tried"), 1, ENTERING)
        done = ((F.size(new) == 0) | (F.col("rmse") <= (1 + TOLERANCE) * F.col("least_rmse"))
                | (F.col("rmse") >= (1 - 1e-9) * F.col("before")))
        fitted = fitted.join(review, "spid").withColumns({"new": new, "done": done}).checkpoint()
        fits.append(fitted.where("done").select("spid", "tried", "weights", "hours", "rmse", "least_rmse"))
        groups = fitted.where("not done").select(
            "spid", "ids", "last", F.concat(F.expr("filter(tried, (place, i) -> weights[i] > 0)"), "new").alias("tried"),
            F.col("rmse").alias("before"))
    if not fits:
        fits = [groups.select("spid", "tried", *[F.lit(None).cast(kind).alias(name) for name, kind in (
            ("weights", "array<double>"), ("hours", "bigint"), ("rmse", "double"), ("least_rmse", "double"))])]
    found = F.try_element_at(F.map_from_arrays("tried", "weights"), F.col("place"))
    return (reduce(DataFrame.unionByName, fits).join(loads.select("spid", "zip").distinct(), "spid").join(archetypes, "zip")
            .select("spid", "zip", "hours", "rmse", "least_rmse", "tried", "weights", F.posexplode("members").alias("place", "member"))
            .select("spid", "zip", "member.bldg_id", "member.assigned_homes", F.coalesce(found, F.lit(0.0)).alias("calibrated_homes"),
                    "hours", "rmse", "least_rmse"))
