"""Session defaults and the shared storage folder for written tables."""

from __future__ import annotations

import math
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job here assumes: naive timestamps stay naive, AQE re-plans
# shuffles and splits skewed join partitions at run time.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None,
                  app_name: str = "parcel_energy", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults.

    Without ``shuffle_partitions``, Spark's own setting holds; see ``scaled_conf``
    to size it from the input.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def scaled_conf(input_bytes: int, partition_bytes: int = 256 << 20, shuffle_factor: float = 2.0) -> dict:
    """Settings that size partitions for a run over ``input_bytes`` of input.

    Shuffle partitions start at ``shuffle_factor`` times the input over the
    target partition size (joins and explodes can grow the data), and AQE
    coalesces them at run time toward ``partition_bytes``; scan splits use the
    same target.  Skewed join partitions larger than five times the median
    (and over twice the target) are split.  Broadcasts stay behind Spark's
    size check, raised to 64 MB for the small key and count tables.
    """
    partitions = max(200, math.ceil(input_bytes * shuffle_factor / partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(2 * partition_bytes),
        "spark.sql.autoBroadcastJoinThreshold": str(64 << 20),
    }


def storage_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, the same in every application.

    Scratch tables and checkpoints go below it, so every executor sees them.
    Only a local-mode session without the setting gets a fresh folder of its
    own; a cluster session must name a shared folder.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir") or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="parcel-energy-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def output_root(spark: SparkSession) -> str:
    """The folder of stored tables, which later applications find again.

    ``spark.parcel_energy.output.dir`` names it; by default it is ``tables`` below ``storage_root``.
    """
    return spark.conf.get("spark.parcel_energy.output.dir", None) or os.path.join(storage_root(spark), "tables")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused location for one run's scratch output."""
    return os.path.join(storage_root(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")
