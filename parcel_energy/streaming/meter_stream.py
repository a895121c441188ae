"""Keep the meter series current while raw readings stream in.

Raw reading files land in a folder; a Structured Streaming query picks them up
in micro-batches and upserts each batch into the series table with the same
rules as the batch reader: per (spid, ts) the rows of the latest delivery
count and are summed.  No row is dropped for lateness: a delivery months late
still revises its hour.

Only the months a micro-batch touches are rewritten: the state is stored as
one folder per (batch, month) and a manifest per committed batch maps every
month to its current folder.  A batch reads the current folders of its
months, merges, writes new month folders under its own batch folder and then
writes its manifest, which is the commit point.  A batch replayed after a
crash finds its manifest and does nothing (or, without one, overwrites its own
half-written folders), so restarts neither lose nor repeat rows; the stream
checkpoint records which files each batch read.

The state kept per (spid, ts) is the latest delivery's time, summed kWh, row
count and label, so merging is associative: a delivery split across two
micro-batches adds up to the same result as one.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parcel_energy.sources import meters, versioned

STATE_COLUMNS = ["spid", "ts", "received_at", "kwh", "readings", "group_label"]
STATE_SCHEMA = ("spid bigint, ts timestamp_ntz, received_at timestamp_ntz, kwh double, readings bigint, "
                "group_label string")
MANIFESTS = "_manifests"


def _delivery_totals(rows: DataFrame) -> DataFrame:
    """Per (spid, ts, received_at): summed kWh, row count and label."""
    return (rows.groupBy("spid", "ts", "received_at")
            .agg(F.sum("kwh").alias("kwh"), F.sum("readings").alias("readings"),
                 F.max("group_label").alias("group_label")))


def merge_state(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Fold a batch of parsed rows into the per-hour state; the latest delivery wins."""
    incoming = batch.select("spid", "ts", "received_at", F.col("kwh_value").alias("kwh"),
                            F.lit(1).cast("bigint").alias("readings"), "group_label")
    combined = incoming if current is None else current.select(*STATE_COLUMNS).unionByName(incoming)
    per_delivery = _delivery_totals(combined.repartition("spid", "ts"))
    return (per_delivery.groupBy("spid", "ts")
            .agg(F.max_by(F.struct("received_at", "kwh", "readings", "group_label"),
                          F.col("received_at")).alias("d"))
            .select("spid", "ts", "d.*").select(*STATE_COLUMNS))


def state_to_series(state: DataFrame) -> DataFrame:
    """The series table as published: label fields, year and typed counts."""
    return meters.series_from_latest(state)


def _manifest_path(table_dir: str, batch_id: int) -> str:
    return f"{table_dir.rstrip('/')}/{MANIFESTS}/{batch_id:010d}.json"


def current_months(spark: SparkSession, table_dir: str) -> dict[str, str]:
    """Month -> folder of the latest committed batch (empty for a new table)."""
    names = [n for n in versioned.list_names(spark, f"{table_dir.rstrip('/')}/{MANIFESTS}") if n.endswith(".json")]
    if not names:
        return {}
    return json.loads(versioned.read_text(spark, f"{table_dir.rstrip('/')}/{MANIFESTS}/{names[-1]}"))["months"]


def _read_months(spark: SparkSession, paths: list[str]) -> DataFrame | None:
    return spark.read.schema(STATE_SCHEMA).parquet(*paths) if paths else None


def _stream_id(spark: SparkSession, checkpoint_dir: str) -> str:
    """The id that Spark gave the stream when its checkpoint folder was new."""
    return json.loads(versioned.read_text(spark, f"{checkpoint_dir.rstrip('/')}/metadata"))["id"]


def _apply_batch(table_dir: str, quarantine_dir: str, checkpoint_dir: str):
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stream, manifest = _stream_id(spark, checkpoint_dir), _manifest_path(table_dir, batch_id)
        if versioned.path_exists(spark, manifest):
            if json.loads(versioned.read_text(spark, manifest))["stream"] != stream:
                raise ValueError(f"{table_dir} holds batch {batch_id} of another stream; was its checkpoint folder lost?")
            return
        parsed = meters.with_reading_ts(batch)
        parsed.where(F.col("ts").isNull()).drop("ts").write.mode("overwrite").parquet(
            f"{quarantine_dir.rstrip('/')}/batch={batch_id:010d}")
        valid = parsed.where(F.col("ts").isNotNull())
        months_of = F.date_format(F.trunc("ts", "month"), "yyyy-MM-dd")
        # The months a batch touches are bounded by the calendar, not by the data.
        touched = [r.m for r in valid.select(months_of.alias("m")).distinct().collect()]
        mapping = current_months(spark, table_dir)
        if touched:
            current = _read_months(spark, [mapping[m] for m in touched if m in mapping])
            merged = merge_state(current, valid).withColumn("month", months_of)
            out = f"{table_dir.rstrip('/')}/batch={batch_id:010d}"
            merged.write.mode("overwrite").partitionBy("month").parquet(out)
            mapping.update({m: f"{out}/month={m}" for m in touched})
        versioned.write_text(spark, manifest, json.dumps({"stream": stream, "months": mapping}, sort_keys=True))
    return apply


def run_meter_upsert(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                     quarantine_dir: str, schema: StructType, files_per_batch: int = 1) -> DataFrame:
    """Process every reading file in ``landing_dir`` not yet seen and return the series.

    Runs the stream with ``availableNow``: all files present are consumed in
    micro-batches of ``files_per_batch`` files, then the query stops.  Calling
    it again after more files land resumes from the checkpoint.
    """
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
              .parquet(landing_dir))
    query = (stream.writeStream.foreachBatch(_apply_batch(table_dir, quarantine_dir, checkpoint_dir))
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return current_series(spark, table_dir)


def current_series(spark: SparkSession, table_dir: str) -> DataFrame:
    """The latest committed series table."""
    mapping = current_months(spark, table_dir)
    if not mapping:
        raise ValueError(f"no committed series in {table_dir}")
    return state_to_series(_read_months(spark, [mapping[m] for m in sorted(mapping)]))
