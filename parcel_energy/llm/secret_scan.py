"""Secret scans over a ledger of blobs, as column expressions.

Every version of a file is addressed by the hash of its content.  A blob is
scanned once per version of a rule, however many paths and versions hold it; the
ledger keeps what was scanned and found, so a later run scans only new pairs.
Findings are joined back to all paths.

Defined results: null counts as the empty text, which has no secrets; repeated rows
get their findings each; an empty table gives an empty result; further columns
are ignored.  Positions count code points, ends exclusive.
"""

from __future__ import annotations

import os
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from parcel_energy.llm.common import saved, with_results
from parcel_energy.session import output_root
from parcel_energy.sources.versioned import path_exists


class Rule(NamedTuple):
    """A kind of secret: a pattern, and the least length of its value (a group of the pattern)."""

    kind: str
    pattern: str
    value: int
    least: int

    @property
    def version(self) -> str:
        return f"{self.pattern} {self.value} {self.least}"


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", "AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", "[0-9a-f]{24,}", 0, 24),
)

LEDGER = "blob string, kind string, version string, spans array<struct<start: bigint, end: bigint>>"


def scan_blobs(blobs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Ledger rows for ``blobs(blob, text, seen)``, ``seen`` listing rule versions scanned before."""
    tries = []
    for rule in rules:
        pattern, unseen = F.lit(rule.pattern), ~F.array_contains("seen", rule.version)
        # What lies between the matches; a text without one is a single part.
        between = F.when(unseen, F.split("text", rule.pattern, -1))
        found = F.size(between) > 1
        tries.append(F.struct(
            F.lit(rule.kind).alias("kind"), F.lit(rule.version).alias("version"), unseen.alias("unseen"),
            F.when(found, F.transform(between, F.length)).alias("gaps"),
            F.when(found, F.transform(F.regexp_extract_all("text", pattern, F.lit(0)), F.length)).alias("lengths"),
            F.when(found, F.transform(F.regexp_extract_all("text", pattern, F.lit(rule.value)), F.length))
            .alias("values")))
    scanned = blobs.select("blob", F.inline(F.array(*tries))).where("unseen").drop("unseen")
    before = Window.partitionBy("blob", "kind").orderBy("pos")
    least = F.create_map(*(F.lit(x) for rule in rules for x in (rule.kind, rule.least)))
    matches = (scanned.select("blob", "kind", "version",
                              F.posexplode_outer(F.arrays_zip("gaps", "lengths", "values")).alias("pos", "m"))
               .select("blob", "kind", "version", "pos", "m.*"))
    end = F.sum(F.col("gaps") + F.coalesce("lengths", F.lit(0))).over(before)
    kept = F.col("values") >= least[F.col("kind")]
    return (matches.withColumn("end", end)
            .groupBy("blob", "kind", "version")
            .agg(F.array_sort(F.collect_list(F.when(kept, F.struct(
                (F.col("end") - F.col("lengths")).alias("start"), "end")))).alias("spans")))


def scan_versions(spark: SparkSession, versions: DataFrame, ledger: DataFrame | None = None,
                  rules: tuple[Rule, ...] = RULES) -> tuple[DataFrame, DataFrame]:
    """Findings of every row of ``versions(..., text)``, and the ledger's new rows.

    The first result has the columns of ``versions`` without the text, ``blob`` and
    ``findings``: all spans with their kind, by start, then in the order of ``rules``.
    """
    addressed = with_results(versions.withColumn("text", F.coalesce("text", F.lit(""))), blob=F.sha2("text", 256), findings=F.lit(None))
    known = ledger if ledger is not None else spark.createDataFrame([], LEDGER)
    blobs = addressed.select("blob", "text").dropDuplicates(["blob"])
    if ledger is None:
        blobs = blobs.withColumn("seen", F.array().cast("array<string>"))
    else:
        seen = ledger.groupBy("blob").agg(F.collect_set("version").alias("seen"))
        blobs = blobs.join(seen, "blob", "left").withColumn(
            "seen", F.coalesce("seen", F.array().cast("array<string>")))
        blobs = blobs.where(F.size(F.array_except(F.array(*(F.lit(r.version) for r in rules)), "seen")) > 0)
    new = saved(spark, scan_blobs(blobs, rules), "scanned-blobs")
    order = F.create_map(*(F.lit(x) for i, rule in enumerate(rules) for x in (rule.version, i)))
    current = known.unionByName(new).where(F.col("version").isin([r.version for r in rules]) & (F.size("spans") > 0))
    found = (current.select("blob", "kind", order[F.col("version")].alias("rule"), F.inline("spans"))
             .groupBy("blob").agg(F.array_sort(F.collect_set(F.struct("start", "rule", "end", "kind"))).alias("findings")))
    paths = addressed.drop("text", "findings").join(found, "blob", "left")
    return paths, new


def scan_with_ledger(spark: SparkSession, versions: DataFrame, path: str) -> DataFrame:
    """Findings of every row of ``versions``; the ledger at ``path`` keeps what was scanned, for all later runs.

    New rows are only ever added.  Should two runs add the same pair, the findings stay the same.
    """
    ledger = spark.read.schema(LEDGER).parquet(path) if path_exists(spark, path) else None
    found, new = scan_versions(spark, versions, ledger)
    new.write.mode("append").parquet(path)
    return found


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, by kind and position."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    paths = scan_with_ledger(spark, docs, os.path.join(output_root(spark), "secret-ledger"))
    findings = F.coalesce("findings", F.array())
    count = lambda kind: F.size(F.filter(findings, lambda f: f["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    spans = F.concat_ws(",", F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])))
    return paths.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))
