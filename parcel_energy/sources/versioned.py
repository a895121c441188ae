"""Tables kept as numbered Parquet versions.

An upsert reads the current version and writes the merged table as the next
version, so it never overwrites files it is reading.  A version counts once its
``_SUCCESS`` marker exists, which the Parquet writer adds last; a crash
mid-write leaves an unmarked folder that readers ignore and the next commit
replaces.  Paths go through the Hadoop file system API, so the same code works
on HDFS, object stores and local disks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

VERSION_PREFIX = "v="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (used to record committed work)."""
    fs, jpath = _fs(spark, path)
    fs.create(jpath, True).close()


def versions(spark: SparkSession, table_dir: str) -> list[tuple[int, str, bool]]:
    """(number, path, committed) of every version folder, in order."""
    fs, jpath = _fs(spark, table_dir)
    if not fs.exists(jpath):
        return []
    found = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            try:
                number = int(name[len(VERSION_PREFIX):])
            except ValueError:
                continue
            path = status.getPath().toString()
            committed = bool(fs.exists(status.getPath().suffix("/_SUCCESS")))
            found.append((number, path, committed))
    return sorted(found)


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    """Path of the newest committed version, or None for a new table."""
    committed = [p for _, p, ok in versions(spark, table_dir) if ok]
    return committed[-1] if committed else None


def read_current(spark: SparkSession, table_dir: str) -> DataFrame | None:
    path = current_version(spark, table_dir)
    return spark.read.parquet(path) if path else None


def commit(spark: SparkSession, df: DataFrame, table_dir: str) -> DataFrame:
    """Write ``df`` as the next version and return it read back."""
    existing = versions(spark, table_dir)
    number = (existing[-1][0] + 1) if existing else 1
    path = f"{table_dir.rstrip('/')}/{VERSION_PREFIX}{number:08d}"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new text file (a manifest), which readers see whole or not at all."""
    fs, jpath = _fs(spark, path)
    _, part = _fs(spark, f"{path}.part")
    out = fs.create(part, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not fs.rename(part, jpath):
        raise OSError(f"cannot put {path} in place")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file written by ``write_text``."""
    jvm = spark.sparkContext._jvm
    fs, jpath = _fs(spark, path)
    stream = fs.open(jpath)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def state_of(spark: SparkSession, folder: str) -> str:
    """A text that changes when a table in ``folder`` is replaced or gains files."""
    fs, jpath = _fs(spark, folder)
    tables = sorted(f"{s.getPath().getName()} {s.getLen()} {s.getModificationTime()}" for s in fs.listStatus(jpath))
    return f"{fs.getContentSummary(jpath).getLength()} {tables}"


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of a folder (empty when it does not exist)."""
    fs, jpath = _fs(spark, folder)
    if not fs.exists(jpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(jpath))
