"""Tables kept as numbered versions, for jobs that must be stoppable at any point.

Each write goes to a new folder ``<table>/version=<n>``.  Spark's commit
protocol writes a ``_SUCCESS`` marker only when a write job completes, and
readers take the highest version that has one.  A write that stops midway
leaves an unmarked folder that no reader sees, so the table is always as
before or after a run.  Earlier versions are kept and can be read back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

_PREFIX = "version="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def committed_versions(spark: SparkSession, path: str) -> list[int]:
    """Version numbers under ``path`` whose write completed."""
    fs, p, jvm = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_PREFIX):
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                out.append(int(name[len(_PREFIX):]))
    return sorted(out)


def _all_versions(spark: SparkSession, path: str) -> list[int]:
    fs, p, _ = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(
        int(s.getPath().getName()[len(_PREFIX):])
        for s in fs.listStatus(p)
        if s.isDirectory() and s.getPath().getName().startswith(_PREFIX)
    )


def files_stamp(spark: SparkSession, path: str) -> str:
    """A text that changes when a file under ``path`` is added, removed or replaced."""
    fs, p, _ = _fs(spark, path)
    files, found = fs.listFiles(p, True), []
    while files.hasNext():
        status = files.next()
        found.append(f"{status.getPath().getName()} {status.getLen()} {status.getModificationTime()}")
    return "\n".join(sorted(found))


def read_current(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The latest committed version, or None when the table has none."""
    versions = committed_versions(spark, path)
    if not versions:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{path}/{_PREFIX}{versions[-1]:08d}")


def write_next(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), compression: str | None = None
) -> DataFrame:
    """Write ``df`` as the next version and return it read back.

    With ``partition_by`` there is a folder for each value of these columns.
    Rows are gathered by them first, and Spark splits only what is large, so
    that a folder holds few files however many tasks there were.  ``compression``
    replaces the session's Parquet codec.
    """
    spark = df.sparkSession
    versions = _all_versions(spark, path)
    nxt = (versions[-1] + 1) if versions else 1
    target = f"{path}/{_PREFIX}{nxt:08d}"
    if partition_by:
        df.hint("rebalance", *partition_by).write.mode("errorifexists").partitionBy(*partition_by).parquet(
            target, compression=compression
        )
        return spark.read.schema(df.schema).parquet(target).select(*df.columns)
    df.write.mode("errorifexists").parquet(target, compression=compression)
    return spark.read.parquet(target)
