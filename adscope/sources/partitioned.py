"""Tables with a folder for each day, of which a job replaces only some."""

from __future__ import annotations

from pyspark.sql import DataFrame


def replace_partitions(df: DataFrame, path: str, by: str) -> None:
    """Write ``df`` to ``path``, replacing the folders of those ``by`` values that it holds.

    Rows are gathered by ``by`` first, and Spark splits only what is large, so
    a folder holds few files however many tasks there were.  ``df`` must not
    read the folders that it replaces.
    """
    df.hint("rebalance", by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(by).parquet(path)
