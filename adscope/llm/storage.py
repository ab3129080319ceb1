"""Reading corpus tables and keeping intermediate ones in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adscope.session import scratch_path


def corpus_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One of the corpus tables (documents, pages, embeddings) of a folder."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and return it read back.

    Several later steps can then read it without computing it again, and the
    loss of an executor does not lose it.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
