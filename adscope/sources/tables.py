"""Readers for the raw tables, always with their declared schema."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from adscope.sources.schemas import TABLES


def table_location(base_dir: str, name: str) -> str:
    """Parquet location of a raw table under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema.

    Filters and projections applied later reach the Parquet scan, so a job
    that needs two columns of a period reads only those columns and row groups.
    """
    return spark.read.schema(TABLES[name]).parquet(table_location(base_dir, name))


@dataclass
class Sources:
    """Lazy access to the raw tables of one folder, by table name."""

    spark: SparkSession
    base_dir: str

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)
