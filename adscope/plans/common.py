"""Defaults and table writing shared by the jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from adscope.session import ensure_utc, shared_dir, source_table_path
from adscope.sources.versioned import write_next

# Default report period and country: one week of June 2025 in the US.
DEFAULT_START = "2025-06-14 00:00:00"
DEFAULT_END = "2025-06-20 23:59:59"
DEFAULT_COUNTRY = "US"
# The app whose qualified use counts as a conversion.
DEFAULT_APP = "Harbor Lumen"
# Countries reported by the daily universe-size job.
REPORT_COUNTRIES = ("US", "CA", "MX")


def prepare(spark: SparkSession) -> None:
    """Session settings every job relies on: UTC time and a shared folder."""
    ensure_utc(spark)
    shared_dir(spark)


def write_table(
    df: DataFrame, name: str, base_dir: str, parameters: tuple = (), root: str | None = None,
    partition_by: Sequence[str] = (), compression: str | None = None,
) -> DataFrame:
    """Write ``df`` as the named Parquet table and read it back.

    The table belongs to the input folder and the parameters that the job ran
    with.  A rerun writes its next version and leaves the earlier ones, so
    results that were read before stay readable.  Reading the written files
    back cuts the lineage: later steps and retries start from the table in the
    shared folder, not from the inputs.
    """
    path = source_table_path(df.sparkSession, name, base_dir, root, parameters)
    return write_next(df, path, partition_by, compression)
