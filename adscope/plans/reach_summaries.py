"""Job that answers the reach of any period from a table of daily summaries."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from adscope.operators import reach_summaries as R
from adscope.plans.common import prepare
from adscope.session import source_table_path
from adscope.sources.partitioned import replace_partitions
from adscope.sources.tables import Sources


def add_to_summaries(deliveries: DataFrame, path: str) -> DataFrame:
    """Add deliveries to the table of summaries at ``path``; only the days that they touch are rewritten."""
    spark = deliveries.sparkSession
    # Writing no rows makes the folder of a new table and leaves that of an old one as it is.
    replace_partitions(spark.createDataFrame([], R.SUMMARY_SCHEMA), path, "day")
    new = R.summarise_reach(deliveries).checkpoint()
    kept = spark.read.schema(R.SUMMARY_SCHEMA).parquet(path).join(new.select("day").distinct(), "day", "left_semi")
    merged = R.join_summaries(kept.select(new.columns).unionByName(new), "campaign_id", "day").select(new.columns)
    replace_partitions(merged.checkpoint(), path, "day")
    return spark.read.schema(R.SUMMARY_SCHEMA).parquet(path)


def reach_for_any_period(
    spark: SparkSession, base_dir: str, periods: Sequence[tuple[dt.date, dt.date]] | None = None, root: str | None = None
) -> DataFrame:
    """Job: estimated reach per campaign and period, by default for every week.

    ``periods`` are pairs of first and last day.  The folder's deliveries are
    first added to the summaries; those that were added before change nothing.
    """
    prepare(spark)
    path = source_table_path(spark, "reach_summaries", base_dir, root)
    summaries = add_to_summaries(Sources(spark, base_dir).ad_deliveries, path)
    asked = R.weeks(summaries) if periods is None else spark.createDataFrame(
        [tuple(p) for p in periods], "period_start date, period_end date"
    )
    return R.reach_of_periods(summaries, asked)
