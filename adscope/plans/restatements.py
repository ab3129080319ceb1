"""Job that keeps every published state of a campaign day, so that past reports can be reproduced."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adscope.functions.columns import day_of, is_impression
from adscope.operators import restatements as R
from adscope.plans.common import prepare
from adscope.session import source_table_path
from adscope.sources.partitioned import replace_partitions
from adscope.sources.tables import Sources

_COLUMNS = ["campaign_id", "day", "landed", "impressions", "reach", "added_impressions", "added_reach"]


def _days(df: DataFrame, day) -> set[dt.date]:
    return {r[0] for r in df.select(day).distinct().collect()}


def load_landing_dates(deliveries: DataFrame, path: str, landed: Iterable[dt.date] | None = None) -> DataFrame:
    """Add the states of some landing dates, or of all new ones, to the table at ``path``.

    Dates that the table already has are not loaded again.  When an earlier
    date comes late, those after it are worked out anew, so the table is the
    same whatever the order was.  Only deliveries of these dates are read,
    beside the devices that each campaign day already had.
    """
    spark = deliveries.sparkSession
    # Writing no rows makes the folders of a new table and leaves those of an old one as they are.
    for part, schema in (("states", R.STATE_SCHEMA), ("devices", R.DEVICE_SCHEMA)):
        replace_partitions(spark.createDataFrame([], schema), f"{path}/{part}", "landed")
    states = spark.read.schema(R.STATE_SCHEMA).parquet(f"{path}/states")
    devices = spark.read.schema(R.DEVICE_SCHEMA).parquet(f"{path}/devices")
    there = _days(deliveries.filter(is_impression()), day_of("partition_ts"))
    loaded = _days(states, F.col("landed"))
    new = (there if landed is None else there & set(landed)) - loaded
    if new:
        first = min(new)
        rows = R.landed_impressions(
            deliveries.filter(F.col("partition_ts") >= F.lit(first).cast("timestamp_ntz"))
        ).filter(F.col("landed").isin(sorted(new | {d for d in loaded if d > first})))
        new_devices = R.first_landings(rows, devices.filter(F.col("landed") < F.lit(first))).checkpoint()
        restated = R.restated_days(rows, new_devices, states.filter(F.col("landed") < F.lit(first))).checkpoint()
        # A date counts as loaded once its states are there, so the devices come first.
        replace_partitions(new_devices, f"{path}/devices", "landed")
        replace_partitions(restated, f"{path}/states", "landed")
    return spark.read.schema(R.STATE_SCHEMA).parquet(f"{path}/states").select(*_COLUMNS)


def campaign_day_restatements(
    spark: SparkSession, base_dir: str, landed: Iterable[dt.date] | None = None, root: str | None = None
) -> DataFrame:
    """Job: each campaign day's impressions and reach as they stood after every landing date."""
    prepare(spark)
    path = source_table_path(spark, "campaign_day_restatements", base_dir, root)
    return load_landing_dates(Sources(spark, base_dir).ad_deliveries, path, landed)


# Reference SQL (DuckDB dialect) for the table after all landing dates.
CAMPAIGN_DAY_RESTATEMENTS_SQL = """
WITH imp AS (
  SELECT DISTINCT delivery_id, campaign_id, CAST(event_ts AS DATE) AS day, CAST(partition_ts AS DATE) AS landed,
         device_ids[1] AS device_id
  FROM ad_deliveries WHERE type = 1 AND dropped IS DISTINCT FROM TRUE
),
figures AS (
  SELECT k.campaign_id, k.day, k.landed, count(*) AS impressions, count(DISTINCT imp.device_id) AS reach
  FROM (SELECT DISTINCT campaign_id, day, landed FROM imp) k
  JOIN imp ON imp.campaign_id = k.campaign_id AND imp.day = k.day AND imp.landed <= k.landed
  GROUP BY ALL
)
SELECT *, impressions - COALESCE(lag(impressions) OVER w, 0) AS added_impressions,
       reach - COALESCE(lag(reach) OVER w, 0) AS added_reach
FROM figures WINDOW w AS (PARTITION BY campaign_id, day ORDER BY landed)
"""
