"""Reach of any period from small summaries, without reading the deliveries again.

A summary is a sketch of the devices that a campaign reached on one day.
Summaries can be joined: a device that is in several counts once, and one that
was added twice changes nothing.  So days add up to periods, and late or
repeated deliveries to their days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adscope.functions.columns import day_of, first_device, is_impression

SUMMARY_SCHEMA = "campaign_id long, devices binary, day date"
# Sketches with 2**14 entries miss by about 0.8 percent, so five percent is far out of reach.
SKETCH_LOG_SIZE = 14


def summarise_reach(deliveries: DataFrame) -> DataFrame:
    """One summary per campaign and day of event time."""
    return (
        deliveries.filter(is_impression() & first_device().isNotNull())
        .select("campaign_id", first_device().alias("device_id"), day_of("event_ts").alias("day")).distinct()
        .groupBy("campaign_id", "day").agg(F.hll_sketch_agg("device_id", SKETCH_LOG_SIZE).alias("devices"))
        .select("campaign_id", "devices", "day")
    )


def join_summaries(summaries: DataFrame, *keys: str) -> DataFrame:
    """The summaries of each ``keys`` group as one."""
    return summaries.groupBy(*keys).agg(F.hll_union_agg("devices").alias("devices"))


def weeks(summaries: DataFrame) -> DataFrame:
    """Every week from Monday to Sunday that has a summary."""
    monday = F.to_date(F.date_trunc("week", "day"))
    return summaries.select(monday.alias("period_start")).distinct().withColumn("period_end", F.date_add("period_start", 6))


def reach_of_periods(summaries: DataFrame, periods: DataFrame) -> DataFrame:
    """Estimated reach of each campaign in each of ``periods(period_start, period_end)``."""
    days = periods.distinct().withColumn("day", F.explode(F.sequence("period_start", "period_end")))
    keys = ["period_start", "period_end", "campaign_id"]
    return join_summaries(summaries.join(days, "day"), *keys).select(
        *keys, F.hll_sketch_estimate("devices").cast("double").alias("reach_estimate")
    )
