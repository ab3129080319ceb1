"""How a campaign day's published figures grew as late deliveries landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adscope.functions.columns import day_of
from adscope.operators.delivery import impressions

STATE_SCHEMA = (
    "campaign_id long, day date, impressions long, reach long, added_impressions long, added_reach long, landed date"
)
DEVICE_SCHEMA = "campaign_id long, day date, device_id string, landed date"
_DAY = ["campaign_id", "day"]


def landed_impressions(deliveries: DataFrame) -> DataFrame:
    """Impressions with the day of the event and the day on which they landed."""
    return impressions(deliveries, ["campaign_id", "event_ts", "partition_ts"]).select(
        "campaign_id", day_of("event_ts").alias("day"), day_of("partition_ts").alias("landed"), "device_id"
    )


def first_landings(landed: DataFrame, known: DataFrame) -> DataFrame:
    """Devices that are new to a campaign day, with the day on which they first landed."""
    return (
        landed.filter(F.col("device_id").isNotNull()).groupBy(*_DAY, "device_id").agg(F.min("landed").alias("landed"))
        .join(known, [*_DAY, "device_id"], "left_anti").select(*_DAY, "device_id", "landed")
    )


def restated_days(landed: DataFrame, new_devices: DataFrame, states: DataFrame) -> DataFrame:
    """The state of each campaign day after every landing date of ``landed``.

    ``states`` are those of earlier landing dates, which the figures go on
    from.  Running sums go over one row per landing date, never over devices.
    """
    keys = [*_DAY, "landed"]
    added = landed.groupBy(*keys).agg(F.count(F.lit(1)).alias("added_impressions")).join(
        new_devices.groupBy(*keys).agg(F.count(F.lit(1)).alias("added_reach")), keys, "left"
    ).withColumn("added_reach", F.coalesce("added_reach", F.lit(0)))
    before = states.groupBy(*_DAY).agg(F.max(F.struct("landed", "impressions", "reach")).alias("before"))
    so_far = Window.partitionBy(*_DAY).orderBy("landed").rowsBetween(Window.unboundedPreceding, 0)
    figures = {
        c: F.coalesce(F.col(f"before.{c}"), F.lit(0)) + F.sum(f"added_{c}").over(so_far) for c in ("impressions", "reach")
    }
    return added.join(before, _DAY, "left").withColumns(figures).select(
        *_DAY, "impressions", "reach", "added_impressions", "added_reach", "landed"
    )
