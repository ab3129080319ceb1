"""Which ad an app use is credited to, and who a campaign reached.

Crediting is an as-of join: every use looks for the latest exposure of its
device that is not later.  Time is cut into hours.  Within an hour a window
finds the latest exposure before each use; from earlier hours only the latest
exposure of each counts.  So even a device id that stands for very many
exposures is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adscope.functions.columns import epoch_micros

HOUR_MICROS = 3_600_000_000


def _hour(time: str) -> Column:
    return F.floor(epoch_micros(time) / F.lit(HOUR_MICROS))


def last_exposure_before_use(uses: DataFrame, exposures: DataFrame) -> DataFrame:
    """Each row of ``uses(device_id, use_time, ...)`` with the exposure that gets its credit.

    It is the device's latest exposure with ``event_ts <= use_time``; among
    equal times the greatest delivery id wins.  Uses without one keep nulls.
    """
    # As a struct, the greatest exposure is the latest one with the greatest id.
    ad = F.struct("event_ts", "delivery_id", "campaign_id", "flight_id", "creative_id")
    shown = (
        exposures.filter(F.col("event_ts").isNotNull())
        .join(uses.select("device_id").distinct(), "device_id", "left_semi")
        .select("device_id", _hour("event_ts").alias("hour"), F.col("event_ts").alias("at"), ad.alias("ad"))
    )
    used = uses.select("device_id", _hour("use_time").alias("hour"), F.col("use_time").alias("at"), F.struct("*").alias("use"))
    events = shown.unionByName(used, allowMissingColumns=True)
    hours = events.groupBy("device_id", "hour").agg(F.max("ad").alias("ad"), F.count("use").alias("uses"))
    before = Window.partitionBy("device_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    earlier = hours.withColumn("earlier", F.max("ad").over(before)).filter("uses > 0").select("device_id", "hour", "earlier")
    # An exposure at the very time of a use comes before it.
    so_far = Window.partitionBy("device_id", "hour").orderBy("at", F.asc_nulls_first("use.use_time")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    credited = events.withColumn("ad", F.max("ad").over(so_far)).filter(F.col("use").isNotNull())
    return credited.join(earlier, ["device_id", "hour"]).withColumn("ad", F.coalesce("ad", "earlier")).select(
        "use.*", "ad.delivery_id", "ad.campaign_id", "ad.flight_id", "ad.creative_id", F.col("ad.event_ts").alias("exposed_at")
    )


def campaign_audiences(exposures: DataFrame, converters: DataFrame) -> DataFrame:
    """Devices that each campaign reached, and whether they used the measured app.

    Exposures are counted by campaign and device before the join, so a campaign
    with very many of them sends one row for each device.
    """
    reached = exposures.groupBy("campaign_id", "device_id").agg(
        F.count(F.lit(1)).alias("impressions"), F.max("event_ts").alias("last_impression_at")
    )
    used = converters.select("device_id").distinct().withColumn("used_app", F.lit(True))
    return reached.join(used, "device_id", "left").select(
        "campaign_id", "device_id", F.coalesce("used_app", F.lit(False)).alias("used_app"), "impressions", "last_impression_at"
    )


def conversion_paths(exposures: DataFrame, uses: DataFrame) -> DataFrame:
    """Devices by the sequence of campaigns that they saw, users of the app up to their first use.

    A campaign is written once for each stretch in which it was shown alone, so
    a device's path grows with the changes of campaign and not with its
    exposures.  Users who saw no ad before their first use are left out.
    """
    first = uses.groupBy("device_id").agg(F.min("use_time").alias("first_use"))
    seen = exposures.join(first, "device_id", "left").filter(F.col("first_use").isNull() | (F.col("event_ts") <= F.col("first_use")))
    in_order = Window.partitionBy("device_id").orderBy("event_ts", "delivery_id")
    changed = ~F.col("campaign_id").eqNullSafe(F.lag("campaign_id").over(in_order))
    step = F.when(F.col("changed"), F.struct("event_ts", "delivery_id", "campaign_id"))
    return (
        seen.withColumn("changed", changed)
        .groupBy("device_id", F.col("first_use").isNotNull().alias("used"))
        .agg(F.array_sort(F.collect_list(step)).alias("steps"), F.count(F.lit(1)).alias("n"))
        .groupBy(F.array_join(F.transform("steps", lambda s: s["campaign_id"].cast("string")), " > ").alias("path"))
        .agg(F.count_if("used").alias("converters"), F.count_if(~F.col("used")).alias("others"), F.sum("n").alias("impressions"))
    )
