"""Per-device activity over all sources, and identity-map coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adscope.functions.columns import day_of, first_ad_id, first_device, is_impression
from adscope.operators.audiences import resolve_delivery_devices

ACTIVITY_SOURCES = ("hardware", "delivery", "open")


def _daily_span(df: DataFrame, key: str) -> DataFrame:
    """Per key and partition day: earliest and latest partition time."""
    return df.groupBy(key, day_of("partition_ts").alias("day")).agg(
        F.min("partition_ts").alias("lo"), F.max("partition_ts").alias("hi")
    )


def device_activity_summary(
    hardware: DataFrame,
    deliveries: DataFrame,
    app_opens: DataFrame,
    raw_map: DataFrame,
    dedup_map: DataFrame,
) -> DataFrame:
    """When and on how many days each source saw each device, all time and countries.

    Every source is first reduced to one row per join key and day (with the
    day's first and last time), so the device-sized map joins see one row
    per token per day rather than one per event.
    """
    hm = dedup_map.select("hardware_token", "device_id").filter(
        F.col("hardware_token").isNotNull() & F.col("device_id").isNotNull()
    )
    rm = raw_map.select("hardware_token", "device_id").filter(
        F.col("hardware_token").isNotNull() & F.col("device_id").isNotNull()
    )
    hw = _daily_span(hardware, "hardware_token").join(hm, "hardware_token").select(
        "device_id", "day", "lo", "hi", F.lit("hardware").alias("source")
    )
    ao = _daily_span(app_opens, "hardware_token").join(rm, "hardware_token").select(
        "device_id", "day", "lo", "hi", F.lit("open").alias("source")
    )
    imp = deliveries.filter(is_impression()).select(
        day_of("partition_ts").alias("day"), "partition_ts",
        first_device().alias("first_device"), first_ad_id().alias("first_ad_id"),
    )
    # Spans per fact key and day first, then one tagged-key join for both
    # the direct device ids and the ad-id fallback.
    spans = imp.groupBy("first_device", "first_ad_id", "day").agg(
        F.min("partition_ts").alias("lo"), F.max("partition_ts").alias("hi")
    )
    dl = resolve_delivery_devices(spans, dedup_map).filter(F.col("device_id").isNotNull()).select(
        "device_id", "day", "lo", "hi", F.lit("delivery").alias("source")
    )
    sightings = hw.unionByName(dl).unionByName(ao)
    # Two plain aggregations instead of four distinct counts: first one row
    # per device and day (with which sources saw it), then one per device.
    per_day = sightings.groupBy("device_id", "day").agg(
        F.min("lo").alias("lo"),
        F.max("hi").alias("hi"),
        *[F.max(F.when(F.col("source") == s, 1).otherwise(0)).alias(s) for s in ACTIVITY_SOURCES],
    )
    return per_day.groupBy("device_id").agg(
        F.min("lo").alias("first_seen"),
        F.max("hi").alias("last_seen"),
        F.count(F.lit(1)).alias("active_days"),
        *[F.sum(s).cast("long").alias(f"{s}_days") for s in ACTIVITY_SOURCES],
    ).select(
        "device_id", "first_seen", "last_seen", "active_days",
        "hardware_days", "delivery_days", "open_days",
    )


def unmapped_token_rate(
    hardware: DataFrame,
    app_opens: DataFrame,
    sessions: DataFrame,
    raw_map: DataFrame,
    dedup_map: DataFrame,
) -> DataFrame:
    """Daily share of distinct tokens per source that the identity map cannot resolve."""
    raw_tokens = raw_map.select("hardware_token").filter(F.col("hardware_token").isNotNull()).distinct()
    dedup_tokens = dedup_map.select("hardware_token").filter(F.col("hardware_token").isNotNull()).distinct()

    def rate(df: DataFrame, source: str, known: DataFrame) -> DataFrame:
        tokens = df.select(day_of("partition_ts").alias("day"), "hardware_token").distinct()
        flagged = tokens.join(known.withColumn("mapped", F.lit(True)), "hardware_token", "left")
        return flagged.groupBy("day").agg(
            F.count("hardware_token").alias("tokens"),
            F.count_if(F.col("mapped").isNull() & F.col("hardware_token").isNotNull()).alias("unmapped"),
        ).select(
            F.lit(source).alias("source"), "day", "tokens", "unmapped",
            F.try_divide(F.col("unmapped").cast("double"), F.col("tokens").cast("double")).alias("rate"),
        )

    return (
        rate(hardware, "hardware", dedup_tokens)
        .unionByName(rate(app_opens, "app_open", raw_tokens))
        .unionByName(rate(sessions, "session", dedup_tokens))
    )
