"""App usage: qualifying viewing sessions and their roll-ups.

A session qualifies when it has an end and crosses more than sixty second
boundaries.  Durations count unit boundaries crossed, so 10:00:59 to
10:02:00 is two minutes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adscope.functions.columns import day_of, epoch_micros, in_period, minutes_crossed, seconds_crossed
from adscope.operators.audiences import restrict_to_universe

MIN_SESSION_SECONDS = 60
HOUR_MICROS = 3_600_000_000

SESSION_BUCKETS = [
    (60, "0-60"),
    (300, "61-300"),
    (1800, "301-1800"),
    (7200, "1801-7200"),
    (86400, "7201-86400"),
]


def qualifying_sessions(sessions: DataFrame, min_seconds: int = MIN_SESSION_SECONDS) -> DataFrame:
    """Sessions with an end that cross more than ``min_seconds`` second boundaries."""
    return sessions.filter(
        F.col("end_ts").isNotNull() & (seconds_crossed("start_ts", "end_ts") > min_seconds)
    )


def app_ids_named(apps: DataFrame, app_name: str) -> DataFrame:
    """Every app id whose name equals ``app_name`` exactly (case, spaces, accents)."""
    return apps.filter(F.col("app_name") == F.lit(app_name)).select("app_id").distinct()


def resolved_app_sessions(
    sessions: DataFrame,
    apps: DataFrame,
    dedup_map: DataFrame,
    app_name: str,
    start,
    end,
    country: str,
    min_seconds: int = MIN_SESSION_SECONDS,
) -> DataFrame:
    """Distinct qualifying sessions of one named app, resolved to devices.

    The period applies to the partition time; either country column may
    match.  Sessions resolve through the deduplicated map; unmatched ones
    drop.  Output ``device_id, use_time, session_minutes``.
    """
    s = qualifying_sessions(
        sessions.filter(
            in_period("partition_ts", start, end)
            & ((F.col("country") == F.lit(country)) | (F.col("partition_country") == F.lit(country)))
        ),
        min_seconds,
    ).join(app_ids_named(apps, app_name), "app_id", "left_semi")
    m = dedup_map.select("hardware_token", "device_id").filter(
        F.col("hardware_token").isNotNull() & F.col("device_id").isNotNull()
    )
    resolved = s.select(
        "hardware_token",
        F.col("start_ts").alias("use_time"),
        minutes_crossed("start_ts", "end_ts").cast("long").alias("session_minutes"),
    ).distinct().join(m, "hardware_token")
    return resolved.select("device_id", "use_time", "session_minutes").distinct()


def app_use_days(
    sessions: DataFrame, apps: DataFrame, dedup_map: DataFrame, app_name: str, country: str
) -> DataFrame:
    """Days on which each device has a qualifying session of one named app, by partition time."""
    here = (F.col("country") == F.lit(country)) | (F.col("partition_country") == F.lit(country))
    tokens = qualifying_sessions(sessions.filter(here)).join(
        app_ids_named(apps, app_name), "app_id", "left_semi"
    ).select("hardware_token", day_of("partition_ts").alias("day")).distinct()
    m = dedup_map.select("hardware_token", "device_id").filter(F.col("device_id").isNotNull()).distinct()
    return tokens.join(m, "hardware_token").select("device_id", "day").distinct()


def app_usage(
    sessions: DataFrame,
    apps: DataFrame,
    dedup_map: DataFrame,
    universe: DataFrame,
    app_name: str,
    start,
    end,
    country: str,
    min_seconds: int = MIN_SESSION_SECONDS,
) -> DataFrame:
    """Distinct qualifying sessions of one named app on universe devices."""
    return restrict_to_universe(
        resolved_app_sessions(sessions, apps, dedup_map, app_name, start, end, country, min_seconds),
        universe,
    )


def category_audiences(
    sessions: DataFrame, apps: DataFrame, dedup_map: DataFrame, universe: DataFrame, start, end, country: str,
) -> DataFrame:
    """Universe devices by the app categories that they view, with how much.

    Counts the sessions that qualify as use of a named app, of every app with a
    category.  ``share`` is the category's part of the device's viewing time.
    """
    here = (F.col("country") == F.lit(country)) | (F.col("partition_country") == F.lit(country))
    viewing = (
        qualifying_sessions(sessions.filter(in_period("partition_ts", start, end) & here))
        .select("hardware_token", "app_id", F.col("start_ts").alias("use_time"),
                minutes_crossed("start_ts", "end_ts").cast("long").alias("minutes"))
        .distinct()
    )
    m = dedup_map.select("hardware_token", "device_id").filter(F.col("device_id").isNotNull()).distinct()
    # Several tokens of one device may report the same session.
    on_devices = restrict_to_universe(viewing.join(m, "hardware_token").drop("hardware_token").distinct(), universe)
    categories = apps.filter(F.col("app_category").isNotNull()).select("app_id", "app_category").distinct()
    per_device = on_devices.join(categories, "app_id").groupBy("app_category", "device_id").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("minutes").alias("minutes")
    )
    all_minutes = F.sum("minutes").over(Window.partitionBy("device_id"))
    return per_device.withColumn("share", F.col("minutes") / all_minutes)


def app_daily_usage(sessions: DataFrame, apps: DataFrame, dedup_map: DataFrame) -> DataFrame:
    """Daily sessions, minutes, devices and tokens per app name and country."""
    s = qualifying_sessions(sessions.distinct()).join(
        apps.select("app_id", "app_name"), "app_id"
    ).select(
        F.to_date("start_ts").alias("day"),
        "app_name",
        "partition_country",
        "hardware_token",
        minutes_crossed("start_ts", "end_ts").alias("minutes"),
    )
    m = dedup_map.select("hardware_token", "device_id").filter(
        F.col("hardware_token").isNotNull() & F.col("device_id").isNotNull()
    )
    keys = ["day", "app_name", "partition_country"]
    base = s.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("minutes").cast("long").alias("minutes"),
        F.count_distinct("hardware_token").alias("tokens"),
    )
    # Devices: distinct (key, token) first, then through the map, so the
    # device-sized join sees one row per token and day.
    devices = (
        s.select(*keys, "hardware_token").distinct()
        .join(m, "hardware_token")
        .groupBy(*keys).agg(F.count_distinct("device_id").alias("devices"))
    )
    return base.join(devices, keys, "left").select(
        *keys, "sessions", "minutes",
        F.coalesce("devices", F.lit(0)).cast("long").alias("devices"), "tokens",
    )


def top_apps_by_devices(
    sessions: DataFrame, apps: DataFrame, dedup_map: DataFrame, top: int = 10
) -> DataFrame:
    """Per country, the ``top`` app names with the most distinct viewing devices."""
    s = qualifying_sessions(sessions).select("partition_country", "app_id", "hardware_token").distinct()
    m = dedup_map.select("hardware_token", "device_id").filter(
        F.col("hardware_token").isNotNull() & F.col("device_id").isNotNull()
    )
    per_name = (
        s.join(apps.select("app_id", "app_name"), "app_id")
        .join(m, "hardware_token")
        .select("partition_country", "app_name", "device_id").distinct()
        .groupBy("partition_country", "app_name").agg(F.count(F.lit(1)).alias("devices"))
    )
    w = Window.partitionBy("partition_country").orderBy(F.desc("devices"), F.asc("app_name"))
    return (
        per_name.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= top)
        .select("partition_country", F.col("rank").cast("int"), "app_name", "devices")
    )


def device_viewing_time(sessions: DataFrame, dedup_map: DataFrame) -> DataFrame:
    """Per device and day, the time covered by sessions and their summed length.

    Sessions are cut at every full hour, in which overlaps are then found.
    Hours add up to days, since none lies in two of them, and a device with
    very many sessions is spread over its hours.  Parts that start together
    are one row by then, with the longest one's end.
    """
    hour = F.col("hour") * HOUR_MICROS
    parts = (
        sessions.filter(F.col("end_ts") > F.col("start_ts")).distinct()
        .select("hardware_token", epoch_micros("start_ts").alias("lo"), epoch_micros("end_ts").alias("hi"))
        .withColumn("hour", F.explode(F.sequence(F.floor(F.col("lo") / HOUR_MICROS), F.floor((F.col("hi") - 1) / HOUR_MICROS))))
        .select("hardware_token", "hour", F.greatest("lo", hour).alias("lo"), F.least("hi", hour + HOUR_MICROS).alias("hi"))
        .groupBy("hardware_token", "hour", "lo").agg(F.max("hi").alias("hi"), F.sum(F.col("hi") - F.col("lo")).alias("summed"))
    )
    m = dedup_map.select("hardware_token", "device_id").filter(F.col("device_id").isNotNull()).distinct()
    earlier = Window.partitionBy("device_id", "hour").orderBy("lo", "hi").rowsBetween(Window.unboundedPreceding, -1)
    covered_before = F.coalesce(F.max("hi").over(earlier), F.col("lo"))
    day = day_of(F.timestamp_add("HOUR", F.col("hour"), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")))
    return (
        parts.join(m, "hardware_token")
        .withColumn("covered", F.greatest(F.lit(0), F.col("hi") - F.greatest("lo", covered_before)))
        .groupBy("device_id", day.alias("day"))
        .agg(*[F.floor(F.sum(c) / 1_000_000).cast("long").alias(name)
               for c, name in (("covered", "viewing_seconds"), ("summed", "session_seconds"))])
    )


def session_length_bucket() -> F.Column:
    """Length class of a session, including broken ones."""
    secs = seconds_crossed("start_ts", "end_ts")
    expr = F.when(F.col("end_ts").isNull(), F.lit("no end")).when(
        F.col("end_ts") < F.col("start_ts"), F.lit("negative")
    )
    for upper, label in SESSION_BUCKETS:
        expr = expr.when(secs <= upper, F.lit(label))
    return expr.otherwise(F.lit("over 86400"))


def session_length_histogram(sessions: DataFrame, apps: DataFrame) -> DataFrame:
    """Sessions per app name and length bucket; unknown apps under a null name."""
    s = sessions.distinct().join(apps.select("app_id", "app_name"), "app_id", "left")
    return s.groupBy("app_name", session_length_bucket().alias("bucket")).agg(
        F.count(F.lit(1)).alias("sessions")
    )
