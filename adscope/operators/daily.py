"""Daily v1 universes, computed for every day in one pass.

A daily universe is the v1 universe of one calendar day.  Rather than run
the period job once per day, every branch carries ``(country, day)`` as part
of its key, so all days come out of one set of joins and aggregations; each
event is read once whatever the number of days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adscope.functions.columns import (
    OWNED_EXCHANGE_ID,
    OWNED_SELLER_ID,
    day_of,
    first_ad_id,
    first_device,
    is_impression,
    is_owned_inventory,
)
from adscope.operators import audiences as A

SOURCES = ("hardware", "delivery", "app_open")


def _in_countries(col: str, countries: Sequence[str] | None) -> F.Column:
    return F.col(col).isin(list(countries)) if countries is not None else F.col(col).isNotNull()


def daily_source_audiences(
    hardware: DataFrame,
    deliveries: DataFrame,
    app_opens: DataFrame,
    raw_map: DataFrame,
    dedup_map: DataFrame,
    countries: Sequence[str] | None = None,
    exchange_id: int = OWNED_EXCHANGE_ID,
    seller_id: str = OWNED_SELLER_ID,
) -> DataFrame:
    """Distinct ``(country, day, source, device_id)`` of the three v1 branches.

    Null devices are kept (one per country, day and source) so that the
    universe can carry its null row; counts skip them.
    """
    hm = dedup_map.select("hardware_token", "device_id").filter(F.col("hardware_token").isNotNull())
    rm = raw_map.select("hardware_token", "device_id").filter(F.col("hardware_token").isNotNull())

    def tokens(df: DataFrame) -> DataFrame:
        return df.filter(_in_countries("partition_country", countries)).select(
            F.col("partition_country").alias("country"), day_of("partition_ts").alias("day"),
            "hardware_token",
        ).distinct()

    hw = tokens(hardware).join(hm, "hardware_token", "left").select(
        "country", "day", F.lit("hardware").alias("source"), "device_id"
    )
    ao = tokens(app_opens).join(rm, "hardware_token", "left").select(
        "country", "day", F.lit("app_open").alias("source"), "device_id"
    )
    keys = deliveries.filter(
        is_impression() & is_owned_inventory(exchange_id, seller_id)
        & _in_countries("device_country", countries)
    ).select(
        F.col("device_country").alias("country"), day_of("partition_ts").alias("day"),
        first_device().alias("first_device"), first_ad_id().alias("first_ad_id"),
    )
    dl = A.resolve_delivery_devices(keys, dedup_map).select(
        "country", "day", F.lit("delivery").alias("source"), "device_id"
    )
    return hw.unionByName(dl).unionByName(ao).distinct()


def partition_days(hardware: DataFrame, deliveries: DataFrame, app_opens: DataFrame) -> DataFrame:
    """Every date on which any of the three sources has a partition time."""
    return (
        hardware.select(day_of("partition_ts").alias("day"))
        .unionByName(deliveries.select(day_of("partition_ts").alias("day")))
        .unionByName(app_opens.select(day_of("partition_ts").alias("day")))
        .distinct()
    )


def _country_grid(days: DataFrame, countries: Sequence[str]) -> DataFrame:
    """Every (country, day) pair of the report, countries being parameters."""
    return days.select(F.explode(F.array(*[F.lit(c) for c in countries])).alias("country"), "day")


def daily_universe(audiences: DataFrame, country: str) -> DataFrame:
    """The v1 universe of each day for one country: ``day, device_id``."""
    return audiences.filter(F.col("country") == F.lit(country)).select("day", "device_id").distinct()


def universe_size_by_day(audiences: DataFrame, days: DataFrame, countries: Sequence[str]) -> DataFrame:
    """Per country and day: universe size and each source's device count."""
    a = audiences.filter(F.col("device_id").isNotNull())
    # One row per device and day with its source flags, then plain sums:
    # no multi-distinct expansion of the rows.
    per_device = a.groupBy("country", "day", "device_id").agg(
        *[F.max(F.when(F.col("source") == s, 1).otherwise(0)).alias(s) for s in SOURCES]
    )
    per_source = per_device.groupBy("country", "day").agg(
        F.count(F.lit(1)).alias("devices"), *[F.sum(s).alias(s) for s in SOURCES]
    )
    grid = _country_grid(days, countries)
    return grid.join(per_source, ["country", "day"], "left").select(
        "country", "day",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("devices", *SOURCES)],
    )


def approx_universe_size(
    audiences: DataFrame, days: DataFrame, countries: Sequence[str], rsd: float = 0.01
) -> DataFrame:
    """Per country and day, a HyperLogLog++ estimate of the universe size."""
    a = audiences.filter(F.col("device_id").isNotNull())
    est = a.groupBy("country", "day").agg(
        F.approx_count_distinct("device_id", rsd).cast("double").alias("devices_estimate")
    )
    grid = _country_grid(days, countries)
    return grid.join(est, ["country", "day"], "left").select(
        "country", "day", F.coalesce("devices_estimate", F.lit(0.0)).alias("devices_estimate")
    )


def universe_source_overlap(
    hardware: DataFrame,
    deliveries: DataFrame,
    app_opens: DataFrame,
    raw_map: DataFrame,
    dedup_map: DataFrame,
    start,
    end,
    country: str,
) -> DataFrame:
    """How many universe devices each combination of the three sources finds."""
    hw = A.hardware_device_audience(hardware, dedup_map, start, end, country, A.V1)
    dl = A.delivery_device_audience(deliveries, dedup_map, start, end, country)
    ao = A.app_open_device_audience(app_opens, raw_map, start, end, country, A.V1)
    tagged = (
        hw.select("device_id", F.lit("hardware").alias("source"))
        .unionByName(dl.select("device_id", F.lit("delivery").alias("source")))
        .unionByName(ao.select("device_id", F.lit("app_open").alias("source")))
        .filter(F.col("device_id").isNotNull())
    )
    flags = tagged.groupBy("device_id").agg(
        *[F.bool_or(F.col("source") == s).alias(f"in_{s}") for s in SOURCES]
    )
    return flags.groupBy("in_hardware", "in_delivery", "in_app_open").agg(
        F.count(F.lit(1)).alias("devices")
    )
