"""Delivery analytics over the whole delivery table.

Impressions are deliveries of type 1 that were not dropped (false or
unknown), one per delivery id: repeated deliveries are exact copies, so
keeping one per id is exact.  The device of an impression is the first
element of ``device_ids``.

Every aggregate runs as a partial aggregation before its shuffle, and
distinct counts are planned as a (group, device) aggregation, so a campaign
holding a third of all deliveries is still split across many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adscope.functions.columns import (
    OWNED_EXCHANGE_ID,
    OWNED_SELLER_ID,
    day_of,
    epoch_micros,
    first_device,
    is_impression,
    is_owned_inventory,
)

HOUR_MICROS = 3_600_000_000
DAY_MICROS = 24 * HOUR_MICROS
FREQUENCY_BUCKETS = 10


def impressions(
    deliveries: DataFrame, columns: Sequence[str] = ("campaign_id", "flight_id", "creative_id", "event_ts")
) -> DataFrame:
    """All impressions, one per delivery id: its ``columns`` and ``device_id``.

    Copies are equal, so distinct rows of the needed columns are one per id;
    Spark finds them by hashing, without sorting the table.
    """
    return deliveries.filter(is_impression()).select(
        "delivery_id", *columns, first_device().alias("device_id")
    ).distinct()


def daily_reach_frequency(deliveries: DataFrame) -> DataFrame:
    """Impressions, reach and frequency per campaign and day of event time."""
    imp = impressions(deliveries, ["campaign_id", "event_ts"]).select(
        "campaign_id", day_of("event_ts").alias("day"), "device_id"
    )
    return imp.groupBy("campaign_id", "day").agg(
        F.count(F.lit(1)).alias("impressions"),
        F.count_distinct("device_id").alias("reach"),
        F.count("device_id").alias("with_device"),
    ).select(
        "campaign_id", "day", "impressions", "reach",
        F.try_divide(F.col("with_device").cast("double"), F.col("reach").cast("double")).alias("frequency"),
    )


def cumulative_reach_by_day(deliveries: DataFrame) -> DataFrame:
    """Running distinct reach per campaign over every day of its impression span.

    Each device is reduced to its first day per campaign, so the running sum
    runs over one row per campaign and day, never per device.
    """
    imp = impressions(deliveries, ["campaign_id", "event_ts"]).select(
        "campaign_id", day_of("event_ts").alias("day"), "device_id"
    )
    first = (
        imp.filter(F.col("device_id").isNotNull())
        .groupBy("campaign_id", "device_id").agg(F.min("day").alias("day"))
        .groupBy("campaign_id", "day").agg(F.count(F.lit(1)).alias("new_devices"))
    )
    calendar = imp.groupBy("campaign_id").agg(F.min("day").alias("lo"), F.max("day").alias("hi")).select(
        "campaign_id", F.explode(F.sequence("lo", "hi")).alias("day")
    )
    w = Window.partitionBy("campaign_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (
        calendar.join(first, ["campaign_id", "day"], "left")
        .withColumn("new_devices", F.coalesce("new_devices", F.lit(0)).cast("long"))
        .withColumn("cumulative_reach", F.sum("new_devices").over(w).cast("long"))
        .select("campaign_id", "day", "new_devices", "cumulative_reach")
    )


def _per_device_counts(deliveries: DataFrame, *keys: str) -> DataFrame:
    columns = ["campaign_id", "event_ts"] if "day" in keys else ["campaign_id"]
    imp = impressions(deliveries, columns).filter(F.col("device_id").isNotNull())
    if "day" in keys:
        imp = imp.withColumn("day", day_of("event_ts"))
    return imp.groupBy(*keys, "device_id").agg(F.count(F.lit(1)).alias("n"))


def frequency_distribution(deliveries: DataFrame) -> DataFrame:
    """Devices per campaign by impressions received: '1'..'9' and '10+'."""
    n = _per_device_counts(deliveries, "campaign_id")
    bucket = F.when(F.col("n") >= FREQUENCY_BUCKETS, F.lit(f"{FREQUENCY_BUCKETS}+")).otherwise(
        F.col("n").cast("string")
    )
    return n.groupBy("campaign_id", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("devices"))


def frequency_cap_report(deliveries: DataFrame, cap: int = 3) -> DataFrame:
    """Per campaign and day, devices over a daily cap and the excess impressions."""
    if cap < 1:
        raise ValueError("cap must be at least 1")
    n = _per_device_counts(deliveries, "campaign_id", "day")
    over = F.col("n") > F.lit(cap)
    return (
        n.groupBy("campaign_id", "day").agg(
            F.count_if(over).alias("capped_devices"),
            F.sum(F.when(over, F.col("n") - F.lit(cap))).alias("excess_impressions"),
            F.max("n").alias("max_per_device"),
        )
        .filter(F.col("capped_devices") > 0)
        .select("campaign_id", "day", "capped_devices",
                F.col("excess_impressions").cast("long"), "max_per_device")
    )


def campaign_audience_overlap(deliveries: DataFrame) -> DataFrame:
    """Shared devices and Jaccard overlap for every pair of campaigns that share any.

    Deliveries shrink to distinct (campaign, device) pairs first; the pair
    counts are a self-join of that set on the device, which is an
    equi-join whose per-device fan-out is bounded by the number of campaigns.
    """
    cd = deliveries.filter(is_impression() & first_device().isNotNull()).select(
        "campaign_id", first_device().alias("device_id")
    ).distinct()
    a = cd.select(F.col("campaign_id").alias("campaign_a"), "device_id")
    b = cd.select(F.col("campaign_id").alias("campaign_b"), "device_id")
    shared = (
        a.join(b, "device_id")
        .filter(F.col("campaign_a") < F.col("campaign_b"))
        .groupBy("campaign_a", "campaign_b").agg(F.count(F.lit(1)).alias("shared_devices"))
    )
    reach = cd.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("reach"))
    ra = reach.select(F.col("campaign_id").alias("campaign_a"), F.col("reach").alias("reach_a"))
    rb = reach.select(F.col("campaign_id").alias("campaign_b"), F.col("reach").alias("reach_b"))
    return shared.join(ra, "campaign_a").join(rb, "campaign_b").select(
        "campaign_a", "campaign_b", "shared_devices", "reach_a", "reach_b",
        (F.col("shared_devices") / (F.col("reach_a") + F.col("reach_b") - F.col("shared_devices")))
        .cast("double").alias("jaccard"),
    )


def creative_rotation(deliveries: DataFrame) -> DataFrame:
    """Share of each campaign's impressions taken by each creative."""
    per = impressions(deliveries, ["campaign_id", "creative_id"]).groupBy("campaign_id", "creative_id").agg(
        F.count(F.lit(1)).alias("impressions")
    )
    totals = per.groupBy("campaign_id").agg(F.sum("impressions").alias("total"))
    return per.join(totals, "campaign_id").select(
        "campaign_id", "creative_id", "impressions",
        (F.col("impressions") / F.col("total")).cast("double").alias("share"),
    )


def seller_mix_by_campaign(
    deliveries: DataFrame, exchange_id: int = OWNED_EXCHANGE_ID, seller_id: str = OWNED_SELLER_ID
) -> DataFrame:
    """Type-1 deliveries per campaign, exchange and seller, flagging owned inventory."""
    d = deliveries.filter(F.col("type") == 1).select(
        "delivery_id", "campaign_id", "exchange_id", "seller_id"
    ).distinct()
    return d.groupBy("campaign_id", "exchange_id", "seller_id").agg(
        F.count(F.lit(1)).alias("impressions")
    ).withColumn(
        "owned", F.coalesce(is_owned_inventory(exchange_id, seller_id), F.lit(False))
    )


def _flight_spans(flights: DataFrame) -> DataFrame:
    """One span per (flight, campaign): earliest start, latest end, null end if any is open."""
    return flights.groupBy("flight_id", "campaign_id").agg(
        F.min("flight_start").alias("flight_start"),
        F.when(F.count_if(F.col("flight_end").isNull()) > 0, F.lit(None))
        .otherwise(F.max("flight_end")).alias("flight_end"),
    )


def campaign_pacing(deliveries: DataFrame, flights: DataFrame) -> DataFrame:
    """Daily impressions per campaign against its flight calendar."""
    imp = impressions(deliveries, ["campaign_id", "flight_id", "event_ts"]).select(
        "campaign_id", "flight_id", "event_ts", day_of("event_ts").alias("day")
    )
    f = flights.select("flight_id", "campaign_id", "flight_start", "flight_end").distinct()
    # Each (flight, campaign) carries its few distinct spans as an array, so
    # one left join decides whether an impression fell inside any of them.
    spans = f.groupBy("flight_id", "campaign_id").agg(
        F.collect_list(F.struct("flight_start", "flight_end")).alias("spans")
    )
    inside = F.exists(
        "spans",
        lambda sp: (F.col("event_ts") >= sp["flight_start"])
        & (sp["flight_end"].isNull() | (F.col("event_ts") <= sp["flight_end"])),
    )
    per_day = imp.join(spans, ["flight_id", "campaign_id"], "left").groupBy("campaign_id", "day").agg(
        F.count(F.lit(1)).alias("impressions"),
        F.count_if(F.coalesce(inside, F.lit(False))).alias("in_flight"),
    )
    days = per_day.select("campaign_id", "day")
    day_start = F.col("day").cast("timestamp_ntz")
    day_end = F.timestamp_add("MICROSECOND", F.lit(DAY_MICROS - 1), day_start)
    active = days.join(f.select("campaign_id", "flight_id", "flight_start", "flight_end"), "campaign_id").filter(
        (F.col("flight_start") <= day_end)
        & (F.col("flight_end").isNull() | (F.col("flight_end") >= day_start))
    ).groupBy("campaign_id", "day").agg(F.count_distinct("flight_id").alias("active_flights"))
    return per_day.join(active, ["campaign_id", "day"], "left").select(
        "campaign_id", "day", "impressions", "in_flight",
        F.coalesce("active_flights", F.lit(0)).cast("long").alias("active_flights"),
    )


def deliveries_outside_flight(
    deliveries: DataFrame, flights: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Deliveries whose event time breaks their flight or campaign dates.

    Reasons in order: 'no flight', 'before flight', 'after flight',
    'outside campaign'; the first that applies wins.
    """
    d = deliveries.select("delivery_id", "campaign_id", "flight_id", "event_ts").distinct()
    fs = _flight_spans(flights).withColumn("has_flight", F.lit(True))
    cs = campaigns.groupBy("campaign_id").agg(
        F.min("campaign_start").alias("c_lo"), F.max("campaign_end").alias("c_hi")
    )
    j = d.join(fs, ["flight_id", "campaign_id"], "left").join(cs, "campaign_id", "left")
    reason = (
        F.when(F.col("has_flight").isNull(), F.lit("no flight"))
        .when(F.col("event_ts") < F.col("flight_start"), F.lit("before flight"))
        .when(F.col("flight_end").isNotNull() & (F.col("event_ts") > F.col("flight_end")),
              F.lit("after flight"))
        .when((F.col("event_ts") < F.col("c_lo")) | (F.col("event_ts") > F.col("c_hi")),
              F.lit("outside campaign"))
    )
    return j.select("delivery_id", "campaign_id", "flight_id", "event_ts", reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def orphan_deliveries(
    deliveries: DataFrame, campaigns: DataFrame, flights: DataFrame, creatives: DataFrame
) -> DataFrame:
    """Deliveries referencing campaigns, flights or creatives missing from lookups."""
    d = deliveries.select("delivery_id", "campaign_id", "flight_id", "creative_id").distinct()

    def missing(kind: str, key: str, lookup: DataFrame) -> DataFrame:
        per_key = d.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        absent = per_key.join(lookup.select(key).distinct(), key, "left_anti")
        return absent.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("missing_rows"),
            F.count(F.lit(1)).alias("missing_keys"),
        ).select(F.lit(kind).alias("kind"), "missing_rows", "missing_keys")

    return (
        missing("campaign", "campaign_id", campaigns)
        .unionByName(missing("flight", "flight_id", flights))
        .unionByName(missing("creative", "creative_id", creatives))
    )


def duplicate_delivery_report(deliveries: DataFrame) -> DataFrame:
    """Delivery ids seen in two or more rows, with copy and partition counts."""
    return (
        deliveries.groupBy("delivery_id").agg(
            F.min("campaign_id").alias("campaign_id"),
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("partition_ts").alias("partitions"),
        )
        .filter(F.col("copies") >= 2)
        .select("delivery_id", "campaign_id", "copies", "partitions")
    )


def delivery_quality_summary(deliveries: DataFrame) -> DataFrame:
    """Daily counts of duplicates, drops, missing devices and late arrivals."""
    lag = epoch_micros("partition_ts") - epoch_micros("event_ts")
    return deliveries.groupBy(day_of("partition_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("delivery_id").alias("distinct_deliveries"),
        F.count_if(F.col("dropped").eqNullSafe(True)).alias("dropped"),
        F.count_if(F.col("dropped").isNull()).alias("dropped_unknown"),
        F.count_if(first_device().isNull()).alias("no_device"),
        F.count_if(F.col("ad_ids").isNull() | (F.col("ad_ids") == F.lit(""))).alias("no_ad_id"),
        F.count_if(lag > F.lit(HOUR_MICROS)).alias("late"),
    )


def late_arrival_profile(deliveries: DataFrame, sessions: DataFrame) -> DataFrame:
    """How late rows land after their event time, per source and event day."""

    def profile(df: DataFrame, source: str, event_col: str) -> DataFrame:
        lag = epoch_micros("partition_ts") - epoch_micros(event_col)
        return df.select(day_of(event_col).alias("day"), lag.alias("lag")).groupBy("day").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("lag") < HOUR_MICROS).alias("within_hour"),
            F.count_if(F.col("lag") < DAY_MICROS).alias("within_day"),
            F.count_if(F.col("lag") >= DAY_MICROS).alias("later"),
            F.floor(F.max("lag") / F.lit(HOUR_MICROS)).cast("long").alias("max_lag_hours"),
        ).select(F.lit(source).alias("source"), "day", "rows", "within_hour", "within_day",
                 "later", "max_lag_hours")

    # Rows sharing a delivery id are copies, so one row per id is the
    # distinct row set without hashing whole rows; sessions have no key.
    return profile(deliveries.dropDuplicates(["delivery_id"]), "delivery", "event_ts").unionByName(
        profile(sessions.distinct(), "session", "start_ts")
    )


def cpm_prices(campaigns: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct prices per thousand impressions: ``columns`` and ``unit_cost``."""
    return campaigns.filter(
        (F.upper(F.trim(F.col("rate_type"))) == F.lit("CPM")) & F.col("unit_cost").isNotNull()
    ).select(*columns, "unit_cost").distinct()


def cpm_cost() -> Column:
    """Cost of ``impressions`` at ``unit_cost`` a thousand, rounded to four places.

    Multiplying keeps all seven decimal places, so the cost is rounded once.
    """
    per_impression = F.col("unit_cost") * F.lit(Decimal("0.001"))
    return F.round(F.col("impressions").cast("decimal(15,0)") * per_impression, 4).cast("decimal(38,4)")


def campaign_delivered_cost(deliveries: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Impressions and their cost for each CPM-priced campaign line item."""
    per = impressions(deliveries, ["campaign_id"]).groupBy("campaign_id").agg(F.count(F.lit(1)).alias("impressions"))
    out = cpm_prices(campaigns, ["campaign_id", "line_item_id"]).join(per, "campaign_id", "left").withColumn(
        "impressions", F.coalesce("impressions", F.lit(0)).cast("long")
    )
    return out.select("campaign_id", "line_item_id", "unit_cost", "impressions", cpm_cost().alias("cost"))


def sampled_deliveries(deliveries: DataFrame, rate: float = 0.01, seed: int = 42) -> DataFrame:
    """A random sample of distinct delivery ids, each kept with probability ``rate``.

    The draw is a hash of the id and the seed, so the same seed and input
    give the same sample whatever the partitioning or retries.
    """
    if not 0.0 <= rate <= 1.0:
        raise ValueError("rate must lie in [0, 1]")
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("delivery_id")), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return (
        deliveries.filter(u < F.lit(rate))
        .select("delivery_id", "campaign_id", "event_ts", "type", "device_ids")
        .distinct()
    )
