"""Exposures inside the universe, audience counts and conversion lift.

Lift compares the conversion rate of exposed devices with that of the rest
of the universe:

    frequency                 = impressions / reach
    exposed_conversion_rate   = exposed_converters / reach
    unexposed_audience        = total_universe - reach
    unexposed_converters      = total_converters - exposed_converters
    unexposed_conversion_rate = unexposed_converters / unexposed_audience
    lift                      = exposed_conversion_rate / unexposed_conversion_rate - 1

A zero or null divisor gives null, so one empty group cannot fail a report.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adscope.functions.columns import first_device, in_period, is_impression
from adscope.operators.audiences import restrict_to_universe

EXPOSURE_COLUMNS = ["delivery_id", "campaign_id", "flight_id", "creative_id", "event_ts", "device_id"]
# A standard normal value lies within this distance of zero in 95 of 100 cases.
NORMAL_95 = 1.959964
FALSE_FINDS = 0.05
LIFT_COLUMNS = [
    "impressions", "reach", "frequency", "exposed_converters", "exposed_conversion_rate",
    "unexposed_audience", "unexposed_converters", "unexposed_conversion_rate", "lift",
]


def period_impressions(deliveries: DataFrame, start, end, country: str) -> DataFrame:
    """Impressions of a period and device country, one row per delivery id.

    Repeated deliveries are exact copies, so distinct rows are one per id.
    Inventory is not tested.
    """
    return (
        deliveries.filter(
            in_period("partition_ts", start, end)
            & is_impression()
            & (F.col("device_country") == F.lit(country))
        )
        .select(
            "delivery_id", "campaign_id", "flight_id", "creative_id", "event_ts",
            first_device().alias("device_id"),
        )
        .distinct()
    )


def exposures_in_universe(impressions: DataFrame, universe: DataFrame) -> DataFrame:
    """Impressions whose device is in the universe; a null device never matches."""
    return restrict_to_universe(impressions.select(*EXPOSURE_COLUMNS), universe)


def _ratio(num: str, den: str) -> F.Column:
    return F.try_divide(F.col(num).cast("double"), F.col(den).cast("double"))


def audience_counts(
    impressions: DataFrame,
    universe: DataFrame,
    converters: DataFrame,
    by: Sequence[str] = ("campaign_id",),
) -> DataFrame:
    """The five counts the lift formulas need, per ``by`` group.

    ``impressions`` are the period's impressions before the universe
    restriction: every group with one gets a row.  Impressions, reach and
    exposed converters count inside the universe; universe and converter
    totals are shared by all groups.  ``converters`` holds ``device_id``.
    """
    by = list(by)
    # Impressions per group and device first: the groups and the universe
    # restriction both read this aggregate, and the device-sized semi join
    # sees one row per group and device instead of one per impression.
    per_device_all = impressions.groupBy(*by, "device_id").agg(F.count(F.lit(1)).alias("n"))
    groups = per_device_all.select(*by).distinct()
    per_device = restrict_to_universe(per_device_all, universe)
    conv = converters.select("device_id").filter(F.col("device_id").isNotNull()).distinct()
    flagged = per_device.join(
        conv.withColumn("is_converter", F.lit(True)), "device_id", "left"
    )
    per_group = flagged.groupBy(*by).agg(
        F.sum("n").alias("impressions"),
        F.count(F.lit(1)).alias("reach"),
        F.count_if(F.col("is_converter").isNotNull()).alias("exposed_converters"),
    )
    total_universe = universe.filter(F.col("device_id").isNotNull()).agg(
        F.count_distinct("device_id")
    ).scalar()
    total_converters = conv.agg(F.count(F.lit(1))).scalar()
    return groups.join(per_group, by, "left").select(
        *by,
        total_universe.cast("long").alias("total_universe"),
        total_converters.cast("long").alias("total_converters"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("impressions", "reach", "exposed_converters")],
    )


def lift_from_counts(counts: DataFrame, keys: Sequence[str] = ("campaign_id",)) -> DataFrame:
    """Reach, frequency, conversion rates and lift from the five counts."""
    c = (
        counts.withColumn("frequency", _ratio("impressions", "reach"))
        .withColumn("exposed_conversion_rate", _ratio("exposed_converters", "reach"))
        .withColumn("unexposed_audience", F.col("total_universe") - F.col("reach"))
        .withColumn("unexposed_converters", F.col("total_converters") - F.col("exposed_converters"))
        .withColumn("unexposed_conversion_rate", _ratio("unexposed_converters", "unexposed_audience"))
        .withColumn(
            "lift",
            F.try_divide(F.col("exposed_conversion_rate"), F.col("unexposed_conversion_rate"))
            - F.lit(1.0),
        )
    )
    return c.select(*keys, *LIFT_COLUMNS)


def _beyond(z: pd.Series) -> pd.Series:
    """Chance that a standard normal value is at least as far from zero as ``z``."""
    return z.map(lambda x: math.erfc(abs(x) / math.sqrt(2)), na_action="ignore")


def lift_significance(report: DataFrame, keys: Sequence[str] = ("campaign_id",)) -> DataFrame:
    """Which lifts of a lift report are more than chance, with a range for each.

    Exposed and unexposed conversion rates are compared by a two-proportion
    test.  With many campaigns some look significant by luck, so the share of
    false finds among the significant ones is held to ``FALSE_FINDS``.  That
    step ranks one row for each campaign in a single task.
    """
    n, x, m, y = (F.col(c).cast("double") for c in ("reach", "exposed_converters", "unexposed_audience", "unexposed_converters"))
    rate = F.try_divide(x + y, n + m)
    deviation = F.sqrt(rate * (1 - rate) * (F.try_divide(F.lit(1.0), n) + F.try_divide(F.lit(1.0), m)))
    z = F.try_divide(F.try_divide(x, n) - F.try_divide(y, m), deviation)
    spread = NORMAL_95 * F.sqrt(sum(sign * F.try_divide(F.lit(1.0), c) for sign, c in ((1, x), (-1, n), (1, y), (-1, m))))
    by_p = Window.orderBy("p_value")
    at_least = by_p.rangeBetween(Window.currentRow, Window.unboundedFollowing)
    tested = (
        report.withColumn("p_value", F.pandas_udf(_beyond, "double")(z))
        .withColumn("p_value", F.when(F.col("p_value") < 1e-12, 0.0).otherwise(F.col("p_value")))
        .withColumn("tests", F.count("p_value").over(Window.partitionBy()))
        .withColumn("adjusted", F.col("p_value") * F.col("tests") / F.count("p_value").over(by_p))
        .withColumn("adjusted_p_value", F.when(F.col("p_value").isNotNull(), F.least(F.lit(1.0), F.min("adjusted").over(at_least))))
    )
    return tested.select(
        *keys, "lift", ((1 + F.col("lift")) * F.exp(-spread) - 1).alias("lift_low"),
        ((1 + F.col("lift")) * F.exp(spread) - 1).alias("lift_high"), "p_value", "adjusted_p_value",
        (F.col("adjusted_p_value") <= FALSE_FINDS).alias("significant"),
    )


def exposed_app_minutes(
    impressions: DataFrame, universe: DataFrame, usage: DataFrame,
    by: Sequence[str] = ("campaign_id",),
) -> DataFrame:
    """Viewing minutes of exposed against unexposed universe devices, per group.

    ``usage`` holds ``device_id, session_minutes`` rows of universe devices.
    """
    by = list(by)
    pairs = impressions.select(*by, "device_id").distinct()
    groups = pairs.select(*by).distinct()
    exposed = restrict_to_universe(pairs, universe)
    minutes = usage.groupBy("device_id").agg(F.sum("session_minutes").alias("minutes"))
    per_group = exposed.join(minutes, "device_id", "left").groupBy(*by).agg(
        F.count(F.lit(1)).alias("exposed_devices"),
        F.coalesce(F.sum("minutes"), F.lit(0)).alias("exposed_minutes"),
    )
    universe_devices = universe.filter(F.col("device_id").isNotNull()).agg(
        F.count_distinct("device_id")
    ).scalar()
    total_minutes = minutes.agg(F.coalesce(F.sum("minutes"), F.lit(0))).scalar()
    out = groups.join(per_group, by, "left").withColumns(
        {"universe_devices": universe_devices, "total_minutes": total_minutes}
    ).select(
        *by,
        F.coalesce("exposed_devices", F.lit(0)).cast("long").alias("exposed_devices"),
        F.coalesce("exposed_minutes", F.lit(0)).cast("long").alias("exposed_minutes"),
        (F.col("universe_devices") - F.coalesce("exposed_devices", F.lit(0))).cast("long")
        .alias("unexposed_devices"),
        (F.col("total_minutes") - F.coalesce("exposed_minutes", F.lit(0))).cast("long")
        .alias("unexposed_minutes"),
    )
    return out.select(
        *by, "exposed_devices", "exposed_minutes",
        _ratio("exposed_minutes", "exposed_devices").alias("minutes_per_exposed"),
        "unexposed_devices", "unexposed_minutes",
        _ratio("unexposed_minutes", "unexposed_devices").alias("minutes_per_unexposed"),
    )
