"""Delivery under the names that clients give their placements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adscope.functions.columns import day_of
from adscope.operators.delivery import impressions

PLACEMENT = ["campaign_id", "flight_id", "creative_id"]


def placement_delivery(mapping: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Impressions and reach of each client's line item, over all its placements.

    A line item is a ``(request_id, line_item_name)`` of ``mapping``, null names
    included; its placements are the different triples of ids on its lines.  A
    delivery that two line items map counts in both.  Impressions are counted
    by placement and device before they meet the names.
    """
    # A struct groups and joins null names like any other value.
    item = F.struct("request_id", "line_item_name").alias("item")
    named = mapping.select(item, *PLACEMENT).distinct()
    counted = impressions(deliveries, [*PLACEMENT, "event_ts"]).groupBy(*PLACEMENT, "device_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("event_ts").alias("first"), F.max("event_ts").alias("last")
    )
    shown = (
        counted.join(named.dropna(subset=PLACEMENT), PLACEMENT)
        .groupBy("item", "device_id").agg(F.sum("n").alias("n"), F.min("first").alias("first"), F.max("last").alias("last"))
        .groupBy("item").agg(
            F.sum("n").alias("impressions"), F.count("device_id").alias("reach"),
            day_of(F.min("first")).alias("first_day"), day_of(F.max("last")).alias("last_day"),
        )
    )
    complete = F.col("campaign_id").isNotNull() & F.col("flight_id").isNotNull() & F.col("creative_id").isNotNull()
    items = named.groupBy("item").agg(F.count_if(complete).alias("placements"))
    return items.join(shown, items["item"].eqNullSafe(shown["item"]), "left").select(
        items["item"]["request_id"].alias("request_id"), items["item"]["line_item_name"].alias("line_item_name"), "placements",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("impressions", "reach")], "first_day", "last_day",
    )


def reconcile_placements(mapping: DataFrame, campaign_ids: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Each request's placements that a client mapped, that were delivered, or both.

    ``campaign_ids`` has the requests' own campaigns, whose deliveries are
    expected to be mapped; ``ordered`` tells whether a placement's campaign is
    one of them.  A delivery without a flight or creative is a placement too,
    which no client can map.  ``impressions`` counts all of the placement.
    """
    keys = ["request_id", *PLACEMENT]
    counted = impressions(deliveries, PLACEMENT).groupBy(*PLACEMENT).agg(F.count(F.lit(1)).alias("n"))
    mapped = mapping.select(*keys).dropna().distinct()
    expected = campaign_ids.select("request_id", "campaign_id").distinct()
    return (
        expected.join(counted, "campaign_id").select(*keys, F.lit(False).alias("mapped"), F.lit(True).alias("ordered"), "n")
        .unionByName(
            mapped.join(counted, PLACEMENT, "left")
            .join(expected.withColumn("ordered", F.lit(True)), ["request_id", "campaign_id"], "left")
            .select(*keys, F.lit(True).alias("mapped"), F.coalesce("ordered", F.lit(False)).alias("ordered"), "n")
        )
        .groupBy(*keys).agg(
            F.bool_or("mapped").alias("mapped"), F.bool_or("ordered").alias("ordered"),
            F.coalesce(F.max("n"), F.lit(0)).cast("long").alias("impressions"),
        )
    )
