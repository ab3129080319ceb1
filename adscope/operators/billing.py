"""What client orders owe for delivered impressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adscope.operators.campaigns import order_first_revision
from adscope.operators.delivery import cpm_cost, cpm_prices, impressions


def known_time_zone(name: str | Column) -> Column:
    """A time zone's name; UTC where it is null or no time zone has it."""
    zone = F.col(name) if isinstance(name, str) else name
    at = [F.lit(n) for n in (2000, 1, 1, 0, 0, 0)]
    return F.when(F.try_make_timestamp_ltz(*at, zone).isNotNull(), zone).otherwise("UTC")


def monthly_billing(deliveries: DataFrame, campaigns: DataFrame, sales_orders: DataFrame) -> DataFrame:
    """Impressions and cost of every order's CPM prices, by month of the order's time zone.

    Only campaigns that report the order to which they are matched are billed,
    and each of a campaign's prices counts fully.  The cost is rounded once per
    month.  Impressions are counted per campaign, time zone and month before
    they meet the prices.
    """
    zones = order_first_revision(sales_orders).select("order_id", known_time_zone("time_zone").alias("time_zone"))
    prices = cpm_prices(
        campaigns.filter(F.col("order_id") == F.col("match_order_id")), ["order_id", "line_item_id", "campaign_id"]
    ).join(zones, "order_id")
    local = F.convert_timezone(F.lit("UTC"), F.col("time_zone"), F.col("event_ts"))
    counted = (
        impressions(deliveries, ["campaign_id", "event_ts"])
        .join(prices.select("campaign_id", "time_zone").distinct(), "campaign_id")
        .groupBy("campaign_id", "time_zone", F.trunc(local, "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("impressions"))
    )
    return prices.join(counted, ["campaign_id", "time_zone"]).select(
        "order_id", "line_item_id", "campaign_id", "unit_cost", "month", "impressions", cpm_cost().alias("cost")
    )
