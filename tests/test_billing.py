"""Monthly bills of orders with odd time zones and prices."""

from decimal import Decimal

from adscope.operators import billing


def test_months_follow_the_orders_time_zone(spark):
    zones = ["America/New_York", "Asia/Kolkata", None, "no such zone", "UTC"]
    orders = spark.createDataFrame(
        [(i, None, None, None, zone, None) for i, zone in enumerate(zones)],
        "order_id long, order_name string, order_start timestamp_ntz, order_end timestamp_ntz, time_zone string, "
        "modified_at timestamp_ntz",
    )
    campaigns = spark.createDataFrame(
        [(i, i, i, None, " cpm ", Decimal("2.5")) for i in range(6)]
        + [(0, 0, 0, 7, "CPM", Decimal("0.1")), (1, 0, 0, 8, "CPM", Decimal("9")), (0, 0, 0, 9, "flat", Decimal("9"))],
        "order_id long, match_order_id long, campaign_id long, line_item_id long, rate_type string, unit_cost decimal(18,4)",
    )
    # 03:30 UTC is still the evening before in New York; 19:00 UTC is past midnight in Kolkata.
    times = ["2025-07-01 03:30:00", "2025-06-30 19:00:00", "2025-06-30 19:00:00"]
    deliveries = spark.createDataFrame(
        [(f"{c}-{k}", c, t, 1, None, ["d"]) for c in range(6) for k, t in enumerate(times)] * 2 + [("x", 0, times[0], 1, True, ["d"])],
        "delivery_id string, campaign_id long, t string, type int, dropped boolean, device_ids array<string>",
    ).selectExpr("*", "cast(t as timestamp_ntz) as event_ts")
    found = {
        (r.order_id, r.line_item_id, str(r.month)): (r.impressions, r.cost)
        for r in billing.monthly_billing(deliveries, campaigns, orders).collect()
    }
    june, july = "2025-06-01", "2025-07-01"
    want = {(0, None, june): (3, Decimal("0.0075")), (0, 7, june): (3, Decimal("0.0003")), (1, None, july): (3, Decimal("0.0075"))}
    for order in (2, 3, 4):
        want |= {(order, None, june): (2, Decimal("0.0050")), (order, None, july): (1, Decimal("0.0025"))}
    assert found == want
