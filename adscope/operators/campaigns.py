"""Campaign metadata: request -> order -> campaign -> flight -> creative.

A request is the numbered sales ticket a report is ordered under.  Its
newest ticket revision names a sales order; the order's oldest revision gives
the order dates; campaigns are matched to the order through their pricing
attributes; flights hang off campaigns; creatives are those actually
delivered within the request's campaign span.

Every step carries ``request_id``, so a run over many requests equals the
union of single-request runs.  All inputs except deliveries are small
dimensions; deliveries are reduced to distinct (campaign, flight, creative,
partition hour) keys before they meet the campaign list.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adscope.functions.columns import DEFAULT_PREFIX, request_number
from adscope.operators.revision import pick_revision

REQUEST_COLUMNS = ["request_id", "external_campaign_id", "order_id", "order_name"]
ORDER_COLUMNS = ["order_id", "order_name", "order_start", "order_end", "time_zone"]
RATE_COLUMNS = [
    "request_id", "order_id", "line_item_id", "campaign_id", "campaign_name",
    "rate_type", "unit_cost", "campaign_start", "campaign_end",
]
FLIGHT_COLUMNS = ["request_id", "order_id", "flight_id", "flight_name", "flight_start", "flight_end"]
CREATIVE_COLUMNS = ["request_id", "order_id", "campaign_id", "flight_id", "creative_id", "creative_name"]
REPORT_COLUMNS = [
    "request_id", "external_campaign_id", "order_id", "order_name",
    "order_start", "order_end",
    "campaign_id", "campaign_name", "rate_type", "unit_cost", "campaign_start", "campaign_end",
    "flight_id", "flight_name", "flight_start", "flight_end",
    "creative_id", "creative_name",
]

def request_order() -> list:
    """Newest ticket revision first, a null time counting as newest."""
    return [
        F.desc_nulls_first("modified_at"),
        F.asc_nulls_last("order_id"),
        F.asc_nulls_last("external_campaign_id"),
        F.asc_nulls_last("order_name"),
    ]


def order_revision_order() -> list:
    """Oldest order revision first, a null time counting as latest."""
    return [
        F.asc_nulls_last("modified_at"),
        F.asc_nulls_last("order_name"),
        F.asc_nulls_last("order_start"),
        F.asc_nulls_last("order_end"),
        F.asc_nulls_last("time_zone"),
    ]


def parse_tickets(opportunities: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Opportunities with ``request_id`` parsed from the ticket (null if it fails)."""
    return opportunities.withColumn("request_id", request_number("ticket", prefix))


def resolve_requests(
    opportunities: DataFrame,
    prefix: str = DEFAULT_PREFIX,
    request_ids: Iterable[int] | None = None,
) -> DataFrame:
    """The newest revision of each parsable request.

    Unparsable or null tickets are skipped, never failing the job.  With
    ``request_ids`` only those requests are kept; the result equals the full
    run filtered to them.
    """
    parsed = parse_tickets(opportunities, prefix).filter(F.col("request_id").isNotNull())
    if request_ids is not None:
        parsed = parsed.filter(F.col("request_id").isin([int(r) for r in request_ids]))
    return pick_revision(
        parsed.select(*REQUEST_COLUMNS, "modified_at"), ["request_id"], request_order()
    ).select(*REQUEST_COLUMNS)


def ticket_parse_failures(opportunities: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Every opportunity row whose ticket is null or does not parse."""
    parsed = parse_tickets(opportunities, prefix)
    return parsed.filter(F.col("request_id").isNull()).select(
        "ticket", "external_campaign_id", "order_id", "order_name", "modified_at",
        F.when(F.col("ticket").isNull(), F.lit("null ticket"))
        .otherwise(F.lit("unparsable")).alias("reason"),
    )


def order_first_revision(sales_orders: DataFrame) -> DataFrame:
    """The oldest revision of every sales order, all six columns."""
    return pick_revision(
        sales_orders.select(*ORDER_COLUMNS, "modified_at"), ["order_id"], order_revision_order()
    )


def order_details(sales_orders: DataFrame, requests: DataFrame) -> DataFrame:
    """The oldest revision of each order that a resolved request points to.

    The semi join runs before the window, so only requested orders are ranked.
    """
    wanted = requests.select("order_id").filter(F.col("order_id").isNotNull()).distinct()
    so = sales_orders.join(wanted, "order_id", "left_semi")
    return order_first_revision(so).select(*ORDER_COLUMNS)


def order_revision_history(sales_orders: DataFrame) -> DataFrame:
    """Validity interval of every distinct order revision.

    ``valid_to`` is the next greater revision time of the same order.  It is
    found in two small windows rather than one per order: the next time
    within the same order and day, else the first time of the order's next
    day with revisions.  An order with a third of all revisions is thus
    spread over one task per day, and the per-order window only sees one
    row per day.
    """
    rows = sales_orders.filter(
        F.col("order_id").isNotNull() & F.col("modified_at").isNotNull()
    ).select(*ORDER_COLUMNS, "modified_at").distinct()
    times = rows.select("order_id", "modified_at").distinct().withColumn(
        "day", F.to_date("modified_at")
    )
    within_day = Window.partitionBy("order_id", "day").orderBy("modified_at")
    next_in_day = times.withColumn("next_in_day", F.lead("modified_at").over(within_day))
    days = times.groupBy("order_id", "day").agg(F.min("modified_at").alias("first_of_day"))
    by_day = Window.partitionBy("order_id").orderBy("day")
    next_day = days.withColumn("next_day_first", F.lead("first_of_day").over(by_day)).select(
        "order_id", "day", "next_day_first"
    )
    nxt = next_in_day.join(next_day, ["order_id", "day"]).select(
        "order_id", "modified_at",
        F.coalesce("next_in_day", "next_day_first").alias("valid_to"),
    )
    return rows.join(nxt, ["order_id", "modified_at"]).select(
        *ORDER_COLUMNS,
        F.col("modified_at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def campaign_rates(campaigns: DataFrame, requests: DataFrame) -> DataFrame:
    """Campaigns whose attributes match each request's order, with pricing.

    The output ``order_id`` is the campaign's own reported order, which may
    differ from the matched one.
    """
    r = requests.select("request_id", F.col("order_id").alias("match_order_id")).filter(
        F.col("match_order_id").isNotNull()
    )
    return campaigns.join(r, "match_order_id").select(*RATE_COLUMNS).distinct()


def campaign_flights(flights: DataFrame, rates: DataFrame) -> DataFrame:
    """All flights of each request's campaigns, delivered or not."""
    c = rates.select("request_id", "order_id", "campaign_id").distinct()
    return flights.join(c, "campaign_id").select(*FLIGHT_COLUMNS).distinct()


def request_spans(rates: DataFrame) -> DataFrame:
    """One time span per request: earliest campaign start to latest end."""
    return (
        rates.groupBy("request_id")
        .agg(F.min("campaign_start").alias("lo"), F.max("campaign_end").alias("hi"))
        .filter(F.col("lo").isNotNull() & F.col("hi").isNotNull())
    )


def delivered_creatives(deliveries: DataFrame, rates: DataFrame, creatives: DataFrame) -> DataFrame:
    """Campaign, flight and creative combinations delivered within each
    request's campaign span, with creative names.

    The delivery scan is bounded by the overall span of all requests (a
    scalar subquery, which prunes partitions on a partitioned table); the
    per-request span is applied after deliveries shrink to distinct
    (campaign, flight, creative, partition time) keys.
    """
    spans = request_spans(rates)
    campaigns = rates.select("request_id", "order_id", "campaign_id").distinct().join(spans, "request_id")
    lo = spans.select(F.min("lo")).scalar()
    hi = spans.select(F.max("hi")).scalar()
    keys = (
        deliveries.filter((F.col("partition_ts") >= lo) & (F.col("partition_ts") <= hi))
        .select("campaign_id", "flight_id", "creative_id", "partition_ts")
        .distinct()
    )
    hits = keys.join(campaigns, "campaign_id").filter(
        F.col("partition_ts").between(F.col("lo"), F.col("hi"))
    ).select("request_id", "order_id", "campaign_id", "flight_id", "creative_id").distinct()
    names = creatives.select("creative_id", "creative_name").distinct()
    return hits.join(names, "creative_id").select(*CREATIVE_COLUMNS).distinct()


def campaign_ids_for_request(requests: DataFrame, orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Campaigns of each request whose reported order is the request's order,
    for requests whose order has details."""
    r = requests.select("request_id", "order_id").join(
        orders.select("order_id").distinct(), "order_id", "left_semi"
    )
    return r.join(rates.select("request_id", "order_id", "campaign_id"), ["request_id", "order_id"]).select(
        "request_id", "campaign_id"
    ).distinct()


def campaign_metadata(
    requests: DataFrame,
    orders: DataFrame,
    rates: DataFrame,
    flights: DataFrame,
    creatives: DataFrame,
) -> DataFrame:
    """The flat request/order/campaign/flight/creative report.

    Parts join on (request, order) only, so rows are every campaign x flight
    x creative of the order, including pairs that never ran together; a
    request missing any part has no rows.  ``creatives`` is the output of
    :func:`delivered_creatives`.
    """
    keys = ["request_id", "order_id"]
    return (
        requests.select(*REQUEST_COLUMNS)
        .join(orders.select("order_id", "order_start", "order_end"), "order_id")
        .join(rates.select(*keys, "campaign_id", "campaign_name", "rate_type", "unit_cost",
                           "campaign_start", "campaign_end"), keys)
        .join(flights.select(*keys, "flight_id", "flight_name", "flight_start", "flight_end"), keys)
        .join(creatives.select(*keys, "creative_id", "creative_name"), keys)
        .select(*REPORT_COLUMNS)
        .distinct()
    )
