"""Jobs over sales tickets, orders and campaign metadata."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from adscope.functions.columns import DEFAULT_PREFIX
from adscope.operators import campaigns as C
from adscope.plans.common import prepare, write_table
from adscope.sources.tables import Sources


@dataclass
class CampaignParts:
    """The intermediate tables of the campaign report, all carrying request_id."""

    requests: DataFrame
    orders: DataFrame
    rates: DataFrame

    def flights(self, src: Sources) -> DataFrame:
        return C.campaign_flights(src.flights, self.rates)

    def creatives(self, src: Sources) -> DataFrame:
        return C.delivered_creatives(src.ad_deliveries, self.rates, src.creatives)

    def campaign_ids(self) -> DataFrame:
        return C.campaign_ids_for_request(self.requests, self.orders, self.rates)


def campaign_parts(src: Sources, prefix: str = DEFAULT_PREFIX, request_ids=None) -> CampaignParts:
    requests = C.resolve_requests(src.opportunities, prefix, request_ids)
    return CampaignParts(
        requests=requests,
        orders=C.order_details(src.sales_orders, requests),
        rates=C.campaign_rates(src.campaigns, requests),
    )


def resolve_requests(spark: SparkSession, base_dir: str, prefix: str = DEFAULT_PREFIX,
                     request_ids=None) -> DataFrame:
    """Newest revision of each parsable request."""
    prepare(spark)
    return C.resolve_requests(Sources(spark, base_dir).opportunities, prefix, request_ids)


def ticket_parse_failures(spark: SparkSession, base_dir: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Opportunity rows whose ticket cannot yield a request number."""
    prepare(spark)
    return C.ticket_parse_failures(Sources(spark, base_dir).opportunities, prefix)


def order_details_for_requests(spark: SparkSession, base_dir: str,
                               prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Oldest revision of each order a resolved request points to."""
    prepare(spark)
    return campaign_parts(Sources(spark, base_dir), prefix).orders


def order_first_revision(spark: SparkSession, base_dir: str) -> DataFrame:
    """Oldest revision of every sales order."""
    prepare(spark)
    return C.order_first_revision(Sources(spark, base_dir).sales_orders)


def order_revision_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validity interval of every sales-order revision."""
    prepare(spark)
    return C.order_revision_history(Sources(spark, base_dir).sales_orders)


def campaign_rates(spark: SparkSession, base_dir: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Campaigns of each request's order with rate type, unit cost and dates."""
    prepare(spark)
    return campaign_parts(Sources(spark, base_dir), prefix).rates


def campaign_flights(spark: SparkSession, base_dir: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """All flights of each request's campaigns."""
    prepare(spark)
    src = Sources(spark, base_dir)
    return campaign_parts(src, prefix).flights(src)


def delivered_creatives(spark: SparkSession, base_dir: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Delivered campaign/flight/creative combinations within each request's span."""
    prepare(spark)
    src = Sources(spark, base_dir)
    return campaign_parts(src, prefix).creatives(src)


def campaign_ids_for_request(spark: SparkSession, base_dir: str,
                             prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Which campaigns belong to each request."""
    prepare(spark)
    return campaign_parts(Sources(spark, base_dir), prefix).campaign_ids()


def build_campaign_metadata(src: Sources, prefix: str = DEFAULT_PREFIX, request_ids=None) -> DataFrame:
    parts = campaign_parts(src, prefix, request_ids)
    return C.campaign_metadata(
        parts.requests, parts.orders, parts.rates, parts.flights(src), parts.creatives(src)
    )


def campaign_metadata_report(spark: SparkSession, base_dir: str, prefix: str = DEFAULT_PREFIX,
                             request_ids=None, root: str | None = None) -> DataFrame:
    """Job: the flat request/order/campaign/flight/creative report, written as a table.

    Inputs are read with declared schemas; the delivery scan is bounded by
    the requests' campaign spans.
    """
    prepare(spark)
    report = build_campaign_metadata(Sources(spark, base_dir), prefix, request_ids)
    return write_table(report, "campaign_metadata_report", base_dir, (prefix, request_ids), root)


# Reference SQL (DuckDB dialect) with the default parameters.
RESOLVE_REQUESTS_SQL = r"""
SELECT request_id, external_campaign_id, order_id, order_name FROM (
  SELECT *, row_number() OVER (
    PARTITION BY request_id
    ORDER BY modified_at DESC NULLS FIRST, order_id ASC NULLS LAST,
             external_campaign_id ASC NULLS LAST, order_name ASC NULLS LAST) AS rn
  FROM (
    SELECT TRY_CAST(regexp_extract(replace(ticket, 'REQ-', ''), '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT)
             AS request_id, *
    FROM opportunities
    WHERE regexp_matches(replace(ticket, 'REQ-', ''), '^\s*([+-]?[0-9]+)\s*$')
  ) WHERE request_id IS NOT NULL
) WHERE rn = 1
"""

TICKET_PARSE_FAILURES_SQL = r"""
SELECT ticket, external_campaign_id, order_id, order_name, modified_at,
       CASE WHEN ticket IS NULL THEN 'null ticket' ELSE 'unparsable' END AS reason
FROM opportunities
WHERE ticket IS NULL
   OR NOT regexp_matches(replace(ticket, 'REQ-', ''), '^\s*([+-]?[0-9]+)\s*$')
   OR TRY_CAST(regexp_extract(replace(ticket, 'REQ-', ''), '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) IS NULL
"""

ORDER_FIRST_REVISION_SQL = """
SELECT order_id, order_name, order_start, order_end, time_zone, modified_at FROM (
  SELECT *, row_number() OVER (
    PARTITION BY order_id
    ORDER BY modified_at ASC NULLS LAST, order_name ASC NULLS LAST, order_start ASC NULLS LAST,
             order_end ASC NULLS LAST, time_zone ASC NULLS LAST) AS rn
  FROM sales_orders
) WHERE rn = 1
"""

ORDER_DETAILS_FOR_REQUESTS_SQL = f"""
WITH r AS ({RESOLVE_REQUESTS_SQL})
SELECT order_id, order_name, order_start, order_end, time_zone FROM (
  SELECT *, row_number() OVER (
    PARTITION BY order_id
    ORDER BY modified_at ASC NULLS LAST, order_name ASC NULLS LAST, order_start ASC NULLS LAST,
             order_end ASC NULLS LAST, time_zone ASC NULLS LAST) AS rn
  FROM sales_orders WHERE order_id IN (SELECT order_id FROM r WHERE order_id IS NOT NULL)
) WHERE rn = 1
"""

ORDER_REVISION_HISTORY_SQL = """
WITH d AS (
  SELECT DISTINCT order_id, order_name, order_start, order_end, time_zone, modified_at
  FROM sales_orders WHERE order_id IS NOT NULL AND modified_at IS NOT NULL
)
SELECT order_id, order_name, order_start, order_end, time_zone, modified_at AS valid_from,
  (SELECT min(x.modified_at) FROM d x WHERE x.order_id = d.order_id AND x.modified_at > d.modified_at)
    AS valid_to,
  (SELECT min(x.modified_at) FROM d x WHERE x.order_id = d.order_id AND x.modified_at > d.modified_at)
    IS NULL AS is_current
FROM d
"""

CAMPAIGN_RATES_SQL = f"""
WITH r AS ({RESOLVE_REQUESTS_SQL})
SELECT DISTINCT r.request_id, c.order_id, c.line_item_id, c.campaign_id, c.campaign_name,
       c.rate_type, c.unit_cost, c.campaign_start, c.campaign_end
FROM r JOIN campaigns c ON c.match_order_id = r.order_id
"""

CAMPAIGN_FLIGHTS_SQL = f"""
WITH rates AS ({CAMPAIGN_RATES_SQL})
SELECT DISTINCT r.request_id, r.order_id, f.flight_id, f.flight_name, f.flight_start, f.flight_end
FROM rates r JOIN flights f ON f.campaign_id = r.campaign_id
"""

DELIVERED_CREATIVES_SQL = f"""
WITH rates AS ({CAMPAIGN_RATES_SQL}),
spans AS (
  SELECT request_id, min(campaign_start) AS lo, max(campaign_end) AS hi FROM rates GROUP BY request_id
),
hits AS (
  SELECT DISTINCT r.request_id, r.order_id, r.campaign_id, d.flight_id, d.creative_id
  FROM rates r JOIN spans s USING (request_id)
  JOIN ad_deliveries d ON d.campaign_id = r.campaign_id AND d.partition_ts BETWEEN s.lo AND s.hi
)
SELECT DISTINCT h.request_id, h.order_id, h.campaign_id, h.flight_id, h.creative_id, c.creative_name
FROM hits h JOIN creatives c ON c.creative_id = h.creative_id
"""

CAMPAIGN_IDS_FOR_REQUEST_SQL = f"""
WITH r AS ({RESOLVE_REQUESTS_SQL}),
o AS ({ORDER_DETAILS_FOR_REQUESTS_SQL}),
rates AS ({CAMPAIGN_RATES_SQL})
SELECT DISTINCT r.request_id, rates.campaign_id
FROM r JOIN o ON o.order_id = r.order_id
JOIN rates ON rates.request_id = r.request_id AND rates.order_id = r.order_id
"""

CAMPAIGN_METADATA_REPORT_SQL = f"""
WITH r AS ({RESOLVE_REQUESTS_SQL}),
o AS ({ORDER_DETAILS_FOR_REQUESTS_SQL}),
rates AS ({CAMPAIGN_RATES_SQL}),
fl AS ({CAMPAIGN_FLIGHTS_SQL}),
cr AS ({DELIVERED_CREATIVES_SQL})
SELECT DISTINCT r.request_id, r.external_campaign_id, r.order_id, r.order_name,
  o.order_start, o.order_end,
  rates.campaign_id, rates.campaign_name, rates.rate_type, rates.unit_cost,
  rates.campaign_start, rates.campaign_end,
  fl.flight_id, fl.flight_name, fl.flight_start, fl.flight_end,
  cr.creative_id, cr.creative_name
FROM r JOIN o ON o.order_id = r.order_id
JOIN rates ON rates.request_id = r.request_id AND rates.order_id = r.order_id
JOIN fl ON fl.request_id = r.request_id AND fl.order_id = r.order_id
JOIN cr ON cr.request_id = r.request_id AND cr.order_id = r.order_id
"""
