"""Jobs that bill client orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adscope.operators import billing as B
from adscope.plans.campaigns import ORDER_FIRST_REVISION_SQL
from adscope.plans.common import prepare, write_table
from adscope.sources.tables import Sources


def order_monthly_billing(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Job: what each order owes per line item and month, written as a table.

    Months begin at midnight in the order's own time zone, so an impression of
    the last evening of a month is billed in the month that the client sees.
    """
    prepare(spark)
    src = Sources(spark, base_dir)
    bills = B.monthly_billing(src.ad_deliveries, src.campaigns, src.sales_orders)
    return write_table(bills, "order_monthly_billing", base_dir, root=root)


# Reference SQL (DuckDB dialect).
ORDER_MONTHLY_BILLING_SQL = f"""
WITH zones AS (
  SELECT order_id, CASE WHEN time_zone IN (SELECT name FROM pg_timezone_names()) THEN time_zone ELSE 'UTC' END AS zone
  FROM ({ORDER_FIRST_REVISION_SQL})
),
prices AS (
  SELECT DISTINCT order_id, line_item_id, campaign_id, unit_cost FROM campaigns
  WHERE order_id = match_order_id AND upper(trim(rate_type)) = 'CPM' AND unit_cost IS NOT NULL
),
imp AS (
  SELECT DISTINCT delivery_id, campaign_id, event_ts FROM ad_deliveries WHERE type = 1 AND dropped IS DISTINCT FROM TRUE
)
SELECT order_id, line_item_id, campaign_id, unit_cost,
  CAST(date_trunc('month', timezone(zone, timezone('UTC', event_ts))) AS DATE) AS month, count(*) AS impressions,
  CAST(round(CAST(count(*) AS DECIMAL(15, 0)) * unit_cost * CAST(0.001 AS DECIMAL(4, 3)), 4) AS DECIMAL(38, 4)) AS cost
FROM prices JOIN zones USING (order_id) JOIN imp USING (campaign_id)
GROUP BY order_id, line_item_id, campaign_id, unit_cost, month
"""
