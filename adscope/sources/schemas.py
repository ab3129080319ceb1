"""Declared schemas of the raw measurement tables.

Every job reads its inputs with one of these schemas instead of trusting
whatever a file says, so a file with a drifted column type fails at the scan
rather than deep inside a join.  All columns are nullable.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


DEVICE_MAP = _schema(
    ("hardware_id", S), ("hardware_token", S), ("ad_id", S), ("device_id", S)
)

HARDWARE_PINGS = _schema(
    ("hardware_token", S), ("reported_at", TS), ("model_code", S),
    ("partition_ts", TS), ("partition_country", S),
)

APP_OPENS = _schema(
    ("hardware_token", S), ("opened_at", TS), ("app_id", L),
    ("partition_ts", TS), ("partition_country", S),
)

APP_SESSIONS = _schema(
    ("hardware_token", S), ("app_id", L), ("start_ts", TS), ("end_ts", TS),
    ("country", S), ("partition_country", S), ("partition_ts", TS),
)

APP_CATALOG = _schema(
    ("app_id", L), ("app_name", S), ("app_category", S), ("app_genre", S)
)

OPPORTUNITIES = _schema(
    ("ticket", S), ("external_campaign_id", S), ("order_id", L),
    ("order_name", S), ("modified_at", TS),
)

SALES_ORDERS = _schema(
    ("order_id", L), ("order_name", S), ("order_start", T.DateType()),
    ("order_end", T.DateType()), ("time_zone", S), ("modified_at", TS),
)

CAMPAIGNS = _schema(
    ("campaign_id", L), ("campaign_name", S), ("campaign_start", TS),
    ("campaign_end", TS), ("rate_type", S), ("unit_cost", T.DecimalType(18, 4)),
    ("match_order_id", L), ("order_id", L), ("line_item_id", L),
)

FLIGHTS = _schema(
    ("flight_id", L), ("campaign_id", L), ("flight_name", S),
    ("flight_start", TS), ("flight_end", TS),
)

CREATIVES = _schema(("creative_id", L), ("creative_name", S))

AD_DELIVERIES = _schema(
    ("delivery_id", L), ("event_ts", TS), ("partition_ts", TS),
    ("type", T.IntegerType()), ("dropped", T.BooleanType()), ("exchange_id", L),
    ("seller_id", S), ("device_country", S), ("campaign_id", L),
    ("flight_id", L), ("creative_id", L),
    ("device_ids", T.ArrayType(S, True)), ("ad_ids", S),
)

TASK_LOG = _schema(
    ("run_id", S), ("seq", L), ("logged_at", TS), ("process_name", S),
    ("level", S), ("message", S), ("error_code", S), ("error_message", S),
)

WEBHOOK_ATTEMPTS = _schema(
    ("attempt_id", L), ("run_id", S), ("attempted_at", TS), ("status_code", S), ("error_message", S)
)

# Lines of the placement CSV files as they arrived, one record each.
PLACEMENT_LINES = _schema(("line_id", L), ("file_name", S), ("line", S))

# The placement-mapping CSV, in file column order.  Text fields hold at most
# PLACEMENT_TEXT_LIMIT characters.
PLACEMENT_MAPPING = _schema(
    ("request_id", L), ("line_item_name", S), ("camp_start", TS),
    ("camp_end", TS), ("campaign_name", S), ("campaign_id", L),
    ("flight_name", S), ("flight_id", L), ("creative_name", S),
    ("creative_id", L),
)
PLACEMENT_TEXT_LIMIT = 556

TABLES: dict[str, T.StructType] = {
    "device_map": DEVICE_MAP,
    "hardware_pings": HARDWARE_PINGS,
    "app_opens": APP_OPENS,
    "app_sessions": APP_SESSIONS,
    "app_catalog": APP_CATALOG,
    "opportunities": OPPORTUNITIES,
    "sales_orders": SALES_ORDERS,
    "campaigns": CAMPAIGNS,
    "flights": FLIGHTS,
    "creatives": CREATIVES,
    "ad_deliveries": AD_DELIVERIES,
    "task_log": TASK_LOG,
    "webhook_attempts": WEBHOOK_ATTEMPTS,
    "placement_mapping": PLACEMENT_LINES,
}
