"""Jobs that tie app use to the ads seen before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adscope.operators import attribution as AT
from adscope.operators import lift as L
from adscope.plans.common import (
    DEFAULT_APP, DEFAULT_COUNTRY, DEFAULT_END, DEFAULT_START, prepare, write_table,
)
from adscope.plans.lift import EXPOSURES_IN_UNIVERSE_SQL, V1Inputs
from adscope.plans.usage import APP_USAGE_REPORT_SQL


def app_use_attribution(
    spark: SparkSession, base_dir: str, start=DEFAULT_START, end=DEFAULT_END,
    country: str = DEFAULT_COUNTRY, app_name: str = DEFAULT_APP,
) -> DataFrame:
    """Every use of the measured app with the last ad that its device saw before."""
    prepare(spark)
    v = V1Inputs(spark, base_dir, start, end, country, app_name)
    # Uses are on universe devices, so their devices' exposures are inside the universe too.
    return AT.last_exposure_before_use(v.usage, v.impressions)


def campaign_audience_export(
    spark: SparkSession, base_dir: str, start=DEFAULT_START, end=DEFAULT_END,
    country: str = DEFAULT_COUNTRY, app_name: str = DEFAULT_APP, root: str | None = None,
) -> DataFrame:
    """Job: each campaign's reached devices as two audiences, with and without app use.

    The table has a folder for each campaign and, within it, one for each
    audience, so either can be read alone.  A rerun replaces the audiences.
    """
    prepare(spark)
    v = V1Inputs(spark, base_dir, start, end, country, app_name)
    audiences = AT.campaign_audiences(L.exposures_in_universe(v.impressions, v.universe), v.converters)
    return write_table(
        audiences, "campaign_audience_export", base_dir, (start, end, country, app_name), root,
        partition_by=["campaign_id", "used_app"],
    )


def conversion_paths(
    spark: SparkSession, base_dir: str, start=DEFAULT_START, end=DEFAULT_END,
    country: str = DEFAULT_COUNTRY, app_name: str = DEFAULT_APP,
) -> DataFrame:
    """The sequences of campaigns that devices saw, with and without use of the measured app."""
    prepare(spark)
    v = V1Inputs(spark, base_dir, start, end, country, app_name)
    return AT.conversion_paths(L.exposures_in_universe(v.impressions, v.universe), v.usage)


# Reference SQL (DuckDB dialect) with the default parameters.
APP_USE_ATTRIBUTION_SQL = f"""
WITH uses AS ({APP_USAGE_REPORT_SQL}),
ads AS ({EXPOSURES_IN_UNIVERSE_SQL})
SELECT u.*, a.delivery_id, a.campaign_id, a.flight_id, a.creative_id, a.event_ts AS exposed_at
FROM uses u LEFT JOIN ads a ON a.device_id = u.device_id AND a.event_ts <= u.use_time
QUALIFY row_number() OVER (
  PARTITION BY u.device_id, u.use_time, u.session_minutes ORDER BY a.event_ts DESC NULLS LAST, a.delivery_id DESC) = 1
"""

CAMPAIGN_AUDIENCE_EXPORT_SQL = f"""
WITH ads AS ({EXPOSURES_IN_UNIVERSE_SQL})
SELECT campaign_id, device_id, device_id IN (SELECT device_id FROM ({APP_USAGE_REPORT_SQL})) AS used_app,
       count(*) AS impressions, max(event_ts) AS last_impression_at
FROM ads GROUP BY campaign_id, device_id
"""

CONVERSION_PATHS_SQL = f"""
WITH first AS (SELECT device_id, min(use_time) AS first_use FROM ({APP_USAGE_REPORT_SQL}) GROUP BY device_id),
seen AS (
  SELECT *, lag(campaign_id) OVER (PARTITION BY device_id ORDER BY event_ts, delivery_id) AS before
  FROM ({EXPOSURES_IN_UNIVERSE_SQL}) LEFT JOIN first USING (device_id) WHERE first_use IS NULL OR event_ts <= first_use
),
devices AS (
  SELECT device_id, any_value(first_use) IS NOT NULL AS used, count(*) AS n,
    string_agg(campaign_id, ' > ' ORDER BY event_ts, delivery_id) FILTER (WHERE campaign_id IS DISTINCT FROM before) AS path
  FROM seen GROUP BY device_id
)
SELECT path, count_if(used) AS converters, count_if(NOT used) AS others, CAST(sum(n) AS BIGINT) AS impressions
FROM devices GROUP BY path
"""
