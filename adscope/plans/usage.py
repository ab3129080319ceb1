"""Jobs over app sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adscope.operators import usage as U
from adscope.plans.common import (
    DEFAULT_APP, DEFAULT_COUNTRY, DEFAULT_END, DEFAULT_START, prepare, write_table,
)
from adscope.plans.universe import (
    DEDUP_IDENTITY_MAP_SQL, DEVICE_UNIVERSE_V1_SQL, build_universe_v1, current_identity_map,
)
from adscope.sources.tables import Sources


def build_app_usage(
    src: Sources, start, end, country: str, app_name: str,
    universe: DataFrame | None = None, dedup_map: DataFrame | None = None,
) -> DataFrame:
    """Qualifying sessions of one app on v1-universe devices, lazily."""
    dedup = dedup_map if dedup_map is not None else current_identity_map(src)
    if universe is None:
        universe = build_universe_v1(src, start, end, country, dedup)
    return U.app_usage(
        src.app_sessions, src.app_catalog, dedup, universe, app_name, start, end, country
    )


def app_usage_report(
    spark: SparkSession, base_dir: str, start=DEFAULT_START, end=DEFAULT_END,
    country: str = DEFAULT_COUNTRY, app_name: str = DEFAULT_APP, root: str | None = None,
) -> DataFrame:
    """Job: sessions over sixty seconds of one app on universe devices.

    Builds the v1 universe for the same period and country, writes it, then
    writes the usage rows as a table.
    """
    prepare(spark)
    src = Sources(spark, base_dir)
    dedup = current_identity_map(src)
    universe = write_table(
        build_universe_v1(src, start, end, country, dedup), "device_universe_v1", base_dir,
        (start, end, country), root,
    )
    usage = build_app_usage(src, start, end, country, app_name, universe, dedup)
    return write_table(usage, "app_usage_report", base_dir, (start, end, country, app_name), root)


def app_daily_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily viewing minutes and devices per app name and country."""
    prepare(spark)
    src = Sources(spark, base_dir)
    return U.app_daily_usage(src.app_sessions, src.app_catalog, current_identity_map(src))


def top_apps_by_devices(spark: SparkSession, base_dir: str, top: int = 10) -> DataFrame:
    """The ten app names with the most distinct viewing devices per country."""
    prepare(spark)
    src = Sources(spark, base_dir)
    return U.top_apps_by_devices(
        src.app_sessions, src.app_catalog, current_identity_map(src), top
    )


def session_length_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Session-length distribution per app name, broken sessions included."""
    prepare(spark)
    src = Sources(spark, base_dir)
    return U.session_length_histogram(src.app_sessions, src.app_catalog)


def device_viewing_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Viewing time of every device and day, overlapping sessions counted once."""
    prepare(spark)
    src = Sources(spark, base_dir)
    return U.device_viewing_time(src.app_sessions, current_identity_map(src))


def app_category_audiences(
    spark: SparkSession, base_dir: str, start=DEFAULT_START, end=DEFAULT_END,
    country: str = DEFAULT_COUNTRY, root: str | None = None,
) -> DataFrame:
    """Job: an audience for each app category, of the universe devices that view it.

    The table has a folder for each category, so that a campaign's audience can
    be read alone.  A rerun replaces the audiences.
    """
    prepare(spark)
    src = Sources(spark, base_dir)
    dedup = current_identity_map(src)
    audiences = U.category_audiences(
        src.app_sessions, src.app_catalog, dedup, build_universe_v1(src, start, end, country, dedup), start, end, country
    )
    written = write_table(
        audiences, "app_category_audiences", base_dir, (start, end, country), root, partition_by=["app_category"]
    )
    # A folder's name cannot tell an empty category from none, and there are no rows without one.
    return written.withColumn("app_category", F.coalesce("app_category", F.lit("")))


# Reference SQL (DuckDB dialect) with the default parameters.
APP_USAGE_REPORT_SQL = f"""
WITH dedup AS ({DEDUP_IDENTITY_MAP_SQL}),
universe AS ({DEVICE_UNIVERSE_V1_SQL})
SELECT DISTINCT m.device_id, s.start_ts AS use_time,
       date_diff('minute', s.start_ts, s.end_ts) AS session_minutes
FROM app_sessions s
JOIN app_catalog c ON c.app_id = s.app_id
JOIN dedup m ON m.hardware_token = s.hardware_token
JOIN universe u ON u.device_id = m.device_id
WHERE c.app_name = 'Harbor Lumen'
  AND (s.country = 'US' OR s.partition_country = 'US')
  AND s.end_ts IS NOT NULL
  AND date_diff('second', s.start_ts, s.end_ts) > 60
  AND s.partition_ts BETWEEN TIMESTAMP '2025-06-14 00:00:00' AND TIMESTAMP '2025-06-20 23:59:59'
"""

APP_DAILY_USAGE_SQL = f"""
WITH dedup AS ({DEDUP_IDENTITY_MAP_SQL}),
s AS (
  SELECT CAST(x.start_ts AS DATE) AS day, c.app_name, x.partition_country, x.hardware_token,
         date_diff('minute', x.start_ts, x.end_ts) AS minutes
  FROM (SELECT DISTINCT * FROM app_sessions) x JOIN app_catalog c ON c.app_id = x.app_id
  WHERE x.end_ts IS NOT NULL AND date_diff('second', x.start_ts, x.end_ts) > 60
),
dev AS (
  SELECT s.day, s.app_name, s.partition_country, count(DISTINCT m.device_id) AS devices
  FROM s JOIN dedup m ON m.hardware_token = s.hardware_token
  GROUP BY ALL
)
SELECT s.day, s.app_name, s.partition_country, count(*) AS sessions,
       CAST(sum(s.minutes) AS BIGINT) AS minutes,
       COALESCE(max(dev.devices), 0) AS devices,
       count(DISTINCT s.hardware_token) AS tokens
FROM s LEFT JOIN dev USING (day, app_name, partition_country)
GROUP BY s.day, s.app_name, s.partition_country
"""

TOP_APPS_BY_DEVICES_SQL = f"""
WITH dedup AS ({DEDUP_IDENTITY_MAP_SQL}),
per AS (
  SELECT s.partition_country, c.app_name, count(DISTINCT m.device_id) AS devices
  FROM app_sessions s JOIN app_catalog c ON c.app_id = s.app_id
  JOIN dedup m ON m.hardware_token = s.hardware_token
  WHERE s.end_ts IS NOT NULL AND date_diff('second', s.start_ts, s.end_ts) > 60
    AND m.device_id IS NOT NULL
  GROUP BY ALL
)
SELECT partition_country, CAST(rank AS INTEGER) AS rank, app_name, devices FROM (
  SELECT *, row_number() OVER (PARTITION BY partition_country ORDER BY devices DESC, app_name) AS rank
  FROM per
) WHERE rank <= 10
"""

SESSION_LENGTH_HISTOGRAM_SQL = """
SELECT c.app_name,
  CASE WHEN s.end_ts IS NULL THEN 'no end'
       WHEN s.end_ts < s.start_ts THEN 'negative'
       WHEN date_diff('second', s.start_ts, s.end_ts) <= 60 THEN '0-60'
       WHEN date_diff('second', s.start_ts, s.end_ts) <= 300 THEN '61-300'
       WHEN date_diff('second', s.start_ts, s.end_ts) <= 1800 THEN '301-1800'
       WHEN date_diff('second', s.start_ts, s.end_ts) <= 7200 THEN '1801-7200'
       WHEN date_diff('second', s.start_ts, s.end_ts) <= 86400 THEN '7201-86400'
       ELSE 'over 86400' END AS bucket,
  count(*) AS sessions
FROM (SELECT DISTINCT * FROM app_sessions) s LEFT JOIN app_catalog c ON c.app_id = s.app_id
GROUP BY ALL
"""

DEVICE_VIEWING_TIME_SQL = f"""
WITH dedup AS ({DEDUP_IDENTITY_MAP_SQL}),
s AS (
  SELECT m.device_id, x.start_ts, x.end_ts
  FROM (SELECT DISTINCT * FROM app_sessions WHERE end_ts > start_ts) x
  JOIN (SELECT DISTINCT hardware_token, device_id FROM dedup WHERE device_id IS NOT NULL) m USING (hardware_token)
),
parts AS (
  SELECT device_id, CAST(d AS DATE) AS day, epoch_us(greatest(start_ts, d)) AS lo,
         epoch_us(least(end_ts, d + INTERVAL 1 DAY)) AS hi
  FROM (SELECT *, unnest(generate_series(date_trunc('day', start_ts)::TIMESTAMP, end_ts, INTERVAL 1 DAY)) AS d FROM s)
  WHERE d < end_ts
),
runs AS (
  SELECT *, sum(CASE WHEN lo <= reached THEN 0 ELSE 1 END) OVER (PARTITION BY device_id, day ORDER BY lo, hi
    ROWS UNBOUNDED PRECEDING) AS run
  FROM (SELECT *, max(hi) OVER (PARTITION BY device_id, day ORDER BY lo, hi
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached FROM parts)
)
SELECT device_id, day, CAST(sum(hi - lo) // 1000000 AS BIGINT) AS viewing_seconds,
       CAST(any_value(summed) // 1000000 AS BIGINT) AS session_seconds
FROM (SELECT device_id, day, run, min(lo) AS lo, max(hi) AS hi FROM runs GROUP BY ALL)
JOIN (SELECT device_id, day, sum(hi - lo) AS summed FROM parts GROUP BY ALL) USING (device_id, day)
GROUP BY device_id, day
"""

APP_CATEGORY_AUDIENCES_SQL = f"""
WITH dedup AS ({DEDUP_IDENTITY_MAP_SQL}),
viewing AS (
  SELECT DISTINCT m.device_id, c.app_id, c.app_category, s.start_ts, date_diff('minute', s.start_ts, s.end_ts) AS minutes
  FROM app_sessions s JOIN app_catalog c USING (app_id) JOIN dedup m USING (hardware_token)
  WHERE c.app_category IS NOT NULL AND m.device_id IN (SELECT device_id FROM ({DEVICE_UNIVERSE_V1_SQL}))
    AND (s.country = 'US' OR s.partition_country = 'US') AND date_diff('second', s.start_ts, s.end_ts) > 60
    AND s.partition_ts BETWEEN TIMESTAMP '2025-06-14 00:00:00' AND TIMESTAMP '2025-06-20 23:59:59'
)
SELECT app_category, device_id, count(*) AS sessions, CAST(sum(minutes) AS BIGINT) AS minutes,
  sum(minutes) / sum(sum(minutes)) OVER (PARTITION BY device_id) AS share
FROM viewing GROUP BY app_category, device_id
"""
