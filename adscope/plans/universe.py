"""Jobs over the identity map and the device universe."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adscope.operators import audiences as A
from adscope.operators import identity as I
from adscope.plans.common import (
    DEFAULT_COUNTRY, DEFAULT_END, DEFAULT_START, prepare, write_table,
)
from adscope.session import source_table_path
from adscope.sources.schemas import DEVICE_MAP
from adscope.sources.tables import Sources, table_location
from adscope.sources.versioned import files_stamp, read_current, write_next


def dedup_identity_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """One identity-map row per ad id, keeping the greatest hardware id."""
    prepare(spark)
    return I.dedup_identity_map(Sources(spark, base_dir).device_map)


def _snapshot_path(src: Sources, root: str | None) -> str:
    """Where the map of the source's present files is kept."""
    stamp = files_stamp(src.spark, table_location(src.base_dir, "device_map"))
    return source_table_path(src.spark, "identity_map_snapshot", src.base_dir, root, (stamp,))


def current_identity_map(src: Sources, root: str | None = None) -> DataFrame:
    """The deduplicated identity map, read from its table.

    The first job to need it writes it, and again after the source has changed.
    """
    path = _snapshot_path(src, root)
    kept = read_current(src.spark, path, DEVICE_MAP)
    return kept if kept is not None else write_next(I.dedup_identity_map(src.device_map), path)


def identity_map_snapshot(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Job: write the deduplicated identity map as a reusable table.

    Universe, usage and lift jobs read the table instead of ranking the map
    again.  A rerun replaces the table.
    """
    prepare(spark)
    src = Sources(spark, base_dir)
    return write_next(I.dedup_identity_map(src.device_map), _snapshot_path(src, root))


def identity_map_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row of identity-map ambiguity counts."""
    prepare(spark)
    return I.identity_map_quality(Sources(spark, base_dir).device_map)


def identity_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Connected clusters of every identifier in the identity map."""
    prepare(spark)
    return I.identity_clusters(Sources(spark, base_dir).device_map)


def hardware_device_audience(
    spark: SparkSession, base_dir: str, start=DEFAULT_START, end=DEFAULT_END,
    country: str = DEFAULT_COUNTRY, mode: str = A.V1,
) -> DataFrame:
    """Devices whose hardware reported; v1 through the deduplicated map."""
    prepare(spark)
    src = Sources(spark, base_dir)
    m = current_identity_map(src) if mode == A.V1 else src.device_map
    return A.hardware_device_audience(src.hardware_pings, m, start, end, country, mode)


def delivery_device_audience(
    spark: SparkSession, base_dir: str, start=DEFAULT_START, end=DEFAULT_END,
    country: str = DEFAULT_COUNTRY,
) -> DataFrame:
    """Owned-inventory impression devices, v1 rule with map fallback."""
    prepare(spark)
    src = Sources(spark, base_dir)
    return A.delivery_device_audience(
        src.ad_deliveries, current_identity_map(src), start, end, country
    )


def delivery_device_audience_direct(
    spark: SparkSession, base_dir: str, start=DEFAULT_START, end=DEFAULT_END,
    country: str = DEFAULT_COUNTRY,
) -> DataFrame:
    """Owned-inventory impression devices, v2 rule (first device id only)."""
    prepare(spark)
    return A.delivery_device_audience_direct(
        Sources(spark, base_dir).ad_deliveries, start, end, country
    )


def app_open_device_audience(
    spark: SparkSession, base_dir: str, start=DEFAULT_START, end=DEFAULT_END,
    country: str = DEFAULT_COUNTRY, mode: str = A.V1,
) -> DataFrame:
    """Devices that opened an app, through the raw identity map."""
    prepare(spark)
    src = Sources(spark, base_dir)
    return A.app_open_device_audience(src.app_opens, src.device_map, start, end, country, mode)


def build_universe_v1(
    src: Sources, start, end, country: str, dedup_map: DataFrame | None = None
) -> DataFrame:
    """The v1 universe of one period and country, as a lazy DataFrame."""
    raw = src.device_map
    dedup = dedup_map if dedup_map is not None else current_identity_map(src)
    return A.device_universe_v1(
        src.hardware_pings, src.ad_deliveries, src.app_opens, raw, dedup, start, end, country
    )


def device_universe_v1(
    spark: SparkSession, base_dir: str, start=DEFAULT_START, end=DEFAULT_END,
    country: str = DEFAULT_COUNTRY, root: str | None = None,
) -> DataFrame:
    """Job: build the v1 universe for a period and country and write it.

    The deduplicated map is computed once and shared by the hardware and
    delivery branches (the plan reuses its exchange).
    """
    prepare(spark)
    src = Sources(spark, base_dir)
    dedup = current_identity_map(src)
    universe = build_universe_v1(src, start, end, country, dedup)
    return write_table(universe, "device_universe_v1", base_dir, (start, end, country), root)


# Reference SQL (DuckDB dialect) over views named after the raw tables, with
# the default parameters.  Tests compare the jobs above with these.
DEDUP_IDENTITY_MAP_SQL = """
SELECT hardware_id, hardware_token, ad_id, device_id FROM (
  SELECT *, row_number() OVER (
    PARTITION BY ad_id
    ORDER BY hardware_id DESC NULLS FIRST, hardware_token ASC NULLS LAST, device_id ASC NULLS LAST
  ) AS rn
  FROM device_map
) WHERE rn = 1
"""

_PERIOD = "BETWEEN TIMESTAMP '2025-06-14 00:00:00' AND TIMESTAMP '2025-06-20 23:59:59'"

HARDWARE_DEVICE_AUDIENCE_SQL = f"""
WITH dedup AS ({DEDUP_IDENTITY_MAP_SQL})
SELECT DISTINCT m.device_id
FROM hardware_pings p LEFT JOIN dedup m ON m.hardware_token = p.hardware_token
WHERE p.partition_ts {_PERIOD} AND p.partition_country = 'US'
"""

DELIVERY_DEVICE_AUDIENCE_SQL = f"""
WITH dedup AS ({DEDUP_IDENTITY_MAP_SQL})
SELECT DISTINCT COALESCE(e.device_ids[1], m.device_id) AS device_id
FROM ad_deliveries e LEFT JOIN dedup m ON split_part(e.ad_ids, ',', 1) = m.ad_id
WHERE e.partition_ts {_PERIOD} AND e.type = 1 AND e.dropped IS DISTINCT FROM TRUE
  AND (e.exchange_id = 6 OR e.seller_id = '86') AND e.device_country = 'US'
"""

DELIVERY_DEVICE_AUDIENCE_DIRECT_SQL = f"""
SELECT DISTINCT e.device_ids[1] AS device_id
FROM ad_deliveries e
WHERE e.partition_ts {_PERIOD} AND e.type = 1 AND e.dropped IS DISTINCT FROM TRUE
  AND (e.exchange_id = 6 OR e.seller_id = '86') AND e.device_country = 'US'
"""

APP_OPEN_DEVICE_AUDIENCE_SQL = f"""
SELECT DISTINCT m.device_id
FROM app_opens a LEFT JOIN device_map m ON m.hardware_token = a.hardware_token
WHERE a.partition_ts {_PERIOD} AND a.partition_country = 'US'
"""

DEVICE_UNIVERSE_V1_SQL = f"""
SELECT DISTINCT device_id FROM (
  SELECT device_id FROM ({HARDWARE_DEVICE_AUDIENCE_SQL})
  UNION ALL SELECT device_id FROM ({DELIVERY_DEVICE_AUDIENCE_SQL})
  UNION ALL SELECT device_id FROM ({APP_OPEN_DEVICE_AUDIENCE_SQL})
)
"""

IDENTITY_MAP_QUALITY_SQL = """
SELECT
  (SELECT count(*) FROM device_map) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM device_map)) AS distinct_rows,
  (SELECT count(*) FROM device_map WHERE hardware_id IS NULL) AS null_hardware_id,
  (SELECT count(*) FROM device_map WHERE ad_id IS NULL) AS null_ad_id,
  (SELECT count(*) FROM device_map WHERE device_id IS NULL) AS null_device_id,
  (SELECT count(*) FROM (SELECT ad_id FROM device_map WHERE ad_id IS NOT NULL
     GROUP BY ad_id HAVING count(DISTINCT hardware_id) >= 2)) AS multi_hardware_ad_ids,
  (SELECT count(*) FROM (SELECT hardware_token FROM device_map WHERE hardware_token IS NOT NULL
     GROUP BY hardware_token HAVING count(DISTINCT device_id) >= 2)) AS multi_device_tokens,
  (SELECT count(*) FROM (SELECT DISTINCT hardware_id FROM device_map WHERE hardware_id IS NOT NULL) h
     WHERE (SELECT count(DISTINCT hardware_id) FROM device_map d
            WHERE lower(d.hardware_id) = lower(h.hardware_id)) >= 2) AS case_variant_ids
"""
