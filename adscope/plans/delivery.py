"""Jobs over the whole delivery table: reach, frequency, pacing and quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adscope.operators import activity as ACT
from adscope.operators import approx as AP
from adscope.operators import delivery as D
from adscope.plans.common import prepare
from adscope.plans.universe import current_identity_map
from adscope.sources.tables import Sources


def _src(spark: SparkSession, base_dir: str) -> Sources:
    prepare(spark)
    return Sources(spark, base_dir)


def daily_reach_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Impressions, reach and frequency per campaign and day."""
    return D.daily_reach_frequency(_src(spark, base_dir).ad_deliveries)


def cumulative_reach_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running distinct reach per campaign, day by day."""
    return D.cumulative_reach_by_day(_src(spark, base_dir).ad_deliveries)


def frequency_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Devices per campaign by number of impressions received."""
    return D.frequency_distribution(_src(spark, base_dir).ad_deliveries)


def frequency_cap_report(spark: SparkSession, base_dir: str, cap: int = 3) -> DataFrame:
    """Devices over a daily frequency cap, per campaign and day."""
    return D.frequency_cap_report(_src(spark, base_dir).ad_deliveries, cap)


def campaign_audience_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shared reached devices and Jaccard overlap per campaign pair."""
    return D.campaign_audience_overlap(_src(spark, base_dir).ad_deliveries)


def creative_rotation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each campaign's impressions per creative."""
    return D.creative_rotation(_src(spark, base_dir).ad_deliveries)


def seller_mix_by_campaign(spark: SparkSession, base_dir: str) -> DataFrame:
    """Impressions per campaign, exchange and seller, flagging owned inventory."""
    return D.seller_mix_by_campaign(_src(spark, base_dir).ad_deliveries)


def campaign_pacing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily impressions per campaign against its flight calendar."""
    src = _src(spark, base_dir)
    return D.campaign_pacing(src.ad_deliveries, src.flights)


def deliveries_outside_flight(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deliveries outside their flight or campaign dates."""
    src = _src(spark, base_dir)
    return D.deliveries_outside_flight(src.ad_deliveries, src.flights, src.campaigns)


def orphan_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deliveries referencing missing campaigns, flights or creatives."""
    src = _src(spark, base_dir)
    return D.orphan_deliveries(src.ad_deliveries, src.campaigns, src.flights, src.creatives)


def duplicate_delivery_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivery ids that arrive more than once."""
    return D.duplicate_delivery_report(_src(spark, base_dir).ad_deliveries)


def delivery_quality_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily data-quality counts for delivery events."""
    return D.delivery_quality_summary(_src(spark, base_dir).ad_deliveries)


def late_arrival_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """How late delivery and session rows land, per event day."""
    src = _src(spark, base_dir)
    return D.late_arrival_profile(src.ad_deliveries, src.app_sessions)


def campaign_delivered_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    """Impressions and cost of each CPM-priced campaign line item."""
    src = _src(spark, base_dir)
    return D.campaign_delivered_cost(src.ad_deliveries, src.campaigns)


def sampled_deliveries(spark: SparkSession, base_dir: str, rate: float = 0.01, seed: int = 42) -> DataFrame:
    """A seeded random sample of distinct deliveries."""
    return D.sampled_deliveries(_src(spark, base_dir).ad_deliveries, rate, seed)


def approx_reach_by_campaign(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct devices reached per campaign."""
    return AP.approx_reach_by_campaign(_src(spark, base_dir).ad_deliveries)


def approx_frequency_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile impressions per device, per campaign."""
    return AP.approx_frequency_quantiles(_src(spark, base_dir).ad_deliveries)


def approx_top_apps(spark: SparkSession, base_dir: str, top: int = 10) -> DataFrame:
    """The most-watched apps by session count."""
    return AP.approx_top_apps(_src(spark, base_dir).app_sessions, top)


def device_activity_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per device, when and on how many days each source saw it."""
    src = _src(spark, base_dir)
    raw = src.device_map
    return ACT.device_activity_summary(
        src.hardware_pings, src.ad_deliveries, src.app_opens, raw, current_identity_map(src)
    )


def unmapped_token_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily share of tokens the identity map cannot resolve, per source."""
    src = _src(spark, base_dir)
    raw = src.device_map
    return ACT.unmapped_token_rate(
        src.hardware_pings, src.app_opens, src.app_sessions, raw, current_identity_map(src)
    )


# Reference SQL (DuckDB dialect).
_IMPRESSIONS_SQL = """
SELECT DISTINCT delivery_id, campaign_id, flight_id, creative_id, event_ts, partition_ts,
       device_ids[1] AS device_id
FROM ad_deliveries WHERE type = 1 AND dropped IS DISTINCT FROM TRUE
"""

DAILY_REACH_FREQUENCY_SQL = f"""
SELECT campaign_id, CAST(event_ts AS DATE) AS day, count(*) AS impressions,
       count(DISTINCT device_id) AS reach,
       CAST(count(device_id) AS DOUBLE) / NULLIF(count(DISTINCT device_id), 0) AS frequency
FROM ({_IMPRESSIONS_SQL}) GROUP BY ALL
"""

CUMULATIVE_REACH_BY_DAY_SQL = f"""
WITH imp AS ({_IMPRESSIONS_SQL}),
span AS (SELECT campaign_id, min(CAST(event_ts AS DATE)) AS lo, max(CAST(event_ts AS DATE)) AS hi
         FROM imp GROUP BY campaign_id),
cal AS (SELECT campaign_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM span),
firsts AS (SELECT campaign_id, device_id, min(CAST(event_ts AS DATE)) AS day
           FROM imp WHERE device_id IS NOT NULL GROUP BY ALL)
SELECT cal.campaign_id, cal.day,
  (SELECT count(*) FROM firsts f WHERE f.campaign_id = cal.campaign_id AND f.day = cal.day) AS new_devices,
  (SELECT count(*) FROM firsts f WHERE f.campaign_id = cal.campaign_id AND f.day <= cal.day) AS cumulative_reach
FROM cal
"""

FREQUENCY_DISTRIBUTION_SQL = f"""
SELECT campaign_id, CASE WHEN n >= 10 THEN '10+' ELSE CAST(n AS VARCHAR) END AS bucket,
       count(*) AS devices
FROM (SELECT campaign_id, device_id, count(*) AS n FROM ({_IMPRESSIONS_SQL})
      WHERE device_id IS NOT NULL GROUP BY ALL)
GROUP BY ALL
"""

FREQUENCY_CAP_REPORT_SQL = f"""
SELECT campaign_id, day, count_if(n > 3) AS capped_devices,
       CAST(sum(CASE WHEN n > 3 THEN n - 3 END) AS BIGINT) AS excess_impressions,
       max(n) AS max_per_device
FROM (SELECT campaign_id, CAST(event_ts AS DATE) AS day, device_id, count(*) AS n
      FROM ({_IMPRESSIONS_SQL}) WHERE device_id IS NOT NULL GROUP BY ALL)
GROUP BY ALL HAVING count_if(n > 3) > 0
"""

CAMPAIGN_AUDIENCE_OVERLAP_SQL = f"""
WITH cd AS (SELECT DISTINCT campaign_id, device_id FROM ({_IMPRESSIONS_SQL}) WHERE device_id IS NOT NULL),
r AS (SELECT campaign_id, count(*) AS reach FROM cd GROUP BY campaign_id),
p AS (SELECT a.campaign_id AS campaign_a, b.campaign_id AS campaign_b, count(*) AS shared_devices
      FROM cd a JOIN cd b ON a.device_id = b.device_id AND a.campaign_id < b.campaign_id GROUP BY ALL)
SELECT p.campaign_a, p.campaign_b, p.shared_devices, ra.reach AS reach_a, rb.reach AS reach_b,
       CAST(p.shared_devices AS DOUBLE) / (ra.reach + rb.reach - p.shared_devices) AS jaccard
FROM p JOIN r ra ON ra.campaign_id = p.campaign_a JOIN r rb ON rb.campaign_id = p.campaign_b
"""

CREATIVE_ROTATION_SQL = f"""
SELECT campaign_id, creative_id, count(*) AS impressions,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY campaign_id) AS share
FROM ({_IMPRESSIONS_SQL}) GROUP BY campaign_id, creative_id
"""

SELLER_MIX_BY_CAMPAIGN_SQL = """
SELECT campaign_id, exchange_id, seller_id, count(*) AS impressions,
       COALESCE(exchange_id = 6 OR seller_id = '86', false) AS owned
FROM (SELECT DISTINCT * FROM ad_deliveries WHERE type = 1)
GROUP BY ALL
"""

DUPLICATE_DELIVERY_REPORT_SQL = """
SELECT delivery_id, min(campaign_id) AS campaign_id, count(*) AS copies,
       count(DISTINCT partition_ts) AS partitions
FROM ad_deliveries GROUP BY delivery_id HAVING count(*) >= 2
"""

DELIVERY_QUALITY_SUMMARY_SQL = """
SELECT CAST(partition_ts AS DATE) AS day, count(*) AS rows,
  count(DISTINCT delivery_id) AS distinct_deliveries,
  count_if(dropped) AS dropped, count_if(dropped IS NULL) AS dropped_unknown,
  count_if(device_ids[1] IS NULL) AS no_device,
  count_if(ad_ids IS NULL OR ad_ids = '') AS no_ad_id,
  count_if(partition_ts > event_ts + INTERVAL 1 HOUR) AS late
FROM ad_deliveries GROUP BY ALL
"""

ORPHAN_DELIVERIES_SQL = """
WITH d AS (SELECT DISTINCT delivery_id, campaign_id, flight_id, creative_id FROM ad_deliveries)
SELECT 'campaign' AS kind,
  count_if(campaign_id NOT IN (SELECT campaign_id FROM campaigns WHERE campaign_id IS NOT NULL)) AS missing_rows,
  count(DISTINCT CASE WHEN campaign_id NOT IN (SELECT campaign_id FROM campaigns WHERE campaign_id IS NOT NULL)
        THEN campaign_id END) AS missing_keys FROM d
UNION ALL
SELECT 'flight',
  count_if(flight_id NOT IN (SELECT flight_id FROM flights WHERE flight_id IS NOT NULL)),
  count(DISTINCT CASE WHEN flight_id NOT IN (SELECT flight_id FROM flights WHERE flight_id IS NOT NULL)
        THEN flight_id END) FROM d
UNION ALL
SELECT 'creative',
  count_if(creative_id NOT IN (SELECT creative_id FROM creatives WHERE creative_id IS NOT NULL)),
  count(DISTINCT CASE WHEN creative_id NOT IN (SELECT creative_id FROM creatives WHERE creative_id IS NOT NULL)
        THEN creative_id END) FROM d
"""

CAMPAIGN_DELIVERED_COST_SQL = f"""
WITH per AS (SELECT campaign_id, count(*) AS impressions FROM ({_IMPRESSIONS_SQL}) GROUP BY ALL),
priced AS (SELECT DISTINCT campaign_id, line_item_id, unit_cost FROM campaigns
           WHERE upper(trim(rate_type)) = 'CPM' AND unit_cost IS NOT NULL)
SELECT p.campaign_id, p.line_item_id, p.unit_cost, COALESCE(per.impressions, 0) AS impressions,
       CAST(round(CAST(COALESCE(per.impressions, 0) AS DECIMAL(15, 0)) * p.unit_cost * CAST(0.001 AS DECIMAL(4, 3)), 4)
            AS DECIMAL(38, 4)) AS cost
FROM priced p LEFT JOIN per USING (campaign_id)
"""

LATE_ARRIVAL_PROFILE_SQL = """
WITH l AS (
  SELECT 'delivery' AS source, CAST(event_ts AS DATE) AS day,
         epoch_us(partition_ts) - epoch_us(event_ts) AS lag
  FROM (SELECT DISTINCT * FROM ad_deliveries)
  UNION ALL
  SELECT 'session', CAST(start_ts AS DATE), epoch_us(partition_ts) - epoch_us(start_ts)
  FROM (SELECT DISTINCT * FROM app_sessions)
)
SELECT source, day, count(*) AS rows, count_if(lag < 3600000000) AS within_hour,
  count_if(lag < 86400000000) AS within_day, count_if(lag >= 86400000000) AS later,
  CAST(floor(max(lag) / 3600000000) AS BIGINT) AS max_lag_hours
FROM l GROUP BY ALL
"""

CAMPAIGN_PACING_SQL = f"""
WITH imp AS ({_IMPRESSIONS_SQL}),
f AS (SELECT DISTINCT flight_id, campaign_id, flight_start, flight_end FROM flights),
per AS (
  SELECT i.campaign_id, CAST(i.event_ts AS DATE) AS day, count(*) AS impressions,
    count_if(EXISTS (SELECT 1 FROM f WHERE f.flight_id = i.flight_id AND f.campaign_id = i.campaign_id
      AND i.event_ts >= f.flight_start AND (f.flight_end IS NULL OR i.event_ts <= f.flight_end))) AS in_flight
  FROM imp i GROUP BY ALL
)
SELECT per.campaign_id, per.day, per.impressions, per.in_flight,
  (SELECT count(DISTINCT f.flight_id) FROM f WHERE f.campaign_id = per.campaign_id
     AND f.flight_start <= CAST(per.day AS TIMESTAMP) + INTERVAL 1 DAY - INTERVAL 1 MICROSECOND
     AND (f.flight_end IS NULL OR f.flight_end >= CAST(per.day AS TIMESTAMP))) AS active_flights
FROM per
"""

DELIVERIES_OUTSIDE_FLIGHT_SQL = """
WITH d AS (SELECT DISTINCT delivery_id, campaign_id, flight_id, event_ts FROM ad_deliveries),
fs AS (SELECT flight_id, campaign_id, min(flight_start) AS fs,
         CASE WHEN count_if(flight_end IS NULL) > 0 THEN NULL ELSE max(flight_end) END AS fe
       FROM flights GROUP BY ALL),
cs AS (SELECT campaign_id, min(campaign_start) AS lo, max(campaign_end) AS hi FROM campaigns GROUP BY ALL),
r AS (
  SELECT d.*, CASE
    WHEN fs.flight_id IS NULL THEN 'no flight'
    WHEN d.event_ts < fs.fs THEN 'before flight'
    WHEN fs.fe IS NOT NULL AND d.event_ts > fs.fe THEN 'after flight'
    WHEN d.event_ts < cs.lo OR d.event_ts > cs.hi THEN 'outside campaign' END AS reason
  FROM d LEFT JOIN fs ON fs.flight_id = d.flight_id AND fs.campaign_id = d.campaign_id
  LEFT JOIN cs ON cs.campaign_id = d.campaign_id
)
SELECT delivery_id, campaign_id, flight_id, event_ts, reason FROM r WHERE reason IS NOT NULL
"""

_DEDUP_SQL = """
SELECT hardware_id, hardware_token, ad_id, device_id FROM (
  SELECT *, row_number() OVER (PARTITION BY ad_id ORDER BY hardware_id DESC NULLS FIRST,
    hardware_token ASC NULLS LAST, device_id ASC NULLS LAST) AS rn FROM device_map) WHERE rn = 1
"""

DEVICE_ACTIVITY_SUMMARY_SQL = f"""
WITH dedup AS ({_DEDUP_SQL}),
s AS (
  SELECT m.device_id, p.partition_ts AS t, 'hardware' AS source
  FROM hardware_pings p JOIN dedup m ON m.hardware_token = p.hardware_token
  UNION ALL
  SELECT m.device_id, o.partition_ts, 'open' FROM app_opens o JOIN device_map m ON m.hardware_token = o.hardware_token
  UNION ALL
  SELECT COALESCE(e.device_ids[1], m.device_id), e.partition_ts, 'delivery'
  FROM ad_deliveries e LEFT JOIN dedup m ON split_part(e.ad_ids, ',', 1) = m.ad_id
  WHERE e.type = 1 AND e.dropped IS DISTINCT FROM TRUE
)
SELECT device_id, min(t) AS first_seen, max(t) AS last_seen,
  count(DISTINCT CAST(t AS DATE)) AS active_days,
  count(DISTINCT CASE WHEN source = 'hardware' THEN CAST(t AS DATE) END) AS hardware_days,
  count(DISTINCT CASE WHEN source = 'delivery' THEN CAST(t AS DATE) END) AS delivery_days,
  count(DISTINCT CASE WHEN source = 'open' THEN CAST(t AS DATE) END) AS open_days
FROM s WHERE device_id IS NOT NULL GROUP BY device_id
"""

UNMAPPED_TOKEN_RATE_SQL = f"""
WITH dedup AS ({_DEDUP_SQL}),
t AS (
  SELECT DISTINCT 'hardware' AS source, CAST(partition_ts AS DATE) AS day, hardware_token,
    hardware_token IN (SELECT hardware_token FROM dedup WHERE hardware_token IS NOT NULL) AS mapped
  FROM hardware_pings
  UNION ALL
  SELECT DISTINCT 'app_open', CAST(partition_ts AS DATE), hardware_token,
    hardware_token IN (SELECT hardware_token FROM device_map WHERE hardware_token IS NOT NULL)
  FROM app_opens
  UNION ALL
  SELECT DISTINCT 'session', CAST(partition_ts AS DATE), hardware_token,
    hardware_token IN (SELECT hardware_token FROM dedup WHERE hardware_token IS NOT NULL)
  FROM app_sessions
)
SELECT source, day, count(hardware_token) AS tokens,
  count_if(hardware_token IS NOT NULL AND NOT mapped) AS unmapped,
  CAST(count_if(hardware_token IS NOT NULL AND NOT mapped) AS DOUBLE) / NULLIF(count(hardware_token), 0) AS rate
FROM t GROUP BY ALL
"""
