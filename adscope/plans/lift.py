"""Jobs measuring reach, frequency and conversion lift inside a universe."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adscope.operators import lift as L
from adscope.operators import qualifier as Q
from adscope.operators import usage as U
from adscope.functions.columns import LISTED_SELLERS
from adscope.plans.campaigns import campaign_parts
from adscope.plans.common import (
    DEFAULT_APP, DEFAULT_COUNTRY, DEFAULT_END, DEFAULT_START, prepare, write_table,
)
from adscope.plans.universe import (
    DEDUP_IDENTITY_MAP_SQL, DEVICE_UNIVERSE_V1_SQL, build_universe_v1, current_identity_map,
)
from adscope.plans.usage import APP_USAGE_REPORT_SQL, build_app_usage
from adscope.plans.campaigns import CAMPAIGN_IDS_FOR_REQUEST_SQL, RESOLVE_REQUESTS_SQL
from adscope.sources.tables import Sources


class V1Inputs:
    """The period's impressions, v1 universe and converters, built once."""

    def __init__(self, spark, base_dir, start, end, country, app_name, root=None, persist=False):
        src = Sources(spark, base_dir)
        dedup = current_identity_map(src)
        # The universe and the usage rows each feed several joins and totals;
        # they are written once rather than recomputed for every use.
        universe = build_universe_v1(src, start, end, country, dedup)
        period = (start, end, country)
        universe = (write_table(universe, "device_universe_v1", base_dir, period, root) if persist
                    else universe.checkpoint())
        usage = build_app_usage(src, start, end, country, app_name, universe, dedup)
        usage = (write_table(usage, "app_usage_report", base_dir, (*period, app_name), root) if persist
                 else usage.checkpoint())
        self.universe = universe
        self.usage = usage
        self.converters = usage.select("device_id").distinct()
        self.impressions = L.period_impressions(src.ad_deliveries, start, end, country)


def exposures_in_universe(
    spark: SparkSession, base_dir: str, start=DEFAULT_START, end=DEFAULT_END,
    country: str = DEFAULT_COUNTRY,
) -> DataFrame:
    """Impressions of the period restricted to v1-universe devices."""
    prepare(spark)
    src = Sources(spark, base_dir)
    universe = build_universe_v1(src, start, end, country)
    return L.exposures_in_universe(
        L.period_impressions(src.ad_deliveries, start, end, country), universe
    )


def _counts(spark, base_dir, by, start, end, country, app_name, root=None, persist=False):
    v = V1Inputs(spark, base_dir, start, end, country, app_name, root, persist)
    return L.audience_counts(v.impressions, v.universe, v.converters, by)


def audience_counts(
    spark: SparkSession, base_dir: str, start=DEFAULT_START, end=DEFAULT_END,
    country: str = DEFAULT_COUNTRY, app_name: str = DEFAULT_APP,
) -> DataFrame:
    """Per campaign, the five counts the lift formulas need."""
    prepare(spark)
    return _counts(spark, base_dir, ["campaign_id"], start, end, country, app_name)


def campaign_lift_report(
    spark: SparkSession, base_dir: str, start=DEFAULT_START, end=DEFAULT_END,
    country: str = DEFAULT_COUNTRY, app_name: str = DEFAULT_APP, root: str | None = None,
) -> DataFrame:
    """Job: reach, frequency and lift per campaign, written as a table.

    The v1 universe and the converters (app usage) are built once and
    written, and the report reads them back.
    """
    prepare(spark)
    counts = _counts(spark, base_dir, ["campaign_id"], start, end, country, app_name, root, True)
    return write_table(
        L.lift_from_counts(counts, ["campaign_id"]), "campaign_lift_report", base_dir,
        (start, end, country, app_name), root,
    )


def lift_significance(
    spark: SparkSession, base_dir: str, start=DEFAULT_START, end=DEFAULT_END,
    country: str = DEFAULT_COUNTRY, app_name: str = DEFAULT_APP,
) -> DataFrame:
    """Which campaigns' lift is more than chance, allowing for the number of campaigns."""
    prepare(spark)
    counts = _counts(spark, base_dir, ["campaign_id"], start, end, country, app_name)
    return L.lift_significance(L.lift_from_counts(counts, ["campaign_id"]))


def lift_by_flight(
    spark: SparkSession, base_dir: str, start=DEFAULT_START, end=DEFAULT_END,
    country: str = DEFAULT_COUNTRY, app_name: str = DEFAULT_APP,
) -> DataFrame:
    """Reach, frequency and lift per campaign flight."""
    prepare(spark)
    keys = ["campaign_id", "flight_id"]
    return L.lift_from_counts(_counts(spark, base_dir, keys, start, end, country, app_name), keys)


def lift_by_creative(
    spark: SparkSession, base_dir: str, start=DEFAULT_START, end=DEFAULT_END,
    country: str = DEFAULT_COUNTRY, app_name: str = DEFAULT_APP,
) -> DataFrame:
    """Reach, frequency and lift per campaign creative."""
    prepare(spark)
    keys = ["campaign_id", "creative_id"]
    return L.lift_from_counts(_counts(spark, base_dir, keys, start, end, country, app_name), keys)


def lift_by_day(
    spark: SparkSession, base_dir: str, start=DEFAULT_START, end=DEFAULT_END,
    country: str = DEFAULT_COUNTRY, app_name: str = DEFAULT_APP,
) -> DataFrame:
    """Reach, frequency and lift per campaign and event day inside the v1 universe.

    Converters and the universe are those of the whole period, so each day
    shows how the campaign's exposed audience converts compared with the
    rest of the universe as the flight runs.
    """
    prepare(spark)
    keys = ["campaign_id", "day"]
    v = V1Inputs(spark, base_dir, start, end, country, app_name)
    impressions = v.impressions.withColumn("day", F.to_date("event_ts"))
    counts = L.audience_counts(impressions, v.universe, v.converters, keys)
    return L.lift_from_counts(counts, keys)


def exposed_app_minutes(
    spark: SparkSession, base_dir: str, start=DEFAULT_START, end=DEFAULT_END,
    country: str = DEFAULT_COUNTRY, app_name: str = DEFAULT_APP,
) -> DataFrame:
    """Viewing minutes of the measured app, exposed against unexposed devices."""
    prepare(spark)
    v = V1Inputs(spark, base_dir, start, end, country, app_name)
    return L.exposed_app_minutes(v.impressions, v.universe, v.usage)


class V2Inputs:
    """Per-request qualifier and the devices of all v2 universes, built once."""

    def __init__(self, spark, base_dir, start, end, country, listed, request_ids=None):
        src = Sources(spark, base_dir)
        self.src = src
        parts = campaign_parts(src, request_ids=request_ids)
        # Campaign ids and the qualifier hold one row per request and
        # campaign; the scans' bounds and the request joins reuse them.
        self.campaign_ids = parts.campaign_ids().checkpoint()
        self.qualifier = Q.lookback_qualifier(
            src.ad_deliveries, parts.requests, self.campaign_ids, start, end, country, listed
        ).checkpoint()
        # The start dates decide how far back the event tables are read.
        self.starts = Q.effective_starts(self.qualifier)
        self.devices = Q.last_seen_devices(
            src.hardware_pings, src.ad_deliveries, src.app_opens, src.device_map,
            min(self.starts, default=start), end, country,
        ).checkpoint()
        self.impressions = L.period_impressions(src.ad_deliveries, start, end, country)

    def exposures(self) -> DataFrame:
        return Q.request_exposures(self.impressions, self.campaign_ids, self.qualifier, self.devices)


def lookback_qualifier(
    spark: SparkSession, base_dir: str, start=DEFAULT_START, end=DEFAULT_END,
    country: str = DEFAULT_COUNTRY, listed_sellers=LISTED_SELLERS, request_ids=None,
) -> DataFrame:
    """Per request, whether the universe start moves back thirty days."""
    prepare(spark)
    src = Sources(spark, base_dir)
    parts = campaign_parts(src, request_ids=request_ids)
    return Q.lookback_qualifier(
        src.ad_deliveries, parts.requests, parts.campaign_ids(), start, end, country, listed_sellers
    )


def qualified_universe_v2(
    spark: SparkSession, base_dir: str, start=DEFAULT_START, end=DEFAULT_END,
    country: str = DEFAULT_COUNTRY, listed_sellers=LISTED_SELLERS, request_ids=None,
    root: str | None = None,
) -> DataFrame:
    """Job: each request's v2 universe from its qualified start, written as a table."""
    prepare(spark)
    v = V2Inputs(spark, base_dir, start, end, country, listed_sellers, request_ids)
    rows = Q.per_request(v.devices, v.qualifier, v.starts)
    write_table(
        rows, "qualified_universe_v2", base_dir,
        (start, end, country, listed_sellers, request_ids), root, compression="zstd",
    )
    # Not read back: a task would read so many devices that copies of the result
    # would spell out each id again.  The stored devices give the same rows.
    return rows


def universe_v2_size_by_request(
    spark: SparkSession, base_dir: str, start=DEFAULT_START, end=DEFAULT_END,
    country: str = DEFAULT_COUNTRY, listed_sellers=LISTED_SELLERS, request_ids=None,
) -> DataFrame:
    """Per request, the size of its v2 universe by source and what the lookback adds."""
    qualifier = lookback_qualifier(
        spark, base_dir, start, end, country, listed_sellers, request_ids
    ).checkpoint()
    src = Sources(spark, base_dir)
    devices = Q.last_seen_by_source(
        src.hardware_pings, src.ad_deliveries, src.app_opens, src.device_map,
        min(Q.effective_starts(qualifier), default=start), end, country,
    )
    return Q.universe_sizes(qualifier, devices, start)


def request_reach_in_universe(
    spark: SparkSession, base_dir: str, start=DEFAULT_START, end=DEFAULT_END,
    country: str = DEFAULT_COUNTRY, listed_sellers=LISTED_SELLERS, request_ids=None,
) -> DataFrame:
    """Per request, impressions and reach of its campaigns inside its v2 universe."""
    prepare(spark)
    v = V2Inputs(spark, base_dir, start, end, country, listed_sellers, request_ids)
    return Q.request_reach(v.qualifier, v.exposures(), v.devices, v.starts)


def app_usage_in_qualified_universe(
    spark: SparkSession, base_dir: str, start=DEFAULT_START, end=DEFAULT_END,
    country: str = DEFAULT_COUNTRY, listed_sellers=LISTED_SELLERS,
    app_name: str = DEFAULT_APP, request_ids=None,
) -> DataFrame:
    """Per request, sessions over sixty seconds of one app on its v2 universe devices."""
    prepare(spark)
    v = V2Inputs(spark, base_dir, start, end, country, listed_sellers, request_ids)
    src = v.src
    resolved = U.resolved_app_sessions(
        src.app_sessions, src.app_catalog, current_identity_map(src),
        app_name, start, end, country,
    )
    return Q.per_request(resolved.join(v.devices, "device_id").checkpoint(), v.qualifier, v.starts)


def request_lift_report(
    spark: SparkSession, base_dir: str, start=DEFAULT_START, end=DEFAULT_END,
    country: str = DEFAULT_COUNTRY, listed_sellers=LISTED_SELLERS,
    app_name: str = DEFAULT_APP, request_ids=None, root: str | None = None,
) -> DataFrame:
    """Job: per-request lift inside each request's own qualified universe."""
    prepare(spark)
    v = V2Inputs(spark, base_dir, start, end, country, listed_sellers, request_ids)
    src = v.src
    session_devices = U.resolved_app_sessions(
        src.app_sessions, src.app_catalog, current_identity_map(src),
        app_name, start, end, country,
    )
    counts = Q.request_counts(v.qualifier, v.exposures(), v.devices, session_devices, v.starts)
    report = L.lift_from_counts(counts, ["request_id", "total_universe", "total_converters"])
    return write_table(
        report.select(
            "request_id", "total_universe", "total_converters", "impressions", "reach",
            "frequency", "exposed_converters", "exposed_conversion_rate", "unexposed_audience",
            "unexposed_converters", "unexposed_conversion_rate", "lift",
        ),
        "request_lift_report", base_dir,
        (start, end, country, listed_sellers, app_name, request_ids), root,
    )


# Reference SQL (DuckDB dialect) with the default parameters.
_LISTED_SQL = "'86', '88', '1', '256027', '237147', 'escg8-6k2bc', 'amgyk-mxvjr'"
_PERIOD = "BETWEEN TIMESTAMP '2025-06-14 00:00:00' AND TIMESTAMP '2025-06-20 23:59:59'"

EXPOSURES_IN_UNIVERSE_SQL = f"""
WITH u AS ({DEVICE_UNIVERSE_V1_SQL}),
imp AS (
  SELECT DISTINCT delivery_id, campaign_id, flight_id, creative_id, event_ts,
         device_ids[1] AS device_id
  FROM ad_deliveries
  WHERE partition_ts {_PERIOD} AND type = 1 AND dropped IS DISTINCT FROM TRUE
    AND device_country = 'US'
)
SELECT * FROM imp WHERE device_id IN (SELECT device_id FROM u WHERE device_id IS NOT NULL)
"""

_COUNTS_SQL = f"""
WITH u AS ({DEVICE_UNIVERSE_V1_SQL}),
conv AS (SELECT DISTINCT device_id FROM ({APP_USAGE_REPORT_SQL})),
imp AS (
  SELECT DISTINCT delivery_id, campaign_id, flight_id, creative_id, CAST(event_ts AS DATE) AS day,
         device_ids[1] AS device_id
  FROM ad_deliveries
  WHERE partition_ts {_PERIOD} AND type = 1 AND dropped IS DISTINCT FROM TRUE
    AND device_country = 'US'
),
exp AS (SELECT * FROM imp WHERE device_id IN (SELECT device_id FROM u WHERE device_id IS NOT NULL)),
groups AS (SELECT DISTINCT {{keys}} FROM imp),
per AS (
  SELECT {{keys}}, count(*) AS impressions, count(DISTINCT device_id) AS reach,
         count(DISTINCT CASE WHEN device_id IN (SELECT device_id FROM conv) THEN device_id END)
           AS exposed_converters
  FROM exp GROUP BY ALL
)
SELECT {{keys}},
  (SELECT count(DISTINCT device_id) FROM u) AS total_universe,
  (SELECT count(*) FROM conv) AS total_converters,
  COALESCE(per.impressions, 0) AS impressions, COALESCE(per.reach, 0) AS reach,
  COALESCE(per.exposed_converters, 0) AS exposed_converters
FROM groups LEFT JOIN per USING ({{keys}})
"""


def _lift_sql(keys: str) -> str:
    counts = _COUNTS_SQL.replace("{keys}", keys)
    return f"""
SELECT {keys}, impressions, reach,
  CAST(impressions AS DOUBLE) / NULLIF(reach, 0) AS frequency,
  exposed_converters,
  CAST(exposed_converters AS DOUBLE) / NULLIF(reach, 0) AS exposed_conversion_rate,
  total_universe - reach AS unexposed_audience,
  total_converters - exposed_converters AS unexposed_converters,
  CAST(total_converters - exposed_converters AS DOUBLE) / NULLIF(total_universe - reach, 0)
    AS unexposed_conversion_rate,
  (CAST(exposed_converters AS DOUBLE) / NULLIF(reach, 0))
    / NULLIF(CAST(total_converters - exposed_converters AS DOUBLE) / NULLIF(total_universe - reach, 0), 0)
    - 1 AS lift
FROM ({counts})
"""


AUDIENCE_COUNTS_SQL = _COUNTS_SQL.replace("{keys}", "campaign_id")
CAMPAIGN_LIFT_REPORT_SQL = _lift_sql("campaign_id")
LIFT_BY_FLIGHT_SQL = _lift_sql("campaign_id, flight_id")
LIFT_BY_CREATIVE_SQL = _lift_sql("campaign_id, creative_id")
LIFT_BY_DAY_SQL = _lift_sql("campaign_id, day")

LOOKBACK_QUALIFIER_SQL = f"""
WITH r AS ({RESOLVE_REQUESTS_SQL}),
ids AS ({CAMPAIGN_IDS_FOR_REQUEST_SQL}),
s AS (
  SELECT DISTINCT ids.request_id, d.seller_id
  FROM ad_deliveries d JOIN ids ON ids.campaign_id = d.campaign_id
  WHERE d.partition_ts {_PERIOD} AND d.type = 1 AND d.device_country = 'US'
    AND d.seller_id IS NOT NULL
),
agg AS (
  SELECT request_id, string_agg('"' || seller_id || '"', ',' ORDER BY '"' || seller_id || '"') AS seller_list,
         bool_or(seller_id IN ({_LISTED_SQL})) AS has_listed
  FROM s GROUP BY request_id
)
SELECT r.request_id, COALESCE(agg.seller_list, '') AS seller_list,
  CASE WHEN COALESCE(agg.has_listed, false) THEN 'Superset' ELSE 'Superset +30 days' END AS qualifier,
  CASE WHEN COALESCE(agg.has_listed, false) THEN TIMESTAMP '2025-06-14 00:00:00'
       ELSE CAST(CAST(TIMESTAMP '2025-06-14 00:00:00' AS DATE) - INTERVAL 30 DAY AS TIMESTAMP) END
    AS effective_start
FROM r LEFT JOIN agg USING (request_id)
"""

QUALIFIED_UNIVERSE_V2_SQL = f"""
WITH q AS ({LOOKBACK_QUALIFIER_SQL}),
hw AS (
  SELECT DISTINCT q.request_id, m.device_id FROM q
  JOIN hardware_pings p ON p.partition_ts BETWEEN q.effective_start AND TIMESTAMP '2025-06-20 23:59:59'
  JOIN device_map m ON m.hardware_token = p.hardware_token
  WHERE p.partition_country = 'US'
),
ao AS (
  SELECT DISTINCT q.request_id, m.device_id FROM q
  JOIN app_opens a ON a.partition_ts BETWEEN q.effective_start AND TIMESTAMP '2025-06-20 23:59:59'
  JOIN device_map m ON m.hardware_token = a.hardware_token
  WHERE a.partition_country = 'US'
),
dl AS (
  SELECT DISTINCT q.request_id, e.device_ids[1] AS device_id FROM q
  JOIN ad_deliveries e ON e.partition_ts BETWEEN q.effective_start AND TIMESTAMP '2025-06-20 23:59:59'
  WHERE e.type = 1 AND e.dropped IS DISTINCT FROM TRUE
    AND (e.exchange_id = 6 OR e.seller_id = '86') AND e.device_country = 'US'
)
SELECT DISTINCT request_id, device_id FROM (
  SELECT * FROM hw UNION ALL SELECT * FROM ao UNION ALL SELECT * FROM dl
)
"""

_SOURCE_DEVICES_SQL = """
  SELECT m.device_id, 'hardware' AS source, p.partition_ts AS seen
  FROM hardware_pings p JOIN device_map m USING (hardware_token) WHERE p.partition_country = 'US'
  UNION ALL
  SELECT m.device_id, 'app_open', a.partition_ts
  FROM app_opens a JOIN device_map m USING (hardware_token) WHERE a.partition_country = 'US'
  UNION ALL
  SELECT device_ids[1], 'delivery', partition_ts FROM ad_deliveries
  WHERE type = 1 AND dropped IS DISTINCT FROM TRUE AND (exchange_id = 6 OR seller_id = '86') AND device_country = 'US'
"""

UNIVERSE_V2_SIZE_BY_REQUEST_SQL = f"""
WITH q AS ({LOOKBACK_QUALIFIER_SQL}),
d AS (SELECT * FROM ({_SOURCE_DEVICES_SQL}) WHERE seen <= TIMESTAMP '2025-06-20 23:59:59' AND device_id IS NOT NULL)
SELECT q.request_id, q.qualifier, count(DISTINCT d.device_id) AS devices,
  count(DISTINCT CASE WHEN source = 'hardware' THEN d.device_id END) AS hardware,
  count(DISTINCT CASE WHEN source = 'delivery' THEN d.device_id END) AS delivery,
  count(DISTINCT CASE WHEN source = 'app_open' THEN d.device_id END) AS app_open,
  count(DISTINCT d.device_id) - count(DISTINCT CASE WHEN seen >= TIMESTAMP '2025-06-14 00:00:00' THEN d.device_id END)
    AS lookback_devices
FROM q LEFT JOIN d ON d.seen >= q.effective_start
GROUP BY q.request_id, q.qualifier
"""

REQUEST_REACH_IN_UNIVERSE_SQL = f"""
WITH q AS ({LOOKBACK_QUALIFIER_SQL}),
ids AS ({CAMPAIGN_IDS_FOR_REQUEST_SQL}),
u AS (SELECT * FROM ({QUALIFIED_UNIVERSE_V2_SQL}) WHERE device_id IS NOT NULL),
imp AS (
  SELECT DISTINCT delivery_id, campaign_id, device_ids[1] AS device_id
  FROM ad_deliveries
  WHERE partition_ts {_PERIOD} AND type = 1 AND dropped IS DISTINCT FROM TRUE
    AND device_country = 'US'
),
exp AS (
  SELECT ids.request_id, imp.delivery_id, imp.device_id
  FROM imp JOIN ids ON ids.campaign_id = imp.campaign_id
  JOIN u ON u.request_id = ids.request_id AND u.device_id = imp.device_id
)
SELECT q.request_id,
  (SELECT count(DISTINCT device_id) FROM u WHERE u.request_id = q.request_id) AS universe_devices,
  (SELECT count(*) FROM exp WHERE exp.request_id = q.request_id) AS impressions,
  (SELECT count(DISTINCT device_id) FROM exp WHERE exp.request_id = q.request_id) AS reach
FROM q
"""

EXPOSED_APP_MINUTES_SQL = f"""
WITH u AS (SELECT DISTINCT device_id FROM ({DEVICE_UNIVERSE_V1_SQL}) WHERE device_id IS NOT NULL),
usage AS ({APP_USAGE_REPORT_SQL}),
mins AS (SELECT device_id, sum(session_minutes) AS minutes FROM usage GROUP BY device_id),
imp AS (
  SELECT DISTINCT delivery_id, campaign_id, device_ids[1] AS device_id
  FROM ad_deliveries
  WHERE partition_ts {_PERIOD} AND type = 1 AND dropped IS DISTINCT FROM TRUE AND device_country = 'US'
),
groups AS (SELECT DISTINCT campaign_id FROM imp),
exp AS (SELECT DISTINCT campaign_id, device_id FROM imp WHERE device_id IN (SELECT device_id FROM u)),
per AS (
  SELECT e.campaign_id, count(*) AS exposed_devices, COALESCE(sum(m.minutes), 0) AS exposed_minutes
  FROM exp e LEFT JOIN mins m USING (device_id) GROUP BY e.campaign_id
),
tot AS (SELECT (SELECT count(*) FROM u) AS n, (SELECT COALESCE(sum(minutes), 0) FROM mins) AS m)
SELECT g.campaign_id,
  CAST(COALESCE(per.exposed_devices, 0) AS BIGINT) AS exposed_devices,
  CAST(COALESCE(per.exposed_minutes, 0) AS BIGINT) AS exposed_minutes,
  CAST(COALESCE(per.exposed_minutes, 0) AS DOUBLE) / NULLIF(COALESCE(per.exposed_devices, 0), 0)
    AS minutes_per_exposed,
  CAST(tot.n - COALESCE(per.exposed_devices, 0) AS BIGINT) AS unexposed_devices,
  CAST(tot.m - COALESCE(per.exposed_minutes, 0) AS BIGINT) AS unexposed_minutes,
  CAST(tot.m - COALESCE(per.exposed_minutes, 0) AS DOUBLE) / NULLIF(tot.n - COALESCE(per.exposed_devices, 0), 0)
    AS minutes_per_unexposed
FROM groups g LEFT JOIN per USING (campaign_id), tot
"""

REQUEST_LIFT_REPORT_SQL = f"""
WITH q AS ({LOOKBACK_QUALIFIER_SQL}),
ids AS ({CAMPAIGN_IDS_FOR_REQUEST_SQL}),
u AS (SELECT DISTINCT request_id, device_id FROM ({QUALIFIED_UNIVERSE_V2_SQL}) WHERE device_id IS NOT NULL),
dedup AS ({DEDUP_IDENTITY_MAP_SQL}),
sess AS (
  SELECT DISTINCT m.device_id
  FROM app_sessions s JOIN app_catalog c ON c.app_id = s.app_id
  JOIN dedup m ON m.hardware_token = s.hardware_token
  WHERE c.app_name = 'Harbor Lumen' AND (s.country = 'US' OR s.partition_country = 'US')
    AND s.end_ts IS NOT NULL AND date_diff('second', s.start_ts, s.end_ts) > 60
    AND s.partition_ts {_PERIOD} AND m.device_id IS NOT NULL
),
conv AS (SELECT u.request_id, u.device_id FROM u JOIN sess USING (device_id)),
imp AS (
  SELECT DISTINCT delivery_id, campaign_id, device_ids[1] AS device_id
  FROM ad_deliveries
  WHERE partition_ts {_PERIOD} AND type = 1 AND dropped IS DISTINCT FROM TRUE AND device_country = 'US'
),
exp AS (
  SELECT ids.request_id, imp.delivery_id, imp.device_id
  FROM imp JOIN ids ON ids.campaign_id = imp.campaign_id
  JOIN u ON u.request_id = ids.request_id AND u.device_id = imp.device_id
),
c AS (
  SELECT q.request_id,
    (SELECT count(*) FROM u WHERE u.request_id = q.request_id) AS total_universe,
    (SELECT count(*) FROM conv WHERE conv.request_id = q.request_id) AS total_converters,
    (SELECT count(*) FROM exp WHERE exp.request_id = q.request_id) AS impressions,
    (SELECT count(DISTINCT device_id) FROM exp WHERE exp.request_id = q.request_id) AS reach,
    (SELECT count(DISTINCT exp.device_id) FROM exp JOIN conv
       ON conv.request_id = exp.request_id AND conv.device_id = exp.device_id
     WHERE exp.request_id = q.request_id) AS exposed_converters
  FROM q
)
SELECT request_id, total_universe, total_converters, impressions, reach,
  CAST(impressions AS DOUBLE) / NULLIF(reach, 0) AS frequency,
  exposed_converters,
  CAST(exposed_converters AS DOUBLE) / NULLIF(reach, 0) AS exposed_conversion_rate,
  total_universe - reach AS unexposed_audience,
  total_converters - exposed_converters AS unexposed_converters,
  CAST(total_converters - exposed_converters AS DOUBLE) / NULLIF(total_universe - reach, 0)
    AS unexposed_conversion_rate,
  (CAST(exposed_converters AS DOUBLE) / NULLIF(reach, 0))
    / NULLIF(CAST(total_converters - exposed_converters AS DOUBLE) / NULLIF(total_universe - reach, 0), 0)
    - 1 AS lift
FROM c
"""

APP_USAGE_IN_QUALIFIED_UNIVERSE_SQL = f"""
WITH u AS (SELECT DISTINCT request_id, device_id FROM ({QUALIFIED_UNIVERSE_V2_SQL}) WHERE device_id IS NOT NULL),
dedup AS ({DEDUP_IDENTITY_MAP_SQL}),
s AS (
  SELECT DISTINCT m.device_id, s.start_ts AS use_time,
         date_diff('minute', s.start_ts, s.end_ts) AS session_minutes
  FROM app_sessions s JOIN app_catalog c ON c.app_id = s.app_id
  JOIN dedup m ON m.hardware_token = s.hardware_token
  WHERE c.app_name = 'Harbor Lumen' AND (s.country = 'US' OR s.partition_country = 'US')
    AND s.end_ts IS NOT NULL AND date_diff('second', s.start_ts, s.end_ts) > 60
    AND s.partition_ts {_PERIOD} AND m.device_id IS NOT NULL
)
SELECT DISTINCT u.request_id, s.device_id, s.use_time, s.session_minutes
FROM u JOIN s USING (device_id)
"""
