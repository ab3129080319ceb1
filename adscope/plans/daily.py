"""Jobs over daily v1 universes, every day computed in one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adscope.operators import daily as DY
from adscope.plans.common import (
    DEFAULT_COUNTRY, DEFAULT_END, DEFAULT_START, REPORT_COUNTRIES, prepare,
)
from adscope.plans.universe import (
    current_identity_map,
    APP_OPEN_DEVICE_AUDIENCE_SQL, DELIVERY_DEVICE_AUDIENCE_SQL, HARDWARE_DEVICE_AUDIENCE_SQL,
)
from adscope.session import source_table_path
from adscope.sources.partitioned import replace_partitions
from adscope.sources.tables import Sources


def _audiences(src: Sources, countries) -> DataFrame:
    raw = src.device_map
    return DY.daily_source_audiences(
        src.hardware_pings, src.ad_deliveries, src.app_opens, raw,
        current_identity_map(src), countries,
    )


def _days(src: Sources) -> DataFrame:
    return DY.partition_days(src.hardware_pings, src.ad_deliveries, src.app_opens)


def universe_size_by_day(spark: SparkSession, base_dir: str, countries=REPORT_COUNTRIES) -> DataFrame:
    """Daily v1 universe size per country, with each source's contribution."""
    prepare(spark)
    src = Sources(spark, base_dir)
    return DY.universe_size_by_day(_audiences(src, countries), _days(src), countries)


def approx_universe_size(spark: SparkSession, base_dir: str, countries=REPORT_COUNTRIES) -> DataFrame:
    """Approximate daily v1 universe size per country."""
    prepare(spark)
    src = Sources(spark, base_dir)
    return DY.approx_universe_size(_audiences(src, countries), _days(src), countries)


def universe_source_overlap(
    spark: SparkSession, base_dir: str, start=DEFAULT_START, end=DEFAULT_END,
    country: str = DEFAULT_COUNTRY,
) -> DataFrame:
    """Universe devices per combination of the three sources."""
    prepare(spark)
    src = Sources(spark, base_dir)
    raw = src.device_map
    return DY.universe_source_overlap(
        src.hardware_pings, src.ad_deliveries, src.app_opens, raw, current_identity_map(src),
        start, end, country,
    )


def universe_daily_table(
    spark: SparkSession, base_dir: str, country: str = DEFAULT_COUNTRY,
    days: list | None = None, root: str | None = None,
) -> DataFrame:
    """Job: keep a per-day v1 universe table, one partition per day.

    Writes use dynamic partition overwrite: only the days computed in this
    run are replaced, so rerunning a day never duplicates it and a run
    that stopped midway is finished by running it again.  ``days`` limits
    the run to those dates (all partition days by default).
    """
    prepare(spark)
    src = Sources(spark, base_dir)
    universe = DY.daily_universe(_audiences(src, [country]), country)
    if days is not None:
        universe = universe.filter(F.col("day").isin([str(d) for d in days]))
    path = source_table_path(spark, "universe_daily_table", base_dir, root, (country,))
    computed = _days(src).select(F.col("day").cast("string")) if days is None else spark.createDataFrame(
        [(str(d),) for d in days], "day string"
    )
    # A row without a device for each computed day, so that a day that has
    # become empty loses its old rows too.
    universe = universe.withColumn("listed", F.lit(True)).unionByName(
        computed.select(F.col("day").cast(universe.schema["day"].dataType), F.lit(None).cast("string").alias("device_id"),
                        F.lit(False).alias("listed"))
    )
    replace_partitions(universe, path, "day")
    return spark.read.schema(universe.schema).parquet(path).filter("listed").select("day", "device_id")


_DAY_AUDIENCES_SQL = """
WITH dedup AS (
  SELECT hardware_id, hardware_token, ad_id, device_id FROM (
    SELECT *, row_number() OVER (PARTITION BY ad_id ORDER BY hardware_id DESC NULLS FIRST,
      hardware_token ASC NULLS LAST, device_id ASC NULLS LAST) AS rn FROM device_map) WHERE rn = 1
),
a AS (
  SELECT p.partition_country AS country, CAST(p.partition_ts AS DATE) AS day, 'hardware' AS source, m.device_id
  FROM hardware_pings p LEFT JOIN dedup m ON m.hardware_token = p.hardware_token
  UNION ALL
  SELECT e.device_country, CAST(e.partition_ts AS DATE), 'delivery', COALESCE(e.device_ids[1], m.device_id)
  FROM ad_deliveries e LEFT JOIN dedup m ON split_part(e.ad_ids, ',', 1) = m.ad_id
  WHERE e.type = 1 AND e.dropped IS DISTINCT FROM TRUE AND (e.exchange_id = 6 OR e.seller_id = '86')
  UNION ALL
  SELECT o.partition_country, CAST(o.partition_ts AS DATE), 'app_open', m.device_id
  FROM app_opens o LEFT JOIN device_map m ON m.hardware_token = o.hardware_token
),
days AS (
  SELECT DISTINCT CAST(partition_ts AS DATE) AS day FROM hardware_pings
  UNION SELECT DISTINCT CAST(partition_ts AS DATE) FROM ad_deliveries
  UNION SELECT DISTINCT CAST(partition_ts AS DATE) FROM app_opens
)
"""

UNIVERSE_SIZE_BY_DAY_SQL = _DAY_AUDIENCES_SQL + """
SELECT c.country, d.day,
  (SELECT count(DISTINCT device_id) FROM a WHERE a.country = c.country AND a.day = d.day) AS devices,
  (SELECT count(DISTINCT device_id) FROM a WHERE a.country = c.country AND a.day = d.day
     AND source = 'hardware') AS hardware,
  (SELECT count(DISTINCT device_id) FROM a WHERE a.country = c.country AND a.day = d.day
     AND source = 'delivery') AS delivery,
  (SELECT count(DISTINCT device_id) FROM a WHERE a.country = c.country AND a.day = d.day
     AND source = 'app_open') AS app_open
FROM days d, (SELECT unnest(['US', 'CA', 'MX']) AS country) c
"""

UNIVERSE_DAILY_TABLE_SQL = _DAY_AUDIENCES_SQL + """
SELECT DISTINCT day, device_id FROM a WHERE country = 'US'
"""

UNIVERSE_SOURCE_OVERLAP_SQL = f"""
WITH p AS (
  SELECT device_id, 'hardware' AS source FROM ({HARDWARE_DEVICE_AUDIENCE_SQL})
  UNION ALL SELECT device_id, 'delivery' FROM ({DELIVERY_DEVICE_AUDIENCE_SQL})
  UNION ALL SELECT device_id, 'app_open' FROM ({APP_OPEN_DEVICE_AUDIENCE_SQL})
),
f AS (
  SELECT device_id, bool_or(source = 'hardware') AS in_hardware,
    bool_or(source = 'delivery') AS in_delivery, bool_or(source = 'app_open') AS in_app_open
  FROM p WHERE device_id IS NOT NULL GROUP BY device_id
)
SELECT in_hardware, in_delivery, in_app_open, count(*) AS devices FROM f GROUP BY ALL
"""
