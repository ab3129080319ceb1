"""Jobs over the placement files that clients send."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adscope.operators import placements as P
from adscope.plans.campaigns import CAMPAIGN_IDS_FOR_REQUEST_SQL, campaign_parts
from adscope.plans.common import prepare, write_table
from adscope.sources.placement_files import load_placement_files, read_placement_lines
from adscope.sources.tables import Sources


def placement_files(
    spark: SparkSession, base_dir: str, path: str | None = None, root: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Job: load the clients' placement files and list the rejected ones.

    The files are read from ``path``, a folder of CSV files.  Without it, their
    lines come from the ``placement_mapping`` table of ``base_dir``, where they
    are kept as they arrived; lines with one id are copies and count once.
    Rows and rejected files are written as tables.
    """
    prepare(spark)
    lines = read_placement_lines(spark, path) if path else Sources(spark, base_dir).placement_mapping.distinct()
    rows, rejected = load_placement_files(lines)
    source = path or base_dir
    return (
        write_table(rows, "placement_files_load", source, root=root),
        write_table(rejected, "placement_files_rejected", source, root=root),
    )


def placement_files_load(
    spark: SparkSession, base_dir: str, path: str | None = None, root: str | None = None
) -> DataFrame:
    """Job: the rows of all placement files that have no bad line."""
    return placement_files(spark, base_dir, path, root)[0]


def placement_delivery_report(
    spark: SparkSession, base_dir: str, path: str | None = None, root: str | None = None
) -> DataFrame:
    """Job: delivered impressions and reach under the clients' own line item names."""
    mapping, _ = placement_files(spark, base_dir, path, root)
    report = P.placement_delivery(mapping, Sources(spark, base_dir).ad_deliveries)
    return write_table(report, "placement_delivery_report", base_dir, (path,), root)


def placement_file_reconciliation(
    spark: SparkSession, base_dir: str, path: str | None = None, root: str | None = None
) -> DataFrame:
    """Job: the clients' placement files against real delivery.

    Shows placements that ran but are in no file, placements in a file that
    never ran, and placements of campaigns that the request did not order.
    """
    mapping, _ = placement_files(spark, base_dir, path, root)
    src = Sources(spark, base_dir)
    found = P.reconcile_placements(mapping, campaign_parts(src).campaign_ids(), src.ad_deliveries)
    return write_table(found, "placement_file_reconciliation", base_dir, (path,), root)


# Reference SQL (DuckDB dialect).  A record is ten fields, each plain or in quotes.
_FIELD = r'(?:"(?:[^"]|"")*"|[^",]*)'
_NAMES = (
    "request_id", "line_item_name", "camp_start", "camp_end", "campaign_name",
    "campaign_id", "flight_name", "flight_id", "creative_name", "creative_id",
)


def _field_sql(name: str, number: int) -> str:
    record = ",".join(f"({_FIELD})" if i == number else _FIELD for i in range(len(_NAMES)))
    raw = f"regexp_extract(line, '^{record}$', 1)"
    return f"""nullif(CASE WHEN starts_with({raw}, '"') THEN replace({raw}[2:-2], '""', '"') ELSE {raw} END, '') AS {name}"""


_TIMES, _TEXTS = ("camp_start", "camp_end"), [n for n in _NAMES if n.endswith("_name")]
_IDS = [n for n in _NAMES if n.endswith("_id")]
_BAD_SQL = " OR ".join([
    f"NOT regexp_full_match(line, '{','.join([_FIELD] * len(_NAMES))}')",
    *[f"({n} IS NOT NULL AND (NOT regexp_full_match({n}, '[+-]?[0-9]+') OR TRY_CAST({n} AS BIGINT) IS NULL))" for n in _IDS],
    *[f"({n} IS NOT NULL AND (NOT regexp_full_match({n}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')"
      f" OR TRY_CAST({n} AS TIMESTAMP) IS NULL))" for n in _TIMES],
    *[f"length({n}) > 556" for n in _TEXTS],
])
PLACEMENT_FILES_LOAD_SQL = f"""
WITH f AS (
  SELECT file_name, line, {', '.join(_field_sql(n, i) for i, n in enumerate(_NAMES))}
  FROM (SELECT DISTINCT * FROM placement_mapping)
)
SELECT file_name, {', '.join(
    f"TRY_CAST({n} AS {'BIGINT' if n in _IDS else 'TIMESTAMP'}) AS {n}" if n not in _TEXTS else n for n in _NAMES)}
FROM f WHERE file_name NOT IN (SELECT file_name FROM f WHERE {_BAD_SQL})
"""

PLACEMENT_DELIVERY_REPORT_SQL = f"""
WITH p AS (SELECT DISTINCT request_id, line_item_name, campaign_id, flight_id, creative_id FROM ({PLACEMENT_FILES_LOAD_SQL})),
imp AS (
  SELECT DISTINCT delivery_id, campaign_id, flight_id, creative_id, device_ids[1] AS device_id, CAST(event_ts AS DATE) AS day
  FROM ad_deliveries WHERE type = 1 AND dropped IS DISTINCT FROM TRUE
)
SELECT p.request_id, p.line_item_name,
  count(DISTINCT CASE WHEN p.campaign_id + p.flight_id + p.creative_id IS NOT NULL
    THEN (p.campaign_id, p.flight_id, p.creative_id) END) AS placements,
  count(delivery_id) AS impressions, count(DISTINCT device_id) AS reach, min(day) AS first_day, max(day) AS last_day
FROM p LEFT JOIN imp USING (campaign_id, flight_id, creative_id)
GROUP BY p.request_id, p.line_item_name
"""

PLACEMENT_FILE_RECONCILIATION_SQL = f"""
WITH m AS (
  SELECT DISTINCT request_id, campaign_id, flight_id, creative_id FROM ({PLACEMENT_FILES_LOAD_SQL})
  WHERE request_id + campaign_id + flight_id + creative_id IS NOT NULL
),
pairs AS ({CAMPAIGN_IDS_FOR_REQUEST_SQL}),
imp AS (
  SELECT campaign_id, flight_id, creative_id, count(DISTINCT delivery_id) AS n
  FROM ad_deliveries WHERE type = 1 AND dropped IS DISTINCT FROM TRUE GROUP BY ALL
),
placements AS (
  SELECT * FROM m UNION SELECT request_id, campaign_id, flight_id, creative_id FROM pairs JOIN imp USING (campaign_id)
)
SELECT p.*, m.request_id IS NOT NULL AS mapped, pairs.request_id IS NOT NULL AS ordered, coalesce(n, 0) AS impressions
FROM placements p
LEFT JOIN m USING (request_id, campaign_id, flight_id, creative_id)
LEFT JOIN pairs ON pairs.request_id = p.request_id AND pairs.campaign_id = p.campaign_id
LEFT JOIN imp ON imp.campaign_id = p.campaign_id AND imp.flight_id IS NOT DISTINCT FROM p.flight_id
  AND imp.creative_id IS NOT DISTINCT FROM p.creative_id
"""
