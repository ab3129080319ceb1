"""Jobs that load raw files and keep current-state tables, safe to rerun.

* Delivery and session ingests read raw files with declared schemas,
  quarantine bad rows with a reason, and merge good rows into day-partitioned
  targets.  Only the days a batch touches are rewritten (dynamic partition
  overwrite), so a rerun or an overlapping batch adds nothing.
* Current-state merges (requests, orders) keep one row per key chosen by a
  total order.  Picking the winner under a total order is associative and
  idempotent, so any sequence of portions, reruns and restarts ends with the
  same table as one run over everything seen.  Each merge writes a new
  table version, so a stopped run leaves the table as before or after it.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adscope.functions.columns import DEFAULT_PREFIX, day_of
from adscope.operators import campaigns as C
from adscope.operators.revision import pick_revision
from adscope.plans.campaigns import ORDER_FIRST_REVISION_SQL, RESOLVE_REQUESTS_SQL
from adscope.plans.common import prepare
from adscope.session import source_table_path
from adscope.sources import versioned
from adscope.sources.partitioned import replace_partitions
from adscope.sources.schemas import AD_DELIVERIES, APP_SESSIONS
from adscope.sources.tables import Sources, read_table

log = logging.getLogger(__name__)

DELIVERY_REQUIRED = ["delivery_id", "event_ts", "partition_ts", "type", "campaign_id"]
SESSION_REQUIRED = ["hardware_token", "app_id", "start_ts", "end_ts"]


def _first_null(cols: Sequence[str]) -> Column:
    """Name of the first null column among ``cols``, or null."""
    expr = None
    for c in cols:
        expr = (F.when(F.col(c).isNull(), F.lit(c)) if expr is None
                else expr.when(F.col(c).isNull(), F.lit(c)))
    return expr


def _null_safe_anti(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> DataFrame:
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return left.join(right, cond, "left_anti")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))


def within_days(existing: DataFrame, new_rows: DataFrame, day_col: str = "day") -> DataFrame:
    """Rows of ``existing`` from the first to the last day of ``new_rows``.

    The days are read first and stand in the filter as values, so Spark lists
    and reads only the partitions between them.
    """
    day = F.col(day_col)
    first, last, undated = new_rows.agg(F.min(day), F.max(day), F.count_if(day.isNull())).first()
    between = day.between(F.lit(first), F.lit(last)) if first is not None else F.lit(False)
    return existing.filter(between | day.isNull() if undated else between)


def merge_into_days(
    new_rows: DataFrame, path: str, key: Sequence[str], day_col: str = "day", null_safe: bool = False
) -> DataFrame:
    """Merge ``new_rows`` into the day-partitioned table at ``path``.

    Rows whose ``key`` already exists in their day are ignored.  Only the
    touched days are read, merged and rewritten; the merged days are
    checkpointed first, so the rewrite never reads the files it replaces.
    """
    spark = new_rows.sparkSession
    key = list(key)
    fresh = new_rows.dropDuplicates(key) if not null_safe else new_rows.distinct()
    schema = fresh.schema
    if _exists(spark, path):
        existing = spark.read.schema(schema).parquet(path)
        touched = fresh.select(day_col).distinct()
        near = within_days(existing, new_rows, day_col)
        current = near.join(
            touched, near[day_col].eqNullSafe(touched[day_col]), "left_semi"
        ).select(*fresh.columns)
        if null_safe:
            added = _null_safe_anti(fresh, current, key)
        else:
            added = fresh.join(current.select(*key), key, "left_anti")
        fresh = current.unionByName(added).checkpoint(eager=True)
    replace_partitions(fresh, path, day_col)
    return spark.read.schema(schema).parquet(path)


@dataclass
class IngestResult:
    target: DataFrame
    quarantine: DataFrame


def ingest_delivery_rows(raw: DataFrame, root: str) -> IngestResult:
    """Quarantine bad delivery rows and merge good ones by delivery id."""
    reason = _first_null(DELIVERY_REQUIRED)
    tagged = raw.withColumn("reason", reason)
    bad = tagged.filter(F.col("reason").isNotNull()).withColumn("day", day_of("partition_ts"))
    good = tagged.filter(F.col("reason").isNull()).drop("reason").withColumn("day", day_of("partition_ts"))
    quarantine = merge_into_days(bad, f"{root}/quarantine", bad.columns, null_safe=True)
    target = merge_into_days(good, f"{root}/target", ["delivery_id"])
    cols = [f.name for f in AD_DELIVERIES.fields]
    return IngestResult(target.select(*cols), quarantine.select(*cols, "reason"))


def ingest_deliveries(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Job: load raw deliveries, quarantine bad rows, merge by delivery id by day."""
    prepare(spark)
    result = ingest_delivery_rows(
        read_table(spark, base_dir, "ad_deliveries"), source_table_path(spark, "ingest_deliveries", base_dir, root)
    )
    return result.target


def ingest_session_rows(raw: DataFrame, root: str) -> IngestResult:
    """Quarantine broken sessions and write clean distinct ones by day."""
    missing = None
    for c in SESSION_REQUIRED:
        missing = F.col(c).isNull() if missing is None else missing | F.col(c).isNull()
    reason = F.when(missing, F.lit("missing field")).when(
        F.col("end_ts") < F.col("start_ts"), F.lit("end before start")
    )
    tagged = raw.distinct().withColumn("reason", reason).withColumn("day", day_of("partition_ts"))
    cols = [f.name for f in APP_SESSIONS.fields]
    bad = tagged.filter(F.col("reason").isNotNull())
    good = tagged.filter(F.col("reason").isNull()).drop("reason")
    quarantine = merge_into_days(bad, f"{root}/quarantine", bad.columns, null_safe=True)
    target = merge_into_days(good, f"{root}/target", good.columns, null_safe=True)
    return IngestResult(target.select(*cols), quarantine.select(*cols, "reason"))


def ingest_sessions(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Job: load raw sessions, quarantine broken ones, write clean ones by day."""
    prepare(spark)
    result = ingest_session_rows(
        read_table(spark, base_dir, "app_sessions"), source_table_path(spark, "ingest_sessions", base_dir, root)
    )
    return result.target


def merge_current_state(
    new_rows: DataFrame, path: str, keys: Sequence[str], order: list[Column]
) -> DataFrame:
    """Merge ``new_rows`` into the versioned current-state table at ``path``.

    The stored winners and the new rows compete under ``order``; the result
    is written as the next version.
    """
    spark = new_rows.sparkSession
    current = versioned.read_current(spark, path)
    rows = new_rows if current is None else current.select(*new_rows.columns).unionByName(new_rows)
    return versioned.write_next(pick_revision(rows, keys, order), path)


def merge_opportunities(opportunities: DataFrame, path: str, prefix: str = DEFAULT_PREFIX):
    """Upsert ticket revisions into the current request table.

    Returns the table and the number of rows skipped because their ticket
    is null or does not parse.
    """
    parsed = C.parse_tickets(opportunities, prefix)
    skipped = parsed.filter(F.col("request_id").isNull()).count()
    rows = parsed.filter(F.col("request_id").isNotNull()).select(
        *C.REQUEST_COLUMNS, "modified_at"
    )
    table = merge_current_state(rows, path, ["request_id"], C.request_order())
    return table, skipped


def opportunity_current_state(
    spark: SparkSession, base_dir: str, prefix: str = DEFAULT_PREFIX, root: str | None = None
) -> DataFrame:
    """Job: upsert sales-ticket revisions into the current request table."""
    prepare(spark)
    path = source_table_path(spark, "opportunity_current_state", base_dir, root)
    table, skipped = merge_opportunities(Sources(spark, base_dir).opportunities, path, prefix)
    log.info("opportunity_current_state: %d ticket rows skipped", skipped)
    return table.select(*C.REQUEST_COLUMNS)


def merge_sales_orders(sales_orders: DataFrame, path: str) -> DataFrame:
    """Merge order revisions into the table of each order's oldest revision."""
    rows = sales_orders.select(*C.ORDER_COLUMNS, "modified_at")
    return merge_current_state(rows, path, ["order_id"], C.order_revision_order())


def sales_order_dimension_merge(
    spark: SparkSession, base_dir: str, root: str | None = None
) -> DataFrame:
    """Job: merge sales-order revisions into the oldest-revision order table."""
    prepare(spark)
    path = source_table_path(spark, "sales_order_dimension_merge", base_dir, root)
    return merge_sales_orders(Sources(spark, base_dir).sales_orders, path)


# Reference SQL (DuckDB dialect) for the tables after one run over the whole input.

INGEST_DELIVERIES_SQL = """
SELECT DISTINCT * FROM ad_deliveries
WHERE delivery_id IS NOT NULL AND event_ts IS NOT NULL AND partition_ts IS NOT NULL
  AND type IS NOT NULL AND campaign_id IS NOT NULL
"""

INGEST_SESSIONS_SQL = """
SELECT DISTINCT * FROM app_sessions
WHERE hardware_token IS NOT NULL AND app_id IS NOT NULL AND start_ts IS NOT NULL
  AND end_ts IS NOT NULL AND end_ts >= start_ts
"""

OPPORTUNITY_CURRENT_STATE_SQL = RESOLVE_REQUESTS_SQL
SALES_ORDER_DIMENSION_MERGE_SQL = ORDER_FIRST_REVISION_SQL
