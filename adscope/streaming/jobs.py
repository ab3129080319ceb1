"""Structured Streaming jobs over raw tables as their files land.

Exactly-once pattern used throughout:

* repeated rows are removed with stateful ``dropDuplicates`` on the row's
  key, whose state is committed with each micro-batch;
* each micro-batch writes its partial result into its own ``batch_id``
  partition with a partition overwrite, so a batch replayed after a restart
  replaces its own output instead of adding to it;
* the reported result rolls the partials up.

Progress lives in the query's checkpoint under the shared folder, so a
stopped job resumes exactly where it left off.  The jobs run with an
``availableNow`` trigger: they process what has landed and stop.  Rows that
arrive late are never dropped by a watermark; lateness rules are explicit
filters on the rows' own times, so results do not depend on arrival order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adscope.functions.columns import (
    OWNED_EXCHANGE_ID,
    OWNED_SELLER_ID,
    day_of,
    epoch_micros,
    first_ad_id,
    first_device,
    is_impression,
    is_owned_inventory,
    minutes_crossed,
)
from adscope.operators import monitoring as M
from adscope.operators.usage import qualifying_sessions
from adscope.plans.common import DEFAULT_COUNTRY, prepare
from adscope.plans.daily import UNIVERSE_DAILY_TABLE_SQL
from adscope.plans.monitoring import TASK_FAILURE_ALERTS_SQL
from adscope.plans.universe import current_identity_map
from adscope.session import source_table_path
from adscope.sources.schemas import TABLES
from adscope.sources.tables import Sources, read_table

LATENESS_MICROS = 48 * 3_600_000_000
STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_stream(spark: SparkSession, base_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """The raw table ``name`` under ``base_dir`` as a stream, with its declared schema.

    The location is matched as a pattern, so a table that is one file and a
    table that is a folder of landing files both work.
    """
    reader = spark.readStream.schema(TABLES[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(f"{base_dir.rstrip('/')}/{name}.parque[t]")


def _state_store(spark: SparkSession) -> None:
    """Keep dedup state in RocksDB (on disk, not heap) unless one is configured."""
    if not spark.conf.get(STATE_STORE_CONF, None):
        spark.conf.set(STATE_STORE_CONF, ROCKSDB_PROVIDER)


def _run(writer) -> None:
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def _partial_writer(path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink writing each batch into its own partition, idempotently."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        try:
            batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode(
                "overwrite"
            ).partitionBy("batch_id").parquet(path)
        finally:
            spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)

    return write


def _rollup_writer(path: str, keys: list[str], sums: dict[str, str] | None = None):
    """foreachBatch sink that pre-aggregates a batch by ``keys`` and writes it idempotently."""
    write = _partial_writer(path)
    aggs = [F.count(F.lit(1)).alias("n")] + [
        F.sum(src).alias(dst) for dst, src in (sums or {}).items()
    ]

    def run(batch: DataFrame, batch_id: int) -> None:
        write(batch.groupBy(*keys).agg(*aggs), batch_id)

    return run


def _batch_ids(spark: SparkSession, path: str) -> list[int]:
    """Batch ids of the committed partitions under ``path``."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    return sorted(
        int(st.getPath().getName().split("=", 1)[1])
        for st in fs.listStatus(p)
        if st.isDirectory() and st.getPath().getName().startswith("batch_id=")
    )


def read_rollup(
    spark: SparkSession, path: str, keys: list[str], sums: list[str], schema: str
) -> DataFrame:
    """The partials at ``path`` in one snapshot, with ``schema`` as their columns.

    A compaction sums the latest snapshot and the batches after it by
    ``keys`` and writes the result as partition ``batch_id = -(K + 1)``, K
    being the newest batch it covers (batch ids start at 0).  Readers take the newest snapshot plus the
    batches after it, so nothing is deleted and a stop between the two
    steps changes no result.
    """
    ids = _batch_ids(spark, path)
    if not ids:
        return spark.createDataFrame([], schema)
    snapshots = [-i - 1 for i in ids if i < 0]
    covered = max(snapshots) if snapshots else -1
    newer = [i for i in ids if i > covered]

    def current(upto: int) -> DataFrame:
        df = spark.read.schema(f"{schema}, batch_id long").parquet(path)
        keep = F.col("batch_id") > F.lit(upto)
        if upto >= 0:
            keep = keep | (F.col("batch_id") == F.lit(-upto - 1))
        return df.filter(keep)

    if newer:
        top = max(newer)
        snap = current(covered).filter(F.col("batch_id") <= F.lit(top)).groupBy(*keys).agg(
            *[F.sum(c).alias(c) for c in sums]
        )
        _partial_writer(path)(snap, -top - 1)
        covered = top
    return current(covered).drop("batch_id")


def _paths(
    spark: SparkSession, name: str, base_dir: str, root: str | None, parameters: tuple = ()
) -> tuple[str, str]:
    base = source_table_path(spark, name, base_dir, root, parameters)
    return f"{base}/data", f"{base}/_checkpoint"


def _impression_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return (
        read_stream(spark, base_dir, "ad_deliveries")
        .filter(is_impression())
        .dropDuplicates(["delivery_id"])
    )


def delivery_stream_dedup(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Append each delivery id once to a Parquet sink, however late a repeat arrives.

    The file sink commits its files with each batch, and readers see only
    committed files, so a restart never writes a delivery twice.
    """
    prepare(spark)
    _state_store(spark)
    data, ckpt = _paths(spark, "delivery_stream_dedup", base_dir, root)
    stream = read_stream(spark, base_dir, "ad_deliveries").dropDuplicates(["delivery_id"])
    _run(
        stream.writeStream.format("parquet").option("path", data)
        .option("checkpointLocation", ckpt).outputMode("append")
    )
    cols = [f.name for f in TABLES["ad_deliveries"].fields]
    return spark.read.schema(TABLES["ad_deliveries"]).parquet(data).select(*cols)


def stream_campaign_reach(
    spark: SparkSession, base_dir: str, root: str | None = None,
) -> DataFrame:
    """Running impressions and reach per campaign over all time."""
    prepare(spark)
    _state_store(spark)
    data, ckpt = _paths(spark, "stream_campaign_reach", base_dir, root)
    stream = _impression_stream(spark, base_dir).select("campaign_id", first_device().alias("device_id"))
    _run(stream.writeStream.foreachBatch(_rollup_writer(data, ["campaign_id", "device_id"]))
         .option("checkpointLocation", ckpt))
    partials = read_rollup(spark, data, ["campaign_id", "device_id"], ["n"],
                           "campaign_id long, device_id string, n long")
    per_device = partials.groupBy("campaign_id", "device_id").agg(F.sum("n").alias("n"))
    return per_device.groupBy("campaign_id").agg(
        F.sum("n").cast("long").alias("impressions"), F.count("device_id").alias("reach")
    )


def stream_hourly_impressions(
    spark: SparkSession, base_dir: str, root: str | None = None,
) -> DataFrame:
    """Impressions and devices per campaign and event hour, two-day lateness allowance.

    A row counts only if it landed at most 48 hours after its event, a rule
    on the row's own times, so the result is the same in any arrival order.
    """
    prepare(spark)
    _state_store(spark)
    data, ckpt = _paths(spark, "stream_hourly_impressions", base_dir, root)
    lag = epoch_micros("partition_ts") - epoch_micros("event_ts")
    stream = (
        read_stream(spark, base_dir, "ad_deliveries")
        .filter(is_impression() & (lag <= F.lit(LATENESS_MICROS)))
        .dropDuplicates(["delivery_id"])
        .select("campaign_id", F.date_trunc("hour", "event_ts").cast("timestamp_ntz").alias("hour"),
                first_device().alias("device_id"))
    )
    _run(stream.writeStream.foreachBatch(_rollup_writer(data, ["campaign_id", "hour", "device_id"]))
         .option("checkpointLocation", ckpt))
    partials = read_rollup(spark, data, ["campaign_id", "hour", "device_id"], ["n"],
                           "campaign_id long, hour timestamp_ntz, device_id string, n long")
    per_device = partials.groupBy("campaign_id", "hour", "device_id").agg(F.sum("n").alias("n"))
    return per_device.groupBy("campaign_id", "hour").agg(
        F.sum("n").cast("long").alias("impressions"), F.count("device_id").alias("devices")
    )


def stream_app_minutes(
    spark: SparkSession, base_dir: str, root: str | None = None,
) -> DataFrame:
    """Hourly sessions and viewing minutes per app, two-day lateness allowance."""
    prepare(spark)
    _state_store(spark)
    data, ckpt = _paths(spark, "stream_app_minutes", base_dir, root)
    cols = [f.name for f in TABLES["app_sessions"].fields]
    lag = epoch_micros("partition_ts") - epoch_micros("start_ts")
    stream = (
        qualifying_sessions(read_stream(spark, base_dir, "app_sessions"))
        .filter(lag <= F.lit(LATENESS_MICROS))
        .dropDuplicates(cols)
        .select("app_id", F.date_trunc("hour", "start_ts").cast("timestamp_ntz").alias("hour"),
                minutes_crossed("start_ts", "end_ts").alias("minutes"))
    )
    _run(stream.writeStream.foreachBatch(_rollup_writer(data, ["app_id", "hour"], {"minutes": "minutes"}))
         .option("checkpointLocation", ckpt))
    partials = read_rollup(spark, data, ["app_id", "hour"], ["n", "minutes"],
                           "app_id long, hour timestamp_ntz, n long, minutes long")
    return partials.groupBy("app_id", "hour").agg(
        F.sum("n").cast("long").alias("sessions"), F.sum("minutes").cast("long").alias("minutes")
    )


def stream_universe_by_day(
    spark: SparkSession, base_dir: str, country: str = DEFAULT_COUNTRY, root: str | None = None,
    exchange_id: int = OWNED_EXCHANGE_ID, seller_id: str = OWNED_SELLER_ID,
) -> DataFrame:
    """Daily v1 universe, adding devices as hardware, delivery and app-open rows land.

    The identity map is a fixed lookup joined to each stream; distinct
    (day, device) pairs are kept in state and appended once to a file sink.
    """
    prepare(spark)
    _state_store(spark)
    data, ckpt = _paths(
        spark, "stream_universe_by_day", base_dir, root, (country, exchange_id, seller_id)
    )
    raw = read_table(spark, base_dir, "device_map")
    dedup = current_identity_map(Sources(spark, base_dir))
    hm = dedup.select("hardware_token", "device_id").filter(F.col("hardware_token").isNotNull())
    rm = raw.select("hardware_token", "device_id").filter(F.col("hardware_token").isNotNull())
    am = dedup.select(F.col("ad_id").alias("first_ad_id"), "device_id").filter(
        F.col("first_ad_id").isNotNull()
    )

    def tokens(name: str) -> DataFrame:
        return read_stream(spark, base_dir, name).filter(
            F.col("partition_country") == F.lit(country)
        ).select(day_of("partition_ts").alias("day"), "hardware_token")

    hw = tokens("hardware_pings").join(hm, "hardware_token", "left").select("day", "device_id")
    ao = tokens("app_opens").join(rm, "hardware_token", "left").select("day", "device_id")
    q = read_stream(spark, base_dir, "ad_deliveries").filter(
        is_impression() & is_owned_inventory(exchange_id, seller_id)
        & (F.col("device_country") == F.lit(country))
    ).select(day_of("partition_ts").alias("day"), first_device().alias("first"),
             first_ad_id().alias("first_ad_id"))
    dl = q.join(am, "first_ad_id", "left").select(
        "day", F.coalesce("first", "device_id").alias("device_id")
    )
    universe = hw.unionByName(dl).unionByName(ao).dropDuplicates(["day", "device_id"])
    _run(
        universe.writeStream.format("parquet").option("path", data)
        .option("checkpointLocation", ckpt).outputMode("append")
    )
    return spark.read.schema(universe.schema).parquet(data)


ALERT_COLUMNS = (
    "run_id string, run_date date, process_name string, status string, message string, payload string"
)


def stream_task_alerts(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """An alert row for each failed run, refreshed as the run's log lines land.

    A streaming aggregation keeps each run's distinct log rows in state
    (repeats collapse there), and each micro-batch recomputes the alerts of
    only the runs it updated.  The result keeps each run's latest alert, so
    a run appears once and its trail includes lines that landed after the
    error.
    """
    prepare(spark)
    _state_store(spark)
    base = source_table_path(spark, "stream_task_alerts_by_run", base_dir, root)
    alerts_path, ckpt = f"{base}/alerts", f"{base}/_checkpoint"
    write_alerts = _partial_writer(alerts_path)
    cols = [f.name for f in TABLES["task_log"].fields]

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(F.explode("rows").alias("r")).select("r.*")
        alerts = M.task_failure_alerts(rows).filter(F.col("failed")).drop("failed")
        write_alerts(alerts, batch_id)

    per_run = read_stream(spark, base_dir, "task_log").groupBy("run_id").agg(
        F.collect_set(F.struct(*cols)).alias("rows")
    )
    _run(per_run.writeStream.outputMode("update").foreachBatch(on_batch)
         .option("checkpointLocation", ckpt))
    latest = Window.partitionBy("run_id").orderBy(F.desc("batch_id"))
    return (
        spark.read.schema(f"{ALERT_COLUMNS}, batch_id long").parquet(alerts_path)
        .withColumn("rn", F.row_number().over(latest))
        .filter(F.col("rn") == 1)
        .select("run_id", "run_date", "process_name", "status", "message", "payload")
    )


# Reference SQL (DuckDB dialect): each job's final result over the whole table.
_IMPRESSIONS_SQL = """
SELECT DISTINCT delivery_id, campaign_id, event_ts, partition_ts, device_ids[1] AS device_id
FROM ad_deliveries WHERE type = 1 AND dropped IS DISTINCT FROM TRUE
"""

DELIVERY_STREAM_DEDUP_SQL = "SELECT DISTINCT * FROM ad_deliveries"

STREAM_CAMPAIGN_REACH_SQL = f"""
SELECT campaign_id, count(*) AS impressions, count(DISTINCT device_id) AS reach
FROM ({_IMPRESSIONS_SQL}) GROUP BY campaign_id
"""

STREAM_HOURLY_IMPRESSIONS_SQL = f"""
SELECT campaign_id, date_trunc('hour', event_ts) AS hour, count(*) AS impressions,
  count(DISTINCT device_id) AS devices
FROM ({_IMPRESSIONS_SQL}) WHERE partition_ts <= event_ts + INTERVAL 48 HOUR
GROUP BY ALL
"""

STREAM_APP_MINUTES_SQL = """
SELECT app_id, date_trunc('hour', start_ts) AS hour, count(*) AS sessions,
  CAST(sum(date_diff('minute', start_ts, end_ts)) AS BIGINT) AS minutes
FROM (SELECT DISTINCT * FROM app_sessions)
WHERE end_ts IS NOT NULL AND date_diff('second', start_ts, end_ts) > 60
  AND partition_ts <= start_ts + INTERVAL 48 HOUR
GROUP BY ALL
"""

STREAM_UNIVERSE_BY_DAY_SQL = UNIVERSE_DAILY_TABLE_SQL

STREAM_TASK_ALERTS_SQL = f"""
SELECT run_id, run_date, process_name, status, message, payload
FROM ({TASK_FAILURE_ALERTS_SQL}) WHERE failed
"""
