"""Jobs over the job-run step log: trails, durations, alerts and their delivery."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adscope.operators import monitoring as M
from adscope.operators.webhooks import DEFAULT_HEADERS, NO_ADDRESS, Transport, post_webhooks
from adscope.plans.common import prepare, write_table
from adscope.sources.tables import Sources

# Session setting naming the chat webhook that failure alerts go to.
WEBHOOK_URL_CONF = "adscope.alerts.webhook_url"


def run_log_trail(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each run's step messages joined in step order."""
    prepare(spark)
    return M.run_log_trail(Sources(spark, base_dir).task_log)


def run_durations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Start, end, duration, step count and outcome of each run."""
    prepare(spark)
    return M.run_durations(Sources(spark, base_dir).task_log)


def process_failure_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily run and failure counts per process."""
    prepare(spark)
    return M.process_failure_rates(Sources(spark, base_dir).task_log)


def task_failure_alerts(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Job: each run's status and, for failed runs, message and payload, written as a table."""
    prepare(spark)
    return write_table(M.task_failure_alerts(Sources(spark, base_dir).task_log),
                       "task_failure_alerts", base_dir, root=root)


def webhook_delivery(
    spark: SparkSession, base_dir: str, url: str | None = None,
    transport: Transport | None = None, root: str | None = None,
) -> DataFrame:
    """Job: post each failed run's payload to the alert webhook; record the status.

    The alerts are written as a table before anything is sent, and the
    statuses are written once after sending, so a rerun of a later step
    never sends again.  The webhook comes from ``url`` or the session
    setting ``adscope.alerts.webhook_url``; with neither, nothing is sent
    and every status is null.
    """
    prepare(spark)
    alerts = task_failure_alerts(spark, base_dir, root)
    target = url or spark.conf.get(WEBHOOK_URL_CONF, None)
    outbox = alerts.filter(F.col("failed")).select(
        "run_id", "run_date", "process_name", "payload", F.lit(target).cast("string").alias("url")
    )
    sent = post_webhooks(outbox, "url", "payload", transport=transport)
    return write_table(sent, "webhook_delivery", base_dir, root=root)


def custom_webhook_alerts(
    spark: SparkSession, base_dir: str, url: str | None = None, headers: str = json.dumps(DEFAULT_HEADERS),
    transport: Transport | None = None, root: str | None = None,
) -> DataFrame:
    """Job: post each failed run's short alert with custom headers; record the answer.

    ``headers`` is a JSON object as text.  The alerts are written as a table
    before anything is sent.  An alert without an answer has a null status and
    the reason in ``error``; the webhook is found as in ``webhook_delivery``.
    """
    prepare(spark)
    alerts = write_table(
        M.short_failure_alerts(Sources(spark, base_dir).task_log, headers), "short_failure_alerts", base_dir, (headers,), root
    )
    target = url or spark.conf.get(WEBHOOK_URL_CONF, None)
    outbox = alerts.withColumn("url", F.lit(target).cast("string"))
    sent = post_webhooks(outbox, "url", "body", "headers", transport, error_col="error").drop("url")
    return write_table(sent, "custom_webhook_alerts", base_dir, (headers,), root)


def webhook_retry_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many attempts each failed run's alert took, and what they returned."""
    prepare(spark)
    src = Sources(spark, base_dir)
    return M.webhook_retries(src.task_log, src.webhook_attempts)


# Reference SQL (DuckDB dialect).
RUN_LOG_TRAIL_SQL = """
SELECT run_id,
  COALESCE(string_agg(message, ' => ' ORDER BY seq, logged_at, message)
           FILTER (WHERE level <> 'ERROR' AND message IS NOT NULL), '') AS trail,
  count(message) FILTER (WHERE level <> 'ERROR') AS steps
FROM (SELECT DISTINCT * FROM task_log) GROUP BY run_id
"""

_RUNS_SQL = """
WITH t AS (SELECT DISTINCT * FROM task_log),
e AS (
  SELECT run_id, error_code, error_message FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id
      ORDER BY seq DESC, logged_at DESC, error_message ASC NULLS LAST) AS rn
    FROM t WHERE level = 'ERROR') WHERE rn = 1
)
SELECT t.run_id, min(process_name) AS process_name, min(logged_at) AS started_at,
  max(logged_at) AS ended_at, count(*) AS step_rows, count_if(level = 'WARN') AS warn_rows,
  bool_or(level = 'ERROR') AS failed, CAST(min(logged_at) AS DATE) AS run_date,
  any_value(e.error_code) AS error_code, any_value(e.error_message) AS error_message
FROM t LEFT JOIN e USING (run_id) GROUP BY t.run_id
"""

RUN_DURATIONS_SQL = f"""
SELECT run_id, process_name, started_at, ended_at,
  CAST(floor((epoch_us(ended_at) - epoch_us(started_at)) / 1000000) AS BIGINT) AS duration_seconds,
  step_rows, warn_rows, failed
FROM ({_RUNS_SQL})
"""

TASK_FAILURE_ALERTS_SQL = f"""
WITH r AS ({_RUNS_SQL}), tr AS ({RUN_LOG_TRAIL_SQL}),
m AS (
  SELECT r.*, tr.trail,
    CASE WHEN r.failed THEN 'Task "' || COALESCE(r.process_name, '') || '" failed. Error: ('
      || COALESCE(r.error_code, '') || ', ' || COALESCE(r.error_message, '') || ') || LOG: ('
      || COALESCE(tr.trail, '') || ')' END AS message
  FROM r LEFT JOIN tr USING (run_id)
)
SELECT run_id, run_date, process_name, failed,
  CASE WHEN failed THEN 'FAILED WITH ERROR(' || COALESCE(error_code, '') || ', '
       || COALESCE(error_message, '') || ')' ELSE 'SUCCESS' END AS status,
  message,
  CASE WHEN failed THEN CAST(json_object('date', strftime(run_date, '%Y-%m-%d'), 'message', message,
       'process_name', COALESCE(process_name, '')) AS VARCHAR) END AS payload
FROM m
"""

PROCESS_FAILURE_RATES_SQL = f"""
WITH r AS ({_RUNS_SQL}),
c AS (SELECT process_name, run_date, error_code, count(*) AS n FROM r
      WHERE failed AND error_code IS NOT NULL GROUP BY ALL),
top AS (SELECT process_name, run_date, error_code AS top_error FROM (
  SELECT *, row_number() OVER (PARTITION BY process_name, run_date ORDER BY n DESC, error_code) AS rn
  FROM c) WHERE rn = 1)
SELECT r.process_name, r.run_date, count(*) AS runs, count_if(failed) AS failed_runs,
  CAST(count_if(failed) AS DOUBLE) / count(*) AS failure_rate, any_value(top.top_error) AS top_error
FROM r LEFT JOIN top ON top.process_name IS NOT DISTINCT FROM r.process_name AND top.run_date = r.run_date
GROUP BY r.process_name, r.run_date
"""

# Without a webhook, nothing is sent.
CUSTOM_WEBHOOK_ALERTS_SQL = f"""
SELECT run_id, message, '{json.dumps(DEFAULT_HEADERS)}' AS headers,
  CAST(json_object('date', strftime(run_date, '%Y-%m-%d'), 'message', message,
    'process_name', COALESCE(process_name, '')) AS VARCHAR) AS body,
  CAST(NULL AS VARCHAR) AS status_code, '{NO_ADDRESS}' AS error
FROM (SELECT *, 'Procedure ' || COALESCE(process_name, '') || ' failed. (Error Code: ' || COALESCE(error_code, '')
  || ', Error message: ' || COALESCE(error_message, '') || ')' AS message FROM ({_RUNS_SQL}) WHERE failed)
"""

WEBHOOK_RETRY_REPORT_SQL = f"""
WITH a AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY attempted_at, attempt_id) AS n,
         min(attempted_at) OVER (PARTITION BY run_id) AS began
  FROM (SELECT DISTINCT * FROM webhook_attempts)
),
t AS (
  SELECT run_id, count(*) AS attempts, string_agg(COALESCE(status_code, 'none'), ',' ORDER BY n) AS statuses,
    count_if(status_code = '200') AS ok, min(CASE WHEN status_code = '200' THEN n END) AS first_ok,
    min(CASE WHEN status_code = '200' THEN epoch_us(attempted_at) - epoch_us(began) END) AS waited
  FROM a GROUP BY run_id
)
SELECT r.run_id, r.process_name, COALESCE(attempts, 0) AS attempts, COALESCE(statuses, '') AS statuses,
  COALESCE(ok, 0) > 0 AS delivered, first_ok AS attempts_to_delivery, waited // 1000000 AS seconds_to_delivery,
  greatest(COALESCE(ok, 0) - 1, 0) AS repeated_posts
FROM ({_RUNS_SQL}) r LEFT JOIN t USING (run_id) WHERE r.failed
"""
