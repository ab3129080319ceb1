"""Jobs that write tables or keep state: reruns, portions, restarts, bounds."""

from __future__ import annotations

import math
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from adscope.operators import campaigns as C
from adscope.operators import delivery as D
from adscope.plans import daily, delivery, ingest, lift
from adscope.plans.common import DEFAULT_COUNTRY
from adscope.sources.tables import read_table
from adscope.streaming import jobs as S
from tests.conftest import assert_same_rows, spark_rows


def _landing(base_dir: str, names: list[str], parts: int) -> tuple[str, list]:
    """A landing folder per table, with each table split into ``parts`` files.

    Returns the folder and a function that lands the next file of every table.
    The split repeats the first rows of each table in the last file, so
    repeats arrive late.
    """
    land = tempfile.mkdtemp(prefix="adscope-landing-")
    tables = {n: pq.read_table(os.path.join(base_dir, f"{n}.parquet")) for n in names}
    steps = []
    for i in range(parts):
        def land_step(i=i):
            for n, t in tables.items():
                d = os.path.join(land, f"{n}.parquet")
                os.makedirs(d, exist_ok=True)
                size = math.ceil(t.num_rows / parts)
                chunk = t.slice(i * size, size)
                if i == parts - 1:
                    chunk = pa.concat_tables([chunk, t.slice(0, min(50, t.num_rows))])
                pq.write_table(chunk, os.path.join(d, f"part-{i:03d}.parquet"))
        steps.append(land_step)
    return land, steps


def test_stream_reach_matches_batch_across_restarts(spark, base_dir):
    land, steps = _landing(base_dir, ["ad_deliveries"], 3)
    root = tempfile.mkdtemp(prefix="adscope-stream-")
    for step in steps:
        step()
        out = S.stream_campaign_reach(spark, land, root=root)
    out = S.stream_campaign_reach(spark, land, root=root)
    imp = D.impressions(read_table(spark, base_dir, "ad_deliveries"))
    batch = imp.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("impressions"), F.count_distinct("device_id").alias("reach")
    )
    assert_same_rows(spark_rows(out), spark_rows(batch.select(*out.columns)))


def test_compacted_stream_partials_keep_results(spark, base_dir):
    land, steps = _landing(base_dir, ["ad_deliveries", "app_sessions"], 3)
    root = tempfile.mkdtemp(prefix="adscope-stream-")
    for step in steps:
        step()
        reach = spark_rows(S.stream_campaign_reach(spark, land, root=root))
        minutes = spark_rows(S.stream_app_minutes(spark, land, root=root))
    again = spark_rows(S.stream_campaign_reach(spark, land, root=root))
    plain_root = tempfile.mkdtemp(prefix="adscope-stream-")
    for step in steps:
        step()
    expected_reach = spark_rows(S.stream_campaign_reach(spark, land, root=plain_root))
    expected_minutes = spark_rows(S.stream_app_minutes(spark, land, root=plain_root))
    assert_same_rows(reach, expected_reach)
    assert_same_rows(again, expected_reach)
    assert_same_rows(minutes, expected_minutes)


def test_stream_dedup_and_hourly_match_batch(spark, base_dir):
    land, steps = _landing(base_dir, ["ad_deliveries"], 2)
    root = tempfile.mkdtemp(prefix="adscope-stream-")
    for step in steps:
        step()
        dedup = S.delivery_stream_dedup(spark, land, root=root)
        hourly = S.stream_hourly_impressions(spark, land, root=root)
    raw = read_table(spark, base_dir, "ad_deliveries")
    assert_same_rows(spark_rows(dedup), spark_rows(raw.dropDuplicates(["delivery_id"])))
    lag_ok = (F.col("partition_ts") <= F.timestamp_add("HOUR", F.lit(48), F.col("event_ts")))
    imp = D.impressions(raw.filter(lag_ok)).withColumn(
        "hour", F.date_trunc("hour", "event_ts").cast("timestamp_ntz"))
    batch = imp.groupBy("campaign_id", "hour").agg(
        F.count(F.lit(1)).alias("impressions"), F.count_distinct("device_id").alias("devices"))
    assert_same_rows(spark_rows(hourly), spark_rows(batch.select(*hourly.columns)))


def test_stream_universe_matches_daily_table(spark, base_dir):
    names = ["hardware_pings", "ad_deliveries", "app_opens"]
    land, steps = _landing(base_dir, names, 2)
    pq.write_table(pq.read_table(os.path.join(base_dir, "device_map.parquet")),
                   os.path.join(land, "device_map.parquet"))
    root = tempfile.mkdtemp(prefix="adscope-stream-")
    for step in steps:
        step()
        streamed = S.stream_universe_by_day(spark, land, root=root)
    table = daily.universe_daily_table(spark, base_dir, DEFAULT_COUNTRY,
                                       root=tempfile.mkdtemp(prefix="adscope-daily-"))
    assert_same_rows(spark_rows(streamed), spark_rows(table))


def test_request_table_merge_over_portions_equals_full_resolve(spark, base_dir):
    opp = read_table(spark, base_dir, "opportunities")
    path = tempfile.mkdtemp(prefix="adscope-merge-") + "/requests"
    portions = opp.randomSplit([0.5, 0.5], seed=7)
    for part in [portions[1], portions[0], portions[1]]:
        table, _ = ingest.merge_opportunities(part, path)
    expected = C.resolve_requests(opp)
    assert_same_rows(spark_rows(table.select(*C.REQUEST_COLUMNS)), spark_rows(expected))


def test_order_merge_over_portions_equals_first_revision(spark, base_dir):
    so = read_table(spark, base_dir, "sales_orders")
    path = tempfile.mkdtemp(prefix="adscope-merge-") + "/orders"
    a, b = so.randomSplit([0.5, 0.5], seed=3)
    for part in [b, a, a]:
        table = ingest.merge_sales_orders(part, path)
    assert_same_rows(spark_rows(table), spark_rows(C.order_first_revision(so)))


def test_ingest_reruns_add_nothing(spark, base_dir):
    root = tempfile.mkdtemp(prefix="adscope-ingest-")
    first = spark_rows(ingest.ingest_deliveries(spark, base_dir, root=root))
    second = spark_rows(ingest.ingest_deliveries(spark, base_dir, root=root))
    assert_same_rows(first, second)
    raw = read_table(spark, base_dir, "ad_deliveries")
    assert len(first) == raw.select("delivery_id").distinct().count()
    sessions = spark_rows(ingest.ingest_sessions(spark, base_dir, root=root))
    again = spark_rows(ingest.ingest_sessions(spark, base_dir, root=root))
    assert_same_rows(sessions, again)


def test_approximations_within_bounds(spark, base_dir):
    est = {r.campaign_id: r.reach_estimate for r in delivery.approx_reach_by_campaign(spark, base_dir).collect()}
    imp = D.impressions(read_table(spark, base_dir, "ad_deliveries")).filter(F.col("device_id").isNotNull())
    exact = {r.campaign_id: r.n for r in imp.groupBy("campaign_id").agg(
        F.count_distinct("device_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= max(0.05 * n, 5 if n < 100 else 0)
    q = {r.campaign_id: (r.p50, r.p90) for r in delivery.approx_frequency_quantiles(spark, base_dir).collect()}
    counts = imp.groupBy("campaign_id", "device_id").count().collect()
    per: dict[int, list[int]] = {}
    for r in counts:
        per.setdefault(r.campaign_id, []).append(r["count"])
    for k, ns in per.items():
        ns.sort()
        tol = max(1, math.floor(0.01 * len(ns)))
        for value, p in zip(q[k], (0.5, 0.9)):
            target = math.ceil(p * len(ns))
            ranks = [i + 1 for i, v in enumerate(ns) if v == value]
            assert ranks and min(abs(r - target) for r in ranks) <= tol


def test_sample_is_seeded_and_sized(spark, base_dir):
    a = {r.delivery_id for r in delivery.sampled_deliveries(spark, base_dir, 0.2, 11).collect()}
    b = {r.delivery_id for r in delivery.sampled_deliveries(spark, base_dir, 0.2, 11).collect()}
    assert a == b
    n = read_table(spark, base_dir, "ad_deliveries").select("delivery_id").distinct().count()
    assert abs(len(a) - 0.2 * n) <= 4 * math.sqrt(n * 0.2 * 0.8)


@pytest.mark.parametrize("job", ["universe_size_by_day", "approx_universe_size"])
def test_daily_sizes_cover_every_country_and_day(spark, base_dir, job):
    out = getattr(daily, job)(spark, base_dir)
    days = read_table(spark, base_dir, "hardware_pings").select(F.to_date("partition_ts")).distinct().count()
    assert out.count() >= 3 * days


REQUEST_JOBS = [
    lift.lookback_qualifier, lift.qualified_universe_v2, lift.request_reach_in_universe,
    lift.request_lift_report, lift.app_usage_in_qualified_universe,
]


@pytest.mark.parametrize("job", REQUEST_JOBS, ids=lambda j: j.__name__)
def test_one_request_equals_its_rows_of_the_full_run(spark, base_dir, job):
    full = job(spark, base_dir)
    one = full.select(F.max("request_id")).first()[0]
    alone = job(spark, base_dir, request_ids=[one])
    want = sorted(map(tuple, full.filter(F.col("request_id") == one).collect()), key=repr)
    assert want and sorted(map(tuple, alone.collect()), key=repr) == want
