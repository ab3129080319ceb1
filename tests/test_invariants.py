"""Invariants: request subsets, wider periods, partition counts, oversized sides."""

from __future__ import annotations

from pyspark.sql import functions as F

from adscope.operators import campaigns as C
from adscope.plans.campaigns import build_campaign_metadata
from adscope.plans.universe import build_universe_v1
from adscope.sources.tables import Sources
from tests.conftest import assert_same_rows, spark_rows


def test_request_subset_equals_filtered_full_run(spark, base_dir):
    src = Sources(spark, base_dir)
    full = build_campaign_metadata(src)
    ids = [r.request_id for r in C.resolve_requests(src.opportunities).collect()][:2]
    subset = build_campaign_metadata(src, request_ids=ids)
    assert_same_rows(spark_rows(subset), spark_rows(full.filter(F.col("request_id").isin(ids))))


def test_wider_period_never_removes_devices(spark, base_dir):
    src = Sources(spark, base_dir)
    narrow = build_universe_v1(src, "2025-06-15 00:00:00", "2025-06-16 23:59:59", "US")
    wide = build_universe_v1(src, "2025-06-10 00:00:00", "2025-06-25 23:59:59", "US")
    assert narrow.join(wide, narrow.device_id.eqNullSafe(wide.device_id), "left_anti").count() == 0


def test_partition_count_does_not_change_results(spark, base_dir):
    src = Sources(spark, base_dir)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = spark_rows(build_universe_v1(src, "2025-06-14 00:00:00", "2025-06-20 23:59:59", "US"))
        spark.conf.set("spark.sql.shuffle.partitions", "29")
        b = spark_rows(build_universe_v1(src, "2025-06-14 00:00:00", "2025-06-20 23:59:59", "US"))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(a, b)
