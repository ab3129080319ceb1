"""Physical plans: pushed filters, no Cartesian products, no Python in the hot path."""

from __future__ import annotations

import contextlib
import io

import pytest

from adscope.plans import campaigns, daily, delivery, ingest, lift, monitoring, universe, usage

LAZY_JOBS = [
    universe.dedup_identity_map, universe.hardware_device_audience,
    universe.delivery_device_audience, universe.app_open_device_audience,
    usage.app_daily_usage, usage.top_apps_by_devices,
    campaigns.delivered_creatives, campaigns.campaign_ids_for_request,
    lift.exposures_in_universe, lift.audience_counts, lift.lift_by_flight, lift.lookback_qualifier,
    delivery.daily_reach_frequency, delivery.campaign_audience_overlap, delivery.campaign_pacing,
    delivery.device_activity_summary, delivery.frequency_cap_report,
    daily.universe_size_by_day, monitoring.run_log_trail, monitoring.process_failure_rates,
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", LAZY_JOBS, ids=lambda j: j.__name__)
def test_no_cartesian_product_or_python(spark, base_dir, job):
    text = plan_text(job(spark, base_dir))
    assert "CartesianProduct" not in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_period_filters_reach_the_scan(spark, base_dir):
    text = plan_text(universe.delivery_device_audience(spark, base_dir))
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters")]
    assert any("partition_ts" in line and "device_country" in line for line in pushed)
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert all("campaign_id" not in line for line in schemas)


def test_revision_pick_limits_before_the_shuffle(spark, base_dir):
    text = plan_text(universe.dedup_identity_map(spark, base_dir))
    assert text.count("WindowGroupLimit") >= 2


@pytest.mark.parametrize("job", [lift.request_reach_in_universe, lift.app_usage_in_qualified_universe])
def test_requests_join_their_universe_on_equal_keys(spark, base_dir, job):
    assert "NestedLoopJoin" not in plan_text(job(spark, base_dir))


def test_merges_read_only_the_days_of_the_batch(spark, tmp_path):
    days = spark.sql("SELECT id, date_add(DATE'2025-06-01', int(id)) AS day FROM range(9)")
    days.write.partitionBy("day").parquet(str(tmp_path / "days"))
    near = ingest.within_days(spark.read.parquet(str(tmp_path / "days")), days.filter("id in (3, 5)"))
    pruned = [line for line in plan_text(near).splitlines() if line.startswith("PartitionFilters")]
    assert "2025-06-04" in pruned[0] and "2025-06-06" in pruned[0]
    assert sorted(r.id for r in near.collect()) == [3, 4, 5]


@pytest.mark.parametrize("job", [delivery.daily_reach_frequency, delivery.campaign_delivered_cost])
def test_deliveries_are_deduplicated_without_sorting(spark, base_dir, job):
    assert "SortAggregate" not in plan_text(job(spark, base_dir))
