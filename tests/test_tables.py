"""Clusters of any shape, exact costs, and tables that keep to their parameters."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from adscope.operators import components, delivery as D
from adscope.operators.components import connected_components
from adscope.plans import daily, universe
from adscope.sources.schemas import TABLES
from adscope.streaming import jobs as S
from tests.conftest import assert_same_rows, spark_rows


@pytest.mark.parametrize("shape", ["chain", "hub"])
def test_components_reach_all_of_a_chain_and_a_hub(spark, shape):
    edges = [(i, i + 1) for i in range(10, 300)] if shape == "chain" else [(10, i) for i in range(11, 3000)]
    edges += [(1, 2), (2, 1), (3, 3), (None, 4), (5000, 5001)]
    found = dict(connected_components(spark.createDataFrame(edges, "u long, v long")).collect())
    last = 300 if shape == "chain" else 2999
    assert {found[i] for i in range(10, last + 1)} == {10}
    assert found[1] == found[2] == 1 and found[5001] == 5000
    assert len(found) == last - 9 + 4


def test_components_of_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "u long, v long")).count() == 0


def test_all_rounds_of_components_keep_a_fixed_multiple_of_the_edges(spark, monkeypatch):
    kept, stored = [], components.stored

    def counted(df, name):
        kept.append((out := stored(df, name)).count())
        return out

    monkeypatch.setattr(components, "stored", counted)
    edges = spark.range(2000).selectExpr("concat('n', id) AS u", "concat('n', id + 1) AS v")
    assert {r.component for r in connected_components(edges).collect()} == {"n0"}
    assert sum(kept) < 12 * 2000


def test_cost_is_rounded_once(spark):
    at = dt.datetime(2025, 6, 1)
    delivery = {f.name: None for f in TABLES["ad_deliveries"].fields} | {
        "delivery_id": 1, "event_ts": at, "partition_ts": at, "type": 1, "campaign_id": 7
    }
    campaign = {f.name: None for f in TABLES["campaigns"].fields} | {
        "campaign_id": 7, "rate_type": "CPM", "unit_cost": Decimal("0.0495")
    }
    row = D.campaign_delivered_cost(
        spark.createDataFrame([tuple(delivery.values())], TABLES["ad_deliveries"]),
        spark.createDataFrame([tuple(campaign.values())], TABLES["campaigns"]),
    ).first()
    assert row["cost"] == Decimal("0.0000")


def test_universe_of_one_country_survives_that_of_another(spark, base_dir):
    root = tempfile.mkdtemp(prefix="adscope-tables-")
    us = universe.device_universe_v1(spark, base_dir, country="US", root=root)
    before = spark_rows(us)
    universe.device_universe_v1(spark, base_dir, country="CA", root=root)
    universe.device_universe_v1(spark, base_dir, country="US", root=root)
    assert_same_rows(spark_rows(us), before)


def test_daily_table_holds_one_country(spark, base_dir):
    root = tempfile.mkdtemp(prefix="adscope-tables-")
    daily.universe_daily_table(spark, base_dir, "US", root=root)
    day = dt.date(2025, 6, 14)
    one_day = daily.universe_daily_table(spark, base_dir, "CA", [day], root=root)
    assert {r["day"] for r in one_day.select("day").distinct().collect()} <= {day, str(day)}


def test_alert_stream_without_a_failed_run_is_empty(spark):
    log = {f.name: None for f in TABLES["task_log"].fields} | {
        "run_id": "r1", "seq": 1, "logged_at": dt.datetime(2025, 6, 1), "process_name": "load", "level": "INFO"
    }
    base = tempfile.mkdtemp(prefix="adscope-alerts-")
    rows = spark.createDataFrame([tuple(log.values())], TABLES["task_log"])
    rows.write.parquet(f"{base}/task_log.parquet")
    assert S.stream_task_alerts(spark, base, root=base).count() == 0
