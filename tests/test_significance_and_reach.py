"""Significance of lift, and reach from daily summaries, against plain calculations."""

from __future__ import annotations

import datetime as dt
import math
import tempfile

import pytest
from pyspark.sql import functions as F

from adscope.operators import delivery as D
from adscope.operators import lift as L
from adscope.plans import attribution, reach_summaries
from adscope.plans import lift as lift_jobs
from adscope.sources.tables import read_table


def _tested(n, x, m, y):
    """p-value and range of the lift, or nulls where a divisor is zero."""
    q = (x + y) / (n + m) if n + m else None
    if not n or not m or not 0 < q < 1:
        return None, None, None
    z = (x / n - y / m) / math.sqrt(q * (1 - q) * (1 / n + 1 / m))
    p = math.erfc(abs(z) / math.sqrt(2))
    if not x or not y:
        return p if p >= 1e-12 else 0.0, None, None
    lift, spread = x / n / (y / m), 1.959964 * math.sqrt(1 / x - 1 / n + 1 / y - 1 / m)
    return p if p >= 1e-12 else 0.0, lift * math.exp(-spread) - 1, lift * math.exp(spread) - 1


def test_significance_allows_for_the_number_of_campaigns(spark):
    # Reach, exposed converters, all converters in a universe of 10,000 devices.
    rows = [(1, 500, 60, 700), (2, 500, 60, 700), (3, 900, 70, 700), (4, 0, 0, 700), (5, 800, 0, 700), (6, 900, 640, 700),
            (7, 10_000, 700, 700), (8, 300, 30, 700), (9, 40, 3, 700)]
    counts = spark.createDataFrame(
        [(c, 10_000, total, 3 * n, n, x) for c, n, x, total in rows],
        "campaign_id long, total_universe long, total_converters long, impressions long, reach long, exposed_converters long",
    )
    found = {r.campaign_id: r for r in L.lift_significance(L.lift_from_counts(counts)).collect()}
    want = {c: _tested(n, x, 10_000 - n, total - x) for c, n, x, total in rows}
    known = [w[0] for w in want.values() if w[0] is not None]
    for c, (p, low, high) in want.items():
        adjusted = None if p is None else min(1, *(v * len(known) / sum(u <= v for u in known) for v in known if v >= p))
        got = found[c]
        assert [got.p_value, got.adjusted_p_value, got.lift_low, got.lift_high] == pytest.approx([p, adjusted, low, high])
        assert got.significant == (None if adjusted is None else adjusted <= 0.05)
    assert found[6].p_value == 0 and found[6].significant and not found[9].significant


def test_every_campaign_of_the_lift_report_is_tested(spark, base_dir):
    tested = {r.campaign_id: r.lift for r in lift_jobs.lift_significance(spark, base_dir).collect()}
    assert tested == {r.campaign_id: r.lift for r in lift_jobs.campaign_lift_report(spark, base_dir).collect()}


def test_paths_end_with_the_credited_campaign(spark, base_dir):
    paths = attribution.conversion_paths(spark, base_dir).filter("converters > 0")
    last = F.element_at(F.split("path", " > "), -1).cast("long")
    ends = {r[0]: r[1] for r in paths.groupBy(last).agg(F.sum("converters")).collect()}
    uses = attribution.app_use_attribution(spark, base_dir)
    first = uses.groupBy("device_id").agg(F.min(F.struct("use_time", "campaign_id")).alias("first"))
    credited = first.filter("first.campaign_id is not null").groupBy("first.campaign_id").count()
    assert ends == {r[0]: r[1] for r in credited.collect()}


def test_reach_of_any_period_is_close_and_keeps_to_its_portions(spark, base_dir):
    deliveries = read_table(spark, base_dir, "ad_deliveries")
    whole = reach_summaries.add_to_summaries(deliveries, tempfile.mkdtemp(prefix="adscope-reach-") + "/t")
    path = tempfile.mkdtemp(prefix="adscope-reach-") + "/t"
    a, b = deliveries.randomSplit([0.5, 0.5], seed=5)
    for part in (b, a, b):
        portions = reach_summaries.add_to_summaries(part, path)
    periods = [(dt.date(2025, 6, 3), dt.date(2025, 6, 3)), (dt.date(2025, 6, 1), dt.date(2025, 6, 30)), (dt.date(2025, 6, 10), dt.date(2025, 6, 20))]
    asked = spark.createDataFrame(periods, "period_start date, period_end date")
    found = {tuple(r)[:3]: r.reach_estimate for r in reach_summaries.R.reach_of_periods(whole, asked).collect()}
    again = {tuple(r)[:3]: r.reach_estimate for r in reach_summaries.R.reach_of_periods(portions, asked).collect()}
    imp = D.impressions(deliveries, ["campaign_id", "event_ts"]).withColumn("day", F.to_date("event_ts"))
    exact = {}
    for lo, hi in periods:
        for r in imp.filter(F.col("day").between(lo, hi)).groupBy("campaign_id").agg(F.count_distinct("device_id")).collect():
            if r[1]:
                exact[lo, hi, r[0]] = r[1]
    assert found.keys() == again.keys() == exact.keys()
    assert all(abs(table[k] - n) <= 0.05 * n for table in (found, again) for k, n in exact.items())
