"""Attribution, viewing time and client reports against plain versions on made-up rows."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from adscope.operators import attribution as AT
from adscope.operators import usage as U
from adscope.plans import attribution, lift
from adscope.sources import schemas as SC
from tests.conftest import spark_rows

START = dt.datetime(2025, 6, 1, 22)
DAY = dt.date(2025, 6, 1)


def test_uses_are_credited_to_the_last_exposure_before_them(spark):
    rng = random.Random(5)
    # Few different times, so that many exposures and uses fall together; device "busy" has most of them.
    def at():
        return START + dt.timedelta(minutes=15 * rng.randrange(40))

    ads = [(i, i % 3, i % 5, i % 7, at(), rng.choice(["busy"] * 5 + ["a", "b", None])) for i in range(400)]
    uses = list({(rng.choice(["busy", "a", "c"]), at(), rng.randrange(3)) for _ in range(120)})
    exposures = spark.createDataFrame(
        ads, "delivery_id long, campaign_id long, flight_id long, creative_id long, event_ts timestamp_ntz, device_id string"
    )
    found = AT.last_exposure_before_use(
        spark.createDataFrame(uses, "device_id string, use_time timestamp_ntz, session_minutes long"), exposures
    )
    want = []
    for device, time, minutes in uses:
        last = max(((a[4], a[0], a) for a in ads if a[5] == device and a[4] <= time), default=(None, None, [None] * 6))[2]
        want.append((device, time, minutes, last[0], last[1], last[2], last[3], last[4]))
    assert Counter(map(tuple, found.collect())) == Counter(want)


def test_credited_devices_are_exposed_converters(spark, base_dir):
    credited = attribution.app_use_attribution(spark, base_dir).filter("campaign_id is not null")
    found = {r[0]: r[1] for r in credited.groupBy("campaign_id").agg(F.count_distinct("device_id")).collect()}
    counts = {r.campaign_id: r.exposed_converters for r in lift.audience_counts(spark, base_dir).collect()}
    assert found and all(n <= counts[c] for c, n in found.items())


def _covered(parts):
    """Microseconds covered by intervals, found by walking over their sorted ends."""
    total, reached = 0, None
    for lo, hi in sorted(parts):
        lo = lo if reached is None else max(lo, reached)
        total += max(0, hi - lo)
        reached = hi if reached is None else max(reached, hi)
    return total


def _viewing_by_hand(sessions):
    micro, day = dt.timedelta(microseconds=1), dt.timedelta(days=1)
    parts = defaultdict(list)
    for device, start, end in sessions:
        midnight = dt.datetime.combine(start.date(), dt.time())
        while midnight < end:
            lo, hi = max(start, midnight), min(end, midnight + day)
            if lo < hi:
                parts[device, midnight.date()].append(((lo - START) // micro, (hi - START) // micro))
            midnight += day
    return {(*k, _covered(v) // 1_000_000, sum(b - a for a, b in v) // 1_000_000) for k, v in parts.items()}


def test_viewing_time_counts_overlaps_once(spark):
    rng = random.Random(6)
    sessions = []
    for _ in range(300):
        start = START + dt.timedelta(microseconds=rng.randrange(10 * 3_600_000_000))
        sessions.append((rng.choice("xyz"), start, start + dt.timedelta(microseconds=rng.randrange(1, 3 * 3_600_000_000))))
    sessions += [("w", dt.datetime(2025, 6, 1, 20), dt.datetime(2025, 6, 4)), ("w", dt.datetime(2025, 6, 2), dt.datetime(2025, 6, 2, 1))]

    def table(rows):
        rows = [(t, 1, a, b, "US", "US", a) for t, a, b in rows]
        return spark.createDataFrame(rows + [(rows[0][0], 1, START, None, "US", "US", START), (*rows[0][:3], START - dt.timedelta(1), "US", "US", START)], SC.APP_SESSIONS)

    # Token y belongs to two devices, and a device without an id to none.
    pairs = [("x", "dx"), ("y", "dx"), ("y", "dy"), ("z", "dz"), ("w", "dw"), ("x", None)]
    id_map = spark.createDataFrame([(None, t, None, d) for t, d in pairs], SC.DEVICE_MAP)
    want = _viewing_by_hand([(d, a, b) for t, a, b in sessions for token, d in pairs if t == token and d])
    assert {tuple(r) for r in U.device_viewing_time(table(sessions), id_map).collect()} == want
    # Sessions cut in two adjoining ones change nothing.
    cut = [part for t, a, b in sessions for m in [a + (b - a) / 2] for part in ((t, a, m), (t, m, b)) if part[1] < part[2]]
    assert {tuple(r) for r in U.device_viewing_time(table(cut), id_map).collect()} == want


def test_each_audience_can_be_read_alone_and_is_replaced(spark, base_dir):
    root = tempfile.mkdtemp(prefix="adscope-audiences-")
    attribution.campaign_audience_export(spark, base_dir, root=root)
    audiences = attribution.campaign_audience_export(spark, base_dir, root=root)
    rows = spark_rows(audiences)
    assert len({r[:2] for r in rows}) == len(rows)
    counts = {r.campaign_id: (r.reach, r.exposed_converters, r.impressions) for r in lift.audience_counts(spark, base_dir).collect()}
    sizes = {r[0]: tuple(r)[1:] for r in audiences.groupBy("campaign_id").agg(
        F.count(F.lit(1)), F.count_if("used_app"), F.sum("impressions")).collect()}
    assert sizes == {c: v for c, v in counts.items() if v[0]}
    folder = os.path.dirname(audiences.inputFiles()[0].removeprefix("file://"))
    campaign, used = (part.split("=")[1] for part in folder.split("/")[-2:])
    alone = spark.read.parquet(folder)
    assert alone.count() == sum(r[0] == int(campaign) and str(r[2]).lower() == used for r in rows)
    assert len([f for f in os.listdir(folder) if f.endswith(".parquet")]) == 1
