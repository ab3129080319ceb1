"""Hand-built cases for the semantic rules of each operator.

Every DataFrame here is made up for the test: tokens, ids and names are
invented and describe no real device, campaign or job.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from adscope.operators import audiences as A
from adscope.operators import campaigns as C
from adscope.operators import identity as I
from adscope.operators import lift as L
from adscope.operators import usage as U
from adscope.operators.webhooks import post_webhooks
from adscope.sources import schemas as SC
from adscope.functions.columns import minutes_crossed, seconds_crossed

T = dt.datetime
PERIOD = ("2024-01-01 00:00:00", "2024-01-31 23:59:59")


def rows(spark, schema, data):
    return spark.createDataFrame(data, schema)


def devices(df):
    return sorted((r.device_id for r in df.collect()), key=lambda x: (x is None, x))


def id_map(spark, data):
    return rows(spark, SC.DEVICE_MAP, data)


def pings(spark, tokens):
    return rows(spark, SC.HARDWARE_PINGS, [(t, T(2024, 1, 2), "m", T(2024, 1, 2), "US") for t in tokens])


def opens(spark, tokens):
    return rows(spark, SC.APP_OPENS, [(t, T(2024, 1, 2), 1, T(2024, 1, 2), "US") for t in tokens])


def delivery(delivery_id=1, device_ids=("d",), ad_ids="a", dropped=False, exchange_id=6,
             seller_id="86", country="US", campaign_id=10, flight_id=20, creative_id=30,
             ts=T(2024, 1, 2), type_=1):
    return (delivery_id, ts, ts, type_, dropped, exchange_id, seller_id, country, campaign_id,
            flight_id, creative_id, list(device_ids) if device_ids is not None else None, ad_ids)


def test_dedup_keeps_greatest_hardware_id_and_null_wins(spark):
    m = id_map(spark, [("h1", "t1", "a", "d1"), ("h2", "t2", "a", "d2")])
    assert [r.hardware_id for r in I.dedup_identity_map(m).collect()] == ["h2"]
    m2 = id_map(spark, [("h1", "t1", "a", "d1"), ("h2", "t2", "a", "d2"), (None, "t3", "a", "d3")])
    assert [r.hardware_token for r in I.dedup_identity_map(m2).collect()] == ["t3"]


def test_dedup_null_ad_ids_form_one_group_and_case_counts(spark):
    m = id_map(spark, [("abc", "t1", None, "d1"), ("ABC", "t2", None, "d2"), ("x", "t3", "b", "d3")])
    out = {r.ad_id: r.hardware_id for r in I.dedup_identity_map(m).collect()}
    assert out == {None: "abc", "b": "x"}


def test_two_maps_for_hardware_and_app_opens(spark):
    raw = id_map(spark, [("hw1", "t1", "a", "d"), ("HW1", "T1", "a", "d")])
    dedup = I.dedup_identity_map(raw)
    assert devices(A.hardware_device_audience(pings(spark, ["T1"]), dedup, *PERIOD, "US", A.V1)) == [None]
    assert devices(A.app_open_device_audience(opens(spark, ["T1"]), raw, *PERIOD, "US", A.V1)) == ["d"]
    assert devices(A.hardware_device_audience(pings(spark, ["T1"]), raw, *PERIOD, "US", A.V2)) == ["d"]


def test_unmapped_tokens_give_one_null_in_v1_and_none_in_v2(spark):
    raw = id_map(spark, [("hw1", "t1", "a", "d")])
    p = pings(spark, ["u1", "u2"])
    assert devices(A.hardware_device_audience(p, I.dedup_identity_map(raw), *PERIOD, "US", A.V1)) == [None]
    assert devices(A.hardware_device_audience(p, raw, *PERIOD, "US", A.V2)) == []


def test_delivery_fallback_to_first_ad_id_only_in_v1(spark):
    raw = id_map(spark, [("hw1", "t1", "a", "d")])
    d = rows(spark, SC.AD_DELIVERIES, [delivery(device_ids=(), ad_ids="a,b")])
    assert devices(A.delivery_device_audience(d, I.dedup_identity_map(raw), *PERIOD, "US")) == ["d"]
    assert devices(A.delivery_device_audience_direct(d, *PERIOD, "US")) == [None]


def test_delivery_filters_dropped_and_text_sellers(spark):
    d = rows(spark, SC.AD_DELIVERIES, [
        delivery(1, ("d1",), dropped=True),
        delivery(2, ("d2",), dropped=False),
        delivery(3, ("d3",), dropped=None),
        delivery(4, ("d4",), exchange_id=6, seller_id="abc-1"),
        delivery(5, ("d5",), exchange_id=7, seller_id="186"),
        delivery(6, (None, "d6"), exchange_id=7, seller_id="86"),
    ])
    assert devices(A.delivery_device_audience_direct(d, *PERIOD, "US")) == ["d2", "d3", "d4", None]


def test_ticket_parsing(spark):
    o = rows(spark, SC.OPPORTUNITIES, [
        ("REQ-7", "e", 1, "o", T(2024, 1, 1)), ("REQ-x", "e", 2, "o", T(2024, 1, 1)),
        (None, "e", 3, "o", T(2024, 1, 1)), (" REQ-08 ", "e", 4, "o", T(2024, 1, 1)),
        ("req-5", "e", 5, "o", T(2024, 1, 1)), ("REQ-99999999999999999999", "e", 6, "o", None),
    ])
    assert sorted(r.request_id for r in C.resolve_requests(o).collect()) == [7, 8]
    fails = {(r.order_id, r.reason) for r in C.ticket_parse_failures(o).collect()}
    assert fails == {(2, "unparsable"), (3, "null ticket"), (5, "unparsable"), (6, "unparsable")}


def test_newest_request_oldest_order(spark):
    o = rows(spark, SC.OPPORTUNITIES, [
        ("REQ-1", "e1", 100, "old", T(2024, 1, 1)), ("REQ-1", "e1", 200, "new", T(2024, 1, 5)),
    ])
    req = C.resolve_requests(o)
    assert [r.order_id for r in req.collect()] == [200]
    so = rows(spark, SC.SALES_ORDERS, [
        (200, "first", dt.date(2024, 1, 1), None, "UTC", T(2024, 1, 1)),
        (200, "second", dt.date(2024, 1, 2), None, "UTC", T(2024, 1, 5)),
    ])
    assert [r.order_name for r in C.order_details(so, req).collect()] == ["first"]


def _campaign(cid, start, end, match, order, line=1):
    return (cid, f"c{cid}", start, end, "CPM", Decimal("1.0000"), match, order, line)


def test_two_order_keys(spark):
    req = rows(spark, "request_id long, external_campaign_id string, order_id long, order_name string",
               [(1, "e", 1, "o")])
    camp = rows(spark, SC.CAMPAIGNS, [_campaign(10, T(2024, 1, 1), T(2024, 1, 5), 1, 2)])
    so = rows(spark, SC.SALES_ORDERS, [(1, "o", None, None, None, T(2024, 1, 1))])
    rates = C.campaign_rates(camp, req)
    assert [(r.campaign_id, r.order_id) for r in rates.collect()] == [(10, 2)]
    assert C.campaign_ids_for_request(req, C.order_details(so, req), rates).count() == 0


def test_one_span_per_request_and_fan_out(spark):
    req = rows(spark, "request_id long, external_campaign_id string, order_id long, order_name string",
               [(1, "e", 1, "o")])
    camp = rows(spark, SC.CAMPAIGNS, [
        _campaign(10, T(2024, 1, 1), T(2024, 1, 5), 1, 1),
        _campaign(11, T(2024, 1, 10), T(2024, 1, 15), 1, 1),
    ])
    d = rows(spark, SC.AD_DELIVERIES, [
        delivery(1, campaign_id=10, creative_id=31, ts=T(2024, 1, 7)),
        delivery(2, campaign_id=10, creative_id=32, ts=T(2024, 1, 15)),
        delivery(3, campaign_id=10, creative_id=33, ts=T(2024, 1, 16)),
    ])
    cr = rows(spark, SC.CREATIVES, [(31, "x"), (32, "y"), (33, "z")])
    rates = C.campaign_rates(camp, req)
    dc = C.delivered_creatives(d, rates, cr)
    assert sorted(r.creative_id for r in dc.collect()) == [31, 32]
    fl = rows(spark, SC.FLIGHTS, [(20, 10, "f1", T(2024, 1, 1), None), (21, 10, "f2", T(2024, 1, 1), None),
                                  (22, 11, "f3", T(2024, 1, 10), None)])
    so = rows(spark, SC.SALES_ORDERS, [(1, "o", None, None, None, T(2024, 1, 1))])
    report = C.campaign_metadata(req, C.order_details(so, req), rates, C.campaign_flights(fl, rates), dc)
    assert report.count() == 2 * 3 * 2


def test_durations_count_boundaries(spark):
    df = spark.createDataFrame(
        [(T(2024, 1, 1, 10, 0, 0), T(2024, 1, 1, 10, 1, 0)),
         (T(2024, 1, 1, 10, 0, 59), T(2024, 1, 1, 10, 2, 0)),
         (T(2024, 1, 1, 10, 0, 0, 900000), T(2024, 1, 1, 10, 1, 1, 100000))],
        "s timestamp_ntz, e timestamp_ntz",
    ).select(seconds_crossed("s", "e").alias("sec"), minutes_crossed("s", "e").alias("mins"))
    assert [(r.sec, r.mins) for r in df.collect()] == [(60, 1), (61, 2), (61, 1)]


def test_equal_sessions_collapse_and_either_country_matches(spark):
    raw = id_map(spark, [("hw1", "t1", "a", "d")])
    s = rows(spark, SC.APP_SESSIONS, [
        ("t1", 1, T(2024, 1, 2, 10), T(2024, 1, 2, 11), "CA", "US", T(2024, 1, 2, 11)),
        ("t1", 1, T(2024, 1, 2, 10), T(2024, 1, 2, 11), "CA", "US", T(2024, 1, 2, 11)),
    ])
    apps = rows(spark, SC.APP_CATALOG, [(1, "App", None, None)])
    universe = rows(spark, "device_id string", [("d",)])
    out = U.app_usage(s, apps, I.dedup_identity_map(raw), universe, "App", *PERIOD, "US")
    assert [(r.device_id, r.session_minutes) for r in out.collect()] == [("d", 60)]


def test_audience_counts_and_zero_lift(spark):
    universe = rows(spark, "device_id string", [("a",), ("b",), ("c",), ("d",), (None,)])
    imp = rows(spark, "delivery_id long, campaign_id long, flight_id long, creative_id long, "
                      "event_ts timestamp_ntz, device_id string",
               [(i, 1, 1, 1, T(2024, 1, 1), dev) for i, dev in enumerate(["a", "a", "b", "z"])])
    conv = rows(spark, "device_id string", [("a",), ("c",)])
    counts = L.audience_counts(imp, universe, conv).collect()[0]
    assert (counts.total_universe, counts.total_converters, counts.impressions, counts.reach,
            counts.exposed_converters) == (4, 2, 3, 2, 1)
    lift = L.lift_from_counts(L.audience_counts(imp, universe, conv)).collect()[0]
    assert lift.lift == pytest.approx(0.0)


def test_lift_formulas_sample_and_zero_guards(spark):
    counts = rows(spark, "k long, total_universe long, total_converters long, impressions long, "
                         "reach long, exposed_converters long", [
        (1, 51125242, 161802, 22041267, 9315124, 19020),
        (2, 10, 2, 0, 0, 0),
        (3, 10, 2, 5, 10, 2),
        (4, 10, 2, 5, 5, 2),
    ])
    out = {r.k: r for r in L.lift_from_counts(counts, ["k"]).collect()}
    assert out[1].frequency == pytest.approx(2.3661807400524135)
    assert out[1].unexposed_audience == 41810118 and out[1].unexposed_converters == 142782
    assert out[1].lift == pytest.approx(-0.40209827774627027)
    assert out[2].frequency is None and out[2].lift is None
    assert out[3].unexposed_conversion_rate is None and out[3].lift is None
    assert out[4].unexposed_conversion_rate == 0.0 and out[4].lift is None


def test_webhook_statuses_with_fake_transport(spark):
    calls = []

    def fake(url, body, headers):
        calls.append(url)
        if url.endswith("boom"):
            raise ConnectionError("made up for the test")
        return 500 if url.endswith("bad") else 200

    df = rows(spark, "url string, payload string", [
        ("http://hook.invalid/ok", '{"message": "m"}'),
        ("http://hook.invalid/bad", '{"message": "m"}'),
        ("http://hook.invalid/boom", '{"message": "m"}'),
    ])
    out = {r.url: r.status_code for r in post_webhooks(df, "url", "payload", transport=fake).collect()}
    assert out == {"http://hook.invalid/ok": "200", "http://hook.invalid/bad": "500",
                   "http://hook.invalid/boom": None}


def test_identity_clusters_match_union_find(spark):
    data = [
        ("h1", "t1", "a1", "d1"), ("H1", "T1", "a1", "d1"), ("h2", "t2", "a2", "d2"),
        ("h3", "t2", "a3", "d3"), ("h4", "t4", None, None), (None, "t5", "a5", None),
        ("h6", "t6", "a6", "d6"), ("h7", "t7", "a7", "d6"), ("h8", "t8", "a8", "d7"),
        ("h8", "t9", "a9", "d8"), ("h8", "t9", "a9", "d8"),
    ]
    out = {(r.kind, r.value): (r.cluster, r.size) for r in I.identity_clusters(id_map(spark, data)).collect()}
    parent: dict[str, str] = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    cols = ["hardware_id", "hardware_token", "ad_id", "device_id"]
    for row in data:
        nodes = [f"{c}:{v}" for c, v in zip(cols, row) if v is not None]
        for n in nodes[1:]:
            a, b = find(nodes[0]), find(n)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups: dict[str, list[str]] = {}
    for n in list(parent):
        groups.setdefault(find(n), []).append(n)
    expected = {}
    for members in groups.values():
        label = min(members)
        for m in members:
            kind, value = m.split(":", 1)
            expected[(kind, value)] = (label, len(members))
    assert out == expected


def test_revision_history_crosses_days_and_keeps_ties(spark):
    so = rows(spark, SC.SALES_ORDERS, [
        (1, "a", None, None, None, T(2024, 1, 1, 10)),
        (1, "b", None, None, None, T(2024, 1, 1, 12)),
        (1, "c", None, None, None, T(2024, 1, 3, 9)),
        (1, "d", None, None, None, T(2024, 1, 3, 9)),
        (2, "x", None, None, None, T(2024, 1, 2)),
        (2, "x", None, None, None, None),
    ])
    out = {(r.order_id, r.order_name): (r.valid_to, r.is_current)
           for r in C.order_revision_history(so).collect()}
    assert out == {
        (1, "a"): (T(2024, 1, 1, 12), False),
        (1, "b"): (T(2024, 1, 3, 9), False),
        (1, "c"): (None, True),
        (1, "d"): (None, True),
        (2, "x"): (None, True),
    }
