"""Posting alerts: connections, headers, errors and repeated attempts.

No server is contacted; the connection class is replaced by a fake one.
"""

from __future__ import annotations

import datetime as dt
import json
import tempfile
from types import SimpleNamespace

import pytest
from adscope.operators.webhooks import NO_ADDRESS, KeptConnections, post_webhooks
from adscope.plans import monitoring


class FakeConnection:
    """Answers three posts, then behaves like an idle connection that the server has closed."""

    opened: list = []

    def __init__(self, server, timeout):
        self.server, self.posts = server, []
        self.opened.append(self)

    def request(self, method, target, body, headers):
        if self.server == "down.invalid":
            raise ConnectionRefusedError("refused")
        if len(self.posts) == 3:
            raise BrokenPipeError("closed")
        self.posts.append((method, target, body, headers))

    def getresponse(self):
        return SimpleNamespace(status=404 if self.posts[-1][1] == "/missing" else 200, read=lambda: b"")

    def close(self):
        self.closed = True


@pytest.fixture
def transport(monkeypatch):
    monkeypatch.setattr(FakeConnection, "opened", [])
    monkeypatch.setattr(KeptConnections, "_kinds", {"http": FakeConnection, "https": FakeConnection})
    return KeptConnections()


def test_connections_are_reused_and_opened_again_when_closed(transport):
    assert [transport("https://hook.invalid/a?b=c", b"{}", {"X": "1"}) for _ in range(5)] == [200] * 5
    assert [len(c.posts) for c in FakeConnection.opened] == [3, 2]
    assert FakeConnection.opened[0].posts[0] == ("POST", "/a?b=c", b"{}", {"X": "1"})
    assert transport("https://hook.invalid/missing", b"{}", {}) == 404 and len(FakeConnection.opened) == 2


def test_a_refused_connection_is_an_error_each_time(transport):
    for _ in range(2):
        with pytest.raises(ConnectionRefusedError):
            transport("https://down.invalid/", b"{}", {})
    assert len(FakeConnection.opened) == 2


def test_one_failed_post_stops_no_other(spark):
    def send(url, body, headers):
        if url == "http://down.invalid":
            raise TimeoutError("no answer")
        return int(headers["X-Status"])

    rows = [("http://a.invalid", '{"n": 1}', '{"X-Status": "201"}'), ("http://down.invalid", "{}", None), (None, "{}", None),
            ("http://a.invalid", "not json", None), ("http://b.invalid", "{}", '{"X-Status": "500"}')]
    table = spark.createDataFrame(rows, "url string, body string, headers string").coalesce(1)
    found = post_webhooks(table, "url", "body", "headers", send, error_col="error").collect()
    assert [r.status_code for r in found] == ["201", None, None, None, "500"]
    assert [r.error for r in found][:3] == [None, "TimeoutError: no answer", NO_ADDRESS]
    assert found[3].error and found[4].error is None


def test_short_alerts_are_posted_with_custom_headers(spark, base_dir):
    def send(url, body, headers):
        alert = json.loads(body)
        good = headers == {"X-Team": "reports"} and set(alert) == {"date", "message", "process_name"}
        return 200 if good and alert["message"].startswith("Procedure ") else 400

    root = tempfile.mkdtemp(prefix="adscope-alerts-")
    sent = monitoring.custom_webhook_alerts(spark, base_dir, "https://hook.invalid/x", '{"X-Team": "reports"}', send, root)
    assert {(r.status_code, r.error) for r in sent.collect()} == {("200", None)}
    unsent = monitoring.custom_webhook_alerts(spark, base_dir, headers='{"X-Team": "reports"}', root=root)
    columns = ["run_id", "message", "headers", "body"]
    assert sorted(map(tuple, sent.select(columns).collect())) == sorted(map(tuple, unsent.select(columns).collect()))
