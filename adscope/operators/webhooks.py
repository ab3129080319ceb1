"""A sink that POSTs a table of JSON payloads from the executors.

Each partition keeps its connections open from one post to the next, and
records the HTTP status of each post as text.  Spark may rerun a task, so
delivery is at least once: materialize the result once (write it) rather than
recomputing it.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from http.client import HTTPConnection, HTTPSConnection
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

DEFAULT_HEADERS = {"Content-type": "application/json"}
DEFAULT_TIMEOUT = 10.0
NO_ADDRESS = "no webhook address or payload"

# (url, body, headers) -> HTTP status code; raises on a transport error.
Transport = Callable[[str, bytes, dict], int]


class KeptConnections:
    """A transport that reuses one open connection for each server."""

    _kinds = {"http": HTTPConnection, "https": HTTPSConnection}

    def __init__(self, timeout: float = DEFAULT_TIMEOUT):
        self.timeout = timeout
        self.idle: dict = {}

    def __call__(self, url: str, body: bytes, headers: dict) -> int:
        at = urlsplit(url)
        server = (at.scheme, at.netloc)
        used_before = server in self.idle
        connection = self.idle.pop(server, None) or self._kinds[at.scheme](at.netloc, timeout=self.timeout)
        try:
            connection.request("POST", (at.path or "/") + (f"?{at.query}" if at.query else ""), body, headers)
            answer = connection.getresponse()
            answer.read()
        except ConnectionError:
            connection.close()
            if used_before:  # the server had closed the idle connection
                return self(url, body, headers)
            raise
        except Exception:
            connection.close()
            raise
        self.idle[server] = connection
        return int(answer.status)


def post_webhooks(
    df: DataFrame,
    url_col: str,
    payload_col: str,
    headers_col: str | None = None,
    transport: Transport | None = None,
    error_col: str | None = None,
) -> DataFrame:
    """``df`` plus ``status_code``: the status of POSTing each row's payload.

    The payload is parsed and re-serialised as JSON before sending;
    ``headers_col`` holds a JSON object of headers.  A transport error or a
    row without URL or payload gives a null status and stops no other post.
    With ``error_col`` there is a column of that name that says why.
    """
    added = ["status_code"] + ([error_col] if error_col else [])
    schema = T.StructType(df.schema.fields + [T.StructField(c, T.StringType(), True) for c in added])

    def post_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        send = transport or KeptConnections()

        def post(url: str | None, payload: str | None, headers: str | None) -> tuple[str | None, str | None]:
            if url is None or payload is None:
                return None, NO_ADDRESS
            try:
                body = json.dumps(json.loads(payload)).encode("utf-8")
                return str(send(url, body, json.loads(headers) if headers else dict(DEFAULT_HEADERS))), None
            except Exception as error:
                return None, f"{type(error).__name__}: {error}"

        for pdf in batches:
            headers = pdf[headers_col] if headers_col else [None] * len(pdf)
            answers = [post(*row) for row in zip(pdf[url_col], pdf[payload_col], headers)]
            yield pdf.assign(**{c: [a[i] for a in answers] for i, c in enumerate(added)})

    return df.mapInPandas(post_partition, schema)
