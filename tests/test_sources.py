"""Sources and sinks: HTTP fetching with an injected transport, the JDBC loader on
an embedded in-memory database, and the report round trip."""

from __future__ import annotations

import contextlib
import datetime as dt
import socket
import sys
import tempfile
import threading
import time

import pytest
from conftest import normalise
from pyspark import cloudpickle
from pyspark.sql import functions as F

from volumewatch import schemas
from volumewatch.sources import http
from volumewatch.sources.report import read_report, write_report


def fake_transport(url: str, timeout: float):
    """Made-up responses for the test: no request leaves the process."""
    if url.endswith("/down"):
        raise ConnectionError("Connection reset by peer")
    if url.endswith("/missing"):
        return 404, "text/html", b"not found", None
    return 200, "TEXT/HTML; charset=utf-8", f"<a href='?latest-60'>{len(url)}</a>".encode(), None


# The fake transport runs in Python workers; ship this module's code with the tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def test_fetch_records_failures_and_appends(spark):
    log = tempfile.mkdtemp(prefix="vw-fetch-") + "/http_responses.parquet"
    urls = spark.createDataFrame([("https://x/a",), ("https://x/a",), ("https://x/down",), ("https://x/missing",), (None,)], "url string")
    http.fetch_pages(urls, log, transport=fake_transport, concurrency=2)
    http.fetch_pages(urls.where(F.col("url") == "https://x/a"), log, transport=fake_transport)
    rows = spark.read.schema(schemas.HTTP_RESPONSES).parquet(log).collect()
    by_url = {}
    for r in rows:
        by_url.setdefault(r.url, []).append(r)
    assert sorted(by_url) == ["https://x/a", "https://x/down", "https://x/missing"]
    assert len(by_url["https://x/a"]) == 2
    down = by_url["https://x/down"][0]
    assert down.status is None and down.body is None and "reset" in down.error
    assert by_url["https://x/missing"][0].status == 404
    assert len({r.response_id for r in rows}) == len(rows)


class Wire:
    """Both ends of made-up connections inside this process: no port is opened."""

    def __init__(self, *answers):
        self.answers, self.opened, self.asked = iter(answers), 0, []

    def connect(self, scheme, netloc):
        ours, theirs = socket.socketpair()
        self.opened += 1

        def serve():
            with contextlib.suppress(OSError), theirs, theirs.makefile("rb") as lines:
                while line := lines.readline():
                    self.asked.append(line.split()[1].decode())
                    while lines.readline().strip():
                        pass
                    for part in next(self.answers):
                        time.sleep(part) if isinstance(part, float) else theirs.sendall(part)

        threading.Thread(target=serve, daemon=True).start()
        connection = http.http.client.HTTPConnection(netloc)
        connection.sock = ours
        return connection


def page(body: bytes, status: str = "200 OK", more: bytes = b"") -> bytes:
    return b"HTTP/1.1 %s\r\nContent-Type: text/html\r\nContent-Length: %d\r\n%s\r\n%s" % (status.encode(), len(body), more, body)


def test_requests_share_a_connection_and_follow_redirects():
    wire = Wire([page(b"one")], [page(b"", "302 Found", b"Location: /b c\r\n")], [page(b"two")], [page(b"none", "404 Not Found")])
    get = http.Connections(connect=wire.connect).get
    assert get("http://x/Ada L", 5) == (200, "text/html", b"one", None)
    assert get("http://x/a", 5) == (200, "text/html", b"two", None)
    assert get("http://x/é?q=1", 5) == (404, "text/html", b"none", None)
    assert wire.asked == ["/Ada%20L", "/a", "/b%20c", "/%C3%A9?q=1"] and wire.opened == 1


def test_slow_large_and_broken_answers_end_as_errors():
    drip = [part for _ in range(100) for part in (b"x", 0.05)]
    head = b"HTTP/1.1 200 OK\r\n\r\n"
    for answer in ([head, *drip], drip, [b"HTTP/1.1 200 OK\r\nContent-Length: 90\r\n\r\n", *drip]):
        started = time.monotonic()
        assert http.Connections(connect=Wire(answer).connect).get("http://x/", 0.5) == (None, None, None, "timed out")
        assert time.monotonic() - started < 2
    assert "over 10 bytes" in http.Connections(10, Wire([page(b"x" * 11)]).connect).get("http://x/", 5)[3]
    assert http.Connections().get("ftp://x/", 5)[3] == "unknown url type: ftp"


def test_csv_report_keeps_blanks_nulls_and_infinite_changes(spark):
    out = tempfile.mkdtemp(prefix="vw-report-") + "/csv"
    names = schemas.MONTHLY_REPORT.fieldNames()
    rows = [
        tuple({"sheet": "Sheet1", "client": client, "product": product, "pdiff_charges": change}.get(n) for n in names)
        for client, product, change in [(" Acme ", "Dental", float("inf")), ("Acme", "Dental ", None), (None, "Dental", -0.5)]
    ]
    report = spark.createDataFrame(rows, schemas.MONTHLY_REPORT)
    write_report(report, out, format="csv")
    back = read_report(spark, out, schemas.MONTHLY_REPORT, format="csv")
    assert normalise(back.collect()) == normalise(rows)
