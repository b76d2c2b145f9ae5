"""Fetching pages over HTTP into the fetch log.

Requests run on the executors. Each task keeps one connection for each host open, and the
number of partitions bounds how many requests run at once. A failed
request becomes a row with ``error`` set and no status, never a failed job.
Responses are appended to the fetch log as soon as they are fetched: Spark may
re-run a task or recompute a plan, and a written table is what later jobs reuse.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import http.client
import socket
import sys
import threading
import time
import urllib.parse
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volumewatch import schemas

# (status, content_type, body, error) of one request.
Response = tuple[int | None, str | None, bytes | None, str | None]
Transport = Callable[[str, float], Response]

DEFAULT_TIMEOUT = 30.0  # seconds for a whole request, redirects included
LARGEST_PAGE = 2**26
REDIRECTS = (301, 302, 303, 307, 308)
MOST_REDIRECTS = 10
OPEN_HOSTS = 16
# Responses a task holds before it passes them on.
HELD_BYTES = 2**24
HELD_ROWS = 500


class Connections:
    """GET requests over connections that stay open, one for each host.

    A request ends when its time is up, however slowly the server sends, and when its page
    outgrows ``largest`` bytes. What goes wrong is returned as the request's error.
    """

    def __init__(self, largest: int = LARGEST_PAGE, connect: Callable | None = None):
        self.largest = largest
        self.connect = connect or _connection
        self.open: dict[tuple[str, str], http.client.HTTPConnection] = {}

    def get(self, url: str, timeout: float) -> Response:
        ends = time.monotonic() + timeout
        # Spaces and non-ASCII stay unescaped in the logged url; only the wire form is quoted.
        wire = urllib.parse.quote(url, safe=":/?&=#%+,;@!$'()*[]~")
        try:
            for _ in range(MOST_REDIRECTS + 1):
                status, headers, body = self._request(wire, ends)
                if status not in REDIRECTS or not headers.get("Location"):
                    return status, headers.get("Content-Type"), body, None
                target = urllib.parse.quote(headers["Location"], safe=":/?&=#%+,;@!$'()*[]~")
                wire = urllib.parse.urljoin(wire, target)
            raise ConnectionError("too many redirects")
        except Exception as err:  # any transport failure is recorded as the request's error
            error = "timed out" if time.monotonic() >= ends else str(err) or type(err).__name__
            return None, None, None, error

    def _request(self, wire: str, ends: float) -> tuple[int, http.client.HTTPMessage, bytes]:
        parts = urllib.parse.urlsplit(wire)
        host = parts.scheme, parts.netloc
        path = f"{parts.path or '/'}{'?' + parts.query if parts.query else ''}"
        kept = host in self.open
        try:
            return self._exchange(host, path, ends)
        except (http.client.RemoteDisconnected, ConnectionError):
            if not kept or time.monotonic() >= ends:
                raise
            # The server had closed the connection since the last request.
            return self._exchange(host, path, ends)

    def _exchange(self, host: tuple[str, str], path: str, ends: float) -> tuple[int, http.client.HTTPMessage, bytes]:
        connection = self.open.pop(host, None) or self.connect(*host)
        complete = False
        try:
            left = max(ends - time.monotonic(), 0.001)
            connection.timeout = left
            if connection.sock is None:
                connection.connect()
            connection.sock.settimeout(left)
            # A socket's own time limit starts anew with each byte; this one ends the whole exchange.
            alarm = threading.Timer(max(ends - time.monotonic(), 0), _hang_up, (connection.sock,))
            alarm.daemon = True
            alarm.start()
            try:
                connection.request("GET", path, headers={"User-Agent": "volumewatch"})
                answer = connection.getresponse()
                body = answer.read(self.largest + 1)
                complete = answer.isclosed() and not answer.will_close
            finally:
                alarm.cancel()
            if time.monotonic() >= ends:
                raise TimeoutError("timed out")
            if len(body) > self.largest:
                raise ValueError(f"page of over {self.largest} bytes")
            if complete:
                if len(self.open) >= OPEN_HOSTS:
                    self.open.pop(next(iter(self.open))).close()
                self.open[host] = connection
            return answer.status, answer.headers, body
        finally:
            if host not in self.open:
                connection.close()


def _connection(scheme: str, netloc: str) -> http.client.HTTPConnection:
    kinds = {"http": http.client.HTTPConnection, "https": http.client.HTTPSConnection}
    if scheme not in kinds:
        raise ValueError(f"unknown url type: {scheme}")
    return kinds[scheme](netloc.rpartition("@")[2])


def _hang_up(sock: socket.socket) -> None:
    with contextlib.suppress(OSError):  # already closed
        sock.shutdown(socket.SHUT_RDWR)


def _table(rows: list[dict]) -> pd.DataFrame:
    out = pd.DataFrame(rows)
    out["status"] = out["status"].astype("Int32")
    return out


def _fetcher(transport: Transport | None, timeout: float):
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        get = transport or Connections().get
        rows, held = [], 0
        for url in (url for pdf in batches for url in pdf["url"]):
            requested_at = dt.datetime.now(dt.timezone.utc)
            try:
                status, content_type, body, error = get(url, timeout)
            except Exception as err:  # a transport that raises still yields a row
                status, content_type, body, error = None, None, None, str(err) or type(err).__name__
            rows.append(
                {
                    "response_id": uuid.uuid4().int >> 65,
                    "url": url,
                    "requested_at": requested_at,
                    "status": status,
                    "content_type": content_type,
                    "body": body,
                    "error": error,
                }
            )
            held += len(body or b"")
            if held >= HELD_BYTES or len(rows) >= HELD_ROWS:
                yield _table(rows)
                rows, held = [], 0
        if rows:
            yield _table(rows)

    return fetch


def fetch_responses(urls: DataFrame, transport: Transport | None = None, timeout: float = DEFAULT_TIMEOUT,
                    concurrency: int | None = None) -> DataFrame:
    """One fetch-log row per distinct URL of ``urls`` (a ``url`` column), lazily.

    ``concurrency`` caps the partitions, and so the requests in flight at once.
    """
    distinct = urls.select("url").where(F.col("url").isNotNull()).distinct()
    if concurrency:
        distinct = distinct.repartition(concurrency)
    return distinct.mapInPandas(_fetcher(transport, timeout), schemas.HTTP_RESPONSES)


def fetch_pages(urls: DataFrame, fetch_log_path: str, transport: Transport | None = None,
                timeout: float = DEFAULT_TIMEOUT, concurrency: int | None = None) -> None:
    """Request each distinct URL and append one row per request to the fetch log at
    ``fetch_log_path`` (a Parquet folder). Read the log back for the results: the
    requests themselves are never evaluated twice by this function."""
    responses = fetch_responses(urls, transport, timeout, concurrency)
    responses.write.mode("append").parquet(fetch_log_path)


# The functions above run in Python workers, which need not have this package
# installed: their code travels with each task instead of being imported there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
