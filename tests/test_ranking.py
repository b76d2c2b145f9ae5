"""The fetch-log ranking: parser rules on built pages, count rules on built
statistics pages, and a brute-force pure-Python recomputation at sf0.01."""

from __future__ import annotations

import datetime as dt
import os
import re

import pyarrow.parquet as pq
import pytest
from conftest import assert_same

from volumewatch import schemas
from volumewatch.operators import html, pages
from volumewatch.plans import ranking

LIST = ranking.LIST_PAGE_PREFIX
STATS = ranking.STATS_URL_PREFIX


def responses(spark, rows):
    """Fetch-log rows from ``(url, status, content_type, body or str, error)`` tuples."""
    built = []
    for i, (url, status, ctype, body, error) in enumerate(rows, start=1):
        if isinstance(body, str):
            body = body.encode("utf-8")
        built.append((i, url, dt.datetime(2025, 10, 1) + dt.timedelta(minutes=i), status, ctype, body, error))
    return spark.createDataFrame(built, schemas.HTTP_RESPONSES)


NAME_CASES = [
    ("<li>Ada\nEmmy</li><li> Ada </li>", {"Ada", "Emmy"}),
    ('<li><a href="x">A</a> &amp; <b>B</b></li>', {"A & B"}),
    ("<li>&nbsp;Ada\r\n</li>", {"Ada"}),
    ("<li>Ada\n \n</li>", {"Ada", ""}),
    ("<li></li>", set()),
    ("<li>A<ul><li>B</li></ul></li>", {"AB", "B"}),
    ("<ol><li>A\n<li>B\n</ol>", {"A", "B"}),
    ('<!-- <li>A</li> --><script>"<li>B</li>"</script>', set()),
]


@pytest.mark.parametrize("page,names", NAME_CASES)
def test_names_from_list_items(spark, page, names):
    latest = pages.latest_responses(responses(spark, [(LIST + "a.htm", 200, "text/html", page, None)]))
    assert {r.name for r in ranking.extract_names(latest).collect()} == names


def test_latin1_page_is_decoded_by_its_charset(spark):
    body = "<li>José</li>".encode("latin-1")
    latest = pages.latest_responses(responses(spark, [(LIST + "l.htm", 200, "text/html; CHARSET=ISO-8859-1", body, None)]))
    assert [r.name for r in ranking.extract_names(latest).collect()] == ["José"]


def test_unusable_list_page_fails_naming_it(spark):
    log = responses(
        spark,
        [
            (LIST + "good.htm", 200, "text/html", "<li>A</li>", None),
            (LIST + "bad.htm", 200, "text/html", "<li>B</li>", None),
            (LIST + "bad.htm", 503, "text/html", "busy", None),
        ],
    )
    with pytest.raises(Exception, match="bad.htm"):
        ranking.extract_names(pages.latest_responses(log)).collect()


STAT_CASES = [
    ('<a href="?latest-60">1,234</a>', 1234, None),
    ('<a href="?latest-60"> 0 </a>', 0, None),
    ('<a href="?latest-60">7</a><a href="?latest-60">9</a>', 7, None),
    ('<a href="?latest-60">n/a</a><a href="?latest-60">9</a>', None, "unparsable count"),
    ('<a href="?latest-60">1.0</a>', None, "unparsable count"),
    ('<a href="?latest-60">1_000</a>', None, "unparsable count"),
    ('<a href="?latest-60">1234567890123456789012</a>', None, "unparsable count"),
    ('<a href="?latest-60">-1</a>', -1, None),
    ('<a href="?LATEST-60">7</a>', None, "no count found"),
    ('<a href="?latest-60">7</a><a name="top">x</a>', None, "processing error"),
]


def test_count_rules(spark):
    rows = [(STATS + f"n{i}", 200, "text/html", page, None) for i, (page, _, _) in enumerate(STAT_CASES)]
    rows += [
        (STATS + "err", None, None, None, "Connection reset by peer"),
        (STATS + "gone", 404, "text/html", "<a href='?latest-60'>5</a>", None),
        (STATS + "json", 200, "application/json", "{}", None),
        (STATS + "xhtml", 200, "application/xhtml+xml", '<a href="?latest-60">3</a>', None),
        (STATS + "retry", 200, "text/html", '<a href="?latest-60">8</a>', None),
        (STATS + "retry", None, None, None, "Read timed out"),
    ]
    got = {r.url: (r.hits, r.reason) for r in ranking.extract_hits(pages.latest_responses(responses(spark, rows))).collect()}
    for i, (_, hits, reason) in enumerate(STAT_CASES):
        assert got[STATS + f"n{i}"] == (hits, reason), STAT_CASES[i][0]
    assert got[STATS + "err"] == (None, "request error")
    assert got[STATS + "gone"] == (None, "no count found")
    assert got[STATS + "json"] == (None, "no count found")
    assert got[STATS + "xhtml"] == (3, None)
    assert got[STATS + "retry"] == (None, "request error")


def test_ranking_ties_and_missing(spark):
    from volumewatch.operators import ranking as ops

    scored = spark.createDataFrame([("A", 5), ("B", 5), ("C", -1)], "name string, hits bigint")
    top = ops.top_k(scored, 5).collect()
    assert [(r.rank, r.name) for r in top] == [(1, "B"), (2, "A"), (3, "C")]
    assert tuple(ops.count_missing(scored).first()) == (3, 1)
    empty = spark.createDataFrame([], "name string, hits bigint")
    assert ops.top_k(empty, 5).count() == 0
    assert tuple(ops.count_missing(empty).first()) == (0, 0)


def test_good_response_rule(spark):
    df = spark.createDataFrame(
        [(200, "TEXT/HTML; charset=utf-8"), (200, "application/xhtml+xml"), (200, "application/xml"),
         (200, None), (206, "text/html"), (404, "text/html"), (None, None)],
        "status int, content_type string",
    )
    got = [r.g for r in df.select(pages.good_response(df.status, df.content_type).alias("g")).collect()]
    assert got == [True, True, False, False, False, False, False]


def brute_force(location):
    """Pure-Python recomputation of names, hits and ranking over a fetch log."""
    table = pq.read_table(os.path.join(location, "http_responses.parquet")).to_pylist()
    latest, attempts = {}, {}
    for row in table:
        attempts[row["url"]] = attempts.get(row["url"], 0) + 1
        key = (row["requested_at"], row["response_id"])
        if row["url"] not in latest or key > (latest[row["url"]]["requested_at"], latest[row["url"]]["response_id"]):
            latest[row["url"]] = row

    def good(r):
        return r["status"] == 200 and r["content_type"] is not None and "html" in r["content_type"].lower()

    names = set()
    for url, r in latest.items():
        if url.startswith(LIST):
            assert good(r) and r["body"] is not None
            for _, _, text in html.collect_elements(html.decode_body(r["body"], r["content_type"]), ("li",)):
                for line in text.split("\n"):
                    if len(line) > 0:
                        names.add(line.strip())
    hits = {}
    for url, r in latest.items():
        if not url.startswith(STATS):
            continue
        if r["error"] is not None or r["status"] is None:
            hits[url] = (None, "request error")
            continue
        if not good(r):
            hits[url] = (None, "no count found")
            continue
        links = [] if r["body"] is None else html.collect_elements(html.decode_body(r["body"], r["content_type"]), ("a",))
        if any("href" not in attrs for _, attrs, _ in links):
            hits[url] = (None, "processing error")
            continue
        match = [text for _, attrs, text in links if "latest-60" in attrs["href"]]
        if not match:
            hits[url] = (None, "no count found")
            continue
        cleaned = match[0].replace(",", "").strip()
        if re.fullmatch(r"[+-]?[0-9]+", cleaned) and -(2**63) <= int(cleaned) < 2**63:
            hits[url] = (int(cleaned), None)
        else:
            hits[url] = (None, "unparsable count")
    scored = []
    for name in names:
        h, reason = hits.get(STATS + name, (None, "not fetched"))
        scored.append((name, STATS + name, -1 if h is None else h, reason))
    scored.sort(key=lambda r: (r[2], r[0]), reverse=True)
    return names, hits, scored, attempts, latest


@pytest.fixture(scope="module")
def expected(sf001):
    return brute_force(sf001)


def test_names_match_brute_force(spark, sf001, expected):
    assert {r.name for r in ranking.list_page_names(spark, sf001).collect()} == expected[0]


def test_hits_match_brute_force(spark, sf001, expected):
    got = {r.url: (r.hits, r.reason) for r in ranking.stats_page_hits(spark, sf001).collect()}
    assert got == expected[1]


def test_name_hits_order_and_ranking(spark, sf001, expected):
    got = [tuple(r) for r in ranking.name_hits(spark, sf001).collect()]
    assert got == expected[2]
    top = ranking.popularity_ranking(spark, sf001).collect()
    missing = sum(1 for r in expected[2] if r[2] == -1)
    assert [(r.rank, r.name, r.hits, r.missing) for r in top] == [
        (i + 1, n, h, missing) for i, (n, _, h, _) in enumerate(expected[2][:5])
    ]
    lines = [r.line for r in ranking.ranking_report_lines(spark, sf001).orderBy("line_no").collect()]
    assert lines[0] == ranking.REPORT_HEADING and len(lines) == 7
    assert lines[-1] == f"But we did not find results for {missing} mathematicians on the list"
    errors = ranking.lookup_error_log(spark, sf001).collect()
    assert len(errors) == sum(1 for r in expected[2] if r[3] is not None)


def test_fetch_plan_and_estimate(spark, sf001, expected):
    names, _, _, attempts, latest = expected
    plan = {r.name: (r.attempts, r.pending) for r in ranking.stats_fetch_plan(spark, sf001).collect()}
    assert set(plan) == names
    for name, (n, _) in plan.items():
        assert n == attempts.get(STATS + name, 0)
    estimate = ranking.approx_distinct_names(spark, sf001).first().names_estimate
    assert abs(estimate - len(names)) <= 0.05 * len(names)


def test_latest_response_matches_sql(spark, sf001, duck_sf001):
    assert_same(ranking.latest_response_per_url(spark, sf001), duck_sf001, ranking.LATEST_RESPONSE_PER_URL_SQL)
