"""The crawl against a made-up site, stopped and resumed, and the reports on names
without a count."""

from __future__ import annotations

import os
import re
import tempfile
import unicodedata

import pytest
from test_ranking import LIST, STATS, responses

from volumewatch import schemas
from volumewatch.operators import ranking as operators
from volumewatch.plans import crawl, ranking
from volumewatch.sources.http import fetch_responses

COUNT = '<a href="/latest-60">%s</a>'
# Made up for the tests.
SITE = {
    LIST + "a.htm": "<li>Ada</li><li>Emmy</li>",
    LIST + "b.htm": "<li>Ada\nSofya</li><li>Mary & Ada</li>",
    STATS + "Ada": COUNT % "1,200",
    STATS + "Emmy": COUNT % "7",
    STATS + "Sofya": "<a>no target</a>" + COUNT % "5,000",
}


def site_transport(folder: str):
    """Answers from ``SITE`` and leaves one file per request in ``folder``."""
    site = dict(SITE)

    def get(url, timeout):
        with open(os.path.join(folder, re.sub(r"\W", "_", url)), "a") as log:
            log.write("x")
        page = site.get(url)
        return (404, "text/html", b"", None) if page is None else (200, "text/html", page.encode(), None)

    return get


def list_pages(spark):
    return spark.createDataFrame([(LIST + "a.htm",), (LIST + "b.htm",)], "url string")


def test_crawl_ranks_all_names_and_never_requests_twice(spark):
    seen, log = tempfile.mkdtemp(prefix="vw-seen-"), tempfile.mkdtemp(prefix="vw-crawl-") + "/log"

    def fetch(urls):
        return fetch_responses(urls, site_transport(seen))

    # The first run stops after the list pages and one group of names.
    calls = []

    def stopping(urls):
        calls.append(1)
        if len(calls) > 3:
            raise RuntimeError("stopped")
        return fetch(urls)

    with pytest.raises(RuntimeError, match="stopped"):
        crawl.crawl_and_rank(list_pages(spark), log, stopping, group_size=1)
    finished = crawl.read_log(spark, log).count()
    assert finished >= 2
    got = crawl.crawl_and_rank(list_pages(spark), log, fetch, group_size=1).orderBy("rank").collect()
    assert [(r["rank"], r["name"], r["hits"], r["reason"]) for r in got] == [
        (1, "Ada", 1200, None),
        (2, "Emmy", 7, None),
        (3, "Sofya", -1, "processing error"),
        (4, "Mary & Ada", -1, "no count found"),
    ]
    assert crawl.read_log(spark, log).count() == 6
    assert {os.path.getsize(os.path.join(seen, name)) for name in os.listdir(seen)} == {1}


def test_crawl_fails_on_an_unusable_list_page(spark):
    log = tempfile.mkdtemp(prefix="vw-crawl-") + "/log"
    urls = spark.createDataFrame([(LIST + "gone.htm",)], "url string")
    with pytest.raises(Exception, match="gone.htm"):
        crawl.crawl_and_rank(urls, log, lambda u: fetch_responses(u, site_transport(tempfile.mkdtemp()))).collect()


@pytest.fixture()
def site_log(spark):
    folder = tempfile.mkdtemp(prefix="vw-log-")
    rows = [(url, 200, "text/html", page, None) for url, page in SITE.items()]
    responses(spark, rows).write.parquet(f"{folder}/{schemas.FETCH_LOG_TABLE}.parquet")
    return folder


def test_recovered_names_and_their_places(spark, site_log):
    assert [tuple(r) for r in ranking.recovered_name_hits(spark, site_log).collect()] == [("Sofya", 5000, 3, 1)]
    lenient = {r.url: r.hits for r in ranking.stats_page_hits(spark, site_log, strict_href=False).collect()}
    assert lenient[STATS + "Sofya"] == 5000


def test_missing_name_matches_on_the_site(spark, site_log):
    assert [tuple(r) for r in ranking.missing_name_matches(spark, site_log).collect()] == [("Mary & Ada", "Ada", 1200)]


def test_missing_name_matches_equal_a_plain_search(spark, sf001):
    names = ranking.name_hits(spark, sf001).collect()

    def spaced(name):
        lowered = unicodedata.normalize("NFC", name).lower()
        kinds = [unicodedata.category(c) for c in lowered]
        kept = [c if kind[0] in "LM" or kind == "Nd" else " " for c, kind in zip(lowered, kinds, strict=True)]
        return " " + " ".join("".join(kept).split()) + " "

    found = [(r.name, spaced(r.name), r.hits) for r in names if r.reason is None and spaced(r.name).strip()]
    expected = {(r.name, name, hits) for r in names if r.reason for name, run, hits in found if run in spaced(r.name)}
    got = [tuple(r) for r in ranking.missing_name_matches(spark, sf001).collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_places_over_many_partitions(spark):
    rows = [(f"n{i % 700:03}x{i}", i % 13) for i in range(3000)]
    placed = operators.place_all(spark.createDataFrame(rows, "name string, hits bigint").repartition(7), "place")
    got = [(r.name, r.hits) for r in sorted(placed.collect(), key=lambda r: r.place)]
    assert got == sorted(rows, key=lambda r: (r[1], r[0]), reverse=True)
    assert sorted(r.place for r in placed.collect()) == list(range(1, 3001))
