"""Repeating the crawl over a kept page store, with a site made up for the tests."""

from __future__ import annotations

import tempfile

import pytest
from test_crawl import COUNT
from test_ranking import LIST, STATS, responses

from volumewatch.plans import ranking, refresh
from volumewatch.sources.http import fetch_responses

OLD = [
    (LIST + "a.htm", 200, "text/html", "<li>Ada</li><li>Emmy</li>", None),
    (LIST + "b.htm", 503, "text/html", "busy", None),
    (STATS + "Ada", 200, "text/html", COUNT % "10", None),
    (STATS + "Emmy", 200, "text/html", COUNT % "20", None),
]
NEW = {
    LIST + "a.htm": "<li>Ada</li>",
    LIST + "b.htm": "<li>Sofya</li><li>Emil</li>",
    STATS + "Ada": COUNT % "30",
    STATS + "Sofya": COUNT % "25",
}


def site(pages: dict[str, str], requested: list[int], stop_after: int = 100):
    def get(url, timeout):
        page = pages.get(url)
        return (404, "text/html", b"", None) if page is None else (200, "text/html", page.encode(), None)

    def fetch(urls):
        if len(requested) >= stop_after:
            raise RuntimeError("stopped")
        requested.append(urls.count())
        return fetch_responses(urls, get)

    return fetch


def test_refresh_replaces_pages_and_shows_moves(spark):
    root, asked = tempfile.mkdtemp(prefix="vw-refresh-"), []
    store = ranking.page_store(spark, f"{root}/pages")
    refresh.merge_log(store, responses(spark, OLD))
    refresh.merge_log(store, responses(spark, OLD))  # nothing newer
    assert store.head().version == 1
    with pytest.raises(RuntimeError, match="stopped"):
        refresh.refresh_ranking(spark, root, site(NEW, asked, stop_after=1))
    got = refresh.refresh_ranking(spark, root, site(NEW, asked)).collect()
    assert asked == [2, 3]  # the list pages were not requested again
    assert {tuple(r) for r in got} == {
        ("Ada", 10, 2, 30, 1, None),
        ("Emmy", 20, 1, None, None, None),
        ("Sofya", None, None, 25, 2, None),
        ("Emil", None, None, -1, 3, "no count found"),
    }
    kept = {r.url: (r.status, r.attempts) for r in store.read().collect()}
    assert kept[LIST + "b.htm"] == (200, 2) and kept[STATS + "Emmy"] == (200, 1) and kept[STATS + "Emil"] == (404, 1)


def test_an_unusable_list_page_stops_the_refresh_until_it_answers(spark):
    root = tempfile.mkdtemp(prefix="vw-refresh-")
    store = ranking.page_store(spark, f"{root}/pages")
    refresh.merge_log(store, responses(spark, OLD))
    broken = {url: page for url, page in NEW.items() if url != LIST + "b.htm"}
    with pytest.raises(Exception, match="b.htm"):
        refresh.refresh_ranking(spark, root, site(broken, []))
    assert store.head().version == 1
    names = {r.name for r in refresh.refresh_ranking(spark, root, site(NEW, [])).collect()}
    assert names == {"Ada", "Emmy", "Sofya", "Emil"}
