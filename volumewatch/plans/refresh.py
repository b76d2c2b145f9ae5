"""Repeating the crawl: the page store brought up to date, and how the ranking moved.

The page store holds the latest response of every URL ever requested. A refresh requests all
list pages anew, then the statistics page of every name on them, and merges the responses
into the store. Until that merge the responses wait in a log beside the store, so a stopped
refresh continues there and requests only what is left.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volumewatch.functions.dates import utc
from volumewatch.operators import pages, ranking
from volumewatch.plans.crawl import GROUP_SIZE, Fetch, crawl_names, read_log
from volumewatch.plans.ranking import LIST_PAGE_PREFIX, STATS_URL_PREFIX, extract_hits, page_store, upsert_page_store
from volumewatch.sources.store import KeyedStore


def merge_log(store: KeyedStore, log: DataFrame) -> None:
    """Merge the requests of a fetch log made after the last one merged into the store."""
    last = store.head().token
    fresh = log if last is None else log.where(F.col("requested_at") > utc(dt.datetime.fromisoformat(last)))
    micros = fresh.agg(F.max(F.unix_micros("requested_at"))).first()[0]
    if micros is not None:
        newest = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=micros)
        upsert_page_store(store, fresh, newest.isoformat())


def ranked_names(responses: DataFrame) -> DataFrame:
    """``name, hits, reason, rank`` over a page store; a list page that can't be read adds no names."""
    lists = pages.latest_lines(pages.under(responses, LIST_PAGE_PREFIX))
    names = ranking.distinct_names(ranking.listed_names(lists))
    scored = ranking.lookup_hits(names, extract_hits(responses), STATS_URL_PREFIX)
    return ranking.place_all(scored.select("name", "hits", "reason"), "rank")


def refresh_ranking(spark: SparkSession, root: str, fetch: Fetch, group_size: int = GROUP_SIZE) -> DataFrame:
    """Repeat the crawl over the page store in ``root`` and compare the rankings.

    One row for each name listed before or after: ``name, hits_before, rank_before,
    hits_after, rank_after, reason``; columns of a side that doesn't list the name are NULL,
    and ``reason`` says why there is no count now. Fails, naming the URL, when a new list page
    is not usable; the store then stays as it was.
    """
    store = page_store(spark, f"{root.rstrip('/')}/pages")
    head = store.head()
    before = store.read(head)
    # The log belongs to this version of the store: the next refresh starts another one.
    log_path = f"{root.rstrip('/')}/responses/{head.version}"
    crawl_names(pages.under(before, LIST_PAGE_PREFIX).select("url"), log_path, fetch, group_size)
    merge_log(store, read_log(spark, log_path))
    old = ranked_names(before).select("name", F.col("hits").alias("hits_before"), F.col("rank").alias("rank_before"))
    new = ranked_names(store.read()).select(
        "name", F.col("hits").alias("hits_after"), F.col("rank").alias("rank_after"), "reason"
    )
    return old.join(new, "name", "full").select("name", "hits_before", "rank_before", "hits_after", "rank_after", "reason")
