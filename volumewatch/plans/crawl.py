"""The crawl behind the popularity ranking, from the list pages to the scored names.

Every response is kept in a fetch log, a Parquet folder that grows by one group of
requests at a time. A stopped crawl starts again with the same log and requests only
what the log lacks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volumewatch import schemas
from volumewatch.functions.text import build_url
from volumewatch.operators import pages, ranking
from volumewatch.plans.ranking import LIST_PAGE_PREFIX, STATS_URL_PREFIX, extract_hits, extract_names
from volumewatch.session import reliable_checkpoint
from volumewatch.sources.http import fetch_responses

# From distinct URLs (a ``url`` column) to one fetch-log row for each.
Fetch = Callable[[DataFrame], DataFrame]

GROUP_SIZE = 20_000


def over_http(concurrency: int) -> Fetch:
    """Requests over the network, at most ``concurrency`` at once."""
    return lambda urls: fetch_responses(urls, concurrency=concurrency)


def read_log(spark: SparkSession, log_path: str) -> DataFrame:
    """The fetch log, empty before the first response."""
    try:
        return spark.read.schema(schemas.HTTP_RESPONSES).parquet(log_path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schemas.HTTP_RESPONSES)


def fetch_missing(
    urls: DataFrame, log_path: str, fetch: Fetch, group_size: int = GROUP_SIZE, until_good: bool = False
) -> None:
    """Request each distinct URL that the log has no response to, or no good one with ``until_good``.

    The URLs are requested in groups of about ``group_size``, and each group is appended
    when it is finished, so a stopped run loses one group at most.
    """
    log = read_log(urls.sparkSession, log_path)
    logged = (pages.good_responses(log) if until_good else log).select("url")
    wanted = urls.select("url").where(F.col("url").isNotNull()).distinct()
    pending = reliable_checkpoint(wanted.join(logged, "url", "left_anti"))
    groups = -(-pending.count() // group_size)
    for group in range(groups):
        chosen = pending.where(F.pmod(F.xxhash64("url"), F.lit(groups)) == group)
        fetch(chosen).write.mode("append").parquet(log_path)


def crawl_names(list_pages: DataFrame, log_path: str, fetch: Fetch, group_size: int = GROUP_SIZE) -> DataFrame:
    """Fetch the list pages, then every listed name's statistics page, and score the names.

    ``list_pages`` has a ``url`` column. Fails, naming the URL, when a list page is not
    usable; the next run with the same log requests that page again. Returns ``name, url, hits, reason``, with hits -1 where no count was found.
    """
    spark = list_pages.sparkSession
    fetch_missing(list_pages, log_path, fetch, group_size, until_good=True)
    fetched = read_log(spark, log_path).join(list_pages.select("url").distinct(), "url", "left_semi")
    names = reliable_checkpoint(extract_names(fetched, prefix=""))
    fetch_missing(names.select(build_url(STATS_URL_PREFIX, F.col("name")).alias("url")), log_path, fetch, group_size)
    counted = extract_hits(read_log(spark, log_path))
    return reliable_checkpoint(ranking.lookup_hits(names, counted, STATS_URL_PREFIX))


def crawl_and_rank(site: DataFrame, log_path: str, fetch: Fetch, group_size: int = GROUP_SIZE) -> DataFrame:
    """Crawl all list pages among the URLs of ``site`` and rank every listed name.

    Returns ``rank, name, url, hits, reason``; ranks follow hits, then name, descending.
    """
    scored = crawl_names(pages.under(site, LIST_PAGE_PREFIX), log_path, fetch, group_size)
    placed = ranking.place_all(scored, "rank")
    return placed.select(F.col("rank").cast("int").alias("rank"), "name", "url", "hits", "reason")
