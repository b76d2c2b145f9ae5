"""The popularity ranking over the crawler's fetch log.

List pages hold person names, one per line of each list item; each name has a
statistics page whose link with ``latest-60`` in its target shows the 60-day page
views. The ranking reports the most viewed names and how many had no count.

All reports judge each URL by its latest response only (a later request replaces
an earlier one, including a failed retry replacing a good page).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from volumewatch import schemas
from volumewatch.functions.measures import default_missing
from volumewatch.functions.text import name_words
from volumewatch.operators import html, pages, ranking
from volumewatch.session import reliable_checkpoint
from volumewatch.sources.store import Commit, KeyedStore
from volumewatch.sources.warehouse import read_fetch_log

# The crawl's site layout: list pages live under the first prefix; a name's
# statistics page is the second prefix followed by the name, unescaped.
LIST_PAGE_PREFIX = "https://lists.example.net/people/"
STATS_URL_PREFIX = "https://pageviews.example.com/articleinfo/"
# The link target text that marks the 60-day page-view count.
SIXTY_DAY_MARKER = "latest-60"
DEFAULT_K = 5

# The printed report: its heading, the line per top name, and the closing count line.
REPORT_HEADING = "The most popular mathematicians are:"
REPORT_NAME_LINE = "%s with %d pageviews"
REPORT_MISSING_LINE = "But we did not find results for %d mathematicians on the list"


def _latest(spark: SparkSession, location: str) -> DataFrame:
    return pages.latest_responses(read_fetch_log(spark, location))


def latest_response_per_url(spark: SparkSession, location: str) -> DataFrame:
    """The latest response of each requested URL, its attempt count and whether it is
    usable HTML."""
    return _latest(spark, location)


PAGES_PER_PART = 10_000  # rows with whole page bodies
PAGE_STORE_SCHEMA = T.StructType(
    list(schemas.HTTP_RESPONSES.fields)
    + [T.StructField("attempts", T.LongType()), T.StructField("good", T.BooleanType())]
)


def page_store(spark: SparkSession, root: str) -> KeyedStore:
    """The page store: the latest response per URL, as kept by ``upsert_page_store``."""
    return KeyedStore(spark, root, PAGE_STORE_SCHEMA, ["url"], rows_per_part=PAGES_PER_PART)


def upsert_page_store(store: KeyedStore, responses: DataFrame, token: str) -> Commit:
    """Merge a batch of fetch-log rows into the page store.

    Per URL the request with the greatest ``(requested_at, response_id)`` wins,
    whichever batch brought it, and attempts add up. A batch whose ``token`` is
    already committed is skipped, so a retried merge counts nothing twice.
    """
    if store.holds(token):
        return store.head()
    fields = ["requested_at", "response_id", "status", "content_type", "body", "error"]

    def merged(stored: DataFrame, fresh: DataFrame) -> DataFrame:
        return (
            stored.unionByName(fresh)
            .groupBy("url")
            .agg(F.max(F.struct(*fields)).alias("r"), F.sum("attempts").alias("attempts"))
            .select("url", "r.*", "attempts")
            .withColumn("good", pages.good_response(F.col("status"), F.col("content_type")))
        )

    return store.merge(pages.latest_responses(responses), merged, token)


def _names(responses: DataFrame, prefix: str) -> DataFrame:
    return ranking.listed_names(pages.require_usable(pages.latest_lines(pages.under(responses, prefix)), "lines"))


def list_items(spark: SparkSession, location: str, prefix: str = LIST_PAGE_PREFIX) -> DataFrame:
    """Every ``li`` element, with its full text, of the latest good copy of each list page."""
    good = pages.under(_latest(spark, location), prefix).where("good")
    return html.extract_list_items(good)


def page_links(spark: SparkSession, location: str, prefix: str = STATS_URL_PREFIX) -> DataFrame:
    """Every ``a`` element (target and text) of the latest good copy of each statistics page."""
    good = pages.under(_latest(spark, location), prefix).where("good")
    return html.extract_links(good)


def extract_names(responses: DataFrame, prefix: str = LIST_PAGE_PREFIX) -> DataFrame:
    """Distinct stripped lines of all list items; fails on an unusable list page."""
    return ranking.distinct_names(_names(responses, prefix))


def list_page_names(spark: SparkSession, location: str, prefix: str = LIST_PAGE_PREFIX) -> DataFrame:
    """The distinct person names listed on all list pages, one per line of each item.

    The job fails, naming the URL, when a list page's latest response is unusable.
    """
    return extract_names(read_fetch_log(spark, location), prefix)


def extract_hits(
    responses: DataFrame, marker: str = SIXTY_DAY_MARKER, prefix: str = STATS_URL_PREFIX, strict_href: bool = True
) -> DataFrame:
    """``url, hits, reason`` of each statistics page, by its latest response; every good
    response is parsed once, where it is read."""
    hits, reason = pages.page_count(strict_href)
    read = pages.with_first_link(pages.under(responses, prefix), marker)
    return read.select("url", hits.alias("hits"), reason.alias("reason"))


def stats_page_hits(
    spark: SparkSession,
    location: str,
    marker: str = SIXTY_DAY_MARKER,
    prefix: str = STATS_URL_PREFIX,
    strict_href: bool = True,
) -> DataFrame:
    """The 60-day count of each statistics page's latest copy, or why it is missing.

    ``strict_href=False`` also reads pages that hold a link without a target."""
    return extract_hits(read_fetch_log(spark, location), marker, prefix, strict_href)


def scored_names(responses: DataFrame) -> DataFrame:
    return ranking.lookup_hits(extract_names(responses), extract_hits(responses), STATS_URL_PREFIX)


def name_hits(spark: SparkSession, location: str) -> DataFrame:
    """Every listed name with its statistics URL and 60-day views (-1 when no count was
    found), most viewed first."""
    return ranking.sort_by_hits(scored_names(read_fetch_log(spark, location)))


def score_fetch_log(spark: SparkSession, location: str) -> DataFrame:
    """The scored names of a fetch log as it stands, written once for several outputs."""
    return reliable_checkpoint(scored_names(read_fetch_log(spark, location)))


def top_names(scored: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """The k most viewed of the scored names, with the number of names scored -1 overall."""
    missing = ranking.count_missing(scored).select("missing").scalar()
    return ranking.top_k(scored, k).select("rank", "name", "hits", missing.alias("missing"))


def popularity_ranking(spark: SparkSession, location: str, k: int = DEFAULT_K) -> DataFrame:
    """The k most viewed names, ranked, with the number of names scored -1 overall."""
    return top_names(score_fetch_log(spark, location), k)


def lookup_error_log(spark: SparkSession, location: str) -> DataFrame:
    """Each listed name without a count, its URL and the reason."""
    return ranking.error_log(scored_names(read_fetch_log(spark, location)))


def missing_lookup_count(spark: SparkSession, location: str) -> DataFrame:
    """One row: the number of listed names and of those scored -1."""
    return ranking.count_missing(scored_names(read_fetch_log(spark, location)))


def report_lines(scored: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """The printed report of the scored names: heading, one line per top name, summary."""
    counts = ranking.count_missing(scored)
    heading = counts.select(F.lit(1).alias("line_no"), F.lit(REPORT_HEADING).alias("line"))
    body = ranking.top_k(scored, k).select(
        (F.col("rank") + 1).cast("int").alias("line_no"),
        F.format_string(REPORT_NAME_LINE, F.col("name"), F.col("hits")).alias("line"),
    )
    footer = counts.select(
        (F.least(F.col("names"), F.lit(k)) + 2).cast("int").alias("line_no"),
        F.format_string(REPORT_MISSING_LINE, F.col("missing")).alias("line"),
    )
    return heading.unionByName(body).unionByName(footer)


def ranking_report_lines(spark: SparkSession, location: str, k: int = DEFAULT_K) -> DataFrame:
    """The printed report as numbered lines."""
    return report_lines(score_fetch_log(spark, location), k)


def recovered_name_hits(spark: SparkSession, location: str) -> DataFrame:
    """Names whose count is lost only because some link on their page has no target, with
    the count and the places among all names they would move between.

    Each page is parsed once and judged both ways.
    """
    responses = read_fetch_log(spark, location)
    hits, reason = pages.page_count()
    lenient_hits, lenient_reason = pages.page_count(strict_href=False)
    read = pages.with_first_link(pages.under(responses, STATS_URL_PREFIX), SIXTY_DAY_MARKER).select(
        "url",
        hits.alias("hits"),
        reason.alias("reason"),
        default_missing(lenient_hits).alias("lenient_hits"),
        ((reason == "processing error") & lenient_reason.isNull()).alias("recovered"),
    )
    scored = reliable_checkpoint(ranking.lookup_hits(extract_names(responses), read, STATS_URL_PREFIX))
    before = ranking.place_all(scored.select("name", "hits", "recovered"), "rank_before")
    lenient = default_missing(F.col("lenient_hits")).alias("hits")
    after = ranking.place_all(scored.select("name", lenient, "recovered"), "rank_after")
    return (
        after.where("recovered")
        .join(before.where("recovered").select("name", "rank_before"), "name")
        .select("name", "hits", "rank_before", "rank_after")
    )


def missing_name_matches(spark: SparkSession, location: str) -> DataFrame:
    """Counted names found inside listed names without a count, such as one person of a pair.

    A found name matches when its words stand side by side, in order, in the missing one.
    Every run of words of a missing name, in a length that some found name has, is
    looked up among the found names by an equality join.
    """
    scored = reliable_checkpoint(scored_names(read_fetch_log(spark, location)).select("name", "hits", "reason"))
    words = scored.withColumn("words", name_words(F.col("name"))).where(F.size("words") > 0)
    found = words.where("reason IS NULL").select(
        F.col("name").alias("found_name"), "hits", F.concat_ws(" ", "words").alias("run"), F.size("words").alias("n")
    )
    lengths = found.agg(F.collect_set("n")).scalar()
    runs = (
        words.where("reason IS NOT NULL")
        .select("name", "words", F.explode(lengths).alias("n"))
        .where(F.col("n") <= F.size("words"))
        .select("name", "words", "n", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("n") + 1)).alias("start"))
        .select("name", F.concat_ws(" ", F.slice("words", F.col("start"), F.col("n"))).alias("run"))
        .distinct()
    )
    return runs.join(found, "run").select("name", "found_name", "hits")


def stats_fetch_plan(spark: SparkSession, location: str) -> DataFrame:
    """One statistics URL per listed name, its attempts so far, and whether it still
    lacks a good response (so a stopped crawl can resume)."""
    responses = read_fetch_log(spark, location)
    names = extract_names(responses)
    per_url = responses.groupBy("url").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(pages.good_response(F.col("status"), F.col("content_type"))).alias("_any_good"),
    )
    planned = names.withColumn("url", F.concat(F.lit(STATS_URL_PREFIX), F.col("name")))
    return planned.join(per_url, "url", "left").select(
        "name",
        "url",
        F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts"),
        (~F.coalesce(F.col("_any_good"), F.lit(False))).alias("pending"),
    )


def approx_distinct_names(spark: SparkSession, location: str, rsd: float = 0.01) -> DataFrame:
    """An estimate of the number of distinct listed names, without an exact distinct.

    HyperLogLog++ sketches are built per partition and merged, so the names are never
    shuffled; ``rsd`` is the relative standard deviation of the estimate.
    """
    names = _names(read_fetch_log(spark, location), LIST_PAGE_PREFIX)
    return names.agg(F.approx_count_distinct("name", rsd).cast("double").alias("names_estimate"))


# Reference SQL (DuckDB): latest response per url, attempts and usability.
LATEST_RESPONSE_PER_URL_SQL = """
SELECT url, response_id, requested_at, status, content_type, body, error, attempts, good
FROM (
  SELECT *,
         row_number() OVER (PARTITION BY url ORDER BY requested_at DESC, response_id DESC) AS rn,
         CAST(count(*) OVER (PARTITION BY url) AS BIGINT) AS attempts,
         coalesce(status = 200 AND lower(content_type) LIKE '%html%', false) AS good
  FROM http_responses
) WHERE rn = 1"""

