"""Operators over the fetch log: the latest response per URL, usable pages, links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from volumewatch.functions.text import contains_text, parse_count
from volumewatch.operators.html import first_link, list_item_lines

LATEST_COLUMNS = [
    "url",
    "response_id",
    "requested_at",
    "status",
    "content_type",
    "body",
    "error",
    "attempts",
    "good",
]


def good_response(status: Column, content_type: Column) -> Column:
    """Status exactly 200 and a content type containing 'html' in any case."""
    return F.coalesce(status == 200, F.lit(False)) & contains_text(content_type, "html", ignore_case=True)


def good_responses(responses: DataFrame) -> DataFrame:
    """Responses that are usable HTML (status 200, an HTML content type)."""
    return responses.where(good_response(F.col("status"), F.col("content_type")))


def latest_responses(responses: DataFrame) -> DataFrame:
    """One row per URL (compared exactly): its latest request by ``requested_at``,
    ties to the greatest ``response_id``, with the attempt count and ``good``.

    A single aggregation: ``max`` over a struct led by ``(requested_at,
    response_id)`` picks the latest row, and is combined map-side, so a URL that was
    retried very often costs no more than any other.
    """
    latest = responses.groupBy("url").agg(
        F.max(
            F.struct("requested_at", "response_id", "status", "content_type", "body", "error")
        ).alias("r"),
        F.count(F.lit(1)).alias("attempts"),
    )
    return latest.select(
        "url",
        "r.response_id",
        "r.requested_at",
        "r.status",
        "r.content_type",
        "r.body",
        "r.error",
        "attempts",
        good_response(F.col("r.status"), F.col("r.content_type")).alias("good"),
    )


def under(df: DataFrame, prefix: str) -> DataFrame:
    """Rows whose url starts with ``prefix``."""
    return df.where(F.col("url").startswith(prefix))


def latest_parsed(responses: DataFrame, name: str, parsed: Column) -> DataFrame:
    """The latest response of each URL with ``parsed``, read from the page, as ``name``.

    Every good response is parsed in the task that reads it, and the latest is picked by
    what the parser returned; no page is sorted or shuffled. ``parsed`` reads the columns
    ``body`` (NULL for a response that is not good) and ``content_type``.
    """
    kept = ["requested_at", "response_id", "status", "content_type", "error", name]
    good = good_response(F.col("status"), F.col("content_type"))
    read = responses.withColumn("body", F.when(good, F.col("body"))).withColumn(name, parsed)
    latest = read.select("url", *kept).groupBy("url").agg(F.max(F.struct(*kept)).alias("r"))
    return latest.select("url", "r.*").withColumn("good", good)


def latest_lines(responses: DataFrame) -> DataFrame:
    """``url, lines`` of the latest response of each URL: the lines of its list items."""
    return latest_parsed(responses, "lines", list_item_lines(F.col("body"), F.col("content_type")))


def require_usable(pages: DataFrame, column: str, what: str = "list page") -> DataFrame:
    """Fail the job, naming the URL, when ``column`` of a page's latest response is NULL.

    The check sits in the column that later steps read, so Spark cannot prune it away,
    and it fails on the first bad page it meets.
    """
    message = F.concat(F.lit(f"{what} has no usable latest response: "), F.col("url"))
    return pages.withColumn(column, F.coalesce(column, F.raise_error(message)))


def with_first_link(responses: DataFrame, marker: str) -> DataFrame:
    """The latest response of each URL with ``link``, the summary of ``html.first_link``."""
    return latest_parsed(responses, "link", first_link(F.col("body"), F.col("content_type"), marker))


def page_count(strict_href: bool = True) -> tuple[Column, Column]:
    """``hits`` and ``reason`` of a statistics page, from the columns of ``with_first_link``.

    With ``strict_href`` a page holding any link without a target counts as unreadable;
    without it such links are passed over.
    """
    parsed = parse_count(F.col("link.text"))
    reason = (
        F.when(F.col("error").isNotNull() | F.col("status").isNull(), F.lit("request error"))
        .when(~F.col("good"), F.lit("no count found"))
        .when(F.col("link.missing_href") & F.lit(strict_href), F.lit("processing error"))
        .when(F.col("link.text").isNull(), F.lit("no count found"))
        .when(parsed.isNull(), F.lit("unparsable count"))
    )
    return F.when(reason.isNull(), parsed), reason
