"""Operators of the popularity ranking: names, scores, top k and the failure count."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from volumewatch.functions.measures import default_missing
from volumewatch.functions.text import build_url, strip_text
from volumewatch.session import reliable_checkpoint


def popularity_order() -> list:
    """Hits descending, then name descending by code point."""
    return [F.desc("hits"), F.desc("name")]


def non_empty(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` has at least one character (tested before any stripping)."""
    return df.where(F.length(col) > 0)


def listed_names(pages: DataFrame) -> DataFrame:
    """``name``: each non-empty line of each page's ``lines``, stripped; repeats kept.

    Length is tested before stripping, so a whitespace-only line gives ''.
    """
    lines = pages.select(F.explode("lines").alias("line"))
    return non_empty(lines, "line").select(strip_text(F.col("line")).alias("name"))


def distinct_names(lines: DataFrame) -> DataFrame:
    """Exact, case- and form-sensitive distinct names."""
    return lines.select("name").distinct()


def lookup_hits(names: DataFrame, hits: DataFrame, url_prefix: str) -> DataFrame:
    """Attach each name's statistics URL and count; keep names without a page.

    ``hits`` is ``url, hits, reason``, and any further columns stay; a name whose URL has no row gets the reason
    'not fetched', and every missing count becomes -1.
    """
    scored = names.withColumn("url", build_url(url_prefix, F.col("name"))).join(
        hits.withColumn("_fetched", F.lit(True)), "url", "left"
    )
    reason = F.when(F.col("_fetched").isNull(), F.lit("not fetched")).otherwise(F.col("reason"))
    further = [c for c in hits.columns if c not in ("url", "hits", "reason")]
    return scored.select(
        "name", "url", default_missing(F.col("hits")).alias("hits"), reason.alias("reason"), *further
    )


def sort_by_hits(df: DataFrame) -> DataFrame:
    """Hits descending, ties by name descending (code point order)."""
    return df.orderBy(*popularity_order())


def top_k(scored: DataFrame, k: int = 5) -> DataFrame:
    """The first k rows in popularity order, numbered 1..k.

    ``orderBy + limit`` plans as a take-ordered (per-partition top k, then a merge
    of k rows per partition), so only k rows are ever numbered in one place.
    """
    top = scored.orderBy(*popularity_order()).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*popularity_order())).cast("int"))


def place_all(df: DataFrame, column: str, order: list | None = None) -> DataFrame:
    """Number every row from 1 in ``order`` (by default the popularity order) as ``column``.

    The rows are sorted across tasks and written once; a row's place is its position in its
    partition plus the sizes of the partitions before it, so no task ever holds all rows.
    """
    position = F.monotonically_increasing_id()
    in_partition = F.lit((1 << 33) - 1)
    placed = (
        reliable_checkpoint(df.orderBy(*(order or popularity_order())))
        .withColumn("_position", position)
        .withColumn("_partition", F.shiftright("_position", 33))
    )
    earlier = Window.orderBy("_partition").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("_partition").agg(F.count(F.lit(1)).alias("_rows"))
    before = sizes.select("_partition", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    place = F.col("_before") + F.col("_position").bitwiseAND(in_partition) + 1
    return (
        placed.join(F.broadcast(before), "_partition")
        .withColumn(column, place.cast("bigint"))
        .drop("_partition", "_position", "_before")
    )


def error_log(scored: DataFrame) -> DataFrame:
    """The failed lookups of scored names: name, url and reason."""
    return scored.where(F.col("reason").isNotNull()).select("name", "url", "reason")


def count_missing(scored: DataFrame) -> DataFrame:
    """One row: all names, and those scored -1."""
    return scored.agg(
        F.count(F.lit(1)).alias("names"),
        F.count_if(F.col("hits") == -1).alias("missing"),
    )
