"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volumewatch.llm.tables import settle


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every linked node but each component's smallest one.

    ``links`` has two bigint columns. ``component`` is the smallest node reachable.
    Alternates two steps until nothing changes: every node ties its larger neighbours,
    then its smaller ones, to the smallest node it knows. The number of links never
    grows and the distance to the smallest node falls by about half each time. Each
    step is an aggregation and an inner join, so a node with very many links spreads
    over tasks.
    """
    one, two = links.columns
    tied = settle(
        links.where(F.col(one) != F.col(two))
        .select(F.greatest(one, two).alias("node"), F.least(one, two).alias("component"))
        .distinct()
    )
    before = None
    while True:
        now = tied.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if now == before:
            return tied
        before = now
        tied = settle(_tie_smaller(_tie_larger(tied)))


def _tie_larger(tied: DataFrame) -> DataFrame:
    both = tied.select("node", F.col("component").alias("other")).unionAll(
        tied.select(F.col("component").alias("node"), F.col("node").alias("other"))
    )
    lowest = both.groupBy("node").agg(F.min("other").alias("lowest"))
    return (
        both.where("other > node")
        .join(lowest, "node")
        .select(F.col("other").alias("node"), F.least("lowest", "node").alias("component"))
        .distinct()
    )


def _tie_smaller(tied: DataFrame) -> DataFrame:
    lowest = tied.groupBy("node").agg(F.min("component").alias("lowest"))
    return (
        tied.join(lowest, "node")
        .where("component != lowest")
        .select(F.col("component").alias("node"), F.col("lowest").alias("component"))
        .unionAll(lowest.select("node", F.col("lowest").alias("component")))
        .distinct()
    )
