"""The monthly monitor by organisation instead of by spelling of the client parent.

Accounts of one organisation carry its name in several spellings: with or without accents,
in capitals, or with a longer form after the short one. The monitor takes each spelling for a
client of its own, so a move between accounts can raise alerts that the organisation as a
whole doesn't deserve, and hide one that it does.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from volumewatch.functions import measures
from volumewatch.operators import periods
from volumewatch.plans import monthly
from volumewatch.plans.common import DEFAULT_THRESHOLD, resolve_as_of
from volumewatch.sources.warehouse import Warehouse, scan_tables

# Letters that carry a stroke, which decomposition leaves as they are.
_STROKES = str.maketrans({"ø": "o", "ł": "l"})


def plain_words(text: str | None) -> list[str]:
    """The words of a name in lower case and without marks."""
    decomposed = unicodedata.normalize("NFD", (text or "").lower())
    return "".join(c for c in decomposed if not unicodedata.combining(c)).translate(_STROKES).split()


def _words(name: Column) -> Column:
    @F.pandas_udf("array<string>")
    def words(names: pd.Series) -> pd.Series:
        return pd.Series([plain_words(n) for n in names], dtype=object)

    return words(name)


def account_organisations(wh: Warehouse) -> DataFrame:
    """All accounts with their ``organisation``, to check which spellings are taken together.

    It is the shortest parent name whose words begin the account's own parent name, or its
    client name where it has no parent; NULL if there is none.
    """
    accounts = wh.dim("dim_client").withColumn("_parent", _words(F.col("client_parent_name_short")))
    own = F.when(F.size("_parent") > 0, F.col("_parent")).otherwise(_words(F.col("client_name")))
    named = accounts.withColumn("_name", F.array_join(own, " "))
    parents = accounts.where(F.size("_parent") > 0).select(F.array_join("_parent", " ").alias("_start")).distinct()
    # Every way to begin a name is looked up among the parents; the shortest that is one wins.
    words = F.split("_name", " ")
    starts = named.where("_name != ''").select("_name").distinct().withColumn("_n", F.explode(F.sequence(F.lit(1), F.size(words))))
    starts = starts.withColumn("_start", F.array_join(F.slice(words, F.lit(1), F.col("_n")), " "))
    found = starts.join(parents, "_start").groupBy("_name").agg(F.min_by("_start", "_n").alias("organisation"))
    return named.join(found, "_name", "left").select(*wh.dim("dim_client").columns, "organisation")


def organisation_alerts(
    spark: SparkSession, location: str, as_of=None, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Organisations and products that the monitor flags as a whole, or in some spelling.

    ``flagged`` tells whether the whole is flagged, ``spelt_alerts`` how many spellings are."""
    wh = scan_tables(spark, location)
    day = resolve_as_of(wh, as_of)
    accounts = account_organisations(wh)
    merged = accounts.withColumn("client_parent_name_short", F.col("organisation")).drop("organisation")
    whole = monthly.run_rate_rows(monthly.volume_history(Warehouse(wh.fact_claim, wh.dims | {"dim_client": merged}), day), day)
    spelt = periods.flag_changes(monthly.run_rate_rows(monthly.volume_history(wh, day), day), threshold)
    spellings = accounts.where(F.size(_words(F.col("client_parent_name_short"))) > 0)
    spellings = spellings.select(F.col("client_parent_name_short").alias("client"), "organisation").distinct()
    counted = spelt.join(spellings, "client").groupBy("organisation", F.col("product").alias("_product"))
    counted = counted.agg(F.count(F.lit(1)).alias("_alerts")).withColumnRenamed("organisation", "_organisation")
    same = F.col("client").eqNullSafe(F.col("_organisation")) & F.col("product").eqNullSafe(F.col("_product"))
    return (
        whole.join(counted, same, "left")
        .select(
            F.col("client").alias("organisation"),
            "product",
            "charges_mtd",
            "charges_prev",
            "pdiff_charges",
            F.coalesce(measures.moved_by(F.col("pdiff_charges"), threshold), F.lit(False)).alias("flagged"),
            F.coalesce("_alerts", F.lit(0)).cast("bigint").alias("spelt_alerts"),
        )
        .where("flagged OR spelt_alerts > 0")
    )


# Python workers need not have this package installed: the code travels with each task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
