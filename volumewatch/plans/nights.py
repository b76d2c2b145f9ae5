"""The monthly monitor as a nightly operation: its alerts over time, and how far to trust them.

Every night sees only the claim lines loaded by its end. The flags of finished nights are
kept in a folder; a later run adds the nights after them, and a night that is already
there isn't run again.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from volumewatch.functions.dates import as_date
from volumewatch.plans.common import DEFAULT_THRESHOLD
from volumewatch.plans.variants import replayed_monitor
from volumewatch.session import checkpoint_dir, reliable_checkpoint
from volumewatch.sources.store import KeyedStore
from volumewatch.sources.warehouse import Warehouse, scan_tables

FLAGS = T.StructType(
    [
        T.StructField("night", T.DateType()),
        T.StructField("client", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("change", T.DoubleType()),
    ]
)
_RUNS = T.StructType([T.StructField("folder", T.StringType()), T.StructField("last_night", T.DateType())])


def received_days(wh: Warehouse) -> tuple[dt.date | None, dt.date | None]:
    """The earliest and the latest day on which any claim line was received."""
    keys = wh.fact_claim.select(F.col("dimdatereceivedkey").alias("dimdatekey")).distinct()
    return tuple(keys.join(wh.dim("dim_date"), "dimdatekey").agg(F.min("date_day"), F.max("date_day")).first())


def nightly_flags(wh: Warehouse, first: dt.date, last: dt.date, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """``night, client, product, change`` of each series flagged on each night."""
    flagged = replayed_monitor(wh, first, last, threshold, as_delivered=True)
    return flagged.select(F.col("as_of").alias("night"), "client", "product", F.col("pdiff_charges").alias("change"))


def _runs(spark: SparkSession, state: str) -> KeyedStore:
    return KeyedStore(spark, f"{state.rstrip('/')}/runs", _RUNS, ["folder"])


def run_nights(
    spark: SparkSession, location: str, state: str, until=None, threshold: float = DEFAULT_THRESHOLD
) -> None:
    """Run every night after the last finished one, up to ``until`` (default the latest
    received day)."""
    wh = scan_tables(spark, location)
    first, last = received_days(wh)
    runs = _runs(spark, state)
    finished = runs.read().agg(F.max("last_night")).first()[0]
    if finished is not None:
        first = finished + dt.timedelta(days=1)
    if until is not None:
        last = as_date(until)
    if first is None or last is None or first > last:
        return
    folder = f"{state.rstrip('/')}/flags-{uuid.uuid4().hex}"
    nightly_flags(wh, first, last, threshold).write.parquet(folder)
    runs.replace_rows(spark.createDataFrame([(folder, last)], _RUNS), last.isoformat())


def read_ledger(spark: SparkSession, state: str) -> DataFrame:
    """One row per alert: an unbroken run of nights on which a series is flagged."""
    runs = _runs(spark, state).read().collect()
    if not runs:
        flags, latest = spark.createDataFrame([], FLAGS), None
    else:
        flags = spark.read.schema(FLAGS).parquet(*[r["folder"] for r in runs])
        latest = max(r["last_night"] for r in runs)
    in_order = Window.partitionBy("client", "product").orderBy("night")
    # Consecutive nights are equally far from their number in the series.
    unbroken = flags.withColumn("_run", F.date_sub("night", F.row_number().over(in_order)))
    return (
        unbroken.groupBy("client", "product", "_run")
        .agg(
            F.min("night").alias("opened"),
            F.max("night").alias("last_night"),
            F.count(F.lit(1)).alias("nights"),
            F.min_by("change", "night").alias("first_change"),
            F.max_by("change", "night").alias("last_change"),
        )
        .withColumn("open", F.col("last_night") == F.lit(latest).cast("date"))
        .select("client", "product", "opened", "last_night", "nights", "open", "first_change", "last_change")
    )


def alert_ledger(spark: SparkSession, location: str, state: str | None = None) -> DataFrame:
    """When each series' alert opened, how long it lasted and whether it is still open.

    ``state`` is the folder that keeps the finished nights; without it all nights are run."""
    state = state or f"{checkpoint_dir(spark)}/ledger-{uuid.uuid4().hex}"
    run_nights(spark, location, state)
    return read_ledger(spark, state)


def alert_accuracy(spark: SparkSession, location: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """From which day of the month alerts can be trusted: the flags of each night against
    those of the finished month, with everything loaded since.

    A flag is confirmed when the finished month flags the series in the same direction.
    """
    wh = scan_tables(spark, location)
    first, last = received_days(wh)
    if first is None:
        first, last = dt.date(1970, 1, 2), dt.date(1970, 1, 1)
    nights = (
        spark.range((last - first).days + 1)
        .select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("night"))
        .where(F.last_day("night") <= F.lit(last))
    )
    same = ["month_end", "client", "product", "up"]
    truth = reliable_checkpoint(
        replayed_monitor(wh, first, last, threshold, month_ends=True).select(
            F.col("as_of").alias("month_end"), "client", "product", (F.col("pdiff_charges") > 0).alias("up")
        )
    )
    flags = nightly_flags(wh, first, last, threshold).select(
        "night", F.last_day("night").alias("month_end"), "client", "product", (F.col("change") > 0).alias("up")
    )
    matches = [flags[c].eqNullSafe(truth[c]) for c in same]
    per_night = (
        flags.join(truth, matches[0] & matches[1] & matches[2] & matches[3], "left")
        .groupBy("night")
        .agg(F.count(F.lit(1)).alias("flagged"), F.count(truth["month_end"]).alias("confirmed"))
    )
    expected = truth.groupBy(F.col("month_end").alias("_month_end")).agg(F.count(F.lit(1)).alias("expected"))
    counted = nights.join(per_night, "night", "left").join(expected, F.last_day("night") == F.col("_month_end"), "left")

    def total(name: str):
        return F.coalesce(F.sum(name), F.lit(0)).cast("bigint")

    return (
        counted.groupBy(F.dayofmonth("night").alias("day_of_month"))
        .agg(
            F.count(F.lit(1)).alias("nights"),
            total("flagged").alias("flagged"),
            total("confirmed").alias("confirmed"),
            (total("expected") - total("confirmed")).alias("missed"),
        )
        .withColumn("confirmed_share", F.try_divide("confirmed", "flagged"))
        .withColumn("caught_share", F.try_divide("confirmed", F.col("confirmed") + F.col("missed")))
        .orderBy("day_of_month")
    )
