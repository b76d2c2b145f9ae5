"""Claim lines kept by the month in which they were received.

Claim lines arrive in daily deliveries, and a delivery holds lines of several months. The
store has a folder for each run, and in it one for each received month, sorted by day. So a
run writes only the months it brings lines for, and a monitor reads only the months, and
within them the days, of its window. A run counts once it is recorded, after all its lines
are written: one that stopped is left aside, and the next run takes its deliveries in again.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from volumewatch import schemas
from volumewatch.functions import dates
from volumewatch.functions.dates import TRAILING_DAYS, as_date
from volumewatch.session import checkpoint_dir
from volumewatch.sources.store import KeyedStore
from volumewatch.sources.warehouse import Warehouse, scan_tables

_RUNS = T.StructType([T.StructField("folder", T.StringType()), T.StructField("last_delivery", T.DateType())])
_STORED = T.StructType([*schemas.FACT_CLAIM, T.StructField("received_month", T.IntegerType())])


def delivery_day(loaded_at: Column) -> Column:
    """The UTC date of a load time, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(loaded_at) / 86400).cast("int"))


def _end_of(day: dt.date) -> Column:
    return dates.utc(dt.datetime.combine(day + dt.timedelta(days=1), dt.time()))


def _lines(store: str) -> str:
    return f"{store.rstrip('/')}/lines"


def _runs(spark: SparkSession, store: str) -> KeyedStore:
    return KeyedStore(spark, f"{store.rstrip('/')}/runs", _RUNS, ["folder"])


def _calendar(wh: Warehouse) -> DataFrame:
    """One day for each date key, so that joining it never repeats a claim line."""
    calendar = wh.dim("dim_date").groupBy(F.col("dimdatekey").alias("dimdatereceivedkey"))
    return calendar.agg(F.min("date_day").alias("date_day"))


def by_received_date(lines: DataFrame, first: str | None = None) -> DataFrame:
    """Claim lines in order of their received day, cut into parts of similar size.

    The claim id splits a day that holds very many lines. Files written from it cover
    separate ranges of days, so a reader of some days can skip most of them.
    """
    order = [*([first] if first else []), "dimdatereceivedkey"]
    return lines.repartitionByRange(*order, "claim_id").sortWithinPartitions(*order)


def add_deliveries(wh: Warehouse, store: str, until=None) -> None:
    """Add the deliveries after the last one in the store, up to the date ``until``.

    A delivery is every claim line loaded on one date. Those in the store already are not
    added again.
    """
    spark = wh.fact_claim.sparkSession
    runs = _runs(spark, store)
    finished = runs.read().agg(F.max("last_delivery")).first()[0]
    pending = wh.fact_claim
    if finished is not None:
        pending = pending.where(F.col("loaded_at") >= _end_of(finished))
    if until is not None:
        pending = pending.where(F.col("loaded_at") < _end_of(as_date(until)))
    latest = pending.agg(F.max(delivery_day(F.col("loaded_at")))).first()[0]
    if latest is None:
        return
    folder = f"{_lines(store)}/run={uuid.uuid4().hex}"
    dated = pending.join(_calendar(wh), "dimdatereceivedkey", "left")
    dated = dated.withColumn("received_month", dates.month_id(F.col("date_day"))).select(_STORED.fieldNames())
    by_received_date(dated, "received_month").write.partitionBy("received_month").parquet(folder)
    runs.replace_rows(spark.createDataFrame([(folder, latest)], _RUNS), latest.isoformat())


def stored_lines(spark: SparkSession, store: str) -> DataFrame:
    """All claim lines in the store, with the month they were received in."""
    folders = [r["folder"] for r in _runs(spark, store).read().collect()]
    if not folders:
        return spark.createDataFrame([], _STORED)
    return spark.read.schema(_STORED).option("basePath", _lines(store)).parquet(*folders).select(_STORED.fieldNames())


def window_warehouse(wh: Warehouse, store: str, as_of) -> Warehouse:
    """``wh`` with the store's claim lines of the months that the window of ``as_of`` touches."""
    day = as_date(as_of)
    months = (dates.python_month_id(d) for d in (day - dt.timedelta(days=TRAILING_DAYS), day))
    lines = stored_lines(wh.fact_claim.sparkSession, store).where(F.col("received_month").between(*months))
    return wh.with_fact(lines.select(schemas.FACT_CLAIM.fieldNames()))


def month_summary(wh: Warehouse, store: str) -> DataFrame:
    """What the store holds of each received month; lines without a known day come last."""
    counted = (
        stored_lines(wh.fact_claim.sparkSession, store)
        .groupBy("received_month", "dimdatereceivedkey", delivery_day(F.col("loaded_at")).alias("delivery"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    return (
        counted.join(_calendar(wh), "dimdatereceivedkey", "left")
        .groupBy(F.col("received_month").alias("month_id"))
        .agg(
            F.sum("lines").alias("lines"),
            F.min("date_day").alias("first_day"),
            F.max("date_day").alias("last_day"),
            F.count_distinct("delivery").alias("deliveries"),
            F.max("delivery").alias("last_delivery"),
        )
        .orderBy(F.asc_nulls_last("month_id"))
    )


def dated_claim_store(spark: SparkSession, location: str, store: str | None = None) -> DataFrame:
    """Bring the store up to the latest delivery and show what it holds of each received month.

    Without a ``store`` folder a new one is made below the session's checkpoint folder."""
    wh = scan_tables(spark, location)
    store = store or f"{checkpoint_dir(spark)}/claim-store-{uuid.uuid4().hex}"
    add_deliveries(wh, store)
    return month_summary(wh, store)


# Reference SQL (DuckDB): the same summary straight from the warehouse.
DATED_CLAIM_STORE_SQL = """
SELECT CAST(year(d.date_day) * 100 + month(d.date_day) AS INTEGER) AS month_id,
       CAST(count(*) AS BIGINT) AS lines, min(d.date_day) AS first_day, max(d.date_day) AS last_day,
       count(DISTINCT CAST(f.loaded_at AS DATE)) AS deliveries, CAST(max(f.loaded_at) AS DATE) AS last_delivery
FROM fact_claim f LEFT JOIN dim_date d ON f.dimdatereceivedkey = d.dimdatekey
GROUP BY 1"""
