"""Copying the warehouse into the store that the reports read.

Each load writes all tables under a folder of its own and is announced by a marker once
its totals match the source. Readers ask ``current_copy`` for the newest announced load, so
a failed one never disturbs them.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from volumewatch import schemas
from volumewatch.plans.claim_store import by_received_date
from volumewatch.plans.common import in_limited_tasks
from volumewatch.session import checkpoint_dir
from volumewatch.sources.store import KeyedStore
from volumewatch.sources.warehouse import Warehouse, scan_tables, table_path

_COPY = T.StructType([T.StructField("folder", T.StringType())])


def _tables(wh: Warehouse) -> dict[str, DataFrame]:
    return {"fact_claim": wh.fact_claim, **wh.dims}


def column_totals(name: str, table: DataFrame) -> DataFrame:
    """Control totals of a table: one row per column.

    Values are counted per column first, so one scan and one aggregation serve the exact
    distinct counts of all columns and a frequent value travels once per task. A task holds
    a count for each value among its rows, so it gets a limited number of them.
    """
    cells = []
    for field in table.schema:
        value = F.unix_micros(field.name) if isinstance(field.dataType, T.TimestampType) else F.col(field.name)
        numeric = isinstance(field.dataType, (T.IntegralType, T.DecimalType))
        number = F.col(field.name).cast("decimal(38,2)") if numeric else F.lit(None).cast("decimal(38,2)")
        cells.append(
            F.struct(
                F.lit(field.name).alias("column_name"), value.cast("string").alias("value"), number.alias("number")
            )
        )
    counted = in_limited_tasks(table, *table.columns).select(F.inline(F.array(*cells))).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("number").alias("total")
    )
    found = counted.groupBy("column_name").agg(
        F.sum("rows").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("rows"))), F.lit(0)).alias("null_count"),
        F.count("value").alias("distinct_count"),
        F.sum("total").cast("decimal(38,2)").alias("total"),
    )
    # An empty table still has a row for each column.
    columns = table.sparkSession.createDataFrame([(c,) for c in table.columns], "column_name string")
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("row_count", "null_count", "distinct_count")]
    return columns.join(found, "column_name", "left").select(F.lit(name).alias("table_name"), "column_name", *counts, "total")


def all_totals(wh: Warehouse) -> DataFrame:
    return reduce(DataFrame.unionByName, [column_totals(name, table) for name, table in _tables(wh).items()])


def row_checksums(wh: Warehouse) -> DataFrame:
    """``table_name, checksum``: the sum of a hash of each row, whatever their order.

    Unlike the control totals it changes with any single cell. Which cells are NULL is
    hashed too, since a NULL leaves the hash of the other cells as it is.
    """

    def summed(name: str, table: DataFrame) -> DataFrame:
        hashed = F.xxhash64(*table.columns, *[F.col(c).isNull() for c in table.columns]).cast("decimal(38,0)")
        return table.agg(F.coalesce(F.sum(hashed), F.lit(0)).alias("checksum")).select(
            F.lit(name).alias("table_name"), "checksum"
        )

    return reduce(DataFrame.unionByName, [summed(name, table) for name, table in _tables(wh).items()])


def _loads(spark: SparkSession, target: str) -> KeyedStore:
    return KeyedStore(spark, f"{target.rstrip('/')}/_loads", _COPY, ["folder"])


def current_copy(spark: SparkSession, target: str) -> str:
    """The folder of the newest complete copy, to pass to any report."""
    newest = _loads(spark, target).read().first()
    if newest is None:
        raise FileNotFoundError(f"no finished load in {target}")
    return newest["folder"]


def load_warehouse(source: Warehouse, target: str) -> DataFrame:
    """Copy the eleven tables below ``target`` and return the copy's control totals.

    Claim lines are laid out by received date, so that a report reads only the files of
    its days. Fails, naming the table, when copy and source differ in any cell or number
    of rows; the previous copy then stays current. Loading again makes a fresh copy, never
    a longer one.
    """
    spark = source.fact_claim.sparkSession
    folder = f"{target.rstrip('/')}/load-{uuid.uuid4().hex}"
    for name, table in _tables(source).items():
        table = table.select(schemas.WAREHOUSE_TABLES[name].fieldNames())
        (by_received_date(table) if name == "fact_claim" else table).write.parquet(table_path(folder, name))
    totals_path = f"{folder}/totals"
    all_totals(scan_tables(spark, folder)).write.parquet(totals_path)
    totals = spark.read.parquet(totals_path)
    changed = row_checksums(scan_tables(spark, folder)).exceptAll(row_checksums(source))
    differing = totals.exceptAll(all_totals(source)).select("table_name").union(changed.select("table_name"))
    wrong = differing.distinct().orderBy("table_name").collect()
    if wrong:
        raise RuntimeError("copy differs from source: " + ", ".join(r["table_name"] for r in wrong))
    _loads(spark, target).write(spark.createDataFrame([(folder,)], _COPY), folder)
    return totals


def warehouse_load(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Copy the warehouse tables in ``location`` to ``target`` and return the control totals.

    Without a target the copy goes below the session's checkpoint folder."""
    return load_warehouse(scan_tables(spark, location), target or f"{checkpoint_dir(spark)}/warehouse-copy")
