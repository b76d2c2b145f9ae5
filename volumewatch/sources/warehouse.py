"""Readers for the claims warehouse and the crawler's fetch log.

Tables are stored one Parquet dataset per table under a location, named after the
table (``<location>/<name>.parquet``). Every read declares its schema, so Catalyst
can prune columns and push filters into the scan without sampling the files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from volumewatch import schemas


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read one warehouse or fetch-log table with its declared schema."""
    schema = schemas.WAREHOUSE_TABLES.get(name)
    if schema is None and name == schemas.FETCH_LOG_TABLE:
        schema = schemas.HTTP_RESPONSES
    if schema is None:
        raise KeyError(f"unknown table {name!r}")
    return spark.read.schema(schema).parquet(table_path(location, name))


@dataclass(frozen=True)
class Warehouse:
    """The claim fact table and its ten dimensions, as lazily scanned DataFrames."""

    fact_claim: DataFrame
    dims: dict[str, DataFrame]

    def dim(self, name: str) -> DataFrame:
        return self.dims[name]

    def with_fact(self, fact: DataFrame) -> "Warehouse":
        """The same dimensions over another slice of the fact table."""
        return Warehouse(fact, self.dims)


def scan_tables(spark: SparkSession, location: str) -> Warehouse:
    """Scan the fact and all ten dimension tables found under ``location``."""
    dims = {
        name: read_table(spark, location, name)
        for name in schemas.WAREHOUSE_TABLES
        if name != "fact_claim"
    }
    return Warehouse(read_table(spark, location, "fact_claim"), dims)


def read_fetch_log(spark: SparkSession, location: str) -> DataFrame:
    """The crawler's log of HTTP requests, one row per request."""
    return read_table(spark, location, schemas.FETCH_LOG_TABLE)
