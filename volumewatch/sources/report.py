"""The segmented report as a dataset: a folder for each run, one part per sheet in it.

A run's report counts once it is complete and recorded. Until then, and if the run fails,
readers get the report before it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from volumewatch.sources.store import KeyedStore


_RUN = T.StructType([T.StructField("folder", T.StringType())])


def _runs(spark: SparkSession, path: str) -> KeyedStore:
    return KeyedStore(spark, f"{path.rstrip('/')}/_runs", _RUN, ["folder"])


def report_folder(spark: SparkSession, path: str) -> str:
    """The folder of the newest complete report below ``path``."""
    newest = _runs(spark, path).read().first()
    if newest is None:
        raise FileNotFoundError(f"no finished report in {path}")
    return newest["folder"]


def write_report(df: DataFrame, path: str, format: str = "parquet") -> str:
    """Write a report with a ``sheet`` column as ``<path>/report-<id>/sheet=<name>/`` and make
    it the current one; returns its folder. CSV output gets a header row.
    """
    folder = f"{path.rstrip('/')}/report-{uuid.uuid4().hex}"
    writer = df.write.partitionBy("sheet")
    if format == "csv":
        # Blanks at the ends of a name tell series apart, so they are written too.
        writer = writer.options(header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    writer.format(format).save(folder)
    spark = df.sparkSession
    _runs(spark, path).write(spark.createDataFrame([(folder,)], _RUN), folder)
    return folder


def read_report(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    sheet: str | None = None,
    format: str = "parquet",
) -> DataFrame:
    """Read the current report back with its declared schema.

    An empty sheet has no folder; with the schema declared it still reads back as an
    empty DataFrame with the report's columns.
    """
    reader = spark.read.schema(schema).format(format)
    if format == "csv":
        reader = reader.option("header", "true")
    df = reader.load(report_folder(spark, path)).select(*schema.fieldNames())
    if sheet is not None:
        df = df.where(F.col("sheet") == sheet)
    return df
