"""Reading the corpus tables, and checkpoints between the steps of an operator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from volumewatch.session import checkpoint_dir


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location}/{name}.parquet")


def settle(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from there.

    For rows that several later steps read: they are computed once, keep their
    partitions, and outlive a lost executor.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it (case ignored)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
