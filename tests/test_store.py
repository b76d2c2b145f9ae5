"""The keyed store: a run rewrites only the parts it touches, and the rows stay right."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from volumewatch.sources.store import KeyedStore

SCHEMA = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.LongType())])


@pytest.fixture
def store(spark):
    return KeyedStore(spark, tempfile.mkdtemp(prefix="vw-store-"), SCHEMA, ["k"], rows_per_part=100)


def rows(store):
    return sorted(((r.k, r.v) for r in store.read().collect()), key=str)


def numbers(spark, *pairs):
    return spark.createDataFrame(pairs, SCHEMA)


def test_a_small_run_writes_one_part_of_a_large_table(spark, store):
    first = store.write(spark.range(3000).select(F.col("id").alias("k"), F.lit(1).alias("v")), "0")
    assert first.width == 1
    grown = store.add_rows(numbers(spark, (7, 1)), ["v"], "1")
    assert grown.width == 32 and len(grown.parts) == 32
    after = store.add_rows(numbers(spark, (7, 1), (None, 5)), ["v"], "2")
    written = [p for p in after.parts if p.version == after.version]
    assert 1 <= len(written) <= 2 and sum(p.rows for p in written) < 400
    assert {p for p in after.parts if p.version != after.version} < set(grown.parts)
    assert rows(store) == sorted([(k, 3 if k == 7 else 1) for k in range(3000)] + [(None, 5)], key=str)


def test_many_small_runs_equal_one_large_one(spark, store):
    want = {}
    for run in range(5):
        batch = {k * (run + 1) % 301: run for k in range(120)} | {None: run}
        store.replace_rows(numbers(spark, *batch.items()), str(run))
        want |= batch
    assert store.head().width > 1
    assert rows(store) == sorted(want.items(), key=str)


def test_a_run_without_rows_is_recorded_and_changes_nothing(spark, store):
    store.write(spark.range(500).select(F.col("id").alias("k"), F.col("id").alias("v")), "0")
    before = store.replace_rows(numbers(spark, (1, 1)), "1")
    after = store.replace_rows(numbers(spark), "2")
    assert store.holds("2") and after.parts == before.parts
    assert len(rows(store)) == 500


def test_leftovers_of_a_stopped_run_do_not_count(spark, store):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        numbers(spark, (9, 9)).write.parquet(f"{store.root}/v=1/store_part=5")
        store.write(numbers(spark, (1, 1)), "0")
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert rows(store) == [(1, 1)]


def test_a_table_written_without_parts_is_read_and_carried_on(spark, store):
    numbers(spark, (1, 1), (2, 2)).write.parquet(f"{store.root}/v=1")
    marker = spark.createDataFrame([(1, "0")], "version bigint, token string")
    marker.write.parquet(os.path.join(store.root, "_commits", "v=1"))
    assert rows(store) == [(1, 1), (2, 2)]
    store.replace_rows(numbers(spark, (2, 5)), "1")
    assert rows(store) == [(1, 1), (2, 5)]
