"""The claim store by received month, and the layout and proof of a warehouse copy."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from conftest import assert_same, normalise
from pyspark.sql import functions as F
from volumewatch.plans import claim_store, load
from volumewatch.sources.warehouse import scan_tables


def written_months(store: str) -> dict[str, set[str]]:
    """The received months in each folder of claim lines."""
    runs = os.listdir(f"{store}/lines")
    return {run: {m for m in os.listdir(f"{store}/lines/{run}") if m.startswith("received_month=")} for run in runs}


def test_deliveries_in_any_number_of_runs_give_the_same_store(spark, sf001, duck_sf001):
    store = tempfile.mkdtemp(prefix="vw-claims-")
    wh = scan_tables(spark, sf001)
    claim_store.add_deliveries(wh, store, "2025-09-10")
    before = written_months(store)
    claim_store.add_deliveries(wh, store, "2025-09-10")  # nothing new
    assert written_months(store) == before
    claim_store.add_deliveries(wh, store, "2025-09-11")
    (fresh,) = written_months(store).keys() - before.keys()
    delivered = claim_store.delivery_day(F.col("loaded_at")) == F.lit(dt.date(2025, 9, 11))
    months = wh.fact_claim.where(delivered).join(wh.dim("dim_date"), F.col("dimdatereceivedkey") == F.col("dimdatekey"), "left")
    expected = {r[0] for r in months.select(F.date_format("date_day", "yyyyMM")).distinct().collect()}
    assert len(expected) < 12
    assert written_months(store)[fresh] == {f"received_month={m or '__HIVE_DEFAULT_PARTITION__'}" for m in expected}
    assert_same(claim_store.dated_claim_store(spark, sf001, store), duck_sf001, claim_store.DATED_CLAIM_STORE_SQL)
    assert_same(claim_store.stored_lines(spark, store).drop("received_month"), duck_sf001, "SELECT * FROM fact_claim")


def test_a_stopped_run_leaves_nothing_behind(spark, sf001, duck_sf001, monkeypatch):
    store = tempfile.mkdtemp(prefix="vw-claims-")

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as broken:
        broken.setattr(claim_store.KeyedStore, "replace_rows", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            claim_store.dated_claim_store(spark, sf001, store)
    assert claim_store.stored_lines(spark, store).count() == 0
    assert_same(claim_store.dated_claim_store(spark, sf001, store), duck_sf001, claim_store.DATED_CLAIM_STORE_SQL)


def test_files_of_a_loaded_copy_cover_separate_days(spark, sf001):
    lines = scan_tables(spark, sf001).fact_claim
    path = f"{tempfile.mkdtemp(prefix='vw-layout-')}/lines"
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        claim_store.by_received_date(lines).write.parquet(path)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    kept = spark.read.parquet(path).where("dimdatereceivedkey IS NOT NULL")
    day = F.col("dimdatereceivedkey")
    ranges = sorted(kept.groupBy(F.input_file_name()).agg(F.min(day), F.max(day)).collect(), key=lambda r: (r[1], r[2]))
    assert len(ranges) > 4
    assert all(a[2] <= b[1] for a, b in zip(ranges, ranges[1:], strict=False))


def test_a_copy_with_one_changed_letter_is_refused(spark, make_warehouse, monkeypatch):
    target = tempfile.mkdtemp(prefix="vw-load-")
    created = dt.datetime(2020, 1, 1)
    rows = [{"allowed": 5}]
    right = make_warehouse(rows, clients=[(1, "C1", "Client one", "Acme", created)])
    wrong = make_warehouse(rows, clients=[(1, "C1", "Client onE", "Acme", created)])
    totals, checksums = load.all_totals(right).collect(), load.row_checksums
    assert normalise(load.all_totals(wrong).collect()) == normalise(totals)
    monkeypatch.setattr(load, "row_checksums", lambda wh: checksums(wrong if wh is right else wh))
    with pytest.raises(RuntimeError, match="dim_client"):
        load.load_warehouse(right, target)
