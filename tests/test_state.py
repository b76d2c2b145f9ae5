"""Stored and streaming state: results independent of how loads are split, and
restarts that neither skip nor double-count."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from conftest import WAREHOUSE_TABLES, data_dir, normalise
from pyspark.sql import Window
from pyspark.sql import functions as F

from volumewatch.plans import ranking, totals
from volumewatch.sources.store import KeyedStore
from volumewatch.sources.warehouse import read_fetch_log, scan_tables
from volumewatch.streaming import page_hits, volume


@pytest.fixture(scope="module")
def small():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def expected_totals(small):
    con = duckdb.connect()
    for name in WAREHOUSE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{small}/{name}.parquet'")
    return normalise(con.execute(totals.MONTHLY_TOTALS_SQL).fetchall())


def fresh(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=prefix)


def test_upsert_does_not_depend_on_the_split(spark, small, expected_totals):
    wh = scan_tables(spark, small)
    for runs in (1, 3):
        store = totals.totals_store(spark, fresh("vw-totals-"))
        for cutoff in totals.load_cutoffs(wh, runs):
            totals.upsert_monthly_totals(wh, store, cutoff)
        assert normalise(totals.stored_totals(store).collect()) == expected_totals
        # Running again with a cutoff already merged changes nothing.
        head = store.head()
        assert totals.upsert_monthly_totals(wh, store, totals.load_cutoffs(wh, 1)[0]) == head


def test_upsert_redoes_a_stopped_run(spark, small, expected_totals):
    wh = scan_tables(spark, small)
    store = totals.totals_store(spark, fresh("vw-totals-"))
    first, last = totals.load_cutoffs(wh, 2)
    totals.upsert_monthly_totals(wh, store, first)
    # A run that stopped after writing its version but before committing it.
    partial = totals.stored_totals(store).limit(3).withColumn("charges", F.col("charges").cast("decimal(38,2)"))
    partial.write.mode("overwrite").parquet(f"{store.root}/v=2")
    assert store.head().version == 1
    totals.upsert_monthly_totals(wh, store, last)
    assert normalise(totals.stored_totals(store).collect()) == expected_totals


def land_in_order(df, order_col: str, folder: str, parts: int, descending: bool = False) -> list[str]:
    """Split a table into ``parts`` files by ``order_col`` and return their folders."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    paths = []
    for i in range(1, parts + 1):
        part = i if not descending else parts + 1 - i
        path = f"{folder}/part{i}"
        ranked.where(F.col("_part") == part).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def deliver(path: str, landing: str) -> None:
    """Hand one staged part's files to the landing folder, as a loader would."""
    os.makedirs(landing, exist_ok=True)
    for name in os.listdir(path):
        if name.endswith(".parquet"):
            os.link(os.path.join(path, name), os.path.join(landing, f"{os.path.basename(path)}-{name}"))


def test_streaming_totals_resume_after_restart(spark, small, expected_totals):
    wh = scan_tables(spark, small)
    work = fresh("vw-stream-")
    staged = land_in_order(wh.fact_claim, "loaded_at", f"{work}/staged", 3)
    landing = f"{work}/landing/fact_claim.parquet"
    deliver(staged[0], landing)
    stream = volume.fact_stream(spark, f"{work}/landing", max_files_per_trigger=1)
    volume.start_monthly_volume(stream, wh, f"{work}/totals", f"{work}/ckpt", available_now=True).awaitTermination()
    for path in staged[1:]:
        deliver(path, landing)
    stream = volume.fact_stream(spark, f"{work}/landing", max_files_per_trigger=1)
    volume.start_monthly_volume(stream, wh, f"{work}/totals", f"{work}/ckpt", available_now=True).awaitTermination()
    store = KeyedStore(spark, f"{work}/totals", totals.TOTALS_SCHEMA, totals.TOTALS_KEYS)
    got = store.read().withColumn("charges", F.col("charges").cast("double"))
    assert normalise(got.collect()) == expected_totals
    assert store.head().version >= 2


def test_page_hits_stream_is_order_free(spark, sf001):
    work = fresh("vw-hits-")
    log = read_fetch_log(spark, sf001)
    for path in land_in_order(log, "requested_at", f"{work}/staged", 3, descending=True):
        deliver(path, f"{work}/landing/http_responses.parquet")
    stream = page_hits.fetch_log_stream(spark, f"{work}/landing", max_files_per_trigger=1)
    page_hits.start_page_hits(stream, f"{work}/hits", f"{work}/ckpt", available_now=True).awaitTermination()
    got = page_hits.current_hits(page_hits.hits_store(spark, f"{work}/hits"))
    want = ranking.stats_page_hits(spark, sf001)
    assert normalise(got.collect()) == normalise(want.collect())


def test_store_replace_matches_null_keys(spark):
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])
    store = KeyedStore(spark, fresh("vw-store-"), schema, ["k"])
    store.replace_rows(spark.createDataFrame([("a", 1), (None, 2)], schema), "0")
    store.replace_rows(spark.createDataFrame([(None, 5)], schema), "1")
    assert {tuple(r) for r in store.read().collect()} == {("a", 1), (None, 5)}
    assert store.holds("0") and store.holds("1") and not store.holds("2")


def test_page_store_upserts_to_the_latest_response(spark, sf001):
    from volumewatch.sources.warehouse import read_fetch_log

    log = read_fetch_log(spark, sf001)
    store = ranking.page_store(spark, fresh("vw-pages-"))
    parts = log.withColumn("_part", F.ntile(3).over(Window.orderBy(F.desc("requested_at"))))
    for i in (1, 2, 3):
        ranking.upsert_page_store(store, parts.where(F.col("_part") == i).drop("_part"), f"batch-{i}")
    ranking.upsert_page_store(store, parts.where(F.col("_part") == 1).drop("_part"), "batch-1")
    want = ranking.latest_response_per_url(spark, sf001)
    got = store.read().select(*want.columns)
    assert normalise(got.collect()) == normalise(want.collect())


def test_a_new_checkpoint_over_a_kept_table_loses_nothing(spark, small, expected_totals):
    wh = scan_tables(spark, small)
    work = fresh("vw-stream-")
    staged = land_in_order(wh.fact_claim, "loaded_at", f"{work}/staged", 2)
    for number, path in enumerate(staged):
        deliver(path, f"{work}/landing/fact_claim.parquet")
        stream = volume.fact_stream(spark, f"{work}/landing")
        run = volume.start_monthly_volume(stream, wh, f"{work}/totals", f"{work}/ckpt{number}", available_now=True)
        run.awaitTermination()
    assert normalise(totals.stored_totals(totals.totals_store(spark, f"{work}/totals")).collect()) == expected_totals


def test_state_path_outlives_the_checkpoint_folder(spark, small, expected_totals):
    state = fresh("vw-state-")
    totals.monthly_totals_upsert(spark, small, state=state)
    before = totals.totals_store(spark, state).head()
    again = totals.monthly_totals_upsert(spark.newSession(), small, state=state)
    assert normalise(again.collect()) == expected_totals
    assert totals.totals_store(spark, state).head() == before


def test_cutoffs_do_not_depend_on_the_local_time_zone(spark, monkeypatch):
    import datetime as dt
    import time

    from volumewatch.functions.dates import utc

    cutoff = dt.datetime(2025, 11, 2, 1, 30)  # occurs twice in New York
    found = set()
    for zone in ("UTC", "America/New_York"):
        monkeypatch.setenv("TZ", zone)
        time.tzset()
        found.add(spark.range(1).select(F.unix_seconds(utc(cutoff))).first()[0])
    monkeypatch.undo()
    time.tzset()
    assert found == {int(cutoff.replace(tzinfo=dt.timezone.utc).timestamp())}
