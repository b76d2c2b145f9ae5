"""Claim intake: decisions equal their SQL, and don't depend on batches or restarts."""

from __future__ import annotations

import tempfile

from conftest import build_warehouse, data_dir, normalise
from pyspark.sql import functions as F

from volumewatch import schemas
from volumewatch.streaming import intake


def test_decisions_equal_the_sql(spark, duck_sf001):
    found = intake.claim_intake(spark, data_dir("sf0.01"), tempfile.mkdtemp(prefix="vw-intake-"))
    expected = duck_sf001.execute(intake.CLAIM_INTAKE_SQL)
    assert found.columns == [c[0] for c in expected.description]
    assert normalise(found.collect()) == normalise(expected.fetchall())


def test_later_deliveries_release_and_quarantine_over_restarts(spark):
    days = [f"2024-04-{d}T00:00:00" for d in (14, 15, 16)]
    deliveries = [
        [{"claim_id": 1, "dimclientkey": 99, "dimnetworkkey": None}, {"claim_id": 2}, {"claim_id": 3}, {"claim_id": 3}],
        [{"claim_id": 1}, {"claim_id": 2, "dimproductkey": -1}],
        [{"claim_id": 3, "dimclaimtypekey": 7}, {"claim_id": 3, "dimclaimstatuskey": 7}],
    ]
    files = tempfile.mkdtemp(prefix="vw-delivered-")
    # Parts of one row: later batches meet a table of several parts.
    taken = intake.Intake(spark, tempfile.mkdtemp(prefix="vw-intake-"), rows_per_part=1)
    for day, rows in zip(days, deliveries, strict=True):
        wh = build_warehouse(spark, [row | {"loaded_at": day} for row in rows])
        wh.fact_claim.coalesce(1).write.mode("append").parquet(files)
        # A new query each time, which goes on from the last one's progress.
        taken.start(spark.readStream.schema(schemas.FACT_CLAIM).parquet(files), wh).awaitTermination()
        if day == days[0]:
            first = {r.claim_id: r.problems for r in taken.decisions().collect()}
            assert first == {1: ["dim_client", "dim_network"], 2: [], 3: []}
    got = {r.claim_id: (r.deliveries, r.accepted, r.problems) for r in taken.decisions().collect()}
    assert got == {
        1: (2, True, []),
        2: (2, False, ["dim_product"]),
        3: (4, False, ["dim_claim_status", "dim_claim_type"]),
    }
    assert taken.store.head().width > 1
    assert {r.claim_id for r in taken.quarantined().collect()} == {2, 3}
    assert taken.accepted().select("claim_id", F.col("dimclientkey")).collect() == [(1, 1)]
    # Everything at once, with a new folder, decides the same.
    again = intake.Intake(spark, tempfile.mkdtemp(prefix="vw-intake-"))
    again.start(spark.readStream.schema(schemas.FACT_CLAIM).parquet(files), wh).awaitTermination()
    assert normalise(again.decisions().collect()) == normalise(taken.decisions().collect())
