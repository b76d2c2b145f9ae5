"""Totals that count each claim line once, over deliveries in one run or several."""

from __future__ import annotations

import datetime as dt
import tempfile

import duckdb
import pytest
from conftest import WAREHOUSE_TABLES, assert_same, data_dir

from volumewatch.plans import corrected


@pytest.mark.parametrize(("scale", "runs"), [("sf0.001", 1), ("sf0.001", 4)])
def test_totals_do_not_depend_on_the_runs(spark, scale, runs):
    con = duckdb.connect()
    for name in WAREHOUSE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{data_dir(scale)}/{name}.parquet'")
    state = tempfile.mkdtemp(prefix="vw-corrected-")
    got = corrected.corrected_monthly_totals(spark, data_dir(scale), runs, state)
    assert_same(got, con, corrected.CORRECTED_MONTHLY_TOTALS_SQL)


def test_a_new_delivery_takes_back_the_earlier_one(spark, make_warehouse):
    state = tempfile.mkdtemp(prefix="vw-corrected-")
    lines = [
        {"claim_id": 1, "allowed": 10, "loaded_at": "2024-05-01T00:00:00"},
        {"claim_id": 2, "allowed": 7, "claim_count": None, "loaded_at": "2024-05-01T00:00:00"},
        {"claim_id": 1, "allowed": 12, "day": "2024-05-02", "loaded_at": "2024-06-01T00:00:00"},  # moves to May
        {"claim_id": 1, "allowed": 12, "day": "2024-05-02", "loaded_at": "2024-06-01T00:00:00"},  # repeated row
        {"claim_id": 2, "allowed": 7, "dimclaimeligiblekey": 2, "loaded_at": "2024-07-01T00:00:00"},  # no longer eligible
    ]
    wh = make_warehouse(lines)

    def totals(cutoff: dt.datetime):
        corrected.add_lines(wh, state, cutoff)
        corrected.add_lines(wh, state, cutoff)  # repeated: changes nothing
        columns = ("month_id", "claims_reported", "charges_reported", "claims", "charges", "lines")
        return sorted(tuple(r[c] for c in columns) for r in corrected.stored_totals(spark, state).collect())

    assert totals(dt.datetime(2024, 5, 1)) == [(202404, 1, 17, 1, 17, 2)]
    assert totals(dt.datetime(2024, 6, 1)) == [(202404, 1, 17, None, 7, 1), (202405, 2, 24, 1, 12, 1)]
    assert totals(dt.datetime(2024, 7, 1)) == [(202404, 1, 17, None, None, 0), (202405, 2, 24, 1, 12, 1)]
