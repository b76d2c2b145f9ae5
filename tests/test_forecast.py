"""The month-end forecast: exact history, no look ahead, and closer than the run rate."""

from __future__ import annotations

import duckdb
import pytest
from conftest import WAREHOUSE_TABLES, assert_same, data_dir
from pyspark.sql import functions as F

from volumewatch.plans import forecast
from volumewatch.sources.warehouse import scan_tables


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_history_is_exact_and_the_forecast_beats_the_run_rate(spark, scale):
    con = duckdb.connect()
    for name in WAREHOUSE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{data_dir(scale)}/{name}.parquet'")
    found = forecast.month_end_forecast(spark, data_dir(scale)).cache()
    assert_same(found.drop("forecast"), con, forecast.RUN_RATE_HISTORY_SQL)
    wrong = found.select(*[F.sum(F.abs(F.col(c) - F.col("actual"))) for c in ("forecast", "run_rate")]).first()
    assert wrong[0] <= 0.9 * wrong[1]


def test_later_lines_never_change_a_forecast(spark):
    wh = scan_tables(spark, data_dir("sf0.001"))
    until = wh.dim("dim_date").where("date_day <= DATE '2025-06-10'").select(F.col("dimdatekey").alias("dimdatereceivedkey"))
    then = forecast.forecast_months(wh.with_fact(wh.fact_claim.join(until, "dimdatereceivedkey", "left_semi")))

    def june(rows):
        return {(r.client, r.product): r.forecast for r in rows.where("month_id = 202506").collect()}

    assert june(then) == pytest.approx(june(forecast.forecast_months(wh)))


def test_too_short_a_history_gives_no_rows(make_warehouse):
    found = forecast.forecast_months(make_warehouse([{"allowed": 5}]))
    assert found.columns == ["client", "product", "month_id", "forecast", "run_rate", "actual"]
    assert found.collect() == []
