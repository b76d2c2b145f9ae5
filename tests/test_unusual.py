"""Usual ranges of daily charges: exact, blind to later lines, and seldom left."""

from __future__ import annotations

import datetime as dt

import numpy as np
from conftest import assert_same
from pyspark.sql import functions as F

from volumewatch.plans import unusual


def test_ranges_equal_plain_sql_and_are_seldom_left(spark, sf001, duck_sf001):
    found = unusual.unusual_days(spark, sf001).cache()
    assert_same(found, duck_sf001, unusual.UNUSUAL_DAYS_SQL)
    left = F.avg(F.col("unusual").cast("int"))
    assert 0 < found.where("charges <> 0").agg(left).first()[0] < 0.1
    assert found.where("charges = 0").agg(left).first()[0] < 0.1


def _daily_lines(first, days, amount=10, weekdays=range(7)):
    start = dt.date.fromisoformat(first)
    for n in range(days):
        day = start + dt.timedelta(days=n)
        if day.weekday() in weekdays:
            yield {"day": day.isoformat(), "allowed": amount}


def test_silence_is_unusual_only_on_days_that_usually_have_lines(make_warehouse):
    # Monday to Friday for ten weeks, then one week without lines, then one line on a Monday.
    lines = [*_daily_lines("2024-01-01", 70, weekdays=range(5)), {"day": "2024-03-18", "allowed": 10}]
    rows = unusual.day_ranges(make_warehouse(lines)).where("date_day >= DATE '2024-03-09'").orderBy("date_day").collect()
    flags = {r.date_day.isoformat(): r.unusual for r in rows}
    assert not flags["2024-03-09"] and not flags["2024-03-10"]  # a weekend
    assert flags["2024-03-11"] and flags["2024-03-12"]
    assert not flags["2024-03-16"] and not flags["2024-03-18"]


def test_a_jump_is_unusual_and_missing_amounts_count_as_nothing(make_warehouse):
    lines = [*_daily_lines("2024-01-01", 60), {"day": "2024-03-01", "allowed": 500}, {"day": "2024-03-02", "allowed": None}]
    found = unusual.day_ranges(make_warehouse(lines)).where("date_day >= DATE '2024-02-29'").orderBy("date_day").collect()
    assert [(r.charges, r.unusual) for r in found] == [(10.0, False), (500.0, True), (0.0, True)]
    assert (found[1].low, found[1].high) == (10.0, 10.0)


def test_short_series_and_empty_tables_give_no_rows(make_warehouse):
    for lines in ([{"allowed": 5}], [{"allowed": 5, "dimclaimeligiblekey": 2}]):
        found = unusual.day_ranges(make_warehouse(lines))
        assert found.columns == ["client", "product", "date_day", "charges", "low", "high", "unusual"]
        assert found.collect() == []


def test_percentiles_of_a_long_series_are_those_of_each_year_before():
    rng = np.random.default_rng(5)
    charges, active = rng.normal(size=1500), rng.random(1500) < 0.4
    active[400:800] = False
    low, high = unusual.usual_charges(charges, active, 56)
    for day in range(56, 1500):
        year = slice(max(0, day - 365), day)
        known = charges[year][active[year]]
        want = np.quantile(known, unusual.USUAL_SHARES) if len(known) else (0, 0)
        assert np.allclose((low[day - 56], high[day - 56]), want)
