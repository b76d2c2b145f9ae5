"""The nightly ledger and the accuracy of its alerts, against the monitor run night by night."""

from __future__ import annotations

import datetime as dt
import math
import tempfile

import pytest
from conftest import normalise
from pyspark.sql import functions as F

from volumewatch.plans import nights
from volumewatch.sources.warehouse import scan_tables


def test_ledger_does_not_depend_on_how_nights_are_split(spark, sf001):
    whole, split = tempfile.mkdtemp(prefix="vw-ledger-"), tempfile.mkdtemp(prefix="vw-ledger-")
    expected = normalise(nights.alert_ledger(spark, sf001, whole).collect())
    for until in ("2025-08-20", "2025-10-12", "2025-10-12", None):
        nights.run_nights(spark, sf001, split, until)
    assert expected and normalise(nights.read_ledger(spark, split).collect()) == expected


def test_an_alert_is_an_unbroken_run(spark, make_warehouse, monkeypatch):
    flags = [(dt.date(2025, 1, day), None, "Dental", float(day)) for day in (1, 2, 4, 5, 6)]
    monkeypatch.setattr(nights, "nightly_flags", lambda *_: spark.createDataFrame(flags, nights.FLAGS))
    monkeypatch.setattr(nights, "received_days", lambda _: (dt.date(2025, 1, 1), dt.date(2025, 1, 6)))
    monkeypatch.setattr(nights, "scan_tables", lambda *_: None)
    got = nights.alert_ledger(spark, "", tempfile.mkdtemp(prefix="vw-ledger-")).orderBy("opened").collect()
    assert [(r.opened.day, r.last_night.day, r.nights, r.open, r.first_change, r.last_change) for r in got] == [
        (1, 2, 2, False, 1.0, 2.0),
        (4, 6, 3, True, 4.0, 6.0),
    ]


def test_accuracy_adds_up(spark, sf001):
    got = nights.alert_accuracy(spark, sf001).collect()
    assert [r.day_of_month for r in got] == list(range(1, 32))
    wh = scan_tables(spark, sf001)
    first, last = nights.received_days(wh)
    flags = nights.nightly_flags(wh, first, last).where(F.last_day("night") <= F.lit(last))
    by_day = {r[0]: r[1] for r in flags.groupBy(F.dayofmonth("night")).count().collect()}
    for r in got:
        assert r.flagged == by_day.get(r.day_of_month, 0) and 0 <= r.confirmed <= r.flagged and r.missed >= 0
        assert r.confirmed_share == pytest.approx(r.confirmed / r.flagged)
