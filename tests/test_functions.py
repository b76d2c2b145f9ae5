"""Column functions: calendar, projection and change, text."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from volumewatch.functions import dates, measures, text


def one(spark, col):
    return spark.range(1).select(col.alias("v")).first().v


@pytest.mark.parametrize(
    "day,factor", [("2024-01-01", 31.0), ("2024-02-29", 1.0), ("2023-02-14", 2.0), ("2024-04-15", 2.0)]
)
def test_run_rate_factor(spark, day, factor):
    assert one(spark, dates.run_rate_factor(day)) == factor


def test_month_ids_and_window(spark):
    assert one(spark, dates.month_id("2024-01-31")) == 202401
    assert one(spark, dates.previous_month_id("2024-01-15")) == 202312
    assert one(spark, dates.previous_month_id(dt.date(2024, 3, 31))) == 202402
    assert one(spark, dates.days_in_month("2024-02-10")) == 29


@pytest.mark.parametrize(
    "projected,previous,want",
    [(125.0, 100.0, 0.25), (10.0, 0.0, math.inf), (-10.0, 0.0, -math.inf), (0.0, 0.0, None),
     (None, 1.0, None), (1.0, None, None), (50.0, -100.0, -1.5)],
)
def test_pct_change(spark, projected, previous, want):
    got = one(spark, measures.pct_change(F.lit(projected).cast("double"), F.lit(previous).cast("double")))
    assert got == want if want is not None else got is None


def test_moved_by_rejects_nan_and_null(spark):
    df = spark.createDataFrame([(float("nan"),), (None,), (0.25,), (-0.25,), (0.2499,), (float("inf"),)], "c double")
    kept = [r.c for r in df.where(measures.moved_by(F.col("c"), 0.25)).collect()]
    assert kept == [0.25, -0.25, float("inf")]


def test_strip_matches_python_whitespace(spark):
    every = "".join(chr(c) for c in range(0x3001) if chr(c).isspace())
    assert sorted(every) == sorted(text.WHITESPACE)
    assert one(spark, text.strip_text(F.lit(" 　 Ada \r"))) == "Ada"
    assert one(spark, text.strip_text(F.lit("​Ada"))) == "​Ada"


@pytest.mark.parametrize(
    "raw,want",
    [("1,234", 1234), (" 0 ", 0), ("+7", 7), ("-3", -3), ("007", 7), ("n/a", None), ("12.3k", None),
     ("1_000", None), ("123.0", None), ("1e3", None), ("", None), ("9" * 22, None), ("١", None),
     ("9223372036854775807", 9223372036854775807), ("9223372036854775808", None)],
)
def test_parse_count(spark, raw, want):
    assert one(spark, text.parse_count(F.lit(raw))) == want


def test_build_url_keeps_spaces(spark):
    assert one(spark, text.build_url("https://h/a/", F.lit("Émile Borel"))) == "https://h/a/Émile Borel"


def test_bodies_with_unusable_charsets_decode_as_utf8():
    from volumewatch.operators.html import decode_body

    for charset in ("base64", "idna", "undefined", "no-such-charset"):
        assert decode_body("Zoë".encode(), f"text/html; charset={charset}") == "Zoë"
    assert decode_body("Zoë".encode("latin-1"), "text/html; charset=latin-1") == "Zoë"
    assert decode_body(b"a\xff", None) == "a\ufffd"
