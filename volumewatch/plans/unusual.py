"""Days on which a series' charges left their usual range.

The daily monitor compares a day with the day before it and flags most days, since daily
charges jump about. Here each day is held against the year before it: the range that most
of the series' days with claim lines stayed in. A day without lines is a finding too, but
only for a series that is rarely silent on such days: weekends count apart from weekdays.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volumewatch.operators import star
from volumewatch.session import checkpoint_dir
from volumewatch.sources.warehouse import Warehouse, scan_tables

SERIES = ["client", "product"]
LEARNING_DAYS = 56
HISTORY_DAYS = 365
USUAL_SHARES = (0.02, 0.96)  # of the days with lines, those below the range and those not above it
RARELY_SILENT = 0.05
_DAYS_AT_ONCE = 1024


def daily_charges(wh: Warehouse) -> DataFrame:
    """``client, product, date_day, charges, lines`` of the eligible lines, for days with lines."""
    lines = star.weighted_lines(wh).where("date_day IS NOT NULL")
    charges = F.coalesce(F.sum("charges_w").cast("double"), F.lit(0.0)).alias("charges")
    return lines.groupBy(*SERIES, "date_day").agg(charges, F.sum("lines_w").alias("lines"))


def every_day(days: np.ndarray, values: np.ndarray, last: int) -> np.ndarray:
    """``values`` of the numbered ``days``, for each day from the first of them to ``last``; 0 on silent ones."""
    filled = np.zeros(last - days.min() + 1, values.dtype)
    filled[days - days.min()] = values
    return filled


def usual_charges(charges: np.ndarray, active: np.ndarray, first: int) -> np.ndarray:
    """For each day from ``first`` on, the ``USUAL_SHARES`` percentiles of the active days in the year before, or 0."""
    padded = np.concatenate([np.full(HISTORY_DAYS, np.nan), np.where(active, charges, np.nan)])
    years = np.lib.stride_tricks.sliding_window_view(padded, HISTORY_DAYS)[first:-1]
    usual = np.zeros((len(USUAL_SHARES), len(years)))
    for start in range(0, len(years), _DAYS_AT_ONCE):
        ordered = np.sort(years[start : start + _DAYS_AT_ONCE], axis=1)  # silent days come last
        known = HISTORY_DAYS - np.isnan(ordered).sum(axis=1)
        each = np.arange(len(ordered))
        for side, share in enumerate(USUAL_SHARES):
            place = share * np.maximum(known - 1, 0)
            below, above = np.floor(place), np.ceil(place)
            lower, higher = ordered[each, below.astype(int)], ordered[each, above.astype(int)]
            between = np.where(lower == higher, lower, (above - place) * lower + (place - below) * higher)
            usual[side, start : start + len(ordered)] = np.where(known > 0, np.where(below == above, lower, between), 0.0)
    return usual


def silent_share(active: np.ndarray, alike: np.ndarray) -> np.ndarray:
    """For each day, the share of silent ones among the days ``alike`` in the year before; NaN without such days."""

    def in_year_before(flags: np.ndarray) -> np.ndarray:
        upto = np.concatenate([[0], np.cumsum(flags)])[:-1]
        return upto - np.concatenate([np.zeros(HISTORY_DAYS, int), upto])[: len(upto)]

    days = in_year_before(alike)
    return np.where(days > 0, in_year_before(alike & ~active) / np.maximum(days, 1), np.nan)


def _ranges_up_to(last: dt.date) -> Callable[[tuple[pa.Scalar, ...], pa.Table], pa.Table]:
    """Turns the days with lines of one series, at most one row a day, into its days with their ranges."""

    def ranges(series: tuple[pa.Scalar, ...], daily: pa.Table) -> pa.Table:
        final = (last - dt.date(1970, 1, 1)).days
        days = daily["date_day"].cast(pa.int32()).to_numpy()
        charges = every_day(days, daily["charges"].to_numpy(), final)
        active = every_day(days, daily["lines"].to_numpy(), final) > 0
        numbers = np.arange(days.min(), final + 1, dtype=np.int32)
        weekend = np.isin((numbers + 4) % 7, (0, 6))  # day 0 was a Thursday
        silent = np.where(weekend, silent_share(active, weekend), silent_share(active, ~weekend))[LEARNING_DAYS:]
        low, high = usual_charges(charges, active, LEARNING_DAYS)
        # Where silence is usual, the range takes in charges of 0.
        low = np.where(silent >= RARELY_SILENT, np.minimum(low, 0.0), low)
        high = np.where(silent >= RARELY_SILENT, np.maximum(high, 0.0), high)
        charges, numbers = charges[LEARNING_DAYS:], numbers[LEARNING_DAYS:]
        columns = {name: pa.repeat(value, len(numbers)) for name, value in zip(SERIES, series, strict=True)}
        return pa.table(
            columns
            | {
                "date_day": pa.array(numbers).cast(pa.date32()),
                "charges": charges,
                "low": low,
                "high": high,
                "unusual": (charges < low) | (charges > high),
            }
        )

    return ranges


def day_ranges(wh: Warehouse) -> DataFrame:
    """``client, product, date_day, charges, low, high, unusual`` for every day of a series
    from eight weeks after its first line on, silent days included.

    ``low`` and ``high`` come from the 365 days before. A series without any line in them is
    expected to stay silent. Each series is worked through by itself, as one row a day.
    """
    checkpoint_dir(wh.fact_claim.sparkSession)
    daily = daily_charges(wh).checkpoint()
    last = daily.agg(F.max("date_day")).first()[0]
    return daily.groupBy(*SERIES).applyInArrow(
        _ranges_up_to(last),
        "client string, product string, date_day date, charges double, low double, high double, unusual boolean",
    )


def unusual_days(spark: SparkSession, location: str) -> DataFrame:
    """Every day of every series with the range its charges were expected in."""
    return day_ranges(scan_tables(spark, location))


# Reference SQL (DuckDB) of the same ranges.
UNUSUAL_DAYS_SQL = """
WITH daily AS (
  SELECT c.client_parent_name_short AS client, p.product, d.date_day,
         CAST(coalesce(sum(f.cm_allowed), 0) AS DOUBLE) AS charges
  FROM fact_claim f
  JOIN dim_date d ON f.dimdatereceivedkey = d.dimdatekey
  JOIN dim_client c USING (dimclientkey)
  JOIN dim_product p USING (dimproductkey)
  JOIN dim_claim_eligible e USING (dimclaimeligiblekey)
  JOIN dim_discount_method USING (dimdiscountmethodkey)
  JOIN dim_provider USING (dimproviderkey)
  JOIN dim_service_type_category USING (dimservicetypecategorykey)
  JOIN dim_network USING (dimnetworkkey)
  JOIN dim_claim_type USING (dimclaimtypekey)
  JOIN dim_claim_status USING (dimclaimstatuskey)
  WHERE e.claim_eligible = 'Eligible' AND d.date_day IS NOT NULL
  GROUP BY ALL
), days AS (
  SELECT client, product, first, CAST(unnest(range(first, last + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS date_day
  FROM (SELECT client, product, CAST(min(date_day) AS TIMESTAMP) AS first FROM daily GROUP BY ALL),
       (SELECT CAST(max(date_day) AS TIMESTAMP) AS last FROM daily)
), filled AS (
  SELECT s.*, coalesce(d.charges, 0) AS charges, d.charges IS NULL AS silent, dayofweek(s.date_day) IN (0, 6) AS weekend
  FROM days s LEFT JOIN daily d
    ON s.date_day = d.date_day AND s.client IS NOT DISTINCT FROM d.client AND s.product IS NOT DISTINCT FROM d.product
), learned AS (
  SELECT *, coalesce(quantile_cont(charges, 0.02) FILTER (NOT silent) OVER year_before, 0) AS lowest,
         coalesce(quantile_cont(charges, 0.96) FILTER (NOT silent) OVER year_before, 0) AS highest,
         CASE WHEN weekend THEN avg(CAST(silent AS INT)) FILTER (weekend) OVER year_before
              ELSE avg(CAST(silent AS INT)) FILTER (NOT weekend) OVER year_before END >= 0.05 AS may_be_silent
  FROM filled
  WINDOW year_before AS (PARTITION BY client, product ORDER BY date_day ROWS BETWEEN 365 PRECEDING AND 1 PRECEDING)
), ranges AS (
  SELECT *, CASE WHEN may_be_silent THEN least(lowest, 0) ELSE lowest END AS low,
         CASE WHEN may_be_silent THEN greatest(highest, 0) ELSE highest END AS high
  FROM learned WHERE date_day >= first + INTERVAL 56 DAY
)
SELECT client, product, date_day, charges, low, high, charges < low OR charges > high AS unusual FROM ranges"""
