"""Full-month charges of every series, forecast from its first ten days and its history.

The run rate alone swings with a few early claims. The forecast mixes it with the series'
average over recent months; how much each counts is learned from the months before.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from volumewatch.operators import star
from volumewatch.session import checkpoint_dir
from volumewatch.sources.warehouse import Warehouse, scan_tables

EARLY_DAYS = 10
HISTORY_MONTHS = 6
SERIES = ["client", "product"]


def monthly_charges(wh: Warehouse) -> DataFrame:
    """Per series and calendar month: charges, those of the first ten days, and early lines."""
    early = F.dayofmonth("date_day") <= EARLY_DAYS
    return (
        star.weighted_lines(wh)
        .where("date_day IS NOT NULL")
        .groupBy(*SERIES, F.trunc("date_day", "month").alias("month"))
        .agg(
            F.coalesce(F.sum("charges_w").cast("double"), F.lit(0.0)).alias("actual"),
            F.coalesce(F.sum(F.when(early, F.col("charges_w"))).cast("double"), F.lit(0.0)).alias("early"),
            F.count_if(early).alias("early_lines"),
        )
    )


def with_history(monthly: DataFrame, months: list) -> DataFrame:
    """One row per series and month from the series' first one on, with its ``run_rate`` and
    its average ``usual`` over the recent months; months without lines count as 0."""
    place = F.array_position(F.array(*[F.lit(m) for m in months]), F.col("month")).cast("int")
    placed = monthly.select(*SERIES, place.alias("place"), "actual", "early", "early_lines")
    blank = placed.groupBy(*SERIES).agg(F.min("place").alias("first")).select(
        *SERIES, F.explode(F.sequence("first", F.lit(len(months)))).alias("place"),
        F.lit(0.0).alias("actual"), F.lit(0.0).alias("early"), F.lit(0).cast("bigint").alias("early_lines"),
    )
    before = Window.partitionBy(*SERIES).orderBy("place")
    month = F.element_at(F.array(*[F.lit(m) for m in months]), F.col("place"))
    return (
        placed.unionByName(blank)
        .groupBy(*SERIES, "place")
        .agg(*[F.sum(c).alias(c) for c in ("actual", "early", "early_lines")])
        .withColumns(
            {
                "month": month,
                "run_rate": F.col("early") * F.dayofmonth(F.last_day(month)) / EARLY_DAYS,
                "usual": F.coalesce(F.avg("actual").over(before.rowsBetween(-HISTORY_MONTHS, -1)), F.lit(0.0)),
                "known": (F.row_number().over(before) > 1) | (F.col("early_lines") > 0),
            }
        )
        .where("known")
    )


def learned_shares(rows: DataFrame, months: int) -> list[tuple[float, float]]:
    """For each month the weights of run rate and usual charges that fit all months before it.

    Least squares on errors relative to a series' size. Only sums per month reach the driver.
    """
    r, u, a = F.col("run_rate"), F.col("usual"), F.col("actual")
    size = F.abs(r) + F.abs(u) + 1
    sums = rows.groupBy("place").agg(*[F.sum(x * y / size) for x, y in ((r, r), (r, u), (u, u), (r, a), (u, a))])
    found = {row[0]: np.array(row[1:]) for row in sums.collect()}
    total, shares = np.zeros(5), []
    for place in range(1, months + 1):
        rr, ru, uu, ra, ua = total
        fit = np.linalg.lstsq(np.array([[rr, ru], [ru, uu]]), np.array([ra, ua]), rcond=1e-9)[0]
        shares.append((round(float(fit[0]), 9), round(float(fit[1]), 9)))
        total = total + found.get(place, 0)
    return shares


def forecast_months(wh: Warehouse) -> DataFrame:
    """``client, product, month_id, forecast, run_rate, actual`` for every month that has six
    months with lines before it, as one would have forecast it on its tenth day."""
    checkpoint_dir(wh.fact_claim.sparkSession)
    monthly = monthly_charges(wh).checkpoint()
    # One value for each calendar month with lines.
    months = sorted(row[0] for row in monthly.select("month").distinct().collect())
    if len(months) <= HISTORY_MONTHS:
        none = "CAST(NULL AS INT) AS month_id", "0D AS forecast", "0D AS run_rate", "actual"
        return monthly.where("false").selectExpr(*SERIES, *none)
    rows = with_history(monthly, months).checkpoint()
    shares = F.array(*[F.array(F.lit(r), F.lit(u)) for r, u in learned_shares(rows, len(months))])
    share = F.element_at(shares, F.col("place"))
    return rows.where(F.col("place") > HISTORY_MONTHS).select(
        *SERIES,
        F.date_format("month", "yyyyMM").cast("int").alias("month_id"),
        (share[0] * F.col("run_rate") + share[1] * F.col("usual")).alias("forecast"),
        "run_rate",
        "actual",
    )


def month_end_forecast(spark: SparkSession, location: str) -> DataFrame:
    """Each series' charges of a month as forecast on its tenth day, beside what they became."""
    return forecast_months(scan_tables(spark, location))


# Reference SQL (DuckDB) of the rows and of all columns but the learned forecast.
RUN_RATE_HISTORY_SQL = """
WITH lines AS (
  SELECT c.client_parent_name_short AS client, p.product, f.cm_allowed, d.date_day,
         date_trunc('month', d.date_day) AS month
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
), months AS (
  SELECT month, row_number() OVER (ORDER BY month) AS place FROM (SELECT DISTINCT month FROM lines)
)
SELECT l.client, l.product, CAST(strftime(m.month, '%Y%m') AS INT) AS month_id,
       CAST(coalesce(sum(l.cm_allowed) FILTER (l.month = m.month AND day(l.date_day) <= 10), 0) AS DOUBLE)
         * day(last_day(m.month)) / 10 AS run_rate,
       CAST(coalesce(sum(l.cm_allowed) FILTER (l.month = m.month), 0) AS DOUBLE) AS actual
FROM months m JOIN lines l ON l.month <= m.month
WHERE m.place > 6
GROUP BY l.client, l.product, m.month
HAVING bool_or(l.month < m.month OR day(l.date_day) <= 10)
"""
