"""Period totals, previous-period comparison, run-rate projection and flagging.

A series is one client parent and product. Totals are built from weighted star
lines (see ``operators.star``); the previous period is the previous *row* of the
series in the result, so a month without facts is skipped rather than filled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from volumewatch.functions import dates, measures
from volumewatch.operators.star import weighted_sums

SERIES = ("client", "product")
MEASURES = ("claims", "charges")


def monthly_volume(weighted: DataFrame, series: tuple[str, ...] = SERIES) -> DataFrame:
    """Claims and charges per series and month."""
    return weighted_sums(weighted, [*series, "month_id"])


def daily_volume(weighted: DataFrame, series: tuple[str, ...] = SERIES) -> DataFrame:
    """Claims and charges per series and received day, carrying month and week."""
    return weighted_sums(weighted, [*series, "month_id", "week_id", "date_day"])


def previous_period(
    df: DataFrame,
    series: tuple[str, ...] = SERIES,
    order: tuple[str, ...] = ("month_id",),
    measure_cols: tuple[str, ...] = MEASURES,
) -> DataFrame:
    """Add ``<measure>_prev``: the value on the previous row of the series, NULL first.

    Every lag shares one window specification, so Spark evaluates them in a single
    Window node after one shuffle by series.
    """
    w = Window.partitionBy(*series).orderBy(*order)
    return df.withColumns({f"{m}_prev": F.lag(m, 1).over(w) for m in measure_cols})


def period_delta(df: DataFrame, measure_cols: tuple[str, ...] = MEASURES) -> DataFrame:
    """Add ``diff_<measure>``: actual value minus the previous row's actual value."""
    return df.withColumns({f"diff_{m}": F.col(m) - F.col(f"{m}_prev") for m in measure_cols})


def daily_change(daily: DataFrame, series: tuple[str, ...] = SERIES, measure_cols=MEASURES) -> DataFrame:
    """Previous day with data and change, per series, ordered by month then day."""
    return period_delta(previous_period(daily, series, ("month_id", "date_day"), measure_cols), measure_cols)


def sort_report(df: DataFrame) -> DataFrame:
    """Report order: client, product, month."""
    return df.orderBy("client", "product", "month_id")


def money_to_double(df: DataFrame, cols=("charges", "charges_prev", "diff_charges")) -> DataFrame:
    """Cast exact decimal money columns to double, once, after all exact arithmetic."""
    present = [c for c in cols if c in df.columns]
    return df.withColumns({c: F.col(c).cast("double") for c in present})


def project_and_compare(df: DataFrame, factor: Column) -> DataFrame:
    """Add full-month projections and fractional changes against the previous row.

    ``<m>_mtd = <m> * factor``; ``pdiff_<m> = <m>_mtd / <m>_prev - 1`` with the
    zero and NULL rules of ``measures.pct_change``.
    """
    return df.withColumns(
        {
            "claims_mtd": measures.run_rate(F.col("claims"), factor),
            "charges_mtd": measures.run_rate(F.col("charges"), factor),
        }
    ).withColumns(
        {
            "pdiff_claims": measures.pct_change(F.col("claims_mtd"), F.col("claims_prev")),
            "pdiff_charges": measures.pct_change(F.col("charges_mtd"), F.col("charges_prev")),
        }
    )


def current_month(df: DataFrame, as_of) -> DataFrame:
    """Rows of the month of ``as_of``. Apply after the lag, never before it."""
    return df.where(F.col("month_id") == dates.month_id(as_of))


def flag_changes(df: DataFrame, threshold: float = 0.25, col: str = "pdiff_charges") -> DataFrame:
    """Rows whose change is known and at or beyond the threshold either way."""
    return df.where(measures.moved_by(F.col(col), threshold))


# Columns summed by the weekly series: the additive measures only.
WEEKLY_MEASURES = (
    "claims",
    "charges",
    "claims_prev",
    "charges_prev",
    "diff_claims",
    "diff_charges",
    "claims_mtd",
    "charges_mtd",
)


def weekly_volume(scored_daily: DataFrame, measure_cols: tuple[str, ...] = WEEKLY_MEASURES) -> DataFrame:
    """Per-week sums of scored daily rows; an all-NULL week sums to 0; NULL weeks drop."""
    types = dict(scored_daily.dtypes)
    aggs = []
    for m in measure_cols:
        zero = F.lit(0).cast(types[m])
        aggs.append(F.coalesce(F.sum(m), zero).alias(m))
    return (
        scored_daily.where(F.col("week_id").isNotNull())
        .groupBy("week_id")
        .agg(*aggs)
        .orderBy("week_id")
    )
