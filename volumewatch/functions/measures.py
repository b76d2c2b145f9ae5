"""Projection and change measures of the volume monitors.

Division is guarded by hand: with ANSI mode Spark raises on a zero divisor, and
``try_divide`` would turn the alert-worthy "something over nothing" case into NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POS_INF = float("inf")
NEG_INF = float("-inf")


def run_rate(value: Column, factor: Column) -> Column:
    """Project a month-to-date value to a full month, unrounded."""
    return value.cast("double") * factor


def pct_change(projected: Column, previous: Column) -> Column:
    """``projected / previous - 1`` with the monitor's rules for zero and NULL.

    NULL when either side is NULL or both are zero; +/-Infinity when only the
    previous value is zero; a negative previous value is used as it is.
    """
    projected = projected.cast("double")
    previous = previous.cast("double")
    return (
        F.when(projected.isNull() | previous.isNull(), F.lit(None).cast("double"))
        .when(
            previous == 0,
            F.when(projected > 0, F.lit(POS_INF))
            .when(projected < 0, F.lit(NEG_INF))
            .otherwise(F.lit(None).cast("double")),
        )
        .otherwise(projected / previous - 1)
    )


def moved_by(change: Column, threshold: float) -> Column:
    """True when a change is known and at least ``threshold`` in either direction.

    Infinite changes pass; NULL and NaN never do (``NaN >= x`` is true in Spark).
    """
    return change.isNotNull() & ~F.isnan(change) & (F.abs(change) >= F.lit(float(threshold)))


def default_missing(value: Column, sentinel: int = -1) -> Column:
    """Replace a missing count by the sentinel."""
    return F.coalesce(value, F.lit(sentinel).cast("bigint"))
