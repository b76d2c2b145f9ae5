"""Calendar helpers for the monitors, as native Spark column expressions.

All of them accept a Column or anything ``F.lit`` accepts (a ``datetime.date`` or an
ISO date string), so the same code serves a literal ``as_of`` that Catalyst folds to
a constant and a per-row ``as_of`` as used by the backfill.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The monitors look back this many days before as_of; both ends are inclusive,
# so the window holds 121 dates.
TRAILING_DAYS = 120


def _date(value) -> Column:
    if isinstance(value, Column):
        return F.to_date(value)
    if isinstance(value, (dt.date, dt.datetime)):
        value = value.isoformat()[:10]
    return F.to_date(F.lit(value))


def month_id(date) -> Column:
    """The month of a date as yyyymm."""
    d = _date(date)
    return (F.year(d) * 100 + F.month(d)).cast("int")


def previous_month_id(date) -> Column:
    """The calendar month before that of ``date`` as yyyymm (December for January)."""
    return month_id(F.add_months(F.trunc(_date(date), "month"), -1))


def days_in_month(date) -> Column:
    """Length of the month of ``date``, leap years included."""
    return F.dayofmonth(F.last_day(_date(date)))


def run_rate_factor(date) -> Column:
    """Month length over day of month, as a double; ``date`` counts as a full day."""
    d = _date(date)
    return days_in_month(d).cast("double") / F.dayofmonth(d).cast("double")


def as_date(value) -> dt.date:
    """Normalise a date-like parameter (date, datetime or ISO string) to a date."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def python_month_id(day: dt.date) -> int:
    return day.year * 100 + day.month


def utc(moment: dt.datetime) -> Column:
    """A timestamp literal for a moment; without a zone it is in UTC, wherever the driver runs."""
    return F.lit(moment if moment.tzinfo else moment.replace(tzinfo=dt.timezone.utc))
