"""Parameters shared by the volume reports."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from volumewatch.functions.dates import as_date
from volumewatch.sources.warehouse import Warehouse

DEFAULT_THRESHOLD = 0.25
ROWS_PER_TASK = 500_000


# Look-back windows (days) probed for the latest received day before a full scan.
LATEST_DAY_PROBES = (7, 400)


def latest_received_day(wh: Warehouse) -> dt.date | None:
    """The most recent received day, not after today, that has claim lines.

    Recent windows are probed first, with their date-key range pushed into the fact
    scan so only recent row groups are read; the whole key column is read only when
    nothing was received in the last ``LATEST_DAY_PROBES[-1]`` days.
    """
    today = dt.date.today()
    calendar = wh.dim("dim_date").where(F.col("date_day") <= F.lit(today)).select("dimdatekey", "date_day")

    def recent(days: int) -> Column:
        return F.col("date_day") > F.lit(today - dt.timedelta(days=days))

    bounds = calendar.agg(
        *[F.min(F.when(recent(d), F.col("dimdatekey"))).alias(f"lo{d}") for d in LATEST_DAY_PROBES],
        *[F.max(F.when(recent(d), F.col("dimdatekey"))).alias(f"hi{d}") for d in LATEST_DAY_PROBES],
    ).first()
    for days in (*LATEST_DAY_PROBES, None):
        keys = wh.fact_claim.select(F.col("dimdatereceivedkey").alias("dimdatekey"))
        window = calendar
        if days is not None:
            if bounds[f"lo{days}"] is None:
                continue
            keys = keys.where(F.col("dimdatekey").between(bounds[f"lo{days}"], bounds[f"hi{days}"]))
            window = calendar.where(recent(days))
        day = keys.join(window, "dimdatekey").agg(F.max("date_day").alias("day")).first()["day"]
        if day is not None:
            return day
    return None


def resolve_as_of(wh: Warehouse, as_of) -> dt.date:
    """``as_of`` as a date; None means the latest received day (today's data)."""
    if as_of is not None:
        return as_date(as_of)
    day = latest_received_day(wh)
    return day if day is not None else dt.date.today()


def in_limited_tasks(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` dealt out by ``keys``, about ``ROWS_PER_TASK`` to a task; fewer rows stay where they are.

    For sums of very many values: a task keeps all of its own in memory, and a large file
    may give one task millions of rows.
    """
    tasks = math.ceil(rows.count() / ROWS_PER_TASK)
    return rows.repartition(tasks, *keys) if tasks > 1 else rows


# DuckDB expression for the default as_of of the reference SQL below.
LATEST_RECEIVED_DAY_SQL = (
    "(SELECT max(d.date_day) FROM fact_claim f JOIN dim_date d "
    "ON f.dimdatereceivedkey = d.dimdatekey WHERE d.date_day <= current_date)"
)


def sql_date(day) -> str:
    """A date as a DuckDB literal for the reference SQL templates."""
    return f"DATE '{as_date(day).isoformat()}'"


# Reference SQL (DuckDB) of the star join: every joined claim line that is eligible and
# received in the trailing window of {as_of}. Filled in by the report templates.
ELIGIBLE_WINDOW_LINES_SQL = """
params AS (SELECT CAST({as_of} AS DATE) AS as_of),
lines AS (
  SELECT c.client_parent_name_short AS client, p.product,
         d.date_month_id AS month_id, d.date_week_id AS week_id, d.date_day,
         f.claim_count, f.cm_allowed
  FROM fact_claim f
  JOIN dim_date d ON f.dimdatereceivedkey = d.dimdatekey
  JOIN dim_client c ON f.dimclientkey = c.dimclientkey
  JOIN dim_claim_eligible e ON f.dimclaimeligiblekey = e.dimclaimeligiblekey
  JOIN dim_discount_method dm ON f.dimdiscountmethodkey = dm.dimdiscountmethodkey
  JOIN dim_provider pr ON f.dimproviderkey = pr.dimproviderkey
  JOIN dim_service_type_category st ON f.dimservicetypecategorykey = st.dimservicetypecategorykey
  JOIN dim_network n ON f.dimnetworkkey = n.dimnetworkkey
  JOIN dim_product p ON f.dimproductkey = p.dimproductkey
  JOIN dim_claim_type ct ON f.dimclaimtypekey = ct.dimclaimtypekey
  JOIN dim_claim_status cs ON f.dimclaimstatuskey = cs.dimclaimstatuskey
  JOIN params ON TRUE
  WHERE e.claim_eligible = 'Eligible'
    AND d.date_day BETWEEN CAST(params.as_of - INTERVAL 120 DAY AS DATE) AND params.as_of
)"""


# DuckDB expressions for the default parameters of the backfill and restatement SQL.
FIRST_OF_LATEST_MONTH_SQL = f"CAST(date_trunc('month', {LATEST_RECEIVED_DAY_SQL}) AS DATE)"
DEFAULT_FIRST_CUTOFF_SQL = f"CAST(CAST({LATEST_RECEIVED_DAY_SQL} AS DATE) + INTERVAL 1 DAY AS TIMESTAMP)"
DEFAULT_SECOND_CUTOFF_SQL = f"CAST(CAST({LATEST_RECEIVED_DAY_SQL} AS DATE) + INTERVAL 31 DAY AS TIMESTAMP)"
