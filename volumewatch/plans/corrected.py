"""Monthly totals that count each claim line once, beside the totals the reports show.

A claim line that is delivered again counts again in every report. Here only its latest
delivery counts, and each run takes back what earlier ones added for the lines it brings
again. A run writes just its changes to the totals, a few rows for each series and month it
touches; the totals are the sum of all changes. So the work of a run depends on what was
delivered, not on the size of the table, and a stopped run leaves no change behind.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from volumewatch.functions.dates import utc
from volumewatch.operators import star
from volumewatch.plans.totals import MONTHLY_TOTALS_SQL, TOTALS_KEYS, load_cutoffs, store_root_for
from volumewatch.sources.store import KeyedStore
from volumewatch.sources.warehouse import Warehouse, scan_tables

# Sums of amounts, and how many amounts they are made of: a sum of none is NULL.
_AMOUNTS = {"claims_reported": "bigint", "charges_reported": "decimal(38,2)", "claims": "bigint", "charges": "decimal(38,2)"}
_COUNTS = ["rows_reported", "lines", *[f"n_{name}" for name in _AMOUNTS]]
_RUNS = T.StructType([T.StructField("folder", T.StringType()), T.StructField("cutoff", T.StringType())])


def current_lines(lines: DataFrame) -> DataFrame:
    """The latest delivery of each claim line; rows equal in every column count as one.

    The latest load times are found by an aggregation that is combined in each task, so
    a claim id that repeats very often is no large group anywhere.
    """
    latest = lines.groupBy("claim_id").agg(F.max("loaded_at").alias("loaded_at"))
    return lines.join(latest, ["claim_id", "loaded_at"], "left_semi").distinct()


def _totals(wh: Warehouse, amounts: tuple[Column, Column], names: tuple[str, str], count: str, sign: int = 1) -> DataFrame:
    """Changes to the totals by the claim lines of ``wh``; columns that don't change are 0."""
    sums = dict(zip(names, amounts, strict=True))
    measured = {
        **{name: F.coalesce(F.sum(value), F.lit(0)) * sign for name, value in sums.items()},
        **{f"n_{name}": F.count(value) * sign for name, value in sums.items()},
        count: F.count(F.lit(1)) * sign,
    }
    kinds = _AMOUNTS | dict.fromkeys(_COUNTS, "bigint")
    changes = star.weighted_lines(wh).groupBy(*TOTALS_KEYS).agg(*[value.alias(name) for name, value in measured.items()])
    return changes.select(
        *TOTALS_KEYS, *[(F.col(n) if n in measured else F.lit(0)).cast(kind).alias(n) for n, kind in kinds.items()]
    )


def changes_between(wh: Warehouse, previous: dt.datetime | None, cutoff: dt.datetime) -> DataFrame:
    """What the lines loaded after ``previous`` and by ``cutoff`` change in the totals."""
    by_cutoff = wh.fact_claim.where(F.col("loaded_at") <= utc(cutoff))
    reported = (F.col("claims_w"), F.col("charges_w")), ("claims_reported", "charges_reported"), "rows_reported"
    # A current line counts once, however many dimension rows repeat its keys.
    once = F.expr("claims_w div lines_w"), (F.col("charges_w") / F.col("lines_w")).cast("decimal(38,2)")
    corrected = once, ("claims", "charges"), "lines"
    if previous is None:
        fresh, after, parts = by_cutoff, by_cutoff, []
    else:
        fresh = by_cutoff.where(F.col("loaded_at") > utc(previous))
        after = by_cutoff.join(fresh.select("claim_id").distinct(), "claim_id", "left_semi")
        before = after.where(F.col("loaded_at") <= utc(previous))
        parts = [_totals(wh.with_fact(current_lines(before)), *corrected, sign=-1)]
    parts += [_totals(wh.with_fact(fresh), *reported), _totals(wh.with_fact(current_lines(after)), *corrected)]
    changes = parts[0]
    for part in parts[1:]:
        changes = changes.unionByName(part)
    return _summed(changes)


def _summed(changes: DataFrame) -> DataFrame:
    kinds = _AMOUNTS | dict.fromkeys(_COUNTS, "bigint")
    return changes.groupBy(*TOTALS_KEYS).agg(*[F.sum(n).cast(kind).alias(n) for n, kind in kinds.items()])


def _runs(spark: SparkSession, root: str) -> KeyedStore:
    return KeyedStore(spark, f"{root.rstrip('/')}/runs", _RUNS, ["folder"])


def add_lines(wh: Warehouse, root: str, cutoff: dt.datetime) -> None:
    """Bring the totals in ``root`` up to ``cutoff``; one that they have reached changes nothing."""
    spark = wh.fact_claim.sparkSession
    runs = _runs(spark, root)
    reached = runs.head().token
    previous = dt.datetime.fromisoformat(reached) if reached else None
    if previous is not None and cutoff <= previous:
        return
    folder = f"{root.rstrip('/')}/changes-{uuid.uuid4().hex}"
    changes_between(wh, previous, cutoff).write.parquet(folder)
    runs.replace_rows(spark.createDataFrame([(folder, cutoff.isoformat())], _RUNS), cutoff.isoformat())


def stored_totals(spark: SparkSession, root: str) -> DataFrame:
    """The totals as all finished runs left them."""
    folders = [r["folder"] for r in _runs(spark, root).read().collect()]
    amounts = [F.when(F.col(f"n_{name}") > 0, F.col(name)).alias(name) for name in _AMOUNTS]
    if not folders:
        fields = ", ".join(f"{n} {kind}" for n, kind in (_AMOUNTS | {"lines": "bigint"}).items())
        return spark.createDataFrame([], f"client string, product string, month_id int, {fields}")
    totals = _summed(spark.read.parquet(*folders)).where("rows_reported > 0")
    return totals.select(*TOTALS_KEYS, *amounts, "lines")


def corrected_monthly_totals(spark: SparkSession, location: str, runs: int = 1, state: str | None = None) -> DataFrame:
    """All-time monthly totals per client and product, as reported and counting each line once.

    Brings the stored totals up to the latest load, in ``runs`` runs. ``state`` is the folder
    that keeps them across sessions."""
    wh = scan_tables(spark, location)
    root = state or store_root_for(spark, "corrected_totals", location)
    for cutoff in load_cutoffs(wh, runs):
        add_lines(wh, root, cutoff)
    money = {c: F.col(c).cast("double") for c in ("charges_reported", "charges")}
    return stored_totals(spark, root).withColumns(money)


# Reference SQL (DuckDB): reported totals over all lines, corrected ones over current lines,
# each counted once for every client, product and month it leads to.
CORRECTED_MONTHLY_TOTALS_SQL = f"""
WITH reported AS ({MONTHLY_TOTALS_SQL}),
current_lines AS (
  SELECT row_number() OVER () AS line, * FROM (
    SELECT DISTINCT * FROM fact_claim f
    WHERE loaded_at = (SELECT max(loaded_at) FROM fact_claim l WHERE l.claim_id = f.claim_id))
),
counted AS (
  SELECT DISTINCT f.line, f.claim_count, f.cm_allowed, c.client_parent_name_short AS client, p.product,
         d.date_month_id AS month_id
  FROM current_lines f
  {MONTHLY_TOTALS_SQL.split("FROM fact_claim f")[1].split("GROUP BY")[0]}
),
corrected AS (
  SELECT client, product, month_id, CAST(sum(claim_count) AS BIGINT) AS claims,
         CAST(sum(cm_allowed) AS DOUBLE) AS charges, CAST(count(*) AS BIGINT) AS lines
  FROM counted GROUP BY 1, 2, 3
)
SELECT r.client, r.product, r.month_id, r.claims AS claims_reported, r.charges AS charges_reported,
       c.claims, c.charges, coalesce(c.lines, 0) AS lines
FROM reported r LEFT JOIN corrected c
  ON r.client IS NOT DISTINCT FROM c.client AND r.product IS NOT DISTINCT FROM c.product
 AND r.month_id IS NOT DISTINCT FROM c.month_id"""
