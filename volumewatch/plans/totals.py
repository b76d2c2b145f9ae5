"""All-time monthly totals per client parent and product, kept current by merging in
each run's newly loaded claim lines.

Each run takes a load cutoff and merges the lines loaded after the previous run's
cutoff and at most its own. A late line adds to its own month's row. Totals are
exact (decimal) in the store, so the result does not depend on how loads are
split among runs; a stopped run is redone from the last committed version.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from volumewatch.functions.dates import utc
from volumewatch.operators import star
from volumewatch.session import checkpoint_dir
from volumewatch.sources.store import Commit, KeyedStore
from volumewatch.sources.warehouse import Warehouse, scan_tables

TOTALS_KEYS = ["client", "product", "month_id"]
TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("client", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("month_id", T.IntegerType()),
        T.StructField("claims", T.LongType()),
        T.StructField("charges", T.DecimalType(38, 2)),
        T.StructField("lines", T.LongType()),
    ]
)
SUMMED = ["claims", "charges", "lines"]


def totals_store(spark: SparkSession, root: str) -> KeyedStore:
    return KeyedStore(spark, root, TOTALS_SCHEMA, TOTALS_KEYS)


def monthly_totals_of(lines: DataFrame) -> DataFrame:
    """Monthly totals of weighted, eligible lines, with no date window."""
    return star.weighted_sums(lines, TOTALS_KEYS)


def upsert_monthly_totals(wh: Warehouse, store: KeyedStore, cutoff) -> Commit:
    """Merge the lines loaded after the store's last cutoff and at most ``cutoff``.

    A cutoff at or before the stored one is already merged; the run does nothing.
    """
    cutoff = cutoff if isinstance(cutoff, dt.datetime) else dt.datetime.fromisoformat(str(cutoff))
    head = store.head()
    loaded = F.col("loaded_at") <= utc(cutoff)
    if head.token is not None:
        previous = dt.datetime.fromisoformat(head.token)
        if cutoff <= previous:
            return head
        loaded = loaded & (F.col("loaded_at") > utc(previous))
    fresh = wh.with_fact(wh.fact_claim.where(loaded))
    delta = monthly_totals_of(star.weighted_lines(fresh))
    return store.add_rows(delta, SUMMED, cutoff.isoformat(), base=head)


def stored_totals(store: KeyedStore) -> DataFrame:
    """The stored totals with charges as double."""
    return store.read().withColumn("charges", F.col("charges").cast("double"))


def store_root_for(spark: SparkSession, job: str, location: str) -> str:
    """A folder for a job's state under the session's shared checkpoint folder."""
    digest = hashlib.sha1(location.encode("utf-8")).hexdigest()[:12]
    return f"{checkpoint_dir(spark).rstrip('/')}/volumewatch/{job}/{digest}"


def load_cutoffs(wh: Warehouse, runs: int) -> list[dt.datetime]:
    """``runs`` cutoffs splitting the load period evenly, the last at the latest load."""
    loaded = F.unix_micros(F.col("loaded_at").cast("timestamp"))
    row = wh.fact_claim.agg(F.min(loaded).alias("first"), F.max(loaded).alias("last")).first()
    if row["first"] is None:
        return []
    first, last = (dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=row[c]) for c in ("first", "last"))
    return [first + (last - first) / runs * i for i in range(1, runs)] + [last]


def monthly_totals_upsert(spark: SparkSession, location: str, runs: int = 1, state: str | None = None) -> DataFrame:
    """Bring a stored all-time monthly totals table up to the latest load, in
    ``runs`` merges, and return it: one row per client, product and month with
    claims, charges and the number of joined lines. ``state`` is the folder that keeps
    the table across sessions."""
    wh = scan_tables(spark, location)
    store = totals_store(spark, state or store_root_for(spark, "monthly_totals", location))
    for cutoff in load_cutoffs(wh, runs):
        upsert_monthly_totals(wh, store, cutoff)
    return stored_totals(store)


# Reference SQL (DuckDB): one batch over all claim lines, eligible, no date window.
MONTHLY_TOTALS_SQL = """
SELECT c.client_parent_name_short AS client, p.product, d.date_month_id AS month_id,
       CAST(sum(f.claim_count) AS BIGINT) AS claims, CAST(sum(f.cm_allowed) AS DOUBLE) AS charges,
       CAST(count(*) AS BIGINT) AS lines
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
WHERE e.claim_eligible = 'Eligible'
GROUP BY 1, 2, 3"""
