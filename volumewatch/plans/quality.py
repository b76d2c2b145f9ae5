"""Data-quality reports on the claims star: what the star join drops, multiplies or
counts twice. They explain differences between the reports and raw line counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volumewatch.functions.products import fold
from volumewatch.operators import star
from volumewatch.schemas import DIMENSION_KEYS, FACT_CLAIM
from volumewatch.sources.warehouse import scan_tables


def conformed_claim_lines(spark: SparkSession, location: str) -> DataFrame:
    """Claim lines joined to all ten dimensions, with the attributes the reports and
    analysts use. A NULL or unmatched key drops the line; a repeated dimension key
    repeats it."""
    return star.conformed_lines(scan_tables(spark, location))


def dropped_claims_audit(spark: SparkSession, location: str) -> DataFrame:
    """Per dimension, the fact rows the star join drops for a NULL key and for a key
    with no dimension row; each dimension is judged on its own.

    One scan of the fact's key columns: each key is left-joined to the distinct keys
    of its dimension and all counts come out of a single aggregate, unpivoted to one
    row per dimension.
    """
    wh = scan_tables(spark, location)
    joined = wh.fact_claim.select(*[fact_key for fact_key, _ in DIMENSION_KEYS.values()])
    counts = [F.count(F.lit(1)).alias("lines")]
    rows = []
    for i, (name, (fact_key, dim_key)) in enumerate(DIMENSION_KEYS.items()):
        known = wh.dim(name).where(F.col(dim_key).isNotNull()).select(F.col(dim_key).alias(fact_key)).distinct()
        joined = joined.join(known.withColumn(f"_known{i}", F.lit(True)), fact_key, "left")
        key = F.col(fact_key)
        counts.append(F.count_if(key.isNull()).alias(f"null{i}"))
        counts.append(F.count_if(key.isNotNull() & F.col(f"_known{i}").isNull()).alias(f"orphan{i}"))
        rows.append(
            F.struct(
                F.lit(name).alias("dimension"),
                F.col(f"null{i}").alias("null_keys"),
                F.col(f"orphan{i}").alias("orphan_keys"),
                F.col("lines").alias("lines"),
            )
        )
    return joined.agg(*counts).select(F.inline(F.array(*rows)))


def repeated_dimension_keys(spark: SparkSession, location: str) -> DataFrame:
    """Dimension keys present in two or more rows of their dimension, with the fact
    rows that carry them (each of which the star join repeats ``copies`` times).

    The fact's key column is semi-joined to the repeated keys before it is counted.
    """
    wh = scan_tables(spark, location)
    parts = []
    for name, (fact_key, dim_key) in DIMENSION_KEYS.items():
        repeated = (
            wh.dim(name)
            .where(F.col(dim_key).isNotNull())
            .groupBy(F.col(dim_key).alias("key_value"))
            .agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2)
        )
        keys = wh.fact_claim.select(F.col(fact_key).alias("key_value"))
        lines = (
            keys.join(repeated.select("key_value"), "key_value", "left_semi")
            .groupBy("key_value")
            .agg(F.count(F.lit(1)).alias("fact_lines"))
        )
        parts.append(
            repeated.join(lines, "key_value", "left").select(
                F.lit(name).alias("dimension"),
                "key_value",
                "copies",
                F.coalesce("fact_lines", F.lit(0)).cast("bigint").alias("fact_lines"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def repeated_claim_lines(spark: SparkSession, location: str) -> DataFrame:
    """Claim line ids delivered more than once, whether all copies are identical
    (NULLs equal), and the first and last load times.

    Copies are compared by two 64-bit hashes of the whole row, NULL positions included,
    so one hash aggregation decides it and no full row is shuffled or sorted.
    """
    fact = scan_tables(spark, location).fact_claim
    others = [c for c in FACT_CLAIM.fieldNames() if c != "claim_id"]
    absent = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in others])
    hashed = fact.select(
        "claim_id", "loaded_at", *[F.xxhash64(F.lit(i), absent, *others).alias(f"_hash{i}") for i in range(2)]
    )
    return (
        hashed.groupBy("claim_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            *[(F.min(f"_hash{i}") == F.max(f"_hash{i}")).alias(f"_same{i}") for i in range(2)],
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .where(F.col("copies") >= 2)
        .select(
            "claim_id",
            "copies",
            (F.col("_same0") & F.col("_same1")).alias("identical"),
            "first_loaded_at",
            "last_loaded_at",
        )
    )


# Reference SQL (DuckDB): the literal ten-way star join.
CONFORMED_CLAIM_LINES_SQL = """
SELECT f.claim_id, f.loaded_at, d.date_day, d.date_month_id AS month_id, d.date_week_id AS week_id,
       c.client_parent_name_short AS client, p.product, e.claim_eligible, pr.provider_code,
       n.network_name, ct.claim_type, cs.claim_status, f.claim_count, f.cm_allowed AS allowed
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
JOIN dim_claim_status cs ON f.dimclaimstatuskey = cs.dimclaimstatuskey"""

# Reference SQL (DuckDB): NULL and orphan keys per dimension.
DROPPED_CLAIMS_AUDIT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS dimension,
       CAST(count(*) FILTER (WHERE f.{fk} IS NULL) AS BIGINT) AS null_keys,
       CAST(count(*) FILTER (WHERE f.{fk} IS NOT NULL
            AND f.{fk} NOT IN (SELECT {dk} FROM {name} WHERE {dk} IS NOT NULL)) AS BIGINT) AS orphan_keys,
       CAST(count(*) AS BIGINT) AS lines
FROM fact_claim f"""
    for name, (fk, dk) in DIMENSION_KEYS.items()
)

# Reference SQL (DuckDB): repeated dimension keys and the fact rows carrying them.
REPEATED_DIMENSION_KEYS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS dimension, r.key_value, r.copies,
       CAST((SELECT count(*) FROM fact_claim f WHERE f.{fk} = r.key_value) AS BIGINT) AS fact_lines
FROM (SELECT {dk} AS key_value, CAST(count(*) AS BIGINT) AS copies FROM {name}
      WHERE {dk} IS NOT NULL GROUP BY {dk} HAVING count(*) >= 2) r"""
    for name, (fk, dk) in DIMENSION_KEYS.items()
)

# Reference SQL (DuckDB): claim ids delivered more than once.
REPEATED_CLAIM_LINES_SQL = """
SELECT claim_id, CAST(count(*) AS BIGINT) AS copies,
       count(DISTINCT (dimdatereceivedkey, dimclientkey, dimclaimeligiblekey, dimdiscountmethodkey,
                       dimproviderkey, dimservicetypecategorykey, dimnetworkkey, dimproductkey,
                       dimclaimtypekey, dimclaimstatuskey, claim_count, cm_allowed, loaded_at)) = 1
         AS identical,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM fact_claim GROUP BY claim_id HAVING count(*) >= 2"""


def load_delay_profile(spark: SparkSession, location: str) -> DataFrame:
    """Per received month, how many joined claim lines loaded within 7, 30 and 90
    days of their received day, later, or before it.

    Late lines restate past months and make the current month's run rate read low;
    this profile tells how much of a month is still to come. Lines are counted as the
    star join counts them (a repeated dimension key counts twice).
    """
    lines = star.weighted_lines(scan_tables(spark, location), eligible=None, with_loaded_at=True)
    delay = F.datediff(F.to_date("loaded_at"), F.col("date_day"))
    w = F.col("lines_w")

    def lines_where(cond):
        return F.coalesce(F.sum(F.when(cond, w)), F.lit(0)).cast("bigint")

    return lines.groupBy("month_id").agg(
        F.sum(w).cast("bigint").alias("lines"),
        lines_where(delay < 0).alias("loaded_before_received"),
        lines_where(delay.between(0, 7)).alias("within_7_days"),
        lines_where(delay.between(8, 30)).alias("within_30_days"),
        lines_where(delay.between(31, 90)).alias("within_90_days"),
        lines_where(delay > 90).alias("later"),
        F.max(delay).alias("max_delay_days"),
    )


def parent_spelling_variants(spark: SparkSession, location: str) -> DataFrame:
    """Client parent names that differ only in case or trailing blanks: one row per
    folded name with two or more spellings, its spellings and accounts.

    The exact monitor reports each spelling as its own series, the warehouse-collation
    monitor as one; this lists where the two disagree.
    """
    clients = scan_tables(spark, location).dim("dim_client").where(
        F.col("client_parent_name_short").isNotNull()
    )
    grouped = clients.groupBy(fold(F.col("client_parent_name_short")).alias("client_fold")).agg(
        F.array_sort(F.collect_set("client_parent_name_short")).alias("spellings"),
        F.count_distinct("dimclientkey").alias("accounts"),
    )
    return grouped.where(F.size("spellings") >= 2).select(
        "client_fold", F.size("spellings").alias("variants"), "spellings", "accounts"
    )


# Reference SQL (DuckDB): load delays per received month.
LOAD_DELAY_PROFILE_SQL = """
WITH lines AS (""" + CONFORMED_CLAIM_LINES_SQL + """),
d AS (SELECT month_id, CAST(loaded_at AS DATE) - date_day AS delay FROM lines)
SELECT month_id, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE delay < 0) AS BIGINT) AS loaded_before_received,
       CAST(count(*) FILTER (WHERE delay BETWEEN 0 AND 7) AS BIGINT) AS within_7_days,
       CAST(count(*) FILTER (WHERE delay BETWEEN 8 AND 30) AS BIGINT) AS within_30_days,
       CAST(count(*) FILTER (WHERE delay BETWEEN 31 AND 90) AS BIGINT) AS within_90_days,
       CAST(count(*) FILTER (WHERE delay > 90) AS BIGINT) AS later,
       CAST(max(delay) AS INTEGER) AS max_delay_days
FROM d GROUP BY month_id"""

# Reference SQL (DuckDB): parent spellings that fold together.
PARENT_SPELLING_VARIANTS_SQL = """
SELECT rtrim(lower(client_parent_name_short), ' ') AS client_fold,
       CAST(count(DISTINCT client_parent_name_short) AS INTEGER) AS variants,
       list_sort(list_distinct(list(client_parent_name_short))) AS spellings,
       CAST(count(DISTINCT dimclientkey) AS BIGINT) AS accounts
FROM dim_client WHERE client_parent_name_short IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT client_parent_name_short) >= 2"""
