"""Joins of the claim fact table to its ten dimensions.

Two shapes are offered:

* ``conformed_lines`` is the literal star join: one output row per combination of a
  fact row and matching dimension rows, so a dimension key present twice yields the
  line twice. Analysts read it; the reports do not need its row multiplication.
* ``weighted_lines`` gives each fact row once, with a ``weight`` equal to the number
  of rows the literal star join would produce for it. Summing ``value * weight`` is
  exactly the sum over the literal join, but a hot or repeated dimension key can no
  longer explode the row count before the aggregation. Dimensions that supply no
  column are reduced to ``key -> copies`` tables; dimensions that supply a column are
  reduced to ``key, column -> copies``.

A NULL key or a key with no dimension row drops the fact row in both shapes (inner
joins). Spark chooses each join by the bytes of the dimension: it broadcasts small ones,
and where it shuffles, adaptive execution splits a skewed partition (one client may hold
a third of all lines) at run time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from volumewatch.schemas import DIMENSION_KEYS
from volumewatch.sources.warehouse import Warehouse

# Dimension attributes carried by the conformed lines, under their report names.
CONFORMED_ATTRIBUTES: dict[str, dict[str, str]] = {
    "dim_date": {"date_day": "date_day", "month_id": "date_month_id", "week_id": "date_week_id"},
    "dim_client": {"client": "client_parent_name_short"},
    "dim_product": {"product": "product"},
    "dim_claim_eligible": {"claim_eligible": "claim_eligible"},
    "dim_provider": {"provider_code": "provider_code"},
    "dim_network": {"network_name": "network_name"},
    "dim_claim_type": {"claim_type": "claim_type"},
    "dim_claim_status": {"claim_status": "claim_status"},
}

CONFORMED_COLUMNS = (
    "claim_id",
    "loaded_at",
    "date_day",
    "month_id",
    "week_id",
    "client",
    "product",
    "claim_eligible",
    "provider_code",
    "network_name",
    "claim_type",
    "claim_status",
    "claim_count",
    "allowed",
)

# The dimensions that only filter and multiply the weighted lines.
WEIGHT_ONLY_DIMENSIONS = (
    "dim_discount_method",
    "dim_provider",
    "dim_service_type_category",
    "dim_network",
    "dim_claim_type",
    "dim_claim_status",
)


def _join_dimension(wh: Warehouse, fact: DataFrame, name: str, columns: dict[str, str]) -> DataFrame:
    fact_key, dim_key = DIMENSION_KEYS[name]
    side = wh.dim(name).select(
        F.col(dim_key).alias(fact_key), *[F.col(src).alias(dst) for dst, src in columns.items()]
    )
    return fact.join(side, fact_key, "inner")


def conformed_lines(wh: Warehouse) -> DataFrame:
    """Claim lines inner-joined to all ten dimensions, a multiset with no key."""
    joined = wh.fact_claim.select(
        "claim_id",
        "loaded_at",
        "claim_count",
        F.col("cm_allowed").alias("allowed"),
        *[fact_key for fact_key, _ in DIMENSION_KEYS.values()],
    )
    for name in DIMENSION_KEYS:
        joined = _join_dimension(wh, joined, name, CONFORMED_ATTRIBUTES.get(name, {}))
    return joined.select(*CONFORMED_COLUMNS)


def _copies(dim: DataFrame, key: str, columns: dict[str, Column], where: Column | None) -> DataFrame:
    """``key, columns -> copies``: how many rows of the dimension carry each value."""
    if where is not None:
        dim = dim.where(where)
    return (
        dim.where(F.col(key).isNotNull())
        .groupBy(F.col(key), *[c.alias(n) for n, c in columns.items()])
        .agg(F.count(F.lit(1)).alias("copies"))
    )


def date_key_bounds(calendar: DataFrame) -> tuple[int | None, int | None]:
    """Least and greatest date key of a (filtered) calendar, read with one tiny job."""
    row = calendar.agg(F.min("dimdatekey").alias("lo"), F.max("dimdatekey").alias("hi")).first()
    return row["lo"], row["hi"]


def exact_eligible(claim_eligible: Column) -> Column:
    """Eligibility as the reports test it: exactly 'Eligible'."""
    return claim_eligible == F.lit("Eligible")


# The dimensions that can outgrow a broadcast.
LARGE_DIMENSIONS = ("dim_client", "dim_provider")


def weighted_lines(
    wh: Warehouse,
    *,
    eligible: Callable[[Column], Column] | None = exact_eligible,
    date_from: dt.date | None = None,
    date_to: dt.date | None = None,
    client: Callable[[Column], Column] | None = None,
    product: Callable[[Column], Column] | None = None,
    with_week: bool = False,
    with_loaded_at: bool = False,
    attributes: dict[str, str] | None = None,
    spread: int = 1,
) -> DataFrame:
    """The joined claim lines with pre-weighted measures.

    Output: ``date_day, month_id[, week_id], client, product[, loaded_at][, attributes],
    claims_w, charges_w, lines_w`` where ``claims_w`` is ``claim_count * weight``,
    ``charges_w`` is ``allowed * weight`` (exact decimal) and ``lines_w`` is
    ``weight``, the number of rows the literal star join yields for a fact row.
    Summing them over any grouping of the output columns equals summing over the
    literal join.

    ``eligible`` filters on ``claim_eligible`` before the join (None keeps every
    line that joins). ``date_from``/``date_to`` restrict the received day, both ends
    inclusive; the matching date-key range is also pushed into the fact scan so
    Parquet row groups outside it are skipped. ``client`` and ``product`` optionally
    transform the series columns (to fold spellings). ``attributes`` names one further
    column to carry for each dimension in it. ``spread`` cuts the lines of each client and
    each provider into so many groups, which are joined apart: for streams, where Spark
    does not split a skewed join itself.
    """
    fact = wh.fact_claim
    calendar = wh.dim("dim_date")
    if date_from is not None:
        calendar = calendar.where(F.col("date_day") >= F.lit(date_from))
    if date_to is not None:
        calendar = calendar.where(F.col("date_day") <= F.lit(date_to))
    if date_from is not None or date_to is not None:
        lo, hi = date_key_bounds(calendar)
        if lo is None:
            fact = fact.where(F.lit(False))
        else:
            fact = fact.where(F.col("dimdatereceivedkey").between(lo, hi))
    date_columns = {"date_day": F.col("date_day"), "month_id": F.col("date_month_id")}
    if with_week:
        date_columns["week_id"] = F.col("date_week_id")
    client_col = F.col("client_parent_name_short")
    product_col = F.col("product")
    dims: list[tuple[str, dict[str, Column], Column | None]] = [
        ("dim_date", date_columns, None),
        (
            "dim_claim_eligible",
            {},
            None if eligible is None else F.coalesce(eligible(F.col("claim_eligible")), F.lit(False)),
        ),
        ("dim_product", {"product": product(product_col) if product else product_col}, None),
    ]
    dims.append(("dim_client", {"client": client(client_col) if client else client_col}, None))
    dims += [(name, {}, None) for name in WEIGHT_ONLY_DIMENSIONS]
    attributes = attributes or {}

    keep = ["claim_count", F.col("cm_allowed").alias("allowed")]
    if with_loaded_at:
        keep.append("loaded_at")
    if spread > 1:
        keep.append(F.pmod(F.xxhash64(*fact.columns), F.lit(spread)).cast("int").alias("_group"))
    lines = fact.select(*keep, *[fact_key for fact_key, _ in DIMENSION_KEYS.values()])
    weight = F.lit(1).cast("bigint")
    for step, (name, columns, where) in enumerate(dims):
        fact_key, dim_key = DIMENSION_KEYS[name]
        if name in attributes:
            columns = columns | {attributes[name]: F.col(attributes[name])}
        # The window itself is enforced by joining the filtered calendar; the key
        # range pushed into the fact scan above only skips row groups.
        copies = _copies(calendar if name == "dim_date" else wh.dim(name), dim_key, columns, where)
        copies = copies.withColumnsRenamed({dim_key: fact_key, "copies": f"_copies{step}"})
        keys = [fact_key]
        if spread > 1 and name in LARGE_DIMENSIONS:
            copies = copies.withColumn("_group", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))))
            keys.append("_group")
        lines = lines.join(copies, keys, "inner")
        weight = weight * F.col(f"_copies{step}")

    return lines.select(
        *[c for c in ("date_day", "month_id", "week_id") if c != "week_id" or with_week],
        "client",
        "product",
        *(["loaded_at"] if with_loaded_at else []),
        *attributes.values(),
        (F.col("claim_count") * weight).alias("claims_w"),
        (F.col("allowed") * weight.cast("decimal(20,0)")).alias("charges_w"),
        weight.alias("lines_w"),
    )


def weighted_sums(weighted: DataFrame, keys: list[str]) -> DataFrame:
    """Claims, charges and line counts per key, exactly as over the literal star join.

    ``charges`` stays decimal here so differences are exact; callers cast to double
    once, at the output.
    """
    return weighted.groupBy(*keys).agg(
        F.sum("claims_w").cast("bigint").alias("claims"),
        F.sum("charges_w").cast("decimal(38,2)").alias("charges"),
        F.sum("lines_w").cast("bigint").alias("lines"),
    )
