"""Declared schemas of the claims warehouse and the crawler's fetch log.

Every table is read with an explicit schema, so a drifted or mistyped file fails
at read time instead of silently changing a report.
"""

from __future__ import annotations

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
TS = T.TimestampType()
MONEY = T.DecimalType(18, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


FACT_CLAIM = _struct(
    ("claim_id", LONG),
    ("dimdatereceivedkey", LONG),
    ("dimclientkey", LONG),
    ("dimclaimeligiblekey", LONG),
    ("dimdiscountmethodkey", LONG),
    ("dimproviderkey", LONG),
    ("dimservicetypecategorykey", LONG),
    ("dimnetworkkey", LONG),
    ("dimproductkey", LONG),
    ("dimclaimtypekey", LONG),
    ("dimclaimstatuskey", LONG),
    ("claim_count", LONG),
    ("cm_allowed", MONEY),
    ("loaded_at", TS),
)

DIM_DATE = _struct(
    ("dimdatekey", LONG),
    ("date_day", T.DateType()),
    ("date_month_id", INT),
    ("date_week_id", INT),
    ("day_name", STR),
)

DIM_CLIENT = _struct(
    ("dimclientkey", LONG),
    ("client_code", STR),
    ("client_name", STR),
    ("client_parent_name_short", STR),
    ("created_at", TS),
)

DIM_PROVIDER = _struct(
    ("dimproviderkey", LONG),
    ("provider_code", STR),
    ("provider_name", STR),
    ("provider_state", STR),
)

DIM_CLAIM_ELIGIBLE = _struct(("dimclaimeligiblekey", LONG), ("claim_eligible", STR))
DIM_PRODUCT = _struct(("dimproductkey", LONG), ("product", STR), ("product_code", STR))
DIM_DISCOUNT_METHOD = _struct(("dimdiscountmethodkey", LONG), ("discount_method", STR))
DIM_SERVICE_TYPE_CATEGORY = _struct(
    ("dimservicetypecategorykey", LONG), ("service_type_category", STR)
)
DIM_NETWORK = _struct(("dimnetworkkey", LONG), ("network_name", STR))
DIM_CLAIM_TYPE = _struct(("dimclaimtypekey", LONG), ("claim_type", STR))
DIM_CLAIM_STATUS = _struct(("dimclaimstatuskey", LONG), ("claim_status", STR))

HTTP_RESPONSES = _struct(
    ("response_id", LONG),
    ("url", STR),
    ("requested_at", TS),
    ("status", INT),
    ("content_type", STR),
    ("body", T.BinaryType()),
    ("error", STR),
)

# Table name -> declared schema, for every table the warehouse reader knows.
WAREHOUSE_TABLES: dict[str, T.StructType] = {
    "fact_claim": FACT_CLAIM,
    "dim_date": DIM_DATE,
    "dim_client": DIM_CLIENT,
    "dim_provider": DIM_PROVIDER,
    "dim_claim_eligible": DIM_CLAIM_ELIGIBLE,
    "dim_product": DIM_PRODUCT,
    "dim_discount_method": DIM_DISCOUNT_METHOD,
    "dim_service_type_category": DIM_SERVICE_TYPE_CATEGORY,
    "dim_network": DIM_NETWORK,
    "dim_claim_type": DIM_CLAIM_TYPE,
    "dim_claim_status": DIM_CLAIM_STATUS,
}

FETCH_LOG_TABLE = "http_responses"

# Fact column that references each dimension, and the dimension's own key column.
# The date dimension is the only one whose key has a different name on the fact.
DIMENSION_KEYS: dict[str, tuple[str, str]] = {
    "dim_date": ("dimdatereceivedkey", "dimdatekey"),
    "dim_client": ("dimclientkey", "dimclientkey"),
    "dim_claim_eligible": ("dimclaimeligiblekey", "dimclaimeligiblekey"),
    "dim_discount_method": ("dimdiscountmethodkey", "dimdiscountmethodkey"),
    "dim_provider": ("dimproviderkey", "dimproviderkey"),
    "dim_service_type_category": ("dimservicetypecategorykey", "dimservicetypecategorykey"),
    "dim_network": ("dimnetworkkey", "dimnetworkkey"),
    "dim_product": ("dimproductkey", "dimproductkey"),
    "dim_claim_type": ("dimclaimtypekey", "dimclaimtypekey"),
    "dim_claim_status": ("dimclaimstatuskey", "dimclaimstatuskey"),
}

# Report schemas, used to read a written report back even when a sheet is empty.
MONTHLY_REPORT = _struct(
    ("sheet", STR),
    ("client", STR),
    ("product", STR),
    ("month_id", INT),
    ("claims", LONG),
    ("charges", T.DoubleType()),
    ("claims_prev", LONG),
    ("charges_prev", T.DoubleType()),
    ("diff_claims", LONG),
    ("diff_charges", T.DoubleType()),
    ("claims_mtd", T.DoubleType()),
    ("charges_mtd", T.DoubleType()),
    ("pdiff_claims", T.DoubleType()),
    ("pdiff_charges", T.DoubleType()),
)

DAILY_REPORT = _struct(
    ("sheet", STR),
    ("client", STR),
    ("product", STR),
    ("product_group", STR),
    ("month_id", INT),
    ("week_id", INT),
    ("date_day", T.DateType()),
    ("claims", LONG),
    ("charges", T.DoubleType()),
    ("claims_prev", LONG),
    ("charges_prev", T.DoubleType()),
    ("diff_claims", LONG),
    ("diff_charges", T.DoubleType()),
    ("claims_mtd", T.DoubleType()),
    ("charges_mtd", T.DoubleType()),
    ("pdiff_claims", T.DoubleType()),
    ("pdiff_charges", T.DoubleType()),
)
