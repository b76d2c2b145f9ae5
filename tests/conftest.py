"""Shared fixtures: one local Spark session and the test warehouses.

The folder holding sf0.001, sf0.01 and sf0.1 comes from the TEST_DATA_DIR
environment variable.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

WAREHOUSE_TABLES = [
    "fact_claim",
    "dim_date",
    "dim_client",
    "dim_provider",
    "dim_claim_eligible",
    "dim_product",
    "dim_discount_method",
    "dim_service_type_category",
    "dim_network",
    "dim_claim_type",
    "dim_claim_status",
    "http_responses",
]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("volumewatch-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="vw-test-ckpt-"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def duck_sf001(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in WAREHOUSE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{sf001}/{name}.parquet'")
    return con


def normalise(rows, digits: int = 9):
    """Order-insensitive, float-tolerant form of a result for comparison."""

    def cell(x):
        if isinstance(x, float):
            return float(f"{x:.{digits}g}")
        if isinstance(x, (bytes, bytearray, memoryview)):
            return bytes(x)
        return x

    fixed = [tuple(cell(x) for x in r) for r in rows]
    return sorted(fixed, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(df, con, sql: str):
    """The DataFrame equals the DuckDB query: same columns and the same rows."""
    cur = con.execute(sql)
    expected = cur.fetchall()
    assert df.columns == [c[0] for c in cur.description]
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(expected)
    assert normalise(got) == normalise(expected)


def build_warehouse(spark, facts, clients=None, products=None, providers=None, first_day="2023-06-01", days=400):
    """A small warehouse built in memory for edge cases.

    ``facts`` are dicts with any of the fact columns; missing keys default to 1 (and
    the date key to the received day of ``day``). The calendar covers ``days`` days
    from ``first_day``; eligibility keys are 1 Eligible, 2 Ineligible, 3 eligible,
    4 NULL; products default to key 1 'Group Health'.
    """
    import datetime as dt
    from decimal import Decimal

    from volumewatch import schemas
    from volumewatch.sources.warehouse import Warehouse

    start = dt.date.fromisoformat(first_day)
    calendar = []
    for i in range(days):
        d = start + dt.timedelta(days=i)
        iso = d.isocalendar()
        calendar.append(
            (int(d.strftime("%Y%m%d")), d, d.year * 100 + d.month, iso[0] * 100 + iso[1], d.strftime("%A"))
        )
    fact_rows = []
    for n, f in enumerate(facts):
        day = dt.date.fromisoformat(f.get("day", "2024-04-10"))
        allowed = f.get("allowed")
        row = {
            "claim_id": f.get("claim_id", n + 1),
            "dimdatereceivedkey": f.get("dimdatereceivedkey", int(day.strftime("%Y%m%d"))),
            "dimclientkey": f.get("dimclientkey", 1),
            "dimclaimeligiblekey": f.get("dimclaimeligiblekey", 1),
            "dimdiscountmethodkey": f.get("dimdiscountmethodkey", 1),
            "dimproviderkey": f.get("dimproviderkey", 1),
            "dimservicetypecategorykey": f.get("dimservicetypecategorykey", 1),
            "dimnetworkkey": f.get("dimnetworkkey", 1),
            "dimproductkey": f.get("dimproductkey", 1),
            "dimclaimtypekey": f.get("dimclaimtypekey", 1),
            "dimclaimstatuskey": f.get("dimclaimstatuskey", 1),
            "claim_count": f.get("claim_count", 1),
            "cm_allowed": None if allowed is None else Decimal(str(allowed)),
            "loaded_at": dt.datetime.fromisoformat(f.get("loaded_at", "2024-04-14T00:00:00")),
        }
        fact_rows.append(tuple(row[c] for c in schemas.FACT_CLAIM.fieldNames()))
    clients = clients or [(1, "C1", "Client one", "Acme", dt.datetime(2020, 1, 1))]
    products = products or [(1, "Group Health", "P1")]
    providers = providers or [(1, "PR1", "Provider one", "NY")]
    dims = {
        "dim_date": spark.createDataFrame(calendar, schemas.DIM_DATE),
        "dim_client": spark.createDataFrame(clients, schemas.DIM_CLIENT),
        "dim_provider": spark.createDataFrame(providers, schemas.DIM_PROVIDER),
        "dim_claim_eligible": spark.createDataFrame(
            [(1, "Eligible"), (2, "Ineligible"), (3, "eligible"), (4, None), (5, "Eligible ")],
            schemas.DIM_CLAIM_ELIGIBLE,
        ),
        "dim_product": spark.createDataFrame(products, schemas.DIM_PRODUCT),
        "dim_discount_method": spark.createDataFrame([(1, "M1")], schemas.DIM_DISCOUNT_METHOD),
        "dim_service_type_category": spark.createDataFrame([(1, "S1")], schemas.DIM_SERVICE_TYPE_CATEGORY),
        "dim_network": spark.createDataFrame([(1, "N1")], schemas.DIM_NETWORK),
        "dim_claim_type": spark.createDataFrame([(1, "T1")], schemas.DIM_CLAIM_TYPE),
        "dim_claim_status": spark.createDataFrame([(1, "S1")], schemas.DIM_CLAIM_STATUS),
    }
    return Warehouse(spark.createDataFrame(fact_rows, schemas.FACT_CLAIM), dims)


@pytest.fixture(scope="session")
def make_warehouse(spark):
    def make(facts, **kwargs):
        return build_warehouse(spark, facts, **kwargs)

    return make
