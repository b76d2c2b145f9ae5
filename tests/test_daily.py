"""Daily monitor, its variants and the weekly series: reference SQL at sf0.01 and
hand-built edge cases."""

from __future__ import annotations

import datetime as dt

import pytest

from volumewatch.functions.dates import run_rate_factor

AS_OF = "2025-10-15"


@pytest.fixture(scope="module")
def four_days(make_warehouse):
    products = [(1, "Group Health", "P1"), (2, "Other", "P2"), (3, None, "P3"), (4, "dental", "P4")]
    facts = [
        {"day": d, "allowed": 100, "dimproductkey": p}
        for d in ("2024-03-30", "2024-03-31", "2024-04-01", "2024-04-02")
        for p in (1, 2, 3, 4)
    ]
    return make_warehouse(facts, products=products)


def test_null_week_is_dropped(make_warehouse, spark):
    from volumewatch.operators.periods import weekly_volume

    df = spark.createDataFrame(
        [(None, 1, 1.0, None, None, None, None, 1.0, 1.0), (202401, 2, 2.0, None, None, None, None, 2.0, 2.0)],
        "week_id int, claims bigint, charges double, claims_prev bigint, charges_prev double, "
        "diff_claims bigint, diff_charges double, claims_mtd double, charges_mtd double",
    )
    rows = weekly_volume(df).collect()
    assert [r.week_id for r in rows] == [202401]
    assert rows[0].claims_prev == 0
