"""Data-quality reports against reference SQL at sf0.01, and on built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import assert_same
from pyspark.sql import types as T

from volumewatch import schemas
from volumewatch.plans import quality

CASES = [
    (quality.conformed_claim_lines, quality.CONFORMED_CLAIM_LINES_SQL),
    (quality.dropped_claims_audit, quality.DROPPED_CLAIMS_AUDIT_SQL),
    (quality.repeated_dimension_keys, quality.REPEATED_DIMENSION_KEYS_SQL),
    (quality.repeated_claim_lines, quality.REPEATED_CLAIM_LINES_SQL),
    (quality.load_delay_profile, quality.LOAD_DELAY_PROFILE_SQL),
    (quality.parent_spelling_variants, quality.PARENT_SPELLING_VARIANTS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_reference_sql(spark, sf001, duck_sf001, fn, sql):
    assert_same(fn(spark, sf001), duck_sf001, sql)


def test_odd_copy_has_orphans_and_repeats(spark):
    import os

    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd copy of the tables")
    audit = {r.dimension: r for r in quality.dropped_claims_audit(spark, odd).collect()}
    assert len(audit) == 10
    assert audit["dim_date"].orphan_keys > 0
    assert len({r.lines for r in audit.values()}) == 1


@pytest.mark.parametrize("fn,sql", CASES[:4], ids=[f.__name__ for f, _ in CASES[:4]])
def test_shuffle_joins_give_the_same_rows(spark, sf001, duck_sf001, fn, sql):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert_same(fn(spark, sf001), duck_sf001, sql)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_copies_that_differ_only_in_where_a_null_stands(spark, tmp_path):
    names = schemas.FACT_CLAIM.fieldNames()
    loaded = dt.datetime(2025, 10, 1)

    def row(claim_id, **values):
        return tuple(({"claim_id": claim_id, "loaded_at": loaded} | values).get(n) for n in names)

    rows = [row(1, dimclientkey=7), row(1, dimproviderkey=7), row(2, dimclientkey=7), row(2, dimclientkey=7), row(3)]
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in schemas.FACT_CLAIM])
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/fact_claim.parquet")
    for name, dim in schemas.WAREHOUSE_TABLES.items():
        if name != "fact_claim":
            spark.createDataFrame([], dim).write.parquet(f"{tmp_path}/{name}.parquet")
    found = quality.repeated_claim_lines(spark, str(tmp_path)).collect()
    assert {(r.claim_id, r.copies, r.identical) for r in found} == {(1, 2, False), (2, 2, True)}
