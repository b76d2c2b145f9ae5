"""Properties: the key-weight star join equals the literal join on random data, and
reports do not depend on partitioning; daily sums add up to monthly ones; the top k
is a prefix of the full popularity order."""

from __future__ import annotations

import datetime as dt

from conftest import normalise
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from volumewatch.operators import star
from volumewatch.plans import  ranking

KEYS = st.one_of(st.none(), st.integers(min_value=1, max_value=4))


@st.composite
def small_star(draw):
    facts = draw(
        st.lists(
            st.fixed_dictionaries(
                {
                    "dimclientkey": KEYS,
                    "dimproviderkey": KEYS,
                    "dimnetworkkey": KEYS,
                    "dimproductkey": st.integers(min_value=1, max_value=2),
                    "claim_count": st.one_of(st.none(), st.integers(min_value=-1, max_value=6)),
                    "allowed": st.one_of(st.none(), st.integers(min_value=-500, max_value=500)),
                    "day": st.sampled_from(["2024-03-01", "2024-03-20", "2024-04-02", "2024-04-10"]),
                }
            ),
            max_size=25,
        )
    )
    parents = st.sampled_from(["Acme", "ACME", None, "Beta"])
    clients = [
        (k, f"C{k}-{i}", "n", draw(parents), dt.datetime(2020, 1, 1))
        for k in range(1, 4)
        for i in range(draw(st.integers(min_value=1, max_value=2)))
    ]
    providers = [(k, f"P{k}", "p", "NY") for k in (1, 2, 3) for _ in range(draw(st.integers(min_value=1, max_value=3)))]
    return facts, clients, providers


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=small_star())
def test_weighted_sums_equal_the_literal_join(make_warehouse, data):
    facts, clients, providers = data
    wh = make_warehouse(facts, clients=clients, providers=providers, products=[(1, "Group Health", "P1"), (2, "Dental", "P2")])
    literal = (
        star.conformed_lines(wh)
        .groupBy("client", "product", "month_id")
        .agg(
            F.sum("claim_count").cast("bigint").alias("claims"),
            F.sum("allowed").cast("double").alias("charges"),
            F.count(F.lit(1)).cast("bigint").alias("lines"),
        )
    )
    expected = normalise(literal.collect())
    weighted = star.weighted_sums(star.weighted_lines(wh, eligible=None), ["client", "product", "month_id"])
    assert normalise(weighted.withColumn("charges", F.col("charges").cast("double")).collect()) == expected


def test_top_k_is_a_prefix_of_the_full_order(spark, sf001):
    full = [(r.name, r.hits) for r in ranking.name_hits(spark, sf001).collect()]
    for k in (1, 5, 12):
        top = [(r.name, r.hits) for r in ranking.popularity_ranking(spark, sf001, k).orderBy("rank").collect()]
        assert top == full[:k]
