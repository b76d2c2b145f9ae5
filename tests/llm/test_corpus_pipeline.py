"""The corpus pipeline on small tables with odd rows.

All texts are made up for the tests.
"""

from __future__ import annotations

import random
import tempfile

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from volumewatch.llm import simhash_dedup

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, own_id string"


def words(seed: int, count: int = 80) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randint(0, 999)}" for _ in range(count))


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", None, len(t or ""), "x") for i, t in rows], SCHEMA).repartition(3)


ROWS = [
    (1, words(1)),
    (2, words(1).upper()),  # a copy in capitals
    (3, words(3)),
    (3, words(3)),  # a repeated row
    (4, words(4)),
    (4, words(5)),  # another text under the same id
    (6, words(4)),  # a copy of one of them
    (7, None),
    (8, ""),
    (None, words(1)),  # a copy without an id
    (None, words(9)),
    (None, words(9)),
    (None, None),
]


def test_one_document_of_each_group_stays(spark):
    docs = table(spark, ROWS)
    kept = simhash_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    want = [(1, words(1)), (3, words(3)), (4, words(4)), (4, words(5)), (7, None), (None, words(9))]
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == sorted((i or 0, t or "") for i, t in want)


def test_texts_under_one_id_are_not_linked_by_it(spark, monkeypatch):
    prints = {b"three": 0b1, b"near three": 0b11, b"other": 0xFF << 40, b"near other": 0x1FF << 40}
    monkeypatch.setattr(simhash_dedup, "text_bits", lambda _: F.udf(lambda t: prints[bytes(t)], "bigint")(F.col("text").cast("binary")))
    docs = table(spark, [(3, "three"), (5, "near three"), (5, "other"), (8, "near other")])
    kept = simhash_dedup.drop_near_duplicates(docs)
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(3, "three"), (5, "other")]


def test_distinct_documents_all_stay(spark):
    docs = table(spark, [(i, words(i)) for i in range(20)])
    assert simhash_dedup.drop_near_duplicates(docs).count() == 20


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd rows", "no rows"])
def test_stages_keep_the_columns_and_every_token_is_packed(spark, rows):
    folder = tempfile.mkdtemp(prefix="corpus-")
    table(spark, rows).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int").write.parquet(f"{folder}/labels.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, folder).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
        assert docs.columns == columns
    packed = corpus_pipeline.run(spark, folder)
    # Nothing was labelled, so no document is rejected, and one row of each group is packed.
    assert docs.count() == packed.where("start = 0").count() == (6 if rows else 0)
