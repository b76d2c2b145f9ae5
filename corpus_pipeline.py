"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes ``(spark, docs, location)`` and returns what the next one reads. All but
the last return the columns of ``documents``. ``run`` writes every stage's result to the
shared checkpoint folder and reads it again, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volumewatch.llm import line_dedup, packing, quality_classifier, simhash_dedup, suffix_dedup
from volumewatch.llm.tables import read_table
from volumewatch.session import checkpoint_dir


def _like(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """``changed`` with the columns of ``docs``, and its character counts brought up to date."""
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects; learns from all labels that match."""
    model = quality_classifier.train_quality_model(docs, read_table(spark, location, "labels"))
    return quality_classifier.score_quality(docs, model).where("predicted = 1").select(docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Remove lines that ten or more documents share, such as menus and notices."""
    return _like(docs, line_dedup.drop_repeated_lines(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Keep one document, the one with the smallest doc_id, of every near-duplicate group."""
    return simhash_dedup.drop_near_duplicates(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Remove passages of 400 bytes or more that occur anywhere else."""
    return _like(docs, suffix_dedup.drop_repeated_passages(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 2048 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("line dedup", drop_shared_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("suffix-array dedup", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """Apply all stages to the documents in ``location``; returns the packed sequences."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, location, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, location).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
