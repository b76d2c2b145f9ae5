"""Draws documents that resemble a target collection, by importance resampling.

Words and short runs of words are hashed to buckets and counted, over all documents and
over all target texts. A bucket's gain is the log of how much more often the target uses
it. A document's weight is the mean gain of its features; the highest sums of weight and
Gumbel noise are a draw without replacement in proportion to exp(weight).

Texts stay bytes: one table lower-cases letters and blanks separators, ``split`` yields the
words, and a run of words continues the checksum of the run before it.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from volumewatch.llm.tables import read_table, settle
from volumewatch.operators.ranking import place_all

LONGEST_RUN = 1
BUCKETS = 10_000
LEAST_WORDS = 20
PERCENT = 10
SEED = 2024
SCALE = 1000  # gains, weights and scores are whole thousandths
_CHUNK = 2**20
# Digits, lower-case letters and all bytes beyond ASCII stay, capitals become small, the rest blank.
_PLAIN = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words_in_chunks(text: bytes | None) -> Iterator[list[bytes]]:
    """The words of a text, about a megabyte at a time."""
    plain = (text or b"").translate(_PLAIN)
    start = 0
    while start < len(plain):
        end = plain.find(b" ", start + _CHUNK)
        end = len(plain) if end < 0 else end
        yield plain[start:end].split()
        start = end


def feature_hashes(text: bytes | None, longest: int = LONGEST_RUN) -> Iterator[list[int]]:
    """CRC-32 of every run of 1 to ``longest`` words joined by a blank, in several lists."""
    last: list[bytes] = []
    for found in words_in_chunks(text):
        words = last + found
        hashes = list(map(zlib.crc32, words))
        yield hashes[len(last) :]
        for length in range(2, longest + 1):
            hashes = [zlib.crc32(b" " + word, run) for run, word in zip(hashes, words[length - 1 :], strict=False)]
            yield hashes[max(0, len(last) - length + 1) :]
        last = words[max(0, len(words) - longest + 1) :]


def bucket_counts(texts: DataFrame, longest: int = LONGEST_RUN, buckets: int = BUCKETS) -> np.ndarray:
    """How often the features of a one-column table of texts fall in each bucket.

    Each task sends one row for each bucket at most; only the totals reach the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, np.int64)
        for batch in batches:
            seen: Counter[int] = Counter()
            for text in batch.column(0):
                for hashes in feature_hashes(text.as_py(), longest):
                    seen.update(hashes)
                if len(seen) > _CHUNK:
                    _add(seen, totals)
            _add(seen, totals)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], names=["bucket", "n"])

    column = F.col(texts.columns[0]).cast("binary")
    counted = texts.select(column).mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    totals = np.zeros(buckets, np.int64)
    for row in counted.collect():
        totals[row["bucket"]] = row["n"]
    return totals


def _add(seen: Counter[int], totals: np.ndarray) -> None:
    """Add up a counter of feature hashes by bucket, and empty it."""
    hashes = np.fromiter(seen.keys(), np.int64, len(seen))
    np.add.at(totals, hashes % len(totals), np.fromiter(seen.values(), np.int64, len(seen)))
    seen.clear()


def bucket_gains(own: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of each bucket's share in the target to its share in the documents.

    Every bucket counts as seen once more than it was, so no share is zero.
    """
    ratio = (target + 1.0) * (own.sum() + float(len(own))) / ((own + 1.0) * (target.sum() + float(len(own))))
    return np.floor(SCALE * np.log(ratio)).astype(np.int64)


def weigh_documents(docs: DataFrame, gains: np.ndarray, longest: int = LONGEST_RUN) -> DataFrame:
    """``doc_id, n_words, n_features, weight``: the floored mean gain of each text's features."""
    sent = docs.sparkSession.sparkContext.broadcast(gains)

    @F.pandas_udf("n_words bigint, n_features bigint, weight bigint")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = features = total = 0
            for number, hashes in enumerate(feature_hashes(text, longest)):
                words += len(hashes) if number % longest == 0 else 0
                features += len(hashes)
                total += int(sent.value[np.array(hashes, np.int64) % len(sent.value)].sum())
            rows.append((words, features, total // features if features else 0))
        return pd.DataFrame(rows, columns=["n_words", "n_features", "weight"], dtype="int64")

    return docs.select("doc_id", weigh(F.col("text").cast("binary")).alias("found")).select("doc_id", "found.*")


def gumbel_noise(doc_id: Column, seed: int = SEED) -> Column:
    """Noise that depends on the id and the seed alone, so a draw can be repeated."""
    named = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(named.cast("binary"), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-SCALE * F.log(-F.log((drawn + 0.5) / float(2**32))))


def importance_ranks(
    docs: DataFrame,
    target: DataFrame,
    percent: int = PERCENT,
    least_words: int = LEAST_WORDS,
    longest: int = LONGEST_RUN,
    buckets: int = BUCKETS,
    seed: int = SEED,
) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score, rank`` for each row of ``docs``.

    Both tables have ``text``. Of the documents with at least ``least_words`` words,
    ``percent`` of a hundred are drawn and ranked from 1, best score first and ties to the
    smaller doc_id; the others have no rank. NULL and empty texts have no features and
    weigh 0. Repeated rows count and are drawn as often as they occur. An empty target
    gives all features that no document uses more than another the same gain. Other columns
    of both tables are ignored.
    """
    own = bucket_counts(docs.select("text"), longest, buckets)
    gains = bucket_gains(own, bucket_counts(target.select("text"), longest, buckets))
    score = F.col("weight") + gumbel_noise(F.col("doc_id"), seed)
    # Written once: counting, sorting and numbering then read a few numbers a row, no texts.
    scored = settle(weigh_documents(docs, gains, longest).withColumn("score", score))
    enough = F.col("n_words") >= least_words
    drawn = scored.where(enough).count() * percent // 100
    placed = place_all(scored, "place", [enough.desc(), F.desc("score"), F.asc("doc_id")])
    return placed.withColumn("rank", F.when(F.col("place") <= drawn, F.col("place"))).drop("place")


def draw_documents(docs: DataFrame, target: DataFrame, **settings) -> DataFrame:
    """The rows of ``docs`` that ``importance_ranks`` draws, with all their columns.

    Rows are found again by doc_id: of rows that share one, all stay if any is drawn. Rows
    without an id cannot be found and are left out.
    """
    drawn = importance_ranks(docs, target, **settings).where("rank IS NOT NULL")
    return docs.join(drawn.select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def documents_like_benchmark(spark: SparkSession, location: str) -> DataFrame:
    """A tenth of the documents, drawn for their likeness to the benchmark texts."""
    ranked = importance_ranks(read_table(spark, location, "documents"), read_table(spark, location, "benchmark"))
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")
