"""Language identification by the nearest of several centroids per language.

A text becomes a TF-IDF vector of its character trigrams, hashed to a fixed width and
scaled to length one. Each language has a few centroids, found by clustering a sample of
its documents; a text gets the language of the centroid with the highest cosine, and is
marked as rejected when even that one is too far away.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from volumewatch.llm.tables import free_name, read_table

BUCKETS = 4096
CENTROIDS = 4
SAMPLE_PER_LANGUAGE = 500
MAX_DISTANCE = 0.8
UNKNOWN = "und"
_ROWS_AT_ONCE = 256
# ASCII bytes other than letters count as blanks.
_BLANKED = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def trigram_counts(text: str | None) -> np.ndarray:
    """How often each bucket's trigrams of UTF-8 bytes occur in a text, case ignored."""
    words = b" ".join((text or "").lower().encode("utf-8", "replace").translate(_BLANKED).split())
    data = np.frombuffer(b" " + words + b" ", np.uint8).astype(np.uint32)
    codes = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    return np.bincount((codes * np.uint32(2654435761)) >> np.uint32(20), minlength=BUCKETS)


def _vectors(texts: list[str | None], weights: np.ndarray) -> np.ndarray:
    whole = np.log1p(np.array([trigram_counts(t) for t in texts], np.float32).reshape(-1, BUCKETS)) * weights
    return whole / np.maximum(np.linalg.norm(whole, axis=1, keepdims=True), 1e-9)


def cluster(vectors: np.ndarray, count: int, rounds: int = 10) -> np.ndarray:
    """Up to ``count`` centroids of length one; starts from vectors far from each other."""
    chosen = [0]
    while len(chosen) < min(count, len(vectors)):
        chosen.append(int((vectors @ vectors[chosen].T).max(axis=1).argmin()))
    centroids = vectors[chosen]
    for _ in range(rounds):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        sums = np.array([vectors[nearest == c].sum(axis=0) for c in range(len(centroids))])
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(norms > 0, sums / np.maximum(norms, 1e-9), centroids)
    return centroids


@dataclass
class LanguageModel:
    languages: list[str]  # of each centroid
    centroids: np.ndarray
    weights: np.ndarray


def train_language_model(docs: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from the ``text`` and ``lang`` of ``docs``; rows with a NULL in either are left out.

    Document frequencies cover every row. Centroids come from at most
    ``sample_per_language`` documents of each language, chosen by a hash of their ids.
    """
    labelled = docs.where("text IS NOT NULL AND lang IS NOT NULL")

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros(BUCKETS, np.int64), 0
        for batch in batches:
            rows += batch.num_rows
            for text in batch["text"].to_pylist():
                total += trigram_counts(text) > 0
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(-1, BUCKETS)), pa.array(np.append(rows, total))], names=["bucket", "docs"]
        )

    counted = labelled.select("text").mapInArrow(frequencies, "bucket bigint, docs bigint")
    found = np.zeros(BUCKETS + 1)
    for row in counted.groupBy("bucket").sum("docs").collect():
        found[row[0] + 1] = row[1]
    weights = np.log((1 + found[0]) / (1 + found[1:])).astype(np.float32) + 1

    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    sample = (
        labelled.select("doc_id", "lang")
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= sample_per_language)
    )

    @F.pandas_udf("binary")
    def vector(texts: pd.Series) -> pd.Series:
        return pd.Series([_vectors([text], weights).tobytes() for text in texts])

    def centroids(group: pd.DataFrame) -> pd.DataFrame:
        vectors = np.frombuffer(b"".join(sorted(group["vector"])), np.float32).reshape(-1, BUCKETS)
        return pd.DataFrame(
            {"lang": group["lang"].iloc[0], "centroid": [c.tobytes() for c in cluster(vectors, CENTROIDS)]}
        )

    # The sample's ids are few by its bound, so they go to the texts, which stay where they are.
    learned = (
        labelled.select("doc_id", "lang", "text")
        .join(F.broadcast(sample.select("doc_id", "lang")), ["doc_id", "lang"], "left_semi")
        .select("lang", vector("text").alias("vector"))
        .groupBy("lang")
        .applyInPandas(centroids, "lang string, centroid binary")
        .orderBy("lang", "centroid")
        .collect()
    )
    matrix = np.array([np.frombuffer(r["centroid"], np.float32) for r in learned]).reshape(-1, BUCKETS)
    return LanguageModel([r["lang"] for r in learned], matrix, weights)


def identify_languages(docs: DataFrame, model: LanguageModel, max_distance: float = MAX_DISTANCE) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (cosine, 0 to 1) and ``rejected``.

    A text that is NULL or holds no letter is ``und`` with score 0. Any other text gets the
    nearest language; ``rejected`` marks one farther than ``max_distance`` (one minus
    the cosine), and ``und``. Columns of these names are replaced, all others stay.
    """
    sent = docs.sparkSession.sparkContext.broadcast((model.languages, model.centroids, model.weights))

    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def nearest(texts: pd.Series) -> pd.DataFrame:
        languages, centroids, weights = sent.value
        found, scores = [], []
        for start in range(0, len(texts), _ROWS_AT_ONCE):
            held = [t if isinstance(t, str) else None for t in texts.iloc[start : start + _ROWS_AT_ONCE]]
            lettered = [bool(languages) and t is not None and any(map(str.isalpha, t)) for t in held]
            cosines = _vectors(held, weights) @ centroids.T if languages else np.zeros((len(held), 1))
            for known, best, cosine in zip(lettered, cosines.argmax(axis=1), cosines.max(axis=1), strict=True):
                found.append(languages[best] if known else UNKNOWN)
                scores.append(min(max(float(cosine), 0.0), 1.0) if known else 0.0)
        out = pd.DataFrame({"lang_pred": found, "score": scores}, columns=["lang_pred", "score"])
        return out.assign(rejected=(out["lang_pred"] == UNKNOWN) | (1 - out["score"] > max_distance))

    column = free_name(docs, "nearest")
    names = ["lang_pred", "score", "rejected"]
    named = docs.withColumn(column, nearest("text"))
    return named.withColumns({n: F.col(column)[n] for n in names}).drop(column)


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether a document belongs to the part of the corpus that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == part, F.lit(False))


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """The language of every document, learned from the documents that aren't held out."""
    docs = read_table(spark, location, "documents").withColumn("held_out", held_out(F.col("doc_id"), 4, 2))
    model = train_language_model(docs.where("NOT held_out"))
    return identify_languages(docs.select("doc_id", "text", "held_out"), model).drop("text")
