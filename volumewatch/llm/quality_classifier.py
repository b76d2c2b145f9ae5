"""Text quality by a factorisation machine.

A document's features are its hashed words, statistics of its structure, and numeric
metadata. The model adds a weight for each feature and, for each pair of features, the
product of two short vectors. The sum over all pairs is half the difference between the
square of the summed vectors and the sum of their squares, so scoring is linear in the
number of features.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volumewatch.llm.language_id import held_out
from volumewatch.llm.tables import free_name, read_table

WORD_BUCKETS = 2048
RANK = 8
SAMPLE_ROWS = 4000
METADATA = ("n_chars",)
_ROWS_AT_ONCE = 256
_STATISTICS = 12
# Kinds of bytes whose shares describe a text: upper and lower case, digits, blanks,
# line feeds, punctuation and bytes beyond ASCII.
_KINDS = np.array(
    [[chr(b).isupper() and b < 128, chr(b).islower() and b < 128, 48 <= b < 58, b == 32, b == 10,
      33 <= b < 127 and not chr(b).isalnum(), b >= 128] for b in range(256)],
    np.float32,
)


def text_features(text: bytes | None) -> np.ndarray:
    """Word shares by bucket, scaled to length one, then statistics of the text's structure."""
    text = text or b""
    words = text.split()
    buckets = np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % WORD_BUCKETS
    counts = np.bincount(buckets, minlength=WORD_BUCKETS)
    kinds = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _KINDS / max(len(text), 1)
    lines = text.split(b"\n")
    structure = [
        np.log1p(len(text)) / 10,
        np.log1p(len(words)) / 10,
        len(set(words)) / max(len(words), 1),
        len(set(lines)) / len(lines),
        len(text) / max(len(words), 1) / 10,
    ]
    return np.concatenate([counts / max(np.linalg.norm(counts), 1), kinds, structure]).astype(np.float32)


def _features(texts: list, metadata: np.ndarray) -> np.ndarray:
    own = np.array([text_features(t) for t in texts], np.float32).reshape(len(texts), WORD_BUCKETS + _STATISTICS)
    plain = np.nan_to_num(metadata.astype(np.float64), posinf=0, neginf=0)
    return np.hstack([own, (np.sign(plain) * np.log1p(np.abs(plain)) / 10).astype(np.float32)])


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margins(self, x: np.ndarray) -> np.ndarray:
        pairs = (x @ self.factors) ** 2 - x**2 @ self.factors**2
        return self.bias + x @ self.weights + pairs.sum(axis=1) / 2

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margins(x), -30, 30)))


def fit(x: np.ndarray, labels: np.ndarray, rounds: int = 150, rate: float = 0.05, decay: float = 1e-4):
    """Fit by gradient descent (Adam) on the log loss, both classes weighing the same."""
    rng = np.random.default_rng(0)
    model = FactorisationMachine(0.0, np.zeros(x.shape[1], np.float32), None)
    model.factors = rng.normal(0, 0.05, (x.shape[1], RANK)).astype(np.float32)
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    importance = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share)) / len(labels)
    squares = x**2
    moments = [[0.0, 0.0] for _ in range(3)]
    for step in range(1, rounds + 1):
        wrong = ((model.probabilities(x) - labels) * importance).astype(np.float32)
        summed = x @ model.factors
        gradients = [
            wrong.sum(),
            x.T @ wrong + decay * model.weights,
            x.T @ (summed * wrong[:, None]) - (squares.T @ wrong)[:, None] * model.factors + decay * model.factors,
        ]
        changes = []
        for held, gradient in zip(moments, gradients, strict=True):
            held[0] = 0.9 * held[0] + 0.1 * gradient
            held[1] = 0.99 * held[1] + 0.01 * gradient**2
            changes.append(rate * held[0] / (1 - 0.9**step) / (np.sqrt(held[1] / (1 - 0.99**step)) + 1e-8))
        model.bias -= float(changes[0])
        model.weights = model.weights - changes[1]
        model.factors = model.factors - changes[2]
    return model


def train_quality_model(
    docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, metadata: tuple[str, ...] = METADATA
) -> FactorisationMachine:
    """Learn ``labels.quality`` (0 or 1) from at most ``sample_rows`` labelled documents.

    The sample is chosen by a hash of the ids. Without any label every text scores 0.5.
    """
    sample = (
        labels.where("quality IN (0, 1)")
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(sample_rows)
        .select("doc_id", "quality")
    )
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"), _packed(metadata).alias("m"))

    @F.pandas_udf("binary")
    def features(texts: pd.Series, numbers: pd.Series) -> pd.Series:
        x = [_features([t], np.array([m], np.float64))[0] for t, m in zip(texts, numbers, strict=True)]
        return pd.Series([v.astype(np.float16).tobytes() for v in x], dtype=object)

    # Features, not texts, reach the driver: about 4 kB for each row of the sample.
    found = rows.join(F.broadcast(sample), "doc_id").select("doc_id", "quality", features("text", "m").alias("x"))
    learned = found.toPandas().sort_values(["doc_id", "quality", "x"])
    width = WORD_BUCKETS + _STATISTICS + len(metadata)
    if learned.empty:
        return FactorisationMachine(0.0, np.zeros(width, np.float32), np.zeros((width, RANK), np.float32))
    x = np.array([np.frombuffer(v, np.float16) for v in learned["x"]], np.float32)
    return fit(x, learned["quality"].to_numpy(np.float32))


def _packed(metadata: tuple[str, ...]):
    return F.array(*(F.coalesce(F.col(m).cast("double"), F.lit(0.0)) for m in metadata)).cast("array<double>")


def score_quality(docs: DataFrame, model: FactorisationMachine, metadata: tuple[str, ...] = METADATA) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher is better) and ``predicted`` (1 from 0.5 on).

    NULL texts score as empty ones, NULL metadata as 0. Columns of these names are
    replaced, all others stay.
    """
    sent = docs.sparkSession.sparkContext.broadcast((model.bias, model.weights, model.factors))

    @F.pandas_udf("double")
    def scores(texts: pd.Series, numbers: pd.Series) -> pd.Series:
        machine = FactorisationMachine(*sent.value)
        out = []
        for start in range(0, len(texts), _ROWS_AT_ONCE):
            block = slice(start, start + _ROWS_AT_ONCE)
            plain = np.array(list(numbers.iloc[block]), np.float64).reshape(-1, len(metadata))
            out.append(machine.probabilities(_features(list(texts.iloc[block]), plain)))
        return pd.Series(np.concatenate(out).astype(np.float64) if out else [], dtype="float64")

    column = free_name(docs, "scored")
    scored = docs.withColumn(column, scores(F.col("text").cast("binary"), _packed(metadata)))
    return scored.withColumns({"score": F.col(column), "predicted": (F.col(column) >= 0.5).cast("int")}).drop(column)


def document_quality(spark: SparkSession, location: str) -> DataFrame:
    """The quality of every document, learned from labelled documents that aren't held out."""
    docs = read_table(spark, location, "documents").withColumn("held_out", held_out(F.col("doc_id"), 3, 1))
    model = train_quality_model(docs.where("NOT held_out"), read_table(spark, location, "labels"))
    return score_quality(docs.select("doc_id", "text", "n_chars", "held_out"), model).drop("text", "n_chars")
