"""Removal of lines that many documents share.

Two Bloom filters, for lines seen once and lines seen twice, tell apart those that surely
occur in one document alone. Only the suspected repeats are shuffled, where their text
confirms the count exactly and, if wanted, chooses the first occurrence. Documents without
a removed line never move.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volumewatch.llm.bloom import holds, membership, seen_twice
from volumewatch.llm.tables import free_name, read_table, settle

MIN_DOCUMENTS = 10
MIN_CHARS = 1


def line_key(line: bytes) -> bytes:
    """What makes lines alike: ASCII white space stripped at both ends, A-Z in lower case."""
    return line.strip().lower()


def _line_keys(text: bytes | None, min_chars: int) -> dict[bytes, int]:
    """Each key of a text with the number of its first line there."""
    keys: dict[bytes, int] = {}
    for number, line in enumerate((text or b"").split(b"\n")):
        key = line_key(line)
        if key and (min_chars <= 1 or len(key.decode("utf-8", "replace")) >= min_chars):
            keys.setdefault(key, number)
    return keys


def _hashes(keys: dict[bytes, int]) -> np.ndarray:
    return np.fromiter((xxhash.xxh64_intdigest(k) for k in keys), np.uint64, len(keys))


def repeated_lines(docs: DataFrame, min_docs: int, min_chars: int, keep_first: bool) -> DataFrame:
    """``doc_id, key, spared``: the lines to remove, by document.

    ``spared`` is the number of the one line that stays, in the document that holds the
    first occurrence (smallest doc_id) when ``keep_first`` is set, else NULL.
    """

    def hashed(batch: pa.RecordBatch) -> np.ndarray:
        found = [_hashes(_line_keys(t, min_chars)) for t in batch["text"].to_pylist()]
        return np.concatenate(found) if found else np.zeros(0, np.uint64)

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    # A line that goes from one document alone needs no second one.
    repeats = docs.sparkSession.sparkContext.broadcast(seen_twice(texts.select("text"), hashed) if min_docs > 1 else None)

    def suspected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys, lines = [], [], []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                own = _line_keys(text, min_chars)
                maybe = holds(repeats.value, _hashes(own)) if repeats.value is not None else np.ones(len(own), bool)
                for (key, line), repeated in zip(own.items(), maybe, strict=True):
                    if repeated:
                        ids.append(doc_id)
                        keys.append(key)
                        lines.append(line)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(keys, pa.binary()), pa.array(lines, pa.int32())],
                names=["doc_id", "key", "line"],
            )

    suspects = settle(texts.mapInArrow(suspected, "doc_id bigint, key binary, line int"))
    counted = suspects.groupBy("key")
    if not keep_first:
        frequent = counted.count().where(F.col("count") >= min_docs).select("key")
        return suspects.join(frequent, "key").select("doc_id", "key", F.lit(None).cast("int").alias("spared"))
    first = F.min(F.struct("doc_id", "line")).alias("first")
    frequent = counted.agg(F.count("*").alias("count"), first).where(F.col("count") >= min_docs)
    spared = F.when(F.col("first.doc_id").eqNullSafe(F.col("doc_id")), F.col("first.line"))
    return suspects.join(frequent, "key").select("doc_id", "key", spared.alias("spared"))


def _without_lines() -> Callable:
    @F.pandas_udf("text string, n_dropped bigint")
    def cut(texts: pd.Series, removed: pd.Series) -> pd.DataFrame:
        kept_texts, dropped = [], []
        for text, rows in zip(texts, removed, strict=True):
            spared = {bytes(r["key"]): r["spared"] for r in rows}
            lines = (text or b"").split(b"\n")
            kept = [
                line
                for number, line in enumerate(lines)
                if (key := line_key(line)) not in spared or spared[key] == number
            ]
            kept_texts.append(b"\n".join(kept).decode("utf-8", "replace"))
            dropped.append(len(lines) - len(kept))
        return pd.DataFrame({"text": kept_texts, "n_dropped": dropped})

    return cut


def drop_repeated_lines(
    docs: DataFrame, min_docs: int = MIN_DOCUMENTS, min_chars: int = MIN_CHARS, keep_first: bool = False
) -> DataFrame:
    """``docs`` with lines removed whose key occurs in at least ``min_docs`` documents.

    Adds ``n_lines`` (before) and ``n_dropped``, in place of columns so named; all other
    columns stay. Keys of fewer than ``min_chars`` characters, blank lines among them,
    stay. A NULL text becomes the empty text, which is one empty line. Every row counts
    as a document, so repeated rows count each time. With ``keep_first`` the first
    occurrence, by doc_id and line, stays.
    """
    removed = settle(
        repeated_lines(docs, min_docs, min_chars, keep_first)
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct("key", "spared")).alias("removed"))
    )
    may_change = membership(removed.select("doc_id"))
    column, owner, cut = free_name(docs, "removed"), free_name(docs, "removed_id"), free_name(docs, "cut")
    text = F.coalesce("text", F.lit(""))
    n_lines = F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1
    flagged = may_change(F.col("doc_id")) | F.col("doc_id").isNull()
    counted = docs.withColumns({"n_lines": n_lines.cast("bigint"), "text": text})
    still = counted.where(~flagged).withColumn("n_dropped", F.lit(0).cast("bigint"))
    by_doc = removed.select(F.col("doc_id").alias(owner), F.col("removed").alias(column))
    moved = (
        counted.where(flagged)
        .join(by_doc, F.col("doc_id").eqNullSafe(F.col(owner)), "left")
        .withColumn(cut, _without_lines()(F.col("text").cast("binary"), F.coalesce(column, F.array())))
        .withColumns({"text": F.col(cut)["text"], "n_dropped": F.col(cut)["n_dropped"]})
        .drop(column, owner, cut)
    )
    return moved.unionByName(still)


def documents_without_repeated_lines(spark: SparkSession, location: str) -> DataFrame:
    """Per document, how many lines go because ten or more documents share them."""
    kept = drop_repeated_lines(read_table(spark, location, "documents").select("doc_id", "text"))
    return kept.select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256")
    )
