"""Exact deduplication by an exchange of compressed fingerprints.

Every partition of the corpus sorts the 64-bit fingerprints of its texts, codes the gaps
between them (Golomb coding) and sends each range to the range's owner. The owner answers
with one bit per fingerprint: seen in another partition or not. Only texts whose
fingerprint repeats are then shuffled, and compared byte by byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volumewatch.llm.bloom import membership
from volumewatch.llm.tables import read_table, settle

FINGERPRINTS_AT_ONCE = 4_000_000


def golomb_encode(values: np.ndarray) -> tuple[int, bytes]:
    """Code rising distinct numbers: the width of the remainders, and the coded gaps.

    A gap is cut into a remainder of fixed width and a quotient in unary. The unary part
    comes first, for all gaps, so both parts decode without a loop.
    """
    gaps = np.diff(values, prepend=np.uint64(0))
    width = max(int(values[-1]) // len(values), 1).bit_length() - 1
    quotients = (gaps >> np.uint64(width)).astype(np.int64)
    ends = np.cumsum(quotients + 1)
    unary = np.zeros(ends[-1], np.uint8)
    unary[ends - 1] = 1
    shifts = np.arange(width, dtype=np.uint64)
    remainders = ((gaps[:, None] >> shifts) & np.uint64(1)).astype(np.uint8)
    return width, np.packbits(np.concatenate([unary, remainders.reshape(-1)])).tobytes()


def golomb_decode(count: int, width: int, code: bytes) -> np.ndarray:
    """The numbers that ``golomb_encode`` coded."""
    bits = np.unpackbits(np.frombuffer(code, np.uint8))
    # The unary part ends with its count-th one.
    ends = np.flatnonzero(bits)[:count]
    quotients = np.diff(ends, prepend=-1) - 1
    start = int(ends[-1]) + 1
    digits = bits[start : start + count * width].reshape(count, width).astype(np.uint64)
    remainders = (digits << np.arange(width, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
    return np.cumsum((quotients.astype(np.uint64) << np.uint64(width)) + remainders, dtype=np.uint64)


def hash_texts(docs: DataFrame) -> DataFrame:
    """``doc_id, fingerprint, text_sha256`` of every text with A-Z in lower case."""

    @F.pandas_udf("fingerprint bigint, text_sha256 string")
    def digests(texts: pd.Series) -> pd.DataFrame:
        normal = [(t or b"").lower() for t in texts]
        found = np.fromiter((xxhash.xxh64_intdigest(t) for t in normal), np.uint64, len(normal))
        return pd.DataFrame(
            {"fingerprint": found.view(np.int64), "text_sha256": [hashlib.sha256(t).hexdigest() for t in normal]}
        )

    hashed = digests(F.col("text").cast("binary")).alias("d")
    return docs.select("doc_id", hashed).select("doc_id", "d.fingerprint", "d.text_sha256")


def suspected_copies(hashed: DataFrame) -> DataFrame:
    """``doc_id`` of the rows whose fingerprint occurs more than once in ``hashed``.

    Rows without a doc_id may be missing; some id may appear that isn't in the table.
    """
    spark = hashed.sparkSession
    parallel = int(spark.conf.get("spark.sql.shuffle.partitions"))
    owners = max(parallel, hashed.count() // FINGERPRINTS_AT_ONCE)
    senders = hashed.select("doc_id", "fingerprint").coalesce(owners)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        part = 0
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= FINGERPRINTS_AT_ONCE:
                yield packets(pa.Table.from_batches(held), part)
                held, part = [], part + 1
        if held:
            yield packets(pa.Table.from_batches(held), part)

    def packets(rows: pa.Table, part: int) -> pa.RecordBatch:
        sender = (TaskContext.get().partitionId() << 32) + part
        prints = rows["fingerprint"].to_numpy().view(np.uint64)
        ids = rows["doc_id"].fill_null(-1).to_numpy()
        order = np.lexsort([ids, prints])
        distinct, first, copies = np.unique(prints[order], return_index=True, return_counts=True)
        owner = ((distinct >> np.uint64(32)) * np.uint64(owners) >> np.uint64(32)).astype(np.int64)
        out = []
        starts = np.flatnonzero(np.diff(owner, prepend=-1))
        for low, high in zip(starts, [*starts[1:], len(owner)], strict=True):
            base = _range_start(int(owner[low]), owners)
            width, code = golomb_encode(distinct[low:high] - base)
            docs_end = first[high] if high < len(first) else len(order)
            out.append(
                {
                    "sender": sender,
                    "owner": int(owner[low]),
                    "count": int(high - low),
                    "width": width,
                    "code": code,
                    "doc_ids": ids[order[first[low] : docs_end]].tobytes(),
                    "copies": copies[low:high].tobytes(),
                }
            )
        return pa.RecordBatch.from_pylist(out, schema=packet_schema)

    packet_schema = pa.schema(
        [("sender", pa.int64()), ("owner", pa.int64()), ("count", pa.int64()), ("width", pa.int64()),
         ("code", pa.binary()), ("doc_ids", pa.binary()), ("copies", pa.binary())]
    )
    sent = settle(
        senders.mapInArrow(
            send,
            "sender bigint, owner bigint, count bigint, width bigint, code binary, doc_ids binary, copies binary",
        )
    )

    def answer(group: pd.DataFrame) -> pd.DataFrame:
        prints = [golomb_decode(*row) for row in zip(group["count"], group["width"], group["code"], strict=True)]
        distinct, senders_of = np.unique(np.concatenate(prints), return_counts=True)
        repeated = distinct[senders_of > 1]
        return pd.DataFrame(
            {
                "sender": group["sender"],
                "owner": group["owner"],
                "elsewhere": [np.packbits(np.isin(p, repeated, assume_unique=True)).tobytes() for p in prints],
            }
        )

    answers = (
        sent.select("sender", "owner", "count", "width", "code")
        .groupBy("owner")
        .applyInPandas(answer, "sender bigint, owner bigint, elsewhere binary")
    )

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                copies = np.frombuffer(row["copies"], np.int64)
                elsewhere = np.unpackbits(np.frombuffer(row["elsewhere"], np.uint8), count=len(copies)) == 1
                ids = np.frombuffer(row["doc_ids"], np.int64)[np.repeat(elsewhere | (copies > 1), copies)]
                yield pa.RecordBatch.from_arrays([pa.array(ids)], names=["doc_id"])

    return (
        sent.select("sender", "owner", "doc_ids", "copies")
        .join(answers, ["sender", "owner"])
        .mapInArrow(suspects, "doc_id bigint")
    )


def _range_start(owner: int, owners: int) -> np.uint64:
    """The smallest fingerprint that falls to an owner."""
    return np.uint64(-(-(owner << 32) // owners) << 32)


def exact_copies(docs: DataFrame) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``docs``.

    Texts are copies when they are identical after lower-casing A-Z; a NULL text counts
    as empty. Of each group the row with the largest doc_id stays. If that id repeats,
    all its rows in the group are marked as kept. A group without any doc_id has a NULL
    keep_id and keeps no row. Other columns are ignored.
    """
    hashed = settle(hash_texts(docs))
    may_repeat = membership(suspected_copies(hashed))

    @F.pandas_udf("binary")
    def normal(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: (t or b"").lower())

    suspects = docs.where(may_repeat(F.col("doc_id")) | F.col("doc_id").isNull())
    groups = (
        suspects.select("doc_id", normal(F.col("text").cast("binary")).alias("normal"))
        .groupBy("normal")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1")
        .select(F.sha2("normal", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    grouped = F.col("group_size").isNotNull()
    keep_id = F.when(grouped, F.col("keep_id")).otherwise(F.col("doc_id"))
    return hashed.join(groups, "text_sha256", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
        F.coalesce(F.col("doc_id") == keep_id, F.lit(False)).alias("kept"),
        "text_sha256",
    )


def exact_duplicate_groups(spark: SparkSession, location: str) -> DataFrame:
    """For every document, which of its exact copies stays."""
    return exact_copies(read_table(spark, location, "documents"))
