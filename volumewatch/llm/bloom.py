"""Bloom filters of a fixed size, built by Spark and sent to every task.

A filter answers "was this key seen at least n times?" with yes or maybe-not-quite:
it never misses a key that was, and lets a few others pass. Its size does not grow
with the data, so it can always be broadcast; on a corpus too large for it, more keys
pass and the exact step behind it does more work, with the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 2**27  # 16 MB
_SLICE = 2**16
_MERGED_TOGETHER = 16  # slices of a filter; a task reads them from every task that filled one


def _probes(hashed: Column, bits: int) -> Column:
    """The two bits of a 64-bit hash: its low and its high half, cut to the filter."""
    mask = F.lit(bits - 1)
    return F.array(hashed.bitwiseAND(mask), F.shiftrightunsigned(hashed, 32).bitwiseAND(mask))


def build_filter(hashes: DataFrame, at_least: int = 1, bits: int = FILTER_BITS) -> np.ndarray:
    """A filter of the hashes that occur ``at_least`` times in a one-column table.

    NULL hashes are left out. Only the finished filter reaches the driver.
    """
    return pack_filter(count_bits(hashes, bits), at_least, bits)


def count_bits(hashes: DataFrame, bits: int = FILTER_BITS) -> DataFrame:
    """``bit, count``: how many hashes of a one-column table set each bit."""
    hashed = F.col(hashes.columns[0])
    return hashes.where(hashed.isNotNull()).select(F.explode(_probes(hashed, bits)).alias("bit")).groupBy("bit").count()


def pack_filter(counted: DataFrame, at_least: int = 1, bits: int = FILTER_BITS) -> np.ndarray:
    """The filter of the bits that ``count_bits`` found set ``at_least`` times."""

    @F.pandas_udf("binary")
    def pack(positions: pd.Series) -> pd.Series:
        def one(found: np.ndarray) -> bytes:
            flags = np.zeros(_SLICE, np.uint8)
            flags[found] = 1
            return np.packbits(flags, bitorder="little").tobytes()

        return positions.map(one)

    slices = (
        counted.where(F.col("count") >= at_least)
        .groupBy(F.shiftright("bit", 16).alias("slice"))
        .agg(F.collect_list(F.col("bit").bitwiseAND(F.lit(_SLICE - 1)).cast("int")).alias("found"))
        .select("slice", pack("found").alias("packed"))
    )
    whole = np.zeros((max(1, bits // _SLICE), _SLICE // 8), np.uint8)
    for row in slices.collect():
        whole[row["slice"]] = np.frombuffer(row["packed"], np.uint8)
    return whole.reshape(-1)


def holds(packed: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """For each 64-bit hash, whether the filter lets it pass."""
    hashes = hashes.astype(np.uint64, copy=False)
    mask = np.uint64(packed.size * 8 - 1)

    def is_set(bit: np.ndarray) -> np.ndarray:
        return (packed[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1

    return is_set(hashes & mask) & is_set((hashes >> np.uint64(32)) & mask)


class SeenCounts:
    """Two filters of one size: of the hashes seen at least once, and of those seen again."""

    def __init__(self, bits: int = FILTER_BITS):
        self.once, self.twice = np.zeros((2, bits // 8), np.uint8)

    def add(self, hashes: np.ndarray) -> None:
        distinct, counts = np.unique(hashes, return_counts=True)
        _set(self.twice, distinct[holds(self.once, distinct) | (counts > 1)])
        _set(self.once, distinct)


def _set(packed: np.ndarray, hashes: np.ndarray) -> None:
    mask = np.uint64(packed.size * 8 - 1)
    for bit in (hashes & mask, (hashes >> np.uint64(32)) & mask):
        np.bitwise_or.at(packed, bit >> np.uint64(3), np.uint8(1) << (bit & np.uint64(7)).astype(np.uint8))


def seen_twice(rows: DataFrame, hashes: Callable[[pa.RecordBatch], np.ndarray], bits: int = FILTER_BITS) -> np.ndarray:
    """A filter of the hashes that ``hashes`` yields at least twice over all batches of ``rows``."""
    return seen_twice_in_parts(rows, lambda batches: map(hashes, batches), bits)


def seen_twice_in_parts(
    rows: DataFrame, parts: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]], bits: int = FILTER_BITS
) -> np.ndarray:
    """A filter of the hashes that ``parts`` yields at least twice, given a task's batches of ``rows``.

    Each task fills two filters, for hashes seen once and twice. Slices of the filters, not
    hashes, are shuffled: what two tasks have both seen once has been seen twice. Few slices
    are merged in one task, since Spark may hand it all their rows in one batch.
    """
    size = min(_SLICE, bits) // 8
    slices = bits // 8 // size

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = SeenCounts(bits)
        for found in parts(batches):
            seen.add(found.astype(np.uint64, copy=False))
        once, twice = seen.once.reshape(-1, size), seen.twice.reshape(-1, size)
        for part in np.flatnonzero(once.any(axis=1)).tolist():
            yield pa.RecordBatch.from_pydict({"slice": [part], "once": [once[part].tobytes()], "twice": [twice[part].tobytes()]})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, *found in zip(batch["slice"].to_pylist(), batch["once"], batch["twice"], strict=True):
                once, twice = (np.frombuffer(f.as_buffer(), np.uint8) for f in found)
                before = held.setdefault(part, np.zeros((2, size), np.uint8))
                before[1] |= twice | (before[0] & once)
                before[0] |= once
        for part, (_, twice) in held.items():
            yield pa.RecordBatch.from_pydict({"slice": [part], "twice": [twice.tobytes()]})

    filled = rows.mapInArrow(fill, "slice bigint, once binary, twice binary")
    dealt = filled.repartition(max(1, slices // _MERGED_TOGETHER), "slice")
    whole = np.zeros((slices, size), np.uint8)
    for row in dealt.mapInArrow(merge, "slice bigint, twice binary").collect():
        whole[row["slice"]] = np.frombuffer(row["twice"], np.uint8)
    return whole.reshape(-1)


def membership(keys: DataFrame, bits: int = FILTER_BITS) -> Callable[[Column], Column]:
    """A test for columns: false only where the value is surely not in the one-column ``keys``.

    Splits a table into rows that may match ``keys`` and rows that cannot, so that only
    the former have to move for an exact join.
    """
    spark = keys.sparkSession
    packed = spark.sparkContext.broadcast(build_filter(keys.select(F.xxhash64(keys.columns[0])), bits=bits))

    @F.pandas_udf("boolean")
    def may_hold(hashes: pd.Series) -> pd.Series:
        return pd.Series(holds(packed.value, hashes.to_numpy(np.int64)))

    return lambda value: may_hold(F.xxhash64(value))
