"""Removal of long passages that occur more than once, with suffix arrays.

A passage repeats when its bytes also start anywhere else. To find all of them without
one suffix array over the whole corpus, each window of the passage length gets a key: the
smallest hash of the short strings inside it. Equal windows have equal keys, so they meet
in one task however far apart their documents are. A Bloom filter of the keys seen twice
leaves most of the corpus where it is. Around a passage that very many documents share,
each document adds windows of its own with the same key; for such frequent keys a second
filter, of whole windows seen twice, leaves those out, and what remains is alike in all
documents and travels once.

A task sorts the suffixes of what it received in two stages. It directly sorts only those
smaller than their successor, which is the suffix one byte shorter; a scan over the
buckets of first bytes then puts each remaining suffix behind its already sorted
successor. Neighbours in that order with a long enough common prefix are repeats.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volumewatch.llm.bloom import count_bits, holds, membership, pack_filter, seen_twice_in_parts
from volumewatch.llm.tables import free_name, read_table, settle

PASSAGE_BYTES = 400
_GRAM = 64  # bytes of the strings whose hashes give a window its key
_SORTED_AT_ONCE = 2**18  # sorting repetitive text takes some 250 times its size in memory
_HASHED_AT_ONCE = 2**17  # small enough for the arrays to stay in the processor's cache
_STARTS_PER_SEGMENT = 4096
_FREQUENT_KEY = 1000
_WINDOWS_AT_ONCE = 2**20


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one number that sorts like them."""
    return np.ndarray((max(len(data) - 7, 0),), ">u8", data.tobytes(), strides=(1,))


def _gram_hashes(data: np.ndarray, gram: int) -> np.ndarray:
    """A hash, never 0, of the ``gram`` bytes from each position on; ``gram`` is 8 times a power of two."""
    hashes, size = _words(data).astype(np.uint64), 8
    while size < gram:
        hashes = hashes[:-size] * np.uint64(0x9E3779B97F4A7C15) + (hashes[size:] ^ (hashes[size:] >> np.uint64(29)))
        hashes ^= hashes >> np.uint64(32)
        size *= 2
    # Without the constant, NUL bytes would have the smallest hash and be the key of all windows around them.
    return np.maximum((hashes ^ np.uint64(0xA0761D6478BD642F)) * np.uint64(0xD6E8FEB86659FD93), np.uint64(1))


def _sliding(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The minimum or maximum of every ``width`` neighbouring values."""
    size = 1
    while size * 2 <= width:
        values, size = pick(values[:-size], values[size:]), size * 2
    return pick(values[: len(values) - (width - size)], values[width - size :]) if size < width else values


class Windows:
    """The windows of several texts laid end to end, and their keys."""

    def __init__(self, texts: list[bytes], length: int):
        self.length = length
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        gram = min(_GRAM, 1 << (length.bit_length() - 1))
        self.width = length - gram + 1
        self.grams = _gram_hashes(self.data, gram)
        self.keys = _sliding(np.minimum, self.grams, self.width)
        sizes = np.array([len(t) for t in texts])
        self.text_starts = np.cumsum(sizes) - sizes
        self.inside = np.zeros(len(self.keys), bool)
        for start, size in zip(self.text_starts, sizes, strict=True):
            self.inside[start : start + max(size - length + 1, 0)] = True

    def key_occurrences(self) -> np.ndarray:
        """The key once for each place in the texts that gives it to a window."""
        keys = np.where(self.inside, self.keys, 0)
        padded = np.concatenate([np.zeros(self.width - 1, np.uint64), keys, np.zeros(self.width - 1, np.uint64)])
        return self.grams[(_sliding(np.maximum, padded, self.width) == self.grams) & (self.grams > 0)]

    def whole_hashes(self, first: int, count: int) -> np.ndarray:
        """Hashes of all bytes of ``count`` windows, from the window at ``first`` on."""
        gram = self.length - self.width + 1
        mixed = np.zeros(count, np.uint64)
        for at in [*range(0, self.length - gram, gram), self.length - gram]:
            mixed = (mixed ^ self.grams[first + at : first + at + count]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(31)
        return mixed

    def segments(self) -> Iterator[tuple[int, int, int, int]]:
        """Runs of windows with one key: text, first window, number of windows, key."""
        starts = np.flatnonzero(self.inside)
        fresh = np.ones(len(starts), bool)
        fresh[1:] = (np.diff(starts) > 1) | (np.diff(self.keys[starts]) != 0)
        fresh |= np.isin(starts, self.text_starts)
        firsts = np.flatnonzero(fresh)
        counts = np.diff(np.append(firsts, len(starts)))
        texts = np.searchsorted(self.text_starts, starts[firsts], side="right") - 1
        for text, first, count in zip(texts.tolist(), starts[firsts].tolist(), counts.tolist(), strict=True):
            for cut in range(0, count, _STARTS_PER_SEGMENT):
                yield text, first + cut, min(_STARTS_PER_SEGMENT, count - cut), int(self.keys[first])


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """The suffixes of ``data`` in the order of at least their first ``depth`` bytes."""
    count = len(data)
    if count == 0:
        return np.zeros(0, np.int64)
    # A suffix compares with its successor as its first byte does with the next other byte.
    change = np.sign(np.append(np.diff(data.astype(np.int16)), -1))
    decided = np.where(change != 0, np.arange(count), count)
    decided = np.minimum.accumulate(decided[::-1])[::-1]
    smaller = change[decided] > 0

    raw = data.tobytes()
    direct = np.flatnonzero(smaller)
    pair = data[direct].astype(np.int32) * 256 + data[direct + 1]
    direct = direct[np.argsort(pair, kind="stable")]
    bounds = np.flatnonzero(np.diff(np.sort(pair), prepend=-1, append=-1))
    sorted_directly: dict[int, list[np.ndarray]] = {}
    for low, high in zip(bounds[:-1], bounds[1:], strict=True):
        held = sorted(direct[low:high].tolist(), key=lambda at: raw[at : at + depth])
        sorted_directly.setdefault(raw[held[0]], []).append(np.array(held))

    induced: dict[int, list[np.ndarray]] = {raw[-1]: [np.array([count - 1])]}

    def induce(found: np.ndarray, byte: int) -> np.ndarray:
        """Place the predecessors of sorted suffixes; return those that fall into the same bucket."""
        before = found[found > 0] - 1
        before = before[~smaller[before]]
        first = data[before]
        for target in np.unique(first[first != byte]).tolist():
            induced.setdefault(target, []).append(before[first == target])
        return before[first == byte]

    ordered = []
    for byte in np.unique(data).tolist():
        # Larger than their successors come first within a bucket.
        for arrived in [np.concatenate(induced[byte])] if byte in induced else []:
            while len(arrived):
                ordered.append(arrived)
                arrived = induce(arrived, byte)
        for found in sorted_directly.get(byte, []):
            ordered.append(found)
            induce(found, byte)
    return np.concatenate(ordered)


def common_prefixes(data: np.ndarray, one: np.ndarray, two: np.ndarray, limit: int) -> np.ndarray:
    """How many bytes each pair of suffixes shares at its start, by eights, ``limit`` at most."""
    words = _words(data)
    shared = np.full(len(one), limit)
    alike = np.arange(len(one))
    for at in [*range(0, limit - 8, 8), limit - 8]:
        same = words[one[alike] + at] == words[two[alike] + at]
        shared[alike[~same]] = at
        alike = alike[same]
    return shared


def repeated_windows(segments: list[bytes], length: int) -> np.ndarray:
    """Which window starts, in the segments laid end to end, have an equal window elsewhere."""
    data = np.frombuffer(b"".join(segments), np.uint8)
    starts_window = np.zeros(len(data), bool)
    at = 0
    for segment in segments:
        starts_window[at : at + len(segment) - length + 1] = True
        at += len(segment)
    order = suffix_array(data, length)
    order = order[starts_window[order]]
    alike = common_prefixes(data, order[:-1], order[1:], length) >= length
    repeated = np.zeros(len(data), bool)
    repeated[order[:-1][alike]] = True
    repeated[order[1:][alike]] = True
    return repeated


def _keys_of(segments: list[tuple[int, int, int, int]]) -> np.ndarray:
    return np.array([key for *_, key in segments], np.uint64)


def _runs(flags: np.ndarray) -> list[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(flags.astype(np.int8), prepend=0, append=0))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True))


def _text_hash(text: bytes) -> int:
    """The hash that Spark's ``xxhash64`` gives a text."""
    return int.from_bytes(xxhash.xxh64_digest(text, 42), "big", signed=True)


def _batches_of_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[bytes]]]:
    """Ids and texts, some at a time."""
    ids, texts, held = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
            ids.append(doc_id)
            texts.append(text or b"")
            held += len(texts[-1])
            if held >= _HASHED_AT_ONCE:
                yield ids, texts
                ids, texts, held = [], [], 0
    if held:
        yield ids, texts


def repeated_passages(docs: DataFrame, length: int) -> DataFrame:
    """``doc_id, text_hash, runs``: where windows with an equal one elsewhere start in a text."""
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, held in _batches_of_texts(batches):
            if sum(map(len, held)) >= length:
                found = Windows(held, length).key_occurrences()
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], names=["h"])

    send = docs.sparkSession.sparkContext.broadcast
    seen = settle(count_bits(texts.mapInArrow(keys, "h bigint")).where("count > 1"))
    seen_twice, frequent = send(pack_filter(seen, 2)), send(pack_filter(seen, _FREQUENT_KEY))

    def frequent_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        """Hashes of the windows with a frequent key, some at a time."""
        found, waiting = [], 0
        for _, held in _batches_of_texts(batches):
            if sum(map(len, held)) < length:
                continue
            windows = Windows(held, length)
            rows = list(windows.segments())
            for (_, first, count, _), often in zip(rows, holds(frequent.value, _keys_of(rows)), strict=True):
                if often:
                    found.append(windows.whole_hashes(first, count))
                    waiting += count
            if waiting >= _WINDOWS_AT_ONCE:
                yield np.concatenate(found)
                found, waiting = [], 0
        if found:
            yield np.concatenate(found)

    windows_twice = send(seen_twice_in_parts(texts, frequent_windows))

    def candidates(windows: Windows) -> Iterator[tuple[int, int, int, int]]:
        rows = list(windows.segments())
        keys = _keys_of(rows)
        for row, repeated, often in zip(rows, holds(seen_twice.value, keys), holds(frequent.value, keys), strict=True):
            if repeated and not often:
                yield row
            elif repeated:
                text, first, count, key = row
                for low, high in _runs(holds(windows_twice.value, windows.whole_hashes(first, count))):
                    yield text, first + low, high - low, key

    def segments(with_bytes: bool) -> Callable:
        def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for ids, held in _batches_of_texts(batches):
                if sum(map(len, held)) < length:
                    continue
                windows = Windows(held, length)
                raw, out = windows.data.tobytes(), []
                for text, first, count, key in candidates(windows):
                    segment = raw[first : first + count + length - 1]
                    if with_bytes:
                        out.append({"key": key - (key >> 63 << 64), "segment": segment})
                    else:
                        out.append(
                            {
                                "digest": xxhash.xxh128_digest(segment),
                                "doc_id": ids[text],
                                "text_hash": _text_hash(held[text]),
                                "start": first - int(windows.text_starts[text]),
                            }
                        )
                yield pa.RecordBatch.from_pylist(out, schema=bytes_schema if with_bytes else place_schema)

        return found

    bytes_schema = pa.schema([("key", pa.int64()), ("segment", pa.binary())])
    place_schema = pa.schema(
        [("digest", pa.binary()), ("doc_id", pa.int64()), ("text_hash", pa.int64()), ("start", pa.int64())]
    )

    # Equal segments travel once; that there are several already makes all their windows repeats.
    distinct = texts.mapInArrow(segments(True), "key bigint, segment binary").groupBy("key", "segment").count()

    def sort_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in _by_key(batches):
            # A key whose segments are all copies of one has nothing to compare it with.
            keys = Counter(key for key, *_ in held)
            compared = [row for row in held if keys[row[0]] > 1 or row[2] == 1]
            repeated = repeated_windows([row[1] for row in compared], length) if compared else None
            out, at = [], 0
            for key, segment, copies in held:
                runs = [(0, len(segment) - length + 1)]
                if keys[key] > 1 or copies == 1:
                    if copies == 1:
                        runs = _runs(repeated[at : at + runs[0][1]])
                    at += len(segment)
                if runs:
                    out.append(
                        {"digest": xxhash.xxh128_digest(segment), "runs": [{"low": a, "high": b} for a, b in runs]}
                    )
            yield pa.RecordBatch.from_pylist(out, schema=verdict_schema)

    verdict_schema = pa.schema(
        [("digest", pa.binary()), ("runs", pa.list_(pa.struct([("low", pa.int64()), ("high", pa.int64())])))]
    )
    verdicts = (
        distinct.repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(sort_suffixes, "digest binary, runs array<struct<low bigint, high bigint>>")
    )
    places = texts.mapInArrow(segments(False), "digest binary, doc_id bigint, text_hash bigint, start bigint")
    moved = F.transform("runs", lambda r: F.struct((r["low"] + F.col("start")).alias("low"), (r["high"] + F.col("start")).alias("high")))
    return (
        places.join(verdicts, "digest")
        .select("doc_id", "text_hash", moved.alias("runs"))
        .groupBy("doc_id", "text_hash")
        .agg(F.flatten(F.collect_list("runs")).alias("runs"))
    )


def _by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[int, bytes, int]]]:
    """Rows sorted by key, about a megabyte at a time, never cutting a key in two."""
    held: list[tuple[int, bytes, int]] = []
    size = 0
    for batch in batches:
        for row in zip(*(batch[c].to_pylist() for c in ("key", "segment", "count")), strict=True):
            if size >= _SORTED_AT_ONCE and row[0] != held[-1][0]:
                yield held
                held, size = [], 0
            held.append(row)
            size += len(row[1])
    if held:
        yield held


def drop_repeated_passages(docs: DataFrame, length: int = PASSAGE_BYTES) -> DataFrame:
    """``docs`` with every byte removed that lies in a repeated string of ``length`` bytes.

    A string repeats when it also starts anywhere else, in the same document or another;
    all its occurrences go, and strings are judged on the input. Adds ``kept`` (the
    remaining bytes), ``n_bytes`` (before), ``n_removed`` and ``n_spans`` (removed runs);
    ``text`` becomes the remaining text without characters cut in two. Columns of these
    names are replaced, all others stay. A NULL text counts as empty. Repeated rows
    repeat each other's passages.
    """
    if length < 16:
        raise ValueError("passages must have at least 16 bytes")

    @F.pandas_udf("kept binary, text string, n_removed bigint, n_spans bigint")
    def cut(texts: pd.Series, removed: pd.Series) -> pd.DataFrame:
        rows = []
        for text, runs in zip(texts, removed, strict=True):
            gone = np.zeros(len(text) + 1, np.int64)
            for run in runs:
                gone[run["low"]] += 1
                gone[run["high"] - 1 + length] -= 1
            stays = np.cumsum(gone)[:-1] == 0
            kept = np.frombuffer(text, np.uint8)[stays].tobytes()
            rows.append((kept, kept.decode("utf-8", "ignore"), len(text) - len(kept), len(_runs(~stays))))
        return pd.DataFrame(rows, columns=["kept", "text", "n_removed", "n_spans"])

    runs = settle(repeated_passages(docs, length))
    may_change = membership(runs.select("doc_id"))
    flagged = may_change(F.col("doc_id")) | F.col("doc_id").isNull()
    raw = F.coalesce("text", F.lit("")).cast("binary")
    counted = docs.withColumns({"kept": raw, "n_bytes": F.length(raw).cast("bigint"), "text": raw.cast("string")})
    none = F.lit(0).cast("bigint")
    still = counted.where(~flagged).withColumns({"n_removed": none, "n_spans": none})
    column, hashed = free_name(docs, "repeats"), free_name(docs, "repeats_hash")
    own = runs.select(F.struct("*").alias(column))
    changed = (
        counted.where(flagged)
        .withColumn(hashed, F.xxhash64("kept"))
        .join(
            own,
            F.col("doc_id").eqNullSafe(own[column]["doc_id"]) & (F.col(hashed) == own[column]["text_hash"]),
            "left",
        )
        .withColumn(column, cut("kept", F.coalesce(F.col(column)["runs"], F.array())))
        .withColumns({n: F.col(column)[n] for n in ("kept", "text", "n_removed", "n_spans")})
        .drop(column, hashed)
    )
    return changed.unionByName(still)


def documents_without_repeated_passages(spark: SparkSession, location: str) -> DataFrame:
    """Per document, how much goes because 400 bytes or more also occur elsewhere."""
    cleaned = drop_repeated_passages(read_table(spark, location, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
