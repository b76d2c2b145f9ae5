"""Packing of tokenized documents into training sequences of one length.

Best-fit decreasing: a document too long for a window is first cut into full windows;
what is left of all documents goes, longest first, into the open window with the least
room that still holds it. A segment tree over the possible capacities finds that window.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from volumewatch.llm.byte_bpe import codec, read_vocabulary
from volumewatch.llm.tables import read_table

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
TOKENS_AT_ONCE = 16_000_000
_PIECES_AT_ONCE = 1000  # some megabytes of ids at most, which Python and the JVM both hold


class OpenWindows:
    """Open windows by remaining capacity, with a segment tree that tells which capacities occur."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(size + 1)]

    def add(self, window: int, room: int) -> None:
        self.windows[room].append(window)
        self._count(room, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return the window with the least room for ``length``, and that room."""
        node = length + self.leaves
        while not self.counts[node]:
            # Up until there is a subtree to the right, and over to it.
            while node & 1:
                node >>= 1
                if node <= 1:
                    return None
            node += 1
        while node < self.leaves:
            node *= 2
            node += not self.counts[node]
        room = node - self.leaves
        self._count(room, -1)
        return self.windows[room].pop(), room

    def _count(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.counts[node] += change
            node >>= 1


def pack(lengths: list[int], size: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Pieces ``(document, start, length, sequence, offset)`` that hold every token once.

    Sequences are numbered from 0 and filled from offset 0 without gaps. The one window
    that best fit can leave less than half full is cut into sequences whose lengths are
    powers of two, which need no padding.
    """
    pieces, rests, sequences = [], [], 0
    for document, length in enumerate(lengths):
        whole = length - length % size
        for start in range(0, whole, size):
            pieces.append((document, start, size, sequences, 0))
            sequences += 1
        if length > whole:
            rests.append((length - whole, document, whole))
    rests.sort(key=lambda rest: (-rest[0], rest[1]))
    windows = OpenWindows(size)
    content: dict[int, list[tuple[int, int, int, int, int]]] = {}
    for length, document, start in rests:
        window, room = windows.take_tightest(length) or (sequences, size)
        sequences += window == sequences
        content.setdefault(window, []).append((document, start, length, window, size - room))
        if room > length:
            windows.add(window, room - length)
    for window, held in content.items():
        filled = held[-1][4] + held[-1][2]
        if filled * 2 < size:
            held, sequences = _split_by_powers(held, filled, window, sequences)
        pieces += held
    return pieces


def _split_by_powers(held: list[tuple], filled: int, window: int, sequences: int) -> tuple[list[tuple], int]:
    """Cut a window's content into sequences as long as the powers of two that add up to it."""
    pieces, bounds, low = [], [], 0
    for bit in reversed(range(filled.bit_length())):
        if filled >> bit & 1:
            bounds.append((low, low + (1 << bit), sequences if low else window))
            sequences += low > 0
            low += 1 << bit
    for document, start, length, _, offset in held:
        for low, high, sequence in bounds:
            first, last = max(low, offset), min(high, offset + length)
            if first < last:
                pieces.append((document, start + first - offset, last - first, sequence, first - low))
    return pieces, sequences


def pack_documents(
    docs: DataFrame, size: int = SEQUENCE_TOKENS, end_id: int = END_OF_DOCUMENT, vocabulary_path: str | None = None
) -> DataFrame:
    """One row per piece of a document, with its tokens and its place in a sequence.

    Columns: ``doc_id, start, length, ids, ids_crc32, doc_tokens, sequence_id, offset``.
    Each document is its tokens followed by ``end_id``; a NULL or empty text is that id
    alone. Every partition packs its own rows, up to 16 million tokens at a time, so no
    text or token is shuffled and memory stays bounded; only a window in many is left
    partly filled. Repeated rows are packed each time. Other columns are ignored.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(vocabulary.value)
        first = TaskContext.get().partitionId() << 32
        doc_ids: list[int | None] = []
        tokens: list[np.ndarray] = []
        held = 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                doc_ids.append(doc_id)
                tokens.append(np.append(bpe.encode(text or ""), np.uint32(end_id)))
                held += len(tokens[-1])
                if held >= TOKENS_AT_ONCE:
                    first = yield from rows(doc_ids, tokens, first)
                    doc_ids, tokens, held = [], [], 0
        yield from rows(doc_ids, tokens, first)

    def rows(doc_ids: list, tokens: list[np.ndarray], first: int):
        pieces = pack([len(t) for t in tokens], size)
        for at in range(0, len(pieces), _PIECES_AT_ONCE):
            out = []
            for document, start, length, sequence, offset in pieces[at : at + _PIECES_AT_ONCE]:
                ids = tokens[document][start : start + length]
                out.append(
                    {
                        "doc_id": doc_ids[document],
                        "start": start,
                        "length": length,
                        "ids": ids,
                        "ids_crc32": zlib.crc32(ids.astype("<u4").tobytes()),
                        "doc_tokens": len(tokens[document]),
                        "sequence_id": first + sequence,
                        "offset": offset,
                    }
                )
            yield pa.RecordBatch.from_pylist(out, schema=schema)
        return first + 1 + max((p[3] for p in pieces), default=-1)

    names = ["doc_id", "start", "length", "ids", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    schema = pa.schema([(n, pa.list_(pa.int32()) if n == "ids" else pa.int64()) for n in names])
    columns = ", ".join(f"{n} {'array<int>' if n == 'ids' else 'bigint'}" for n in names)
    return docs.select("doc_id", "text").mapInArrow(packed, columns)


def packed_documents(spark: SparkSession, location: str) -> DataFrame:
    """Where each piece of every document lies in sequences of at most 2048 tokens."""
    return pack_documents(read_table(spark, location, "documents")).drop("ids")
