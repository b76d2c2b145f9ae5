"""SimHash near-duplicate detection with a binary-trie self-join.

A document's fingerprint has 64 bits; a bit is 1 when it is 1 in more than half of the
hashes of the document's word shingles. Documents link when their fingerprints differ
in few bits, and linked documents form groups.

The search works on distinct fingerprints, numbered in the order of their smallest
document ids, so copies cost one row however many there are. Fingerprints that differ in at most ``d``
bits agree in all but ``d`` of the blocks the bits are cut into. Each choice of agreeing
blocks deals the fingerprints out by those bits: what arrives together is a subtrie, and
the join walks pairs of its nodes downwards, adds up the bits in which they differ and
drops a pair as soon as that exceeds ``d``. The bits left below a subtrie's root bound
its size, whatever the data.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from volumewatch.llm.components import connected_components
from volumewatch.llm.tables import free_name, read_table, settle
from volumewatch.operators.ranking import place_all

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
AGREEING_BLOCKS = 3
HASH_SEED = 42
_ROWS_AT_ONCE = 200_000


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a UTF-8 text, unsigned; 0 for a text without words.

    Case is ignored for A-Z only, and words end at ASCII white space. A text with fewer
    words than a shingle counts as one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False))
    count = len(words) - size + 1
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), np.uint64, count)
    ones = np.zeros(64, np.int64)
    for start in range(0, count, 2**16):
        block = hashes[start : start + 2**16].view(np.uint8)
        ones += np.unpackbits(block, bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > count, bitorder="little").view(np.uint64)[0])


def text_bits(shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of the column ``text`` as a signed bigint."""

    @F.pandas_udf("bigint")
    def of(texts: pd.Series) -> pd.Series:
        found = np.fromiter((fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(found.view(np.int64))

    return of(F.col("text").cast("binary"))


def _hex(bits: Column) -> Column:
    return F.lpad(F.lower(F.hex(bits)), 16, "0")


def _blocks(count: int) -> list[tuple[int, int]]:
    """Cut 64 bits into ``count`` blocks: (lowest bit, width) of each."""
    edges = [64 * i // count for i in range(count + 1)]
    return [(low, high - low) for low, high in zip(edges, edges[1:], strict=False)]


def close_pairs(codes: np.ndarray, starts: np.ndarray, free_bits: int, max_distance: int) -> tuple:
    """Index pairs of codes that lie in one subtrie and differ in at most ``max_distance`` bits.

    ``codes`` are sorted and distinct within a subtrie; ``starts`` holds where each
    subtrie begins; below its root all codes of a subtrie share all but ``free_bits`` bits.
    """
    ends = np.append(starts[1:], len(codes))
    big = ends - starts > 1
    # A pair of trie nodes: each node is a range of codes, with the differing bits so far.
    left, left_end = starts[big], ends[big]
    right, right_end, wrong = left, left_end, np.zeros(len(left), np.int64)
    for bit in reversed(range(free_bits)):
        ones = np.concatenate([[0], np.cumsum((codes >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)])
        left_mid = left_end - (ones[left_end] - ones[left])
        right_mid = right_end - (ones[right_end] - ones[right])
        same = left == right
        steps = [
            (left, left_mid, right, right_mid, wrong, None),
            (left_mid, left_end, right_mid, right_end, wrong, None),
            (left, left_mid, right_mid, right_end, wrong + 1, None),
            (left_mid, left_end, right, right_mid, wrong + 1, same),
        ]
        parts = []
        for a, a_end, b, b_end, bad, mirrored in steps:
            keep = (a < a_end) & (b < b_end) & (bad <= max_distance) & ((a != b) | (a_end - a > 1))
            if mirrored is not None:
                keep &= ~mirrored
            parts.append((a[keep], a_end[keep], b[keep], b_end[keep], bad[keep]))
        left, left_end, right, right_end, wrong = (np.concatenate(x) for x in zip(*parts, strict=True))
    return left, right


def spanning_links(count: int, one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """For each of ``count`` items the smallest item that the pairs connect it to."""
    lowest = np.arange(count)
    while len(one):
        np.minimum.at(lowest, one, lowest[two])
        np.minimum.at(lowest, two, lowest[one])
        lowest = lowest[lowest]
        apart = lowest[one] != lowest[two]
        one, two = lowest[one[apart]], lowest[two[apart]]
    while (lowest != lowest[lowest]).any():
        lowest = lowest[lowest]
    return lowest


def link_fingerprints(nodes: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``node, other`` that connect all fingerprints within ``max_distance`` bits.

    ``nodes`` has distinct fingerprints ``bits`` with an id ``node``. At most one link
    per fingerprint leaves a subtrie, which connects the same nodes as all close pairs.
    Meant for small distances: the choices of agreeing blocks grow with their third power.
    """
    blocks = _blocks(max_distance + AGREEING_BLOCKS)
    choices = list(combinations(range(len(blocks)), AGREEING_BLOCKS))

    def moved(chosen: tuple[int, ...]) -> tuple:
        """The fingerprint with the chosen blocks in front, and the number of bits behind them."""
        order = [*chosen, *(i for i in range(len(blocks)) if i not in chosen)]
        code, free = F.lit(0).cast("bigint"), 64
        for low, width in (blocks[i] for i in order):
            free -= width
            part = F.shiftrightunsigned("bits", low).bitwiseAND(F.lit(2**width - 1))
            code = code.bitwiseOR(F.shiftleft(part, free))
        return code, sum(blocks[i][1] for i in order[len(chosen) :])

    dealt = []
    for number, chosen in enumerate(choices):
        code, free = moved(chosen)
        root = F.shiftrightunsigned(code, free)
        dealt.append(F.struct(F.lit(number).alias("choice"), F.lit(free).alias("free"), root.alias("root"), code.alias("code")))
    spread = nodes.select("node", F.inline(F.array(*dealt)))

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches, ["choice", "root"]):
            choice, free, root, code, node = (
                table[c].to_numpy() for c in ("choice", "free", "root", "code", "node")
            )
            for number in np.unique(choice):
                own = choice == number
                codes, ids, roots = code[own].view(np.uint64), node[own], root[own]
                starts = np.flatnonzero(np.append(True, roots[1:] != roots[:-1]))
                one, two = close_pairs(codes, starts, int(free[own][0]), max_distance)
                lowest = spanning_links(len(ids), one, two)
                linked = lowest != np.arange(len(ids))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[linked]), pa.array(ids[lowest[linked]])], names=["node", "other"]
                )

    return (
        spread.repartition("choice", "root")
        .sortWithinPartitions("choice", "root", F.col("code") < 0, "code")
        .mapInArrow(joined, "node bigint, other bigint")
    )


def _whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Regroup sorted batches into tables that never cut a group in two."""
    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows < _ROWS_AT_ONCE:
            continue
        table = pa.Table.from_batches(held)
        columns = [table[k].to_numpy() for k in keys]
        new_group = np.zeros(rows, bool)
        new_group[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
        cut = int(np.flatnonzero(new_group)[-1]) if new_group.any() else 0
        if cut:
            yield table.slice(0, cut)
        held = table.slice(cut).to_batches()
        rows -= cut
    if rows:
        yield pa.Table.from_batches(held)


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest doc_id reachable over links, the document's own
    included; different texts under one doc_id are not linked by it. NULL and blank texts have fingerprint zero and link like any other.
    Repeated rows each return a row; rows without a doc_id get a NULL component unless a
    document with an id shares their fingerprint's group. Other columns are ignored.
    """
    found = settle(docs.select("doc_id", text_bits(shingle_words).alias("bits")))
    prints = found.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    # Fingerprints may share their smallest doc_id, so their places in its order are the nodes.
    nodes = settle(place_all(prints, "node", [F.col("first_id"), F.col("bits")]))
    groups = connected_components(link_fingerprints(nodes.where("first_id IS NOT NULL"), max_distance))
    smallest = nodes.select(F.col("node").alias("component"), F.col("first_id").alias("component_id"))
    linked = groups.join(smallest, "component").select("node", "component_id")
    named = nodes.join(linked, "node", "left").select("bits", F.coalesce("component_id", "first_id").alias("component_id"))
    return found.join(named, "bits").select("doc_id", _hex(F.col("bits")).alias("fingerprint"), "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """``docs`` with one document of every near-duplicate group: that with the smallest doc_id.

    Where several rows have that doc_id, one row of each fingerprint stays, so repeated
    rows become one and different texts under one id are kept. Rows without a doc_id go
    if a document with one has their fingerprint; else one row of each fingerprint stays.
    """
    groups = settle(near_duplicate_groups(docs, shingle_words, max_distance))
    ids = groups.groupBy("doc_id").agg(F.count("*").alias("rows"), F.min("component_id").alias("component_id"))
    unclear = F.col("doc_id").isNull() | (F.col("rows") > 1)
    leaving = ids.where(unclear | (F.col("doc_id") != F.col("component_id"))).select("doc_id")
    kept = docs.where("doc_id IS NOT NULL").join(leaving, "doc_id", "left_anti").select(docs.columns)

    own_id, own_print = free_name(docs, "own_id"), free_name(docs, "own_print")
    same_id = F.col("doc_id").eqNullSafe(F.col(own_id))
    staying = settle(
        groups.where("component_id IS NULL OR doc_id = component_id")
        .join(ids.where(unclear).select(F.col("doc_id").alias(own_id)), same_id, "left_semi")
        .select(F.col("doc_id").alias(own_id), F.col("fingerprint").alias(own_print))
        .distinct()
    )
    if staying.isEmpty():
        return kept
    found = docs.join(staying.select(own_id), same_id, "left_semi").withColumn(own_print, _hex(text_bits(shingle_words)))
    same_print = found[own_print] == staying[own_print]
    several = found.join(staying, same_id & same_print, "left_semi").dropDuplicates(["doc_id", own_print])
    return kept.unionByName(several.select(docs.columns))


def simhash_groups(spark: SparkSession, location: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, at most two differing bits."""
    return near_duplicate_groups(read_table(spark, location, "documents"))
