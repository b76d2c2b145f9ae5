"""Importance resampling against a plain count over small made-up texts."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from volumewatch.llm import importance_resampling as resampling

TEXTS = [
    (1, "The cat SAT on the mat, the end."),
    (2, None),
    (3, ""),
    (4, "Ünïcode Wörter und ÄÖ 42 cats-and-dogs"),
    (5, "\0\n\t ... !"),
    (6, "the cat sat on the mat the end"),
    (6, "the cat sat on the mat the end"),  # a repeated row
    (7, "zebra " * 50),
    (8, "a question: which answer is right? " * 3),
    (None, "a row without an id but with words"),
]
TARGET = ["Which answer is right?", "a question about cats", None]


def features(text: str | None, longest: int) -> tuple[int, list[bytes]]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return len(words), [
        " ".join(words[at : at + n]).encode() for n in range(1, longest + 1) for at in range(len(words) - n + 1)
    ]


def expected(texts, target, longest, buckets, least_words, percent):
    def count(rows):
        return Counter(zlib.crc32(f) % buckets for t in rows for f in features(t, longest)[1])

    own, wanted = count(t for _, t in texts), count(target)
    s_all, t_all = sum(own.values()), sum(wanted.values())
    rows = []
    for doc_id, text in texts:
        n_words, found = features(text, longest)
        gains = [
            math.floor(1000 * math.log((wanted[b] + 1) * (s_all + buckets) / ((own[b] + 1) * (t_all + buckets))))
            for b in (zlib.crc32(f) % buckets for f in found)
        ]
        weight = sum(gains) // len(gains) if gains else 0
        name = f"2024:{'' if doc_id is None else doc_id}"
        h = int(hashlib.sha256(name.encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([doc_id, n_words, len(found), weight, score, None])
    enough = sorted((r for r in rows if r[1] >= least_words), key=lambda r: (-r[4], r[0] is not None, r[0] or 0))
    for rank, row in enumerate(enough[: len(enough) * percent // 100], 1):
        row[5] = rank
    return sorted(map(tuple, rows), key=str)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, 0.5, "x") for i, t in TEXTS]
    return spark.createDataFrame(rows, "doc_id bigint, text string, weight double, _partition string").repartition(3)


@pytest.fixture(scope="module")
def target(spark):
    return spark.createDataFrame([(t,) for t in TARGET], "text string")


@pytest.mark.parametrize(("longest", "buckets", "chunk"), [(1, 10_000, 2**20), (3, 50, 2**20), (3, 997, 5)])
def test_ranks_equal_a_plain_count(docs, target, monkeypatch, longest, buckets, chunk):
    monkeypatch.setattr(resampling, "_CHUNK", chunk)
    got = resampling.importance_ranks(docs, target, percent=50, least_words=5, longest=longest, buckets=buckets)
    assert got.columns == ["doc_id", "n_words", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, got.collect()), key=str) == expected(TEXTS, TARGET, longest, buckets, 5, 50)


def test_chunks_lose_no_run(monkeypatch):
    text = b"one two three four five six seven eight"
    whole = sorted(h for part in resampling.feature_hashes(text, 4) for h in part)
    monkeypatch.setattr(resampling, "_CHUNK", 4)
    assert sorted(h for part in resampling.feature_hashes(text, 4) for h in part) == whole
    assert len(whole) == 8 + 7 + 6 + 5


def test_drawn_documents_keep_their_columns(docs, target):
    drawn = resampling.draw_documents(docs, target, percent=100, least_words=5)
    assert drawn.columns == docs.columns
    assert sorted(r.doc_id for r in drawn.collect()) == [1, 4, 6, 6, 7, 8]


def test_empty_tables(docs, target):
    assert resampling.importance_ranks(docs.limit(0), target).collect() == []
    assert resampling.importance_ranks(docs, target.limit(0), least_words=5).count() == len(TEXTS)
