"""The corpus operators against plain restatements on small, odd tables.

All texts and chat turns here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from volumewatch.llm import (
    bloom,
    byte_bpe,
    chat_format,
    exact_dedup,
    language_id,
    line_dedup,
    packing,
    quality_classifier,
    simhash_dedup,
    suffix_dedup,
    vector_search,
)
from volumewatch.llm.components import connected_components

WORDS = "river stone cloud amber field quiet lantern orchard harbor meadow signal copper".split()


def sentence(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randint(0, 99)) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int, str | None]]:
    rng = random.Random(7)
    passage = sentence(rng, 90)
    base = [sentence(rng, 120) for _ in range(4)]
    odd = [None, "", " \n\t", "one", "Menu\nA b\nmenu ", "é" * 900, "ab" * 1500, base[0], base[0].upper(), base[1] + "!"]
    shared = [f"{sentence(rng, 20)}\n{passage}\n{sentence(rng, 5)}\n MENU" for _ in range(12)]
    return list(enumerate([*base, *odd, *shared]))


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Columns named like the operators' own results must not disturb them.
    schema = "doc_id bigint, text string, lang string, n_chars bigint, n_lines int, kept string, score string"
    rows = [(i, t, "en", len(t or ""), 0, "x", "y") for i, t in texts]
    return spark.createDataFrame(rows, schema).repartition(3)


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_exact_copies(docs, texts):
    groups: dict[bytes, list[int]] = {}
    for i, t in texts:
        groups.setdefault((t or "").encode().lower(), []).append(i)
    want = {(i, max(g), len(g), i == max(g), sha(k)) for k, g in groups.items() for i in g}
    assert {tuple(r) for r in exact_dedup.exact_copies(docs).collect()} == want


def test_golomb_code_round_trip():
    rng = np.random.default_rng(1)
    for count in (1, 2, 500):
        values = np.unique(rng.integers(0, 2**62, count, dtype=np.uint64))
        assert (exact_dedup.golomb_decode(len(values), *exact_dedup.golomb_encode(values)) == values).all()


@pytest.mark.parametrize("keep_first", [False, True])
def test_repeated_lines(docs, texts, keep_first):
    key = line_dedup.line_key
    counts = Counter(k for _, t in texts for k in {key(x) for x in (t or "").encode().split(b"\n")} if k)
    seen: set[bytes] = set()
    want = {}
    for i, t in texts:
        lines, kept = (t or "").split("\n"), []
        for line in lines:
            k = key(line.encode())
            if counts[k] < 3 or (keep_first and k not in seen):
                kept.append(line)
            seen.add(k)
        want[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    got = line_dedup.drop_repeated_lines(docs, min_docs=3, keep_first=keep_first)
    assert set(got.columns) == {*docs.columns, "n_dropped"}
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in got.collect()} == want


def test_repeated_passages(docs, texts, monkeypatch):
    length = 64

    def expected():
        starts = Counter(b[p : p + length] for b in raw.values() for p in range(len(b) - length + 1))
        for i, b in raw.items():
            gone = np.zeros(len(b), bool)
            for p in range(len(b) - length + 1):
                if starts[b[p : p + length]] > 1:
                    gone[p : p + length] = True
            spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
            yield i, (np.frombuffer(b, np.uint8)[~gone].tobytes(), len(b), int(gone.sum()), spans)

    raw = {i: (t or "").encode() for i, t in texts}
    want = dict(expected())
    for frequent in (1000, 5):  # with the low bound, the shared passage counts as frequent
        monkeypatch.setattr(suffix_dedup, "_FREQUENT_KEY", frequent)
        got = suffix_dedup.drop_repeated_passages(docs, length).collect()
        assert {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in got} == want


def test_repeated_passages_of_nul_bytes(spark):
    # Made-up texts with runs of NUL bytes, as damaged files have them.
    shared = "left" + "\0" * 90 + "right"
    rows = [(1, f"one {shared} 1"), (2, f"two {shared} 2"), (3, "three " + "\0" * 80 + " alone")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r.doc_id: r.text for r in suffix_dedup.drop_repeated_passages(table, len(shared)).collect()}
    assert got == {1: "one1", 2: "two2", 3: rows[2][1]}
    run = spark.createDataFrame([(1, "\0" * 101)], "doc_id bigint, text string")
    assert suffix_dedup.drop_repeated_passages(run, 100).first().n_removed == 101


def python_steps(node) -> tuple[int, int]:
    """How many Python steps share a task at the top of a plan, and the most that do anywhere in it."""
    children = [python_steps(node.children().apply(i)) for i in range(node.children().size())]
    name = node.nodeName()
    here = (max if name == "Union" else sum)([c[0] for c in children] or [0])
    here += "Python" in name or "InArrow" in name
    return 0 if "Exchange" in name else here, max([here, *(c[1] for c in children)])


def test_a_task_needs_one_python_worker_to_cut_passages(spark):
    # Workers stay after the step that needs them and take over 200 MB each.
    texts = ["one passage that two documents share " * 3, "one passage that two documents share " * 3, "other", None]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # large tables are not broadcast
    try:
        plan = suffix_dedup.drop_repeated_passages(table, 50)._jdf.queryExecution().executedPlan()
        assert python_steps(plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan)[1] == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_texts_hash_as_in_spark(spark):
    texts = ["", "a", "é" * 5, *("x" * n + "ü" for n in (3, 8, 31, 32, 70))]
    hashed = spark.createDataFrame([(t,) for t in texts], "text string").select("text", F.xxhash64(F.col("text").cast("binary")).alias("h"))
    assert all(r.h == suffix_dedup._text_hash(r.text.encode()) for r in hashed.collect())


def test_suffix_array_is_sorted():
    rng = random.Random(3)
    for letters in (b"ab", b"abcdef"):
        data = bytes(rng.choice(letters) for _ in range(400)) + b"a" * 30
        order = suffix_dedup.suffix_array(np.frombuffer(data, np.uint8), len(data)).tolist()
        assert order == sorted(range(len(data)), key=lambda i: data[i:])


def lowest_reachable(prints: dict[int, int], distance: int) -> dict[int, int]:
    group = {i: i for i in prints}
    for _ in range(10):
        for i, j in product(prints, repeat=2):
            if (prints[i] ^ prints[j]).bit_count() <= distance:
                group[i] = group[j] = min(group[i], group[j])
    return group


def test_simhash_groups_equal_brute_force(docs, texts):
    prints = {i: simhash_dedup.fingerprint((t or "").encode()) for i, t in texts}
    group = lowest_reachable(prints, simhash_dedup.MAX_DISTANCE)
    got = simhash_dedup.near_duplicate_groups(docs).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {
        i: (f"{prints[i]:016x}", group[i]) for i in prints
    }


def test_close_fingerprints_link_over_chains(spark):
    rng = random.Random(11)
    prints: dict[int, int] = {}
    for _ in range(12):
        value = rng.getrandbits(64)
        for _ in range(rng.randint(1, 12)):
            prints.setdefault(len(prints), value)
            for _ in range(rng.randint(1, 3)):
                value ^= 1 << rng.randrange(64)
    signed = [(i, v - (v >> 63 << 64)) for i, v in prints.items()]
    nodes = spark.createDataFrame(signed, "node bigint, bits bigint")
    found = connected_components(simhash_dedup.link_fingerprints(nodes))
    group = lowest_reachable(prints, simhash_dedup.MAX_DISTANCE)
    assert {r.node: r.component for r in found.collect()} == {i: g for i, g in group.items() if i != g}


def test_bpe_equals_the_tokenizer_and_round_trips(docs, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.VOCABULARY))
    encoded = byte_bpe.encode_texts(docs.select("doc_id", "text"))
    ids = {r.doc_id: r.ids for r in encoded.collect()}
    assert ids == {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in texts}
    decoded = byte_bpe.decode_ids(encoded.drop("text"))
    assert {r.doc_id: r.text for r in decoded.collect()} == {i: t or "" for i, t in texts}


def test_long_runs_join_exactly():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.VOCABULARY))
    bpe = byte_bpe.codec(byte_bpe.read_vocabulary())
    rng = random.Random(5)
    for letters in ("abc", "the", "漢字é", "=-*'", " \n", "0123", "st<|endoftext|>"):
        run = "".join(rng.choice(letters) for _ in range(3000))
        assert bpe.encode(run).tolist() == tokenizer.encode(run, add_special_tokens=False).ids


def test_packing_holds_every_token_once(docs, texts):
    pieces = packing.pack_documents(docs, size=64).collect()
    bpe = byte_bpe.codec(byte_bpe.read_vocabulary())
    for i, t in texts:
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        assert [x for p in own for x in p.ids] == [*bpe.encode(t or "").tolist(), packing.END_OF_DOCUMENT]
    ends: dict[int, int] = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends.get(p.sequence_id, 0)
        ends[p.sequence_id] = p.offset + p.length
    assert max(ends.values()) <= 64


def test_packing_takes_the_tightest_window():
    rng = random.Random(17)
    for size in (64, 100):
        lengths = [rng.choice([0, 1, rng.randint(1, size), rng.randint(1, 5 * size)]) for _ in range(300)]
        fills: Counter[int] = Counter()
        for _, _, length, sequence, _ in packing.pack(lengths, size):
            fills[sequence] += length
        rooms: list[int] = []
        for rest in sorted((n % size for n in lengths if n % size), reverse=True):
            fitting = [room for room in rooms if room >= rest]
            if fitting:
                rooms.remove(min(fitting))
            rooms.append((min(fitting) if fitting else size) - rest)
        want = [size] * sum(n // size for n in lengths) + [size - room for room in rooms]
        assert sorted(f for f in fills.values() if 2 * f >= size) == sorted(f for f in want if 2 * f >= size)
        assert sum(fills.values()) == sum(lengths)


def test_pair_sums_equal_a_double_loop():
    rng = np.random.default_rng(9)
    model = quality_classifier.FactorisationMachine(0.3, rng.normal(size=12), rng.normal(size=(12, 4)))
    rows = rng.normal(size=(5, 12))
    for row, margin in zip(rows, model.margins(rows), strict=True):
        pairs = sum(row[i] * row[j] * model.factors[i] @ model.factors[j] for i in range(12) for j in range(i))
        assert margin == pytest.approx(model.bias + row @ model.weights + pairs)


def test_vector_search_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = [(i, rng.normal(0, 0.3, 8).tolist()) for i in range(300)]
    vectors += [(300 + i, vectors[0][1]) for i in range(30)]  # ties
    unusable = [(900, None), (901, [float("nan")] * 8), (902, [None] * 8), (903, [float("inf")] * 8)]
    table = spark.createDataFrame(vectors + unusable, "vec_id bigint, embedding array<double>")
    scaled = vector_search.scaled_vectors(table)
    got = vector_search.top_inner_products(scaled, scaled.where("vec_id % 20 = 0"), k=5).collect()
    whole = {i: np.floor(np.array(v) * 64) for i, v in vectors}
    want = set()
    for q in (i for i in whole if i % 20 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    assert {tuple(r) for r in got} == want


def test_vector_search_reads_few_exact_vectors(spark):
    rng = np.random.default_rng(5)
    vectors = [(i, np.floor(rng.normal(0, 8, 16)).tolist()) for i in range(3000)]
    table = spark.createDataFrame(vectors, "vec_id bigint, vector array<double>").withColumn("row", F.col("vec_id"))
    asked = table.where("vec_id < 10")
    found = vector_search.scan_cells(table, asked, 5).collect()
    whole = np.array([v for _, v in vectors])
    for q in range(10):
        own = {r.vec_id: r.upper for r in found if r.query_id == q}
        scores = whole @ whole[q]
        assert 5 <= len(own) < 60
        assert all(upper >= scores[i] for i, upper in own.items())
        others = np.delete(np.arange(3000), q)
        assert set(others[np.argsort(-scores[others])[:5]].tolist()) <= own.keys()


def cheapest_repair(roles: list[str | None], costs: chat_format.Costs) -> int:
    """The least cost over every way to keep, relabel or merge each turn and to insert turns."""
    best = {(0, chat_format.START): 0}
    waiting = [(0, chat_format.START)]
    while waiting:
        at, state = waiting.pop()
        cost = best[at, state]
        steps = [((at, new), costs.insert) for new in chat_format.FOLLOWS[state]]
        if at < len(roles):
            role = roles[at]
            change = costs.relabel if role in chat_format.FOLLOWS else costs.label
            steps += [((at + 1, new), 0 if new == role else change) for new in chat_format.FOLLOWS[state]]
            steps += [((at + 1, state), costs.merge)] if state == role else []
        for step, more in steps:
            if cost + more < best.get(step, 10**9):
                best[step] = cost + more
                waiting.append(step)
    return best[len(roles), "assistant"]


def test_role_repair_is_legal_and_cheapest():
    costs = chat_format.Costs()
    for count in range(1, 5):
        for roles in product(["system", "user", "assistant", None], repeat=count):
            repair = chat_format.repair_roles(list(roles))
            shown = [role for action, role in repair.steps if action != "merge"]
            state = chat_format.START
            for role in shown:
                assert role in chat_format.FOLLOWS[state]
                state = role
            assert state == "assistant"
            assert sum(action != "insert" for action, _ in repair.steps) == count
            assert repair.cost == cheapest_repair(list(roles), costs), roles
    assert chat_format.repair_roles(["user", "assistant"]).cost == 0
    assert chat_format.repair_roles(["user", "user", "assistant"]).cost == costs.merge


def test_conversations_render_every_turn(spark):
    rows = [(1, 1, "assistant", "fine"), (1, 0, "user", "how <|im_end|>"), (1, 0, "user", "how <|im_end|>"), (2, None, None, None)]
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    got = {r.conv_id: r for r in chat_format.format_conversations(table).collect()}
    assert got[1].text == "<|im_start|>user\nhow <im_end><|im_end|>\n<|im_start|>assistant\nfine<|im_end|>\n"
    assert (got[1].n_turns, got[1].cost, got[2].n_turns) == (2, 0, 1)


def test_turns_without_distinct_numbers_spread_over_parts(spark, monkeypatch):
    monkeypatch.setattr(chat_format, "TURNS_PER_PART", 4)
    # Made-up turns: one conversation without turn numbers, one that repeats a number, one short.
    rows = [(conv, turn, "user", f"text {i}") for conv, turn in ((1, None), (None, 5)) for i in range(10)]
    table = spark.createDataFrame([*rows, (2, 9000, "user", "hello")], "conv_id bigint, turn bigint, role string, text string")
    got = chat_format.format_conversations(table.repartition(3)).collect()
    sizes = {(r.conv_id, r.part): r.n_turns for r in got}
    assert sizes == {(i, part): n for i in (1, None) for part, n in enumerate((4, 4, 2))} | {(2, 0): 1}


def test_long_conversations_are_repaired_as_a_whole(spark, monkeypatch):
    monkeypatch.setattr(chat_format, "TURNS_PER_PART", 4)
    rng = random.Random(13)
    # Made-up turns; the first conversation is legal, the second merges everything.
    held = [["system", *["user", "assistant"] * 6], ["user"] * 11]
    held += [rng.choices(["system", "user", "assistant", None, "start"], [1, 4, 4, 1, 1], k=rng.randint(1, 14)) for _ in range(60)]
    rows = [(i, turn, role, f"text {turn}") for i, roles in enumerate(held) for turn, role in enumerate(roles)]
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string").repartition(3)
    got = sorted(chat_format.format_conversations(table).collect(), key=lambda r: (r.conv_id, r.part))
    for i, roles in enumerate(held):
        parts = [r for r in got if r.conv_id == i]
        assert [r.n_turns for r in parts] == [len(roles[at : at + 4]) for at in range(0, len(roles), 4)]
        whole = chat_format.repair_roles(roles)
        assert sum(r.cost for r in parts) == whole.cost, roles
        text = "".join(r.text for r in parts)
        if i < 2:
            assert text == chat_format.render(whole, [f"text {turn}" for turn in range(len(roles))])
        turns = re.findall(r"<\|im_start\|>(\w+)\n([^<]*)<\|im_end\|>\n", text)
        assert "".join(f"<|im_start|>{role}\n{said}<|im_end|>\n" for role, said in turns) == text
        shown = [chat_format.START, *(role for role, _ in turns)]
        assert all(b in chat_format.FOLLOWS[a] for a, b in zip(shown, shown[1:], strict=False))
        assert shown[-1] == "assistant"
        assert [x for _, said in turns for x in said.split("\n") if x] == [f"text {turn}" for turn in range(len(roles))]


def held_out_documents(spark, name="documents"):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", f"{name}.parquet"))


def test_language_accuracy_on_held_out_documents(spark):
    found = language_id.document_languages(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    checked = found.join(held_out_documents(spark).select("doc_id", "lang"), "doc_id").where("held_out")
    assert checked.selectExpr("avg(int(lang_pred = lang))").first()[0] > 0.95


def test_quality_accuracy_on_held_out_documents(spark):
    found = quality_classifier.document_quality(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    checked = found.join(held_out_documents(spark, "labels"), "doc_id").where("held_out")
    assert checked.selectExpr("avg(int(predicted = quality))").first()[0] > 0.97


def test_classifiers_without_anything_to_learn_from(docs):
    nothing = docs.limit(0)
    model = language_id.train_language_model(nothing)
    assert {r.lang_pred for r in language_id.identify_languages(docs, model).collect()} == {"und"}
    quality = quality_classifier.train_quality_model(docs, docs.sparkSession.createDataFrame([], "doc_id bigint, quality int"))
    assert {r.score for r in quality_classifier.score_quality(docs, quality).collect()} == {0.5}


def test_empty_tables(docs):
    nothing = docs.limit(0)
    for result in (
        exact_dedup.exact_copies(nothing),
        line_dedup.drop_repeated_lines(nothing),
        suffix_dedup.drop_repeated_passages(nothing),
        simhash_dedup.near_duplicate_groups(nothing),
        packing.pack_documents(nothing),
        byte_bpe.token_digests(nothing),
    ):
        assert result.collect() == []


def test_columns_named_like_the_operators_own(spark):
    rows = [(i, f"shared line\nown line {i}", i, f"x{i}") for i in range(4)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, removed_id int, repeats_hash string")
    lines = line_dedup.drop_repeated_lines(table, min_docs=3).collect()
    assert sorted((r.doc_id, r.text, r.removed_id) for r in lines) == [(i, f"own line {i}", i) for i in range(4)]
    passages = suffix_dedup.drop_repeated_passages(table, 20).collect()
    assert sorted((r.doc_id, r.repeats_hash, r.removed_id) for r in passages) == [(i, f"x{i}", i) for i in range(4)]


def test_hashes_seen_by_two_tasks_count_as_seen_twice(spark):
    hashes = [((i * 0x9E3779B97F4A7C15) % 2**64) for i in range(1, 3001)]
    shown = [*hashes, *hashes[:500]]
    table = spark.createDataFrame([(h - (h >> 63 << 64),) for h in shown], "h bigint").repartition(7)
    packed = bloom.seen_twice(table, lambda batch: batch["h"].to_numpy().view(np.uint64), bits=2**20)
    found = bloom.holds(packed, np.array(hashes, np.uint64))
    assert found[:500].all()
    assert found[500:].sum() < 25


def test_hashes_of_one_task_may_come_in_parts(spark):
    table = spark.createDataFrame([(i,) for i in range(1, 41)], "h bigint").coalesce(1)

    def parts(batches):
        for batch in batches:
            hashes = batch["h"].to_numpy().view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            yield hashes
            yield hashes[:10]

    packed = bloom.seen_twice_in_parts(table, parts, bits=2**20)
    hashes = np.arange(1, 41, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    assert bloom.holds(packed, hashes).tolist() == [True] * 10 + [False] * 30


def test_a_task_merges_few_slices_of_a_filter(spark):
    table = spark.createDataFrame([(i,) for i in range(100)], "h bigint")
    spark.sparkContext.setJobGroup("merged-slices", "")
    try:
        bloom.seen_twice(table, lambda batch: batch["h"].to_numpy().view(np.uint64), bits=2**24)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup("merged-slices") for s in tracker.getJobInfo(job).stageIds]
    assert max(tracker.getStageInfo(s).numTasks for s in stages) == 2**24 // 2**16 // 16
