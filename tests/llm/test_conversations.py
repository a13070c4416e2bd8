"""Transcript repair against a plain search for the cheapest edits."""

import hashlib
import heapq
from random import Random

import numpy as np
import pytest

from ledgerflow.llm import conversations
from ledgerflow.llm.conversations import audited_conversations, cheapest_edits, repair_conversations

SCHEMA = "conv_id bigint, turn bigint, role string, text string, place int, audit string, key int, row int, part int"


def brute_force(codes):
    """Search all edits by cost and ASCII order; states say which role may come next."""
    follow = {("start", 0): "system", ("start", 1): "user", ("system", 1): "user", ("user", 2): "pair", ("pair", 1): "user"}
    heap, done = [(0, "", 0, "start")], set()
    while heap:
        cost, audit, i, state = heapq.heappop(heap)
        if i == len(codes) and state in ("start", "pair"):
            return cost, audit
        if (i, state) in done:
            continue
        done.add((i, state))
        if i < len(codes):
            initial, fault = divmod(int(codes[i]), 4)
            heapq.heappush(heap, (cost + 4, audit + "D", i + 1, state))
            if fault < 2:
                for role in range(3):
                    if (state, role) in follow and (role == initial or role):
                        edit, price = ("K", 0) if role == initial else ("R", 3)
                        heapq.heappush(heap, (cost + price + 3 * fault, audit + edit, i + 1, follow[state, role]))
        for role in (1, 2):
            if (state, role) in follow:
                heapq.heappush(heap, (cost + 3, audit + "I", i, follow[state, role]))


@pytest.mark.parametrize("part", [1, 2, 3, 5, 512])
def test_edits_are_the_cheapest_and_first(monkeypatch, part):
    monkeypatch.setattr(conversations, "PART", part)
    draw = np.random.default_rng(part)
    for n in range(13):
        for _ in range(60):
            kinds = draw.choice([0, 0, 0, 1, 2, 3], n) if draw.random() < 0.7 else draw.integers(0, 4, n)
            codes = 4 * draw.integers(0, 4, n) + kinds
            assert cheapest_edits(codes) == brute_force(codes), codes


def test_a_long_transcript(monkeypatch):
    codes = 4 * np.random.default_rng(1).choice([1, 2], 20_000) + np.random.default_rng(2).choice([0, 0, 0, 1, 2], 20_000)
    found = cheapest_edits(codes)
    assert found == brute_force(codes)


def plain_repair(rows):
    """All results of one transcript, worked out turn by turn."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", r[2] or ""))
    seen, codes, counts = set(), [], [0, 0, 0, 0]
    for _, role, text in rows:
        said = (text or "").strip(" \t\n\x0b\f\r")
        fault = 2 if not said else 3 if (role, text) in seen else 0 if said[-1] in ".!?" else 1
        seen.add((role, text))
        counts[fault] += 1
        codes.append(4 * {"s": 0, "u": 1, "a": 2}.get((role or "")[:1], 3) + fault)
    turns = {t for t, _, _ in rows if t is not None}
    initials = [(role or "")[:1] for _, role, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    cost, audit = brute_force(codes)
    out, left = [], iter(rows)
    for edit in audit:
        row = next(left) if edit != "I" else (None, None, "")
        if edit != "D":
            pairs = len([r for r, _ in out if not r.startswith("s")])
            out.append((row[1] if edit == "K" else ("user", "assistant")[pairs % 2], row[2]))
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    return (gaps, counts[2], counts[3], counts[1], illegal, cost, audit, digest), out


def made_up_transcripts(seed, count=150):
    """Chat turns made up for the test, with nulls, repeated turns, odd roles and blank texts."""
    draw = Random(seed)
    roles = ["user", "assistant"] * 4 + ["system", "userdata", "", None, "User", "tool"]
    texts = ["Yes.", "No!", "Why?", "and", "", None, " \n", "é. ", "a\nb?", "Yes"]
    return {conv: [(draw.choice([None, *range(9)]), draw.choice(roles), draw.choice(texts) if draw.random() < 0.5 else f"Line {i}.")
                   for i in range(draw.randrange(1, 10))] for conv in [*range(count), None]}


def test_audits_and_turns_equal_a_plain_repair(spark):
    chats = made_up_transcripts(5)
    table = spark.createDataFrame([(c, *row, 0, "", 0, 0, 0) for c, rows in chats.items() for row in rows], SCHEMA).repartition(4)
    wanted = {conv: plain_repair(rows) for conv, rows in chats.items()}
    got = {row[0]: tuple(row[1:]) for row in audited_conversations(spark, table).collect()}
    assert got == {conv: counts for conv, (counts, _) in wanted.items()}
    turns = {}
    for row in sorted(repair_conversations(spark, table).turns.collect(), key=lambda r: r["place"]):
        turns.setdefault(row["conv_id"], []).append((row["role"], row["text"]))
    assert turns == {conv: out for conv, (_, out) in wanted.items() if out}


def test_one_transcript_over_many_tasks(spark):
    """A transcript that is spread over partitions is still repaired as a whole; its turns are made up."""
    draw = Random(8)
    rows = [(i, draw.choice(["user", "assistant"]), draw.choice([f"Line {i}.", "again.", "cut"])) for i in range(1500)]
    table = spark.createDataFrame([(7, *row) for row in rows], "conv_id bigint, turn bigint, role string, text string").repartition(5)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        row = audited_conversations(spark, table).first()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert tuple(row[1:]) == plain_repair(rows)[0]


def test_empty_table(spark):
    repaired = repair_conversations(spark, spark.createDataFrame([], SCHEMA))
    assert repaired.audits.collect() == [] and repaired.turns.collect() == []
