"""Repaired conversations against a plain search for the cheapest edits."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from orderlens.llm import turn_repair
from orderlens.llm.turn_repair import describe_repairs, repair_turns, repaired_turns

CHARACTER = re.compile(r"[^\x20\x09-\x0D]")
SCHEMA = "conv_id long, turn long, role string, text string"
FULL, AFTER, NEXT = {"u": "user", "a": "assistant"}, {"s": 1, "u": 2, "a": 3}, "uuau"


def plain_repair(rows: list[tuple]) -> tuple:
    """Faults, cost, audit and repaired turns, by trying edits in order of (cost, audit)."""
    seen, faults = set(), []
    for _, _, role, text in rows:
        if not CHARACTER.search(text):
            faults.append("blank")
        elif (role, text) in seen:
            faults.append("duplicate")
        else:
            faults.append("" if CHARACTER.findall(text)[-1] in ".!?" else "truncated")
        seen.add((role, text))
    heap, done = [(0, "", 0, 0, ())], set()
    while True:
        cost, audit, i, state, out = heapq.heappop(heap)
        if i == len(rows) and state in (0, 3):
            return faults, cost, audit, out
        if (i, state) in done:
            continue
        done.add((i, state))
        to = NEXT[state]
        heapq.heappush(heap, (cost + 3, audit + "I", i, AFTER[to], (*out, (FULL[to], ""))))
        if i == len(rows):
            continue
        _, _, role, text = rows[i]
        heapq.heappush(heap, (cost + 4, audit + "D", i + 1, state, out))
        if faults[i] in ("", "truncated"):
            more = 3 * (faults[i] == "truncated")
            heapq.heappush(heap, (cost + 3 + more, audit + "R", i + 1, AFTER[to], (*out, (FULL[to], text))))
            if role[:1] == to or (role[:1] == "s" and state == 0):
                heapq.heappush(heap, (cost + more, audit + "K", i + 1, AFTER[role[:1]], (*out, (role, text))))


def expected(rows: list[tuple]) -> dict:
    plain = [(c, t, " " if r is None else r, " " if x is None else x) for c, t, r, x in rows]
    out = {}
    for conv in {row[0] for row in rows}:
        turns = sorted((r for r in plain if r[0] == conv), key=lambda r: (r[1] is not None, r[1] or 0, r[2], r[3]))
        faults, cost, audit, said = plain_repair(turns)
        numbers = {t[1] for t in turns if t[1] is not None}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        illegal = sum(a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        digest = hashlib.sha256("\n".join(f"{r}:{x}" for r, x in said).encode()).hexdigest()
        out[conv] = (gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit, digest), said
    return out


def made_up_turns(conversations: int, most: int) -> list[tuple]:
    """Invented turns with every fault, odd roles, equal rows and missing values."""
    rng = random.Random(11)
    roles = ["user"] * 5 + ["assistant"] * 5 + ["system", "tool", None, "", "a:b"]
    texts = ["Yes.", "No!", "cut off", "", " \n", None, "a: b?", "Why? ", "KD.", "é."]
    rows = []
    for conv in [None, *range(conversations)]:
        for _ in range(rng.randint(1, most)):
            turn = rng.choice([None, *range(most)])
            rows += [(conv, turn, rng.choice(roles), rng.choice(texts) if rng.random() < 0.6 else f"{rng.random()}.")] * rng.choice([1, 1, 1, 1, 3])
    return rows


@pytest.mark.parametrize("chunk_bits", [16, 1])
def test_repairs_are_the_cheapest_with_the_least_audit(spark, monkeypatch, chunk_bits):
    monkeypatch.setattr(turn_repair, "CHUNK_BITS", chunk_bits)
    rows = made_up_turns(150, 12)
    turns = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' as at", "1 as edits").repartition(5)
    edited = repair_turns(turns)
    want = expected(rows)
    got = {r[0]: tuple(r[1:]) for r in describe_repairs(edited, turns).collect()}
    assert got == {conv: row for conv, (row, _) in want.items()}
    said: dict = {}
    for r in repaired_turns(edited).orderBy("at", "nth").collect():
        said.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    assert {conv: tuple(turns) for conv, turns in said.items()} == {conv: s for conv, (_, s) in want.items() if s}


def test_conversations_without_turns(spark):
    ids = spark.createDataFrame([(5,), (5,), (None,)], "conv_id long")
    rows = describe_repairs(repair_turns(spark.createDataFrame([], SCHEMA)), ids).collect()
    nothing = hashlib.sha256().hexdigest()
    assert sorted(rows, key=str) == [(5, 0, 0, 0, 0, 0, 0, "", nothing), (None, 0, 0, 0, 0, 0, 0, "", nothing)]
