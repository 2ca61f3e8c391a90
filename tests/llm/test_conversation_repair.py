"""Conversation repair against an exhaustive search, on small conversations made up for these tests."""

import hashlib
import heapq
import random

import pytest
from pyspark.sql import functions as F

from trialframe.llm import conversation_repair as CR

SCHEMA = "conv_id long, turn long, role string, text string, step string, cost int"


def _made_up(seed, conversations):
    rng = random.Random(seed)
    rows = []
    for conv in range(conversations):
        for turn in range(rng.randint(1, 7)):
            role = rng.choice(["user", "user", "assistant", "assistant", "system", "other", None])
            text = rng.choice(["Yes.", "Why?", "And so", "", " \t", None, f"Number {rng.randint(0, 99)}!", "é…", "Ends. "])
            number = rng.choice([turn, turn, turn, turn * 2, None])
            rows.append((conv, number, role, text, "x", 1))
    return [*rows, rows[3], rows[3], (None, 1, "user", "Lost?", "x", 1), (900, 1, "user", " ", "x", 1)]


def _faults(rows):
    """(role, text, fault) in order; text and role of null are one space."""
    turns = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in rows]
    turns.sort(key=lambda row: (row[0] is not None, row[0] or 0, row[1], hashlib.sha256(row[2].encode()).hexdigest()))
    seen, found = set(), []
    for turn, role, text in turns:
        bare = text.strip(" \t\n\v\f\r")
        fault = "b" if not bare else "d" if (role, text) in seen else "." if bare[-1] in ".!?" else "t"
        seen.add((role, text))
        found.append((turn, role, text, fault))
    return found


def _cheapest(turns):
    """(cost, letters, repaired lines) by trying edits in the order of their cost and letters."""
    heap = [(0, "", 0, ())]
    while True:
        cost, letters, at, kept = heapq.heappop(heap)
        initials = "".join(role[:1] or " " for role, _ in kept)
        body = initials[1:] if initials[:1] == "s" else initials
        if body != ("ua" * len(body))[: len(body)]:
            continue
        if at == len(turns) and len(body) % 2 == 0 and (body or not initials):
            return cost, letters, kept
        if letters[-3:] != "III":
            for role in ("user", "assistant"):
                heapq.heappush(heap, (cost + 5, letters + "I", at, (*kept, (role, ""))))
        if at < len(turns):
            _, role, text, fault = turns[at]
            heapq.heappush(heap, (cost + 2, letters + "D", at + 1, kept))
            if fault not in "bd":
                extra = 5 * (fault == "t")
                heapq.heappush(heap, (cost + extra, letters + "K", at + 1, (*kept, (role, text))))
                for other in ("user", "assistant"):
                    heapq.heappush(heap, (cost + extra + 1, letters + "R", at + 1, (*kept, (other, text))))


def _expected(rows):
    turns = _faults(rows)
    cost, letters, kept = _cheapest(turns)
    numbers = [t for t, *_ in turns if t is not None]
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(turns, turns[1:])]
    return (
        max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
        *[sum(f == fault for *_, f in turns) for fault in "bdt"],
        sum(pair not in ("su", "ua", "au") for pair in pairs),
        cost,
        letters,
        hashlib.sha256("\n".join(f"{r}:{x}" for r, x in kept).encode()).hexdigest(),
    )


@pytest.mark.parametrize("piece_rows", [2, 5, 5000])
def test_repairs_are_the_cheapest_and_alphabetically_first(spark, piece_rows):
    rows = _made_up(piece_rows, 60)
    turns = spark.createDataFrame(rows, SCHEMA)
    known = turns.union(spark.createDataFrame([(901, 0, "user", "Gone.", "x", 1)], SCHEMA))
    got = CR.conversation_report(CR.repair_conversations(turns, piece_rows), known).collect()
    by_conversation = {901: []}
    for conv, turn, role, text, *_ in rows:
        by_conversation.setdefault(conv, []).append((turn, role, text))
    assert {row["conv_id"]: tuple(row)[1:] for row in got} == {c: _expected(r) for c, r in by_conversation.items()}
    assert len(got) == len(by_conversation)


def test_prices_are_distances_and_a_long_conversation_takes_few_steps():
    faults = ".t" * 4000
    price = CR.auction("uu" * 4000, faults, CR.END)
    assert price[0, CR.NOTHING] == 4000 * 2 + 4000 // 2
    assert CR.first_edits("uu", "..", CR.END, CR.NOTHING, CR.auction("uu", "..", CR.END)) == "KR"


def test_steps_hold_the_repaired_turns(spark):
    rows = [(1, 0, "system", "Be kind.", "x", 1), (1, 1, "assistant", "Hello.", "x", 1), (1, 2, "user", "Hi!", "x", 1), (1, 3, "assistant", "", "x", 1)]
    steps = CR.repair_conversations(spark.createDataFrame(rows, SCHEMA)).orderBy("step").collect()
    assert [(s["edit"], s["role"], s["text"]) for s in steps] == [
        ("K", "system", "Be kind."), ("R", "user", "Hello."), ("R", "assistant", "Hi!"), ("D", "assistant", ""),
    ]
    assert sum(s["cost"] for s in steps) == 4


def test_empty_table(spark):
    turns = spark.createDataFrame([], SCHEMA)
    assert CR.conversation_report(CR.repair_conversations(turns), turns).count() == 0
