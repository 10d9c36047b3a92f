"""Repairs of conversations equal those of a search through all edits."""

import hashlib
import random
import re
from itertools import product

import pytest

from xmlflux.llm import turns
from xmlflux.llm.turns import repair_conversations, repaired_turns

# made up for the test
TEXTS = ["Hi.", "Why? ", "and then", "", " \t", "No!", "Stop. Go", None]
ROLES = ["user", "assistant", "system", "user", "assistant", "tool", None]
INSERTS = ["", "u", "a", "ua", "au"]


def _searched(rows):
    """The report of one conversation's (turn, role, text), by trying all edits."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    faults, seen = [], set()
    for _, role, text in rows:
        bare = text.strip(" \t\n\r\v\f")
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "" if bare[-1] in ".!?" else "truncated")
        seen.add((role, text))
    choices = []
    for (_, role, text), fault in zip(rows, faults, strict=True):
        more = fault == "truncated"
        own = [("D", 3, [])]
        if fault not in ("blank", "duplicate"):
            own += [("K", more, [(role, text)]), ("R", 2 + more, [("user", text)]), ("R", 2 + more, [("assistant", text)])]
        choices.append([("I" * len(i) + e, 2 * len(i) + c, [({"u": "user", "a": "assistant"}[x], "") for x in i] + t)
                        for i in INSERTS for e, c, t in own])
    choices.append([("I" * len(i), 2 * len(i), [({"u": "user", "a": "assistant"}[x], "") for x in i]) for i in INSERTS])
    best = min(
        (sum(c for _, c, _ in way), "".join(e for e, _, _ in way), [t for _, _, ts in way for t in ts])
        for way in product(*choices)
        if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for _, _, ts in way for r, _ in ts))
    )
    numbers = [t for t, _, _ in rows if t is not None]
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:], strict=False)]
    return (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
            *(faults.count(f) for f in ("blank", "duplicate", "truncated")), sum(p not in ("su", "ua", "au") for p in pairs),
            best[0], best[1], hashlib.sha256("\n".join(":".join(t) for t in best[2]).encode()).hexdigest())


def test_repairs_equal_a_search_through_all_edits(spark):
    draw = random.Random(3)
    chats = {c: [(draw.choice([None, *range(6)]), draw.choice(ROLES), draw.choice(TEXTS)) for _ in range(draw.randint(1, 3))] for c in range(120)}
    rows = [(c, *r, "other") for c, own in chats.items() for r in own]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault string")
    repairs = repair_conversations(table, spark.createDataFrame([(c,) for c in range(-2, 120)], "conv_id long"))
    found = {r.conv_id: tuple(r)[1:] for r in repairs.collect()}
    nothing = (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert found == {c: _searched(own) for c, own in chats.items()} | {-1: nothing, -2: nothing}

    texts = {}
    for r in sorted(repaired_turns(table, repairs).collect()):
        assert r.position == len(texts.setdefault(r.conv_id, []))
        texts[r.conv_id].append(f"{r.role}:{r.text}")
    assert {c: hashlib.sha256("\n".join(texts.get(c, [])).encode()).hexdigest() for c in found} == {c: r[-1] for c, r in found.items()}


@pytest.mark.parametrize("size", [5, 200_001])
def test_long_conversations_need_no_more_than_notes(size):
    long = turns._Repair()
    for i in range(size):
        long.add(i, "system" if i == 0 else "assistant" if i % 2 == 0 else "user", "Yes.", "")
    assert long.end()[5:7] == (0, "K" * size)
    assert len(long.recent) <= turns.NOTES


def test_no_conversations_and_missing_ids(spark):
    schema = "conv_id long, turn long, role string, text string"
    assert repair_conversations(spark.createDataFrame([], schema)).collect() == []
    rows = spark.createDataFrame([(None, 0, "user", "A."), (None, 1, "assistant", "B."), (0, 0, "user", "A.")], schema)
    assert {r.conv_id: r.audit for r in repair_conversations(rows).collect()} == {None: "KK", 0: "KI"}
