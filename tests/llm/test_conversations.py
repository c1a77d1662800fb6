"""Conversation repair against all possible repairs, on made-up turns."""

from __future__ import annotations

import random
import re
from itertools import product

from airsift.llm.conversations import cheapest_audit, repair_conversations, repaired_turns

GOOD = re.compile(r"(s?(ua)+)?")


def all_repairs(codes: str):
    """(cost, audit, roles) of every way to edit the turns, with up to two inserts at a place."""
    turns = [codes[i : i + 2] for i in range(0, len(codes), 2)]
    inserts = [("", "", 0), ("I", "u", 3), ("I", "a", 3), ("II", "ua", 6), ("II", "au", 6)]
    edits = []
    for role, fault in turns:
        extra = 3 * (fault == "t")
        keep = [("K", role, extra), ("R", "u", 3 + extra), ("R", "a", 3 + extra)]
        edits.append([("D", "", 4)] + (keep if fault in "t-" else []))
    for chosen in product(inserts, *(x for e in edits for x in (e, inserts))):
        yield sum(c for *_, c in chosen), "".join(a for a, *_ in chosen), "".join(r for _, r, _ in chosen)


def test_cheapest_audit_matches_all_repairs():
    rng = random.Random(1)
    cases = {"".join(rng.choice("suua?") + rng.choice("---tbd") for _ in range(n)) for n in (0, 1, 1, 2, 2, 3, 3, 3, 3) for _ in range(12)}
    for codes in cases:
        cost, audit, roles = min(r for r in all_repairs(codes) if GOOD.fullmatch(r[2]))
        assert cheapest_audit(codes) == (cost, audit)
        initials = [t["role"][0] if t["role"] else codes[2 * t["at"]] for t in repaired_turns(codes, audit)]
        assert "".join(initials) == roles


def test_long_conversations():
    assert cheapest_audit("u-a-" * 2000) == (0, "K" * 4000)
    assert cheapest_audit("u-" * 300) == (450, "KR" * 150)


def test_repair_of_made_up_turns(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello!"), (1, 1, "user", "Hello!"), (1, 4, "assistant", "Hi"),
        (2, None, "user", " \t"), (2, None, None, None),
        (3, 7, "user", "Why?"), (3, 8, "user", "So."), (3, 9, "tool", "42."),
        (None, 1, "assistant", "Yes. \n"),
    ]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, code string")
    ids = spark.createDataFrame([(1,), (2,), (3,), (4,), (4,), (None,)], "conv_id long")
    found = {r["conv_id"]: tuple(r)[1:8] + ([tuple(t) for t in r["turns"]],) for r in repair_conversations(turns, ids).collect()}
    assert found == {
        1: (2, 0, 1, 1, 1, 7, "KKDK", [("system", "Be kind."), ("user", "Hello!"), ("assistant", "Hi")]),
        2: (0, 2, 0, 0, 1, 8, "DD", []),
        3: (0, 0, 0, 0, 2, 6, "KIKR", [("user", "Why?"), ("assistant", ""), ("user", "So."), ("assistant", "42.")]),
        4: (0, 0, 0, 0, 0, 0, "", []),
        None: (0, 0, 0, 0, 0, 3, "IK", [("user", ""), ("assistant", "Yes. \n")]),
    }
    assert repair_conversations(turns.limit(0)).collect() == []
