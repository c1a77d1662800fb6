"""Repair of damaged conversations at the least cost: an optional system turn, then user and assistant in turn.

Turns can be kept, given the other role, deleted or inserted. What happens to a conversation is written as its audit, one
letter per edit. Of all ways to repair it the cheapest is taken, and of these the one whose audit comes first in ASCII
order. Both are one whole number: high digits carry the cost, and the low digits, of a fixed width, the letters, with
zeros after the last. The smaller number is the better repair, so a shortest path over the turns finds it with nothing
but additions, shifts and ``min``.

Spark finds the faults with windows over a conversation's turns and puts the repaired turns together. Python sees two
letters per turn and no text.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, COMPLETE = 3, 4, 3, 3
ROLES = {"u": "user", "a": "assistant"}
# The roles that may follow a role, by initials; "" is the start of a conversation.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
BLANK, DUPLICATE, TRUNCATED, SOUND = "b", "d", "t", "-"
SPACE = " \t\n\v\f\r"


class Audits:
    """Whole numbers for (cost, audit): costs above ``width`` bytes of letters."""

    def __init__(self, turns: int):
        # A repair never costs more than deleting every turn, which leaves room for fewer inserts than this.
        self.width = 8 * (3 * turns + 4)

    def before(self, letter: str, cost: int, rest: int) -> int:
        """The number of ``rest`` with one more edit before it."""
        high, low = rest >> self.width, rest & ((1 << self.width) - 1)
        return (high + cost << self.width) + (ord(letter) << self.width - 8) + (low >> 8)

    def read(self, number: int) -> tuple[int, str]:
        low = number & ((1 << self.width) - 1)
        return number >> self.width, low.to_bytes(self.width // 8).rstrip(b"\0").decode()


def cheapest_audit(codes: str) -> tuple[int, str]:
    """Cost and audit of a conversation, given the initial of the role and the fault of each turn as two letters."""
    turns = [codes[i : i + 2] for i in range(0, len(codes), 2)]
    audits = Audits(len(turns))

    def with_inserts(ways: dict[str, int]) -> dict[str, int]:
        # Two inserts in a row at most: a third would only repeat the first.
        for _ in range(2):
            ways = {role: min(way, audits.before("I", INSERT, ways[FOLLOWS[role][-1]])) for role, way in ways.items()}
        return ways

    # The best way from each role to the end, for the turns from the last to the first.
    never = DELETE * len(turns) + 10 * INSERT << audits.width
    ways = with_inserts({"": 0, "s": never, "u": never, "a": 0})
    for role, fault in reversed(turns):
        found = {}
        for last, follows in FOLLOWS.items():
            choices = [audits.before("D", DELETE, ways[last])]
            if fault not in (BLANK, DUPLICATE):
                extra = COMPLETE if fault == TRUNCATED else 0
                choices.append(audits.before("R", REROLE + extra, ways[follows[-1]]))
                if role in follows:
                    choices.append(audits.before("K", extra, ways[role]))
            found[last] = min(choices)
        ways = with_inserts(found)
    return audits.read(ways[""])


def repaired_turns(codes: str, audit: str) -> list[dict]:
    """The turns that an audit leaves: the position of each in the conversation and its new role, null where there is none."""
    turns, last, at = [], "", 0
    for edit in audit:
        if edit in "KR":
            last = codes[2 * at] if edit == "K" else FOLLOWS[last][-1]
            turns.append({"at": at, "role": None if edit == "K" else ROLES[last]})
        elif edit == "I":
            last = FOLLOWS[last][-1]
            turns.append({"at": None, "role": ROLES[last]})
        at += edit != "I"
    return turns


def repairs(codes: Column) -> Column:
    """Each conversation's cheapest repair, a struct of cost, audit and turns."""

    @F.pandas_udf("cost long, audit string, turns array<struct<at: int, role: string>>")
    def compute(codes: pd.Series) -> pd.DataFrame:
        found = [(cost, audit, repaired_turns(code, audit)) for code in codes for cost, audit in [cheapest_audit(code)]]
        return pd.DataFrame(found, columns=["cost", "audit", "turns"])

    return compute(codes)


def _fault(same: Column) -> Column:
    """A turn's first fault; ``same`` numbers the turns with its role and text."""
    ending = F.substring(F.rtrim(F.coalesce("text", F.lit("")), F.lit(SPACE)), -1, 1)
    return F.when(ending == "", BLANK).when(same > 1, DUPLICATE).when(~ending.isin(".", "!", "?"), TRUNCATED).otherwise(SOUND)


def repair_conversations(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): its faults, its cheapest repair and the result.

    Turns go by number, nulls first, then by role and text. Columns: conv_id; ``gaps``, the numbers missing between the
    first and the last; the turns whose first fault is to be ``blank`` (null texts too), a ``duplicate`` of the role and
    text of an earlier one, or ``truncated`` before a full stop, exclamation or question mark; ``illegal``, the
    neighbours that may not follow each other; ``cost`` and ``audit`` of the repair, with K for keep, R for another role,
    D for delete and I for insert; and the repaired ``turns`` (role, text). Blank and duplicate turns are always deleted.
    ``ids`` names conversations (conv_id) that get a row even without turns. A null conv_id is one conversation.
    A conversation is held by one task, as its result is one row.
    """
    rows = turns.select("conv_id", "turn", "role", "text")
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    same = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    initial = F.substring("role", 1, 1)
    rows = rows.withColumn("_initial", F.when(initial.isin("s", "u", "a"), initial).otherwise("?"))
    rows = rows.withColumns({"_pair": F.concat(F.lag("_initial").over(order), "_initial"), "_fault": _fault(same), "_at": F.row_number().over(order)})
    turn = F.struct("_at", "role", "text", F.concat("_initial", "_fault").alias("code"))
    gaps = F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn")
    found = rows.groupBy("conv_id").agg(
        F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("_fault") == fault).alias(name) for name, fault in (("blank", BLANK), ("duplicate", DUPLICATE), ("truncated", TRUNCATED))],
        F.count_if(~F.col("_pair").isin("su", "ua", "au")).alias("illegal"),
        F.array_sort(F.collect_list(turn)).alias("_turns"),
    )
    found = found.withColumn("_repair", repairs(F.array_join(F.transform("_turns", lambda t: t["code"]), "")))

    def repaired(edit: Column) -> Column:
        kept = F.get("_turns", edit["at"])
        return F.struct(F.coalesce(edit["role"], kept["role"]).alias("role"), F.coalesce(kept["text"], F.lit("")).alias("text"))

    counts = ["gaps", "blank", "duplicate", "truncated", "illegal"]
    found = found.select("conv_id", *counts, "_repair.cost", "_repair.audit", F.transform("_repair.turns", repaired).alias("turns"))
    if ids is None:
        return found
    wanted = ids.select(F.col("conv_id").alias("_id")).distinct()
    named = wanted.join(found, F.col("_id").eqNullSafe(F.col("conv_id")), "left")
    zeros = [F.coalesce(c, F.lit(0)).alias(c) for c in [*counts, "cost"]]
    none = F.array().cast(found.schema["turns"].dataType)
    return named.select(F.col("_id").alias("conv_id"), *zeros, F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("turns", none).alias("turns"))
