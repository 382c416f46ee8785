"""Repair of conversations whose turns were lost, repeated, emptied or mislabelled.

A sound conversation may open with a system turn, and then user and assistant
take turns, the assistant last. Edits keep, relabel, delete or insert turns at a cost.
The cheapest ones follow from a shortest path whose nodes are a turn and what
may come next. Its weights are integers: the high digits carry the cost, and
below them each edit has a digit of fixed place, first edit first, with zeros
after the last one. So the smallest integer has the least cost and, among
equals, the first list of edits in alphabetical order, and a plain minimum decides.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peakwise.llm.tables import written

#: Letters of the edits (delete, insert, keep, relabel) in alphabetical order; their digits are 1 to 4.
EDITS = "DIKR"
DELETE, INSERT, KEEP, RELABEL = 1, 2, 3, 4
COSTS = {KEEP: 0, RELABEL: 1, DELETE: 2, INSERT: 5}
#: What a cut-off turn costs if it stays.
CUT_OFF = 5
DIGIT = 3  # bits
#: What came last: nothing, a system turn, a user turn or an assistant turn; and what an initial leads to from there.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {NOTHING: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
COMPLETE = (NOTHING, ASSISTANT)
#: The role that an inserted or relabelled turn gets.
TURN = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
FAULTS = ["none", "blank", "duplicate", "truncated"]
INITIALS = "sua"
#: Turns whose edits one integer holds; the edits after them are replaced by their rank.
BLOCK = 500
VISIBLE = r"[^\x20\x09-\x0D]"


def cheapest_edits(codes: list[int], block: int = BLOCK) -> tuple[int, str]:
    """The cost and the letters of the best edits for turns given as 4 * fault + initial.

    Runs from the last turn to the first. Integers grow by a digit a turn, so after
    each block the edits found so far are stored, and the at most four different
    ones go on as a last digit with their rank. The work is in proportion to the turns.
    """
    top = DIGIT * (3 * block + 4)  # place of the first edit; the rank stands at place 0
    low = (1 << top + DIGIT) - 1

    def before(edit: int, cost: int, rest: int | None) -> int | None:
        """The weight of an edit followed by the edits of ``rest``."""
        if rest is None:
            return None
        edits, rank = rest & low & ~7, rest & 7
        return (rest >> top + DIGIT) + cost << top + DIGIT | edit << top | edits >> DIGIT | rank

    least = lambda weights: min((w for w in weights if w is not None), default=None)

    def with_inserts(weights: list) -> list:
        """Up to two turns may be inserted in one place; more only repeat what came last."""
        for _ in range(2):
            weights = [least([w, before(INSERT, COSTS[INSERT], weights[TURN[s]])]) for s, w in enumerate(weights)]
        return weights

    tails: list[list[int]] = []
    weights = with_inserts([0 if s in COMPLETE else None for s in range(4)])
    for done, code in enumerate(reversed(codes), 1):
        fault, initial = FAULTS[code >> 2], INITIALS[code & 3:(code & 3) + 1]
        stay = CUT_OFF if fault == "truncated" else 0
        after = []
        for state, following in NEXT.items():
            options = [before(DELETE, COSTS[DELETE], weights[state])]
            if fault not in ("blank", "duplicate"):
                options.append(before(RELABEL, COSTS[RELABEL] + stay, weights[TURN[state]]))
                if initial in following:
                    options.append(before(KEEP, COSTS[KEEP] + stay, weights[following[initial]]))
            after.append(least(options))
        weights = with_inserts(after)
        if done % block == 0:
            tails.append(sorted({w & low for w in weights if w is not None}))
            weights = [None if w is None else w >> top + DIGIT << top + DIGIT | tails[-1].index(w & low) for w in weights]
    best, letters = weights[NOTHING], []
    edits = best & low
    for tail in [*reversed(tails), None]:
        for place in range(top, 0, -DIGIT):
            if not (digit := edits >> place & 7):
                break
            letters.append(EDITS[digit - 1])
        edits = tail[edits & 7] if tail else 0
    return best >> top + DIGIT, "".join(letters)


def turns_left(codes: list[int], audit: str) -> list[dict]:
    """The turns after the edits: ``at``, the place among the old ones (None if inserted), and ``role``, if it is a new one."""
    left, last, at = [], NOTHING, 0
    for edit in audit:
        if edit in "KR":
            left.append({"at": at, "role": None if edit == "K" else ROLES[TURN[last]]})
        elif edit == "I":
            left.append({"at": None, "role": ROLES[TURN[last]]})
        if edit != "D":
            last = NEXT[last][INITIALS[codes[at] & 3]] if edit == "K" else TURN[last]
        at += edit != "I"
    return left


def illegal_pairs(codes: list[int]) -> int:
    """Neighbouring turns other than system and user, user and assistant, assistant and user."""
    sound = {(0, 1), (1, 2), (2, 1)}
    return sum((a & 3, b & 3) not in sound for a, b in zip(codes, codes[1:]))


PLAN = pa.struct([("illegal", pa.int64()), ("cost", pa.int64()), ("audit", pa.string()),
                  ("left", pa.list_(pa.struct([("at", pa.int32()), ("role", pa.string())])))])


def planned(conversations: pa.Array) -> pa.Array:
    """The edits of conversations given as arrays of turn codes."""
    out = []
    for codes in conversations.to_pylist():
        cost, audit = cheapest_edits(codes)
        out.append({"illegal": illegal_pairs(codes), "cost": cost, "audit": audit, "left": turns_left(codes, audit)})
    return pa.array(out, PLAN)


def turns_in_order(turns: DataFrame) -> DataFrame:
    """All turns with ``place``, which grows along each conversation: by turn
    (null first), then by role and text. Null roles and texts are empty.

    The order comes from one sort over ranges, so a conversation of any length spreads over tasks.
    """
    kept = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return written(kept.orderBy("conv_id", "turn", "role", "text").withColumn("place", F.monotonically_increasing_id()), "turns")


def turn_codes(ordered: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``place`` and ``code``: 4 times the turn's first fault plus its initial."""
    first = ordered.groupBy("conv_id", F.xxhash64("role", "text")).agg(F.min("place").alias("place")).select("place", F.lit(True).alias("new"))
    initial = (F.when(F.startswith("role", F.lit("s")), 0).when(F.startswith("role", F.lit("u")), 1)
               .when(F.startswith("role", F.lit("a")), 2).otherwise(3))
    fault = (F.when(~F.col("text").rlike(VISIBLE), 1).when(F.col("new").isNull(), 2)
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), 3).otherwise(0))
    return ordered.join(first, "place", "left").select("conv_id", "turn", "place", (4 * fault + initial).alias("code"))


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What is wrong with each conversation, and the repaired turns.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. The first table
    has a row per conversation: ``gaps`` (turn numbers missing between the
    first and the last), the numbers of ``blank``, ``duplicate`` and
    ``truncated`` turns (each by its first fault) and of ``illegal``
    neighbours, the ``cost`` of the repair and its ``audit``, a letter per
    edit: D, I, K or R. The second has the turns left, numbered from 0, with
    ``conv_id, turn, role, text``; a conversation may lose all.

    Turns without a conversation id form one conversation. Repeated rows are duplicates. A
    conversation's codes, a few bytes a turn, are gathered for its audit; texts are not.
    """
    ordered = turns_in_order(turns)
    sequence = F.array_sort(F.collect_list(F.struct("place", "turn", "code")))
    grouped = turn_codes(ordered).groupBy("conv_id").agg(sequence.alias("turns"))
    numbers, codes = F.array_compact("turns.turn"), F.col("turns.code")
    times = lambda fault: F.size(F.filter(codes, lambda c: F.floor(c / 4) == FAULTS.index(fault))).cast("bigint").alias(fault)
    plan = F.arrow_udf(planned, "illegal bigint, cost bigint, audit string, left array<struct<at:int,role:string>>")
    gaps = F.when(F.size(numbers) > 0, F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(F.array_distinct(numbers))).otherwise(0)
    plans = written(grouped.select("conv_id", gaps.cast("bigint").alias("gaps"), *map(times, FAULTS[1:]), F.col("turns.place").alias("places"),
                                   plan(codes).alias("plan")).select("*", "plan.*").drop("plan"), "plans")
    left = plans.select("conv_id", "places", F.posexplode("left").alias("turn", "edit")).select(
        "conv_id", F.col("turn").cast("bigint").alias("turn"), F.col("edit.role").alias("new_role"), F.get("places", F.col("edit.at")).alias("place"))
    repaired = left.join(ordered.select("place", "role", "text"), "place", "left").select(
        "conv_id", "turn", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return plans.drop("places", "left"), repaired
