"""Repaired conversations against all possible edits. All turns are made up for the tests."""

from __future__ import annotations

import random
import re
from itertools import product

from peakwise.llm import conversations as conv

ROLES = ["system", "user", "assistant", "tool"]


def best_by_trial(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """The cheapest edits, found by trying all of them with up to two insertions in total."""
    options = []
    for role, fault in turns:
        stay = 5 if fault == "truncated" else 0
        own = [("D", 2, "")]
        if fault not in ("blank", "duplicate"):
            own += [("K", stay, role[0]), ("R", 1 + stay, "u"), ("R", 1 + stay, "a")]
        options.append(own)
    found = []
    inserted = [[("", 0, "")], [("I", 5, "u")], [("I", 5, "a")], [("II", 10, "ua")], [("II", 10, "au")]]
    gaps = [[("", 0, "")]] * (len(turns) + 1)
    for place in range(len(turns) + 1):
        for extra in inserted:
            slots = [*gaps[:place], extra, *gaps[place + 1:]]
            steps = [s for pair in zip(slots, [*options, [("", 0, "")]]) for s in pair]
            for edits in product(*steps):
                letters, costs, roles = zip(*edits)
                if re.fullmatch("(s?(ua)+)?", "".join(roles)):
                    found.append((sum(costs), "".join(letters)))
    return min(found)


def test_edits_are_the_cheapest_and_first_in_the_alphabet():
    draw = random.Random(2)
    for _ in range(150):
        turns = [(draw.choice(ROLES), draw.choice(["none", "none", *conv.FAULTS])) for _ in range(draw.randrange(6))]
        codes = [4 * conv.FAULTS.index(fault) + "suat".index(role[0]) for role, fault in turns]
        expected = best_by_trial(turns)
        assert conv.cheapest_edits(codes) == expected
        assert conv.cheapest_edits(codes, block=2) == expected


def test_long_conversations_take_blocks():
    draw = random.Random(3)
    codes = [draw.choice([0, 1, 2, 3, 5, 9, 13, 14]) for _ in range(1500)]
    assert conv.cheapest_edits(codes, block=100) == conv.cheapest_edits(codes, block=2000)


def test_faults_and_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be brief.", "x"), (1, 1, "user", "Is it late?", "x"), (1, 2, "assistant", "It is nine.", "x"),
        (2, 0, "user", "Hello.", "x"), (2, 0, "user", "Hello.", "x"), (2, 3, "assistant", " \t", "x"), (2, 4, "user", "Good day.", "x"),
        (3, None, None, None, "x"), (3, None, "user", "I stopped in the", "x"),
        (None, 5, "user", "A question?", "x"), (None, 6, "assistant", "An answer.", "x"),
    ]
    plans, turns = conv.repair_conversations(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, place string"))
    found = {r["conv_id"]: tuple(r)[1:] for r in plans.collect()}
    assert found == {1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 1, 1, 0, 1, 5, "KDDR"), 3: (0, 1, 0, 1, 1, 4, "DD"), None: (0, 0, 0, 0, 0, 0, "KK")}
    left = sorted((tuple(r) for r in turns.collect()), key=str)
    assert left == sorted([
        (1, 0, "system", "Be brief."), (1, 1, "user", "Is it late?"), (1, 2, "assistant", "It is nine."),
        (2, 0, "user", "Hello."), (2, 1, "assistant", "Good day."), (None, 0, "user", "A question?"), (None, 1, "assistant", "An answer.")], key=str)


def test_no_turns(spark):
    plans, turns = conv.repair_conversations(spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string"))
    assert plans.count() == turns.count() == 0
