"""Spelling groups against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from peakwise.llm import spelling


def one_edit(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter parts two words."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)):] == b[same + 1:]


def grouped(counts: dict[str, int], times: int) -> dict[str, tuple]:
    near = {w: sorted((o for o in counts if one_edit(w, o)), key=lambda o: (-counts[o], o)) for w in counts}
    form = {w: near[w][0] if near[w] and counts[near[w][0]] >= times * counts[w] else None for w in counts}

    def root(word: str) -> str:
        return word if form[word] is None else root(form[word])

    return {w: (form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


@pytest.mark.parametrize("letters, part_words", [("ab", 50_000), ("abé", 50_000), ("ab", 7)])
def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch, letters, part_words):
    monkeypatch.setattr(spelling, "PART_WORDS", part_words)
    draw = random.Random(1)
    counts = {"".join(draw.choices(letters, k=draw.choice([7, 7, 8, 9, 12]))): 3 ** draw.randrange(9) for _ in range(250)}
    counts |= {"b" * 3000: 1, "b" * 2999 + "a": 50, "b" * 3001: 2}
    words = spark.createDataFrame(list(counts.items()), "word string, n bigint")
    found = {r["word"]: tuple(r)[1:] for r in spelling.group_spellings(words, times=3).collect()}
    assert found == grouped(counts, 3)


def test_words_are_counted_in_whole_texts(spark):
    long = "x" * 100_000
    rows = [("Spelling, SPELLING spelling_spelling", "a"), ("Éclairs éclairs ÉCLAIRS", "b"), (None, "c"), ("", "d"), (f"spelled {long}", "e"), ("日本spelled", "f")]
    found = spelling.count_words(spark.createDataFrame(rows, "text string, word string"))
    assert {r["word"]: r["n"] for r in found.collect()} == {"spelling": 4, "Éclairs": 2, "éclairs": 1, "spelled": 2, long: 1}


def test_no_words_give_no_groups(spark, nothing):
    assert spelling.group_spellings(spelling.count_words(nothing)).count() == 0
