"""Removal of repeated passages against a search through all earlier documents."""

from __future__ import annotations

import random

import pytest

from peakwise.llm import repeated_spans


def without_repeats(docs: dict[int, str], least: int) -> dict[int, str]:
    """The texts left if documents are read by id and each run of sentences stays only where it is met first."""
    seen, left = set(), {}
    for doc, text in sorted(docs.items()):
        sentences = repeated_spans.SENTENCE.findall(text)
        words = [tuple(s.lower().split()) for s in sentences]
        size = lambda a, b: sum(map(len, words[a:b + 1]))
        every = [(a, b) for a in range(len(words)) for b in range(a, len(words)) if size(a, b) >= least]
        shortest = [(a, b) for a, b in every if (a, b - 1) not in every or (a + 1, b) not in every]
        gone = set()
        for a, b in sorted(shortest):
            run = tuple(words[a:b + 1])
            if run in seen:
                gone |= set(range(a, b + 1))
            seen.add(run)
        left[doc] = "".join(s for i, s in enumerate(sentences) if i not in gone)
    return left


@pytest.mark.parametrize("chunk", [500, 3])
def test_equal_to_a_search_through_earlier_documents(table_of, monkeypatch, chunk):
    monkeypatch.setattr(repeated_spans, "CHUNK", chunk)
    draw = random.Random(4)
    sentences = [" ".join(draw.choices("abcdefghij", k=draw.choice([1, 3, 7, 12]))) + draw.choice([".", "!\n", "? "]) for _ in range(25)]
    docs = {i: "".join(draw.choices(sentences, k=draw.randrange(1, 12))) for i in range(120)}
    found = repeated_spans.remove_repeats(table_of(list(docs.items()))).collect()
    assert {r["doc_id"]: r["text"] for r in found} == without_repeats(docs, repeated_spans.RUN_WORDS)


def test_a_passage_that_most_documents_hold(table_of):
    passage = " ".join(f"w{i}" for i in range(40)) + "."
    docs = table_of([(i, f"{passage} Number {i} is here.") for i in range(3000)])
    left = {r["doc_id"]: r["text"] for r in repeated_spans.remove_repeats(docs.repartition(5)).collect()}
    assert left[0] == f"{passage} Number 0 is here." and all(left[i] == f" Number {i} is here." for i in range(1, 3000))


def test_very_long_texts(table_of):
    text = " ".join(f"w{i}{'.' if i % 9 == 0 else ''}" for i in range(200_000))
    rows = repeated_spans.remove_repeats(table_of([(1, text), (2, text)])).orderBy("doc_id").collect()
    assert rows[0]["text"] == text and len(rows[1]["text"].split()) < repeated_spans.RUN_WORDS
