"""Operators that compare or arrange whole tables, against brute force. All texts here are made up for the tests."""

from __future__ import annotations

import math
import os
import random
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from peakwise.llm import nearest, packing, repeated_spans, sharding, similar_texts
from peakwise.llm.components import components

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def word_sets(text: str | None) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def brute_components(rows: list) -> Counter:
    sets = [word_sets(r.text) for r in rows]
    holders, group = defaultdict(list), list(range(len(rows)))

    def root(i: int) -> int:
        while group[i] != i:
            group[i] = i = group[group[i]]
        return i

    for i, s in enumerate(sets):
        for gram in s:
            holders[gram].append(i)
    for i, s in enumerate(sets):
        for j, common in Counter(j for gram in s for j in holders[gram] if j < i).items():
            if 100 * common >= 80 * (len(s) + len(sets[j]) - common):
                group[root(i)] = root(j)
    least = {}
    for i, r in enumerate(rows):
        if r.doc_id is not None:
            least[root(i)] = min(r.doc_id, least.get(root(i), r.doc_id))
    return Counter((r.doc_id, len(sets[i]), least.get(root(i)) if sets[i] else r.doc_id) for i, r in enumerate(rows))


def changed(words: list[str], n: int, draw: random.Random) -> str:
    words = list(words)
    for i in draw.sample(range(len(words)), n):
        words[i] = f"new{draw.randrange(10**6)}"
    return " ".join(words)


def test_similar_documents(documents, table_of, nothing):
    """A family of copies with a few changed words each has similar and dissimilar pairs, linked in chains."""
    draw = random.Random(3)
    base = [f"w{draw.randrange(5000)}" for _ in range(150)]
    family = [(10_000 + i, changed(base, draw.randint(0, 6), draw)) for i in range(120)]
    short = [(20_000 + i, t) for i, t in enumerate(["a b", "A  b", "a b c d e f", "a b c d e f g", "", " \n", None, "a b c d e"])]
    docs = documents.union(table_of(family + short))
    got = Counter((r.doc_id, r.n_shingles, r.component_id) for r in similar_texts.similar_documents(docs).collect())
    assert got == brute_components(docs.collect())
    assert similar_texts.similar_documents(nothing).count() == 0


def test_one_of_each(table_of):
    docs = table_of([(3, "a b c d e f"), (1, "A b c d e f"), (1, "A b c d e f"), (1, "another text"), (2, "x y z"), (None, "x y"), (None, "X Y"), (None, "x y z"), (4, None)])
    out = similar_texts.one_of_each(docs)
    assert out.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in out.collect()) in [
        Counter([(1, "A b c d e f"), (1, "another text"), (2, "x y z"), (None, unnamed), (4, None)]) for unnamed in ("x y", "X Y")]
    assert similar_texts.one_of_each(docs.limit(0)).count() == 0


def test_components_of_chains(spark):
    edges = [(i, i + 1) for i in range(0, 40)] + [(100, 101), (7, 7)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_repeated_passages(table_of, nothing):
    passage = " ".join(f"This is sentence number {i} of it." for i in range(8))
    own = lambda k: f"Only document {k} says this short thing.\n"
    docs = table_of([(5, own(5) + passage + "\n" + own(55)), (2, own(2) + passage), (9, passage), (7, own(7) + "Common line.\n"), (8, own(8) + "Common line.\n"), (None, passage), (4, None), (3, "")])
    out = repeated_spans.remove_repeats(docs)
    assert out.columns == [*docs.columns, "n_removed"]
    assert {(r.doc_id, r.text, r.n_removed) for r in out.collect()} == {
        (5, own(5) + own(55), 8), (2, own(2) + passage, 0), (9, "", 8), (7, own(7) + "Common line.\n", 0), (8, own(8) + "Common line.\n", 0), (None, "", 8), (4, None, 0), (3, "", 0)}
    assert repeated_spans.remove_repeats(nothing).count() == 0


def test_runs_cover_passages_of_whole_lines():
    draw = random.Random(5)
    for _ in range(200):
        passage = "".join(" ".join(["word"] * draw.randint(1, 25)) + ". " for _ in range(draw.randint(1, 9))).strip() + "\n"
        if len(passage.split()) < repeated_spans.RUN_WORDS:
            continue
        alone = set(repeated_spans.sentence_runs(passage)[0].tolist())
        hashes, first, last = repeated_spans.sentence_runs("Before it.\n" + passage + "And after it there is more.")
        spans = [int(a) << 32 | int(b) for h, a, b in zip(hashes.tolist(), first, last) if h in alone]
        assert repeated_spans.without_sentences("Before it.\n" + passage + "And after it there is more.", spans)[0] == "Before it.\nAnd after it there is more."


def test_passages_inside_a_line_go_whole(table_of):
    """The last sentence alone is too short for a run, and more text follows it in its line."""
    passage = " ".join(f"w{i}" for i in range(30)) + ". " + " ".join(f"v{i}" for i in range(25)) + "."
    docs = table_of([(i, f"Only {i} begins so. {passage} Only {i} ends so.") for i in (1, 2)])
    assert {(r.doc_id, r.text, r.n_removed) for r in repeated_spans.remove_repeats(docs).collect()} == {
        (1, f"Only 1 begins so. {passage} Only 1 ends so.", 0), (2, "Only 2 begins so. Only 2 ends so.", 2)}


@pytest.mark.parametrize("seed", range(20))
def test_plan_fills_sequences(seed):
    draw = random.Random(seed)
    counts = {length: draw.randint(1, 50) for length in draw.sample(range(1, 101), draw.randint(1, 60))}
    used, taken = defaultdict(list), Counter()
    for length, first, last, sequence, offset in packing.plan(counts, 100):
        for k in range(last - first + 1):
            used[sequence + k].append((offset, length))
        taken[length] += last - first + 1
    assert taken == counts
    for places in used.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 100
    free: list[int] = []  # best-fit decreasing, piece by piece
    for length in sorted(Counter(counts).elements(), reverse=True):
        fitting = [f for f in free if f >= length]
        if fitting:
            free.remove(min(fitting))
        free.append((min(fitting) if fitting else 100) - length)
    assert len(used) == len(free)


def test_packed_documents(documents, nothing):
    from peakwise.llm.vocabulary import ByteVocabulary

    rows = packing.pack_documents(documents, BYTES).collect()
    encode, want = ByteVocabulary(BYTES).encode, Counter()
    for d in documents.collect():
        ids = np.array([*encode(d.text or ""), 2], "<u4")
        starts = [0, *range(len(ids) % 1024 or 1024, len(ids), 1024), len(ids)]
        want.update((d.doc_id, k, a, b - a, crc32(ids[a:b].tobytes())) for k, (a, b) in enumerate(zip(starts, starts[1:])))
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == want
    ends = defaultdict(int)
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 1024 and len(ends) <= math.ceil(sum(ends.values()) / 1024) * 1.01 + 1
    assert packing.pack_documents(nothing, BYTES).count() == 0


@pytest.mark.parametrize("n", [1, 2, 3, 10, 97, 1000, 4097])
def test_permutation(n):
    places = sharding.permute(np.arange(n), n, seed=5)
    assert sorted(places) == list(range(n))
    assert (sharding.permute(places, n, seed=5, backwards=True) == np.arange(n)).all()


def test_shards(documents, nothing):
    rows = documents.select("doc_id", "text", "shard")
    first = sorted(tuple(map(str, r)) for r in sharding.shard_rows(rows, 7, seed=1).collect())
    assert first == sorted(tuple(map(str, r)) for r in sharding.shard_rows(rows.repartition(5), 7, seed=1).collect())
    slots = defaultdict(list)
    for r in sharding.shard_rows(rows, 7, seed=1).collect():
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.shard_rows(nothing, 7).count() == 0


def test_nearest_vectors(spark, odd):
    """Recall against all pairs, and exact scores; equal vectors tie by id."""
    rows = spark.read.parquet(f"{odd}/embeddings.parquet").select("vec_id", "embedding")
    same = [(1000 + i, [1.0] * 64) for i in range(30)]
    bad = [(2000, None), (2050, [0.0] * 64), (2100, [float("nan")] * 64), (2150, [1.0, None] * 32), (2200, [1.0])]
    rows = rows.union(spark.createDataFrame(same + bad, "vec_id bigint, embedding array<float>"))
    got = defaultdict(list)
    for r in nearest.nearest_vectors(rows, F.col("vec_id") % 50 == 0).distinct().orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    usable = [(r.vec_id, np.array(r.embedding, float)) for r in rows.where(nearest.usable(F.col("embedding"))).collect() if len(r.embedding) == 64]
    hits = total = 0
    for query, vector in usable:
        if query is None or query % 50:
            continue
        cosine = lambda v: float(v @ vector / np.linalg.norm(v) / np.linalg.norm(vector))
        others = list(usable)
        others.pop(next(i for i, (k, v) in enumerate(others) if k == query and v is vector))
        want = sorted((round(-cosine(v), 12), k if k is not None else 2**63) for k, v in others)[:5]
        hits += len({k for _, k in want} & {k for k, _ in got[query]})
        total += 5
    assert hits >= 0.9 * total
    assert [k for k, _ in got[1000]] == [1001, 1002, 1003, 1004, 1005] and not any(k >= 2000 for k in got)
    assert nearest.nearest_vectors(rows.limit(0), F.col("vec_id") % 50 == 0).count() == 0


@pytest.mark.parametrize("n", [1, 2, 5, 7, 20])
def test_few_vectors_have_as_many_neighbours_as_there_are(spark, n):
    draw = random.Random(n)
    rows = spark.createDataFrame([(i, [draw.gauss(0, 1) for _ in range(8)]) for i in range(n)], "vec_id bigint, embedding array<float>")
    assert nearest.nearest_vectors(rows, F.col("vec_id") == 0).count() == min(5, n - 1)
