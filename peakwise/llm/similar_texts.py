"""Documents whose sets of word n-grams are alike, joined exactly by prefix filtering.

Two sets with a Jaccard similarity of 4/5 share one of their first few n-grams
when both are sorted the same way. Sorted rarest first, these prefixes meet
seldom by chance. N-grams are ranked by corpus counts kept in a fixed number of
counters. Pairs that meet must pass the length, positional and suffix filters
before their whole sets are compared.

A large group of near copies has very many similar pairs, but a few of them
suffice to connect it. So candidates are taken in three passes: each set with
one common partner; then each with a partner per shared n-gram, if they are
not connected yet; and last all remaining pairs between different groups,
which makes the result exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from peakwise.llm.batches import freeing
from peakwise.llm.components import components
from peakwise.llm.tables import document_key, sent_if_small, written
from peakwise.llm.words import shingles

WORDS = 5
COUNTERS = 1 << 16
#: Longs of a short parity sketch: bit i tells whether an odd number of n-grams falls on i.
#: Larger sets also have a long one, with at least as many bits as n-grams.
SKETCH = 8
SKETCH_COLUMNS = [f"s{i}" for i in range(SKETCH)]


def prefix_length(n: int) -> int:
    """N-grams of a set of ``n`` of which a similar set must hold one."""
    return n - -(-4 * n // 5) + 1


def set_id(grams: np.ndarray) -> int:
    return int(np.uint64(xxh3_64_intdigest(grams.tobytes())).astype(np.int64))


def sketch(grams: np.ndarray, longs: int) -> np.ndarray:
    odd = np.bincount((grams & np.uint64(64 * longs - 1)).astype(np.int64), minlength=64 * longs) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def long_sketch(grams: np.ndarray) -> np.ndarray:
    return sketch(grams, max(SKETCH, 1 << (max(0, len(grams) - 1) // 64).bit_length()))


def measured_sets(docs: DataFrame) -> DataFrame:
    """One row per document with ``doc_key``, its set's id, size and sketch, and besides,
    rows with ``counter`` and ``hits``: how many n-grams each task counted there."""
    key = dict(docs.dtypes)["doc_id"]
    schema = f"doc_id {key}, doc_key bigint, set_id bigint, n bigint, " + "".join(f"{c} bigint, " for c in SKETCH_COLUMNS) + "bits array<bigint>, counter int, hits bigint"

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hits, ids = np.zeros(COUNTERS, np.int64), None
        names = ["doc_id", "doc_key", "set_id", "n", *SKETCH_COLUMNS, "bits", "counter", "hits"]
        for batch in freeing(batches):
            ids = batch["doc_id"]
            sets = [shingles(text.as_py(), WORDS) for text in batch["text"]]
            for grams in sets:
                hits += np.bincount((grams & np.uint64(COUNTERS - 1)).astype(np.int64), minlength=COUNTERS)
            sketches = np.array([sketch(g, SKETCH) for g in sets]).reshape(-1, SKETCH)
            nothing = pa.nulls(len(sets))
            yield pa.RecordBatch.from_arrays(
                [ids, batch["doc_key"], pa.array([set_id(g) if len(g) else None for g in sets], pa.int64()), pa.array(list(map(len, sets)), pa.int64()),
                 *map(pa.array, sketches.T), pa.array([long_sketch(g) for g in sets], pa.list_(pa.int64())), nothing.cast(pa.int32()), nothing.cast(pa.int64())], names)
        if ids is not None:
            at = hits.nonzero()[0]
            nothing = pa.nulls(len(at))
            yield pa.RecordBatch.from_arrays(
                [nothing.cast(ids.type), *[nothing.cast(pa.int64())] * (3 + SKETCH), nothing.cast(pa.list_(pa.int64())), pa.array(at.astype(np.int32)), pa.array(hits[at])], names)

    return docs.select("doc_id", "text", document_key()).mapInArrow(measured, schema)


def prefixes(docs: DataFrame, counts: np.ndarray) -> DataFrame:
    """The rarest n-grams of each set: ``gram``, ``set_id`` and its ``place`` in the order."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int] = set()  # copies within a task are listed once; 8 bytes a document
        for batch in freeing(batches):
            grams_out, ids, lengths = [np.empty(0, np.uint64)], [], []
            for text in batch["text"]:
                grams = shingles(text.as_py(), WORDS)
                if not len(grams) or (own := set_id(grams)) in done:
                    continue
                done.add(own)
                seen = counts[(grams & np.uint64(COUNTERS - 1)).astype(np.int64)]
                grams_out.append(grams[np.lexsort((grams, seen))[:prefix_length(len(grams))]])
                ids.append(own)
                lengths.append(len(grams_out[-1]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(grams_out).astype(np.int64)), pa.array(np.repeat(np.array(ids, np.int64), lengths)),
                 pa.array(np.concatenate([np.empty(0, np.int32), *[np.arange(n, dtype=np.int32) for n in lengths]]))], ["gram", "set_id", "place"])

    return docs.select("text").mapInArrow(listed, "gram bigint, set_id bigint, place int")


def whole_sets(docs: DataFrame) -> DataFrame:
    """``set_id`` and all its n-grams."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int] = set()
        for batch in freeing(batches):
            for at in range(0, batch.num_rows, 500):
                sets = {}
                for text in batch["text"].slice(at, 500):
                    grams = shingles(text.as_py(), WORDS)
                    if len(grams) and (own := set_id(grams)) not in done:
                        done.add(own)
                        sets[own] = grams.astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(list(sets), pa.int64()), pa.array(list(sets.values()), pa.list_(pa.int64()))], ["set_id", "grams"])

    return docs.select("text").mapInArrow(listed, "set_id bigint, grams array<bigint>")


def sizes_fit(a: str, b: str) -> Column:
    """The length and positional filters for two sets that share an n-gram at ``place`` of each.

    The sizes may differ by a fifth. The n-grams before and after the shared
    one bound the overlap.
    """
    x, y = (lambda c: F.col(f"{a}.{c}")), (lambda c: F.col(f"{b}.{c}"))
    shared = F.least(x("place"), y("place")) + F.least(x("n") - x("place"), y("n") - y("place"))
    return (5 * F.least(x("n"), y("n")) >= 4 * F.greatest(x("n"), y("n"))) & (9 * shared >= 4 * (x("n") + y("n")))


def short_sketches_fit(a: str, b: str) -> Column:
    """The suffix filter: n-grams in only one of the sets are at least as many as differing bits."""
    apart = sum((F.bit_count(F.col(f"{a}.{c}").bitwiseXOR(F.col(f"{b}.{c}"))) for c in SKETCH_COLUMNS), F.lit(0))
    return 9 * apart <= F.col(f"{a}.n") + F.col(f"{b}.n")


def long_sketches_fit(x: Column, y: Column) -> Column:
    """The same with the long sketches. One of double length is folded first."""

    def folded(own: Column, other: Column) -> Column:
        half = F.size(other)
        return F.when(F.size(own) > half, F.zip_with(F.slice(own, 1, half), F.slice(own, half + 1, half), lambda p, q: p.bitwiseXOR(q))).otherwise(own)

    bits = F.zip_with(folded(x["bits"], y["bits"]), folded(y["bits"], x["bits"]), lambda p, q: F.bit_count(p.bitwiseXOR(q)))
    return 9 * F.aggregate(bits, F.lit(0), lambda a, b: a + b) <= x["n"] + y["n"]


class Links:
    """Finds the groups of similar sets in passes over candidate pairs.

    ``sets`` has a row for each distinct set, ``shared`` one for each n-gram of
    a prefix that another prefix holds too.
    """

    def __init__(self, docs: DataFrame, sets: DataFrame, shared: DataFrame):
        self.docs, self.sets, self.shared = docs, sets, shared
        self.groups = sets.select("set_id", F.col("set_id").alias("group"))
        self.done = docs.sparkSession.createDataFrame([], "a bigint, b bigint")  # pairs compared so far

    def members(self) -> DataFrame:
        """Rows of ``shared`` with their group, of n-grams that still occur in more than one group."""
        rows = self.shared.join(sent_if_small(self.groups), "set_id")
        several = rows.groupBy("gram").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
        rows = written(rows.join(several.select("gram"), "gram", "left_semi"), "members")
        self.shared = rows.drop("group")  # groups only grow, so the others are done with
        return rows

    def filtered(self, pairs: DataFrame) -> DataFrame:
        """The pairs ``a``, ``b`` that pass the suffix filter with long sketches."""
        side = lambda name: self.sets.select(F.col("set_id").alias(name), F.struct("n", "bits").alias(f"set_{name}"))
        both = sent_if_small(written(pairs, "candidates")).join(side("a"), "a").join(side("b"), "b")
        return both.where(long_sketches_fit(F.col("set_a"), F.col("set_b"))).drop("set_a", "set_b")

    def verified(self, pairs: DataFrame) -> DataFrame:
        """The pairs whose whole sets are similar, each compared once in all passes."""
        pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        pairs = written(pairs.join(self.done, ["a", "b"], "left_anti"), "pairs")
        self.done = self.done.union(pairs)
        ids = written(pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct(), "paired")
        one = self.sets.join(ids, "set_id", "left_semi").select("doc_id").where("doc_id is not null").distinct()
        needed = self.docs.join(sent_if_small(written(one, "needed")), "doc_id", "left_semi").select("text")
        unnamed = self.docs.where("doc_id is null").select("text")
        sets = written(whole_sets(needed.union(unnamed)).join(sent_if_small(ids), "set_id", "left_semi"), "whole_sets")
        common = F.size(F.array_intersect("x", "y"))
        return (sent_if_small(pairs).join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b")
                .where(9 * common >= 4 * (F.size("x") + F.size("y"))).select("a", "b"))

    def connect(self, pairs: DataFrame) -> None:
        """Verify the pairs and merge the groups that they link."""
        links = self.verified(pairs)
        group = lambda side: self.groups.toDF(side, f"group_{side}")
        between = links.join(group("a"), "a").join(group("b"), "b").select(F.col("group_a").alias("a"), F.col("group_b").alias("b"))
        merged = components(between).toDF("group", "merged")
        self.groups = written(self.groups.join(merged, "group", "left").select("set_id", F.coalesce("merged", "group").alias("group")), "groups")

    def with_partner(self, seed: Column) -> DataFrame:
        """Each member of an n-gram beside the n-gram's member with the lowest hash, with the ``count`` of such n-grams."""
        members = self.members()
        row = F.struct("set_id", "place", "n", "group")
        chosen = members.groupBy("gram").agg(F.min_by(row, F.xxhash64("set_id", seed)).alias("y"))
        return self.filtered(members.select("gram", row.alias("x")).join(chosen, "gram")
                             .where((F.col("x.group") != F.col("y.group")) & sizes_fit("x", "y"))
                             .groupBy(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b")).count())

    def remaining(self) -> DataFrame:
        """All pairs of different groups that share an n-gram and pass the filters."""
        members = self.members().join(self.sets.select("set_id", *SKETCH_COLUMNS), "set_id")
        x, y = members.alias("x"), members.alias("y")
        return self.filtered(x.join(y, F.col("x.gram") == F.col("y.gram"))
                             .where((F.col("x.set_id") < F.col("y.set_id")) & (F.col("x.group") != F.col("y.group"))
                                    & sizes_fit("x", "y") & short_sketches_fit("x", "y"))
                             .select(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b")).distinct())


def similar_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` (the smallest id reachable by
    links, its own included), ``doc_key`` (a hash of id and text) and ``group``
    (the same number for linked documents, null without words) for every document.

    Words are lower-cased in A-Z. A text with fewer than five words has its
    whole sequence as one n-gram; a null text or one without words is linked
    with nothing. Repeated rows get the same result. N-grams are compared by
    64-bit hashes.
    """
    measured = written(measured_sets(docs), "measured")
    counts = np.zeros(COUNTERS, np.int64)
    for row in measured.where("counter is not null").groupBy("counter").agg(F.sum("hits").alias("hits")).collect():  # at most COUNTERS
        counts[row["counter"]] = row["hits"]
    of_docs = measured.where("n is not null").drop("counter", "hits")
    sets = written(of_docs.where("set_id is not null").groupBy("set_id").agg(
        *[F.first(c).alias(c) for c in ("n", *SKETCH_COLUMNS, "bits")], F.min("doc_id").alias("doc_id")), "sets")
    rare = written(prefixes(docs, counts), "prefixes")
    often = rare.groupBy("gram").count().where("count > 1").select("gram")
    shared = written(rare.join(often, "gram").join(sent_if_small(sets.select("set_id", "n")), "set_id").distinct(), "shared")

    links = Links(docs, sets, shared)
    best = links.with_partner(F.lit(0)).groupBy("a").agg(F.max_by("b", F.struct("count", "b")).alias("b"))
    links.connect(best)
    links.connect(links.with_partner(F.col("gram")))
    links.connect(links.remaining())

    grouped = written(of_docs.join(sent_if_small(links.groups), "set_id", "left").select("doc_id", "doc_key", "n", "group"), "grouped")
    smallest = grouped.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("component_id"), F.count("*").alias("documents"))
    several = written(smallest.where("documents > 1").drop("documents"), "several")
    return grouped.join(sent_if_small(several), "group", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"), "doc_key", "group")


def one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with their own columns, one per group of similar documents.

    The smallest id stays, and a document without an id only if all of its group
    have none. Documents without words stay. Rows equal in id and text are one document.
    """
    found = written(similar_documents(docs), "similar")
    first = F.min_by("doc_key", F.struct(F.col("doc_id").isNull(), "doc_id", "doc_key")).alias("doc_key")
    staying = found.where("group is not null").groupBy("group").agg(first).select("doc_key", F.lit(True).alias("stays"))
    named = found.where("group is not null").groupBy("doc_key").agg(F.count("*").alias("n")).join(staying, "doc_key", "left")
    other = written(named.where("n > 1 or stays is null"), "repeated_or_similar")
    rows = docs.select(F.struct(*docs.columns).alias("row"), document_key()).join(sent_if_small(other), "doc_key", "left")
    once = rows.where("n is null").select("row.*")
    repeated = rows.where("n > 1 and stays").groupBy("doc_key").agg(F.first("row").alias("row")).select("row.*")
    return once.union(repeated)
