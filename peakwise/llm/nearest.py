"""Nearest vectors by cosine, with an inverted multi-index.

Each vector is cut into two halves, and each half is assigned to the nearest of
K centroids of its own codebook, so the index has K x K cells. A query visits
the cells in the order of the summed distances of its halves to the cells'
centroids, which a heap yields without sorting all pairs. It stops at a
distance beyond which near vectors are rarely found, as measured on a sample. The vectors
found are ranked anew by their exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peakwise.llm.tables import written

#: Vectors that the codebooks are fitted on, at most, and those of them that measure how far to search.
FIT_ROWS, TRIAL_ROWS = 20_000, 500
#: Vectors or queries of a row of cells that one group holds; larger rows are split.
GROUP_ROWS = 5_000
NO_ID = 2**63 - 1


def usable(vector: Column) -> Column:
    """Not null or zero, and all components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def distances(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances up to a constant per row."""
    return (centroids**2).sum(axis=1) - 2 * rows @ centroids.T


def fit_codebook(rows: np.ndarray, k: int, steps: int = 10) -> np.ndarray:
    """Centroids of ``rows`` by k-means from evenly drawn starts; empty ones keep their place."""
    centroids = rows[np.random.default_rng(0).choice(len(rows), k, replace=len(rows) < k)]
    for _ in range(steps):
        nearest = distances(rows, centroids).argmin(axis=1)
        sizes = np.bincount(nearest, minlength=k)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, rows)
        centroids = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centroids)
    return centroids


class MultiIndex:
    """Two codebooks and the number of vectors in each cell."""

    def __init__(self, sample: np.ndarray, k: int):
        rows = unit(sample)
        self.k, self.half = k, rows.shape[1] // 2
        self.codebooks = [fit_codebook(half, k) for half in self.halves(rows)]
        self.sizes = np.zeros(k * k, np.int64)
        self.reach = 0.0

    def measure_reach(self, sample: np.ndarray, near: int, recall: float) -> None:
        """Set how much farther than its nearest cell a query must look to meet the share ``recall`` of its ``near`` nearest vectors.

        Vectors of the whole table lie closer than those of a sample, so more than this share is met.
        """
        rows = unit(sample)
        trial = rows[:TRIAL_ROWS]
        scores = trial @ rows.T
        np.fill_diagonal(scores, -np.inf)
        best = np.argsort(-scores, axis=1)[:, :min(near, max(1, len(rows) - 1))]
        far = [distances(h, c) for h, c in zip(self.halves(trial), self.codebooks)]
        cells = self.cells(rows)[best]
        own = np.arange(len(trial))[:, None]
        extra = far[0][own, cells // self.k] + far[1][own, cells % self.k] - (far[0].min(axis=1) + far[1].min(axis=1))[:, None]
        self.reach = float(np.quantile(extra, recall))

    def halves(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return rows[:, :self.half], rows[:, self.half:]

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        first, second = (distances(h, c).argmin(axis=1) for h, c in zip(self.halves(unit(vectors)), self.codebooks))
        return first * self.k + second

    def routes(self, vectors: np.ndarray, least: int) -> list[list[int]]:
        """For each vector the non-empty cells to visit, nearest first: all within reach, and more until they hold ``least`` vectors."""
        far = [distances(h, c) for h, c in zip(self.halves(unit(vectors)), self.codebooks)]
        order = [d.argsort(axis=1) for d in far]
        far = [np.take_along_axis(d, o, axis=1).tolist() for d, o in zip(far, order)]
        return [self._route(a, b, x.tolist(), y.tolist(), least) for a, b, x, y in zip(*far, *order)]

    def _route(self, a: list, b: list, first: list, second: list, least: int) -> list[int]:
        heap, visited, found = [(a[0] + b[0], 0, 0)], [], 0
        limit = a[0] + b[0] + self.reach
        while heap and (found < least or heap[0][0] <= limit):
            _, i, j = heappop(heap)
            cell = first[i] * self.k + second[j]
            if self.sizes[cell]:
                visited.append(cell)
                found += int(self.sizes[cell])
            if j + 1 < self.k:
                heappush(heap, (a[i] + b[j + 1], i, j + 1))
            if j == 0 and i + 1 < self.k:
                heappush(heap, (a[i + 1] + b[0], i + 1, 0))
        return visited


def matrix(vectors: pa.Array) -> np.ndarray:
    return np.array(vectors.to_pylist(), np.float64)


def distinct_vectors(rows: DataFrame, keep: int) -> DataFrame:
    """Each vector once, as ``key``, ``vector`` and its ``keep`` smallest ``ids``."""
    rank = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    return (rows.withColumn("rank", rank).where(F.col("rank") <= keep).groupBy("vector")
            .agg(F.sort_array(F.collect_list("id")).alias("ids")).select(F.xxhash64("vector").alias("key"), "vector", "ids"))


def best_of_row(near: int, k: int):
    """Ranks the vectors in a row of cells for each query that visits some of the cells."""

    def ranked(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        columns = ["query", "key", "score", "ids"]
        if queries.empty or vectors.empty:
            return pd.DataFrame(columns=columns)
        vectors = vectors.iloc[np.argsort([ids[0] for ids in vectors["ids"]], kind="stable")]  # ties go to the smaller id
        right, column = unit(np.stack(vectors["vector"].to_numpy())).T, vectors["cell"].to_numpy() % k
        out = []
        for at in range(0, len(queries), 500):
            part = queries.iloc[at:at + 500]
            visited = np.zeros((len(part), k), bool)
            for row, cells in zip(visited, part["cells"]):
                row[np.asarray(cells) % k] = True
            scores = np.where(visited[:, column], unit(np.stack(part["vector"].to_numpy())) @ right, -np.inf)
            best = np.argsort(-scores, axis=1, kind="stable")[:, :near]
            score = np.take_along_axis(scores, best, axis=1).ravel()
            picked = vectors.iloc[best.ravel()]
            found = pd.DataFrame({"query": np.repeat(part["key"].to_numpy(), best.shape[1]), "key": picked["key"].to_numpy(),
                                  "score": score, "ids": picked["ids"].to_numpy()})
            out.append(found[np.isfinite(score)])
        return pd.concat(out)[columns]

    return ranked


def nearest_vectors(rows: DataFrame, is_query: Column, near: int = 5, recall: float = 0.95) -> DataFrame:
    """The ``near`` nearest other rows of each query: ``query_id, rank, vec_id, score``.

    ``rows`` has ``vec_id`` and ``embedding``. Equal vectors are searched once,
    so one vector that many rows share costs no more than a rare one. Vectors
    that are null, zero, or hold null or non-finite components take no part,
    nor do those of another length than most. Rows without an id rank last
    among ties. Queries search as far as it takes to meet the share ``recall``
    of their nearest vectors in a sample; the more the vectors form clusters,
    the fewer are compared. Fewer than ``near`` rows come back only if there are no more.
    """
    spark = rows.sparkSession
    kept = rows.where(usable(F.col("embedding"))).select(
        F.coalesce("vec_id", F.lit(NO_ID)).alias("id"), F.col("embedding").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    common = kept.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    schema = "query_id bigint, rank int, vec_id bigint, score double"
    if common is None:
        return spark.createDataFrame([], schema)
    kept = kept.where(F.size("vector") == common["n"])
    vectors = written(distinct_vectors(kept, near + 1), "vectors")
    n = vectors.count()
    sample = vectors.select("vector").sample(min(1.0, 1.2 * FIT_ROWS / n), seed=1).limit(FIT_ROWS).toPandas()["vector"]
    sample = sample if len(sample) else vectors.select("vector").limit(1).toPandas()["vector"]
    sample = np.stack(sample.to_numpy())
    centroids = int(np.clip(2 * n**0.25, 8, 64))  # the cells grow with the square root of the table
    index = MultiIndex(sample, centroids)
    index.measure_reach(sample, near, recall)

    @F.arrow_udf("int")
    def cell(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(index.cells(matrix(batch)), pa.int32())

    entries = written(vectors.withColumn("cell", cell("vector")), "index")
    for r in entries.groupBy("cell").count().collect():  # at most centroids ** 2
        index.sizes[r["cell"]] = r["count"]

    @F.arrow_udf("array<int>")
    def route(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(index.routes(matrix(batch), near + 1), pa.list_(pa.int32()))

    asked = written(kept.where("asks").select("id", F.xxhash64("vector").alias("query")), "asked")
    queries = vectors.join(asked.select(F.col("query").alias("key")).distinct(), "key", "left_semi")
    line = F.floor(F.col("cell") / centroids).alias("line")  # the cells of one first centroid
    visits = written(queries.select("key", "vector", F.explode(route("vector")).alias("cell"))
                     .groupBy("key", line).agg(F.first("vector").alias("vector"), F.collect_list("cell").alias("cells")), "visits")
    entries = entries.withColumn("line", line)

    # Lines with many vectors or queries are dealt out to several groups.
    parts = lambda table, name: table.groupBy("line").agg(F.ceil(F.count("*") / GROUP_ROWS).cast("int").alias(name))
    split = parts(entries, "vector_parts").join(parts(visits, "query_parts"), "line")
    own = lambda name: F.pmod("key", F.col(name)).cast("int")
    every = lambda name: F.explode(F.sequence(F.lit(0), F.col(name) - 1))
    left = visits.join(split, "line").select("line", own("query_parts").alias("q"), every("vector_parts").alias("v"), "key", "vector", "cells")
    right = entries.join(split, "line").select("line", own("vector_parts").alias("v"), every("query_parts").alias("q"), "key", "vector", "ids", "cell")
    found = (left.groupBy("line", "q", "v").cogroup(right.groupBy("line", "q", "v"))
             .applyInPandas(best_of_row(near + 1, centroids), "query bigint, key bigint, score double, ids array<bigint>"))
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.col("ids")[0]))
    best = (found.withColumn("rank", rank).where(F.col("rank") <= near + 1)
            .select("query", F.explode("ids").alias("id"), "score", (F.col("key") == F.col("query")).alias("same"))
            .groupBy("query").agg(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("far"), "id", "same"))).alias("near")))

    # A query's own row is one entry of its own vector with its id.
    own_at = F.array_position(F.transform("near", lambda x: x["same"] & (x["id"] == F.col("id"))), True)
    others = asked.join(best, "query").select("id", own_at.alias("own_at"), "near")
    others = others.select("id", F.slice(F.filter("near", lambda x, i: i != F.col("own_at") - 1), 1, near).alias("near"))
    return others.select(F.col("id").alias("query_id"), F.posexplode("near").alias("at", "x")).select(
        "query_id", (F.col("at") + 1).alias("rank"), F.nullif(F.col("x.id"), F.lit(NO_ID)).alias("vec_id"), (-F.col("x.far")).alias("score"))
