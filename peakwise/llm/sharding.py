"""Reproducible shuffle of a corpus into shards of equal row counts.

Rows get global numbers, and a keyed Feistel network permutes the numbers.
Shard and slot of a row follow from its permuted number, and the network runs
backwards too, so the row number at any shard and slot can be computed without
reading the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peakwise.llm.tables import written
from peakwise.llm.words import scatter

ROUNDS = 6
#: Rows are numbered in this many groups, so that no task numbers them all.
NUMBER_GROUPS = 4096


def _sides(n: int) -> tuple[int, int]:
    """Sizes of the two halves: their product is the least that holds ``n``."""
    left = max(1, int(np.ceil(np.sqrt(n))))
    return left, -(-n // left)


def _step(half: np.ndarray, seed: int, k: int, size: int) -> np.ndarray:
    key = np.uint64((seed * ROUNDS + k + 1) % 2**64)
    return scatter(scatter(half.astype(np.uint64) + key) ^ key).astype(np.uint64) % np.uint64(size)


def permute(numbers: np.ndarray, n: int, seed: int, backwards: bool = False) -> np.ndarray:
    """The place of each number of 0 to ``n`` - 1 in the shuffle, or with
    ``backwards`` the number at each place.

    The halves' product may exceed ``n``; results outside walk on along their
    cycle until they fall inside, which keeps the map one-to-one.
    """
    a, b = map(np.uint64, _sides(n))
    out = np.asarray(numbers, np.uint64).copy()
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] // b, out[walking] % b
        for k in reversed(range(ROUNDS)) if backwards else range(ROUNDS):
            if k % 2:
                move = _step(left, seed, k, int(b))
                right = (right + (b - move if backwards else move)) % b
            else:
                move = _step(right, seed, k, int(a))
                left = (left + (a - move if backwards else move)) % a
        out[walking] = left * b + right
        walking = walking[out[walking] >= n]
    return out.astype(np.int64)


def row_number_at(shard: int, slot: int, n: int, shards: int, seed: int) -> int:
    """The global row number that the shuffle of ``n`` rows puts at this place."""
    return int(permute(np.array([slot * shards + shard]), n, seed, backwards=True)[0])


def number_rows(rows: DataFrame) -> tuple[DataFrame, int]:
    """Add ``row_number``, the same for the same rows on every run, and count the rows.

    ``rows`` must be a written table. Rows are numbered by a hash of all their
    columns, then by the columns; only rows equal in every column may swap.
    """
    columns = rows.columns
    grouped = rows.select(F.struct(*columns).alias("row"), F.pmod(F.xxhash64(*columns), F.lit(NUMBER_GROUPS)).alias("part"))
    counts = grouped.groupBy("part").count().orderBy("part").collect()  # at most NUMBER_GROUPS
    before, n = [], 0
    for part, count in counts:
        before.append((part, n))
        n += count
    starts = rows.sparkSession.createDataFrame(before, "part bigint, before bigint")
    numbered = (grouped.withColumn("at", F.row_number().over(Window.partitionBy("part").orderBy("row")) - 1)
                .join(F.broadcast(starts), "part"))
    return numbered.select("row", (F.col("at") + F.col("before")).alias("row_number")), n


def place(number: Column, n: int, seed: int) -> Column:
    @F.arrow_udf("bigint")
    def placed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(permute(batch.to_numpy(zero_copy_only=False), n, seed))

    return placed(number)


def shard_rows(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """All rows with ``shard`` (0 to ``shards`` - 1) and ``slot`` (from 0, without gaps).

    Shards differ by one row at most, whatever the keys are: nulls, repeated
    rows and hot keys are spread like all others. Columns of ``rows`` named
    ``shard`` or ``slot`` are replaced. An empty table gives no rows.
    """
    rows = written(rows.drop("shard", "slot"), "rows")
    numbered, n = number_rows(rows)
    placed = numbered.withColumn("place", place(F.col("row_number"), n, seed))
    return placed.select("row.*", F.pmod("place", F.lit(shards)).cast("int").alias("shard"),
                         F.floor(F.col("place") / shards).alias("slot"))
