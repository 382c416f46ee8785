"""Best-fit packing of tokenised documents into sequences of fixed length.

The plan is made over the histogram of piece lengths, which has at most one
entry per length whatever the corpus size. Best-fit decreasing puts the
longest pieces first, each into the open sequences with the least room that
still takes it, a whole count at a time. Pieces then take the planned places
by their rank among the pieces of equal length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peakwise.llm.batches import freeing
from peakwise.llm.tables import written
from peakwise.llm.vocabulary import byte_vocabulary

PIECE = "doc_id {}, piece int, start bigint, length bigint, ids_crc32 bigint"
#: Pieces of one length are ranked in this many groups, so that no length is ranked in one task.
RANK_GROUPS = 64


def cut(n_ids: int, capacity: int) -> Iterator[tuple[int, int]]:
    """Start and length of the pieces: whole ones, after a shorter first one if it doesn't come out even."""
    end = n_ids % capacity or min(n_ids, capacity)
    start = 0
    while start < n_ids:
        yield start, end - start
        start, end = end, end + capacity


def token_pieces(docs: DataFrame, vocabulary_path: str, capacity: int, end_id: int) -> DataFrame:
    """Every document's ids and an end id, cut into pieces of at most ``capacity`` ids."""
    schema = PIECE.format(dict(docs.dtypes)["doc_id"])

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = byte_vocabulary(vocabulary_path)
        last = np.array([end_id], np.uint32)
        for batch in freeing(batches):
            rows, of = [], []
            for i, text in enumerate(batch["text"]):
                ids = np.concatenate([vocabulary.encode(text.as_py() or ""), last]).astype("<u4")
                for k, (start, length) in enumerate(cut(len(ids), capacity)):
                    of.append(i)
                    rows.append((k, start, length, crc32(ids[start:start + length])))
            columns = list(zip(*rows)) or [()] * 4
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(of, pa.int64())), *map(pa.array, columns, kinds)],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(pieces, schema)


def plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit decreasing over counts.

    Returns (length, first rank, last rank, first sequence, offset): the pieces
    of that length with these ranks go to consecutive sequences at that offset.
    """
    room: dict[int, list[tuple[int, int]]] = {}  # free ids -> ranges of sequences
    free: list[int] = []
    opened, places = 0, []

    def add(left: int, first: int, n: int) -> None:
        if left and n:
            if left not in room:
                room[left] = []
                insort(free, left)
            room[left].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, todo = 0, counts[length]
        while todo:
            at = bisect_left(free, length)
            if at < len(free):
                left = free[at]
                first, n = room[left].pop()
                if not room[left]:
                    del room[left], free[at]
            else:  # as many new sequences as this length fills alone
                left, first = capacity, opened
                n = -(-todo // (capacity // length))
                opened += n
            take = min(n, todo)
            places.append((length, rank, rank + take - 1, first, capacity - left))
            add(left - length, first, take)
            add(left, first + take, n - take)
            rank, todo = rank + take, todo - take
    return places


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    ``pieces`` must be a written table, as it is read three times. Ranks within
    a length come from counts per group and ranks within a group; rows are
    ordered by all their columns, so a repeated task gives the same ranks.
    """
    spark = pieces.sparkSession
    order = pieces.columns
    rows = pieces.select(F.struct(*order).alias("row"), F.col("length").alias("size"),
                         F.pmod(F.xxhash64(*order), F.lit(RANK_GROUPS)).alias("part"))
    groups = rows.groupBy("size", "part").count().toPandas()  # at most capacity x RANK_GROUPS rows
    groups = groups.sort_values(["size", "part"], ignore_index=True)
    groups["before"] = groups.groupby("size")["count"].cumsum() - groups["count"]
    places = plan({int(k): int(v) for k, v in groups.groupby("size")["count"].sum().items()}, capacity)
    before = spark.createDataFrame([tuple(map(int, r)) for r in groups[["size", "part", "before"]].itertuples(index=False)],
                                   "size bigint, part bigint, before bigint")
    slots = spark.createDataFrame(places, "size bigint, first_rank bigint, last_rank bigint, first_sequence bigint, offset bigint")
    ranked = (rows.withColumn("rank", F.row_number().over(Window.partitionBy("size", "part").orderBy("row")) - 1)
              .join(F.broadcast(before), ["size", "part"])
              .withColumn("rank", F.col("rank") + F.col("before")))
    return (ranked.join(F.broadcast(slots), "size").where("rank between first_rank and last_rank")
            .select("row.*", (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"), "offset"))


def pack_documents(docs: DataFrame, vocabulary_path: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Pack all documents: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    A null or empty text is one piece holding only the end id. Repeated rows
    are packed once each. An empty table gives no rows. Other columns are ignored.
    """
    return pack(written(token_pieces(docs, vocabulary_path, capacity, end_id), "pieces"), capacity)
