"""Passages that repeat across documents, found as runs of consecutive sentences.

From each sentence a run reaches on, and another one back, until it holds
enough words. All runs are hashed and compared over the whole corpus. The first
place of a run, by document id, keeps its text; the sentences under any later
place are removed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from peakwise.llm.batches import freeing
from peakwise.llm.tables import document_key, written
from peakwise.llm.words import scatter

#: A sentence ends with its closing marks or line ends. The sentences of a text join to the text.
SENTENCE = re.compile(r"[^.!?\n]*[.!?\n]+|[^.!?\n]+\Z")
#: Words that a run must hold, so that common short sentences stay.
RUN_WORDS = 20
#: Documents whose runs are compared before the shuffle.
CHUNK = 500
_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 2**64)


def sentence_runs(text: str, least: int = RUN_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first and last sentence of each shortest run with ``least`` words.

    One run starts at each sentence and one ends at each, so that a passage is
    covered from its first sentence to its last, wherever it stands in a line.
    """
    sentences = SENTENCE.findall(text)
    words = [s.encode().lower().split() for s in sentences]
    n = len(words)
    hashes = np.fromiter((xxh3_64_intdigest(b" ".join(w)) for w in words), np.uint64, n)
    sums = np.concatenate([[0], np.cumsum(np.fromiter(map(len, words), np.int64, n))])
    first = np.arange(n)
    last = np.searchsorted(sums, sums[:-1] + least) - 1
    starts = np.searchsorted(sums, sums[1:] - least, side="right") - 1
    first, last = np.concatenate([first, starts]), np.concatenate([last, np.arange(n)])
    whole = (last < n) & (first >= 0)
    spans = np.unique(first[whole] << 32 | last[whole])
    first, last = spans >> 32, spans & 0xFFFFFFFF
    powers, backs = (np.cumprod(np.array([1] + [step] * n, np.uint64), dtype=np.uint64) for step in (_STEP, _BACK))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers[:-1], dtype=np.uint64)])
    return scatter((total[last + 1] - total[first]) * backs[first] + (last - first).astype(np.uint64)), first, last


def without_sentences(text: str, spans: list[int]) -> tuple[str, int]:
    """The text without the sentences under the spans (first << 32 | last), and how many went."""
    sentences = SENTENCE.findall(text)
    covered = np.zeros(len(sentences) + 1, np.int64)
    for span in spans:
        covered[span >> 32] += 1
        covered[(span & 0xFFFFFFFF) + 1] -= 1
    gone = np.cumsum(covered[:-1]) > 0
    return "".join(s for s, g in zip(sentences, gone) if not g), int(gone.sum())


def corpus_runs(docs: DataFrame) -> DataFrame:
    """All runs, as ``key``, ``later``, ``doc_id``, ``doc_key`` (a hash of id and text) and ``span``.

    Of equal runs in a chunk of documents, only the one at the first place can
    be the first of the corpus. It has the run's hash as ``key``. The others are ``later`` for
    certain and have their document's key, so a run that very many documents
    hold sends few rows to its own task.
    """

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in freeing(batches):
            batch = batch.sort_by([("doc_id", "ascending"), ("doc_key", "ascending")])  # null ids last, as in the corpus
            own = batch["doc_key"].to_numpy()
            batch = batch.filter(pa.array(np.append(True, own[1:] != own[:-1])[:len(own)]))
            for at in range(0, batch.num_rows, CHUNK):
                part = batch.slice(at, CHUNK)
                found = [sentence_runs(text.as_py()) for text in part["text"]]
                hashes, first, last = map(np.concatenate, zip(*found))
                of = pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found]))
                order = np.argsort(hashes, kind="stable")  # equal runs stay in the order of their places
                later = np.zeros(len(order), bool)
                later[order[1:]] = hashes[order[1:]] == hashes[order[:-1]]
                documents = part["doc_key"].take(of)
                key = np.where(later, documents.to_numpy(), hashes.astype(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key), pa.array(later), part["doc_id"].take(of), documents, pa.array(first << 32 | last)],
                    ["key", "later", "doc_id", "doc_key", "span"])

    rows = docs.where(F.length("text") > 0).select("doc_id", "text", document_key())
    return rows.mapInArrow(runs, f"key bigint, later boolean, doc_id {dict(docs.dtypes)['doc_id']}, doc_key bigint, span bigint")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``doc_key`` and the array ``spans`` of each document that repeats earlier passages.

    Runs are computed and shuffled once, and ranked in the order of their places.
    """
    places = Window.partitionBy("later", "key").orderBy(F.col("doc_id").isNull(), "doc_id", "doc_key", "span")
    later = corpus_runs(docs).withColumn("place", F.rank().over(places)).where("later or place > 1")
    return later.groupBy("doc_id", "doc_key").agg(F.collect_set("span").alias("spans"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """All rows of ``docs`` with their own columns, where ``text`` has lost the
    repeated passages, and a column ``n_removed`` with the number of sentences gone.

    The document with the smallest id keeps a passage; null ids come last.
    Rows that repeat both id and text count as one document and are treated
    alike. Null and empty texts stay as they are. A column ``n_removed`` of
    ``docs`` is replaced.
    """

    @F.arrow_udf("text string, n_removed int")
    def cleaned(texts: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = [(t.as_py(), 0) if s.as_py() is None or t.as_py() is None else without_sentences(t.as_py(), s.as_py()) for t, s in zip(texts, spans)]
        left, gone = zip(*pairs) if pairs else ((), ())
        return pa.StructArray.from_arrays([pa.array(left, pa.string()), pa.array(gone, pa.int32())], ["text", "n_removed"])

    found = written(repeated_spans(docs), "repeats")
    rows = docs.select(F.struct(*docs.columns).alias("row"), document_key())
    once = cleaned.asNondeterministic()  # keeps a caller's filter on the result from running it a second time
    same = F.col("row.doc_id").eqNullSafe(F.col("f.doc_id")) & (F.col("r.doc_key") == F.col("f.doc_key"))
    # The table of repeats grows with the corpus, so it is never sent to all executors.
    joined = rows.alias("r").join(found.alias("f").hint("merge"), same, "left").select("row", once(F.col("row.text"), F.col("spans")).alias("new"))
    own = [(F.col("new.text") if c == "text" else F.col("row")[c]).alias(c) for c in docs.columns if c != "n_removed"]
    return joined.select(*own, "new.n_removed")
