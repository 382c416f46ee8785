"""Quality rules: word and line repetition, and how well public vocabularies fit a text.

A public vocabulary needs few tokens for ordinary prose of the languages it
knows. Symbol litter, encoded data and broken characters need more tokens,
repeat the same ones, or fall back to single bytes of characters. Each
language gets its own band for these measures, set around the median of all
of its documents, so a language that the vocabulary fits badly is not punished.
The measures are judged together, as litter is often a little off in several.

The entropy of a whole text grows with its length, which hides litter in long
texts. Bands therefore use the mean entropy of stretches of equal length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peakwise.llm.batches import freeing
from peakwise.llm.tables import sent_if_small, written
from peakwise.llm.vocabulary import byte_vocabulary
from peakwise.llm.words import hash_windows, hash_words

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
MEASURES = ["chars_per_token", "fallback_share", "token_entropy", "local_entropy"]
MEASURED = ", ".join([f"{c} bigint" for c in COUNTS] + [f"{c} double" for c in MEASURES])
#: A document needs this many words, and at most this share of them in repeated windows.
MIN_WORDS, MAX_REPEATED = 50, 0.5
#: Tokens in each stretch of ``local_entropy``; a text with enough words has as many.
STRETCH = MIN_WORDS
#: The judged measures: the direction in which litter lies, and the least standard deviation.
JUDGED = {"chars_per_token": (-1, 0.01), "local_entropy": (-1, 0.05), "fallback_share": (1, 0.01)}
#: Bands reach so many standard deviations (from the median deviation) beyond the
#: median, over all measures together. Of 4 to 10, 7 parted one half of a labelled
#: sample best; the other half confirmed it.
WIDTH = 7.0
#: The median and deviation of n documents are uncertain, so their band reaches 1 + FEW / n times as far.
FEW = 5


def repeated_words(hashes: np.ndarray, size: int = 3) -> int:
    """Words inside windows of ``size`` words that occur twice or more."""
    windows = hash_windows(hashes, size)
    if not len(windows):
        return 0
    _, place, times = np.unique(windows, return_inverse=True, return_counts=True)
    often = times[place] > 1
    inside = np.zeros(len(hashes), bool)
    for i in range(size):
        inside[i:i + len(often)] |= often
    return int(inside.sum())


def local_entropy(ids: np.ndarray) -> float:
    """Mean entropy of the stretches of ``STRETCH`` tokens; the last one ends with the text."""
    size = min(STRETCH, len(ids))
    starts = np.minimum(np.arange(0, len(ids), size), len(ids) - size)
    stretches = np.sort(ids[starts[:, None] + np.arange(size)], axis=1)
    ends = np.ones(stretches.shape, bool)
    ends[:, :-1] = stretches[:, 1:] != stretches[:, :-1]
    times = np.diff(np.flatnonzero(ends), prepend=-1)
    return float(np.log2(size) - (times * np.log2(times)).sum() / stretches.size)


def measure(text: str | None, vocabulary) -> tuple:
    """The counts and measures of one text, in the order of ``MEASURED``."""
    text = text or ""
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    ids = vocabulary.encode(text)
    counts = (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
              len(lines) - len(set(lines)), repeated_words(hash_words(words)))
    if not len(ids):
        return *counts, None, None, None, None
    share = np.unique(ids, return_counts=True)[1] / len(ids)
    return (*counts, len(text) / len(ids), float(vocabulary.fragments[ids].mean()), float(-(share * np.log2(share)).sum()),
            local_entropy(ids))


def measures(text: Column, vocabulary_path: str) -> Column:
    """A struct of ``MEASURED`` for each text, computed in Arrow batches."""

    @F.arrow_udf(MEASURED)
    def measured(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = byte_vocabulary(vocabulary_path)
        for texts in freeing(batches):
            columns = list(zip(*(measure(t.as_py(), vocabulary) for t in texts))) or [()] * len(COUNTS + MEASURES)
            kinds = [pa.int64()] * len(COUNTS) + [pa.float64()] * len(MEASURES)
            yield pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], COUNTS + MEASURES)

    return measured(text)


def base_failed(m: Column) -> Column:
    """Too few words, or too many of them in repeated windows."""
    return (m["n_words"] < MIN_WORDS) | (m["n_repeat_words"] > MAX_REPEATED * m["n_words"])


def fit_bands(measured: DataFrame) -> DataFrame:
    """Median and reach of each judged measure per language, from all documents that pass the base rules.

    ``measured`` has ``language`` and the struct ``m``. Every language has its
    own band, however few its documents. Medians are merged sketches, so no
    language is gathered in one task.
    """
    judged = (measured.where(~base_failed(F.col("m")) & F.col("m.chars_per_token").isNotNull())
              .select("language", *[f"m.{c}" for c in JUDGED]))
    middle = lambda c: F.percentile_approx(c, 0.5, 10_000)
    centres = written(judged.groupBy("language").agg(F.count("*").alias("documents"), *[middle(c).alias(f"mid_{c}") for c in JUDGED]), "centres")
    away = judged.join(sent_if_small(centres), "language").select("language", *[F.abs(F.col(c) - F.col(f"mid_{c}")).alias(c) for c in JUDGED])
    widths = away.groupBy("language").agg(*[middle(c).alias(f"dev_{c}") for c in JUDGED])
    reach = lambda c, least: WIDTH * (1 + FEW / F.col("documents")) * F.greatest(1.4826 * F.col(f"dev_{c}"), F.lit(least))
    bands = centres.join(widths, "language").select(
        "language", *[f"mid_{c}" for c in JUDGED], *[reach(c, least).alias(f"reach_{c}") for c, (_, least) in JUDGED.items()])
    return written(bands, "bands")


def judge(measured: DataFrame, bands: DataFrame) -> DataFrame:
    """Add ``base_failed`` and ``kept``."""
    band = bands.select("language", F.struct(*[c for c in bands.columns if c != "language"]).alias("band"))
    beyond = lambda c, way: F.greatest(F.lit(0.0), way * (F.col(f"m.{c}") - F.col(f"band.mid_{c}")) / F.col(f"band.reach_{c}"))
    outside = reduce(Column.__add__, [F.pow(beyond(c, way), F.lit(2.0)) for c, (way, _) in JUDGED.items()]) > 1
    return (measured.join(sent_if_small(band), "language", "left")
            .withColumn("base_failed", base_failed(F.col("m")))
            .withColumn("kept", ~F.col("base_failed") & ~F.coalesce(outside, F.lit(False)))
            .drop("band"))


def language_of(docs: DataFrame, column: str | None) -> Column:
    name = F.lower(F.trim(F.col(column))) if column in docs.columns else F.lit(None).cast("string")
    return F.coalesce(name, F.lit("")).alias("language")


def document_quality(docs: DataFrame, vocabulary_path: str, language: str | None = "lang") -> DataFrame:
    """Counts, verdict and measures of every document: ``doc_id``, the columns of
    ``COUNTS``, ``base_failed``, ``kept`` and those of ``MEASURES`` but ``local_entropy``.

    A null text counts as empty; it has no words and fails the base rules. Documents
    without a language share a band of their own. Repeated rows are judged
    alike, and other columns are ignored.
    """
    measured = written(docs.select("doc_id", language_of(docs, language), measures(F.col("text"), vocabulary_path).alias("m")), "quality")
    return judge(measured, fit_bands(measured)).select(
        "doc_id", *[f"m.{c}" for c in COUNTS], "base_failed", "kept", *[f"m.{c}" for c in MEASURES if c != "local_entropy"])


def keep_good_documents(docs: DataFrame, vocabulary_path: str, language: str | None = "lang") -> DataFrame:
    """The rows of ``docs`` that pass all rules, with their own columns.

    Rejected texts are known by a 64-bit hash of text and language, so texts
    are measured once and don't travel with their measures.
    """
    key = F.xxhash64("text", language_of(docs, language)).alias("text_key")
    measured = written(docs.select(key, language_of(docs, language), measures(F.col("text"), vocabulary_path).alias("m")), "quality")
    rejected = written(judge(measured, fit_bands(measured)).where("not kept").select("text_key").distinct(), "rejected")
    rows = docs.select(F.struct(*docs.columns).alias("row"), key)
    return rows.join(sent_if_small(rejected), "text_key", "left_anti").select("row.*")
