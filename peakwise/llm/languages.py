"""Languages of texts, also of texts that mix several.

Each word is scored for every language by its character sequences, counted
over labelled texts. The script of its letters narrows the candidates first.
The best path through all words of a text (Viterbi), where each change of
language costs a penalty, then labels spans, so one odd word doesn't start a
span of its own while a quoted sentence does.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peakwise.llm.batches import portions

#: Unicode ranges of the larger scripts, as first and last code point. Other letters share one more script.
SCRIPTS = {
    "latin": [(0x0041, 0x024F), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)],
    "greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x0400, 0x052F), (0x1C80, 0x1C8F), (0x2DE0, 0x2DFF), (0xA640, 0xA69F)],
    "armenian": [(0x0530, 0x058F)],
    "hebrew": [(0x0590, 0x05FF), (0xFB1D, 0xFB4F)],
    "arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0x08A0, 0x08FF), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "devanagari": [(0x0900, 0x097F)],
    "bengali": [(0x0980, 0x09FF)],
    "gurmukhi": [(0x0A00, 0x0A7F)],
    "gujarati": [(0x0A80, 0x0AFF)],
    "tamil": [(0x0B80, 0x0BFF)],
    "telugu": [(0x0C00, 0x0C7F)],
    "kannada": [(0x0C80, 0x0CFF)],
    "malayalam": [(0x0D00, 0x0D7F)],
    "sinhala": [(0x0D80, 0x0DFF)],
    "thai": [(0x0E00, 0x0E7F)],
    "lao": [(0x0E80, 0x0EFF)],
    "tibetan": [(0x0F00, 0x0FFF)],
    "myanmar": [(0x1000, 0x109F)],
    "georgian": [(0x10A0, 0x10FF)],
    "ethiopic": [(0x1200, 0x139F)],
    "khmer": [(0x1780, 0x17FF)],
    "hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "kana": [(0x3040, 0x30FF)],
    "han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
#: Characters before a letter that its sequences hold, and counters for each such number.
BACK, COUNTERS = 3, 1 << 15
CELLS = BACK * COUNTERS + len(SCRIPTS) + 2
#: A language is a candidate for the scripts that hold this share of its letters.
SCRIPT_SHARE = 0.01
#: What a word costs a language that is no candidate, and what a change of language costs.
BARRED, SWITCH = 60.0, 12.0
#: Strength of the corpus-wide shares against a language's own counts.
SMOOTHING = 2000.0
UNKNOWN = "und"
#: Letters times languages that are scored at once.
CHUNK = 2_000_000


@lru_cache(maxsize=1)
def letter_tables() -> tuple[np.ndarray, np.ndarray]:
    """The script (0: no letter) and the lower-case form of every code point."""
    script = np.fromiter((chr(c).isalpha() for c in range(0x110000)), np.uint8, 0x110000)
    for i, ranges in enumerate(SCRIPTS.values(), 2):
        for first, last in ranges:
            script[first:last + 1] *= i
    low = (chr(c).lower() for c in range(0x110000))
    return script, np.fromiter((ord(s) if len(s) == 1 else c for c, s in enumerate(low)), np.uint32, 0x110000)


class Words:
    """The words of some texts: runs of letters of one script.

    ``chars`` holds the lower-case letters of all words, each word followed by
    0, and ``begin`` where each word begins there. ``start`` and ``end`` are
    code points of its text, ``text`` is the text's number.
    """

    def __init__(self, texts: list[str]):
        scripts, lower = letter_tables()
        codes = np.frombuffer("".join(t + "\n" for t in texts).encode("utf-32-le"), np.uint32)
        sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
        script = scripts[codes]
        before = np.concatenate([np.zeros(1, np.uint8), script[:-1]])
        change = script != before
        first, last = np.flatnonzero(change & (script > 0)), np.flatnonzero(change & (before > 0))
        kept = np.flatnonzero((script > 0) | (before > 0))
        self.chars = np.where(script > 0, lower[codes], 0)[kept].astype(np.uint32)
        self.begin = np.searchsorted(kept, first)
        self.script, offsets = script[first], np.cumsum(sizes) - sizes
        self.text = np.searchsorted(offsets, first, side="right") - 1
        self.start, self.end = first - offsets[self.text], last - offsets[self.text]

    def __len__(self) -> int:
        return len(self.begin)

    def sequences(self) -> Iterator[np.ndarray]:
        """For each number of characters before it, the counter of each letter and word end."""
        sizes = np.diff(np.append(self.begin, len(self.chars)))
        place = np.arange(len(self.chars)) - np.repeat(self.begin, sizes)
        mixed = self.chars.copy()
        for back in range(1, BACK + 1):
            earlier = np.zeros_like(self.chars)
            earlier[back:] = self.chars[:-back]
            earlier[place < back] = 0
            mixed = mixed * np.uint32(0x9E3779B1) + earlier
            yield ((mixed * np.uint32(0x85EBCA6B)) >> np.uint32(17)).astype(np.int64) + (back - 1) * COUNTERS


@dataclass
class Profiles:
    """What was learned: a weight per language and counter, the penalty of
    each language for each script, and how common each language is."""

    languages: list[str]
    weights: np.ndarray
    barred: np.ndarray
    prior: np.ndarray

    def word_scores(self, words: Words) -> np.ndarray:
        """How well each word fits each language: (words, languages)."""
        scores = np.empty((len(words), len(self.languages)), np.float32)
        if not len(words):
            return scores
        cells = list(words.sequences())
        cuts = np.unique(np.searchsorted(words.begin, np.arange(0, len(words.chars), max(1, CHUNK // len(self.languages)))))
        for a, b in zip(cuts, np.append(cuts[1:], len(words))):
            if a == b:
                continue
            letters = slice(words.begin[a], words.begin[b] if b < len(words) else len(words.chars))
            for i, weights in enumerate(self.weights):
                scores[a:b, i] = np.add.reduceat(sum(weights[c[letters]] for c in cells), words.begin[a:b] - words.begin[a])
        return scores - self.barred[words.script]

    def labels(self, words: Words, texts: int) -> np.ndarray:
        """The language of each word on the best path through its text.

        All texts advance together, a word at a time, longest first.
        """
        scores, counts = self.word_scores(words), np.bincount(words.text, minlength=texts)
        order = np.argsort(-counts, kind="stable")
        counts, first = counts[order], (np.cumsum(counts) - counts)[order]
        active = np.searchsorted(-counts, -np.arange(counts[0] if texts else 0), side="left")  # texts with more words than that
        own = np.arange(len(self.languages), dtype=np.int16)
        came, label = np.empty(scores.shape, np.int16), np.empty(len(words), np.int64)
        total = np.empty((texts, len(self.languages)), np.float32)
        for t, n in enumerate(active):
            at = first[:n] + t
            if t == 0:
                total[:n] = self.prior + scores[at]
                continue
            now = total[:n]
            best = now.argmax(1)
            switched = now[np.arange(n), best][:, None] - SWITCH
            came[at] = np.where(now >= switched, own, best[:, None])
            total[:n] = np.maximum(now, switched) + scores[at]
        for t in range(len(active) - 1, -1, -1):
            n, more = active[t], active[t + 1] if t + 1 < len(active) else 0
            label[first[more:n] + t] = total[more:n].argmax(1)
            after = first[:more] + t + 1
            label[after - 1] = came[after, label[after]]
        return label


def learn_languages(docs: DataFrame) -> Profiles:
    """Profiles of the languages in the column ``lang``, from the column ``text``.

    All rows with both are counted. Counts are added up in each task, so what
    is shuffled and comes to the driver is bounded by the number of languages.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}

        def flushed() -> Iterator[pa.RecordBatch]:
            for language, cells in counts.items():
                at = cells.nonzero()[0]
                yield pa.RecordBatch.from_arrays([pa.array([language] * len(at)), pa.array(at.astype(np.int32)), pa.array(cells[at])], ["lang", "cell", "n"])
            counts.clear()

        for batch in portions(batches):
            for language in batch["lang"].unique():
                rows = batch.filter(pa.compute.equal(batch["lang"], language))
                words = Words(rows["text"].to_pylist())
                cells = counts.setdefault(language.as_py(), np.zeros(CELLS, np.int64))
                for found in words.sequences() if len(words) else ():
                    cells += np.bincount(found, minlength=CELLS)
                cells[BACK * COUNTERS:-1] += np.bincount(words.script, words.end - words.start, CELLS - BACK * COUNTERS)[1:].astype(np.int64)
                cells[-1] += rows.num_rows
            if len(counts) > 50:
                yield from flushed()
        yield from flushed()

    labelled = docs.where("text is not null and lang is not null").select("text", "lang")
    found = labelled.mapInArrow(counted, "lang string, cell int, n bigint").groupBy("lang", "cell").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(found["lang"].unique())
    counts = np.zeros((len(languages), CELLS))
    counts[np.searchsorted(languages, found["lang"]) if languages else [], found["cell"]] = found["n"]
    return profiles(languages, counts)


def profiles(languages: list[str], counts: np.ndarray) -> Profiles:
    """Weights are log ratios between a language's share of a sequence and the corpus-wide one."""
    sequences = counts[:, :BACK * COUNTERS].reshape(len(languages), BACK, COUNTERS)
    every = sequences.sum(0)
    share = every / np.maximum(every.sum(1, keepdims=True), 1)
    own = sequences / np.where(share > 0, share, 1) + SMOOTHING
    weights = np.where(share > 0, np.log(own / (sequences.sum(2, keepdims=True) + SMOOTHING)), 0)
    letters = np.hstack([np.zeros((len(languages), 1)), counts[:, BACK * COUNTERS:-1]])
    candidate = letters > SCRIPT_SHARE * letters.sum(1, keepdims=True)
    barred = np.where(candidate | ~candidate.any(0), 0, BARRED)
    prior = np.log((counts[:, -1] + 1) / (counts[:, -1].sum() + len(languages)))
    return Profiles(languages, weights.reshape(len(languages), BACK * COUNTERS).astype(np.float32), barred.T.astype(np.float32), prior.astype(np.float32))


def span_starts(words: Words, label: np.ndarray) -> np.ndarray:
    """The first word of each span: of each text, and where the language changes."""
    new = np.ones(len(words), bool)
    new[1:] = (label[1:] != label[:-1]) | (words.text[1:] != words.text[:-1])
    return np.flatnonzero(new)


SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())])


def label_languages(docs: DataFrame, known: Profiles) -> DataFrame:
    """``doc_id``, ``lang`` (that of most letters), ``share`` (of these letters)
    and ``spans`` for every document.

    A span has ``start`` and ``end`` in code points and ``lang``; it reaches
    from the first letter of its first word to the last one of its last word. A text
    that is null or has no letter is ``und`` with share 0 and no spans, and so is every
    text if no language was learned. Repeated rows each get their labels;
    other columns are ignored.
    """

    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array(known.languages, object)
        for batch in portions(batches):
            texts = [t.as_py() or "" for t in batch["text"]]
            n, words = len(texts), Words(texts if len(names) else [""] * len(texts))
            label = known.labels(words, n) if len(words) else np.empty(0, np.int64)
            size = words.end - words.start
            letters = np.bincount(words.text * max(1, len(names)) + label, size, n * max(1, len(names))).reshape(n, -1)
            every, best = letters.sum(1), letters.argmax(1)
            first = span_starts(words, label)
            last = np.append(first, len(words))[1:] - 1
            spans = pa.StructArray.from_arrays(
                [pa.array(words.start[first].astype(np.int32)), pa.array(words.end[last].astype(np.int32)), pa.array(names[label[first]], pa.string())], fields=list(SPAN))
            offsets = np.concatenate([[0], np.cumsum(np.bincount(words.text[first], minlength=n))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([names[b] if e else UNKNOWN for b, e in zip(best, every)], pa.string()),
                 pa.array(letters.max(1) / np.maximum(every, 1)), pa.ListArray.from_arrays(pa.array(offsets), spans)],
                ["doc_id", "lang", "share", "spans"])

    key = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(labelled, f"doc_id {key}, lang string, share double, spans array<struct<start:int,end:int,lang:string>>")
