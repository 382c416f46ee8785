"""Spelling variants: rare words grouped under a frequent word one letter away.

Two words are near if one inserted, deleted or replaced letter parts them. To
find all near words, each word is compared with a sorted list. Neighbours in
the list share a prefix, so the rows of the edit matrix for that prefix are
kept, and where a prefix is already more than one edit away, all words that
share it are skipped. One edit allows a matrix of three diagonals.

Two words with one edit between them are equal either before their middle or after
it. So words meet in lists that share the first half, and, reversed, in lists
that share the second half. Lists spread over tasks; a long list serves its
words in several parts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peakwise.llm.batches import freeing
from peakwise.llm.tables import written

#: Latin letters stay (A-Z in lower case), everything else becomes a space.
LETTERS = bytes(c if 97 <= c <= 122 or c >= 0xC0 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))
#: Words with fewer letters have near words by chance.
LEAST_LETTERS = 7
#: A variant's form occurs at least so many times as often.
TIMES = 10
#: Rows that one task compares at once, and words that search a list in one part.
TASK_ROWS, PART_WORDS = 200_000, 50_000
NO_LETTER = 0xFFFFFFFF


def count_words(docs: DataFrame, least_letters: int = LEAST_LETTERS) -> DataFrame:
    """``word`` and ``n`` for every run of Latin letters (A-Z, a-z, U+00C0 to
    U+00FF) in the column ``text`` with enough letters. A-Z count as a-z."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def flushed() -> pa.RecordBatch:
            words, n = pa.array([w.decode("latin-1") for w in counts], pa.string()), pa.array(counts.values(), pa.int64())
            counts.clear()
            return pa.RecordBatch.from_arrays([words, n], ["word", "n"])

        for batch in freeing(batches):
            for text in batch["text"]:
                words = (text.as_py() or "").encode("latin-1", "replace").translate(LETTERS).split()
                counts.update([w for w in words if len(w) >= least_letters])
            if len(counts) > 500_000:
                yield flushed()
        yield flushed()

    return docs.select("text").mapInArrow(counted, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def shared_prefixes(flat: np.ndarray, at: np.ndarray, size: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Letters that each word shares with the one before it; 0 at the ``starts`` of lists."""
    shared = np.zeros(len(at), np.int64)
    alive = np.setdiff1d(np.arange(len(at)), starts, assume_unique=True)
    depth = 0
    while len(alive):
        alive = alive[(size[alive] > depth) & (size[alive - 1] > depth)]
        alive = alive[flat[at[alive] + depth] == flat[at[alive - 1] + depth]]
        depth += 1
        shared[alive] = depth
    return shared


def ranges(at: np.ndarray, size: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """For each letter of each word, the next word that doesn't share the prefix up to this letter."""
    end = np.repeat(np.arange(1, len(at) + 1), size)
    for depth in range(int(shared.max(initial=0))):
        new = np.append(np.flatnonzero(shared <= depth), len(at))
        words = np.flatnonzero(size > depth)
        end[at[words] + depth] = new[np.searchsorted(new, words, side="right")]
    return end


def one_edit_apart(words: list[str], lists: np.ndarray, asks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs (asking word, near word) within each list, as places in ``words``.

    ``words`` are sorted within their list and not empty. All asking words scan
    their lists together, a letter at a time. A row of the edit matrix holds the edits between
    the list word's first d letters and the asking word's first d - 1, d and d + 1.
    """
    size = np.fromiter(map(len, words), np.int64, len(words))
    flat = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    at = np.cumsum(size) - size
    starts = np.flatnonzero(np.append(True, lists[1:] != lists[:-1])[:len(words)])
    shared = np.append(shared_prefixes(flat, at, size, starts), 0)
    end = ranges(at, size, shared[:-1])
    stop = np.append(starts[1:], len(words))

    own = np.flatnonzero(asks)
    of_list = np.searchsorted(starts, own, side="right") - 1
    # Each asking word's letters stand between marks that equal no letter; its matrix rows use the same places.
    room = size[own] + 4
    base = np.cumsum(room) - room
    asked = np.full(room.sum(), NO_LETTER, np.uint32)
    within = np.arange(size[own].sum()) - np.repeat(np.cumsum(size[own]) - size[own], size[own])
    asked[np.repeat(base + 1, size[own]) + within] = flat[np.repeat(at[own], size[own]) + within]
    rows = np.full((3, len(asked)), 2, np.int8)
    rows[1, base], rows[2, base] = 0, 1

    place, depth, last, length = starts[of_list], np.zeros(len(own), np.int64), stop[of_list], size[own]
    found: list[tuple[np.ndarray, np.ndarray]] = []
    while len(own):
        letter, row = flat[at[place] + depth], base + depth
        low, same, high = rows[0, row], rows[1, row], rows[2, row]
        low = np.minimum(same + 1, low + (letter != asked[row]))
        same = np.minimum(np.minimum(high + 1, same + (letter != asked[row + 1])), low + 1)
        high = np.minimum(high + (letter != asked[row + 2]), same + 1)
        rows[0, row + 1], rows[1, row + 1], rows[2, row + 1] = low, same, high
        depth += 1
        far = np.minimum(np.minimum(low, same), high) > 1
        whole = size[place] == depth
        edits = np.where(length == depth, same, np.where(length < depth, low, high))
        hit = whole & (edits == 1) & (np.abs(length - depth) <= 1)
        if hit.any():
            found.append((own[hit], place[hit]))
        moves = far | whole
        place = np.where(far, end[at[place] + depth - 1], place + whole)
        depth = np.where(moves, shared[place], depth)
        going = place < last
        if not going.all():
            own, base, place, depth, last, length = (a[going] for a in (own, base, place, depth, last, length))
    pairs = list(zip(*found)) or [[np.empty(0, np.int64)]] * 2
    return np.concatenate(pairs[0]), np.concatenate(pairs[1])


def near_in_lists(rows: pd.DataFrame) -> pd.DataFrame:
    """For each word of some lists its near words found there: their number and the most frequent one."""
    rows = rows.sort_values(["list", "part", "word"], ignore_index=True)
    one, other = one_edit_apart(rows["word"].tolist(), rows.groupby(["list", "part"], sort=False).ngroup().to_numpy(), rows["asks"].to_numpy())
    words = np.where(rows["reversed"], rows["word"].str[::-1], rows["word"])
    # Pairs whose first halves are equal too are found in the other direction.
    twice = np.fromiter((r and words[a][:h] == words[b][:h] for a, b, r, h in zip(one, other, rows["reversed"].to_numpy()[one], rows["half"].to_numpy()[one])), bool, len(one))
    one, other = one[~twice], other[~twice]
    length = rows["word"].str.len().to_numpy()
    longer = length[other] > length[one]  # these don't ask in this list
    one, other = np.concatenate([one, other[longer]]), np.concatenate([other, one[longer]])
    pairs = pd.DataFrame({"word": words[one], "near": words[other], "near_n": rows["n"].to_numpy()[other]})
    pairs = pairs.sort_values(["word", "near_n", "near"], ascending=[True, False, True])
    best = pairs.drop_duplicates("word")
    return best.assign(n_near=pairs.groupby("word").size().to_numpy() if len(pairs) else [])[["word", "n_near", "near", "near_n"]]


def near_words(words: DataFrame, least_letters: int = LEAST_LETTERS) -> DataFrame:
    """``word``, ``n_near`` and the most frequent near word, ``near`` with ``near_n``, of all words that have one.

    ``words`` is a written table of distinct words and their ``n``. On equal counts the first in
    code-point order is taken.
    """
    # A pair's list goes by its shorter word; longer words join the lists of those one letter shorter.
    size = F.length("word")
    joined = words.select("word", "n", F.explode(F.array(size, size - 1)).alias("shorter")).where(F.col("shorter") >= least_letters)
    half = F.floor(F.col("shorter") / 2).cast("int")
    sides = joined.select("n", (F.length("word") == F.col("shorter")).alias("asks"), half.alias("half"), "shorter",
                          F.explode(F.array(F.struct(F.col("word"), F.lit(False).alias("reversed"), half.alias("kept")),
                                            F.struct(F.reverse("word").alias("word"), F.lit(True).alias("reversed"), (F.col("shorter") - half).alias("kept")))).alias("s"))
    rows = sides.select("n", "asks", "half", "s.word", "s.reversed",
                        F.xxhash64("s.reversed", "shorter", F.substring(F.col("s.word"), F.lit(1), F.col("s.kept"))).alias("list"))
    long = written(rows.groupBy("list").agg(F.count_if("asks").alias("n")).where(F.col("n") > PART_WORDS)
                   .select("list", F.ceil(F.col("n") / PART_WORDS).cast("int").alias("parts")), "long_lists")
    rows = rows.join(long, "list", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    rows = rows.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    rows = rows.withColumn("asks", F.col("asks") & (F.pmod(F.xxhash64("word"), "parts") == F.col("part")))
    tasks = max(1, 4 * words.count() // TASK_ROWS)
    found = (rows.select("list", "part", "word", "n", "asks", "half", "reversed", F.pmod(F.xxhash64("list", "part"), F.lit(tasks)).alias("task"))
             .groupBy("task").applyInPandas(near_in_lists, "word string, n_near bigint, near string, near_n bigint"))
    best = F.min_by(F.struct("near", "near_n"), F.struct(-F.col("near_n"), F.col("near")))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select("word", "n_near", "best.*")


def group_spellings(words: DataFrame, times: int = TIMES, least_letters: int = LEAST_LETTERS) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every row of ``words`` (distinct ``word`` and ``n``).

    ``form`` is the most frequent near word if it occurs at least ``times`` as
    often, ``root`` the last word reached by following forms, the word itself
    if it has none. Words with fewer than ``least_letters`` letters are not grouped.
    """
    words = written(words.where("word is not null").select("word", "n"), "words")
    formed = F.coalesce(F.col("near_n") >= times * F.col("n"), F.lit(False))
    known = written(words.join(near_words(words, least_letters), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(formed, F.col("near")).alias("form"), F.when(formed, F.col("near_n")).alias("form_n")), "forms")
    # Each step doubles the distance followed; counts grow by ``times`` a form, so few steps reach the end.
    roots = known.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        roots = written(roots, "roots")
        further = roots.toDF("root", "next")
        steps = roots.join(further, "root", "left")
        if steps.where("next is not null").isEmpty():
            break
        roots = steps.select("word", F.coalesce("next", "root").alias("root"))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
