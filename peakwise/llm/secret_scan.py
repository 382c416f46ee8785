"""Secrets found with a trigram index over the corpus.

From each rule's pattern follows which trigrams (three neighbouring
characters) a matching text must hold. The index lists, for each such trigram,
the texts that hold it. Intersecting the lists leaves few candidate texts per
rule, and only those are searched with the pattern itself. Rules without
mandatory trigrams are searched in every text.
"""

from __future__ import annotations

from functools import reduce
from itertools import product
from re import _constants as op
from re import _parser as parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peakwise.llm.spans import in_order, replaced, with_spans
from peakwise.llm.tables import sent_if_small, written

BASE = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""",
    "access": r"AKIA[A-Z0-9]+",
    "hex": r"[0-9a-f](?<![0-9a-f]{2})[0-9a-f]{23,}+",
}
#: White space or written-out line ends between the lines of a key.
_GAP = r"(?:\s|\\[nr])++"
#: A key's body: header lines, lines or words of base64, and a shorter last one
#: up to the END line. Other text is no part of a key, so a mention of both lines doesn't take what stands between them.
_KEY_BODY = (
    rf"(?:{_GAP}(?:Proc-Type|DEK-Info):[^\r\n\\]*+)*+(?:{_GAP}[A-Za-z0-9+/]{{24,}}+={{0,2}}+)*+"
    rf"(?:(?:{_GAP}[A-Za-z0-9+/]{{1,23}}+={{0,2}}+)?+{_GAP}-----END [A-Z ]*PRIVATE KEY-----"
    r"|(?<=[A-Za-z0-9+/=]{24})\r?\n[\x20\t]*+[A-Za-z0-9+/]{1,23}+={0,2}+(?![^\r\n]))?+")
#: Further public formats of keys and tokens.
MORE = {
    "private_key": r"-----BEGIN [A-Z ]*PRIVATE KEY-----" + _KEY_BODY,
    "code_host": r"gh[pousr]_[A-Za-z0-9]{36,}",
    "chat": r"xox[abprs]-[A-Za-z0-9-]{20,}",
    "payment": r"sk_live_[A-Za-z0-9]{20,}",
    "web_token": r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}",
}
RULES = {**BASE, **MORE}
MARK = "[SECRET]"
#: Strings that a part of a pattern may stand for, at most; beyond, it counts as unknown.
MOST_STRINGS = 32

#: All of these sets of alternatives must be met; an alternative is met if the text holds all of its trigrams.
Query = list[list[frozenset[str]]]


def _strings(node) -> list[set[str] | None]:
    """What a parsed pattern's parts stand for, in lower case; None for parts with too many strings."""
    kind, value = node
    if kind is op.LITERAL:
        return [{chr(value).lower()}]
    if kind is op.IN and all(k is op.LITERAL for k, _ in value):
        return [{chr(v).lower() for _, v in value}]
    if kind is op.SUBPATTERN:
        return [s for part in value[-1] for s in _strings(part)]
    if kind is op.BRANCH:
        options = [_joined([s for part in branch for s in _strings(part)]) for branch in value[1]]
        return [set().union(*options) if None not in options else None]
    if kind in (op.MAX_REPEAT, op.POSSESSIVE_REPEAT) and value[:2] == (0, 1):
        inner = _joined([s for part in value[2] for s in _strings(part)])
        return [inner | {""} if inner else None]
    return [None]


def _joined(parts: list[set[str] | None]) -> set[str] | None:
    joined: set[str] = {""}
    for part in parts:
        if part is None or len(joined) * len(part) > MOST_STRINGS:
            return None
        joined = {a + b for a, b in product(joined, part)}
    return joined


def trigram_query(pattern: str) -> Query:
    """The trigrams that every text matching ``pattern`` holds; empty if there are none."""
    query, run = [], []
    for part in [s for node in parser.parse(pattern) for s in _strings(node)] + [None]:
        if part is not None and _joined([*run, part]) is not None:
            run.append(part)
            continue
        strings = _joined(run) or {""}
        if min(map(len, strings)) >= 3:
            options = {frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in strings}
            query.append([o for o in options if not any(other < o for other in options)])
        run = [part] if part is not None else []
    return query


def met(query: Query, present: Column) -> Column:
    """Whether the trigrams in ``present`` meet the query."""
    alternative = lambda grams: reduce(Column.__and__, [F.array_contains(present, g) for g in sorted(grams)])
    return reduce(Column.__and__, [reduce(Column.__or__, map(alternative, options)) for options in query])


def trigram_index(docs: DataFrame, queries: dict[str, Query]) -> DataFrame:
    """The posting lists of all trigrams that the queries name: a row for each ``trigram`` and ``text_key``.

    Equal texts share a key, a 64-bit hash of the text.
    """
    grams = sorted({g for query in queries.values() for options in query for o in options for g in o})
    rows = docs.select(F.xxhash64("text").alias("text_key"), F.lower("text").alias("low"))
    held = F.array_compact(F.array(*[F.when(F.contains(F.col("low"), F.lit(g)), F.lit(g)) for g in grams]))
    return rows.select("text_key", F.explode(held).alias("trigram"))


def candidate_texts(postings: DataFrame, queries: dict[str, Query]) -> DataFrame:
    """Intersect the posting lists: each ``text_key`` with the ``rules`` whose query it meets."""
    present = postings.groupBy("text_key").agg(F.collect_set("trigram").alias("present"))
    rules = F.array_compact(F.array(*[F.when(met(q, F.col("present")), F.lit(r)) for r, q in queries.items()]))
    return present.select("text_key", rules.alias("rules")).where(F.size("rules") > 0)


def valid(kind: str, value: Column) -> Column:
    if kind == "assign":
        return value.rlike(r"[:=]\x20*[\"']?[A-Za-z0-9+/_.=-]{6,}$")
    return F.length(value) >= 20 if kind == "access" else F.lit(True)


def valid_spans(kind: str) -> Column:
    return F.filter(f"found_{kind}", lambda s: valid(kind, s["value"]))


def _searched(docs: DataFrame) -> DataFrame:
    """``row`` (the whole row of ``docs``), ``text``, ``base`` and ``spans``."""
    queries = {r: q for r, p in RULES.items() if (q := trigram_query(p))}
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    hits = written(candidate_texts(trigram_index(rows, queries), queries), "secret_candidates")
    rows = rows.withColumn("text_key", F.xxhash64("text")).join(sent_if_small(hits), "text_key", "left")
    rows = with_spans(rows, RULES, {r: F.array_contains("rules", r) for r in queries})
    good = {k: valid_spans(k) for k in RULES}
    return rows.select("row", "text", in_order({k: good[k] for k in BASE}).alias("base"), in_order(good).alias("spans"))


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and two arrays of spans for every document: ``base``, of the
    rules in ``BASE``, and ``spans``, of all rules.

    A null or empty text has none. Repeated rows each get their spans.
    """
    return _searched(docs).select("row.doc_id", "base", "spans")


def redact_secrets(docs: DataFrame) -> DataFrame:
    """All rows of ``docs`` with their own columns; secrets in ``text`` are replaced by ``MARK``."""
    found = _searched(docs)
    text = F.when(F.col("row.text").isNotNull(), replaced(F.col("text"), F.col("spans"), MARK))
    return found.select(*[(text if c == "text" else F.col("row")[c]).alias(c) for c in docs.columns])
