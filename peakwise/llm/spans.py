"""Spans of regular-expression matches, as DataFrame expressions.

A span has ``kind``, ``start`` and ``end`` (in code points, end exclusive) and
``value``. Matches are the leftmost, non-overlapping ones of each pattern.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOUND = "array<struct<start:int,end:int,value:string>>"
#: Matches that are placed one after the other.
GROUP = 200


def matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def located(text: Column, pattern: str, values: Column) -> Column:
    """Where the matches stand: their lengths and those of the text between them, added up.

    Appending to an array copies it, so matches are placed in groups whose
    arrays stay short, and the groups are joined at the end.
    """
    parts = F.zip_with(F.split(text, pattern, -1), values, lambda gap, value: F.struct(
        F.length(gap).alias("gap"), F.coalesce(F.length(value), F.lit(0)).alias("size"), value.alias("value")))
    nothing = F.array().cast(FOUND)

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + part["gap"]
        end = start + part["size"]
        span = F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(part["value"].isNull(), done["found"]).otherwise(F.concat(done["found"], F.array(span))).alias("found"))

    def placed(group: Column, at: Column) -> Column:
        return F.aggregate(group, F.struct(at.alias("at"), nothing.alias("found")), add, lambda done: done["found"])

    def in_groups(all_parts: Column) -> Column:
        groups = F.transform(F.sequence(F.lit(0), F.floor((F.size(all_parts) - 1) / GROUP).cast("int")), lambda i: F.slice(all_parts, i * GROUP + 1, GROUP))
        size = lambda group: F.aggregate(group, F.lit(0), lambda n, part: n + part["gap"] + part["size"])
        begins = lambda found: F.aggregate(found, F.array(F.lit(0)), lambda begin, group: F.concat(begin, F.array(F.element_at(begin, -1) + size(group))))
        return let(groups, lambda found: let(begins(found), lambda begin: F.flatten(F.transform(found, lambda group, i: placed(group, F.get(begin, i))))))

    few = placed(parts, F.lit(0))
    return F.when(F.size(values) == 0, nothing).when(F.size(values) <= GROUP, few).otherwise(let(parts, in_groups))


def with_spans(rows: DataFrame, patterns: dict[str, str], wanted: dict[str, Column] | None = None) -> DataFrame:
    """Add a column ``found_<kind>`` for each pattern, over the column ``text``.

    ``wanted`` may hold conditions under which a kind is searched at all.
    """
    wanted = wanted or {}
    text = F.col("text")
    search = lambda kind, pattern: F.coalesce(F.when(wanted.get(kind, F.lit(True)), matches(text, pattern)), F.array().cast("array<string>"))
    rows = rows.select("*", *[search(k, p).alias(f"values_{k}") for k, p in patterns.items()])
    rows = rows.select("*", *[located(text, p, F.col(f"values_{k}")).alias(f"found_{k}") for k, p in patterns.items()])
    return rows.drop(*[f"values_{k}" for k in patterns])


def in_order(kinds: dict[str, Column]) -> Column:
    """One array of the spans of all kinds, by start, then in the order of ``kinds``."""

    def named(rank: int, kind: str, found: Column) -> Column:
        return F.transform(found, lambda s: F.struct(
            s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind"), s["value"].alias("value")))

    every = F.concat(*[named(rank, kind, found) for rank, (kind, found) in enumerate(kinds.items())])
    return F.transform(F.array_sort(every), lambda s: F.struct(*[s[c].alias(c) for c in ("kind", "start", "end", "value")]))


def of_kind(spans: Column | str, kind: str) -> Column:
    return F.filter(spans, lambda s: s["kind"] == kind)


def listed(spans: Column) -> Column:
    """The spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def replaced(text: Column, spans: Column, mark: str) -> Column:
    """The text with ``mark`` in place of each span; overlapping spans share one."""

    def step(done: Column, s: Column) -> Column:
        apart = s["start"] >= done["at"]
        between = F.concat(done["out"], F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.lit(mark))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.when(apart, between).otherwise(done["out"]).alias("out"))

    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    rest = lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, begin, step, rest)).otherwise(text)
