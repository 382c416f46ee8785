"""Parsing of delivered yearly observation files (``peak_lines``).

A line is ``d.M.yyyy``, a run of white space and an hour. Blank lines
(form feeds included) are skipped; every other line is either a valid
observation or a reject with the first reason that applies.

All work is per line with built-in expressions (one narrow stage); only
the choice of the winning line per series day shuffles, on
``(series_id, date)`` with a map-side combine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peakwise.functions.dates import parse_dayfirst
from peakwise.functions.text import is_blank, tokens

HOUR_PATTERN = r"^[0-9]{1,2}$"
REJECT_COLUMNS = ["line_id", "series_id", "source_path", "line_no", "line", "reason"]


def file_registry(series: DataFrame) -> DataFrame:
    """Registry rows of series delivered as files."""
    return series.filter(F.col("feed") == "file").select("series_id", "start_date")


def tokenised(lines: DataFrame) -> DataFrame:
    """Non-blank lines with their tokens, parsed date and parsed hour."""
    toks = tokens("line")
    first = F.element_at(toks, 1)
    second = F.when(F.size(toks) >= 2, F.element_at(toks, 2))
    hour_ok = second.rlike(HOUR_PATTERN) & (second.try_cast("int") <= 23)
    return (
        lines.filter(~is_blank("line"))
        .withColumn("_tokens", toks)
        .withColumn("_n", F.size("_tokens"))
        .withColumn("token", first)
        .withColumn("date", parse_dayfirst(first))
        .withColumn("_second", second)
        .withColumn("hour", F.when(hour_ok, second.try_cast("int")))
    )


def _parse_reason(df: DataFrame) -> F.Column:
    return (
        F.when(F.col("date").isNull(), F.lit("bad_date"))
        .when(F.col("_n") == 1, F.lit("missing_hour"))
        .when(F.col("hour").isNull(), F.lit("bad_hour"))
        .when(F.col("_n") > 2, F.lit("extra_tokens"))
    )


def parse_dayfirst_tokens(lines: DataFrame) -> DataFrame:
    """line_id, leading token and its day-first date (null if not a date)."""
    return tokenised(lines).select("line_id", "token", "date")


def scan_observations(lines: DataFrame) -> DataFrame:
    """Every valid line as a typed observation, repeats kept."""
    df = tokenised(lines)
    return df.filter(_parse_reason(df).isNull()).select("line_id", "series_id", "date", "hour")


def classify_lines(lines: DataFrame, series: DataFrame) -> DataFrame:
    """Non-blank lines with the first failing reason, null when usable."""
    reg = file_registry(series).select("series_id", F.lit(True).alias("_known"))
    df = tokenised(lines).join(reg, "series_id", "left")
    reason = F.when(F.col("_known").isNull(), F.lit("unknown_series")).otherwise(_parse_reason(df))
    return df.withColumn("reason", reason)


def scan_rejects(lines: DataFrame, series: DataFrame) -> DataFrame:
    """Non-blank lines the loader cannot use, each with its reason."""
    return (
        classify_lines(lines, series)
        .filter(F.col("reason").isNotNull())
        .select(*REJECT_COLUMNS)
    )


def usable_lines(lines: DataFrame, series: DataFrame) -> DataFrame:
    """Valid lines of registered file series with delivery order columns."""
    return (
        classify_lines(lines, series)
        .filter(F.col("reason").isNull())
        .select("line_id", "series_id", "date", "hour", "received_at", "line_no", "batch_id")
    )


def latest_lines(usable: DataFrame) -> DataFrame:
    """One observation per (series_id, date): the line with the latest
    ``received_at``, then the larger ``line_no``."""
    best = F.max(F.struct("received_at", "line_no", "hour")).alias("_best")
    return usable.groupBy("series_id", "date").agg(best).select("series_id", "date", F.col("_best.hour").alias("hour"))


def winning_lines(lines: DataFrame, series: DataFrame) -> DataFrame:
    """The latest valid line of every day of the registered file series."""
    return latest_lines(usable_lines(lines, series))
