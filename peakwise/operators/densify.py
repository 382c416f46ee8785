"""Calendar completion and imputation of daily series.

Input observations are unique per ``(series_id, date)``. Each series gets
one row per calendar day from its start date to its last observation on
or after that date. Missing days are flagged (``is_imputed``) and filled,
first with the rounded median of the same weekday and month of that
series pooled over years, then with the rounded median of all the
series' hours after that first fill. Rounding is half to even.

Scale notes: only the observations are shuffled, once, by series. The
missing days are made after that, between neighbouring observations, and
all medians are taken where the days are. They are aggregates over groups
bounded by a series' calendar (hours take at most 24 values, so exact medians
stay cheap); no step crosses series, so adding a series changes no other
series' rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peakwise.functions.stats import exact_median, round_half_even

K = "series_id"


def _keys(keys: list[str] | None) -> list[str]:
    return keys or [K]


def in_calendar(obs: DataFrame, starts: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Observations of registered series dated on or after the start date."""
    ks = _keys(keys)
    return (
        obs.join(starts.select(*ks, "start_date"), ks, "inner")
        .filter(F.col("date") >= F.col("start_date"))
        .select(*ks, "date", "hour")
    )


def calendar_spine(obs: DataFrame, starts: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Every day from each series' start date to its latest observation.

    Series whose observations all lie before the start date get no rows.
    """
    ks = _keys(keys)
    last = (
        in_calendar(obs, starts, ks)
        .groupBy(*ks)
        .agg(F.max("date").alias("_last"))
    )
    return last.join(starts.select(*ks, "start_date"), ks, "inner").select(
        *ks, F.explode(F.sequence("start_date", "_last", F.expr("interval 1 day"))).alias("date")
    )


def gap_fill_join(spine: DataFrame, obs: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Attach the observed hour to each spine day; null where none."""
    ks = _keys(keys)
    return spine.join(obs.select(*ks, "date", "hour"), [*ks, "date"], "left").select(*ks, "date", "hour")


def completed_calendar(obs: DataFrame, starts: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """The spine with its observed hours, as ``gap_fill_join`` gives them, without a join by day.

    Each observation brings the missing days up to the next one, and the first
    also those since the start date.
    """
    ks = _keys(keys)
    w = Window.partitionBy(*ks).orderBy("date")
    known = obs.join(starts.select(*ks, "start_date"), ks, "inner").filter(F.col("date") >= F.col("start_date"))
    begin = F.when(F.lag("date").over(w).isNull(), F.col("start_date")).otherwise(F.col("date"))
    end = F.coalesce(F.date_sub(F.lead("date").over(w), 1), F.col("date"))
    days = known.select(*ks, F.col("date").alias("_seen"), "hour", begin.alias("_begin"), end.alias("_end"))
    return days.select(*ks, "_seen", "hour", F.explode(F.sequence("_begin", "_end", F.expr("interval 1 day"))).alias("date")).select(
        *ks, "date", F.when(F.col("date") == F.col("_seen"), F.col("hour")).alias("hour"))


def imputed_flag(gaps: DataFrame) -> DataFrame:
    """1 where the day has no observation, decided before any fill."""
    return gaps.withColumn("is_imputed", F.col("hour").isNull().cast("int"))


def impute_seasonal_median(gaps: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Fill null hours with the rounded median of the series' observed hours
    on the same weekday and month, pooled over years; null if none."""
    ks = _keys(keys)
    w = Window.partitionBy(*ks, F.weekday("date"), F.month("date"))
    fill = round_half_even(exact_median("hour").over(w)).cast("int")
    return imputed_flag(gaps).select(
        *ks, "date", F.coalesce(F.col("hour"), fill).alias("hour"), "is_imputed"
    )


def impute_global_median(seasonal: DataFrame) -> DataFrame:
    """Per series: the fallback fill hour (rounded median after the seasonal
    fill) and the number of days still without an hour."""
    return seasonal.groupBy(K).agg(
        round_half_even(exact_median("hour")).cast("int").alias("fill_hour"),
        F.count(F.when(F.col("hour").isNull(), 1)).alias("n_filled"),
    )


def fill_remaining(seasonal: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Give every still-null day the series' fallback fill hour."""
    ks = _keys(keys)
    w = Window.partitionBy(*ks)
    fill = round_half_even(exact_median("hour").over(w)).cast("int")
    return seasonal.select(*ks, "date", F.coalesce(F.col("hour"), fill).alias("hour"), "is_imputed")


def densify(obs: DataFrame, starts: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Dense, imputed daily series: ``series_id, date, hour, is_imputed``.

    ``obs`` holds ``series_id, date, hour`` unique per series day;
    ``starts`` holds ``series_id, start_date`` for the series to build.
    ``keys`` names the series key columns (default ``series_id``); a
    forecast origin can be part of the key, so that one plan builds the
    history of every (series, origin) at once.
    """
    ks = _keys(keys)
    return fill_remaining(impute_seasonal_median(completed_calendar(obs, starts, ks), ks), ks)
