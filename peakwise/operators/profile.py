"""Distribution profiles of the peak hour.

Shares are counts over a small grid: for each series and period present,
every hour of interest, with absent pairs counted as 0. The grid is built
per group from the groups that exist (at most 24 hours per group), never
as a product of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

K = "series_id"

# Weekday names, Monday first, as the profile reports them.
DOW_NAMES = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]


def distinct_labels(dense: DataFrame) -> DataFrame:
    """Distinct hours, months and weekdays present per series."""
    parts = [
        dense.select(K, F.lit("hour").alias("kind"), F.col("hour").alias("value")),
        dense.select(K, F.lit("month").alias("kind"), F.month("date").alias("value")),
        dense.select(K, F.lit("dow").alias("kind"), F.weekday("date").alias("value")),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.filter(F.col("value").isNotNull()).distinct()


def _shares(df: DataFrame, groups: list[str], hours: DataFrame | None) -> DataFrame:
    """Share of days per hour within each (series, *groups).

    ``hours`` gives the hours of interest per series (``series_id, hour``);
    ``None`` means every hour 0 to 23.
    """
    counts = df.groupBy(K, *groups, "hour").agg(F.count(F.lit(1)).alias("n_days"))
    totals = counts.groupBy(K, *groups).agg(F.sum("n_days").alias("_total"))
    if hours is None:
        grid = totals.select("*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    else:
        grid = totals.join(hours, K, "inner")
    return (
        grid.join(counts, [K, *groups, "hour"], "left")
        .select(
            K, *groups, "hour",
            F.coalesce("n_days", F.lit(0)).cast("bigint").alias("n_days"),
            (F.coalesce("n_days", F.lit(0)) / F.col("_total")).cast("double").alias("share"),
        )
    )


def _with_parts(dense: DataFrame) -> DataFrame:
    return dense.select(
        K, "hour", F.year("date").alias("year"), F.month("date").alias("month"), F.weekday("date").alias("dow")
    )


def share_by_year(dense: DataFrame) -> DataFrame:
    """Per series and year, the share of each hour seen in that series."""
    d = _with_parts(dense)
    seen = d.select(K, "hour").distinct()
    return _shares(d, ["year"], seen)


def share_by_month(dense: DataFrame) -> DataFrame:
    return _shares(_with_parts(dense), ["month"], None)


def share_by_weekday(dense: DataFrame) -> DataFrame:
    names = F.element_at(F.array(*[F.lit(n) for n in DOW_NAMES]), F.col("dow") + 1)
    return _shares(_with_parts(dense), ["dow"], None).select(
        K, "dow", names.alias("dow_name"), "hour", "n_days", "share"
    )


def monthly_share_by_year(dense: DataFrame) -> DataFrame:
    return _shares(_with_parts(dense), ["year", "month"], None)


def weekday_share_by_year(dense: DataFrame) -> DataFrame:
    return _shares(_with_parts(dense), ["year", "dow"], None)


def hour_share_by_zone(dense: DataFrame, series: DataFrame) -> DataFrame:
    """Per zone, the share of observed (never imputed) days at each hour."""
    observed = dense.filter(F.col("is_imputed") == 0).select(K, "hour")
    zones = series.select(K, "zone")
    counts = (
        observed.groupBy(K, "hour").agg(F.count(F.lit(1)).alias("n"))
        .join(zones, K, "inner")
        .groupBy("zone", "hour").agg(F.sum("n").alias("n_days"))
    )
    total = F.sum("n_days").over(Window.partitionBy("zone"))
    return counts.select("zone", "hour", F.col("n_days").cast("bigint"), (F.col("n_days") / total).alias("share"))
