"""Data-quality reports: coverage of imputation, conflicting readings and
arrival lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

K = "series_id"


def imputation_coverage(dense: DataFrame) -> DataFrame:
    """Per series and year: days, imputed days, their share and the longest
    run of consecutive imputed days within the year.

    Runs are found as islands: on imputed rows, the day number minus the
    row's position is constant along a run of consecutive dates.
    """
    d = dense.select(K, "date", "is_imputed", F.year("date").alias("year"))
    imp = d.filter(F.col("is_imputed") == 1)
    pos = F.row_number().over(Window.partitionBy(K, "year").orderBy("date"))
    runs = (
        imp.select(K, "year", (F.unix_date("date") - pos).alias("_island"))
        .groupBy(K, "year", "_island").agg(F.count(F.lit(1)).alias("_len"))
        .groupBy(K, "year").agg(F.max("_len").cast("int").alias("longest_gap"))
    )
    totals = d.groupBy(K, "year").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.sum("is_imputed").cast("bigint").alias("n_imputed"),
    )
    return totals.join(runs, [K, "year"], "left").select(
        K, "year", "n_days", "n_imputed",
        (F.col("n_imputed") / F.col("n_days")).alias("imputed_share"),
        F.coalesce("longest_gap", F.lit(0)).alias("longest_gap"),
    )


def conflicting_observations(rows: DataFrame, chosen: DataFrame) -> DataFrame:
    """Series days carrying at least two distinct valid hours.

    ``rows``: every valid reading or line, ``series_id, date, hour``;
    ``chosen``: the kept observation per series day.
    """
    agg = rows.groupBy(K, "date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.array_sort(F.collect_set("hour")).alias("hours"),
    ).withColumn("n_hours", F.size("hours").cast("int")).filter(F.col("n_hours") >= 2)
    return agg.join(chosen.select(K, "date", F.col("hour").alias("chosen_hour")), [K, "date"], "left").select(
        K, "date", "n_rows", "n_hours", "hours", "chosen_hour"
    )


def lateness_quantiles(accepted: DataFrame, series: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per zone: rows, the largest lateness in days and approximate 50th,
    90th and 99th percentiles (rank error at most 1/accuracy of the rows)."""
    late = accepted.select(K, F.date_diff(F.to_date("ingested_at"), "date").alias("days"))
    zoned = late.join(series.select(K, "zone"), K, "inner")
    q = F.percentile_approx("days", [0.5, 0.9, 0.99], accuracy)
    return zoned.groupBy("zone").agg(
        F.count(F.lit(1)).alias("n_rows"), F.max("days").cast("int").alias("max_days"), q.alias("_q")
    ).select(
        "zone", "n_rows", "max_days",
        F.col("_q")[0].cast("int").alias("p50_days"),
        F.col("_q")[1].cast("int").alias("p90_days"),
        F.col("_q")[2].cast("int").alias("p99_days"),
    )
