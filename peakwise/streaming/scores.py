"""Scores of saved forecasts, kept current while readings and forecasts stream in.

A batch of either stream names some series. The monthly scores of just these are
computed again from all their saved readings and forecasts and replace the
former ones. So corrections and late readings change past months, and the
scores are the same for any batch boundaries, whichever stream is ahead, and
after any number of stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peakwise.plans.updates import touched_series
from peakwise.sources import feed, generations
from peakwise.sources.archive import latest_saved_forecasts
from peakwise.sources.series_table import SeriesTable
from peakwise.sources.tables import SCHEMAS
from peakwise.streaming import updates

K = "series_id"
TALLIES = "series_id string, year int, month int, n_days bigint, n_correct bigint, hours_off bigint"


def made_in_time(archive: DataFrame) -> DataFrame:
    """Forecasts written before the day that they are for began."""
    return archive.where(F.col("written_at") < F.col("target_date").cast("timestamp_ntz"))


def standing(forecasts: DataFrame) -> DataFrame:
    """The last of the ``forecasts`` of each series and day, as rows of the archive."""
    last = F.max(F.struct("written_at", "forecast_id", "predicted_hour", "run_label")).alias("last")
    return forecasts.groupBy(K, "target_date").agg(last).select(K, "target_date", "last.*").select(*forecasts.columns)


def tallies(readings: DataFrame, forecasts: DataFrame, starts: DataFrame) -> DataFrame:
    """Days with a reading and a forecast, right forecasts and hours off, per series and month."""
    days = readings.join(starts, K).where(F.col("date") >= F.col("start_date")).join(latest_saved_forecasts(forecasts), [K, "date"])
    off = F.abs(F.col("predicted_hour") - F.col("hour"))
    return days.groupBy(K, F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.count("*").alias("n_days"), F.count_if(off == 0).alias("n_correct"), F.sum(off).alias("hours_off"))


def by_zone(scores: DataFrame, series: DataFrame) -> DataFrame:
    """Accuracy and mean absolute error in hours per zone and month."""
    total = lambda name: F.sum(name).alias(name)
    return scores.join(series.select(K, "zone"), K).groupBy("zone", "year", "month").agg(total("n_days"), total("n_correct"), total("hours_off")).select(
        "zone", "year", "month", "n_days", "n_correct", (F.col("n_correct") / F.col("n_days")).alias("accuracy"), (F.col("hours_off") / F.col("n_days")).alias("mae"))


def score_forecasts(messages: DataFrame, archive: DataFrame, series: DataFrame, folder: str) -> DataFrame:
    """Read both streams to their ends and keep the scores current.

    Everything is kept in ``folder``; started again with it, both streams go on
    after their last finished batches. Returns the scores per zone and month.
    """
    spark, starts = messages.sparkSession, feed.stream_registry(series)
    scores = SeriesTable(spark, f"{folder}/scores", TALLIES)
    saved = lambda: updates.grown(spark, folder, "forecasts", SCHEMAS["forecast_archive"])

    def refresh(touched: DataFrame) -> None:
        own = [rows.join(touched, K, "left_semi") for rows in (updates.current_readings(spark, folder), saved())]
        scores.replace(tallies(*own, starts))

    def add_forecasts(batch: DataFrame) -> None:
        in_time = made_in_time(batch)
        updates.add(in_time, folder, "forecasts")
        refresh(in_time.select(K).distinct())

    def compact() -> None:
        generations.renew(standing(saved()), f"{folder}/forecasts")
        scores.compact()

    updates.run(archive, f"{folder}/archive", add_forecasts, compact)
    updates.ingest_readings(messages, series, folder, lambda batch: refresh(touched_series(batch)), [scores])
    return by_zone(scores.read(), series)
