"""Ingestion of the typed reading feed (``peak_obs``).

Rules, in order: a message id counts once; a row is rejected with the
first failing reason; among the rest the latest arrival wins per series
and day (equal arrival times go to the larger message id).

Scale notes: copies can't change which reading of a day is the latest, so
the winner choice is one aggregation on ``(series_id, date)`` over all
messages, combined map-side. Copies are removed only where messages are
listed or counted, after the filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peakwise.functions.text import normalise_id

REASONS = ("unknown_series", "missing_date", "missing_hour", "hour_out_of_range", "future_date")

CURRENT_COLUMNS = ["series_id", "date", "hour", "obs_id", "ingested_at"]
REJECT_COLUMNS = ["obs_id", "series_id", "obs_date", "peak_hour", "ingested_at", "reason"]


def stream_registry(series: DataFrame) -> DataFrame:
    """Registry rows of series delivered through the feed."""
    return series.filter(F.col("feed") == "stream").select("series_id", "start_date")


def distinct_messages(obs: DataFrame) -> DataFrame:
    """One row per message id; re-delivered messages are full copies."""
    return obs.dropDuplicates(["obs_id"])


def classify(obs: DataFrame, series: DataFrame) -> DataFrame:
    """Messages with the normalised id and the first failing reason (null for
    rows that pass every rule), copies included."""
    reg = stream_registry(series).select(F.col("series_id").alias("_sid"), F.lit(True).alias("_known"))
    msgs = obs.withColumn("_sid", normalise_id("series_id"))
    joined = msgs.join(reg, "_sid", "left")
    reason = (
        F.when(F.col("_known").isNull(), F.lit("unknown_series"))
        .when(F.col("obs_date").isNull(), F.lit("missing_date"))
        .when(F.col("peak_hour").isNull(), F.lit("missing_hour"))
        .when(~F.col("peak_hour").between(0, 23), F.lit("hour_out_of_range"))
        .when(F.col("obs_date") > F.to_date("ingested_at"), F.lit("future_date"))
    )
    return joined.withColumn("reason", reason)


def passing_messages(obs: DataFrame, series: DataFrame) -> DataFrame:
    """Messages that pass every rule, with the normalised id, copies included."""
    return (
        classify(obs, series)
        .filter(F.col("reason").isNull())
        .select(
            F.col("_sid").alias("series_id"),
            F.col("obs_date").alias("date"),
            F.col("peak_hour").alias("hour"),
            "obs_id",
            "ingested_at",
            "zone",
            "channel",
        )
    )


def accepted_messages(obs: DataFrame, series: DataFrame) -> DataFrame:
    """Distinct messages that pass every rule."""
    return distinct_messages(passing_messages(obs, series))


def feed_rejects(obs: DataFrame, series: DataFrame) -> DataFrame:
    """Distinct messages that fail a rule, with the raw id and the reason."""
    return distinct_messages(classify(obs, series).filter(F.col("reason").isNotNull())).select(*REJECT_COLUMNS)


def latest_per_day(readings: DataFrame) -> DataFrame:
    """Keep one reading per (series_id, date): latest ``ingested_at``, then
    the larger ``obs_id``. Expects columns of ``CURRENT_COLUMNS``."""
    best = F.max(F.struct("ingested_at", "obs_id", "hour")).alias("_best")
    return readings.groupBy("series_id", "date").agg(best).select(
        "series_id",
        "date",
        F.col("_best.hour").alias("hour"),
        F.col("_best.obs_id").alias("obs_id"),
        F.col("_best.ingested_at").alias("ingested_at"),
    )


def current_readings(obs: DataFrame, series: DataFrame) -> DataFrame:
    """The current reading of every (series, day) of the feed."""
    return latest_per_day(passing_messages(obs, series).select(*CURRENT_COLUMNS))
