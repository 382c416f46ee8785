"""Forecasts written by earlier runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_saved_forecasts(archive: DataFrame) -> DataFrame:
    """Newest archived forecast per (series_id, target_date): latest
    ``written_at``, then the larger ``forecast_id``."""
    best = F.max(F.struct("written_at", "forecast_id", "predicted_hour", "run_label")).alias("_b")
    return archive.groupBy("series_id", "target_date").agg(best).select(
        "series_id",
        F.col("target_date").alias("date"),
        F.col("_b.predicted_hour").alias("predicted_hour"),
        F.col("_b.run_label").alias("run_label"),
    )
