"""Pipelines from the raw inputs to the dense daily series.

``union_dense`` gives the table that feature, profile and training jobs
read: file-fed series and feed-fed series, matched by column name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peakwise.operators.densify import densify
from peakwise.sources import feed, lines
from peakwise.sources.tables import Tables

DENSE_COLUMNS = ["series_id", "date", "hour", "is_imputed"]


def feed_current(t: Tables) -> DataFrame:
    """Current readings of the feed: ``series_id, date, hour, obs_id, ingested_at``."""
    return feed.current_readings(t.peak_obs, t.peak_series)


def dense_from_readings(current: DataFrame, series: DataFrame) -> DataFrame:
    """Dense stream series from a table of current readings."""
    return densify(current.select("series_id", "date", "hour"), feed.stream_registry(series))


def load_series(t: Tables) -> DataFrame:
    """Dense file-fed series from the delivered lines."""
    return densify(lines.winning_lines(t.peak_lines, t.peak_series), lines.file_registry(t.peak_series))


def union_dense(file_dense: DataFrame, stream_dense: DataFrame) -> DataFrame:
    """Both dense tables by column name, tagged with their feed."""
    return (
        file_dense.select(*DENSE_COLUMNS)
        .withColumn("feed", F.lit("file"))
        .unionByName(stream_dense.select(*DENSE_COLUMNS).withColumn("feed", F.lit("stream")))
    )
