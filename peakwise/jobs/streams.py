"""Jobs that read the arriving tables as streams, up to what has arrived.

``folder`` keeps a stream's progress and tables. Called again with the same
folder, a job reads only what came since.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from peakwise.jobs import common
from peakwise.jobs.sql_parts import FEED_CLASSIFIED
from peakwise.session import output_path
from peakwise.sources.holidays import holiday_dates
from peakwise.streaming import scores, updates

STREAM_SCORE_FORECASTS_SQL = f"""WITH {FEED_CLASSIFIED.strip()},
standing AS (
  SELECT series_id, target_date AS date, predicted_hour FROM forecast_archive
  WHERE written_at < CAST(target_date AS TIMESTAMP)
  QUALIFY row_number() OVER (PARTITION BY series_id, target_date ORDER BY written_at DESC, forecast_id DESC) = 1)
SELECT s.zone, CAST(year(c.date) AS INT) AS year, CAST(month(c.date) AS INT) AS month, count(*) AS n_days,
  count(*) FILTER (WHERE f.predicted_hour = c.hour) AS n_correct,
  avg(CAST(f.predicted_hour = c.hour AS DOUBLE)) AS accuracy,
  avg(CAST(abs(f.predicted_hour - c.hour) AS DOUBLE)) AS mae
FROM current c JOIN standing f USING (series_id, date) JOIN peak_series s USING (series_id)
WHERE c.date >= s.start_date GROUP BY ALL"""


def _new_folder(spark: SparkSession) -> str:
    return output_path(spark, "streams", uuid.uuid4().hex)


def stream_ingest_observations(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The current reading per series and day, with rejects in quarantine."""
    folder = folder or _new_folder(spark)
    updates.ingest_readings(updates.arriving(spark, root, "peak_obs"), common.tables(spark, root).peak_series, folder)
    return updates.current_readings(spark, folder)


def stream_load_lines(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The dense series of all delivered files."""
    return updates.load_lines(updates.arriving(spark, root, "peak_lines"), common.tables(spark, root).peak_series, folder or _new_folder(spark))


def stream_latest_features(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The features of each feed series' latest day."""
    t = common.tables(spark, root)
    return updates.keep_latest_features(updates.arriving(spark, root, "peak_obs"), t.peak_series, holiday_dates(t.holiday_calendar), folder or _new_folder(spark))


def stream_score_forecasts(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Scores per zone and month of the forecasts that stood when each day began."""
    arriving = [updates.arriving(spark, root, name) for name in ("peak_obs", "forecast_archive")]
    return scores.score_forecasts(*arriving, common.tables(spark, root).peak_series, folder or _new_folder(spark))
