"""Streamed forecast scores equal those computed from all rows at once."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from frames import differences, duck
from peakwise.jobs import streams
from peakwise.sources.tables import SCHEMAS
from peakwise.streaming import scores, updates


@pytest.mark.parametrize("name", ["small", "odd"])
def test_scores_equal_reference(spark, request, name):
    root = request.getfixturevalue(name)
    got = streams.stream_score_forecasts(spark, root).toPandas()
    expected = duck(root).execute(streams.STREAM_SCORE_FORECASTS_SQL).df()
    assert len(got) and list(got.columns) == list(expected.columns) and differences(got, expected) == []


def test_stops_and_small_batches_change_nothing(spark, small, tmp_path, monkeypatch):
    monkeypatch.setattr(updates, "COMPACT_EVERY", 2)
    series = spark.read.parquet(f"{small}/peak_series.parquet")

    def arrive(name, part):
        rows = spark.read.parquet(f"{small}/{name}.parquet").where(F.pmod(F.xxhash64(F.col(SCHEMAS[name].split()[0])), F.lit(3)) == part)
        rows.coalesce(1).write.mode("append").parquet(f"{tmp_path}/{name}.parquet")

    def scored():
        arriving = [updates.arriving(spark, str(tmp_path), name, files_per_batch=1) for name in ("peak_obs", "forecast_archive")]
        return scores.score_forecasts(*arriving, series, f"{tmp_path}/scores")

    for parts in ({"peak_obs": [0, 1], "forecast_archive": [2]}, {"forecast_archive": [0, 1]}, {"peak_obs": [2]}):
        for name, numbers in parts.items():
            for number in numbers:
                arrive(name, number)
        got = scored().toPandas()
    assert differences(got, duck(small).execute(streams.STREAM_SCORE_FORECASTS_SQL).df()) == []


def test_only_forecasts_made_before_the_day_count(spark):
    day, at = dt.date(2025, 3, 2), lambda *time: dt.datetime(2025, 3, *time)
    rows = [(1, "a", day, 9, "r", at(1, 8)), (2, "a", day, 10, "r", at(1, 23)), (3, "a", day, 11, "r", at(1, 23)), (4, "a", day, 12, "r", at(2, 0))]
    archive = scores.made_in_time(spark.createDataFrame(rows, SCHEMAS["forecast_archive"]))
    assert [r["forecast_id"] for r in scores.standing(archive).collect()] == [3]
    readings = spark.createDataFrame([("a", day, 13), ("a", dt.date(2025, 3, 1), 9)], "series_id string, date date, hour int")
    starts = spark.createDataFrame([("a", day)], "series_id string, start_date date")
    assert [tuple(r) for r in scores.tallies(readings, archive, starts).collect()] == [("a", 2025, 3, 1, 0, 2)]
