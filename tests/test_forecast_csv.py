"""Forecast CSV folders: header files per series and month, exact round
trip, and a month forecast again replaces only its own folder."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from peakwise.sources.forecast_csv import read_forecast_csv, write_forecast_csv


def _rows(spark, rows):
    return spark.createDataFrame(rows, "series_id string, date date, predicted_hour int")


def test_round_trip_and_month_replacement(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="csv-"), "out")
    # Made-up forecasts; one id holds characters that need escaping in paths.
    first = [("a", dt.date(2025, 8, d), 10 + d % 3) for d in range(1, 32)] + [
        ("b/x y", dt.date(2025, 8, 1), 9), ("a", dt.date(2025, 9, 1), 11)]
    write_forecast_csv(_rows(spark, first), folder)
    got = sorted(tuple(r) for r in read_forecast_csv(spark, folder).collect())
    assert got == sorted(first)

    part = os.path.join(folder, "series_id=a", "year=2025", "month=8")
    files = [f for f in os.listdir(part) if f.endswith(".csv")]
    assert files and open(os.path.join(part, files[0])).readline().strip() == "date,predicted_hour"

    again = [("a", dt.date(2025, 8, 1), 23)]
    write_forecast_csv(_rows(spark, again), folder)
    got = sorted(tuple(r) for r in read_forecast_csv(spark, folder).collect())
    assert got == sorted(again + [("b/x y", dt.date(2025, 8, 1), 9), ("a", dt.date(2025, 9, 1), 11)])
