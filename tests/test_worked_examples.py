"""Results worked out by hand, as literal expected rows."""

from __future__ import annotations

import datetime as dt

import pytest

from peakwise.operators import densify, features, split

K = "series_id"


@pytest.fixture
def pairs(spark):
    """No day was actually 12, so that prediction lies outside the matrix."""
    return spark.createDataFrame(list(zip([10, 10, 10, 10, 11, 11, 14], [10, 10, 11, 11, 11, 12, 10])), "actual int, predicted int")


def days(spark, hours: list[int], first: dt.date, series: str = "a"):
    rows = [(series, first + dt.timedelta(days=i), hour, 0) for i, hour in enumerate(hours)]
    return spark.createDataFrame(rows, "series_id string, date date, hour int, is_imputed int")


def test_windows_end_before_the_day(spark):
    dense = days(spark, [10, 11, 10, 14, 10, 11, 18, 3], dt.date(2024, 1, 1)).union(days(spark, [5], dt.date(2024, 1, 9), "b"))
    rows = features.with_window_features(dense).orderBy(K, "date").select("hour_unique_7d", "hour_mean_7d", "hour_std_7d", "hour_median_30d").collect()
    assert [tuple(r) for r in rows] == [(None,) * 4] * 7 + [(4, 12.0, pytest.approx(3.0), None)] + [(None,) * 4]


def test_median_of_thirty_and_difference_of_365_rows(spark):
    dense = days(spark, [8] * 15 + [11] * 15 + [20] * 335 + [6], dt.date(2023, 1, 1))
    rows = features.with_window_features(dense).orderBy("date").collect()
    assert (rows[29]["hour_median_30d"], rows[30]["hour_median_30d"]) == (None, 9.5)
    assert (rows[364]["hour_trend_365d"], rows[365]["hour_trend_365d"]) == (None, -2)


def test_rare_labels_go_and_the_first_four_fifths_train(spark):
    rows = days(spark, [9, 9, 10, 10, 10, 7, 11, 11], dt.date(2024, 1, 1)).selectExpr("*", "hour AS label")
    parts = split.chronological_split(split.drop_rare_classes(rows)).orderBy("date").collect()
    assert [(r["label"], r["part"]) for r in parts] == [(9, "train"), (9, "train"), (10, "train"), (10, "train"), (10, "train"), (11, "valid"), (11, "valid")]


def test_missing_days_are_made_where_the_observations_are(spark):
    starts = spark.createDataFrame([("a", dt.date(2024, 1, 1)), ("b", dt.date(2024, 1, 5))], "series_id string, start_date date")
    obs = spark.createDataFrame([("a", dt.date(2024, 1, d), d) for d in (3, 4, 7)] + [("b", dt.date(2024, 1, d), d) for d in (2, 5)], "series_id string, date date, hour int")
    got = densify.completed_calendar(obs, starts)
    assert sorted((s, d.day, h) for s, d, h in got.collect()) == [
        ("a", 1, None), ("a", 2, None), ("a", 3, 3), ("a", 4, 4), ("a", 5, None), ("a", 6, None), ("a", 7, 7), ("b", 5, 5)]
    assert shuffles(densify.densify(obs, starts)) == 2  # the observations and the start dates


def shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_newest_rows_are_found_without_sorting_the_table(spark):
    rows = days(spark, [9, 12], dt.date(2024, 1, 1)).union(days(spark, [7], dt.date(2024, 3, 1), "b"))
    newest = features.latest_row(rows)
    assert sorted(map(tuple, newest.collect())) == [("a", dt.date(2024, 1, 2), 12, 0), ("b", dt.date(2024, 3, 1), 7, 0)]
    assert "Sort" not in newest._jdf.queryExecution().executedPlan().toString()


def test_parts_and_weights_need_one_shuffle_of_the_features(spark):
    rows = days(spark, [9, 9, 9, 9, 9], dt.date(2024, 1, 1)).selectExpr("series_id", "date", "hour", "int(date = '2024-01-02') AS is_imputed")
    parts = split.sample_weights(split.chronological_split(rows))
    got = [r["weight"] for r in parts.orderBy("date").collect()]
    assert got == [1.0, pytest.approx(0.7 * 1.00001), pytest.approx(1.00002), pytest.approx(1.00003), None]
    assert shuffles(parts) == 1


def test_windows_and_parts_leave_the_feature_rows_where_they_are(spark):
    rows = days(spark, [9, 9, 7, 9, 9, 9], dt.date(2024, 1, 1))
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan(features.with_window_features(rows))
    parts = split.training_parts(rows)
    assert "Window" not in plan(parts) and "SortMergeJoin" not in plan(parts)
    # The only day with hour 7 is dropped, and the days after it move up.
    got = [(r["part"], r["weight"]) for r in parts.orderBy("date").collect()]
    assert got == [*[("train", pytest.approx(1 + 0.00001 * i, abs=1e-9)) for i in range(4)], ("valid", None)]
