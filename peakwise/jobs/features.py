"""Jobs that derive calendar, seasonal and window features of the dense series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peakwise.jobs import common
from peakwise.jobs.sql_parts import UNION_SERIES, trim_ws
from peakwise.operators import features as feat
from peakwise.session import by_series, materialise
from peakwise.sources.holidays import holiday_dates as clean_holidays

K = "series_id"

_U = UNION_SERIES + ",\n"

CALENDAR_PARTS_SQL = _U + """x AS (SELECT 1)
SELECT series_id, date, CAST(isodow(date) - 1 AS INT) AS dow, CAST(month(date) AS INT) AS month,
  CAST(day(date) AS INT) AS day, CAST(year(date) AS INT) AS year, CAST(weekofyear(date) AS INT) AS weekofyear
FROM union_series"""

WEEKEND_FLAG_SQL = _U + """x AS (SELECT 1)
SELECT series_id, date, CAST(isodow(date) >= 6 AS INT) AS is_weekend FROM union_series"""

PERIOD_BOUNDARY_FLAGS_SQL = _U + """x AS (SELECT 1)
SELECT series_id, date,
  CAST(day(date) = 1 AS INT) AS is_month_start,
  CAST(date = last_day(date) AS INT) AS is_month_end,
  CAST(day(date) = 1 AND month(date) IN (1, 4, 7, 10) AS INT) AS is_quarter_start,
  CAST(date = last_day(date) AND month(date) IN (3, 6, 9, 12) AS INT) AS is_quarter_end,
  CAST(day(date) = 1 AND month(date) = 1 AS INT) AS is_year_start,
  CAST(day(date) = 31 AND month(date) = 12 AS INT) AS is_year_end
FROM union_series"""

_HOLIDAYS = f"""holiday_dates AS (
  SELECT upper({trim_ws('country')}) AS country, holiday_date,
         list_sort(list_distinct(list(holiday_name))) AS holiday_names
  FROM holiday_calendar GROUP BY 1, 2)"""

HOLIDAY_DATES_SQL = "WITH " + _HOLIDAYS + "\nSELECT * FROM holiday_dates"

_HOLIDAY_FLAG = _HOLIDAYS + f""",
holiday_flag AS (
  SELECT u.series_id, u.date, CAST(h.country IS NOT NULL AS INT) AS is_holiday
  FROM union_series u
  LEFT JOIN peak_series s USING (series_id)
  LEFT JOIN holiday_dates h ON h.country = upper({trim_ws('s.country')}) AND h.holiday_date = u.date)"""

HOLIDAY_FLAG_SQL = _U + _HOLIDAY_FLAG + "\nSELECT * FROM holiday_flag"

_MODES = """month_counts AS (
  SELECT series_id, CAST(year(date) AS INT) AS year, CAST(month(date) AS INT) AS month, hour, count(*) AS n
  FROM union_series GROUP BY ALL),
monthly_mode AS (
  SELECT series_id, year, month, hour AS month_mode FROM month_counts
  QUALIFY row_number() OVER (PARTITION BY series_id, year, month ORDER BY n DESC, hour ASC) = 1),
prior_modes AS (
  SELECT u.series_id, u.date, p1.month_mode AS prev_year_month_mode, p2.month_mode AS two_years_ago_month_mode
  FROM union_series u
  LEFT JOIN monthly_mode p1 ON p1.series_id = u.series_id AND p1.month = month(u.date) AND p1.year = year(u.date) - 1
  LEFT JOIN monthly_mode p2 ON p2.series_id = u.series_id AND p2.month = month(u.date) AND p2.year = year(u.date) - 2),
mode_drift AS (
  SELECT series_id, date, CAST(coalesce(prev_year_month_mode - two_years_ago_month_mode, 0) AS INT) AS historical_mode_diff
  FROM prior_modes)"""

MONTHLY_MODE_SQL = _U + _MODES + "\nSELECT * FROM monthly_mode"
PRIOR_YEAR_MODES_SQL = _U + _MODES + "\nSELECT * FROM prior_modes"
MODE_DRIFT_SQL = _U + _MODES + "\nSELECT * FROM mode_drift"

ORDER_BY_DATE_SQL = _U + """x AS (SELECT 1)
SELECT series_id, date, CAST(row_number() OVER (PARTITION BY series_id ORDER BY date) - 1 AS BIGINT) AS row_index
FROM union_series"""

PERIOD_FILTER_SQL = _U + """x AS (SELECT 1)
SELECT series_id, date, hour, is_imputed FROM union_series WHERE year(date) = 2024"""

_WINDOWS = """w AS (
  SELECT series_id, date, hour, is_imputed,
    lag(hour, 1) OVER s AS hour_yesterday, lag(hour, 2) OVER s AS hour_2days_ago,
    lag(hour, 7) OVER s AS hour_7days_ago, lag(hour, 14) OVER s AS hour_14days_ago,
    CASE WHEN count(hour) OVER f7 = 7 THEN CAST(len(list_distinct(list(hour) OVER f7)) AS INT) END AS hour_unique_7d,
    CASE WHEN count(hour) OVER f7 = 7 THEN avg(hour) OVER f7 END AS hour_mean_7d,
    CASE WHEN count(hour) OVER f7 = 7 THEN stddev_samp(hour) OVER f7 END AS hour_std_7d,
    CASE WHEN count(hour) OVER f30 = 30 THEN CAST(median(hour) OVER f30 AS DOUBLE) END AS hour_median_30d,
    CAST(hour - lag(hour, 365) OVER s AS INT) AS hour_trend_365d,
    round_even(median(hour) OVER (PARTITION BY series_id), 0) AS fill
  FROM union_series
  WINDOW s AS (PARTITION BY series_id ORDER BY date),
         f7 AS (PARTITION BY series_id ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
         f30 AS (PARTITION BY series_id ORDER BY date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)),
filled AS (
  SELECT * REPLACE (
    coalesce(hour_mean_7d, fill) AS hour_mean_7d, coalesce(hour_std_7d, fill) AS hour_std_7d,
    coalesce(hour_median_30d, fill) AS hour_median_30d, coalesce(hour_trend_365d, CAST(fill AS INT)) AS hour_trend_365d)
  FROM w)"""

LAG_FEATURES_SQL = _U + _WINDOWS + """
SELECT series_id, date, hour_yesterday, hour_2days_ago, hour_7days_ago, hour_14days_ago FROM w"""
ROLLING_DISTINCT_SQL = _U + _WINDOWS + "\nSELECT series_id, date, hour_unique_7d FROM w"
ROLLING_MEAN_SQL = _U + _WINDOWS + "\nSELECT series_id, date, hour_mean_7d FROM w"
ROLLING_STD_SQL = _U + _WINDOWS + "\nSELECT series_id, date, hour_std_7d FROM w"
ROLLING_MEDIAN_SQL = _U + _WINDOWS + "\nSELECT series_id, date, hour_median_30d FROM w"
YEARLY_DIFFERENCE_SQL = _U + _WINDOWS + "\nSELECT series_id, date, hour_trend_365d FROM w"
FEATURE_NULL_FILL_SQL = _U + _WINDOWS + """
SELECT series_id, date, hour_mean_7d, hour_std_7d, hour_median_30d, hour_trend_365d FROM filled"""

_FEATURES = (
    _U + _HOLIDAY_FLAG + ",\n" + _MODES + ",\n" + _WINDOWS + """,
build_features AS (
  SELECT f.series_id, f.date, f.hour, f.is_imputed,
    CAST(isodow(f.date) - 1 AS INT) AS dow, CAST(month(f.date) AS INT) AS month, CAST(day(f.date) AS INT) AS day,
    CAST(weekofyear(f.date) AS INT) AS weekofyear, CAST(isodow(f.date) >= 6 AS INT) AS is_weekend,
    CAST(day(f.date) = 1 AS INT) AS is_month_start, CAST(f.date = last_day(f.date) AS INT) AS is_month_end,
    CAST(day(f.date) = 1 AND month(f.date) IN (1, 4, 7, 10) AS INT) AS is_quarter_start,
    CAST(f.date = last_day(f.date) AND month(f.date) IN (3, 6, 9, 12) AS INT) AS is_quarter_end,
    CAST(day(f.date) = 1 AND month(f.date) = 1 AS INT) AS is_year_start,
    CAST(day(f.date) = 31 AND month(f.date) = 12 AS INT) AS is_year_end,
    f.hour_yesterday, f.hour_2days_ago, f.hour_7days_ago, f.hour_14days_ago, f.hour_unique_7d,
    h.is_holiday, d.historical_mode_diff,
    f.hour_mean_7d, f.hour_std_7d, f.hour_median_30d, f.hour_trend_365d
  FROM filled f JOIN holiday_flag h USING (series_id, date) JOIN mode_drift d USING (series_id, date))"""
)
BUILD_FEATURES_SQL = _FEATURES + "\nSELECT * FROM build_features"
LATEST_ROW_SQL = _FEATURES + """
SELECT * FROM build_features QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY date DESC) = 1"""


def _dense(spark: SparkSession, root: str) -> DataFrame:
    return common.union_series(spark, root)


def calendar_parts(spark: SparkSession, root: str) -> DataFrame:
    return feat.calendar_parts(_dense(spark, root))


def weekend_flag(spark: SparkSession, root: str) -> DataFrame:
    return feat.weekend(_dense(spark, root))


def period_boundary_flags(spark: SparkSession, root: str) -> DataFrame:
    return feat.period_boundary_flags(_dense(spark, root))


def holiday_dates(spark: SparkSession, root: str) -> DataFrame:
    return clean_holidays(common.tables(spark, root).holiday_calendar)


def holiday_flag(spark: SparkSession, root: str) -> DataFrame:
    t = common.tables(spark, root)
    return feat.holiday_flag(_dense(spark, root), t.peak_series, clean_holidays(t.holiday_calendar))


def monthly_mode(spark: SparkSession, root: str) -> DataFrame:
    return feat.monthly_mode(_dense(spark, root))


def prior_year_modes(spark: SparkSession, root: str) -> DataFrame:
    return feat.prior_year_modes(_dense(spark, root))


def mode_drift(spark: SparkSession, root: str) -> DataFrame:
    return feat.mode_drift(_dense(spark, root))


def order_by_date(spark: SparkSession, root: str) -> DataFrame:
    return feat.order_by_date(_dense(spark, root))


def period_filter(spark: SparkSession, root: str, year: int = 2024, month: int | None = None) -> DataFrame:
    """Dense rows of one year, optionally one month of it."""
    cond = F.year("date") == year
    if month is not None:
        cond = cond & (F.month("date") == month)
    return _dense(spark, root).filter(cond).select(K, "date", "hour", "is_imputed")


def _windowed(spark: SparkSession, root: str) -> DataFrame:
    return feat.with_window_features(by_series(_dense(spark, root).select(K, "date", "hour")))


def lag_features(spark: SparkSession, root: str) -> DataFrame:
    return _windowed(spark, root).select(K, "date", *feat.LAGS)


def rolling_distinct(spark: SparkSession, root: str) -> DataFrame:
    return _windowed(spark, root).select(K, "date", "hour_unique_7d")


def rolling_mean(spark: SparkSession, root: str) -> DataFrame:
    return _windowed(spark, root).select(K, "date", "hour_mean_7d")


def rolling_std(spark: SparkSession, root: str) -> DataFrame:
    return _windowed(spark, root).select(K, "date", "hour_std_7d")


def rolling_median(spark: SparkSession, root: str) -> DataFrame:
    return _windowed(spark, root).select(K, "date", "hour_median_30d")


def yearly_difference(spark: SparkSession, root: str) -> DataFrame:
    return _windowed(spark, root).select(K, "date", "hour_trend_365d")


def feature_null_fill(spark: SparkSession, root: str) -> DataFrame:
    return feat.feature_null_fill(_windowed(spark, root)).select(K, "date", *feat.FILLED)


def feature_table(spark: SparkSession, root: str) -> DataFrame:
    """The written feature table of the dense series (shared stage)."""
    t = common.tables(spark, root)
    return materialise(
        spark, root, "features",
        lambda: feat.build_features(by_series(_dense(spark, root).select(K, "date", "hour", "is_imputed")), t.peak_series, clean_holidays(t.holiday_calendar)),
    )


def build_features(spark: SparkSession, root: str) -> DataFrame:
    """Label plus the model features per dense day (written)."""
    return feature_table(spark, root)


def latest_row(spark: SparkSession, root: str) -> DataFrame:
    return feat.latest_row(feature_table(spark, root))
