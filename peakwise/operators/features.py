"""Model features of the dense daily series.

All features that look back over rows are computed series by series: Spark
brings the days of a series together in one shuffle, and array operations find
every lag, frame and monthly mode of it at once. Frames count rows (calendar
days of a dense series), end at the previous row and give null unless they are
full. A series never sees another series' rows.

Scale notes: a series holds one row per calendar day, so the rows held at once
are bounded by its calendar length (a century is 36,500 rows) however many
series there are. Only the narrow dense rows are shuffled; calendar columns and
holidays are added afterwards, row by row.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peakwise.functions.dates import boundary_columns, calendar_columns, weekend_flag
from peakwise.functions.stats import round_half_even
from peakwise.functions.text import normalise_code

K = "series_id"

FEATURE_COLUMNS = [
    "is_imputed", "dow", "month", "day", "weekofyear", "is_weekend",
    "is_month_start", "is_month_end", "is_quarter_start", "is_quarter_end",
    "is_year_start", "is_year_end",
    "hour_yesterday", "hour_2days_ago", "hour_7days_ago", "hour_14days_ago",
    "hour_unique_7d", "is_holiday", "historical_mode_diff",
    "hour_mean_7d", "hour_std_7d", "hour_median_30d", "hour_trend_365d",
]
TABLE_COLUMNS = [K, "date", "hour"] + FEATURE_COLUMNS

# The model's inputs: every feature except the yearly difference, which
# contains the label itself.
MODEL_FEATURES = [c for c in FEATURE_COLUMNS if c != "hour_trend_365d"]

LAGS = {"hour_yesterday": 1, "hour_2days_ago": 2, "hour_7days_ago": 7, "hour_14days_ago": 14}


def by_date() -> Window:
    return Window.partitionBy(K).orderBy("date")


def calendar_parts(dense: DataFrame) -> DataFrame:
    cols = calendar_columns("date")
    return dense.select(K, "date", *[v.alias(k) for k, v in cols.items()])


def weekend(dense: DataFrame) -> DataFrame:
    return dense.select(K, "date", weekend_flag("date").alias("is_weekend"))


def period_boundary_flags(dense: DataFrame) -> DataFrame:
    return dense.select(K, "date", *[v.alias(k) for k, v in boundary_columns("date").items()])


def order_by_date(dense: DataFrame) -> DataFrame:
    """0-based position of each row within its series, in date order."""
    return dense.select(K, "date", (F.row_number().over(by_date()) - 1).cast("bigint").alias("row_index"))


#: What ``with_window_features`` adds, in this order.
WINDOW_COLUMNS = {
    **dict.fromkeys(LAGS, "int"), "hour_unique_7d": "int", "hour_mean_7d": "double", "hour_std_7d": "double", "hour_median_30d": "double",
    "hour_trend_365d": "int", "series_median": "double", "prev_year_month_mode": "int", "two_years_ago_month_mode": "int",
}


def earlier(values: np.ndarray, n: int) -> np.ndarray:
    """The value ``n`` rows before each row, NaN where there is none."""
    return np.concatenate([np.full(min(n, len(values)), np.nan), values[:-n]])


def frames(values: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` values before each row that has so many, a row each."""
    return np.lib.stride_tricks.sliding_window_view(values, n)[:-1] if len(values) > n else np.empty((0, n))


def after(n: int, found: np.ndarray, rows: int) -> np.ndarray:
    """Results of ``frames`` beside all rows, NaN where the frame isn't full."""
    return np.concatenate([np.full(min(n, rows), np.nan), found])


def month_modes(month: np.ndarray, hour: np.ndarray, years: int) -> np.ndarray:
    """For each row the most frequent hour of its month ``years`` before, ties to the smallest, NaN if there is none."""
    known = ~np.isnan(hour)
    if not known.any():
        return np.full(len(hour), np.nan)
    low, least = month.min(), int(np.nanmin(hour))
    span = int(np.nanmax(hour)) - least + 1
    cells = (month[known] - low) * span + hour[known].astype(int) - least
    counts = np.bincount(cells, minlength=(month.max() - low + 1) * span).reshape(-1, span)
    modes = np.where(counts.any(1), counts.argmax(1) + least, np.nan)
    place = month - 12 * years - low
    return np.where(place >= 0, modes[np.maximum(place, 0)], np.nan)


def window_values(date: np.ndarray, hour: np.ndarray) -> list[np.ndarray]:
    """The ``WINDOW_COLUMNS`` of one series in date order; NaN stands for null."""
    n, week, month = len(hour), frames(hour, 7), frames(hour, 30)
    full = ~np.isnan(week).any(1)
    total, squares = week.sum(1), (week**2).sum(1)
    middle = np.sort(month, axis=1)  # a null makes the sum below null
    calendar = date.astype("datetime64[M]").astype(int)
    known = hour[~np.isnan(hour)]
    return [
        *[earlier(hour, back) for back in LAGS.values()],
        after(7, np.where(full, 1 + (np.diff(np.sort(week), axis=1) != 0).sum(1), np.nan), n),
        after(7, total / 7, n),
        after(7, np.sqrt((7 * squares - total**2) / 42), n),
        after(30, (middle[:, 14] + middle[:, 15]) / 2 + 0 * middle[:, 29], n),
        hour - earlier(hour, 365),
        np.full(n, np.median(known) if len(known) else np.nan),
        *[month_modes(calendar, hour, years) for years in (1, 2)],
    ]


def with_window_features(dense: DataFrame) -> DataFrame:
    """Lags, rolling statistics and the yearly difference, unfilled, with the
    series' median hour and the modes of the month in the two years before."""
    kinds = {"int": pa.int32(), "double": pa.float64()}

    def featured(series: pa.Table) -> pa.Table:
        series = series.sort_by("date")
        values = window_values(series["date"].to_numpy(), series["hour"].to_numpy().astype(float))
        for (name, kind), found in zip(WINDOW_COLUMNS.items(), values):
            series = series.append_column(name, pa.array(found, from_pandas=True).cast(kinds[kind]))
        return series

    schema = [f"{name} {kind}" for name, kind in [*dense.dtypes, *WINDOW_COLUMNS.items()]]
    return dense.groupBy(K).applyInArrow(featured, ", ".join(schema))


FILLED = ["hour_mean_7d", "hour_std_7d", "hour_median_30d", "hour_trend_365d"]


def feature_null_fill(df: DataFrame) -> DataFrame:
    """Fill nulls of the rolling and yearly columns with the series' median
    hour, rounded half to even; the same value fills all four."""
    fill, kinds = round_half_even(F.col("series_median")), dict(df.dtypes)
    return df.withColumns({c: F.coalesce(F.col(c), fill.cast(kinds[c])) for c in FILLED}).drop("series_median")


def holiday_keys(holidays: DataFrame) -> DataFrame:
    """Distinct (country, date) keys of a cleaned holiday table."""
    return holidays.select("country", F.col("holiday_date").alias("date")).distinct()


def series_countries(series: DataFrame) -> DataFrame:
    return series.select(K, normalise_code("country").alias("country"))


def holiday_flag(dense: DataFrame, series: DataFrame, holidays: DataFrame) -> DataFrame:
    """1 on days that are public holidays in the series' registered country."""
    keys = holiday_keys(holidays).withColumn("_hol", F.lit(1))
    countries = series_countries(series)
    return (
        dense.select(K, "date")
        .join(countries, K, "left")
        .join(keys, ["country", "date"], "left")
        .select(K, "date", F.coalesce(F.col("_hol"), F.lit(0)).cast("int").alias("is_holiday"))
    )


def monthly_mode(dense: DataFrame) -> DataFrame:
    """Most frequent hour per series, year and month; ties to the smallest."""
    return dense.groupBy(K, F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.mode("hour", deterministic=True).cast("int").alias("month_mode")
    )


def prior_year_modes(dense: DataFrame) -> DataFrame:
    """The mode of each day's month one and two years earlier (null where the
    series has no rows in that month)."""
    return with_window_features(dense.select(K, "date", "hour")).select(K, "date", "prev_year_month_mode", "two_years_ago_month_mode")


def mode_drift_column() -> Column:
    return F.coalesce(
        F.col("prev_year_month_mode") - F.col("two_years_ago_month_mode"), F.lit(0)
    ).cast("int")


def mode_drift(dense: DataFrame) -> DataFrame:
    return prior_year_modes(dense).select(K, "date", mode_drift_column().alias("historical_mode_diff"))


def build_features(dense: DataFrame, series: DataFrame, holidays: DataFrame) -> DataFrame:
    """The feature table: label plus the 22 model features and the yearly
    difference, one row per dense row.

    ``holidays`` is a cleaned table (``country, holiday_date``).
    """
    # The country goes along with the narrow rows, so the wide ones aren't shuffled for it.
    base = dense.select(K, "date", "hour", "is_imputed").join(series_countries(series), K, "left")
    keys = holiday_keys(holidays).withColumn("_hol", F.lit(1))
    return feature_null_fill(with_window_features(base)).join(keys, ["country", "date"], "left").select(
        "*", *[v.alias(k) for k, v in {**calendar_columns("date"), **boundary_columns("date")}.items()],
        weekend_flag("date").alias("is_weekend"),
        F.coalesce("_hol", F.lit(0)).cast("int").alias("is_holiday"),
        mode_drift_column().alias("historical_mode_diff"),
    ).select(*TABLE_COLUMNS)


def latest_row(features: DataFrame) -> DataFrame:
    """Each series' feature row with the latest date."""
    # Plain columns are kept in a hash table of one row per series; a struct would need all rows sorted.
    return features.groupBy(K).agg(*[F.max_by(c, "date").alias(c) for c in features.columns if c != K])
