"""Jobs that profile the hour distributions and the quality of the inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peakwise.jobs import common
from peakwise.jobs.sql_parts import FEED_CLASSIFIED, LINES_PARSED, UNION_SERIES
from peakwise.operators import profile, quality
from peakwise.sources import feed, lines

_U = UNION_SERIES + ",\n"

DISTINCT_LABELS_SQL = _U + """x AS (SELECT 1)
SELECT DISTINCT series_id, 'hour' AS kind, hour AS value FROM union_series
UNION SELECT DISTINCT series_id, 'month', CAST(month(date) AS INT) FROM union_series
UNION SELECT DISTINCT series_id, 'dow', CAST(isodow(date) - 1 AS INT) FROM union_series"""

_PARTS = """parts AS (
  SELECT series_id, hour, CAST(year(date) AS INT) AS year, CAST(month(date) AS INT) AS month,
         CAST(isodow(date) - 1 AS INT) AS dow FROM union_series),
hours24 AS (SELECT CAST(range AS INT) AS hour FROM range(24))"""


def _grid_sql(groups: str, hours: str) -> str:
    g = groups
    return f"""
counts AS (SELECT series_id, {g}, hour, count(*) AS n FROM parts GROUP BY ALL),
totals AS (SELECT series_id, {g}, sum(n) AS total FROM counts GROUP BY ALL),
grid AS (SELECT t.*, h.hour FROM totals t JOIN {hours}),
shares AS (
  SELECT g.series_id, {', '.join('g.' + x.strip() for x in g.split(','))}, g.hour,
         CAST(coalesce(c.n, 0) AS BIGINT) AS n_days, coalesce(c.n, 0) / g.total AS share
  FROM grid g LEFT JOIN counts c USING (series_id, {g}, hour))"""


SHARE_BY_YEAR_SQL = _U + _PARTS + """,
seen AS (SELECT DISTINCT series_id, hour FROM parts),""" + _grid_sql(
    "year", "seen h ON h.series_id = t.series_id"
) + "\nSELECT * FROM shares"
SHARE_BY_MONTH_SQL = _U + _PARTS + "," + _grid_sql("month", "hours24 h ON TRUE") + "\nSELECT * FROM shares"
SHARE_BY_WEEKDAY_SQL = _U + _PARTS + "," + _grid_sql("dow", "hours24 h ON TRUE") + """
SELECT series_id, dow, ['Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun'][dow + 1] AS dow_name, hour, n_days, share
FROM shares"""
MONTHLY_SHARE_BY_YEAR_SQL = _U + _PARTS + "," + _grid_sql("year, month", "hours24 h ON TRUE") + "\nSELECT * FROM shares"
WEEKDAY_SHARE_BY_YEAR_SQL = _U + _PARTS + "," + _grid_sql("year, dow", "hours24 h ON TRUE") + "\nSELECT * FROM shares"

HOUR_SHARE_BY_ZONE_SQL = _U + """z AS (
  SELECT s.zone, u.hour, count(*) AS n FROM union_series u JOIN peak_series s USING (series_id)
  WHERE u.is_imputed = 0 GROUP BY ALL)
SELECT zone, hour, CAST(n AS BIGINT) AS n_days, n / sum(n) OVER (PARTITION BY zone) AS share FROM z"""

IMPUTATION_COVERAGE_SQL = _U + """d AS (SELECT series_id, date, is_imputed, CAST(year(date) AS INT) AS year FROM union_series),
isl AS (
  SELECT series_id, year, date_diff('day', DATE '1970-01-01', date)
         - row_number() OVER (PARTITION BY series_id, year ORDER BY date) AS island
  FROM d WHERE is_imputed = 1),
runs AS (SELECT series_id, year, max(n) AS longest FROM (SELECT series_id, year, island, count(*) AS n FROM isl GROUP BY ALL) GROUP BY ALL)
SELECT series_id, year, count(*) AS n_days, CAST(sum(is_imputed) AS BIGINT) AS n_imputed,
  sum(is_imputed) / count(*) AS imputed_share, CAST(coalesce(max(r.longest), 0) AS INT) AS longest_gap
FROM d LEFT JOIN runs r USING (series_id, year) GROUP BY series_id, year"""

CONFLICTING_OBSERVATIONS_SQL = "WITH " + FEED_CLASSIFIED.strip() + "," + LINES_PARSED + """,
valid_rows AS (
  SELECT sid AS series_id, obs_date AS date, peak_hour AS hour FROM classified WHERE reason IS NULL
  UNION ALL
  SELECT series_id, date, hour FROM lines_classified WHERE reason IS NULL),
chosen AS (SELECT series_id, date, hour FROM current UNION ALL SELECT series_id, date, hour FROM winning),
agg AS (SELECT series_id, date, count(*) AS n_rows, list_sort(list_distinct(list(hour))) AS hours
        FROM valid_rows GROUP BY ALL)
SELECT a.series_id, a.date, a.n_rows, CAST(len(a.hours) AS INT) AS n_hours, a.hours, c.hour AS chosen_hour
FROM agg a LEFT JOIN chosen c USING (series_id, date) WHERE len(a.hours) >= 2"""


def _dense(spark: SparkSession, root: str) -> DataFrame:
    return common.union_series(spark, root)


def distinct_labels(spark: SparkSession, root: str) -> DataFrame:
    return profile.distinct_labels(_dense(spark, root))


def share_by_year(spark: SparkSession, root: str) -> DataFrame:
    return profile.share_by_year(_dense(spark, root))


def share_by_month(spark: SparkSession, root: str) -> DataFrame:
    return profile.share_by_month(_dense(spark, root))


def share_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    return profile.share_by_weekday(_dense(spark, root))


def monthly_share_by_year(spark: SparkSession, root: str) -> DataFrame:
    return profile.monthly_share_by_year(_dense(spark, root))


def weekday_share_by_year(spark: SparkSession, root: str) -> DataFrame:
    return profile.weekday_share_by_year(_dense(spark, root))


def hour_share_by_zone(spark: SparkSession, root: str) -> DataFrame:
    return profile.hour_share_by_zone(_dense(spark, root), common.tables(spark, root).peak_series)


def imputation_coverage(spark: SparkSession, root: str) -> DataFrame:
    return quality.imputation_coverage(_dense(spark, root))


def conflicting_observations(spark: SparkSession, root: str) -> DataFrame:
    t = common.tables(spark, root)
    feed_rows = feed.accepted_messages(t.peak_obs, t.peak_series).select("series_id", "date", "hour")
    line_rows = lines.usable_lines(t.peak_lines, t.peak_series).select("series_id", "date", "hour")
    return quality.conflicting_observations(feed_rows.unionByName(line_rows), common.observations(spark, root))


def lateness_quantiles_by_zone(spark: SparkSession, root: str) -> DataFrame:
    t = common.tables(spark, root)
    return quality.lateness_quantiles(feed.accepted_messages(t.peak_obs, t.peak_series), t.peak_series)
