"""Jobs that prepare training rows and score forecasts against actuals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peakwise.jobs import common
from peakwise.jobs.features import _FEATURES, feature_table
from peakwise.jobs.sql_parts import UNION_SERIES
from peakwise.operators import metrics, split
from peakwise.sources.archive import latest_saved_forecasts as latest_saved

K = "series_id"

_LATEST = """latest AS (
  SELECT series_id, target_date AS date, predicted_hour, run_label FROM forecast_archive
  QUALIFY row_number() OVER (PARTITION BY series_id, target_date ORDER BY written_at DESC, forecast_id DESC) = 1),
pairs AS (
  SELECT l.series_id, l.date, u.hour AS actual, l.predicted_hour AS predicted, u.is_imputed
  FROM latest l JOIN union_series u USING (series_id, date))"""

LATEST_SAVED_FORECASTS_SQL = "WITH " + _LATEST.split(",\npairs AS")[0] + "\nSELECT * FROM latest"
ALIGN_FORECAST_ACTUALS_SQL = UNION_SERIES + ",\n" + _LATEST + "\nSELECT * FROM pairs"
_CM = """,
labels AS (SELECT DISTINCT actual AS c FROM pairs),
cm AS (
  SELECT a.c AS actual, p.c AS predicted, CAST(count(x.actual) AS BIGINT) AS n
  FROM labels a JOIN labels p ON TRUE
  LEFT JOIN pairs x ON x.actual = a.c AND x.predicted = p.c GROUP BY ALL)"""
CONFUSION_MATRIX_SQL = ALIGN_FORECAST_ACTUALS_SQL.replace("\nSELECT * FROM pairs", _CM + "\nSELECT * FROM cm")
MATRIX_ACCURACY_SQL = ALIGN_FORECAST_ACTUALS_SQL.replace(
    "\nSELECT * FROM pairs",
    _CM + "\nSELECT CAST(sum(n) FILTER (WHERE actual = predicted) AS DOUBLE) / nullif(sum(n), 0) AS matrix_accuracy FROM cm",
)
ACCURACY_SQL = ALIGN_FORECAST_ACTUALS_SQL.replace(
    "\nSELECT * FROM pairs",
    "\nSELECT count(*) AS n_pairs, avg(CAST(actual = predicted AS DOUBLE)) AS accuracy FROM pairs",
)
WEIGHTED_PRF_SQL = ALIGN_FORECAST_ACTUALS_SQL.replace(
    "\nSELECT * FROM pairs",
    """,
cls AS (SELECT actual AS c FROM pairs UNION SELECT predicted FROM pairs),
per AS (
  SELECT c,
    (SELECT count(*) FROM pairs WHERE actual = c) AS support,
    (SELECT count(*) FROM pairs WHERE predicted = c) AS npred,
    (SELECT count(*) FROM pairs WHERE predicted = c AND actual = c) AS tp FROM cls),
prf AS (
  SELECT *, CASE WHEN npred > 0 THEN tp / npred ELSE 0 END AS p,
            CASE WHEN support > 0 THEN tp / support ELSE 0 END AS r FROM per)
SELECT sum(p * support) / sum(support) AS precision, sum(r * support) / sum(support) AS recall,
       sum(CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0 END * support) / sum(support) AS f1
FROM prf""",
)

_SPLIT = _FEATURES + """,
cut AS (SELECT *, CASE WHEN date < DATE '2025-01-01' THEN 'train' ELSE 'test' END AS split FROM build_features),
labelled AS (SELECT *, CAST(hour AS INT) AS label FROM cut WHERE split = 'train' AND hour IS NOT NULL),
kept AS (SELECT * FROM labelled WHERE label IN (SELECT label FROM labelled GROUP BY label HAVING count(*) >= 2)),
chrono AS (
  SELECT *, CASE WHEN row_number() OVER (PARTITION BY series_id ORDER BY date)
                      <= floor(0.8 * count(*) OVER (PARTITION BY series_id)) THEN 'train' ELSE 'valid' END AS part
  FROM kept),
weights AS (
  SELECT series_id, date,
    CASE WHEN is_imputed = 1 THEN 0.7 ELSE 1.0 END
      * exp(0.00001 * (row_number() OVER (PARTITION BY series_id ORDER BY date) - 1)) AS weight
  FROM chrono WHERE part = 'train'),
maj AS (SELECT label AS majority_hour FROM chrono WHERE part = 'train' GROUP BY label ORDER BY count(*) DESC, label LIMIT 1)"""

DATE_CUTOFF_SPLIT_SQL = _SPLIT + "\nSELECT series_id, date, split FROM cut"
LABELLED_ROWS_SQL = _SPLIT + "\nSELECT series_id, date, is_imputed, label FROM labelled"
DROP_RARE_CLASSES_SQL = _SPLIT + "\nSELECT series_id, date, is_imputed, label FROM kept"
CHRONOLOGICAL_SPLIT_SQL = _SPLIT + "\nSELECT series_id, date, is_imputed, label, part FROM chrono"
SAMPLE_WEIGHTS_SQL = _SPLIT + "\nSELECT series_id, date, CAST(weight AS DOUBLE) AS weight FROM weights"
MAJORITY_BASELINE_SQL = _SPLIT + """
SELECT CAST(m.majority_hour AS INT) AS majority_hour,
  (SELECT avg(CAST(label = m.majority_hour AS DOUBLE)) FROM chrono WHERE part = 'valid') AS valid_accuracy,
  (SELECT avg(CAST(hour = m.majority_hour AS DOUBLE)) FROM cut WHERE split = 'test') AS holdout_accuracy,
  (SELECT avg(CAST(hour = m.majority_hour AS DOUBLE)) FROM cut WHERE split = 'test' AND is_imputed = 0)
    AS holdout_observed_accuracy
FROM maj m"""

SCORE_SAVED_FORECASTS_SQL = _SPLIT.replace(_FEATURES, _FEATURES + ",\n" + _LATEST) + """
SELECT CAST(year(p.date) AS INT) AS year, CAST(month(p.date) AS INT) AS month, count(*) AS n_pairs,
  avg(CAST(p.actual = p.predicted AS DOUBLE)) AS accuracy,
  avg(CAST(abs(p.predicted - p.actual) AS DOUBLE)) AS mae,
  avg(CAST(p.actual = m.majority_hour AS DOUBLE)) AS majority_accuracy
FROM pairs p, maj m WHERE p.is_imputed = 0 GROUP BY ALL"""


def latest_saved_forecasts(spark: SparkSession, root: str) -> DataFrame:
    return latest_saved(common.tables(spark, root).forecast_archive)


def align(forecasts: DataFrame, dense: DataFrame, observed_only: bool = False) -> DataFrame:
    """Pair forecasts with the dense actual of the same series and day."""
    pairs = forecasts.select(K, "date", F.col("predicted_hour").alias("predicted")).join(
        dense.select(K, "date", F.col("hour").alias("actual"), "is_imputed"), [K, "date"], "inner"
    )
    if observed_only:
        pairs = pairs.filter(F.col("is_imputed") == 0)
    return pairs.select(K, "date", "actual", "predicted", "is_imputed")


def align_forecast_actuals(spark: SparkSession, root: str, observed_only: bool = False) -> DataFrame:
    return align(latest_saved_forecasts(spark, root), common.union_series(spark, root), observed_only)


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    return metrics.confusion_matrix(align_forecast_actuals(spark, root))


def matrix_accuracy(spark: SparkSession, root: str) -> DataFrame:
    return metrics.matrix_accuracy(confusion_matrix(spark, root))


def accuracy(spark: SparkSession, root: str) -> DataFrame:
    return metrics.accuracy(align_forecast_actuals(spark, root))


def weighted_prf(spark: SparkSession, root: str) -> DataFrame:
    return metrics.weighted_prf(align_forecast_actuals(spark, root))


def cutoff_rows(spark: SparkSession, root: str, cutoff: dt.date = split.DEFAULT_CUTOFF) -> DataFrame:
    return split.date_cutoff_split(feature_table(spark, root), cutoff)


def date_cutoff_split(spark: SparkSession, root: str, cutoff: dt.date = split.DEFAULT_CUTOFF) -> DataFrame:
    return cutoff_rows(spark, root, cutoff).select(K, "date", "split")


def labelled_rows(spark: SparkSession, root: str) -> DataFrame:
    return split.labelled_rows(cutoff_rows(spark, root)).select(K, "date", "is_imputed", "label")


def _kept(spark: SparkSession, root: str) -> DataFrame:
    return split.drop_rare_classes(split.labelled_rows(cutoff_rows(spark, root)))


def drop_rare_classes(spark: SparkSession, root: str) -> DataFrame:
    return _kept(spark, root).select(K, "date", "is_imputed", "label")


def training_parts(spark: SparkSession, root: str) -> DataFrame:
    """Feature rows before the cutoff, rare labels dropped, with ``part``
    and, on 'train' rows, ``weight``."""
    from peakwise.session import materialise

    return split.training_parts(feature_table(spark, root), written=lambda name, build: materialise(spark, root, name, build))


def chronological_split(spark: SparkSession, root: str) -> DataFrame:
    return training_parts(spark, root).select(K, "date", "is_imputed", "label", "part")


def sample_weights(spark: SparkSession, root: str) -> DataFrame:
    return training_parts(spark, root).filter(F.col("part") == "train").select(K, "date", "weight")


def holdout_rows(spark: SparkSession, root: str) -> DataFrame:
    return cutoff_rows(spark, root).filter(F.col("split") == "test")


def majority_baseline(spark: SparkSession, root: str) -> DataFrame:
    return split.majority_baseline(training_parts(spark, root), holdout_rows(spark, root))


def score_saved_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Archived forecasts scored month by month on observed days, beside the
    majority-hour baseline."""
    # Splitting takes no features, so the dense series stands in for the feature table.
    labelled = split.labelled_rows(split.date_cutoff_split(common.union_series(spark, root)))
    maj = split.majority_hour(split.chronological_split(split.drop_rare_classes(labelled)))
    pairs = align_forecast_actuals(spark, root, observed_only=True)
    return pairs.groupBy(F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.avg((F.col("actual") == F.col("predicted")).cast("double")).alias("accuracy"),
        F.avg(F.abs(F.col("predicted") - F.col("actual")).cast("double")).alias("mae"),
        F.avg((F.col("actual") == F.lit(maj)).cast("double")).alias("majority_accuracy"),
    )
