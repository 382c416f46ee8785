"""Training-set preparation: cutoff split, labels, rare classes,
chronological validation split, sample weights and the majority baseline.

Row positions are numbered per series, so ``exp(1e-5 * i)`` stays small however
many series there are. They follow from one short row per series, which is
brought to the feature rows; the wide feature rows themselves stay where they are.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


K = "series_id"
DEFAULT_CUTOFF = dt.date(2025, 1, 1)
TRAIN_SHARE = 0.8
IMPUTED_WEIGHT = 0.7
RECENCY_RATE = 0.00001


def date_cutoff_split(features: DataFrame, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Adds ``split``: 'train' before the cutoff, else 'test'."""
    return features.withColumn("split", F.when(F.col("date") < F.lit(cutoff), "train").otherwise("test"))


def labelled_rows(split: DataFrame) -> DataFrame:
    """Train rows with a label; ``label`` is the hour as an integer class."""
    return (
        split.filter((F.col("split") == "train") & F.col("hour").isNotNull())
        .withColumn("label", F.col("hour").cast("int"))
    )


def frequent_labels(labelled: DataFrame, min_count: int = 2) -> DataFrame:
    """The labels that occur at least ``min_count`` times over all series."""
    return labelled.groupBy("label").count().filter(F.col("count") >= min_count).select("label")


def drop_rare_classes(labelled: DataFrame, keep: DataFrame | None = None) -> DataFrame:
    """Rows whose label is in ``keep`` (default: the ``frequent_labels``)."""
    keep = frequent_labels(labelled) if keep is None else keep
    return labelled.join(F.broadcast(keep), "label", "left_semi")  # one row per hour class


def series_spans(rows: DataFrame, train_share: float = TRAIN_SHARE) -> DataFrame:
    """Per series the first day of ``rows``, the last of its first floor(share * n)
    days, and the days missing in between. Only dates are shuffled."""
    days = rows.groupBy(K).agg(F.array_sort(F.collect_list(F.unix_date("date"))).alias("_days")).where(F.size("_days") > 0)
    first, last = F.element_at("_days", 1), F.element_at("_days", -1)
    n_train = F.floor(F.lit(train_share) * F.size("_days")).cast("int")
    return days.select(K, first.alias("_first"), F.get("_days", n_train - 1).alias("_train_end"),
                       F.array_except(F.sequence(first, last), "_days").alias("_missing"))


def chronological_split(rows: DataFrame, spans: DataFrame | None = None) -> DataFrame:
    """Adds ``part``: the first floor(share * n) rows of each series in date
    order are 'train', the rest 'valid'; and ``position``, the row's place among them from 0.

    A series has one row per date. ``spans`` are the ``series_spans`` of ``rows``, if they are known.
    """
    day = F.unix_date("date")
    placed = rows.join(F.broadcast(series_spans(rows) if spans is None else spans), K)
    return placed.select(
        *rows.columns, F.when(day <= F.col("_train_end"), "train").otherwise("valid").alias("part"),
        (day - F.col("_first") - F.size(F.filter("_missing", lambda d: d < day))).alias("position"))


def sample_weights(parts: DataFrame) -> DataFrame:
    """Adds ``weight`` in place of ``position``, null but for 'train' rows: 0.7 if imputed,
    else 1, times exp(1e-5 * i) with i the row's position among its series' train rows."""
    base = F.when(F.col("is_imputed") == 1, F.lit(IMPUTED_WEIGHT)).otherwise(F.lit(1.0))
    weight = F.when(F.col("part") == "train", base * F.exp(F.lit(RECENCY_RATE) * F.col("position")))
    return parts.withColumn("weight", weight).drop("position")


def training_parts(
    features: DataFrame, cutoff: dt.date = DEFAULT_CUTOFF, written: Callable[[str, Callable[[], DataFrame]], DataFrame] = lambda name, build: build()
) -> DataFrame:
    """The labelled rows before ``cutoff`` without rare labels, with ``part`` and, on 'train' rows, ``weight``.

    ``written`` writes a named short table, of a row per label or per series, and reads
    it back. The parts follow from these tables wherever they are read, so the
    feature rows needn't be copied, and readers take only the columns that they need.
    """
    labelled = labelled_rows(date_cutoff_split(features, cutoff))
    kept = drop_rare_classes(labelled, written("training_labels", lambda: frequent_labels(labelled)))
    return sample_weights(chronological_split(kept, written("training_spans", lambda: series_spans(kept))))


def majority_hour(parts: DataFrame) -> int | None:
    """The most frequent 'train' label, ties to the smaller hour (a scalar)."""
    counts = parts.filter(F.col("part") == "train").groupBy("label").count()
    row = counts.agg(F.min_by("label", F.struct(-F.col("count"), F.col("label"))).alias("m")).first()
    return None if row is None else row["m"]


def hit_rate(df: DataFrame, label: str, hour: int | None, observed_only: bool = False) -> F.Column:
    """Share of rows whose ``label`` equals ``hour`` (an aggregate column)."""
    hit = (F.col(label) == F.lit(hour)).cast("double")
    if observed_only:
        hit = F.when(F.col("is_imputed") == 0, hit)
    return F.avg(hit)


def majority_baseline(parts: DataFrame, test: DataFrame) -> DataFrame:
    """The always-predict-the-majority rule scored on the valid rows of
    ``parts`` and on the ``test`` rows (all, and observed only)."""
    maj = majority_hour(parts)
    valid = parts.filter(F.col("part") == "valid").agg(hit_rate(parts, "label", maj).alias("valid_accuracy"))
    hold = test.agg(
        hit_rate(test, "hour", maj).alias("holdout_accuracy"),
        hit_rate(test, "hour", maj, observed_only=True).alias("holdout_observed_accuracy"),
    ).first()
    v = valid.first()["valid_accuracy"]
    spark = parts.sparkSession
    return spark.createDataFrame(
        [(maj, v, hold["holdout_accuracy"], hold["holdout_observed_accuracy"])],
        "majority_hour int, valid_accuracy double, holdout_accuracy double, holdout_observed_accuracy double",
    )
