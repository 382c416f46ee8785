"""Jobs that train, validate, store and apply the peak-hour classifier.

The model is fitted once per session and input folder on the 'train' rows
of the pre-cutoff feature table (rare labels dropped, chronological split,
sample weights), written to the run's shared folder with its class and
feature lists, and read back from there by every later job, so a job that
scores rows never holds the fitting lineage.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peakwise.jobs import common
from peakwise.jobs.evaluation import holdout_rows, training_parts
from peakwise.jobs.features import feature_table
from peakwise.operators import boosting, metrics, split
from peakwise.operators.features import MODEL_FEATURES
from peakwise.session import inputs_version, output_path

K = "series_id"

_LOCK = threading.Lock()
_MODELS: dict[tuple[str, str, str], tuple[str, str]] = {}


def _key(spark: SparkSession, root: str) -> tuple[str, str, str]:
    return (spark.sparkContext.applicationId, root, inputs_version(spark, root))


def fit_and_save(spark: SparkSession, parts: DataFrame, params: boosting.BoostParams | None = None) -> tuple[str, str]:
    """Fit a model on training ``parts`` and return the paths of the saved model and of its losses per round."""
    model, losses = boosting.fit(parts.filter(F.col("part").isin("train", "valid")), MODEL_FEATURES, params)
    folder = output_path(spark, "models", uuid.uuid4().hex)
    model_path, loss_path = f"{folder}/peak_hour", f"{folder}/losses"
    model.save(spark, model_path)
    losses.write.mode("errorifexists").parquet(loss_path)
    return model_path, loss_path


def fitted_model(spark: SparkSession, root: str) -> tuple[str, str]:
    """The session's fitted model for ``root``, see ``fit_and_save``."""
    key = _key(spark, root)
    with _LOCK:
        found = _MODELS.get(key)
    if found is None:
        found = fit_and_save(spark, training_parts(spark, root))
        with _LOCK:
            _MODELS[key] = found
    return found


def trained_model(spark: SparkSession, root: str) -> boosting.PeakHourModel:
    """The session's model for ``root``, read from its saved folder."""
    model_path, _ = fitted_model(spark, root)
    return boosting.PeakHourModel.load(spark, model_path)


def train_classifier(spark: SparkSession, root: str) -> DataFrame:
    """One row per hour class: its boosted trees and training rows, and the
    round kept for prediction."""
    model = trained_model(spark, root)
    train = training_parts(spark, root).filter(F.col("part") == "train")
    counts = train.groupBy(F.col("label").alias("hour")).agg(F.count(F.lit(1)).alias("train_rows"))
    trees = spark.createDataFrame(
        [(c, model.rounds) for c in model.classes], "hour int, trees int"
    )
    return trees.join(counts, "hour", "left").select(
        "hour", "trees", F.coalesce("train_rows", F.lit(0)).cast("bigint").alias("train_rows"),
        F.lit(model.best_round).cast("int").alias("best_round"),
    )


def validation_logloss(spark: SparkSession, root: str) -> DataFrame:
    """The best round of the validation log loss and its value."""
    _, loss_path = fitted_model(spark, root)
    losses = spark.read.parquet(loss_path)
    model = trained_model(spark, root)
    n_valid = training_parts(spark, root).filter(F.col("part") == "valid").count()
    best = losses.agg(F.min_by(F.struct("round", "logloss"), F.struct("logloss", "round")).alias("b")).first()["b"]
    return spark.createDataFrame(
        [(n_valid, model.rounds, None if best is None else int(best["round"]),
          None if best is None else float(best["logloss"]))],
        "n_valid bigint, rounds int, best_round int, best_logloss double",
    )


def predict_rows(model: boosting.PeakHourModel, rows: DataFrame) -> DataFrame:
    return model.predict(rows.select(K, "date", *model.features)).select(
        K, "date", F.col("predicted_hour").cast("int").alias("predicted_hour"), "probability"
    )


def predict_batch(spark: SparkSession, root: str) -> DataFrame:
    """The most probable hour, and its probability, for every feature row."""
    return predict_rows(trained_model(spark, root), feature_table(spark, root))


def model_save_load(spark: SparkSession, root: str) -> DataFrame:
    """Predictions of the model before and after a save and a reload in a
    new session; the two hours must agree on every row."""
    model = trained_model(spark, root)
    path = output_path(spark, "models", f"round_trip-{uuid.uuid4().hex}")
    model.save(spark, path)
    other = spark.newSession()
    reloaded = boosting.PeakHourModel.load(other, path)
    rows = feature_table(spark, root).select(K, "date", *model.features)
    before = model.predict(rows).drop("probability").withColumnRenamed("predicted_hour", "before")
    return reloaded.predict(before).select(K, "date", F.col("before").alias("predicted_hour"), F.col("predicted_hour").alias("reloaded_hour"))


def _scores(pairs: DataFrame) -> dict:
    return metrics.summary(pairs)


def train_and_validate(spark: SparkSession, root: str) -> DataFrame:
    """Validation scores of the model beside the majority-hour baseline.

    The confusion matrix is reported as ``validation_confusion_matrix``.
    """
    parts = training_parts(spark, root)
    model = trained_model(spark, root)
    valid = parts.filter(F.col("part") == "valid")
    pairs = common.write_table(
        model.predict(valid.select(F.col("label").alias("actual"), *model.features)).select("actual", F.col("predicted_hour").alias("predicted")),
        spark, "validation_pairs",
    )
    common.report(metrics.confusion_matrix(pairs), spark, "validation_confusion_matrix")
    s = _scores(pairs)
    maj = split.majority_hour(parts)
    majority = valid.agg(split.hit_rate(valid, "label", maj).alias("m")).first()["m"]
    counts = parts.groupBy("part").count().collect()
    n = {r["part"]: r["count"] for r in counts}
    return spark.createDataFrame(
        [(n.get("train", 0), n.get("valid", 0), len(model.classes), majority, s["accuracy"], s["matrix_accuracy"],
          s["precision"], s["recall"], s["f1"])],
        "n_train bigint, n_valid bigint, n_classes int, majority_accuracy double, accuracy double, "
        "matrix_accuracy double, precision double, recall double, f1 double",
    )


def evaluate_holdout(spark: SparkSession, root: str) -> DataFrame:
    """Holdout scores (all rows, and observed rows only) beside the
    majority-hour baseline.

    The confusion matrix is reported as ``holdout_confusion_matrix``.
    """
    model_path, _ = fitted_model(spark, root)
    if not model_path:
        raise ValueError("no trained model to score the holdout with")
    model = boosting.PeakHourModel.load(spark, model_path)
    test = holdout_rows(spark, root).filter(F.col("hour").isNotNull())
    if test.limit(1).count() == 0:
        raise ValueError("no holdout rows after the cutoff date to score")
    scored = common.write_table(
        model.predict(test.select("hour", *model.features))
        .select(F.col("hour").alias("actual"), F.col("predicted_hour").alias("predicted"), "is_imputed"),
        spark, "holdout_pairs",
    )
    common.report(metrics.confusion_matrix(scored), spark, "holdout_confusion_matrix")
    s = _scores(scored)
    maj = split.majority_hour(training_parts(spark, root))
    extra = scored.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("is_imputed") == 0, 1)).alias("n_observed"),
        split.hit_rate(scored, "actual", maj).alias("majority_accuracy"),
        F.avg(F.when(F.col("is_imputed") == 0, (F.col("actual") == F.col("predicted")).cast("double")))
        .alias("accuracy_observed"),
    ).first()
    return spark.createDataFrame(
        [(extra["n_rows"], extra["n_observed"], extra["majority_accuracy"], s["accuracy"], extra["accuracy_observed"],
          s["matrix_accuracy"], s["precision"], s["recall"], s["f1"])],
        "n_rows bigint, n_observed bigint, majority_accuracy double, accuracy double, accuracy_observed double, "
        "matrix_accuracy double, precision double, recall double, f1 double",
    )


def forecast_histories(
    spark: SparkSession, root: str, model: boosting.PeakHourModel, history: DataFrame, keyed: DataFrame, folder: str, until: dt.date | None = None
) -> DataFrame:
    """Forecast the months of ``keyed`` from their written histories: ``series_id, year, month, date, predicted_hour``."""
    from peakwise.plans import recursive
    from peakwise.sources.holidays import holiday_dates

    t = common.tables(spark, root)
    days = common.write_table(recursive.horizon(history, keyed, t.peak_series, holiday_dates(t.holiday_calendar)), spark, "forecast_days")
    out = recursive.run(spark, model, history, days, folder, until)
    return out.join(keyed.select(*recursive.HKEYS, "year", "month", "first_day", "last_day"), recursive.HKEYS).filter(
        F.col("date").between(F.col("first_day"), F.col("last_day"))
    ).select(K, "year", "month", "date", "predicted_hour")


def forecast_months(spark: SparkSession, root: str, months: DataFrame, folder: str, until: dt.date | None = None) -> DataFrame:
    """Recursive model forecasts of every (series_id, year, month) in
    ``months``: ``series_id, year, month, date, predicted_hour``.

    Each month's history holds only observations before its first day;
    months sharing a history are forecast once. ``folder`` keeps finished days
    for resuming, apart for each combination of input files, model and months,
    so another run's days are never taken for this one's. ``until`` stops the
    run after that day.
    """
    from peakwise.jobs import forecasting
    from peakwise.plans import forecast as fc

    keyed = forecasting.keyed_targets(spark, root, months)
    history = common.write_table(fc.condensed_histories(common.observations(spark, root), keyed), spark, "forecast_history")
    model = trained_model(spark, root)
    asked = months.agg(F.count("*"), F.bit_xor(F.xxhash64(K, "year", "month"))).first()
    run = json.dumps([inputs_version(spark, root), model.digest(), list(asked)])
    saved = f"{folder}/{hashlib.sha256(run.encode()).hexdigest()[:16]}"
    return forecast_histories(spark, root, model, history, keyed, saved, until)


def recursive_forecast(
    spark: SparkSession, root: str, year: int = 2025, month: int = 8, folder: str | None = None, until: dt.date | None = None
) -> DataFrame:
    """Every day of (year, month) forecast day by day with the trained model,
    each prediction fed back as history for the next day.

    ``folder`` keeps finished days; running again with the same folder
    resumes after the last of them. ``until`` stops the run after that day.
    """
    from peakwise.jobs import forecasting
    from peakwise.plans import forecast as fc

    months = fc.calendar_months(forecasting.registry(spark, root), year, month)
    steps = folder or output_path(spark, "forecasts", f"recursive_{year}_{month:02d}")
    return forecast_months(spark, root, months, steps, until).select(K, "date", "predicted_hour")


def recursive_forecast_backfill(spark: SparkSession, root: str, year: int = 2025, month: int = 8, day: int = 15) -> DataFrame:
    """A month forecast that stops after ``day`` and is resumed from its saved
    days, beside the hours of a run without a stop."""
    stop, folder = dt.date(year, month, day), output_path(spark, "forecasts", f"stopped-{uuid.uuid4().hex}")
    recursive_forecast(spark, root, year, month, folder, until=stop)
    resumed = recursive_forecast(spark, root, year, month, folder)
    whole = recursive_forecast(spark, root, year, month, output_path(spark, "forecasts", f"whole-{uuid.uuid4().hex}"))
    return resumed.join(whole.withColumnRenamed("predicted_hour", "uninterrupted_hour"), [K, "date"]).select(
        K, "date", (F.col("date") > F.lit(stop)).cast("int").alias("is_resumed"), "predicted_hour", "uninterrupted_hour")


def requested_months(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (series_id, year, month) of the valid first requests; a
    request without a series asks for every registered series."""
    from peakwise.jobs import forecasting

    ok = forecasting.parse_forecast_requests(spark, root).filter((F.col("status") == "ok") & (F.col("is_repeat") == 0))
    named = ok.filter(F.col(K).isNotNull()).select(K, F.col("target_year").alias("year"), "month")
    # Requests for every series name calendar months, so their list is bounded
    # by the calendar and fanned out over the registry.
    every = ok.filter(F.col(K).isNull()).select(F.struct(F.col("target_year").alias("year"), "month").alias("_m")).agg(F.collect_set("_m").alias("_months"))
    fanned = (forecasting.registry(spark, root).join(F.broadcast(every)).select(K, F.explode("_months").alias("_p"))
              .select(K, "_p.year", "_p.month"))
    return named.unionByName(fanned.select(K, "year", "month")).distinct()


def forecast_requested_months(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Forecasts answering the month requests, also saved as CSV files.

    Steps are kept in ``folder`` (default: a new one), so an unfinished run
    continues where it stopped when given the same folder.
    """
    from peakwise.sources.forecast_csv import write_forecast_csv

    base = folder or output_path(spark, "requests", uuid.uuid4().hex)
    rows = common.write_table(
        forecast_months(spark, root, requested_months(spark, root), f"{base}/steps").select(K, "date", "predicted_hour"),
        spark, "requested_forecasts",
    )
    write_forecast_csv(rows, f"{base}/csv")
    return rows


def forecast_csv_sink(spark: SparkSession, root: str) -> DataFrame:
    """The requested forecasts written as CSV folders and read back."""
    from peakwise.sources.forecast_csv import read_forecast_csv

    base = output_path(spark, "csv_sink", uuid.uuid4().hex)  # a folder holds the months of one run
    forecast_requested_months(spark, root, base)
    return read_forecast_csv(spark, f"{base}/csv")


def monthly_backtest(spark: SparkSession, root: str, year: int = 2025) -> DataFrame:
    """January to July replayed with the trained model, one origin per month,
    paired with the dense actuals.

    The scores of all pairs, beside the majority-hour baseline on observed
    days, are reported as ``backtest_scores``, their confusion matrix as
    ``backtest_confusion_matrix``.
    """
    from peakwise.jobs import forecasting

    months = forecasting.all_series_months(spark, root, year, list(range(1, 8)))
    fcst = forecast_months(spark, root, months, output_path(spark, "forecasts", f"backtest_{year}"))
    dense = common.union_series(spark, root).select(K, "date", F.col("hour").cast("int").alias("actual"), "is_imputed")
    pairs = common.write_table(
        fcst.join(dense, [K, "date"]).select(
            K, "date", F.col("month").cast("int").alias("origin_month"), "predicted_hour", "actual",
            F.col("is_imputed").cast("int").alias("is_imputed"),
        ),
        spark, "backtest_pairs",
    )
    scored = pairs.filter(F.col("actual").isNotNull()).select(
        "actual", F.col("predicted_hour").alias("predicted"), "is_imputed"
    )
    s = metrics.summary(scored)
    maj = split.majority_hour(training_parts(spark, root))
    obs = scored.agg(
        F.avg(F.when(F.col("is_imputed") == 0, (F.col("actual") == F.col("predicted")).cast("double"))).alias("a"),
        split.hit_rate(scored, "actual", maj, observed_only=True).alias("m"),
    ).first()
    common.report(metrics.confusion_matrix(scored), spark, "backtest_confusion_matrix")
    common.report(
        spark.createDataFrame(
            [(s["n_pairs"], s["accuracy"], s["precision"], s["recall"], s["f1"], obs["a"], obs["m"])],
            "n_pairs bigint, accuracy double, precision double, recall double, f1 double, "
            "accuracy_observed double, majority_accuracy_observed double",
        ),
        spark, "backtest_scores",
    )
    return pairs
