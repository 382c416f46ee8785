"""The peak-hour classifier: training, prediction, round trip and scores."""

from __future__ import annotations

from pyspark.sql import functions as F

from peakwise.jobs import evaluation, model
from peakwise.jobs.features import feature_table
from peakwise.sources.holidays import holiday_dates


def test_training_and_validation_beat_majority(spark, small):
    scores = model.train_and_validate(spark, small).first()
    assert scores["n_train"] > 0 and scores["n_valid"] > 0
    assert scores["accuracy"] > scores["majority_accuracy"]
    assert 0.0 <= scores["f1"] <= 1.0
    loss = model.validation_logloss(spark, small).first()
    assert loss["n_valid"] == scores["n_valid"]
    assert 1 <= loss["best_round"] <= loss["rounds"] <= 3000
    assert loss["best_logloss"] > 0


def test_predictions_are_training_classes(spark, small):
    classes = {r["hour"] for r in model.train_classifier(spark, small).collect()}
    pred = model.predict_batch(spark, small)
    bad = pred.filter(~F.col("predicted_hour").isin(*classes) | (F.col("probability") <= 0)
                      | (F.col("probability") > 1))
    assert bad.count() == 0
    assert pred.count() == pred.select("series_id", "date").distinct().count()


def test_reloaded_model_predicts_the_same(spark, small):
    pairs = model.model_save_load(spark, small)
    assert pairs.count() > 0
    assert pairs.filter(F.col("predicted_hour") != F.col("reloaded_hour")).count() == 0


def test_holdout_scores(spark, small):
    row = model.evaluate_holdout(spark, small).first()
    assert row["n_rows"] >= row["n_observed"] > 0
    assert 0.0 <= row["accuracy"] <= 1.0
    matrix = spark.table("holdout_confusion_matrix")
    assert matrix.where("actual = predicted").agg(F.sum("n") / matrix.agg(F.sum("n")).first()[0]).first()[0] == row["matrix_accuracy"]


def test_training_parts_are_read_from_the_feature_table(spark, small):
    features = set(feature_table(spark, small).inputFiles())
    assert features & set(evaluation.training_parts(spark, small).inputFiles())
