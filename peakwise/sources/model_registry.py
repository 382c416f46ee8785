"""Which saved model is in use.

Each promotion is a new folder with the model's path, numbered upwards. It
counts once it is written completely, so a promotion that fails leaves the model in
place, and of two at the same time one fails.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from peakwise.session import finished_writes


def promote(spark: SparkSession, registry: str, model_path: str) -> None:
    """Put the model saved at ``model_path`` in use."""
    done = finished_writes(spark, f"{registry}/*")
    number = int(done[-1].split("/")[-1]) + 1 if done else 1
    spark.createDataFrame([(model_path,)], "value string").coalesce(1).write.text(f"{registry}/{number:09d}")


def promoted(spark: SparkSession, registry: str) -> str | None:
    """The path of the model in use; None before the first promotion."""
    done = finished_writes(spark, f"{registry}/*")
    return spark.read.text(done[-1]).first()["value"] if done else None
