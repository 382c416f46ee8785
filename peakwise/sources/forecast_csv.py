"""Forecast CSV sink: header CSV files per series, year and month.

Files hold the header ``date,predicted_hour`` with ISO dates and sit in one
folder per ``series_id=…/year=…/month=…``. Writing uses dynamic partition
overwrite, so forecasting a month again replaces only that month's folders,
and every task writes its own files (no single-writer bottleneck).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = "date date, predicted_hour int, series_id string, year int, month int"


def write_forecast_csv(forecasts: DataFrame, folder: str) -> None:
    """Write ``series_id, date, predicted_hour`` rows under ``folder``."""
    out = forecasts.select(
        "date", F.col("predicted_hour").cast("int").alias("predicted_hour"), "series_id",
        F.year("date").alias("year"), F.month("date").alias("month"),
    )
    (
        out.repartition("series_id", "year", "month")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("header", True)
        .option("dateFormat", "yyyy-MM-dd")
        .partitionBy("series_id", "year", "month")
        .csv(folder)
    )


def read_forecast_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read the forecast folders back as ``series_id, date, predicted_hour``."""
    return (
        spark.read.schema(SCHEMA).option("header", True).option("dateFormat", "yyyy-MM-dd").csv(folder)
        .select("series_id", "date", "predicted_hour")
    )
