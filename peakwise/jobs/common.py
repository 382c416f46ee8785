"""Shared stages of the jobs, each written once per session and input folder."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from peakwise.plans import dense
from peakwise.session import by_series, materialise, output_path
from peakwise.sources.tables import Tables


LOGGER = logging.getLogger("peakwise")


def tables(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


def write_table(df: DataFrame, spark: SparkSession, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as the named output table of this run and read it back."""
    import uuid

    path = output_path(spark, "tables", f"{name}-{uuid.uuid4().hex[:8]}")
    cols = df.columns
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return spark.read.parquet(path).select(*cols)


def report(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """Publish a small result table of this run: written, logged, and found in the session as the view ``name``."""
    table = write_table(df, spark, name)
    table.createOrReplaceTempView(name)
    LOGGER.info("%s\n%s", name, table.toPandas().to_string(index=False))
    return table


def current_readings(spark: SparkSession, root: str) -> DataFrame:
    return materialise(spark, root, "current_readings", lambda: dense.feed_current(tables(spark, root)))


def stream_dense(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return materialise(
        spark, root, "stream_dense",
        lambda: dense.dense_from_readings(by_series(current_readings(spark, root).select("series_id", "date", "hour")), t.peak_series),
    )


def file_dense(spark: SparkSession, root: str) -> DataFrame:
    return materialise(spark, root, "file_dense", lambda: dense.load_series(tables(spark, root)))


def union_series(spark: SparkSession, root: str) -> DataFrame:
    """Both written dense tables as one; writing them again would only copy them."""
    return dense.union_dense(file_dense(spark, root), stream_dense(spark, root))


def observations(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    from peakwise.sources import lines

    return materialise(
        spark, root, "observations",
        lambda: lines.winning_lines(t.peak_lines, t.peak_series).unionByName(
            current_readings(spark, root).select("series_id", "date", "hour")
        ),
    )
