"""Typed readers for the input tables.

Every table is read with an explicit schema, so a file whose types drift
fails loudly instead of silently changing the plan, and Spark prunes
columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "peak_series": (
        "series_id string, zone string, country string, feed string, "
        "start_date date, retired_on date, title string, created_at timestamp_ntz"
    ),
    "peak_obs": (
        "obs_id bigint, series_id string, zone string, obs_date date, "
        "peak_hour int, ingested_at timestamp_ntz, channel string"
    ),
    "peak_lines": (
        "line_id bigint, series_id string, source_path string, batch_id bigint, "
        "line_no int, line string, received_at timestamp_ntz"
    ),
    "forecast_requests": (
        "request_id bigint, series_id string, month_text string, "
        "target_year int, requested_at timestamp_ntz"
    ),
    "forecast_archive": (
        "forecast_id bigint, series_id string, target_date date, "
        "predicted_hour int, run_label string, written_at timestamp_ntz"
    ),
    "holiday_calendar": "country string, holiday_date date, holiday_name string",
    "orders": (
        "o_orderkey bigint, o_custkey bigint, o_orderstatus string, "
        "o_totalprice double, o_orderdate timestamp_ntz, o_orderpriority string"
    ),
}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table from ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """The input tables of one data folder, read lazily by name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
