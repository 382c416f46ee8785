"""Public holiday calendar cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peakwise.functions.text import normalise_code


def holiday_dates(calendar: DataFrame) -> DataFrame:
    """One row per (country, holiday_date) with the distinct names sorted by
    code point; country codes are trimmed and upper-cased."""
    return (
        calendar.withColumn("country", normalise_code("country"))
        .groupBy("country", "holiday_date")
        .agg(F.array_sort(F.collect_set("holiday_name")).alias("holiday_names"))
    )
