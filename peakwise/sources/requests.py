"""Month-forecast requests as typed by users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peakwise.functions.text import strip_ws

# Full English month names, January first.
MONTH_NAMES = [
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
]


def month_number(text: F.Column) -> F.Column:
    """Month 1-12 from a full English month name (any case) or one or two
    ASCII digits; null for anything else. White space at the ends is ignored."""
    t = F.lower(strip_ws(text))
    by_name = F.array_position(F.array(*[F.lit(m) for m in MONTH_NAMES]), t).cast("int")
    digits = F.when(t.rlike(r"^[0-9]{1,2}$"), t.try_cast("int"))
    num = F.when(digits.between(1, 12), digits)
    return F.when(by_name > 0, by_name).otherwise(num)


def parse_forecast_requests(requests: DataFrame, series: DataFrame) -> DataFrame:
    """Validate requests and mark repeats of an earlier valid request.

    The first request of each (series_id, month, target_year) is found with
    an aggregation (map-side combined, so a popular series is no hot task)
    and marked by its unique id.
    """
    reg = series.select("series_id", F.lit(True).alias("_known"))
    parsed = requests.withColumn("month", month_number(F.col("month_text"))).join(reg, "series_id", "left")
    status = (
        F.when(F.col("month").isNull(), F.lit("bad_month"))
        .when(F.col("target_year").isNull(), F.lit("missing_year"))
        .when(F.col("series_id").isNotNull() & F.col("_known").isNull(), F.lit("unknown_series"))
        .otherwise(F.lit("ok"))
    )
    parsed = parsed.withColumn("status", status)
    firsts = (
        parsed.filter(F.col("status") == "ok")
        .groupBy("series_id", "month", "target_year")
        .agg(F.min(F.struct("requested_at", "request_id")).alias("_first"))
        .select(F.col("_first.request_id").alias("request_id"), F.lit(1).alias("_is_first"))
    )
    return parsed.join(firsts, "request_id", "left").select(
        "request_id", "series_id", "month", "target_year", "status",
        F.when((F.col("status") == "ok") & F.col("_is_first").isNull(), 1).otherwise(0).cast("int").alias("is_repeat"),
    )


def month_horizon(parsed: DataFrame) -> DataFrame:
    """One row per valid request and calendar day of its month."""
    first = F.make_date("target_year", "month", F.lit(1))
    return parsed.filter(F.col("status") == "ok").select(
        "request_id", F.explode(F.sequence(first, F.last_day(first), F.expr("interval 1 day"))).alias("date")
    )
