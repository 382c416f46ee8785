"""How often the fill rules would restore a reading that was there."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

K = "series_id"


def middle(hours: Column) -> Column:
    """The median of a sorted array, rounded half to even; null if it is empty."""
    n = F.size(hours)
    at = lambda i: F.get(hours, F.floor(i).cast("int"))
    return F.bround((at((n - 1) / 2) + at(n / 2)) / 2, 0).cast("int")


def without(hours: Column, hour: Column, times: Column) -> Column:
    """A sorted array without ``times`` of the elements equal to ``hour``."""
    at = F.array_position(hours, hour).cast("int")
    return F.concat(F.slice(hours, F.lit(1), at - 1), F.slice(hours, at + times, F.size(hours)))


def refill_accuracy(dense: DataFrame) -> DataFrame:
    """Per series ``n_days, n_exact, accuracy, mae``: each observed day is filled as if only its reading were missing.

    A day is filled from the other readings of its weekday and month, or,
    without any, from all days of the series that other readings fill. A
    series' only reading has nothing to be filled from and isn't counted. Equal readings of a group are
    filled alike and counted together, so the work follows the groups.
    """
    days = dense.select(K, F.weekday("date").alias("dow"), F.month("date").alias("month"), "hour", (F.col("is_imputed") == 0).alias("seen"))
    groups = days.groupBy(K, "dow", "month").agg(
        F.sort_array(F.collect_list(F.when(F.col("seen"), F.col("hour")))).alias("readings"), F.sort_array(F.collect_list("hour")).alias("filled"))
    groups = groups.where(F.size("readings") > 0)
    every = groups.groupBy(K).agg(F.sort_array(F.flatten(F.collect_list("filled"))).alias("every"))
    tested = groups.join(every, K).select(K, "readings", "filled", "every", F.explode(F.array_distinct("readings")).alias("hour"))
    others = F.when(F.size("readings") > 1, without(F.col("readings"), F.col("hour"), F.lit(1))).otherwise(
        without(F.col("every"), F.col("hour"), F.size("filled")))
    times = F.size(F.filter("readings", lambda x: x == F.col("hour")))
    refilled = tested.select(K, "hour", times.alias("times"), middle(others).alias("refilled")).where("refilled is not null")
    exact = F.sum(F.when(F.col("refilled") == F.col("hour"), F.col("times")).otherwise(0))
    n = F.sum("times")
    return refilled.groupBy(K).agg(n.alias("n_days"), exact.alias("n_exact"), (exact / n).alias("accuracy"),
                                   (F.sum(F.abs(F.col("refilled") - F.col("hour")) * F.col("times")) / n).alias("mae"))
