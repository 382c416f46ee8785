"""Statistical expressions with the exact semantics the jobs rely on."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_median(col: Column | str) -> Column:
    """Exact median; for an even count the mean of the two middle values."""
    c = F.col(col) if isinstance(col, str) else col
    return F.percentile(c, F.lit(0.5))


def round_half_even(col: Column) -> Column:
    """Round to a whole number, ties to even (10.5 -> 10, 11.5 -> 12)."""
    return F.bround(col, 0)
