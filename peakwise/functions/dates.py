"""Date expressions: day-first parsing, calendar parts and period flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# d.M.yyyy: day and month of one or two ASCII digits, year of four.
DAYFIRST_PATTERN = r"^([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_dayfirst(token: Column | str) -> Column:
    """Parse a d.M.yyyy token into a date; anything else, or a day that
    does not exist in its month, gives null. Never raises.

    The pattern guard fixes the shape (ASCII digits, four-digit year); the
    strict date parser then rejects impossible days such as 31 April.
    """
    t = _c(token)
    return F.when(t.rlike(DAYFIRST_PATTERN), F.try_to_date(t, "d.M.yyyy"))


def calendar_columns(d: Column | str = "date") -> dict[str, Column]:
    """Weekday, month, day of month, year and ISO-8601 week of a date."""
    c = _c(d)
    return {
        "dow": F.weekday(c),
        "month": F.month(c),
        "day": F.dayofmonth(c),
        "year": F.year(c),
        "weekofyear": F.weekofyear(c),
    }


def weekend_flag(d: Column | str = "date") -> Column:
    """1 on Saturday and Sunday, else 0."""
    return (F.weekday(_c(d)) >= 5).cast("int")


def boundary_columns(d: Column | str = "date") -> dict[str, Column]:
    """0/1 flags for the first and last calendar day of month, quarter, year."""
    c = _c(d)
    m = F.month(c)
    day = F.dayofmonth(c)
    month_end = c == F.last_day(c)
    return {
        "is_month_start": (day == 1).cast("int"),
        "is_month_end": month_end.cast("int"),
        "is_quarter_start": ((day == 1) & m.isin(1, 4, 7, 10)).cast("int"),
        "is_quarter_end": (month_end & m.isin(3, 6, 9, 12)).cast("int"),
        "is_year_start": ((day == 1) & (m == 1)).cast("int"),
        "is_year_end": ((day == 31) & (m == 12)).cast("int"),
    }
