"""Text cleaning expressions shared by the parsers.

White space here means any Unicode white-space character: the ASCII
controls tab to carriage return, the next-line control U+0085 and every
Unicode space separator (category Z), which covers the no-break space.
The same class is written so that it means the same in Java regular
expressions (Spark) and RE2 (DuckDB oracle queries).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Character class of Unicode white space, valid in Java regex and RE2.
WS = r"[\t\n\x{0B}\f\r\x{85}\p{Z}]"

_EDGE_WS = rf"^{WS}+|{WS}+$"


def strip_ws(col: Column | str) -> Column:
    """Remove Unicode white space at both ends of a string column."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _EDGE_WS, "")


def normalise_id(col: Column | str) -> Column:
    """Canonical series id: trimmed of Unicode white space and lower-cased."""
    return F.lower(strip_ws(col))


def normalise_code(col: Column | str) -> Column:
    """Canonical country code: trimmed of Unicode white space and upper-cased."""
    return F.upper(strip_ws(col))


def tokens(col: Column | str) -> Column:
    """Split a line into tokens at runs of white space, ignoring the ends.

    A blank line gives an empty array.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.filter(F.split(c, rf"{WS}+"), lambda x: x != "")


def is_blank(col: Column | str) -> Column:
    """True when a line holds only white space (or nothing)."""
    c = F.col(col) if isinstance(col, str) else col
    return ~c.rlike(rf"[^\t\n\x{{0B}}\f\r\x{{85}}\p{{Z}}]")
