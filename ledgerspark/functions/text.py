"""String expressions for account numbers, ids and labels.

Spark's ``lpad``/``rpad`` truncate values longer than the target length, so
the padding helpers guard the length: longer values are kept whole.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pad_left_zeros(c: Column | str, width: int) -> Column:
    """Left-pad with '0' to ``width`` characters; longer values are kept."""
    c = _col(c)
    return F.lpad(c, F.greatest(F.length(c), F.lit(width)), "0")


def pad_right(c: Column | str, width: int, fill: str) -> Column:
    """Right-pad with ``fill`` to ``width`` characters; longer values are kept."""
    c = _col(c)
    return F.rpad(c, F.greatest(F.length(c), F.lit(width)), fill)


def remove_spaces(c: Column | str) -> Column:
    """The value with every space character removed."""
    return F.replace(_col(c), F.lit(" "), F.lit(""))


def cut(c: Column | str, length: int) -> Column:
    """The first ``length`` characters (Unicode code points), null read as ''."""
    return F.substring(F.coalesce(_col(c), F.lit("")), 1, length)


def first_char(c: Column | str) -> Column:
    """First character of a string, '' for an empty string."""
    return F.substring(_col(c), 1, 1)


def empty_if_null(c: Column | str) -> Column:
    return F.coalesce(_col(c), F.lit(""))


def null_if_empty(c: Column | str) -> Column:
    return F.nullif(_col(c), F.lit(""))
