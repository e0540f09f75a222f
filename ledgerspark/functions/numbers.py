"""Numeric expressions: money casts, journal line numbers and report formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerspark.schemas import MONEY


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_money(c: Column | str) -> Column:
    """Cast to ``decimal(19,2)``; sums of money widen, so they are cast back."""
    return _col(c).cast(MONEY)


def next_free_line(max_line: Column | str) -> Column:
    """Next free journal line after ``max_line``: the next multiple of ten above it.

    ``(floor(m / 10) + 1) * 10`` in exact integer arithmetic, and 0 when the
    greatest line is 0 or null (an empty page).
    """
    m = _col(max_line)
    return F.when(m.isNull() | (m == 0), F.lit(0).cast("bigint")).otherwise(
        (m - F.pmod(m, F.lit(10))) + F.lit(10)
    )


def format_decimal_comma(c: Column | str) -> Column:
    """Spreadsheet text of a number: half-even to 2 places, decimal comma,
    one trailing zero dropped when the second decimal is 0.

    12.5 -> '12,5', 12 -> '12,0', 12.25 -> '12,25', -3.1 -> '-3,1'.  Null stays null.
    """
    text = F.bround(_col(c), 2).cast("decimal(38,2)").cast("string")
    return F.translate(F.regexp_replace(text, r"(\.\d)0$", "$1"), ".", ",")
