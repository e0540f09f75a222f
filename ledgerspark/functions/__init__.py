"""Column expressions shared by the operators.

All of them are built from ``pyspark.sql.functions`` so that they stay inside
whole-stage code generation; none is a Python UDF.
"""

from ledgerspark.functions.dates import (
    NO_DATE,
    month_start,
    no_date_to_null,
    null_no_dates,
    is_no_date,
)
from ledgerspark.functions.numbers import (
    format_decimal_comma,
    next_free_line,
    to_money,
)
from ledgerspark.functions.text import (
    cut,
    first_char,
    pad_left_zeros,
    pad_right,
    remove_spaces,
    empty_if_null,
    null_if_empty,
)

__all__ = [
    "NO_DATE",
    "month_start",
    "no_date_to_null",
    "null_no_dates",
    "is_no_date",
    "format_decimal_comma",
    "next_free_line",
    "to_money",
    "cut",
    "first_char",
    "pad_left_zeros",
    "pad_right",
    "remove_spaces",
    "empty_if_null",
    "null_if_empty",
]
