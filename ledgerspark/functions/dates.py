"""Date expressions: the host application's "no date" value and month arithmetic."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

# The accounting application stores 1899-12-30 (its day zero) for "no date".
NO_DATE = _dt.date(1899, 12, 30)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_no_date(c: Column | str) -> Column:
    """True when the value is null or the "no date" value."""
    c = _col(c)
    return c.isNull() | (c == F.lit(NO_DATE))


def no_date_to_null(c: Column | str) -> Column:
    """The date, with the "no date" value turned into null."""
    c = _col(c)
    return F.when(c == F.lit(NO_DATE), F.lit(None).cast(DateType())).otherwise(c)


def null_no_dates(df: DataFrame) -> DataFrame:
    """Null the "no date" value in every date column, keeping column order."""
    cols = {f.name: no_date_to_null(f.name) for f in df.schema.fields if isinstance(f.dataType, DateType)}
    return df.withColumns(cols) if cols else df


def month_start(c: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(c), "MM")
