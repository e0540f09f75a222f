"""Build small typed tables for tests: missing columns are null."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from ledgerspark.schemas import TABLES


def table(spark, name: str, rows: list[dict]):
    schema = TABLES[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def m(text: str) -> Decimal:
    return Decimal(text)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str = "sf0.01") -> str:
    return os.path.join(data_root(), sf)
