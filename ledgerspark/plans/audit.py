"""Audit jobs over the exported tables under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.operators import audit
from ledgerspark.sources import Tables


def audit_ledgers(spark: SparkSession, root: str) -> DataFrame:
    """Entries and lines that break a bookkeeping rule."""
    t = Tables(spark, root)
    return audit.audit_ledgers(t.entries, t.accounts)


def find_repeated_invoices(spark: SparkSession, root: str) -> DataFrame:
    """Customer and supplier items entered twice, in the ledger or the batch."""
    t = Tables(spark, root)
    return audit.find_repeated_invoices(t.entries, t.postings, t.books)


def unusual_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Ledger lines far outside their account's usual range."""
    return audit.unusual_amounts(Tables(spark, root).entries)
