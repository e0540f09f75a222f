"""Book-level settings and small lookups: which books exist, their fiscal
year, control accounts and supplier/customer prefixes, charts and journals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions import no_date_to_null

# Default control accounts of the French chart: suppliers 401, customers 411.
DEFAULT_SUPPLIER_CONTROL = "40100000"
DEFAULT_CUSTOMER_CONTROL = "41100000"
# Account prefixes of supplier and customer sub-ledger accounts; swapped when
# the book's class0_role is 'C'.
SUPPLIER_PREFIX = "0"
CUSTOMER_PREFIX = "9"

LEDGER_KIND = "DC"
PAYROLL_KIND = "PAIE"


def swapped_prefixes(class0_role) -> F.Column:
    """True when a book swaps the supplier and customer prefixes."""
    return F.coalesce(class0_role == F.lit("C"), F.lit(False))


def book_settings(books: DataFrame) -> DataFrame:
    """One settings row per book: name, fiscal year, validated and closed
    periods, exit date, control accounts and supplier/customer prefixes."""
    swap = swapped_prefixes(F.col("class0_role"))
    return books.select(
        "book_id",
        "company_name",
        no_date_to_null("fy_start").alias("fy_start"),
        no_date_to_null("fy_end").alias("fy_end"),
        no_date_to_null("validated_through").alias("validated_through"),
        no_date_to_null("closed_through").alias("closed_through"),
        no_date_to_null("exit_date").alias("exit_date"),
        F.coalesce("supplier_control", F.lit(DEFAULT_SUPPLIER_CONTROL)).alias("supplier_control"),
        F.coalesce("customer_control", F.lit(DEFAULT_CUSTOMER_CONTROL)).alias("customer_control"),
        F.when(swap, CUSTOMER_PREFIX).otherwise(SUPPLIER_PREFIX).alias("supplier_prefix"),
        F.when(swap, SUPPLIER_PREFIX).otherwise(CUSTOMER_PREFIX).alias("customer_prefix"),
    )


def ledger_books(books: DataFrame, entries: DataFrame) -> DataFrame:
    """book_id of every ledger book: kind 'DC', or any book holding ledger lines.

    The entries side is reduced to distinct book ids with a partial aggregate
    before the shuffle, so only one small row per book and task moves.
    """
    kind_dc = books.filter(F.col("kind") == LEDGER_KIND).select("book_id")
    with_lines = entries.select("book_id").distinct()
    return kind_dc.unionByName(with_lines).distinct()


def payroll_settings(books: DataFrame) -> DataFrame:
    """One row per payroll book with company name and current pay period."""
    return books.filter(F.col("kind") == PAYROLL_KIND).select(
        "book_id", "company_name", no_date_to_null("pay_period").alias("pay_period")
    )


def chart_of_accounts(accounts: DataFrame) -> DataFrame:
    """Each book's accounts with label, stored entry count and next matching letter."""
    return accounts.select("book_id", "account", "account_label", "entry_count", "next_letter")


def journal_codes(entries: DataFrame) -> DataFrame:
    """Each book's journal codes, as used by its ledger lines."""
    return entries.filter(F.col("journal").isNotNull()).select("book_id", "journal").distinct()


def default_cost_centres(cost_centre_rules: DataFrame) -> DataFrame:
    """Default centre per (book, account): the rule with the highest seq wins,
    its centre copied as is (even empty or space-padded)."""
    return cost_centre_rules.groupBy("book_id", "account").agg(
        F.max_by("centre", "seq").alias("centre")
    )


# Requested book kinds and how each matches stored kinds.
KIND_MATCH = {"DC": "exact", "DA": "prefix", "DS": "prefix", "PAIE": "exact"}


def select_books(books: DataFrame, requests: DataFrame) -> DataFrame:
    """Books matching (requested_code, requested_kind) requests.

    The requested code is upper-cased and compared exactly with company_code;
    'DC' and 'PAIE' match their kind exactly, 'DA' and 'DS' any kind starting
    with them, and any other requested kind matches nothing.  ``requests`` is
    a DataFrame so that many lookups resolve in one join.
    """
    req = requests.select(
        "requested_code", "requested_kind", F.upper("requested_code").alias("_code")
    )
    kind_ok = (
        F.when(
            F.col("requested_kind").isin("DC", "PAIE"), F.col("kind") == F.col("requested_kind")
        )
        .when(
            F.col("requested_kind").isin("DA", "DS"), F.col("kind").startswith(F.col("requested_kind"))
        )
        .otherwise(F.lit(False))
    )
    b = books.select("book_id", "company_code", "kind")
    return (
        req.join(b, req["_code"] == b["company_code"], "inner")
        .filter(kind_ok)
        .select("requested_code", "requested_kind", "book_id", "kind")
    )
