"""Ledger reports and posting over the exported tables under ``root``.

Every function reads the tables it needs with their declared types and
returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.operators import balances, books, posting, summary
from ledgerspark.sources import Tables
from ledgerspark.sources.load import write_by_book
from ledgerspark.storage import new_work_dir, write_table


def journal_summary(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return summary.journal_summary(t.entries, t.books)


def periodic_summary(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return summary.periodic_summary(t.entries, t.books)


def opening_summary(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return summary.opening_summary(t.entries, t.books)


def book_settings(spark: SparkSession, root: str) -> DataFrame:
    return books.book_settings(Tables(spark, root).books)


def payroll_settings(spark: SparkSession, root: str) -> DataFrame:
    return books.payroll_settings(Tables(spark, root).books)


def chart_of_accounts(spark: SparkSession, root: str) -> DataFrame:
    return books.chart_of_accounts(Tables(spark, root).accounts)


def journal_codes(spark: SparkSession, root: str) -> DataFrame:
    return books.journal_codes(Tables(spark, root).entries)


def default_cost_centres(spark: SparkSession, root: str) -> DataFrame:
    return books.default_cost_centres(Tables(spark, root).cost_centre_rules)


def direct_balances(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return balances.direct_balances(t.entries, t.books)


def control_balances(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return balances.control_balances(t.entries, t.books)


def control_balances_own_prefixes(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return balances.control_balances(t.entries, t.books, own_prefixes=True)


def account_balances(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return balances.account_balances(t.entries, t.books)


def account_totals(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return balances.account_totals(t.accounts, t.entries)


def voucher_balances(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return balances.voucher_balances(t.entries, t.accounts)


def journal_by_account(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return balances.journal_by_account(balances.voucher_balances(t.entries, t.accounts))


def last_entry_id(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return balances.last_entry_id(t.entries, t.books)


def last_folio_line(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return balances.last_folio_line(balances.posting_months(t.postings), t.entries)


def ledger_date_span(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return balances.ledger_date_span(t.entries, t.books)


def document_stems(spark: SparkSession, root: str) -> DataFrame:
    return balances.document_stems(Tables(spark, root).entries)


def latest_entry(spark: SparkSession, root: str) -> DataFrame:
    return balances.latest_entry(Tables(spark, root).entries)


def classify_accounts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return balances.classify_accounts(t.entries, t.books)


def normalise_postings(spark: SparkSession, root: str) -> DataFrame:
    return posting.normalise_postings(Tables(spark, root).postings)


def reject_closed_periods(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return posting.reject_closed_periods(t.postings, t.books)


def apply_cost_centres(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return posting.apply_cost_centres(t.postings, t.cost_centre_rules)


def missing_accounts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return posting.missing_accounts(t.postings, t.books, t.accounts)


def create_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Create chart rows for every account used by the postings and missing from
    the chart: the rows to append and the refused numbers with their reason are
    written to a new folder; both are returned, told apart by ``created``."""
    t = Tables(spark, root)
    out = new_work_dir(spark, "accounts")
    made = write_table(posting.create_accounts(t.postings.select("book_id", "account"), t.accounts, t.books), out, "created")
    posting.chart_rows(made).write.mode("append").partitionBy("book_id").parquet(f"{out}/accounts.parquet")
    refused = made.filter(~F.col("created")).select("book_id", "account", F.lit(posting.INVALID_ACCOUNT).alias("reason"))
    write_table(refused, out, "refused_accounts")
    return made


def assign_entry_ids(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return posting.assign_entry_ids(t.postings, t.books, t.entries, t.cost_centre_rules)


def assign_folio_lines(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return posting.assign_folio_lines(t.postings, t.books, t.entries)


def cost_centre_lines(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return posting.cost_centre_lines(posting.prepared_postings(t.postings, t.books, t.cost_centre_rules))


def due_date_lines(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return posting.due_date_lines(posting.prepared_postings(t.postings, t.books, t.cost_centre_rules))


def post_entries(spark: SparkSession, root: str) -> DataFrame:
    """Post the batch into a new folder (see ``run_posting``); return the ledger
    lines it added (E lines and companions)."""
    result = run_posting(spark, root, new_work_dir(spark, "posting"), dt.datetime.now())
    return result.lines.select(*posting.POSTED_COLUMNS)


def run_posting(
    spark: SparkSession, root: str, out_root: str, entered_at: dt.datetime
) -> posting.PostingResult:
    """Post the batch under ``root`` and write the outcome under ``out_root``.

    The judged and the prepared batch and the ledger's last ids and line numbers are
    written once, and the batch is numbered from there.
    The new lines are written next (that write is the materialisation),
    then appended from the written copy to ``<out_root>/entries.parquet``
    partitioned by book; created accounts are appended to the chart copy and
    refused postings and accounts are written to quarantine tables.
    """
    t = Tables(spark, root)
    result = posting.post_entries(
        t.postings, t.books, t.entries, t.accounts, t.cost_centre_rules, keep=lambda table, name: write_table(table, out_root, name)
    )
    batch_path = f"{out_root}/posted_lines.parquet"
    posting.ledger_rows(result.lines, entered_at, keep=("seq",)).write.mode("overwrite").parquet(batch_path)
    written = spark.read.parquet(batch_path)
    write_by_book(written.drop("seq"), "entries", out_root, mode="append")
    write_by_book(result.created_accounts, "accounts", out_root, mode="append")
    result.rejected.write.mode("overwrite").parquet(f"{out_root}/rejected_postings.parquet")
    result.refused_accounts.write.mode("overwrite").parquet(f"{out_root}/refused_accounts.parquet")
    return posting.PostingResult(
        lines=written,
        rejected=spark.read.parquet(f"{out_root}/rejected_postings.parquet"),
        created_accounts=result.created_accounts,
        refused_accounts=spark.read.parquet(f"{out_root}/refused_accounts.parquet"),
    )
