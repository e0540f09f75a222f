"""Year-end jobs over the exported tables under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerspark.operators import balance_history, open_items, year_end
from ledgerspark.schemas import POSTINGS
from ledgerspark.sources import Tables
from ledgerspark.sources.export import write_audit_files
from ledgerspark.storage import new_work_dir, shuffles_sized_for, write_table


def aged_balances(spark: SparkSession, root: str) -> DataFrame:
    """What every customer owes and every supplier is owed, by age."""
    t = Tables(spark, root)
    return year_end.aged_balances(t.entries, t.books)


def _write_batch(lines: DataFrame, out: str) -> None:
    """Write new ledger lines under ``out`` as a batch of postings."""
    # A book has one line for each of its accounts, far fewer than ledger lines.
    batch = lines.withColumn("seq", F.row_number().over(Window.partitionBy("book_id").orderBy("account")))
    given = [F.col(f.name) if f.name in batch.columns else F.lit(None) for f in POSTINGS.fields]
    write_table(batch.select(*[c.cast(f.dataType).alias(f.name) for c, f in zip(given, POSTINGS.fields)]), out, "postings")


def open_next_year(spark: SparkSession, root: str) -> DataFrame:
    """Write the next year's opening lines to a new folder as a batch of
    postings, and return them."""
    t = Tables(spark, root)
    out = new_work_dir(spark, "opening-lines")
    lines = write_table(year_end.open_next_year(t.entries, t.books), out, "opening_lines")
    _write_batch(lines, out)
    return lines


def book_leave_provision(spark: SparkSession, root: str) -> DataFrame:
    """Write every ledger's paid-leave provision to a new folder as a batch of
    postings, with a report of payslips that have none, and return its lines."""
    t = Tables(spark, root)
    out = new_work_dir(spark, "leave-provision")
    lines = write_table(year_end.book_leave_provision(t.payslips, t.books), out, "provision_lines")
    _write_batch(lines, out)
    write_table(year_end.unvalued_payslips(t.payslips), out, "unvalued_payslips")
    return lines


def tax_audit_file(spark: SparkSession, root: str) -> DataFrame:
    """Write the accounting-entries file of every book to a new folder, and
    return its lines."""
    t = Tables(spark, root)
    out = new_work_dir(spark, "tax-audit")
    with shuffles_sized_for(t.entries):
        lines = write_table(year_end.tax_audit_lines(t.entries, t.books, t.accounts), out, "lines")
        write_audit_files(lines, f"{out}/files")
    return lines


def match_open_items(spark: SparkSession, root: str) -> DataFrame:
    """Match payments with the invoices they settle. The matches and the chart with
    its next letters moved past them are written to a new folder; the matches are
    returned."""
    t = Tables(spark, root)
    out = new_work_dir(spark, "matched-items")
    matches = write_table(open_items.match_open_items(t.entries, t.books, t.accounts), out, "matches")
    write_table(open_items.chart_after_matching(t.accounts, matches), out, "accounts")
    return matches


def trial_balance(spark: SparkSession, root: str) -> DataFrame:
    """Every book's trial balance with subtotals by account number."""
    t = Tables(spark, root)
    return year_end.trial_balance(t.entries, t.books, t.accounts)


def balances_at_dates(spark: SparkSession, root: str) -> DataFrame:
    """Every account's balance at each month end of its book's ledger."""
    t = Tables(spark, root)
    return balance_history.balances_at_dates(t.entries, t.books)
