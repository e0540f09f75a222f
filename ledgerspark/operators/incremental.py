"""Keeping stored totals in step with the ledger from changed lines alone.

Sums and counts take added lines and give up deleted ones without looking at the
rest. A page's last line number doesn't: once the line that held it is deleted, only
the page itself tells the next one. Such pages, and no others, are read again.

The stored totals must have been right before the changes, as the refresh jobs leave
them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.operators.balances import BALANCE_MEASURES
from ledgerspark.operators.ledger import OPENING_JOURNAL
from ledgerspark.operators.maintenance import computed_totals, stored_summary
from ledgerspark.operators.summary import SUMMARY_COLUMNS, SUMMARY_KEYS, SUMMARY_MEASURES, journal_summary


def chart_after_changes(accounts: DataFrame, added: DataFrame, deleted: DataFrame, books: DataFrame) -> DataFrame:
    """The chart with its totals changed by ``added`` and ``deleted`` ledger lines.
    Accounts left without lines get zeros; no account is added or removed."""
    changed = books.join(added.select("book_id").unionByName(deleted.select("book_id")).distinct(), "book_id", "left_semi")
    less = computed_totals(deleted, changed).withColumns({m: -F.col(m) for m in BALANCE_MEASURES})
    change = computed_totals(added, changed).unionByName(less).groupBy("book_id", "account").agg(*[F.sum(m).alias(f"_{m}") for m in BALANCE_MEASURES])
    totals = {
        m: F.when(F.col(f"_{m}").isNull(), F.col(m)).otherwise(F.coalesce(m, F.lit(0)) + F.col(f"_{m}")).cast(accounts.schema[m].dataType)
        for m in BALANCE_MEASURES
    }
    return accounts.join(change, ["book_id", "account"], "left").withColumns(totals).select(*accounts.columns)


def _lines_of_pages(entries: DataFrame, pages: DataFrame) -> DataFrame:
    """Ledger lines of some summary rows; the opening journal is one page."""
    asked = pages.select(*[F.col(k).alias(f"_{k}") for k in SUMMARY_KEYS])
    same_page = (F.col("journal") == OPENING_JOURNAL) | (F.col("period").eqNullSafe(F.col("_period")) & F.col("folio").eqNullSafe(F.col("_folio")))
    return entries.join(asked, (F.col("book_id") == F.col("_book_id")) & (F.col("journal") == F.col("_journal")) & same_page, "left_semi")


def summary_after_changes(
    journal_totals: DataFrame, added: DataFrame, deleted: DataFrame, entries: DataFrame, books: DataFrame
) -> DataFrame:
    """The stored journal summary changed by ``added`` and ``deleted`` ledger lines.
    ``entries`` is the ledger after the changes; only pages that lost their last
    line are read from it."""
    sums = [c for c in SUMMARY_MEASURES if c != "next_line"]
    signed = lambda rows, sign: rows.select(
        *SUMMARY_KEYS, *[(sign * F.col(c)).alias(c) for c in sums], F.col("next_line").alias("kept" if sign > 0 else "lost")
    )
    parts = [signed(stored_summary(journal_totals), 1), signed(journal_summary(added, books), 1), signed(journal_summary(deleted, books), -1)]
    totals = (
        reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
        .groupBy(*SUMMARY_KEYS)
        .agg(*[F.sum(c).alias(c) for c in sums], F.max("kept").alias("next_line"), F.max("lost").alias("lost"))
        .filter("line_count > 0")
    )
    lost_last = F.coalesce(F.col("lost") >= F.col("next_line"), F.lit(False))
    types = {f.name: f.dataType for f in journal_totals.schema.fields}
    settled = totals.filter(~lost_last).select(*[F.col(c).cast(types[c]).alias(c) for c in SUMMARY_COLUMNS])
    read_again = journal_summary(_lines_of_pages(entries, totals.filter(lost_last)), books)
    return settled.unionByName(read_again.select(*[F.col(c).cast(types[c]).alias(c) for c in SUMMARY_COLUMNS]))
