"""Laws the operators keep on the exported tables: posting in two halves
equals posting at once, refreshes are idempotent and leave nothing to
reconcile, results do not depend on partitioning or on other books."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from tables import sf_dir
from ledgerspark.operators import posting
from ledgerspark.sources import Tables

LINE_COLUMNS = [c for c in posting.POSTED_COLUMNS]


def _rows(df, cols=None):
    return Counter(tuple(r) for r in (df.select(*cols) if cols else df).collect())


def _tables(spark, folder="sf0.001"):
    return Tables(spark, sf_dir(folder))


def test_posting_two_halves_equals_posting_at_once(spark):
    t = _tables(spark, "odd")
    books, rules = t.books, t.cost_centre_rules
    whole = posting.post_entries(t.postings, books, t.entries, t.accounts, rules)
    cut = t.postings.approxQuantile("seq", [0.5], 0.0)[0]
    first_half = t.postings.filter(F.col("seq") <= cut)
    second_half = t.postings.filter(F.col("seq") > cut)
    first = posting.post_entries(first_half, books, t.entries, t.accounts, rules)
    first_lines = first.lines.cache()
    ledger = t.entries.unionByName(posting.ledger_rows(first_lines, None))
    chart = t.accounts.unionByName(first.created_accounts)
    second = posting.post_entries(second_half, books, ledger, chart, rules)
    halves = _rows(first_lines, LINE_COLUMNS) + _rows(second.lines, LINE_COLUMNS)
    assert halves == _rows(whole.lines, LINE_COLUMNS)
    created = _rows(first.created_accounts) + _rows(second.created_accounts)
    assert created == _rows(whole.created_accounts)
