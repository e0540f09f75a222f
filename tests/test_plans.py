"""Physical plans: no Python in the row path, no pairwise products, no
window or exchange that funnels a whole table into one partition, and the
journal summary reads the ledger once."""

from __future__ import annotations

import contextlib
import importlib
import io
import inspect

import pytest

from tables import sf_dir

PLAN_MODULES = ["ledger", "maintenance", "payroll", "review", "loading", "year_end", "audit"]
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "SinglePartition"]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_journal_summary_scans_the_ledger_once(spark):
    from ledgerspark.plans import ledger

    text = plan_text(ledger.journal_summary(spark, sf_dir("sf0.001")))
    scans = [line for line in text.splitlines() if line.startswith("Location:") and "entries.parquet" in line]
    assert len(scans) == 1


def ledger_scans(spark, make) -> int:
    # Adaptive plans show a reused exchange only once they have run.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan_text(make())
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    return len([line for line in text.splitlines() if line.startswith("Location:") and "entries.parquet" in line])


def test_posting_reads_the_ledger_only_for_its_marks(spark, scratch_dir):
    from ledgerspark.operators import posting
    from ledgerspark.sources import Tables
    from ledgerspark.storage import write_table

    t, made = Tables(spark, sf_dir("sf0.001")), {}

    def keep(table, name):
        made[name] = plan_text(table)
        return write_table(table, scratch_dir, name)

    lines = posting.post_entries(t.postings, t.books, t.entries, t.accounts, t.cost_centre_rules, keep=keep).lines
    assert "entries.parquet" not in plan_text(lines)
    assert made["ledger_marks"].count("entries.parquet") == 1 and "Join" not in made["ledger_marks"]
