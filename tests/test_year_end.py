"""Year-end jobs on rows worked out by hand, and delimited input."""

from __future__ import annotations

import os
import re
from glob import glob

import pytest
from pyspark.sql import functions as F
from tables import d, m, sf_dir, table
from test_plans import plan_text

from ledgerspark.operators import year_end
from ledgerspark.sources.export import write_audit_files
from ledgerspark.sources.tables import read_table
from ledgerspark.storage import SHUFFLED_FROM_EACH, shuffles_sized_for


def book(spark):
    return table(spark, "books", [{"book_id": 1, "kind": "DC", "fy_start": d("2020-01-01"), "fy_end": d("2020-12-31"), "supplier_control": ""}])


def line(entry_id: int, account: str, day: str, debit: str, credit: str, **more) -> dict:
    date = d(day)
    return {
        "book_id": 1, "entry_id": entry_id, "account": account, "journal": "VE", "period": date.replace(day=1), "day": date.day,
        "debit": m(debit), "credit": m(credit), "line_type": "E",
    } | more


def test_payments_settle_the_oldest_charges(spark):
    rows = [
        line(1, "9A", "2020-08-01", "100.00", "0.00"),
        line(2, "9A", "2020-10-15", "50.00", "0.00", simple_due_date=d("2020-11-15")),
        line(3, "9A", "2020-12-20", "30.00", "0.00", simple_due_date=d("2021-01-20")),
        line(4, "9A", "2020-09-01", "0.00", "120.00"),
        line(5, "0B", "2020-12-01", "70.00", "0.00"),
        line(6, "0B", "2020-11-30", "0.00", "40.00"),
        line(7, "9C", "2021-01-02", "9.00", "0.00"),
    ]
    found = {r.account: tuple(r)[2:] for r in year_end.aged_balances(table(spark, "entries", rows + rows[:1]), book(spark)).collect()}
    zero = m("0.00")
    assert found == {
        "9A": ("C", m("60.00"), m("30.00"), zero, m("30.00"), zero, zero, zero),
        "0B": ("F", m("-30.00"), zero, zero, zero, zero, zero, m("30.00")),
    }


def test_opening_lines_carry_the_result(spark):
    rows = [
        line(1, "70100000", "2020-05-01", "0.00", "90.00"), line(2, "60100000", "2020-05-01", "40.00", "0.00"),
        line(3, "51200000", "2020-05-01", "50.00", "0.00"), line(4, "12000000", "2020-05-01", "0.00", "5.00"),
        line(5, "80100000", "2020-05-01", "7.00", "0.00"), line(6, "10100000", "2020-06-01", "5.00", "0.00"),
        line(7, "51200000", "2021-01-01", "1.00", "0.00"),
    ]
    found = {r.account: (r.debit, r.credit, r.entry_date) for r in year_end.open_next_year(table(spark, "entries", rows), book(spark)).collect()}
    first = d("2021-01-01")
    assert found == {"51200000": (m("50.00"), m("0.00"), first), "12000000": (m("0.00"), m("55.00"), first), "10100000": (m("5.00"), m("0.00"), first)}


def test_audit_files_hold_one_line_per_field_set(spark, scratch_dir):
    rows = [
        line(2, "0B", "2020-02-03", "0.00", "1234.50", voucher="F1", label="tab\tand\nbreak"),
        line(3, "60100000", "2020-02-03", "1234.50", "0.00", voucher="F1"), line(9, "51200000", "2020-01-31", "1.00", "0.00"),
    ]
    accounts = table(spark, "accounts", [{"book_id": 1, "account": "40100000", "account_label": "Suppliers"}])
    lines = year_end.tax_audit_lines(table(spark, "entries", rows), book(spark), accounts)
    write_audit_files(lines, f"{scratch_dir}/files")
    (path,) = glob(f"{scratch_dir}/files/book_id=1/*.txt")
    header, *written = [row.split("\t") for row in open(path, encoding="utf-8").read().splitlines()]
    assert len(header) == 18 and header[0] == "JournalCode"
    assert [(r[2], r[3], r[4], r[5], r[6], r[10], r[11], r[12]) for r in written] == [
        ("1", "20200131", "51200000", "", "", "", "1,00", "0,00"),
        ("2", "20200203", "40100000", "Suppliers", "0B", "tab and break", "0,00", "1234,50"),
        ("2", "20200203", "60100000", "", "", "", "1234,50", "0,00"),
    ]


def test_audit_lines_meet_the_chart_without_a_copy_of_it_in_each_task(spark):
    entries, books, accounts = (read_table(spark, sf_dir("sf0.001"), n) for n in ("entries", "books", "accounts"))
    plan = plan_text(year_end.tax_audit_lines(entries, books, accounts))
    assert re.search(r"SortMergeJoin.*\nLeft keys \[2\]: \[book_id#\d+L, account#\d+\]", plan)


def test_audit_lines_get_their_labels_without_another_shuffle(spark):
    entries, books, accounts = (read_table(spark, sf_dir("sf0.001"), n) for n in ("entries", "books", "accounts"))
    plan = plan_text(year_end.tax_audit_lines(entries, books, accounts))
    assert len(re.findall(r"\) Exchange\nInput \[\d+\]: \[.*\blabel#", plan)) == 1


def test_audit_lines_are_labelled_and_numbered_with_copies_and_missing_ids(spark):
    first = line(300, "60100000", "2020-02-03", "1.00", "0.00", voucher="F1")
    rows = [first, first, line(5, "60100000", "2020-02-03", "2.00", "0.00"), line(None, "60100000", "2020-02-04", "3.00", "0.00", journal=None), line(301, None, "2020-02-03", "4.00", "0.00", voucher="F1")]
    accounts = table(spark, "accounts", [{"book_id": 1, "account": a, "account_label": "Goods"} for a in ("60100000", None)])
    found = year_end.tax_audit_lines(table(spark, "entries", rows), book(spark), accounts).collect()
    assert sorted((r.debit, r.entry_number, r.general_label) for r in found) == [(1, 2, "Goods"), (2, 1, "Goods"), (3, 3, "Goods"), (4, 2, "")]


@pytest.mark.parametrize("parts", [2, 7])
def test_shuffles_have_more_partitions_for_larger_tables(spark, parts):
    rows = spark.range(100).repartition(parts)
    with shuffles_sized_for(rows):
        plan = plan_text(rows.groupBy(F.col("id") % 10).count())
    assert f", {SHUFFLED_FROM_EACH * parts})" in plan
