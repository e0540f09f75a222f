"""Repeated invoices, unusual amounts, headcounts and leave on made-up rows."""

from __future__ import annotations

import random

from tables import d, m, sf_dir, table
from test_year_end import book, line

from ledgerspark.operators import audit, payroll, year_end
from ledgerspark.schemas import TABLES
from ledgerspark.sources import Tables


def test_repeated_invoices_name_the_earliest(spark):
    entries = [
        line(1, "0A", "2020-03-01", "0.00", "10.00", voucher="F123"), line(2, "0A", "2020-03-08", "0.00", "10.00", voucher=" f124 "),
        line(3, "0A", "2020-03-09", "0.00", "10.00", voucher="F12"), line(4, "0A", "2020-03-09", "0.00", "10.00", voucher="F1243"),
        line(5, "0A", "2020-03-02", "0.00", "10.00", voucher="1F23"), line(6, "0A", "2020-03-01", "0.00", "11.00", voucher="F123"),
        line(7, "60100000", "2020-03-01", "0.00", "10.00", voucher="F123"), line(8, "60100000", "2020-03-01", "0.00", "10.00", voucher="F123"),
        line(9, "9B", "2020-03-01", "5.00", "0.00"), line(10, "9B", "2020-03-02", "5.00", "0.00", voucher=""), line(11, "9B", "2020-03-02", "5.00", "0.00", voucher="X"),
    ]
    batch = [{"seq": 1, "book_id": 1, "account": "0A", "entry_date": d("2020-03-01"), "debit": m("0.00"), "credit": m("10.00"), "voucher": "F123"}]
    found = audit.find_repeated_invoices(table(spark, "entries", entries + entries[:1]), table(spark, "postings", batch), book(spark))
    assert sorted(tuple(r)[1:] for r in found.collect()) == [
        ("batch", 1, "ledger", 1), ("ledger", 2, "ledger", 1), ("ledger", 3, "ledger", 2), ("ledger", 4, "ledger", 2), ("ledger", 10, "ledger", 9), ("ledger", 11, "ledger", 9),
    ]


def test_unusual_amounts_lie_outside_the_quartiles(spark):
    own = random.Random(1)
    amounts = [own.randint(8_000, 16_000) for _ in range(400)] + [900_000, 20, 20_000]
    rows = [line(k, "60100000", "2020-03-01", "0.00", str(a / 100)) for k, a in enumerate(amounts)] + [line(900 + k, "1", "2020-03-01", "1.00", "0.00") for k in range(18)]
    rows += [line(950, "1", "2020-03-01", "99.00", "0.00"), line(951, "60100000", "2020-03-01", "5.00", "5.00")]
    found = audit.unusual_amounts(table(spark, "entries", rows + rows[-4:])).collect()
    assert sorted(r.entry_id for r in found) == [400, 401]
    assert all(20 < r.low < 80 and 160 < r.high < 350 for r in found)


def test_unusual_amounts_keep_within_the_stated_error(spark):
    found = {(r.book_id, r.entry_id) for r in audit.unusual_amounts(Tables(spark, sf_dir("sf0.01")).entries).collect()}
    lines: dict = {}
    for r in Tables(spark, sf_dir("sf0.01")).entries.filter("line_type = 'E' AND debit != credit").select("book_id", "entry_id", "account", "debit", "credit").distinct().collect():
        lines.setdefault((r.book_id, r.account), []).append((abs(float(r.debit - r.credit)), r.entry_id))
    surely, possibly = set(), set()
    for (book_id, _), own in lines.items():
        own.sort()
        n, off = len(own), max(1, len(own) // 100) + 1
        if n < 20:
            continue
        near = lambda q: [own[min(n - 1, max(0, round(q * n) + k))][0] for k in (-off, off)]
        ranges = [(a / (b / a) ** 1.5, b * (b / a) ** 1.5) for a in near(0.25) for b in near(0.75)]
        for amount, entry_id in own:
            outside = [amount < low or amount > high for low, high in ranges]
            surely |= {(book_id, entry_id)} if all(outside) else set()
            possibly |= {(book_id, entry_id)} if any(outside) else set()
    assert surely <= found <= possibly and found


def test_headcount_counts_everyone_once(spark):
    books = table(spark, "books", [{"book_id": 1, "kind": "PAIE", "fy_start": d("2020-01-01"), "fy_end": d("2020-01-10")}, {"book_id": 2, "kind": "DC", "fy_start": d("2020-01-01"), "fy_end": d("2020-01-02")}])
    staff = [("1", "2020-01-03", "2020-01-05"), ("1", "2020-01-04", "2020-01-08"), ("2", None, "2020-01-01"), ("3", "2020-01-10", None), ("4", "2019-01-01", "2019-12-31")]
    employees = table(spark, "employees", [{"seq": k, "book_id": 1, "employee_id": e, "birth_name": "X", "entry1": a and d(a), "exit1": b and d(b)} for k, (e, a, b) in enumerate(staff)])
    fields = table(spark, "employee_fields", [{"book_id": 1, "employee_id": e, "external_id": "1"} for e in "1234"])
    found = {r.day.day: r.headcount for r in payroll.headcount_by_day(employees, fields, books).collect()}
    assert found == {1: 1, 2: 0, 3: 1, 4: 1, 5: 1, 6: 1, 7: 1, 8: 1, 9: 0, 10: 1}


def test_leave_balances_are_carried(spark):
    def slip(employee: str, month: int, due: str, accrued: str, booked: str) -> dict:
        zero = m("0.0000")
        return {
            "book_id": 1, "employee_id": employee, "period": d(f"2020-{month:02}-01"), "days_accrued": m(accrued), "days_booked": m(booked),
            "open_days_due": m(due), "open_days_taken": zero, "open_prior_days_due": m("1.0000"), "open_prior_days_taken": zero,
        }

    rows = [
        slip("A", 1, "4.0000", "2.0000", "0.0000"), slip("A", 2, "6.0000", "2.0000", "1.0000"), slip("A", 4, "9.0000", "2.0000", "0.0000"), slip("A", 5, "11.0000", "0.0000", "0.0000"),
        slip("B", 1, "4.0000", "2.0000", "0.0000"), slip("B", 1, "5.0000", "2.0000", "0.0000"), slip("B", 2, "50.0000", "2.0000", "0.0000"),
    ]
    payslips = table(spark, "payslips", rows + rows[:2])
    assert [tuple(map(str, r))[1:] for r in payroll.leave_carry_over(payslips).collect()] == [("A", "2020-04-01", "10.0000", "8.0000", "8.0000")]
    assert [r.employee_id for r in payroll.conflicting_payslips(payslips).collect()] == ["B"]


def test_ledger_faults_are_listed(spark):
    same = {"folio_line": 10}
    entries = [
        line(1, "60100000", "2020-03-01", "10.00", "0.00", voucher="A", **same), line(2, "60100000", "2020-03-01", "10.00", "0.00", line_type="A", **same),
        line(3, "40100000", "2020-03-01", "0.00", "10.00", voucher="A", **same), line(4, "40100000", "2020-03-01", "0.00", "9.00", line_type="T", **same),
        line(5, "60100000", "2020-03-02", "7.00", "0.00", **same), line(6, "40100000", "2020-03-02", "0.00", "5.00", voucher="", **same),
        line(7, "80100000", "2020-03-03", "1.00", "1.00", **same), line(8, "", "2020-03-03", "0.00", "0.00", **same), line(10, "", "2020-03-03", "0.00", "0.00", line_type="A", **same),
    ]
    chart = table(spark, "accounts", [{"book_id": 1, "account": a} for a in ("60100000", "40100000", "")])
    found = audit.audit_ledgers(table(spark, "entries", entries + entries[4:5]), chart)
    assert sorted(tuple(r)[1:] for r in found.collect()) == [
        (4, "stray_companion", None), (5, "unbalanced", m("2.00")), (7, "invalid_account", None), (7, "unknown_account", None), (8, "invalid_account", None), (10, "stray_companion", None),
    ]


def test_audit_reads_the_accounting_lines_once(spark):
    tables = Tables(spark, sf_dir("sf0.01"))
    found = audit.audit_ledgers(tables.entries, tables.accounts)
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("ReusedExchange") >= 2 and "CartesianProduct" not in plan


def test_leave_provision_is_booked_from_the_last_month(spark):
    def slip(book_id: int, month: str, base: str, **more) -> dict:
        fields = [f.name for f in TABLES["payslips"].fields if f.name not in ("book_id", "period", "employee_id")]
        return dict.fromkeys(fields, m("0.0000")) | {"book_id": book_id, "period": d(month), "employee_id": "1", "leave_base": m(base)} | more

    books = table(spark, "books", [
        {"book_id": b, "kind": k, "company_code": c, "fy_end": d("2020-06-30")} for b, k, c in [(1, "DC", "A"), (2, "PAIE", "A"), (3, "PAIE", "A"), (4, "DC", "B"), (5, "PAIE", "B"), (6, "DC", "C")]
    ])
    rows = [slip(2, "2020-05-01", "900.0000"), slip(2, "2020-06-01", "100.0500"), slip(2, "2020-07-01", "900.0000"), slip(3, "2020-04-01", "20.0000")]
    rows += [slip(2, "2020-06-01", "70.0000", employee_id="2", open_amount_taken=None), slip(5, "2020-06-01", "0.0000", open_provision=m("-3.0000"))]
    found = year_end.book_leave_provision(table(spark, "payslips", rows + rows[1:2]), books)
    # 10.005 + 2 is rounded to the even cent.
    assert sorted((r.book_id, r.account, r.debit, r.credit) for r in found.collect()) == [
        (1, "42820000", m("0.00"), m("12.00")), (1, "64120000", m("12.00"), m("0.00")), (4, "42820000", m("3.00"), m("0.00")), (4, "64120000", m("0.00"), m("3.00")),
    ]
    assert [r.employee_id for r in year_end.unvalued_payslips(table(spark, "payslips", rows)).collect()] == ["2"]
