"""Settings, lookups and simple totals on small made-up books, with every expected
row written out."""

from __future__ import annotations

from tables import d, m, table

from ledgerspark.operators import balances, books, payroll, posting

NONE = d("1899-12-30")


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


def some_books(spark):
    return table(spark, "books", [
        {"book_id": 1, "company_code": "ACME", "kind": "DC", "company_name": "Acme", "fy_start": d("2020-01-01"), "fy_end": d("2020-12-31"), "validated_through": NONE,
         "closed_through": d("2020-02-29"), "supplier_control": "", "customer_control": "41110000", "class0_role": "C", "exit_date": NONE},
        {"book_id": 2, "company_code": "ACME", "kind": "DA2020", "company_name": "Acme", "fy_start": d("2020-01-01"), "fy_end": d("2020-12-31"), "class0_role": "F"},
        {"book_id": 3, "company_code": "Bé", "kind": "PAIE", "company_name": "B", "fy_start": d("2020-01-01"), "fy_end": d("2020-12-31"), "pay_period": NONE},
        {"book_id": 4, "company_code": "C", "kind": "GI", "company_name": "C", "fy_start": d("2020-01-01"), "fy_end": d("2020-12-31"), "pay_period": d("2020-05-01")},
        {"book_id": 5, "company_code": "D", "kind": "DC", "company_name": "D", "fy_start": d("2020-01-01"), "fy_end": d("2020-12-31")},
    ])


def line(book_id: int, entry_id: int, account: str = "60100000", debit: str = "0.00", credit: str = "0.00", **more) -> dict:
    return {
        "book_id": book_id, "entry_id": entry_id, "account": account, "journal": "AC", "folio": 0, "folio_line": 10 * entry_id, "period": d("2020-05-01"), "day": 3,
        "debit": m(debit), "credit": m(credit), "line_type": "E", "voucher": "F1",
    } | more


def ledger(spark):
    lines = [
        line(1, 1, debit="10.00", document_ref="a.b.pdf"), line(1, 2, debit="10.00", line_type="A", voucher=None), line(1, 4, credit="3.00", document_ref="a.pdf"),
        line(1, 5, debit="1.00", voucher=None, period=d("2021-02-01"), document_ref="plain"), line(1, 6, "0X", debit="2.00", journal="AN", folio=3),
        line(1, 7, "9Y", credit="4.00", journal="AN", folio=4), line(1, 8, "70000000", credit="5.00", journal="AN"), line(4, 3, "1", debit="7.00", journal=None),
    ]
    return table(spark, "entries", lines + lines[:1])


def test_book_settings_and_selection(spark):
    found = {r.book_id: r for r in books.book_settings(some_books(spark)).collect()}
    assert tuple(found[1]) == (1, "Acme", d("2020-01-01"), d("2020-12-31"), None, d("2020-02-29"), None, "", "41110000", "9", "0")
    assert tuple(found[2])[6:] == (None, "40100000", "41100000", "0", "9") and len(found) == 5
    asked = spark.createDataFrame([(c, k) for c in ("acme", "bé", "d") for k in ("DC", "DA", "PAIE", "GI")], "requested_code string, requested_kind string")
    # Stored codes aren't changed, so upper-cased 'bé' doesn't find 'Bé'.
    assert rows(books.select_books(some_books(spark), asked)) == [("acme", "DA", 2, "DA2020"), ("acme", "DC", 1, "DC"), ("d", "DC", 5, "DC")]
    assert rows(books.payroll_settings(some_books(spark))) == [(3, "B", None)]


def test_chart_and_journals(spark):
    accounts = table(spark, "accounts", [{"book_id": 1, "account": "0X", "account_label": " Bob ", "entry_count": 4, "next_letter": "AC", "debit": m("1.00")}])
    assert rows(books.chart_of_accounts(accounts)) == [(1, "0X", " Bob ", 4, "AC")]
    assert rows(books.journal_codes(ledger(spark))) == [(1, "AC"), (1, "AN")]


def test_default_cost_centres(spark):
    rules = table(spark, "cost_centre_rules", [
        {"seq": 1, "book_id": 1, "account": "6", "centre": "new"}, {"seq": 9, "book_id": 1, "account": "6", "centre": "019 "},
        {"seq": 3, "book_id": 1, "account": "7", "centre": "x"}, {"seq": 4, "book_id": 1, "account": "7", "centre": ""}, {"seq": 5, "book_id": 2, "account": "6", "centre": "b"},
    ])
    assert rows(books.default_cost_centres(rules)) == [(1, "6", "019 "), (1, "7", ""), (2, "6", "b")]
    batch = table(spark, "postings", [{"seq": k, "book_id": 1, "account": a, "centre": c} for k, (a, c) in enumerate([("6", None), ("6", ""), ("6", " "), ("7", None), ("8", None), ("6", "own")])])
    assert [r.centre for r in posting.apply_cost_centres(batch, rules).orderBy("seq").collect()] == ["019 ", "019 ", " ", "", "", "own"]


def test_account_totals_and_vouchers(spark):
    accounts = table(spark, "accounts", [{"book_id": 1, "account": a, "account_label": a.lower()} for a in ("60100000", "0X", "unused")])
    assert rows(balances.account_totals(accounts, ledger(spark))) == [(1, "0X", m("2.00"), m("0.00")), (1, "60100000", m("11.00"), m("3.00")), (1, "unused", None, None)]
    vouchers = balances.voucher_balances(ledger(spark), accounts)
    may, later = d("2020-05-01"), d("2021-02-01")
    assert rows(vouchers.filter("journal = 'AC'")) == [(1, "AC", "F1", "60100000", may, "60100000", m("7.00")), (1, "AC", None, "60100000", later, "60100000", m("1.00"))]
    assert rows(vouchers.filter("journal IS NULL")) == [(4, None, "F1", "1", may, None, m("7.00"))]
    nested = {(r.journal, r.account): (r.account_label, [tuple(v) for v in r.vouchers]) for r in balances.journal_by_account(vouchers).collect()}
    assert nested["AC", "60100000"] == ("60100000", [(None, later, m("1.00")), ("F1", may, m("7.00"))]) and len(nested) == 5


def test_last_ids_lines_and_dates(spark):
    assert rows(balances.last_entry_id(ledger(spark), some_books(spark))) == [(1, 8), (4, 3), (5, 0)]
    batch = table(spark, "postings", [{"seq": k, "book_id": 1, "journal": j, "entry_date": d(day)} for k, (j, day) in enumerate([("AC", "2020-05-31"), ("AC", "2020-05-01"), ("ac", "2020-05-01"), ("AC", "2020-06-01")])])
    may, june = d("2020-05-01"), d("2020-06-01")
    assert rows(balances.last_folio_line(balances.posting_months(batch), ledger(spark))) == [(1, "AC", may, 40), (1, "AC", june, 0), (1, "ac", may, 0)]
    assert rows(balances.ledger_date_span(ledger(spark), some_books(spark))) == [(1, d("2020-01-01"), d("2021-02-28")), (5, d("2020-01-01"), d("2020-12-31"))]
    assert rows(balances.document_stems(ledger(spark))) == [(1, "a.b.pdf", "a"), (1, "a.pdf", "a"), (1, "plain", "plain")]
    assert [(r.book_id, r.entry_id, r.account, r.credit) for r in balances.latest_entry(ledger(spark)).orderBy("book_id").collect()] == [(1, 8, "70000000", m("5.00")), (4, 3, "1", m("0.00"))]


def test_employee_ids(spark):
    employees = table(spark, "employees", [{"seq": k, "book_id": 1, "employee_id": e, "birth_name": "X"} for k, e in enumerate(["    42", "00007", " 8", "9", "10"])])
    fields = table(spark, "employee_fields", [{"book_id": 1, "employee_id": e, "external_id": x} for e, x in [("    42", "12"), ("00007", ""), ("9", "000012"), ("10", "1234567"), ("8", "5")]])
    assert rows(payroll.employee_id_map(employees, fields)) == [(1, "000007", "00007"), (1, "000008", "8"), (1, "000012", "9"), (1, "1234567", "10")]


def test_work_stoppages(spark):
    events = [("4 2", "01", "2020-06-01"), ("42", "02", "2020-07-01"), ("42", "02", "2020-07-01"), ("42", "01", "2020-05-31"), ("7", "03", None)]
    stoppages = table(spark, "stoppages", [{"book_id": 1, "employee_id": e, "reason": r, "start_date": s and d(s)} for e, r, s in events])
    june, july = d("2020-06-01"), d("2020-07-01")
    assert rows(payroll.work_stoppages(stoppages)) == [(1, "42", "01", june), (1, "42", "02", july), (1, "42", "02", july)]
    assert rows(payroll.stoppages_by_employee(stoppages)) == [(1, "42", [june, july, july])]


def test_present_employees_once(spark):
    pay = table(spark, "books", [{"book_id": 1, "kind": "PAIE", "pay_period": d("2020-05-01")}])
    staff = [("1", "2020-05-01", None), ("1", "2020-05-01", None), ("2", "2020-05-02", None), ("3", None, "2020-05-01"), ("4", None, "2020-04-30")]
    employees = table(spark, "employees", [{"seq": k, "book_id": 1, "employee_id": e, "birth_name": "X", "entry1": a and d(a), "exit1": b and d(b)} for k, (e, a, b) in enumerate(staff)])
    fields = table(spark, "employee_fields", [{"book_id": 1, "employee_id": e, "external_id": "9"} for e in "1234"])
    found = payroll.distinct_present(employees, fields, pay)
    assert [r.employee_id for r in found.orderBy("employee_id").collect()] == ["000001", "000003"]
    assert payroll.employees_present(employees, fields, pay).count() == 3
