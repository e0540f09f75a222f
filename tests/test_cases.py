"""Small cases with results derived by hand from the rules: posting and the
summaries, the leave provision, employment dates and audit cycles."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from ledgerspark.operators import balances, payroll, posting
from tables import d, m, table

NO_DATE = d("1899-12-30")


def _book(spark, **extra):
    row = dict(
        book_id=1, company_code="ACME", kind="DC", company_name="Acme", fy_start=d("2019-01-01"),
        fy_end=d("2019-12-31"), validated_through=NO_DATE, closed_through=d("2018-12-31"),
        supplier_control="40100000", customer_control="41100000", class0_role="F", exit_date=NO_DATE,
    )
    row.update(extra)
    return table(spark, "books", [row])


# The six postings of two vouchers (journal AC, folio 0, 22 May 2019).
POSTINGS = [
    dict(seq=1, account="0PREV", credit="639.30", voucher="PIECE1", due_date=d("2019-05-31")),
    dict(seq=2, account="48861109", debit="532.75", voucher="PIECE1"),
    dict(seq=3, account="44566000", debit="106.55", voucher="PIECE1"),
    dict(seq=4, account="0HK", credit="7.26", voucher="PIECE2"),
    dict(seq=5, account="60630000", debit="6.05", voucher="PIECE2", centre="019"),
    dict(seq=6, account="44566000", debit="1.21", voucher="PIECE2"),
]


def _postings(spark):
    rows = []
    for p in POSTINGS:
        rows.append(
            dict(
                seq=p["seq"], book_id=1, account=p["account"], journal="AC", folio=0, entry_date=d("2019-05-22"),
                label="Test", debit=m(p.get("debit", "0")), credit=m(p.get("credit", "0")),
                voucher=p["voucher"], centre=p.get("centre"), due_date=p.get("due_date"),
            )
        )
    return table(spark, "postings", rows)


def _posted(spark):
    books = _book(spark)
    empty_entries = table(spark, "entries", [])
    empty_accounts = table(spark, "accounts", [])
    rules = table(spark, "cost_centre_rules", [])
    result = posting.post_entries(_postings(spark), books, empty_entries, empty_accounts, rules)
    lines = posting.ledger_rows(result.lines, None)
    return books, lines, result


def test_posting_two_vouchers(spark):
    _, lines, result = _posted(spark)
    got = [
        (r.entry_id, r.line_type, r.folio_line, r.account, r.debit, r.credit, r.voucher)
        for r in lines.orderBy("entry_id").collect()
    ]
    z = Decimal("0.00")
    assert got == [
        (1, "E", 10, "0PREV", z, m("639.30"), "PIECE1"),
        (2, "T", 10, "0PREV", z, m("639.30"), None),
        (3, "E", 20, "48861109", m("532.75"), z, "PIECE1"),
        (4, "E", 30, "44566000", m("106.55"), z, "PIECE1"),
        (5, "E", 40, "0HK", z, m("7.26"), "PIECE2"),
        (6, "E", 50, "60630000", m("6.05"), z, "PIECE2"),
        (7, "A", 50, "60630000", m("6.05"), z, None),
        (8, "E", 60, "44566000", m("1.21"), z, "PIECE2"),
    ]
    by_id = {r.entry_id: r for r in lines.collect()}
    assert by_id[1].simple_due_date == d("2019-05-31") and by_id[1].due_date is None
    assert by_id[2].due_date == d("2019-05-31") and by_id[2].simple_due_date is None
    assert by_id[6].simple_centre == "019" and by_id[7].centre == "019"
    assert by_id[7].split_amount == m("6.05") and by_id[2].split_amount == m("639.30")
    assert result.rejected.count() == 0
    created = {r.account: (r.account_type, r.control_account) for r in result.created_accounts.collect()}
    assert created["0PREV"] == ("F", "40100000") and created["60630000"][0] == "G"


def test_posting_refuses_closed_months_without_using_ids(spark):
    books = _book(spark, closed_through=d("2019-05-31"))
    postings = _postings(spark).withColumn(
        "entry_date", F.when(F.col("seq") <= 3, F.lit(d("2019-05-22"))).otherwise(F.lit(d("2019-06-01")))
    )
    result = posting.post_entries(
        postings, books, table(spark, "entries", []), table(spark, "accounts", []), table(spark, "cost_centre_rules", [])
    )
    assert sorted(r.seq for r in result.rejected.collect()) == [1, 2, 3]
    # seq 4 (one line), 5 (with its centre line) and 6: four ids from 1.
    assert sorted(r.entry_id for r in result.lines.collect()) == [1, 2, 3, 4]


LEAVE_SHARED = dict(
    leave_base="2000", open_prior_provision="2500", open_prior_amount_taken="1000", open_provision="400",
    open_days_due="5", open_days_taken="0", open_amount_taken="0", days_accrued="2.5", day_rate="100",
)
LEAVE_CASES = {
    # case: (prior days due, prior days taken, days booked) -> expected
    "fits": (("25", "10", "3"), dict(prior_days_left=12, prior_amount_taken=1300, prior_provision_left=1400,
                                     days_taken=0, amount_taken=0, total_provision=2000)),
    "spills": (("25", "23", "5"), dict(prior_days_left=0, prior_amount_taken=1200, prior_provision_left=1400,
                                       days_taken=3, amount_taken=100, total_provision=1900)),
    "no prior": (("0", "0", "2"), dict(prior_days_left=0, prior_amount_taken=1000, prior_provision_left=0,
                                       days_taken=2, amount_taken=100, total_provision=500)),
    "overdrawn": (("25", "27", "0"), dict(prior_days_left=0, prior_amount_taken=1000, prior_provision_left=1400,
                                          days_taken=2, amount_taken=100, total_provision=1900)),
}


def test_leave_provision_cases(spark):
    rows = []
    for i, (case, ((due, taken, booked), _)) in enumerate(LEAVE_CASES.items()):
        row = {k: m(v) for k, v in LEAVE_SHARED.items()}
        row.update(
            book_id=1, period=d("2020-06-01"), employee_id=str(i), open_prior_days_due=m(due),
            open_prior_days_taken=m(taken), days_booked=m(booked),
        )
        rows.append(row)
    payslips = table(spark, "payslips", rows)
    named = payroll.named_payslips(payslips, table(spark, "employees", []))
    got = {r.employee_id: r for r in payroll.leave_provision(named).collect()}
    for i, (case, (_, expected)) in enumerate(LEAVE_CASES.items()):
        r = got[str(i)]
        assert r.days_due == Decimal("7.5") and r.provision == 600, case
        for k, v in expected.items():
            assert getattr(r, k) == v, (case, k, getattr(r, k), v)


EMPLOYMENT = [
    # entry1, exit1, entry2, exit2, roster entry, roster exit, listing exit, present in June 2019
    ("2018-01-01", None, None, None, "2018-01-01", None, None, True),
    ("2018-01-01", "2019-03-31", None, None, "2018-01-01", "2019-03-31", None, False),
    ("2018-01-01", "2018-06-30", "2019-02-01", None, "2019-02-01", None, None, True),
    ("2018-01-01", "2018-06-30", "2019-02-01", "2019-06-01", "2019-02-01", "2019-06-01", "2019-06-01", True),
    ("2019-06-15", None, None, None, "2019-06-15", None, None, False),
    (None, None, None, None, None, None, None, True),
]


def _opt(x):
    return d(x) if x else NO_DATE


def test_employment_dates(spark):
    employees = table(
        spark,
        "employees",
        [
            dict(seq=i, book_id=9, employee_id=f"  {i}", birth_name=f"N{i}", first_name="P",
                 entry1=_opt(c[0]), exit1=_opt(c[1]), entry2=_opt(c[2]), exit2=_opt(c[3]))
            for i, c in enumerate(EMPLOYMENT)
        ],
    )
    fields = table(spark, "employee_fields", [dict(book_id=9, employee_id=f"  {i}") for i in range(len(EMPLOYMENT))])
    books = _book(spark, book_id=9, kind="PAIE", pay_period=d("2019-06-01"))
    roster = {r.employee_id: r for r in payroll.employee_roster(employees, fields).collect()}
    listing = {r.employee_id: r for r in payroll.employee_listing(employees, fields).collect()}
    present = {r.employee_id for r in payroll.employees_present(employees, fields, books).collect()}
    for i, c in enumerate(EMPLOYMENT):
        r = roster[f"{i:06d}"]
        assert r.entry_date == (d(c[4]) if c[4] else None), i
        assert r.exit_date == (d(c[5]) if c[5] else None), i
        assert listing[f"  {i}"].exit_date == (d(c[6]) if c[6] else None), i
        assert (f"{i:06d}" in present) == c[7], i


CYCLES = [
    ("A", "F"), ("B", "C"), ("D", "610 : 626;628 : 629;650 : 652;656 : 659"), ("E", "70 : 70"),
    ("G", "625 : 625;44 : 44;512"), ("H", ""),
]
CYCLE_CASES = {
    # account: (default, corrected)
    "0NEWTON": ("A", "A"), "9NEWTON": ("B", "B"), "61000000": ("D", "D"), "62699999": (None, "D"),
    "62700000": (None, None), "62510000": ("G", "G"), "70600000": (None, "E"), "4456": ("G", "G"),
    "512": (None, None),
}


def _review_tables(spark):
    cycles = table(
        spark, "cycles",
        [dict(seq=i, book_id=1, cycle=c, cycle_label=f"Cycle {c}", last_attachment=4, account_list=lst)
         for i, (c, lst) in enumerate(CYCLES)],
    )
    accounts = table(
        spark, "accounts",
        [dict(book_id=1, account=a, account_type="G", control_account="", debit=m("0"), credit=m("0"),
              debit_after_year=m("0"), credit_after_year=m("0"), entry_count=0) for a in CYCLE_CASES],
    )
    return cycles, accounts


def test_posting_options_both_companions_and_invalid_accounts(spark):
    books = _book(spark)
    rows = [
        dict(seq=1, book_id=1, account="60630000", journal="AC", folio=0, entry_date=d("2019-05-22"), label="x",
             debit=m("5.00"), credit=m("0"), voucher="V", centre="019", due_date=d("2019-06-30")),
        dict(seq=2, book_id=1, account=" 6063", journal="AC", folio=0, entry_date=d("2019-05-22"), label="x",
             debit=m("1.00"), credit=m("0"), voucher="V"),
        dict(seq=3, book_id=1, account="44566000", journal="AC", folio=0, entry_date=d("2019-05-22"), label="x",
             debit=m("0"), credit=m("6.00"), voucher="V"),
    ]
    postings = table(spark, "postings", rows)
    empty = (table(spark, "entries", []), table(spark, "accounts", []), table(spark, "cost_centre_rules", []))
    default = posting.post_entries(postings, books, *empty)
    assert sorted((r.entry_id, r.line_type) for r in default.lines.collect()) == [
        (1, "E"), (2, "A"), (3, "E"), (4, "E")
    ]
    assert [r.account for r in default.refused_accounts.collect()] == [" 6063"]
    both = posting.post_entries(postings, books, *empty, both_companions=True, reject_invalid_accounts=True)
    got = sorted((r.entry_id, r.line_type, r.folio_line, r.seq) for r in both.lines.collect())
    assert got == [(1, "E", 10, 1), (2, "A", 10, 1), (3, "T", 10, 1), (4, "E", 20, 3)]
    assert [(r.seq, r.reason) for r in both.rejected.collect()] == [(2, posting.INVALID_ACCOUNT)]
