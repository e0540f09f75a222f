"""Matching, balances over time and the trial balance on rows worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from tables import d, m, table
from test_year_end import book, line

from ledgerspark.operators import balance_history, open_items, year_end


def test_payments_settle_charges_in_turn(spark):
    rows = [
        line(1, "9A", "2020-03-01", "100.00", "0.00"),
        line(2, "9A", "2020-02-01", "50.00", "0.00", simple_due_date=d("2020-04-01")),
        line(3, "9A", "2020-05-01", "0.00", "30.00"), line(4, "9A", "2020-04-01", "0.00", "90.00"), line(5, "9A", "2020-06-01", "0.00", "40.00"),
        line(6, "0B", "2020-03-01", "0.00", "10.00"), line(7, "0B", "2020-03-02", "10.00", "0.00"), line(8, "0B", "2020-03-03", "5.00", "5.00"),
        line(9, "9C", "2020-03-01", "10.00", "0.00"), line(10, "60100000", "2020-03-01", "10.00", "0.00"), line(11, "9A", "2021-01-01", "0.00", "9.00"),
    ]
    accounts = table(spark, "accounts", [{"book_id": 1, "account": "9A", "next_letter": "AZ"}, {"book_id": 1, "account": "0B", "next_letter": "a1"}, {"book_id": 1, "account": "9C", "next_letter": "B"}])
    matches = open_items.match_open_items(table(spark, "entries", rows + rows[:2]), book(spark), accounts)
    assert sorted(tuple(r)[1:] for r in matches.collect()) == [
        ("0B", "AA", 6, 7, m("10.00")),
        ("9A", "AZ", 1, 4, m("90.00")), ("9A", "BA", 1, 3, m("10.00")), ("9A", "BB", 2, 3, m("20.00")), ("9A", "BC", 2, 5, m("30.00")),
    ]
    chart = open_items.chart_after_matching(accounts, matches)
    assert {r.account: r.next_letter for r in chart.collect()} == {"9A": "BD", "0B": "AB", "9C": "B"}


def test_letters_follow_each_other(spark):
    letters = ["A", "Z", "AA", "AZ", "BA", "ZZ", "AAA", "AAB", "ZZZZ"]
    found = spark.createDataFrame([(x,) for x in letters], "letter string").select("letter", open_items.letter_number(F.col("letter")).alias("n"))
    rows = found.select("letter", "n", open_items.letter_at(F.col("n")).alias("again"), open_items.letter_at(F.col("n") + 1).alias("next")).collect()
    assert all(r.letter == r.again for r in rows)
    assert [r.next for r in rows] == ["B", "AA", "AB", "BA", "BB", "AAA", "AAB", "AAC", "AAAAA"]


def test_balances_last_until_the_next_change(spark):
    rows = [
        line(1, "1", "2019-12-31", "5.00", "0.00"), line(2, "1", "2020-01-31", "1.00", "0.00"), line(3, "1", "2020-02-01", "0.00", "6.00"),
        line(4, "2", "2020-03-01", "7.00", "0.00"), line(5, "3", "2020-06-02", "1.00", "0.00"),
    ]
    entries = table(spark, "entries", rows + rows[:1])
    dates = [d("2020-06-01"), d("2020-01-31"), d("2020-02-01"), d("2020-01-31")]
    found = {(r.account, str(r.date)): str(r.balance) for r in balance_history.balances_at_dates(entries, book(spark), dates).collect()}
    assert found == {
        ("1", "2020-01-31"): "6.00", ("1", "2020-02-01"): "0.00", ("1", "2020-06-01"): "0.00", ("2", "2020-06-01"): "7.00",
    }
    one = balance_history.balances_at_dates(entries, book(spark), dates[:1]).collect()
    assert {r.account: str(r.balance) for r in one} == {"1": "0.00", "2": "7.00"}
    assert balance_history.balances_at_dates(entries, book(spark), []).isEmpty()
    assert balance_history.balances_at_dates(entries, book(spark)).filter("account = '1'").count() == 12


def test_trial_balance_adds_up_level_by_level(spark):
    rows = [
        line(1, "51200000", "2020-01-01", "100.00", "0.00", journal="AN"), line(2, "9A", "2020-01-01", "20.00", "0.00", journal="AN"),
        line(3, "9B", "2020-02-01", "0.00", "5.00"), line(4, "51", "2020-02-01", "5.00", "0.00"), line(5, "9A", "2021-02-01", "1.00", "0.00"),
    ]
    accounts = table(spark, "accounts", [{"book_id": 1, "account": "41100000", "account_label": "Customers"}])
    found = {(r.level, r.account): (r.label, *map(str, tuple(r)[4:])) for r in year_end.trial_balance(table(spark, "entries", rows), book(spark), accounts).collect()}
    assert found[4, "41100000"] == ("Customers", "20.00", "0.00", "5.00", "15.00")
    assert found[1, "4"] == found[3, "411"] == ("", "20.00", "0.00", "5.00", "15.00")
    assert found[2, "51"] == ("", "100.00", "5.00", "0.00", "105.00")
    assert found[3, "51"] == ("", "0.00", "5.00", "0.00", "5.00") and len(found) == 2 + 2 + 3 + 3
