"""Matching payments with the invoices they settle.

An account's charges, laid end to end in the order they fall due, and its payments,
laid end to end in the order they were made, cover the same stretch of money. Where a
charge and a payment overlap, the payment settles that part of the charge. Every
overlap begins where one of the two begins, so each beginning only needs the charge
and the payment it falls into: no pair that doesn't overlap is ever formed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions import to_money
from ledgerspark.operators.numbering import latest_values, rows_before
from ledgerspark.operators.posting import NEW_ACCOUNT_NEXT_LETTER
from ledgerspark.operators.year_end import party_lines

# Letters that a matching letter may have; with them all it stays a 64-bit number.
MOST_LETTERS = 12


def letter_number(letter: Column) -> Column:
    """Place of a matching letter in the order A, B ... Z, AA, AB ...; anything but
    letters A to Z counts as a new account's first letter."""
    valid = F.when(letter.rlike(f"^[A-Z]{{1,{MOST_LETTERS}}}$"), letter).otherwise(NEW_ACCOUNT_NEXT_LETTER)
    return F.aggregate(F.split(valid, ""), F.lit(0).cast("bigint"), lambda n, c: F.when(c == "", n).otherwise(n * 26 + F.ascii(c) - 64))


def letter_at(number: Column) -> Column:
    """The matching letter at a place; the reverse of ``letter_number``."""
    start = F.struct(number.cast("bigint").alias("left"), F.lit("").alias("letter"))

    def one_more(found: Column, _: Column) -> Column:
        left = found["left"] - 1
        longer = F.struct(
            F.floor(left / 26).cast("bigint").alias("left"), F.concat(F.char(F.lit(65) + left % 26), found["letter"]).alias("letter")
        )
        return F.when(found["left"] > 0, longer).otherwise(found)

    return F.aggregate(F.sequence(F.lit(1), F.lit(MOST_LETTERS + 1)), start, one_more, lambda found: found["letter"])


def next_letters(accounts: DataFrame) -> DataFrame:
    """(book_id, account, first) place of each account's next matching letter."""
    return accounts.groupBy("book_id", "account").agg(letter_number(F.coalesce(F.max("next_letter"), F.lit(""))).alias("first"))


def match_open_items(entries: DataFrame, books: DataFrame, accounts: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Which payment settles how much of which charge, for every customer and
    supplier, with a letter for each match.

    An account's payments, oldest first, settle its charges by due date, each in
    full before the next. The matches take consecutive letters in that order, from
    the account's next letter in the chart on.
    """
    account = ["book_id", "account"]
    is_charge = F.col("amount") > 0
    items = party_lines(entries, books, deduplicated).filter(F.col("amount") != 0).select(
        *account,
        "entry_id",
        is_charge.alias("is_charge"),
        F.when(is_charge, F.col("due")).otherwise(F.col("entry_date")).alias("turn"),
        (F.abs("amount") * 100).cast("bigint").alias("cents"),
    )
    items = rows_before(items, [*account, "is_charge"], ["turn", "entry_id"], "begins", weight=F.col("cents"))
    item = F.struct((F.col("begins") + F.col("cents")).alias("ends"), "entry_id")
    met = latest_values(
        items.select(*account, "begins", "is_charge", F.when(F.col("is_charge"), item).alias("charge"), F.when(~F.col("is_charge"), item).alias("payment")),
        account, "begins", "is_charge", ["charge", "payment"],
    )
    settled = met.withColumn("cents", F.least("charge.ends", "payment.ends") - F.col("begins")).filter(
        F.col("charge").isNotNull() & F.col("payment").isNotNull() & (F.col("cents") > 0)
    )
    numbered = rows_before(settled, account, ["begins"], "before").join(next_letters(accounts), account, "left")
    first = F.coalesce("first", letter_number(F.lit(NEW_ACCOUNT_NEXT_LETTER)))
    return numbered.select(
        *account,
        letter_at(first + F.col("before")).alias("letter"),
        F.col("charge.entry_id").alias("charge_id"),
        F.col("payment.entry_id").alias("payment_id"),
        to_money(F.col("cents") / F.lit(100).cast("decimal(3,0)")).alias("amount"),
    )


def chart_after_matching(accounts: DataFrame, matches: DataFrame) -> DataFrame:
    """The chart with each account's next letter moved past those of ``matches``."""
    given = matches.groupBy("book_id", "account").agg(F.max(letter_number(F.col("letter"))).alias("_last"))
    moved = F.when(F.col("_last").isNotNull(), letter_at(F.col("_last") + 1)).otherwise(F.col("next_letter"))
    return accounts.join(given, ["book_id", "account"], "left").withColumn("next_letter", moved).select(*accounts.columns)
