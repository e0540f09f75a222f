"""Account balances at any dates, from one sum over the ledger.

Each book has a list of dates. A line counts from the first of them on or after its
own date; an array of the book, indexed by day, tells which one that is. So lines are
summed per account and date without comparing them with dates, and balances are
running totals over a few rows per account.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions import to_money
from ledgerspark.operators.books import book_settings
from ledgerspark.operators.year_end import dated_lines


def month_ends(entries: DataFrame, books: DataFrame) -> DataFrame:
    """(book_id, dates): the month ends of each book's fiscal year and of any later
    months that its ledger has lines in."""
    latest = entries.groupBy("book_id").agg(F.last_day(F.max("period")).alias("latest"))
    years = book_settings(books).select("book_id", "fy_start", "fy_end").join(latest, "book_id", "left")
    last = F.greatest("fy_end", "latest")
    months = F.sequence(F.trunc("fy_start", "MM"), last, F.expr("INTERVAL 1 MONTH"))
    ends = F.filter(F.transform(months, F.last_day), lambda end: end <= last)
    return years.filter(F.col("fy_start") <= last).select("book_id", ends.alias("dates")).filter(F.size("dates") > 0)


def balances_at_dates(
    entries: DataFrame, books: DataFrame, dates: Sequence[dt.date] | None = None, deduplicated: bool = False
) -> DataFrame:
    """Balance (debit less credit) of every account at each of ``dates``, by default
    at every month end of its book's ledger, with all lines up to that date.

    An account has rows from its first line on, also where its balance is 0.
    """
    if dates is None:
        asked = month_ends(entries, books)
    else:
        given = sorted(set(dates))
        asked = books.select("book_id", F.array(*[F.lit(d) for d in given]).alias("dates")).filter(F.lit(bool(given)))
    # Places in `dates` by day: each one repeated for the days since the date before it.
    later = F.transform(F.slice("dates", 2, F.size("dates")), lambda d, i: F.array_repeat(i + 1, F.datediff(d, F.get("dates", i))))
    asked = asked.withColumn("places", F.concat(F.array(F.lit(0)), F.flatten(later)))

    daily = dated_lines(entries, [], deduplicated).groupBy("book_id", "account", "entry_date").agg(F.sum(F.col("debit") - F.col("credit")).alias("change"))
    day = F.greatest(F.datediff("entry_date", F.get("dates", F.lit(0))), F.lit(0))
    changes = (
        daily.join(asked, "book_id")
        .select("book_id", "account", F.get("places", day).alias("place"), F.size("dates").alias("asked"), "change")
        .filter(F.col("place").isNotNull())
        .groupBy("book_id", "account", "asked", "place")
        .agg(F.sum("change").alias("change"))
    )
    order = Window.partitionBy("book_id", "account").orderBy("place")
    until = F.coalesce(F.lead("place").over(order), F.col("asked")) - 1
    lasting = changes.select("book_id", "account", F.sum("change").over(order).alias("balance"), F.sequence("place", until).alias("span"))
    return lasting.join(asked.select("book_id", "dates"), "book_id").select(
        "book_id", "account", F.explode(F.transform("span", lambda i: F.get("dates", i))).alias("date"), to_money("balance").alias("balance")
    )
