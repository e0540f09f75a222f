"""What an auditor looks at: broken bookkeeping rules, items entered twice, and
unusual amounts."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.operators.books import book_settings
from ledgerspark.operators.ledger import CENTRE_LINE, DUE_DATE_LINE, accounting_lines, distinct_lines
from ledgerspark.operators.posting import VOUCHER_LENGTH
from ledgerspark.operators.year_end import dated_lines

LEDGER, BATCH = "ledger", "batch"
#: Classes that accounts of a ledger may begin with.
VALID_ACCOUNT = "^[0-79]"
#: Days that the dates of a repeated item may lie apart.
REPEATED_WITHIN = 7
#: Accounts with fewer lines have no usual range.
LEAST_LINES = 20
#: A quartile's rank is off by at most one in so many of an account's lines.
QUARTILE_ACCURACY = 1000


def party_items(entries: DataFrame, postings: DataFrame, books: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Ledger lines and incoming postings of customers and suppliers: book_id,
    source, id, account, debit, credit, date and voucher as compared."""
    voucher = F.lower(F.trim(F.substring(F.coalesce("voucher", F.lit("")), 1, VOUCHER_LENGTH))).alias("voucher")
    columns = ["account", "debit", "credit", F.col("entry_date").alias("date"), voucher]
    lines = dated_lines(entries, ["voucher"], deduplicated).select("book_id", F.lit(LEDGER).alias("source"), F.col("entry_id").alias("id"), *columns)
    items = lines.unionByName(postings.select("book_id", F.lit(BATCH).alias("source"), F.col("seq").alias("id"), *columns))
    prefixes = book_settings(books).select("book_id", "supplier_prefix", "customer_prefix")
    is_party = F.col("account").startswith(F.col("supplier_prefix")) | F.col("account").startswith(F.col("customer_prefix"))
    return items.join(prefixes, "book_id").filter(is_party).drop("supplier_prefix", "customer_prefix")


def _voucher_keys(voucher: Column) -> Column:
    """Keys that vouchers at most one character apart share: the voucher, what is
    left without one of its characters (``shorter``), and that with the place of the
    character, which stands for replacing it."""
    key = lambda text, shorter: F.struct(text.alias("key"), F.lit(shorter).alias("shorter"))
    places = F.filter(F.sequence(F.lit(1), F.lit(VOUCHER_LENGTH)), lambda i: i <= F.length(voucher))
    without = lambda i: F.concat(F.substring(voucher, F.lit(1), i - 1), F.substring(voucher, i + 1, F.lit(VOUCHER_LENGTH)))
    return F.concat(
        F.array(key(F.concat(F.lit("="), voucher), False)),
        F.array_distinct(F.transform(places, lambda i: key(F.concat(F.lit("="), without(i)), True))),
        F.transform(places, lambda i: key(F.concat(i.cast("string"), F.lit(":"), without(i)), False)),
    )


def find_repeated_invoices(entries: DataFrame, postings: DataFrame, books: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Customer and supplier items that repeat an earlier one: equal account and
    amounts, dates at most a week apart, and vouchers at most one character apart.
    The ledger comes before the incoming batch, then lower ids first; each item
    names the earliest it matches.

    Items are never compared in pairs. They meet under keys that near vouchers
    share, where each day keeps only its earliest item.
    """
    amounts = ["book_id", "account", "debit", "credit"]
    items = party_items(entries, postings, books, deduplicated)
    repeated = items.groupBy(*amounts).count().filter("count > 1").drop("count")
    rank = F.struct((F.col("source") == BATCH).alias("in_batch"), "id")
    keyed = (
        items.join(repeated, amounts, "left_semi")
        .select(*amounts, "date", rank.alias("item"), F.explode(_voucher_keys(F.col("voucher"))).alias("k"))
        .select(*amounts, "date", "item", "k.key", "k.shorter")
    )
    place = [*amounts, "key", "shorter", "date"]
    days = F.unix_date("date")
    near = Window.partitionBy(*amounts, "key").orderBy(days).rangeBetween(-REPEATED_WITHIN, REPEATED_WITHIN)
    whole, cut = (F.min(F.when(F.col("shorter") == s, F.col("earliest"))).over(near) for s in (False, True))
    firsts = keyed.groupBy(*place).agg(F.min("item").alias("earliest"))
    # Two vouchers that only agree without one character each aren't near under this key.
    firsts = firsts.select(*place, F.when(F.col("shorter"), whole).otherwise(F.least(whole, cut)).alias("first"))
    found = keyed.join(firsts, place).groupBy("book_id", "item").agg(F.min("first").alias("first")).filter(F.col("first") < F.col("item"))
    source = lambda item: F.when(F.col(f"{item}.in_batch"), BATCH).otherwise(LEDGER)
    return found.select(
        "book_id", source("item").alias("source"), F.col("item.id").alias("id"), source("first").alias("first_source"), F.col("first.id").alias("first_id")
    )


def _same(left: DataFrame, right: DataFrame, columns: list[str]) -> Column:
    """Whether `columns` are equal, nulls included. Unlike plain equality this adds no
    filter to either side, so that several joins can share one read of the ledger."""
    return reduce(and_, [left[c].eqNullSafe(right[c]) for c in columns])


def audit_ledgers(entries: DataFrame, accounts: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Entries and lines that break a bookkeeping rule, one row per fault.

    * ``unbalanced``: the lines of one journal, date and voucher don't balance; the
      lowest id stands for them, and ``difference`` is their debits less credits.
    * ``unknown_account``: the account isn't in the book's chart.
    * ``invalid_account``: the account is empty or begins with no valid class.
    * ``stray_companion``: a cost-centre or due-date line doesn't follow the
      accounting line that it repeats.
    """
    lines = accounting_lines(entries, ["account", "journal", "period", "day", "voucher", "folio_line", "debit", "credit"], deduplicated)
    fault = lambda name: F.lit(name).alias("fault")
    none = F.lit(None).cast("decimal(19,2)").alias("difference")

    date, voucher = F.date_add("period", F.col("day") - 1).alias("date"), F.coalesce("voucher", F.lit("")).alias("of_voucher")
    sums = lines.groupBy("book_id", "journal", date, voucher).agg(F.min("entry_id").alias("entry_id"), F.sum(F.col("debit") - F.col("credit")).alias("difference"))
    unbalanced = sums.filter("difference != 0").select("book_id", "entry_id", fault("unbalanced"), F.col("difference").cast("decimal(19,2)"))

    chart = accounts.select("book_id", "account").distinct().withColumn("known", F.lit(True))
    valid = F.coalesce(lines["account"], F.lit("")).rlike(VALID_ACCOUNT)
    faults = F.array_compact(F.array(F.when(F.col("known").isNull(), "unknown_account"), F.when(~valid, "invalid_account")))
    misplaced = lines.join(chart, _same(lines, chart, ["book_id", "account"]), "left").select(lines["book_id"], lines["entry_id"], F.explode(faults).alias("fault"), none)

    repeated = ["account", "folio_line", "debit", "credit"]
    companions = distinct_lines(entries.filter(F.col("line_type").isin(CENTRE_LINE, DUE_DATE_LINE)), repeated, deduplicated)
    parents = lines.select("book_id", (F.col("entry_id") + 1).alias("entry_id"), *repeated)
    stray = companions.join(parents, _same(companions, parents, ["book_id", "entry_id", *repeated]), "left_anti")
    return unbalanced.unionByName(misplaced).unionByName(stray.select("book_id", "entry_id", fault("stray_companion"), none))


def unusual_amounts(entries: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Lines whose amount lies far outside their account's usual range, with the
    range's ends ``low`` and ``high``.

    The range reaches from the lower quartile divided, to the upper one multiplied,
    by their ratio to the power 1.5. Quartiles come from sketches that are merged
    before the shuffle, so no account is gathered in one place; each may be any
    amount of the account within one in ``QUARTILE_ACCURACY`` lines of the exact one.
    """
    lines = dated_lines(entries, [], deduplicated).withColumn("amount", F.abs(F.col("debit") - F.col("credit")).cast("decimal(19,2)")).filter("amount > 0")
    quartiles = F.percentile_approx("amount", [0.25, 0.75], QUARTILE_ACCURACY)
    usual = lines.groupBy("book_id", "account").agg(F.count("*").alias("lines"), quartiles.alias("q")).filter(F.col("lines") >= LEAST_LINES)
    q1, q3 = (F.col("q")[i].cast("double") for i in (0, 1))
    spread = F.pow(q3 / q1, F.lit(1.5))
    usual = usual.select("book_id", "account", (q1 / spread).alias("low"), (q3 * spread).alias("high"))
    amount = F.col("amount").cast("double")
    return lines.join(usual, ["book_id", "account"]).filter((amount > F.col("high")) | (amount < F.col("low"))).select(
        "book_id", "entry_id", "account", "amount", "low", "high"
    )
