"""Account balances computed from the ledger, control-account rollups and
ledger lookups (last ids, date span, document references, classification)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions import first_char, month_start, no_date_to_null, to_money
from ledgerspark.operators.books import (
    CUSTOMER_PREFIX,
    DEFAULT_CUSTOMER_CONTROL,
    DEFAULT_SUPPLIER_CONTROL,
    LEDGER_KIND,
    SUPPLIER_PREFIX,
    book_settings,
    ledger_books,
)
from ledgerspark.operators.ledger import accounting_lines

BALANCE_MEASURES = ["debit", "credit", "debit_after_year", "credit_after_year", "entry_count"]
BALANCE_COLUMNS = ["book_id", "account"] + BALANCE_MEASURES


def _zero_money(c: str) -> F.Column:
    return to_money(F.coalesce(F.col(c), F.lit(0)))


def direct_balances(entries: DataFrame, books: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Per (book, account): total debit and credit, debit and credit of periods
    on or after the fiscal year end, and line count, over ``E`` lines.

    Lines are first reduced per (book, account, month); only those monthly
    rows meet the books table, so the join never sees individual lines.
    """
    monthly = (
        accounting_lines(entries, ["account", "period", "debit", "credit"], deduplicated)
        .groupBy("book_id", "account", "period")
        .agg(
            F.sum("debit").alias("d"),
            F.sum("credit").alias("c"),
            F.count(F.lit(1)).alias("n"),
        )
    )
    year_ends = books.select("book_id", no_date_to_null("fy_end").alias("fy_end"))
    after = F.col("period") >= F.col("fy_end")
    return (
        monthly.join(year_ends, "book_id", "left")
        .groupBy("book_id", "account")
        .agg(
            F.sum("d").alias("debit"),
            F.sum("c").alias("credit"),
            F.sum(F.when(after, F.col("d"))).alias("debit_after_year"),
            F.sum(F.when(after, F.col("c"))).alias("credit_after_year"),
            F.sum("n").alias("entry_count"),
        )
        .select(
            "book_id",
            "account",
            _zero_money("debit").alias("debit"),
            _zero_money("credit").alias("credit"),
            _zero_money("debit_after_year").alias("debit_after_year"),
            _zero_money("credit_after_year").alias("credit_after_year"),
            F.col("entry_count").cast("bigint").alias("entry_count"),
        )
    )


def _rollup(direct: DataFrame) -> DataFrame:
    """Direct balances summed by the account's first character.

    Every first character is kept (the caller's join picks the two it
    needs): a filter on the account here would be pushed below the direct
    aggregate, and the two uses of ``direct`` in ``account_balances`` would
    then no longer share its shuffle."""
    return direct.groupBy("book_id", first_char("account").alias("prefix")).agg(
        *[F.sum(m).alias(m) for m in BALANCE_MEASURES]
    )


def control_balances_from(
    direct: DataFrame, books: DataFrame, entries: DataFrame, own_prefixes: bool = False
) -> DataFrame:
    """Two control-account rows per ledger book, summing the supplier and the
    customer sub-ledger accounts of ``direct``.

    With ``own_prefixes=False`` suppliers are the '0' accounts and customers
    the '9' accounts whatever the book's settings; with ``own_prefixes=True``
    the book's own (possibly swapped) prefixes are used.  Rows exist, as
    zeros, even when nothing matches.
    """
    settings = book_settings(books)
    books_with_sides = ledger_books(books, entries).join(settings, "book_id", "left").select(
        "book_id",
        F.explode(
            F.array(
                F.struct(
                    F.coalesce("supplier_control", F.lit(DEFAULT_SUPPLIER_CONTROL)).alias("account"),
                    (
                        F.coalesce("supplier_prefix", F.lit(SUPPLIER_PREFIX))
                        if own_prefixes
                        else F.lit(SUPPLIER_PREFIX)
                    ).alias("prefix"),
                ),
                F.struct(
                    F.coalesce("customer_control", F.lit(DEFAULT_CUSTOMER_CONTROL)).alias("account"),
                    (
                        F.coalesce("customer_prefix", F.lit(CUSTOMER_PREFIX))
                        if own_prefixes
                        else F.lit(CUSTOMER_PREFIX)
                    ).alias("prefix"),
                ),
            )
        ).alias("side"),
    ).select("book_id", "side.account", "side.prefix")
    # The sides meet the rollup through a union and one aggregate rather than
    # a join: a join would infer filters that reach the ledger scan under
    # ``direct`` and stop its shuffle from being shared with other uses.
    zero_measures = [F.lit(None).cast(direct.schema[m].dataType).alias(m) for m in BALANCE_MEASURES]
    sides = books_with_sides.select("book_id", "prefix", "account", F.lit(1).alias("_side"), *zero_measures)
    rolled = _rollup(direct).select(
        "book_id", "prefix", F.lit(None).cast("string").alias("account"), F.lit(0).alias("_side"),
        *BALANCE_MEASURES,
    )
    combined = (
        sides.unionByName(rolled)
        .groupBy("book_id", "prefix")
        .agg(
            F.max("_side").alias("_side"),
            F.max("account").alias("account"),
            *[F.sum(m).alias(m) for m in BALANCE_MEASURES],
        )
        .filter(F.col("_side") == 1)
    )
    return combined.select(
        "book_id",
        "account",
        *[_zero_money(m).alias(m) for m in BALANCE_MEASURES[:4]],
        F.coalesce(F.col("entry_count"), F.lit(0)).cast("bigint").alias("entry_count"),
    )


def control_balances(
    entries: DataFrame, books: DataFrame, own_prefixes: bool = False, deduplicated: bool = False
) -> DataFrame:
    """Control-account rollups of every ledger book (see ``control_balances_from``)."""
    return control_balances_from(direct_balances(entries, books, deduplicated), books, entries, own_prefixes)


def account_balances(
    entries: DataFrame, books: DataFrame, own_prefixes: bool = False, deduplicated: bool = False
) -> DataFrame:
    """Direct balances together with the control rollups, equal rows once.

    A control account that also has its own lines appears once per source.
    Rollup rows repeat their members' amounts: never total this as a whole.
    Both parts derive from one ``direct_balances`` plan, so its exchange is
    reused rather than recomputed.
    """
    direct = direct_balances(entries, books, deduplicated)
    controls = control_balances_from(direct, books, entries, own_prefixes)
    return direct.unionByName(controls).distinct()


def account_totals(accounts: DataFrame, entries: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Debit and credit sums of every chart account over its ``E`` lines;
    both null for an account without lines."""
    sums = (
        accounting_lines(entries, ["account", "debit", "credit"], deduplicated)
        .groupBy("book_id", "account")
        .agg(to_money(F.sum("debit")).alias("debit"), to_money(F.sum("credit")).alias("credit"))
    )
    return accounts.select("book_id", "account").join(sums, ["book_id", "account"], "left")


def account_labels(accounts: DataFrame) -> DataFrame:
    """(book_id, account, account_label), one row per chart account."""
    return accounts.select("book_id", "account", "account_label").dropDuplicates(["book_id", "account"])


def voucher_balances(entries: DataFrame, accounts: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Debit minus credit of ``E`` lines per (book, journal, voucher, account,
    period), with the account's label (null when not in the chart)."""
    balances = (
        accounting_lines(entries, ["journal", "voucher", "account", "period", "debit", "credit"], deduplicated)
        .groupBy("book_id", "journal", "voucher", "account", "period")
        .agg(to_money(F.sum(F.col("debit") - F.col("credit"))).alias("balance"))
    )
    return balances.join(account_labels(accounts), ["book_id", "account"], "left").select(
        "book_id", "journal", "voucher", "account", "period", "account_label", "balance"
    )


def journal_by_account(voucher_balance_rows: DataFrame) -> DataFrame:
    """Nest voucher balances per (book, journal, account): the label and the
    list of (voucher, period, balance), sorted ascending with nulls first.

    One row holds a whole account's vouchers; for very large accounts read
    ``voucher_balances`` instead.
    """
    return voucher_balance_rows.groupBy("book_id", "journal", "account", "account_label").agg(
        F.sort_array(F.collect_list(F.struct("voucher", "period", "balance"))).alias("vouchers")
    ).select("book_id", "journal", "account", "account_label", "vouchers")


def last_entry_id(entries: DataFrame, books: DataFrame) -> DataFrame:
    """Highest entry_id of every ledger book over all line types, 0 when empty."""
    highest = entries.groupBy("book_id").agg(F.max("entry_id").alias("last_entry_id"))
    return ledger_books(books, entries).join(highest, "book_id", "left").select(
        "book_id", F.coalesce("last_entry_id", F.lit(0)).cast("bigint").alias("last_entry_id")
    )


def last_folio_line(requests: DataFrame, entries: DataFrame) -> DataFrame:
    """Highest folio_line per requested (book_id, journal, period), over all
    folios and line types; 0 when none.

    The ledger is semi-joined to the requests before it is aggregated, so
    only lines of requested journals and months are grouped.
    """
    keys = ["book_id", "journal", "period"]
    req = requests.select(*keys).distinct()
    highest = (
        entries.select(*keys, "folio_line")
        .join(req, keys, "left_semi")
        .groupBy(*keys)
        .agg(F.max("folio_line").alias("last_line"))
    )
    return req.join(highest, keys, "left").select(
        *keys, F.coalesce("last_line", F.lit(0)).cast("bigint").alias("last_line")
    )


def posting_months(postings: DataFrame) -> DataFrame:
    """Distinct (book_id, journal, period) targeted by a posting batch."""
    return postings.select("book_id", "journal", month_start("entry_date").alias("period")).distinct()


def ledger_date_span(entries: DataFrame, books: DataFrame) -> DataFrame:
    """First and last date of every 'DC' book: the fiscal year, the end
    stretched to the month end of any later posted period."""
    latest = entries.groupBy("book_id").agg(F.max("period").alias("max_period"))
    return (
        books.filter(F.col("kind") == LEDGER_KIND)
        .select("book_id", "fy_start", "fy_end")
        .join(latest, "book_id", "left")
        .select(
            "book_id",
            F.col("fy_start").alias("first_date"),
            F.when(F.col("max_period") > F.col("fy_end"), F.last_day("max_period"))
            .otherwise(F.col("fy_end"))
            .alias("last_date"),
        )
    )


def document_stems(entries: DataFrame) -> DataFrame:
    """Distinct (book, document reference) with its stem before the first dot.

    Distinct is taken before cutting, so a book may show a stem several times.
    """
    return (
        entries.filter(F.col("document_ref").isNotNull())
        .select("book_id", "document_ref")
        .distinct()
        .withColumn("stem", F.substring_index("document_ref", ".", 1))
    )


def latest_entry(entries: DataFrame) -> DataFrame:
    """The full ledger row with the highest entry_id in each book.

    Two light passes instead of an arg-max over whole rows: a hash aggregate
    finds each book's highest id, a semi-join fetches that row, and the
    exact copies left are collapsed.
    """
    highest = entries.groupBy("book_id").agg(F.max("entry_id").alias("entry_id"))
    return entries.join(highest, ["book_id", "entry_id"], "left_semi").distinct()


def classification(
    account: F.Column,
    supplier_prefix: F.Column,
    customer_prefix: F.Column,
    supplier_control: F.Column,
    customer_control: F.Column,
) -> tuple[F.Column, F.Column, F.Column]:
    """(valid, account_type, control_account) of an account number.

    Supplier prefix -> 'F' with the supplier control; customer prefix -> 'C'
    with the customer control; first character 1-7 -> 'G' with ''; anything
    else (empty, space, letter) is invalid with null type and control.
    """
    c1 = first_char(account)
    is_supplier = account.startswith(supplier_prefix)
    is_customer = account.startswith(customer_prefix)
    is_general = c1.isin("1", "2", "3", "4", "5", "6", "7")
    account_type = (
        F.when(is_supplier, "F").when(is_customer, "C").when(is_general, "G")
    )
    control = (
        F.when(is_supplier, supplier_control)
        .when(is_customer, customer_control)
        .when(is_general, F.lit(""))
    )
    return account_type.isNotNull(), account_type, control


def classify_accounts(entries: DataFrame, books: DataFrame) -> DataFrame:
    """Every distinct (book, account) of the ledger classified as supplier,
    customer or general by its first character and the book's prefixes."""
    used = entries.select("book_id", "account").distinct()
    settings = book_settings(books).select(
        "book_id", "supplier_prefix", "customer_prefix", "supplier_control", "customer_control"
    )
    joined = used.join(settings, "book_id", "left")
    valid, account_type, control = classification(
        F.col("account"),
        F.coalesce("supplier_prefix", F.lit(SUPPLIER_PREFIX)),
        F.coalesce("customer_prefix", F.lit(CUSTOMER_PREFIX)),
        F.coalesce("supplier_control", F.lit(DEFAULT_SUPPLIER_CONTROL)),
        F.coalesce("customer_control", F.lit(DEFAULT_CUSTOMER_CONTROL)),
    )
    return joined.select(
        "book_id",
        "account",
        F.coalesce(valid, F.lit(False)).alias("valid"),
        account_type.alias("account_type"),
        control.alias("control_account"),
    )
