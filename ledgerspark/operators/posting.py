"""Posting a batch of postings into many books at once.

A posting becomes an accounting line (``E``) plus at most one companion at
the next id: a cost-centre line (``A``) when it has a centre, otherwise a
due-date line (``T``) when it has a due date.  Postings dated in a closed
month are refused and use no id.  Ids continue each book's ledger without
gaps in ``seq`` order; journal line numbers continue each (journal, month)
in steps of ten, shared with the companion.

Everything is set-based: the batch meets the books, the default centres,
the chart and the ledger's per-book maxima through joins, is numbered with
bucketed prefix sums (``numbering.rows_before``) and is exploded into lines.
The ledger's own rows are only scanned for maxima, never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType

from ledgerspark.functions import cut, month_start, no_date_to_null, to_money
from ledgerspark.functions.dates import is_no_date
from ledgerspark.operators.balances import classification
from ledgerspark.operators.books import (
    CUSTOMER_PREFIX,
    SUPPLIER_PREFIX,
    book_settings,
    default_cost_centres,
)
from ledgerspark.operators.ledger import ACCOUNTING_LINE, CENTRE_LINE, DUE_DATE_LINE
from ledgerspark.operators.numbering import DEFAULT_BUCKET_WIDTH, rows_before
from ledgerspark.schemas import ACCOUNTS, ENTRIES, MONEY, QTY

OPERATOR = "BOT"
CLOSED_PERIOD = "closed period"
INVALID_ACCOUNT = "invalid account number"
# Defaults of a newly created chart account.
NEW_ACCOUNT_NEXT_LETTER = "AA"
# Characters that a ledger line has room for.
LABEL_LENGTH = 30
VOUCHER_LENGTH = 10


def normalise_postings(postings: DataFrame) -> DataFrame:
    """Ledger form of raw postings: label cut to 30 and voucher to 10
    characters (null read as ''), the date split into month start and day,
    centre null read as '', "no date" due dates nulled, operator 'BOT'."""
    return postings.select(
        "seq",
        "book_id",
        "account",
        "journal",
        "folio",
        month_start("entry_date").alias("period"),
        F.dayofmonth("entry_date").alias("day"),
        cut("label", LABEL_LENGTH).alias("label"),
        cut("voucher", VOUCHER_LENGTH).alias("voucher"),
        "debit",
        "credit",
        F.coalesce("centre", F.lit("")).alias("centre"),
        no_date_to_null("due_date").alias("due_date"),
        F.lit(OPERATOR).alias("operator"),
    )


def closing_dates(books: DataFrame) -> DataFrame:
    """(book_id, closed_through) with "no date" as null (nothing closed)."""
    return books.select("book_id", no_date_to_null("closed_through").alias("closed_through"))


def reject_closed_periods(postings: DataFrame, books: DataFrame) -> DataFrame:
    """Every posting with ``accepted`` false, reason 'closed period', when its
    month start is on or before the book's closed_through."""
    period = month_start("entry_date")
    refused = F.coalesce(period <= F.col("closed_through"), F.lit(False))
    return postings.join(closing_dates(books), "book_id", "left").select(
        "seq",
        "book_id",
        period.alias("period"),
        (~refused).alias("accepted"),
        F.when(refused, F.lit(CLOSED_PERIOD)).otherwise(F.lit(None).cast(StringType())).alias("reason"),
    )


def with_acceptance(postings: DataFrame, books: DataFrame) -> DataFrame:
    """Postings with ``accepted`` and ``reason`` columns added."""
    period = month_start("entry_date")
    refused = F.coalesce(period <= F.col("closed_through"), F.lit(False))
    return (
        postings.join(closing_dates(books), "book_id", "left")
        .withColumn("accepted", ~refused)
        .withColumn("reason", F.when(refused, F.lit(CLOSED_PERIOD)))
        .drop("closed_through")
    )


def accepted_postings(postings: DataFrame, books: DataFrame) -> DataFrame:
    return with_acceptance(postings, books).filter("accepted").drop("accepted", "reason")


def rejected_postings(postings: DataFrame, books: DataFrame) -> DataFrame:
    """Refused postings with their reason, for quarantine."""
    return with_acceptance(postings, books).filter(~F.col("accepted")).drop("accepted")


def with_cost_centres(postings: DataFrame, cost_centre_rules: DataFrame) -> DataFrame:
    """Replace ``centre`` with the effective one: the posting's own unless
    null or '' (' ' is explicit), else the account's default, else ''."""
    defaults = default_cost_centres(cost_centre_rules).withColumnRenamed("centre", "_default_centre")
    own = F.col("centre")
    return (
        postings.join(defaults, ["book_id", "account"], "left")
        .withColumn(
            "centre",
            F.when(own.isNotNull() & (own != ""), own).otherwise(
                F.coalesce("_default_centre", F.lit(""))
            ),
        )
        .drop("_default_centre")
    )


def apply_cost_centres(postings: DataFrame, cost_centre_rules: DataFrame) -> DataFrame:
    """(seq, book_id, account, centre) with the effective centre of every posting."""
    return with_cost_centres(postings, cost_centre_rules).select("seq", "book_id", "account", "centre")


def missing_accounts(postings: DataFrame, books: DataFrame, accounts: DataFrame) -> DataFrame:
    """Distinct (book, account) of accepted postings absent from the chart;
    exact comparison, invalid numbers included."""
    used = accepted_postings(postings.select("book_id", "account", "entry_date"), books)
    return (
        used.select("book_id", "account")
        .distinct()
        .join(accounts.select("book_id", "account"), ["book_id", "account"], "left_anti")
    )


def create_accounts(requested: DataFrame, accounts: DataFrame, books: DataFrame) -> DataFrame:
    """New chart rows for requested (book_id, account) pairs not in the chart.

    Valid numbers get their type and control account from the book's
    prefixes and control accounts, zero totals and next_letter 'AA'; invalid
    ones (empty, space, letter...) come back with ``created`` false and every
    other column null.
    """
    new = (
        requested.select("book_id", "account")
        .distinct()
        .join(accounts.select("book_id", "account"), ["book_id", "account"], "left_anti")
    )
    settings = book_settings(books)
    joined = new.join(settings, "book_id", "left")
    valid, account_type, control = classification(
        F.col("account"),
        F.coalesce("supplier_prefix", F.lit(SUPPLIER_PREFIX)),
        F.coalesce("customer_prefix", F.lit(CUSTOMER_PREFIX)),
        F.coalesce("supplier_control", F.lit("40100000")),
        F.coalesce("customer_control", F.lit("41100000")),
    )
    created = F.coalesce(valid, F.lit(False))

    def when_created(value):
        return F.when(created, value)

    zero = F.lit(0).cast(MONEY)
    return joined.select(
        "book_id",
        "account",
        created.alias("created"),
        account_type.alias("account_type"),
        control.alias("control_account"),
        when_created(zero).alias("debit"),
        when_created(zero).alias("credit"),
        when_created(zero).alias("debit_after_year"),
        when_created(zero).alias("credit_after_year"),
        when_created(F.lit(0).cast("bigint")).alias("entry_count"),
        when_created(F.lit(NEW_ACCOUNT_NEXT_LETTER)).alias("next_letter"),
    )


def chart_rows(created: DataFrame) -> DataFrame:
    """Created accounts in the chart's own columns (label unset), ready to append."""
    rows = created.filter("created")
    return rows.select(
        *[
            (F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in ACCOUNTS.fields
        ]
    )


def companion_count(centre: F.Column, due_date: F.Column, both_companions: bool = False) -> F.Column:
    """Lines a posting emits: 2 with a centre or a due date, else 1; with
    ``both_companions``, 3 when it has both."""
    has_centre = centre != F.lit("")
    has_due = ~is_no_date(due_date)
    count = F.when(has_centre | has_due, F.lit(2)).otherwise(F.lit(1))
    if both_companions:
        count = F.when(has_centre & has_due, F.lit(3)).otherwise(count)
    return count


def last_entry_ids(entries: DataFrame, book_ids: DataFrame) -> DataFrame:
    """Highest stored entry_id of each requested book (0 when it has none).

    The ledger is semi-joined to the batch's books first, so books not in
    the batch are never aggregated."""
    wanted = book_ids.select("book_id").distinct()
    highest = (
        entries.select("book_id", "entry_id")
        .join(wanted, "book_id", "left_semi")
        .groupBy("book_id")
        .agg(F.max("entry_id").alias("last_entry_id"))
    )
    return wanted.join(highest, "book_id", "left").select(
        "book_id", F.coalesce("last_entry_id", F.lit(0)).cast("bigint").alias("last_entry_id")
    )


def last_folio_lines(entries: DataFrame, groups: DataFrame) -> DataFrame:
    """Highest stored folio_line of each requested (book, journal, period), 0 if none."""
    keys = ["book_id", "journal", "period"]
    wanted = groups.select(*keys).distinct()
    highest = (
        entries.select(*keys, "folio_line")
        .join(wanted, keys, "left_semi")
        .groupBy(*keys)
        .agg(F.max("folio_line").alias("last_line"))
    )
    return wanted.join(highest, keys, "left").select(
        *keys, F.coalesce("last_line", F.lit(0)).cast("bigint").alias("last_line")
    )


@dataclass
class PostingResult:
    """Outcome of a posting batch.

    ``lines``: the new ledger lines (E and companions).  ``rejected``:
    refused postings with their reason.  ``created_accounts``: new chart rows
    (valid numbers only).  ``refused_accounts``: account numbers that could
    not be created; their postings are still posted.
    """

    lines: DataFrame
    rejected: DataFrame
    created_accounts: DataFrame
    refused_accounts: DataFrame


def prepared_postings(
    postings: DataFrame, books: DataFrame, cost_centre_rules: DataFrame, both_companions: bool = False
) -> DataFrame:
    """Accepted postings, normalised, with effective centre and line count."""
    return _prepared(accepted_postings(postings, books), cost_centre_rules, both_companions)


def _prepared(accepted: DataFrame, cost_centre_rules: DataFrame, both_companions: bool) -> DataFrame:
    normal = normalise_postings(accepted)
    centred = with_cost_centres(normal, cost_centre_rules)
    return centred.withColumn("lines", companion_count(F.col("centre"), F.col("due_date"), both_companions))


def ledger_marks(
    entries: DataFrame, keep: Callable[[DataFrame, str], DataFrame] = lambda table, name: table
) -> tuple[DataFrame, DataFrame]:
    """High-water marks of a ledger: (book_id, last_entry_id) and
    (book_id, journal, period, last_line).

    Both come from one aggregate of the ledger by (book, journal, month),
    combined before its shuffle, so that no ledger line is shuffled; the
    per-book maxima are re-aggregated from those few rows per book.  ``keep`` may
    write these rows and return the written copy; else each use scans the ledger.
    A long-running poster keeps these marks instead of rescanning the ledger.
    """
    per_month = keep(
        entries.groupBy("book_id", "journal", "period").agg(
            F.max("entry_id").cast("bigint").alias("last_entry_id"),
            F.max("folio_line").cast("bigint").alias("last_line"),
        ),
        "ledger_marks",
    )
    ids = per_month.groupBy("book_id").agg(F.max("last_entry_id").alias("last_entry_id"))
    lines = per_month.select("book_id", "journal", "period", "last_line")
    return ids, lines


def number_postings(
    prepared: DataFrame,
    entries: DataFrame | None,
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
    marks: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Add ``entry_id`` and ``folio_line`` to prepared postings.

    entry_id = book's last id + 1 + lines of the book's earlier postings;
    folio_line = last line of (book, journal, period) + 10 x rank in seq order.
    The last values come from ``marks`` (see ``ledger_marks``) when given,
    else from the ledger ``entries``.
    """
    if marks is None:
        marks = ledger_marks(entries)
    ids, folios = marks
    with_ids = rows_before(
        prepared, ["book_id"], ["seq"], "_lines_before", weight=F.col("lines"), bucket_width=bucket_width
    )
    with_ranks = rows_before(
        with_ids, ["book_id", "journal", "period"], ["seq"], "_postings_before", bucket_width=bucket_width
    )
    return (
        with_ranks.join(ids, "book_id", "left")
        .join(folios, ["book_id", "journal", "period"], "left")
        .withColumn(
            "entry_id",
            F.coalesce("last_entry_id", F.lit(0)) + F.lit(1) + F.col("_lines_before"),
        )
        .withColumn(
            "folio_line",
            F.coalesce("last_line", F.lit(0)) + F.lit(10) * (F.col("_postings_before") + F.lit(1)),
        )
        .drop("_lines_before", "_postings_before", "last_entry_id", "last_line")
    )


def assign_entry_ids(
    postings: DataFrame, books: DataFrame, entries: DataFrame, cost_centre_rules: DataFrame
) -> DataFrame:
    """(seq, book_id, entry_id, lines) of every accepted posting."""
    prepared = prepared_postings(postings, books, cost_centre_rules)
    ids = last_entry_ids(entries, prepared)
    numbered = rows_before(prepared, ["book_id"], ["seq"], "_before", weight=F.col("lines"))
    return numbered.join(ids, "book_id", "left").select(
        "seq",
        "book_id",
        (F.col("last_entry_id") + 1 + F.col("_before")).cast("bigint").alias("entry_id"),
        F.col("lines").cast("int").alias("lines"),
    )


def assign_folio_lines(postings: DataFrame, books: DataFrame, entries: DataFrame) -> DataFrame:
    """(seq, book_id, journal, period, folio_line) of every accepted posting."""
    accepted = accepted_postings(postings, books).select(
        "seq", "book_id", "journal", month_start("entry_date").alias("period")
    )
    folios = last_folio_lines(entries, accepted)
    ranked = rows_before(accepted, ["book_id", "journal", "period"], ["seq"], "_before")
    return ranked.join(folios, ["book_id", "journal", "period"], "left").select(
        "seq",
        "book_id",
        "journal",
        "period",
        (F.col("last_line") + F.lit(10) * (F.col("_before") + 1)).cast("bigint").alias("folio_line"),
    )


def _abs_balance() -> F.Column:
    return to_money(F.abs(F.col("debit") - F.col("credit")))


def _null_string() -> F.Column:
    return F.lit(None).cast(StringType())


def _null_date() -> F.Column:
    return F.lit(None).cast(DateType())


def cost_centre_lines(prepared: DataFrame) -> DataFrame:
    """Cost-centre companion of every prepared posting with a centre."""
    return prepared.filter(F.col("centre") != "").select(
        "seq",
        "book_id",
        "account",
        "journal",
        "folio",
        "period",
        "day",
        "debit",
        "credit",
        F.lit(CENTRE_LINE).alias("line_type"),
        F.lit(1).alias("sub_line"),
        "centre",
        _abs_balance().alias("split_amount"),
        F.lit("*").alias("nature"),
        F.lit("P").alias("input_type"),
        F.lit(100).cast(QTY).alias("split_percent"),
        _null_string().alias("label"),
        _null_string().alias("voucher"),
    )


def due_date_lines(prepared: DataFrame) -> DataFrame:
    """Due-date companion of every prepared posting with a due date and no centre."""
    return prepared.filter((F.col("centre") == "") & F.col("due_date").isNotNull()).select(
        "seq",
        "book_id",
        "account",
        "journal",
        "folio",
        "period",
        "day",
        "debit",
        "credit",
        F.lit(DUE_DATE_LINE).alias("line_type"),
        F.lit(1).alias("sub_line"),
        "due_date",
        _null_date().alias("simple_due_date"),
        F.lit("").alias("label"),
        _null_string().alias("voucher"),
        F.lit("").alias("centre"),
        _abs_balance().alias("split_amount"),
        _null_string().alias("nature"),
        _null_string().alias("input_type"),
        F.lit(None).cast(QTY).alias("split_percent"),
        _null_string().alias("operator"),
        F.lit(0).alias("state"),
    )


POSTED_COLUMNS = [
    "book_id",
    "seq",
    "entry_id",
    "line_type",
    "sub_line",
    "account",
    "journal",
    "folio",
    "folio_line",
    "period",
    "day",
    "debit",
    "credit",
    "label",
    "voucher",
    "due_date",
    "simple_due_date",
    "centre",
    "simple_centre",
    "split_amount",
]


def emit_lines(numbered: DataFrame, both_companions: bool = False) -> DataFrame:
    """Explode numbered postings into ledger lines: the E line at entry_id and
    its companion, if any, at entry_id + 1 with the same folio_line.

    Every line carries the full set of ledger columns (operator, state,
    nature... as the application writes them) plus ``seq``.
    """
    has_centre = F.col("centre") != ""
    has_due = F.col("due_date").isNotNull()
    abs_balance = _abs_balance()
    e_line = F.struct(
        F.lit(0).alias("offset"),
        F.lit(ACCOUNTING_LINE).alias("line_type"),
        F.lit(0).alias("sub_line"),
        F.col("label").alias("label"),
        F.col("voucher").alias("voucher"),
        _null_date().alias("due_date"),
        F.col("due_date").alias("simple_due_date"),
        _null_string().alias("centre"),
        F.col("centre").alias("simple_centre"),
        F.lit(None).cast(MONEY).alias("split_amount"),
        F.lit("").alias("nature"),
        F.lit("").alias("input_type"),
        F.lit(0).cast(QTY).alias("split_percent"),
        F.lit(OPERATOR).alias("operator"),
        F.lit(0).alias("state"),
        F.lit(0).alias("party_flag"),
    )
    a_line = F.struct(
        F.lit(1).alias("offset"),
        F.lit(CENTRE_LINE).alias("line_type"),
        F.lit(1).alias("sub_line"),
        _null_string().alias("label"),
        _null_string().alias("voucher"),
        _null_date().alias("due_date"),
        _null_date().alias("simple_due_date"),
        F.col("centre").alias("centre"),
        _null_string().alias("simple_centre"),
        abs_balance.alias("split_amount"),
        F.lit("*").alias("nature"),
        F.lit("P").alias("input_type"),
        F.lit(100).cast(QTY).alias("split_percent"),
        _null_string().alias("operator"),
        F.lit(None).cast("int").alias("state"),
        F.lit(None).cast("int").alias("party_flag"),
    )
    t_line = F.struct(
        F.lit(1).alias("offset"),
        F.lit(DUE_DATE_LINE).alias("line_type"),
        F.lit(1).alias("sub_line"),
        F.lit("").alias("label"),
        _null_string().alias("voucher"),
        F.col("due_date").alias("due_date"),
        _null_date().alias("simple_due_date"),
        F.lit("").alias("centre"),
        F.lit("").alias("simple_centre"),
        abs_balance.alias("split_amount"),
        _null_string().alias("nature"),
        _null_string().alias("input_type"),
        F.lit(None).cast(QTY).alias("split_percent"),
        _null_string().alias("operator"),
        F.lit(0).alias("state"),
        F.lit(None).cast("int").alias("party_flag"),
    )
    lines = F.when(has_centre, F.array(e_line, a_line)).when(has_due, F.array(e_line, t_line)).otherwise(
        F.array(e_line)
    )
    if both_companions:
        # The due-date line follows the cost-centre line, at entry_id + 2.
        t_after_a = t_line.withField("offset", F.lit(2))
        lines = F.when(has_centre & has_due, F.array(e_line, a_line, t_after_a)).otherwise(lines)
    exploded = numbered.select(
        "book_id",
        "seq",
        "entry_id",
        "account",
        "journal",
        "folio",
        "folio_line",
        "period",
        "day",
        "debit",
        "credit",
        F.explode(lines).alias("l"),
    )
    return exploded.select(
        "book_id",
        "seq",
        (F.col("entry_id") + F.col("l.offset")).cast("bigint").alias("entry_id"),
        "l.line_type",
        "l.sub_line",
        "account",
        "journal",
        "folio",
        "folio_line",
        "period",
        "day",
        "debit",
        "credit",
        "l.label",
        "l.voucher",
        "l.due_date",
        "l.simple_due_date",
        "l.centre",
        "l.simple_centre",
        "l.split_amount",
        "l.nature",
        "l.input_type",
        "l.split_percent",
        "l.operator",
        "l.state",
        "l.party_flag",
    )


def ledger_rows(lines: DataFrame, entered_at, keep: tuple[str, ...] = ()) -> DataFrame:
    """Emitted lines in the ledger's own columns, ready to append to ``entries``.

    ``entered_at`` (a ``datetime`` or Column) is the entry time stamped on
    accounting lines; companions carry none.  Columns named in ``keep``
    (such as ``seq``) follow the ledger's columns.
    """
    stamp = F.when(F.col("line_type") == ACCOUNTING_LINE, F.lit(entered_at))
    cols = []
    for f in ENTRIES.fields:
        if f.name == "entered_at":
            value = stamp
        elif f.name in lines.columns:
            value = F.col(f.name)
        else:
            value = F.lit(None)
        cols.append(value.cast(f.dataType).alias(f.name))
    return lines.select(*cols, *keep)


def post_entries(
    postings: DataFrame,
    books: DataFrame,
    entries: DataFrame,
    accounts: DataFrame,
    cost_centre_rules: DataFrame,
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
    marks: tuple[DataFrame, DataFrame] | None = None,
    both_companions: bool = False,
    reject_invalid_accounts: bool = False,
    keep: Callable[[DataFrame, str], DataFrame] = lambda table, name: table,
) -> PostingResult:
    """Post a batch into many books (see the module docstring).

    The caller materialises ``lines`` (write or checkpoint) before appending
    them to the ledger: they are computed from the ledger's maxima, so
    re-evaluating them after the append would number them again.  ``marks``
    (see ``ledger_marks``) replaces the scan of ``entries`` for the maxima.

    By default a posting with both a centre and a due date gets only its
    cost-centre line, and a posting on an account number that cannot be
    created is still posted.  ``both_companions`` writes the due-date line
    too (after the cost-centre line); ``reject_invalid_accounts`` refuses
    such postings, which then use no id.

    The numbering uses the prepared batch several times, and the new accounts
    have several uses too. ``keep`` may write a table under a name and return the
    written copy, so that the batch is read and prepared once.
    """
    judged = keep(with_acceptance(postings, books), "judged_postings")
    accepted = judged.filter("accepted").drop("accepted", "reason")
    prepared = keep(_prepared(accepted, cost_centre_rules, both_companions), "prepared_postings")
    created = keep(create_accounts(prepared.select("book_id", "account"), accounts, books), "new_accounts")
    refused_accounts = created.filter(~F.col("created")).select(
        "book_id", "account", F.lit(INVALID_ACCOUNT).alias("reason")
    )
    rejected = judged.filter(~F.col("accepted")).drop("accepted")
    if reject_invalid_accounts:
        invalid = refused_accounts.select("book_id", "account")
        refused_postings = accepted.join(
            prepared.join(invalid, ["book_id", "account"], "left_semi").select("book_id", "seq"),
            ["book_id", "seq"],
            "left_semi",
        ).withColumn("reason", F.lit(INVALID_ACCOUNT))
        rejected = rejected.unionByName(refused_postings.select(*rejected.columns))
        prepared = prepared.join(invalid, ["book_id", "account"], "left_anti")
    numbered = number_postings(prepared, entries, bucket_width, marks or ledger_marks(entries, keep))
    return PostingResult(
        lines=emit_lines(numbered, both_companions),
        rejected=rejected,
        created_accounts=chart_rows(created),
        refused_accounts=refused_accounts,
    )
