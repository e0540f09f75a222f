"""Year-end work on the ledger: what customers and suppliers owe by age, the
opening lines of the next year, and the entries that tax auditors ask for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions import first_char, no_date_to_null, to_money
from ledgerspark.operators.balances import account_labels
from ledgerspark.operators.books import DEFAULT_CUSTOMER_CONTROL, DEFAULT_SUPPLIER_CONTROL, LEDGER_KIND, PAYROLL_KIND, book_settings
from ledgerspark.operators.ledger import OPENING_JOURNAL, accounting_lines, accounting_lines_by_block, id_block
from ledgerspark.operators.payroll import leave_provision

# Accounts that take the year's result: a loss and a profit.
LOSS_ACCOUNT = "12900000"
PROFIT_ACCOUNT = "12000000"
# Accounts and journal of the paid-leave provision.
LEAVE_EXPENSE = "64120000"
LEAVE_OWED = "42820000"
CLOSING_JOURNAL = "OD"
# Level of whole general accounts; lower levels are their first characters.
GENERAL_LEVEL = 4

# Age classes of unpaid charges, oldest first, with the least days overdue.
AGES = [("overdue_over_90", 91), ("overdue_61_90", 61), ("overdue_31_60", 31), ("overdue_1_30", 1), ("not_due", None)]

# Columns that every use of dated lines reads.
DATED_COLUMNS = ["account", "period", "day", "debit", "credit"]


def dated_lines(entries: DataFrame, columns: list[str], deduplicated: bool = False) -> DataFrame:
    """Distinct ``E`` lines with their own date as ``entry_date``."""
    return _dated(accounting_lines(entries, [*DATED_COLUMNS, *columns], deduplicated))


def _dated(lines: DataFrame) -> DataFrame:
    return lines.withColumn("entry_date", F.date_add("period", F.col("day") - 1)).drop("period", "day")


def party_lines(entries: DataFrame, books: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Lines of customers and suppliers up to their book's fiscal year end, with
    ``account_type`` ('C' or 'F'), what they add to the open balance as ``amount``,
    and the date it is ``due``."""
    settings = book_settings(books).select("book_id", "fy_end", "supplier_prefix", "customer_prefix")
    is_customer = F.col("account").startswith(F.col("customer_prefix"))
    is_supplier = F.col("account").startswith(F.col("supplier_prefix"))
    owed = F.col("debit") - F.col("credit")
    return (
        dated_lines(entries, ["simple_due_date"], deduplicated)
        .join(settings, "book_id")
        .filter((F.col("entry_date") <= F.col("fy_end")) & (is_customer | is_supplier))
        .select(
            "book_id",
            "entry_id",
            "account",
            F.when(is_customer, "C").otherwise("F").alias("account_type"),
            F.when(is_customer, owed).otherwise(-owed).alias("amount"),
            "entry_date",
            F.coalesce(no_date_to_null("simple_due_date"), "entry_date").alias("due"),
            "fy_end",
        )
    )


def aged_balances(entries: DataFrame, books: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Open balance of every customer and supplier at the fiscal year end, split
    by how long it is overdue.

    Payments settle an account's charges oldest due date first. The age classes
    are in that order too, so their totals are enough: one aggregate per
    account, without sorting its lines.
    """
    lines = party_lines(entries, books, deduplicated).withColumn("days", F.datediff("fy_end", "due"))
    is_charge = F.col("amount") > 0
    sums, upper = [], F.lit(True)
    for name, least in AGES:
        here = upper if least is None else upper & (F.col("days") >= least)
        sums.append(F.sum(F.when(is_charge & here, F.col("amount")).otherwise(0)).alias(name))
        upper = F.col("days") < least if least is not None else upper
    totals = lines.groupBy("book_id", "account", "account_type").agg(
        F.sum("amount").alias("balance"), F.sum(F.when(~is_charge, -F.col("amount")).otherwise(0)).alias("paid"), *sums
    )
    zero, left, open_amounts = F.lit(0), F.col("paid"), {}
    for name, _ in AGES:
        open_amounts[name] = to_money(F.greatest(F.col(name) - left, zero)).alias(name)
        left = F.greatest(left - F.col(name), zero)
    return totals.filter(F.col("balance") != 0).select(
        "book_id",
        "account",
        "account_type",
        to_money("balance").alias("balance"),
        *[open_amounts[name] for name, _ in reversed(AGES)],
        to_money(left).alias("unapplied"),
    )


def _within_year(lines: DataFrame, settings: DataFrame) -> DataFrame:
    return lines.join(settings, "book_id").filter(F.col("entry_date").between(F.col("fy_start"), F.col("fy_end")))


def year_balances(entries: DataFrame, books: DataFrame, accounts: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Closing balance (debit less credit in the fiscal year) of every account that
    is in its book's chart or has lines in the year."""
    years = book_settings(books).select("book_id", "fy_start", "fy_end")
    moved = _within_year(dated_lines(entries, [], deduplicated), years).select("book_id", "account", (F.col("debit") - F.col("credit")).alias("amount"))
    charted = accounts.select("book_id", "account", F.lit(0).cast("decimal(19,2)").alias("amount"))
    return moved.unionByName(charted).groupBy("book_id", "account").agg(to_money(F.sum("amount")).alias("balance"))


def _valued_payslips(payslips: DataFrame) -> DataFrame:
    # Names don't matter here, so payslips of unknown employees count too.
    return leave_provision(payslips.distinct().withColumn("name", F.lit("")))


def unvalued_payslips(payslips: DataFrame) -> DataFrame:
    """Payslips whose paid-leave provision is null because an input is missing."""
    return _valued_payslips(payslips).filter(F.col("total_provision").isNull()).select("book_id", "employee_id", "period")


def book_leave_provision(payslips: DataFrame, books: DataFrame) -> DataFrame:
    """Two lines for each ledger that carry its company's paid-leave provision at
    year end: an expense and what is owed to employees, the other way round if the
    provision is negative.

    A ledger's payroll books have its company code. Of each, the payslips of the last
    month up to the ledger's year end count; those without a provision are left out.
    """
    months = _valued_payslips(payslips).groupBy(F.col("book_id").alias("payroll"), "period").agg(F.sum("total_provision").alias("total"))
    ledgers = books.filter(F.col("kind") == LEDGER_KIND).select("book_id", "company_code", "fy_end")
    payrolls = books.filter(F.col("kind") == PAYROLL_KIND).select(F.col("book_id").alias("payroll"), "company_code")
    last = (
        ledgers.join(payrolls, "company_code")
        .join(months, "payroll")
        .filter(F.col("period") <= F.col("fy_end"))
        .groupBy("book_id", "fy_end", "payroll")
        .agg(F.max_by("total", "period").alias("total"))
    )
    amounts = last.groupBy("book_id", "fy_end").agg(F.bround(F.sum("total"), 2).alias("amount")).filter(F.col("amount") != 0)
    side = lambda account, amount: F.struct(F.lit(account).alias("account"), amount.alias("amount"))
    sides = F.explode(F.array(side(LEAVE_EXPENSE, F.col("amount")), side(LEAVE_OWED, -F.col("amount")))).alias("side")
    zero = F.lit(0)
    return amounts.select("book_id", "fy_end", sides).select(
        "book_id",
        "side.account",
        F.lit(CLOSING_JOURNAL).alias("journal"),
        F.lit(0).alias("folio"),
        F.col("fy_end").alias("entry_date"),
        to_money(F.greatest("side.amount", zero)).alias("debit"),
        to_money(F.greatest(-F.col("side.amount"), zero)).alias("credit"),
    )


def open_next_year(entries: DataFrame, books: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Opening lines of every book's next year: the year's account balances
    carried forward, income and expenses (classes 6 and 7) as the year's result,
    class 8 left out. Accounts that balance get no line."""
    years = book_settings(books).select("book_id", "fy_start", "fy_end")
    kind = F.coalesce(first_char("account"), F.lit(""))
    amount = F.sum(F.col("debit") - F.col("credit")).alias("amount")
    balances = (
        _within_year(dated_lines(entries, [], deduplicated), years)
        .filter(kind != "8")
        .groupBy("book_id", "fy_end", F.when(~kind.isin("6", "7"), F.col("account")).alias("account"), kind.isin("6", "7").alias("is_result"))
        .agg(amount)
    )
    result_account = F.when(F.col("amount") > 0, LOSS_ACCOUNT).otherwise(PROFIT_ACCOUNT)
    carried = (
        balances.withColumn("account", F.when(F.col("is_result"), result_account).otherwise(F.col("account")))
        .groupBy("book_id", "fy_end", "account")
        .agg(to_money(F.sum("amount")).alias("amount"))
        .filter(F.col("amount") != 0)
    )
    zero = F.lit(0)
    return carried.select(
        "book_id",
        "account",
        F.lit(OPENING_JOURNAL).alias("journal"),
        F.lit(0).alias("folio"),
        F.date_add("fy_end", 1).alias("entry_date"),
        to_money(F.greatest("amount", zero)).alias("debit"),
        to_money(F.greatest(-F.col("amount"), zero)).alias("credit"),
    )


def _numbered_entries(lines: DataFrame) -> DataFrame:
    """Entries (lines of one journal, date and voucher) numbered from 1 in each
    book by date, then by lowest line id. Windows hold one day of a book, or one
    row for each of its days."""
    found = lines.groupBy("book_id", "journal", "entry_date", "voucher").agg(F.min("entry_id").alias("first_id"))
    earlier = Window.partitionBy("book_id").orderBy("entry_date").rowsBetween(Window.unboundedPreceding, -1)
    days = found.groupBy("book_id", "entry_date").count().withColumn("before", F.coalesce(F.sum("count").over(earlier), F.lit(0)))
    rank = F.row_number().over(Window.partitionBy("book_id", "entry_date").orderBy("first_id"))
    return found.withColumn("rank", rank).join(days, ["book_id", "entry_date"]).select(
        "book_id", "entry_date", "voucher", F.col("journal").alias("entry_journal"), (F.col("before") + F.col("rank")).alias("entry_number")
    )


def _control(name: str, default: str) -> Column:
    return F.coalesce(F.nullif(F.col(name), F.lit("")), F.lit(default))


def _control_account() -> Column:
    """The control account of a customer's or supplier's account, else null."""
    return F.when(F.col("account").startswith(F.col("supplier_prefix")), _control("supplier_control", DEFAULT_SUPPLIER_CONTROL)).when(
        F.col("account").startswith(F.col("customer_prefix")), _control("customer_control", DEFAULT_CUSTOMER_CONTROL)
    )


def trial_balance(entries: DataFrame, books: DataFrame, accounts: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Opening balance, movements and closing balance of every general account in
    its book's fiscal year, customers and suppliers under their control accounts,
    with subtotals at each level of the account number.

    The ledger is read once and summed per account; the four levels are summed from
    those few rows.
    """
    settings = book_settings(books).drop("company_name")
    is_opening = F.col("journal").eqNullSafe(OPENING_JOURNAL)
    moved = lambda c: F.sum(F.when(~is_opening, F.col(c)).otherwise(0)).alias(c)
    by_account = (
        _within_year(dated_lines(entries, ["journal"], deduplicated), settings)
        .groupBy("book_id", F.coalesce(_control_account(), "account").alias("general"))
        .agg(F.sum(F.when(is_opening, F.col("debit") - F.col("credit")).otherwise(0)).alias("opening"), moved("debit"), moved("credit"))
    )
    levels = F.posexplode(F.array(*[F.substring("general", 1, n) for n in range(1, GENERAL_LEVEL)], F.col("general"))).alias("above", "account")
    totals = by_account.select("*", levels).groupBy("book_id", (F.col("above") + 1).alias("level"), "account")
    totals = totals.agg(*[F.sum(c).alias(c) for c in ("opening", "debit", "credit")])
    labels = account_labels(accounts).select("book_id", "account", F.lit(GENERAL_LEVEL).alias("level"), "account_label")
    return totals.join(labels, ["book_id", "account", "level"], "left").select(
        "book_id",
        "level",
        "account",
        F.coalesce("account_label", F.lit("")).alias("label"),
        *[to_money(c).alias(c) for c in ("opening", "debit", "credit")],
        to_money(F.col("opening") + F.col("debit") - F.col("credit")).alias("closing"),
    )


def tax_audit_lines(entries: DataFrame, books: DataFrame, accounts: DataFrame, deduplicated: bool = False) -> DataFrame:
    """The accounting lines of every book's fiscal year with their entry's
    number, general account and, for customers and suppliers, party account."""
    settings = book_settings(books).drop("company_name")
    text = lambda c: F.coalesce(c, F.lit(""))
    # A copy has the id of its line, so entries are the same with copies left in.
    stored = _within_year(dated_lines(entries, ["journal", "voucher"], deduplicated=True), settings)
    numbers = _numbered_entries(stored.withColumn("voucher", text(F.col("voucher"))))
    lines = accounting_lines_by_block(entries, [*DATED_COLUMNS, "journal", "voucher", "label"], deduplicated, within=["account"])
    lines = _within_year(_dated(lines), settings)
    control = _control_account()
    lines = lines.select(
        "book_id", "entry_id", "id_block", "account", "journal", "entry_date", F.coalesce(control, "account").alias("general_account"),
        F.when(control.isNotNull(), F.col("account")).otherwise("").alias("party_account"), control.isNotNull().alias("is_party"),
        text(F.col("voucher")).alias("voucher"), text(F.col("label")).alias("label"), "debit", "credit",
    )
    # A chart may be large, so no task holds all labels; a book has only two control accounts.
    labels = account_labels(accounts).select("book_id", "account", "account_label")
    controls = F.array(_control("supplier_control", DEFAULT_SUPPLIER_CONTROL), _control("customer_control", DEFAULT_CUSTOMER_CONTROL))
    control_labels = labels.join(settings.select("book_id", F.explode(controls).alias("account")), ["book_id", "account"], "left_semi")
    control_labels = control_labels.select("book_id", F.col("account").alias("general_account"), F.col("account_label").alias("control_label"))
    # Labels go to the blocks of lines that use them, which are fewer and narrower than lines.
    used = accounting_lines(entries, ["account"], deduplicated=True).select("book_id", "account", id_block().alias("id_block")).distinct()
    block_labels = used.join(labels.hint("merge"), ["book_id", "account"])
    lines = lines.join(block_labels.hint("merge"), ["book_id", "account", "id_block"], "left").join(control_labels, ["book_id", "general_account"], "left")
    same_journal = F.col("journal").eqNullSafe(F.col("entry_journal"))
    keys = ["book_id", "entry_date", "voucher"]
    numbered = lines.alias("l").join(numbers.alias("n"), [F.col(f"l.{k}") == F.col(f"n.{k}") for k in keys] + [same_journal])
    return numbered.select(
        "l.book_id", "entry_id", F.col("entry_number").cast("bigint").alias("entry_number"), "journal", "l.entry_date", "general_account",
        text(F.when(F.col("is_party"), F.col("control_label")).otherwise(F.col("account_label"))).alias("general_label"), "party_account",
        F.when(F.col("party_account") == "", "").otherwise(text(F.col("account_label"))).alias("party_label"),
        "l.voucher", "label", "debit", "credit",
    )
