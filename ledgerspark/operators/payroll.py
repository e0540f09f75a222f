"""Payroll: employee rosters and listings, presence, work stoppages and the
paid-leave provision.

Employment dates come from two contract slots (entry1/exit1, entry2/exit2).
The application's "no date" (1899-12-30) and null both mean "none", and the
rules rely on "none" sorting before every real date, so dates are compared
with "none" read as 1899-12-30 and turned back into null on output.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType

from ledgerspark.functions import NO_DATE, month_start, no_date_to_null, pad_left_zeros, remove_spaces
from ledgerspark.operators.books import PAYROLL_KIND

LEAVE_MEASURE = DecimalType(38, 8)
# Paid-leave provision rate: 10% of the leave pay base.
PROVISION_RATE = Decimal("0.1")
DEFAULT_STOPPAGES_SINCE = dt.date(2020, 6, 1)


def _none() -> Column:
    """The "none" date: 1899-12-30, earlier than every real date."""
    return F.lit(NO_DATE)


def _z(c: str) -> Column:
    """Date with null read as "none" (1899-12-30, earlier than all real dates)."""
    return F.coalesce(F.col(c), _none())


def _out(c: Column) -> Column:
    """"None" back to null."""
    return F.when(c == _none(), F.lit(None).cast(DateType())).otherwise(c)


def roster_entry(e1: Column, x1: Column, e2: Column) -> Column:
    """Effective entry: the second contract's entry when it is later than the
    first entry, or a real date on or after the first exit; else the first entry."""
    return F.when((e2 > e1) | ((e2 >= x1) & (e2 != _none())), e2).otherwise(e1)


def roster_exit(e1: Column, x1: Column, e2: Column, x2: Column) -> Column:
    """Effective exit: the first exit while there is no second contract (and
    it is not before the first entry); else a real second exit not before the
    second entry; else none."""
    return F.when((x1 >= e1) & (e2 == _none()), x1).when((x2 >= e2) & (x2 != _none()), x2).otherwise(_none())


def employee_identities(employees: DataFrame, employee_fields: DataFrame) -> DataFrame:
    """Employees that have a custom-field record, with their external id.

    Inner join on exactly equal (book_id, employee_id); an employee with two
    field rows appears twice."""
    return employees.join(employee_fields, ["book_id", "employee_id"], "inner")


def usual_name() -> Column:
    married = F.col("married_name")
    return F.when(married.isNotNull() & (married != ""), married).otherwise(F.col("birth_name"))


def employee_roster(employees: DataFrame, employee_fields: DataFrame) -> DataFrame:
    """Roster: padded ids, usual name and effective entry and exit dates."""
    e1, x1, e2, x2 = _z("entry1"), _z("exit1"), _z("entry2"), _z("exit2")
    return employee_identities(employees, employee_fields).select(
        "book_id",
        pad_left_zeros(remove_spaces("employee_id"), 6).alias("employee_id"),
        pad_left_zeros("external_id", 6).alias("external_id"),
        usual_name().alias("usual_name"),
        "first_name",
        _out(roster_entry(e1, x1, e2)).alias("entry_date"),
        _out(roster_exit(e1, x1, e2, x2)).alias("exit_date"),
    )


def employee_listing(employees: DataFrame, employee_fields: DataFrame, corrected: bool = False) -> DataFrame:
    """Listing: raw id, full name (usual name, a space, first name), the later
    of the two entries, and the exit.

    The listing's own exit is exit2 whenever exit2 is not null, even when it
    holds the "no date" value, else exit1; so an employee with one ended
    contract and a "no date" second exit shows no exit.  ``corrected=True``
    uses the roster's exit rule instead.
    """
    e1, x1, e2, x2 = _z("entry1"), _z("exit1"), _z("entry2"), _z("exit2")
    if corrected:
        exit_date = roster_exit(e1, x1, e2, x2)
    else:
        exit_date = F.when(F.col("exit2").isNotNull(), F.col("exit2")).otherwise(x1)
    full_name = F.concat(
        F.coalesce(usual_name(), F.lit("")), F.lit(" "), F.coalesce(F.col("first_name"), F.lit(""))
    )
    return employee_identities(employees, employee_fields).select(
        "book_id",
        "employee_id",
        full_name.alias("full_name"),
        _out(F.greatest(e1, e2)).alias("entry_date"),
        _out(exit_date).alias("exit_date"),
    )


def present_at(month: Column) -> Column:
    """Employed on ``month`` (a first of month): entered on or before it and
    not left before it; an employee without dates is present."""
    entry, leave = F.col("entry_date"), F.col("exit_date")
    return (entry.isNull() | (entry <= month)) & (leave.isNull() | (leave >= month))


def employees_present(employees: DataFrame, employee_fields: DataFrame, books: DataFrame) -> DataFrame:
    """Roster rows of each payroll book employed on the first day of the
    book's current pay period (repeats kept)."""
    periods = (
        books.filter(F.col("kind") == PAYROLL_KIND)
        .select("book_id", month_start(no_date_to_null("pay_period")).alias("month"))
        .filter(F.col("month").isNotNull())
    )
    roster = employee_roster(employees, employee_fields)
    return roster.join(periods, "book_id", "inner").filter(present_at(F.col("month"))).select(
        "book_id", "month", "employee_id", "external_id", "usual_name", "first_name", "entry_date", "exit_date"
    )


def distinct_present(employees: DataFrame, employee_fields: DataFrame, books: DataFrame) -> DataFrame:
    return employees_present(employees, employee_fields, books).distinct()


def monthly_presence(employees: DataFrame, employee_fields: DataFrame, payslips: DataFrame) -> DataFrame:
    """For every payroll book and each of its payslip months, the distinct
    roster identities employed on that month.

    Not a range join: each roster row is expanded into the calendar months it
    can cover, clamped to its book's payslip span, and those candidates meet
    the book's months on an equi-join of (book_id, month); the exact
    first-of-month test then runs on the matches.  Work grows with the
    presence rows produced, never with employees x months of a book.
    """
    months = payslips.select("book_id", F.col("period").alias("month")).distinct()
    spans = months.groupBy("book_id").agg(
        F.min(month_start("month")).alias("first_month"), F.max(month_start("month")).alias("last_month")
    )
    roster = employee_roster(employees, employee_fields).select(
        "book_id", "employee_id", "external_id", "usual_name", "entry_date", "exit_date"
    )
    start = F.greatest(F.coalesce(month_start("entry_date"), F.col("first_month")), F.col("first_month"))
    stop = F.least(F.coalesce(month_start("exit_date"), F.col("last_month")), F.col("last_month"))
    candidates = roster.join(spans, "book_id", "inner").select(
        "book_id",
        "employee_id",
        "external_id",
        "usual_name",
        "entry_date",
        "exit_date",
        F.explode(
            F.when(start <= stop, F.sequence(start, stop, F.expr("INTERVAL 1 MONTH"))).otherwise(
                F.array().cast("array<date>")
            )
        ).alias("calendar_month"),
    )
    keyed_months = months.withColumn("calendar_month", month_start("month"))
    return (
        candidates.join(keyed_months, ["book_id", "calendar_month"], "inner")
        .filter(present_at(F.col("month")))
        .select("book_id", "month", "employee_id", "external_id", "usual_name")
        .distinct()
    )


def employee_id_map(employees: DataFrame, employee_fields: DataFrame) -> DataFrame:
    """Per book, export id -> internal id.

    export_id is the external id unless null or '', else the internal id
    (spaces removed), left-padded with '0' to 6; when several employees
    share an export id the one with the highest seq wins."""
    internal = remove_spaces("employee_id")
    ext = F.col("external_id")
    export = pad_left_zeros(F.when(ext.isNotNull() & (ext != ""), ext).otherwise(internal), 6)
    return (
        employees.join(employee_fields, ["book_id", "employee_id"], "left")
        .select("book_id", "seq", export.alias("export_id"), internal.alias("internal_id"))
        .groupBy("book_id", "export_id")
        .agg(F.max_by("internal_id", "seq").alias("internal_id"))
    )


def work_stoppages(stoppages: DataFrame, since: dt.date = DEFAULT_STOPPAGES_SINCE) -> DataFrame:
    """Stoppages starting on or after ``since``, employee ids without spaces."""
    return stoppages.filter(F.col("start_date") >= F.lit(since)).select(
        "book_id", remove_spaces("employee_id").alias("employee_id"), "reason", "start_date"
    )


def stoppages_by_employee(stoppages: DataFrame, since: dt.date = DEFAULT_STOPPAGES_SINCE) -> DataFrame:
    """Per employee, the ascending list of stoppage start dates since ``since``."""
    return (
        work_stoppages(stoppages, since)
        .groupBy("book_id", "employee_id")
        .agg(F.sort_array(F.collect_list("start_date")).alias("start_dates"))
    )


PAYSLIP_MEASURES = [
    "leave_base",
    "days_accrued",
    "day_rate",
    "days_booked",
    "open_days_due",
    "open_days_taken",
    "open_provision",
    "open_amount_taken",
    "open_prior_days_due",
    "open_prior_days_taken",
    "open_prior_provision",
    "open_prior_amount_taken",
]


def named_payslips(payslips: DataFrame, employees: DataFrame) -> DataFrame:
    """Distinct payslips with "birth_name first_name" of every matching
    employee; a payslip of an unknown employee keeps one row named ' '."""
    names = employees.select("book_id", "employee_id", "birth_name", "first_name")
    name = F.concat(
        F.coalesce("birth_name", F.lit("")), F.lit(" "), F.coalesce("first_name", F.lit(""))
    )
    return (
        payslips.distinct()
        .join(names, ["book_id", "employee_id"], "left")
        .select("book_id", "period", "employee_id", name.alias("name"), *PAYSLIP_MEASURES)
    )


LEAVE_COLUMNS = [
    "prior_days_due",
    "prior_days_taken",
    "prior_days_left",
    "prior_provision",
    "prior_amount_taken",
    "prior_provision_left",
    "days_due",
    "days_taken",
    "days_left",
    "provision",
    "amount_taken",
    "provision_left",
    "total_provision",
]


def _strict_least(a: Column, b: Column) -> Column:
    """least() that is null when either side is null (Spark's skips nulls)."""
    return F.when(a.isNull() | b.isNull(), F.lit(None)).otherwise(F.least(a, b))


def _plus_if(base: Column, condition: Column, extra: Column) -> Column:
    """base, plus extra when the condition holds; null if any input is null."""
    return F.when(condition.isNull(), F.lit(None)).otherwise(
        base + F.when(condition, extra).otherwise(F.lit(0))
    )


def leave_provision(named: DataFrame) -> DataFrame:
    """Paid-leave provision per payslip, charging leave to the prior leave
    year first; exact decimals, a measure using a null is null.

    Each payslip carries its own cumulative inputs, so rows are independent:
    one projection, no shuffle.
    """
    c = F.col
    open_prior = c("open_prior_days_due") - c("open_prior_days_taken")
    used = _strict_least(c("days_booked"), open_prior)
    rest = c("days_booked") - used
    prior_days_taken = c("open_prior_days_taken") + used
    prior_days_left = c("open_prior_days_due") - prior_days_taken
    prior_amount_taken = _plus_if(c("open_prior_amount_taken"), open_prior > 0, c("day_rate") * used)
    prior_provision_left = F.when(c("open_prior_days_due").isNull(), F.lit(None)).otherwise(
        F.when(
            c("open_prior_days_due") > 0,
            c("open_prior_provision") - c("open_prior_amount_taken") - c("day_rate"),
        ).otherwise(F.lit(0))
    )
    days_due = c("open_days_due") + c("days_accrued")
    days_taken = _plus_if(c("open_days_taken"), prior_days_left == 0, rest)
    provision = c("leave_base") * F.lit(PROVISION_RATE) + c("open_provision")
    amount_taken = _plus_if(c("open_amount_taken"), days_taken > 0, c("day_rate"))
    provision_left = provision - amount_taken
    values = {
        "prior_days_due": c("open_prior_days_due"),
        "prior_days_taken": prior_days_taken,
        "prior_days_left": prior_days_left,
        "prior_provision": c("open_prior_provision"),
        "prior_amount_taken": prior_amount_taken,
        "prior_provision_left": prior_provision_left,
        "days_due": days_due,
        "days_taken": days_taken,
        "days_left": days_due - days_taken,
        "provision": provision,
        "amount_taken": amount_taken,
        "provision_left": provision_left,
        "total_provision": provision_left + prior_provision_left,
    }
    return named.select(
        "book_id",
        "period",
        "employee_id",
        "name",
        *[values[k].cast(LEAVE_MEASURE).alias(k) for k in LEAVE_COLUMNS],
    )


def headcount_by_day(employees: DataFrame, employee_fields: DataFrame, books: DataFrame) -> DataFrame:
    """Number of employees of each payroll book on every day of its year, the days
    of entry and exit included.

    Employment periods become two changes each, and the headcount is their running
    total, so no employee is expanded into days. Of someone with several roster rows
    only the days that earlier rows don't cover are added.
    """
    years = books.filter(F.col("kind") == PAYROLL_KIND).select(
        "book_id", no_date_to_null("fy_start").alias("first"), no_date_to_null("fy_end").alias("last")
    )
    held = employee_roster(employees, employee_fields).join(years, "book_id").select(
        "book_id",
        "employee_id",
        F.greatest("entry_date", "first").alias("starts"),
        F.least("exit_date", "last").alias("ends"),
    ).filter(F.col("starts") <= F.col("ends"))
    earlier = Window.partitionBy("book_id", "employee_id").orderBy("starts", "ends").rowsBetween(Window.unboundedPreceding, -1)
    held = held.withColumn("starts", F.greatest("starts", F.date_add(F.max("ends").over(earlier), 1))).filter(F.col("starts") <= F.col("ends"))
    changes = F.explode(F.array(F.struct(F.col("starts").alias("day"), F.lit(1).alias("change")), F.struct(F.date_add("ends", 1).alias("day"), F.lit(-1).alias("change"))))
    days = years.filter(F.col("first") <= F.col("last")).select("book_id", F.explode(F.sequence("first", "last")).alias("day"), F.lit(0).alias("change"), F.lit(True).alias("asked"))
    changed = held.select("book_id", changes.alias("c")).select("book_id", "c.day", "c.change", F.lit(False).alias("asked"))
    # A book has one row for each day of its year here.
    by_day = days.unionByName(changed).groupBy("book_id", "day").agg(F.sum("change").alias("change"), F.max("asked").alias("asked"))
    running = F.sum("change").over(Window.partitionBy("book_id").orderBy("day"))
    return by_day.withColumn("headcount", running).filter("asked").select("book_id", "day", "headcount")


def conflicting_payslips(payslips: DataFrame) -> DataFrame:
    """(book_id, employee_id, period) with payslips that differ."""
    keys = ["book_id", "employee_id", "period"]
    return payslips.distinct().groupBy(*keys).count().filter("count > 1").select(*keys)


def leave_carry_over(payslips: DataFrame) -> DataFrame:
    """Payslips whose opening leave balance isn't the closing one of the employee's
    payslip before, even if months lie between.

    ``carried`` is what the balance would be had everything since the employee's
    first payslip been carried over. Employees with conflicting payslips are left
    out: their balances have no order.
    """
    employee = ["book_id", "employee_id"]
    slips = payslips.distinct().join(conflicting_payslips(payslips).select(*employee).distinct(), employee, "left_anti")
    opening = F.col("open_days_due") - F.col("open_days_taken") + F.col("open_prior_days_due") - F.col("open_prior_days_taken")
    change = F.col("days_accrued") - F.col("days_booked")
    # An employee has one payslip a month.
    order = Window.partitionBy(*employee).orderBy("period")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    told = slips.select(
        *employee,
        "period",
        opening.alias("opening"),
        F.lag(opening + change).over(order).alias("expected"),
        (F.first(opening).over(before) + F.sum(change).over(before)).alias("carried"),
    )
    days = lambda c: F.col(c).cast("decimal(19,4)").alias(c)
    return told.filter(F.col("opening") != F.col("expected")).select(*employee, "period", days("opening"), days("expected"), days("carried"))
