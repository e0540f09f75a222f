"""Declared schemas of the exported accounting and payroll tables.

Every table is read with these types, never inferred: account numbers keep
their leading zeros, money is exact ``decimal(19,2)`` and leave quantities
``decimal(15,4)``.  ``book_id`` leads every table so that all joins, groups
and windows can be keyed by company first.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(19, 2)
QTY = DecimalType(15, 4)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


BOOKS = _struct(
    ("book_id", LongType()),
    ("company_code", StringType()),
    ("kind", StringType()),
    ("company_name", StringType()),
    ("fy_start", DateType()),
    ("fy_end", DateType()),
    ("validated_through", DateType()),
    ("closed_through", DateType()),
    ("supplier_control", StringType()),
    ("customer_control", StringType()),
    ("class0_role", StringType()),
    ("exit_date", DateType()),
    ("pay_period", DateType()),
)

ENTRIES = _struct(
    ("book_id", LongType()),
    ("entry_id", LongType()),
    ("account", StringType()),
    ("journal", StringType()),
    ("folio", IntegerType()),
    ("folio_line", LongType()),
    ("period", DateType()),
    ("day", IntegerType()),
    ("debit", MONEY),
    ("credit", MONEY),
    ("line_type", StringType()),
    ("sub_line", IntegerType()),
    ("label", StringType()),
    ("voucher", StringType()),
    ("due_date", DateType()),
    ("simple_due_date", DateType()),
    ("centre", StringType()),
    ("simple_centre", StringType()),
    ("split_amount", MONEY),
    ("nature", StringType()),
    ("input_type", StringType()),
    ("split_percent", QTY),
    ("operator", StringType()),
    ("entered_at", TimestampNTZType()),
    ("state", IntegerType()),
    ("party_flag", IntegerType()),
    ("document_ref", StringType()),
)

ACCOUNTS = _struct(
    ("book_id", LongType()),
    ("account", StringType()),
    ("account_type", StringType()),
    ("account_label", StringType()),
    ("control_account", StringType()),
    ("debit", MONEY),
    ("credit", MONEY),
    ("debit_after_year", MONEY),
    ("credit_after_year", MONEY),
    ("entry_count", LongType()),
    ("next_letter", StringType()),
)

JOURNAL_TOTALS = _struct(
    ("book_id", LongType()),
    ("journal", StringType()),
    ("period", DateType()),
    ("folio", IntegerType()),
    ("line_count", LongType()),
    ("next_line", LongType()),
    ("debit_customer", MONEY),
    ("credit_customer", MONEY),
    ("debit_supplier", MONEY),
    ("credit_supplier", MONEY),
    ("debit_class15", MONEY),
    ("credit_class15", MONEY),
    ("debit_class67", MONEY),
    ("credit_class67", MONEY),
)

POSTINGS = _struct(
    ("seq", LongType()),
    ("book_id", LongType()),
    ("account", StringType()),
    ("journal", StringType()),
    ("folio", IntegerType()),
    ("entry_date", DateType()),
    ("label", StringType()),
    ("debit", MONEY),
    ("credit", MONEY),
    ("voucher", StringType()),
    ("centre", StringType()),
    ("due_date", DateType()),
)

COST_CENTRE_RULES = _struct(
    ("seq", LongType()),
    ("book_id", LongType()),
    ("account", StringType()),
    ("centre", StringType()),
)

CYCLES = _struct(
    ("seq", LongType()),
    ("book_id", LongType()),
    ("cycle", StringType()),
    ("template", StringType()),
    ("cycle_label", StringType()),
    ("last_attachment", LongType()),
    ("account_list", StringType()),
)

REVIEW_NOTES = _struct(
    ("book_id", LongType()),
    ("account", StringType()),
    ("note_type", IntegerType()),
    ("note_index", LongType()),
    ("note_ref", StringType()),
    ("file_name", StringType()),
)

EMPLOYEES = _struct(
    ("seq", LongType()),
    ("book_id", LongType()),
    ("employee_id", StringType()),
    ("birth_name", StringType()),
    ("married_name", StringType()),
    ("first_name", StringType()),
    ("entry1", DateType()),
    ("exit1", DateType()),
    ("entry2", DateType()),
    ("exit2", DateType()),
)

EMPLOYEE_FIELDS = _struct(
    ("book_id", LongType()),
    ("employee_id", StringType()),
    ("external_id", StringType()),
)

PAYSLIPS = _struct(
    ("book_id", LongType()),
    ("period", DateType()),
    ("employee_id", StringType()),
    ("leave_base", QTY),
    ("days_accrued", QTY),
    ("day_rate", QTY),
    ("days_booked", QTY),
    ("open_days_due", QTY),
    ("open_days_taken", QTY),
    ("open_provision", QTY),
    ("open_amount_taken", QTY),
    ("open_prior_days_due", QTY),
    ("open_prior_days_taken", QTY),
    ("open_prior_provision", QTY),
    ("open_prior_amount_taken", QTY),
)

STOPPAGES = _struct(
    ("book_id", LongType()),
    ("employee_id", StringType()),
    ("reason", StringType()),
    ("start_date", DateType()),
)

# Firm-wide directory tables: no book_id.
PARTIES = _struct(
    ("code", StringType()),
    ("name", StringType()),
    ("is_client", StringType()),
)

CLIENTS = _struct(("code", StringType()),)

# Supporting documents held as table rows instead of a folder of files.
STORED_DOCUMENTS = StructType(
    [
        StructField("book_id", LongType(), True),
        StructField("file_name", StringType(), True),
        StructField("source_path", StringType(), True),
        StructField("content", BinaryType(), True),
        StructField("md5", StringType(), True),
    ]
)

TABLES: dict[str, StructType] = {
    "books": BOOKS,
    "entries": ENTRIES,
    "accounts": ACCOUNTS,
    "journal_totals": JOURNAL_TOTALS,
    "postings": POSTINGS,
    "cost_centre_rules": COST_CENTRE_RULES,
    "cycles": CYCLES,
    "review_notes": REVIEW_NOTES,
    "employees": EMPLOYEES,
    "employee_fields": EMPLOYEE_FIELDS,
    "payslips": PAYSLIPS,
    "stoppages": STOPPAGES,
    "parties": PARTIES,
    "clients": CLIENTS,
}

LEDGER_TABLES = ("entries", "books", "accounts", "journal_totals", "postings", "cost_centre_rules")
PAYROLL_TABLES = ("employees", "employee_fields", "payslips", "stoppages")

__all__ = [
    "MONEY",
    "QTY",
    "TABLES",
    "LEDGER_TABLES",
    "PAYROLL_TABLES",
]
