"""Text files for people outside: the paid-leave provision report in the firm's
spreadsheet format, and the accounting entries that tax auditors require.

The leave report is one semicolon-separated text file per payroll book, Windows-1252 encoded,
with a French header line, dates as dd/MM/yyyy and numbers with a decimal
comma.  Fields are written as they are: no quoting, no trimming.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions import format_decimal_comma
from ledgerspark.operators.payroll import LEAVE_COLUMNS
from ledgerspark.schemas import MONEY

# Header of the report file, one name per column, in column order.
REPORT_HEADER = [
    "Période",
    "Numéro",
    "nom",
    "JoursDusN_1",
    "JoursPrisN_1",
    "SoldeJoursN_1",
    "ProvisionN_1",
    "MontantPrisN_1",
    "SoldeProvisionN_1",
    "JoursDusN",
    "JoursPrisN",
    "SoldeJoursN",
    "ProvisionN",
    "MontantPrisN",
    "SoldeProvisionN",
    "TotalProvision",
]

JAVA_CHARSETS = "spark.sql.legacy.javaCharsets"
REPORT_COLUMNS = ["period", "employee_id", "name"] + LEAVE_COLUMNS


def _as_text(provision: DataFrame) -> DataFrame:
    return provision.select(
        "book_id",
        F.col("period").alias("_period"),
        F.date_format("period", "dd/MM/yyyy").alias("period"),
        "employee_id",
        "name",
        *[F.coalesce(format_decimal_comma(c), F.lit("")).alias(c) for c in LEAVE_COLUMNS],
    )


def leave_provision_report(provision: DataFrame) -> DataFrame:
    """Report rows as text, ordered by book, period and employee id.

    Measures are rounded half-even to 2 places and written with a decimal
    comma, one trailing zero dropped when the second decimal is 0; a null
    measure is an empty field.
    """
    return _as_text(provision).orderBy("book_id", "_period", "employee_id").drop("_period")


def write_leave_report(provision: DataFrame, out_dir: str) -> None:
    """Write one report file per payroll book under ``out_dir/book_id=<id>/``.

    Rows are hash-partitioned by book so that each book's rows are written
    by one task into one file, sorted within it by period and employee.
    The session's charset setting is widened for the Windows-1252 encoder while
    the files are written.
    """
    conf = provision.sparkSession.conf
    charsets = conf.get(JAVA_CHARSETS, "false")
    conf.set(JAVA_CHARSETS, "true")
    try:
        _write_files(provision, out_dir)
    finally:
        conf.set(JAVA_CHARSETS, charsets)


def _write_files(provision: DataFrame, out_dir: str) -> None:
    text = _as_text(provision)
    renamed = (
        text.repartition("book_id")
        .sortWithinPartitions("book_id", "_period", "employee_id")
        .select("book_id", *[F.col(c).alias(h) for c, h in zip(REPORT_COLUMNS, REPORT_HEADER)])
    )
    (
        renamed.write.mode("overwrite")
        .partitionBy("book_id")
        .option("header", True)
        .option("sep", ";")
        .option("encoding", "windows-1252")
        .option("lineSep", "\n")
        .option("quote", "")
        .option("escape", "")
        .option("quoteAll", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", "")
        .option("nullValue", "")
        .csv(out_dir)
    )


# The 18 fields of the accounting-entries file, in their official order, and
# the columns that fill them; fields without a column stay empty.
AUDIT_FIELDS = {
    "JournalCode": "journal",
    "JournalLib": "journal",
    "EcritureNum": "entry_number",
    "EcritureDate": "entry_date",
    "CompteNum": "general_account",
    "CompteLib": "general_label",
    "CompAuxNum": "party_account",
    "CompAuxLib": "party_label",
    "PieceRef": "voucher",
    "PieceDate": "entry_date",
    "EcritureLib": "label",
    "Debit": "debit",
    "Credit": "credit",
    "EcritureLet": None,
    "DateLet": None,
    "ValidDate": "entry_date",
    "Montantdevise": None,
    "Idevise": None,
}


def write_audit_files(lines: DataFrame, out_dir: str) -> None:
    """Write one tab-separated file per book under ``out_dir/book_id=<id>/``, in
    order of entry number, with a header line.

    Dates are yyyyMMdd and amounts have a decimal comma. Tabs and line breaks
    inside values become spaces. A book's file is written by one task, which
    sorts its lines on disk where they don't fit in memory.
    """
    types = {f.name: f.dataType.typeName() for f in lines.schema.fields}

    def field(name: str | None) -> Column:
        if name is None:
            return F.lit("")
        if types[name] == "date":
            return F.date_format(name, "yyyyMMdd")
        if types[name] == "decimal":
            return F.translate(F.col(name).cast(MONEY).cast("string"), ".", ",")
        return F.regexp_replace(F.col(name).cast("string"), r"[\t\r\n\x0B\f\u0085\u2028\u2029]", " ")

    values = [F.coalesce(field(name), F.lit("")) for name in AUDIT_FIELDS.values()]
    rows = lines.select("book_id", "entry_number", "entry_id", F.concat_ws("\t", *values).alias("value"))
    headers = lines.select("book_id").distinct().select(
        "book_id", F.lit(0).cast("long").alias("entry_number"), F.lit(None).cast("long").alias("entry_id"), F.lit("\t".join(AUDIT_FIELDS)).alias("value")
    )
    ordered = headers.unionByName(rows).repartition("book_id").sortWithinPartitions("book_id", "entry_number", "entry_id")
    ordered.select("book_id", "value").write.partitionBy("book_id").text(out_dir)
