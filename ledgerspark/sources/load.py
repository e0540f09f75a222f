"""Loading exported tables: typed, "no date" values nulled, repeated export
rows kept once, written partitioned by book.

Books are dealt out to all cores before the partitioned write, however small the
table: each book is a file of its own, and creating files takes longer than filling
them. Small books land in one file each, while Spark splits a very large one by size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.functions import null_no_dates
from ledgerspark.schemas import LEDGER_TABLES, PAYROLL_TABLES
from ledgerspark.sources.delimited import read_delimited
from ledgerspark.sources.tables import read_table, table_path
from ledgerspark.storage import session_setting

# Spark merges the tasks of a small table into few large ones. Some cores would then
# create files long after the others have none left.
MERGED_TASKS = "spark.sql.adaptive.coalescePartitions.enabled"


def clean_table(df: DataFrame) -> DataFrame:
    """"No date" values nulled in every date column and exact repeated rows
    kept once (rows differing in any column are all kept)."""
    return null_no_dates(df).distinct()


def write_by_book(df: DataFrame, name: str, out_root: str, mode: str = "overwrite", other_books: str = "static") -> None:
    """Write ``df`` as ``<out_root>/<name>.parquet`` partitioned by book_id. By
    default it replaces the whole table; with ``other_books="dynamic"`` only the
    books that ``df`` holds, and with ``mode="append"`` nothing."""
    with session_setting(df.sparkSession, MERGED_TASKS, "false"):
        (
            df.hint("rebalance", "book_id")
            .write.mode(mode)
            .option("partitionOverwriteMode", other_books)
            .partitionBy("book_id")
            .parquet(table_path(out_root, name))
        )


def load_tables(spark: SparkSession, root: str, out_root: str, names: tuple[str, ...], delimited: bool = False) -> dict[str, DataFrame]:
    """Validate, clean and write each named table; return them read back
    from ``out_root`` (so later steps start from the written copy). With
    ``delimited`` the tables under ``root`` are delimited text, not Parquet."""
    for name in names:
        table = read_delimited(spark, root, name) if delimited else read_table(spark, root, name, validate=True)
        write_by_book(clean_table(table), name, out_root)
    return {name: read_table(spark, out_root, name) for name in names}


def load_ledger_tables(spark: SparkSession, root: str, out_root: str, delimited: bool = False) -> dict[str, DataFrame]:
    """Load entries, books, accounts, journal_totals, postings and cost-centre rules."""
    return load_tables(spark, root, out_root, LEDGER_TABLES, delimited)


def load_payroll_tables(spark: SparkSession, root: str, out_root: str) -> dict[str, DataFrame]:
    """Load employees, employee_fields, payslips and stoppages."""
    return load_tables(spark, root, out_root, PAYROLL_TABLES)
