"""Loading, caller SQL, predicate edits and the leave report file."""

from __future__ import annotations

import glob
import os
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tables import sf_dir
from ledgerspark.operators.payroll import LEAVE_COLUMNS, LEAVE_MEASURE
from ledgerspark.sources import SchemaMismatch, load
from ledgerspark.sources.export import REPORT_HEADER, write_leave_report
from ledgerspark.sources.tables import read_table
from ledgerspark.storage import session_setting
from tables import d, table


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_load_cleans_and_running_it_again_changes_nothing(spark, scratch_dir):
    first = load.load_ledger_tables(spark, sf_dir("odd"), os.path.join(scratch_dir, "once"))
    entries = first["entries"]
    assert entries.groupBy("book_id", "entry_id").count().filter("count > 1").count() == 0
    assert entries.filter(F.col("due_date") == F.lit("1899-12-30").cast("date")).count() == 0
    raw = read_table(spark, sf_dir("odd"), "entries")
    assert entries.count() == raw.select("book_id", "entry_id").distinct().count()
    second = load.load_ledger_tables(spark, os.path.join(scratch_dir, "once"), os.path.join(scratch_dir, "twice"))
    for name in first:
        assert _rows(first[name]) == _rows(second[name]), name


def test_load_refuses_a_retyped_column(spark, scratch_dir):
    src = os.path.join(scratch_dir, "bad")
    books = read_table(spark, sf_dir("sf0.001"), "books")
    books.withColumn("fy_end", F.col("fy_end").cast("string")).write.parquet(f"{src}/books.parquet")
    with pytest.raises(SchemaMismatch):
        load.load_tables(spark, src, os.path.join(scratch_dir, "out"), ("books",))


def test_small_tables_of_many_books_are_written_by_many_tasks(spark, scratch_dir):
    rows = [dict(book_id=n, seq=n, account="60100000", centre="01") for n in range(200)]
    load.write_by_book(table(spark, "cost_centre_rules", rows), "cost_centre_rules", scratch_dir)
    files = glob.glob(f"{scratch_dir}/cost_centre_rules.parquet/book_id=*/*.parquet")
    assert len(files) == 200  # one for each book
    # A file's name begins with the number of the task that wrote it.
    tasks = min(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    assert len({os.path.basename(f).split("-")[1] for f in files}) > tasks // 2


def test_tables_of_many_books_are_written_by_more_tasks_than_cores(spark, scratch_dir):
    rows = [dict(book_id=n, seq=n, account="60100000", centre="01") for n in range(200)]
    cores = spark.sparkContext.defaultParallelism
    with session_setting(spark, "spark.sql.shuffle.partitions", str(4 * cores)):
        load.write_by_book(table(spark, "cost_centre_rules", rows), "cost_centre_rules", scratch_dir)
    files = glob.glob(f"{scratch_dir}/cost_centre_rules.parquet/book_id=*/*.parquet")
    assert len(files) == 200
    assert len({os.path.basename(f).split("-")[1] for f in files}) > 2 * cores


def test_leave_report_file_bytes(spark, scratch_dir):
    values = {c: Decimal("12.5") for c in LEAVE_COLUMNS}
    values["days_left"] = Decimal("-3.105")
    values["total_provision"] = None
    rows = [
        dict(book_id=5, period=d("2020-02-01"), employee_id="  42", name="Éloïse Dœ", **values),
        dict(book_id=5, period=d("2020-01-01"), employee_id="00042", name="A ", **values),
    ]
    schema = "book_id bigint, period date, employee_id string, name string, " + ", ".join(
        f"{c} {LEAVE_MEASURE.simpleString()}" for c in LEAVE_COLUMNS
    )
    provision = spark.createDataFrame([tuple(r[k] for k in ["book_id", "period", "employee_id", "name"] + LEAVE_COLUMNS) for r in rows], schema)
    out = os.path.join(scratch_dir, "report")
    write_leave_report(provision, out)
    files = [f for f in glob.glob(f"{out}/book_id=5/*.csv")]
    assert len(files) == 1
    data = open(files[0], "rb").read()
    lines = data.split(b"\n")
    assert lines[0] == ";".join(REPORT_HEADER).encode("cp1252")
    first = lines[1].decode("cp1252").split(";")
    assert first[:3] == ["01/01/2020", "00042", "A "]
    assert first[3] == "12,5" and first[11] == "-3,1" and first[-1] == ""
    second = lines[2].decode("cp1252").split(";")
    assert second[:3] == ["01/02/2020", "  42", "Éloïse Dœ"]


def test_run_posting_writes_lines_once_and_quarantines(spark, scratch_dir):
    import datetime as dt

    from ledgerspark.operators import posting
    from ledgerspark.plans.ledger import run_posting
    from ledgerspark.sources import Tables

    root = sf_dir("sf0.001")
    out = os.path.join(scratch_dir, "posted")
    result = run_posting(spark, root, out, dt.datetime(2021, 1, 1))
    appended = spark.read.parquet(f"{out}/entries.parquet")
    assert appended.count() == result.lines.count()
    assert appended.groupBy("book_id", "entry_id").count().filter("count > 1").count() == 0
    t = Tables(spark, root)
    assert _rows(result.rejected.select("seq")) == _rows(posting.rejected_postings(t.postings, t.books).select("seq"))
    stamped = appended.filter("line_type = 'E'").select("entered_at").distinct().collect()
    assert [r.entered_at for r in stamped] == [dt.datetime(2021, 1, 1)]
