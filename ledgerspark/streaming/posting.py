"""Post postings continuously as files of them arrive.

A Structured Streaming query reads new postings files from a folder and
posts every micro-batch with the batch operator (``operators.posting``):
closed periods are refused, centres defaulted, missing accounts created,
ids and journal line numbers continued, and E lines with their companions
emitted.

Exactly once across stops and restarts.  The file source records in its
checkpoint which files make up each micro-batch, and a batch interrupted
before its commit is run again with the same id and the same rows.  Every
output of micro-batch ``n`` therefore goes to its own folder ``batch=n``,
written with mode ``overwrite``: a replay rewrites identical rows instead of
adding copies.  Numbering only reads what earlier batches (``batch < n``)
wrote, so a replay sees the same state as the first attempt and assigns the
same ids.

The ledger is scanned once, when the query starts, for its high-water
marks (last id per book, last journal line per book, journal and month).
Each micro-batch then writes only the marks it raised, a few rows per book
and month, so a batch reads marks and the chart, never the ledger's lines.
Every ``SNAPSHOT_EVERY`` batches the marks and created accounts so far are
written together, and later batches read that snapshot and what followed it.

Layout under ``out_root``::

    lines/batch=n             ledger lines of batch n (ledger columns plus seq)
    rejected/batch=n          refused postings with their reason
    accounts/batch=n          chart rows created by batch n
    refused_accounts/batch=n  account numbers that could not be created
    steps/.../batch=n         batch n judged and prepared, and its new accounts
    marks/ids/batch=n         (book_id, last_entry_id) raised by batch n
    marks/lines/batch=n       (book_id, journal, period, last_line) raised by batch n
    marks/ids/batch=-1 ...    the starting ledger's marks
    snapshots/.../before=n    marks and accounts of all batches before n

Writing into a folder that is the query's own input is never done: the
ledger, chart and books are read from ``ledger_root`` and left unchanged.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from ledgerspark.operators import posting
from ledgerspark.schemas import ACCOUNTS, ENTRIES, POSTINGS
from ledgerspark.sources import Tables

STARTING_BATCH = -1
SNAPSHOT_EVERY = 100


def _batch_dir(out_root: str, table: str, batch_id: int) -> str:
    return f"{out_root}/{table}/batch={batch_id}"


def _snapshot_dir(out_root: str, table: str, batch_id: int) -> str:
    return f"{out_root}/snapshots/{table}/before={batch_id}"


def _read_before(spark: SparkSession, out_root: str, table: str, batch_id: int) -> DataFrame:
    """Rows that the start and the batches before ``batch_id`` wrote to
    ``table``: those of the last snapshot and of the batches since."""
    since = max(0, batch_id - 1) // SNAPSHOT_EVERY * SNAPSHOT_EVERY
    first = _snapshot_dir(out_root, table, since) if since else _batch_dir(out_root, table, STARTING_BATCH)
    return spark.read.parquet(first, *[_batch_dir(out_root, table, n) for n in range(since, batch_id)])


def _write(df: DataFrame, out_root: str, table: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(_batch_dir(out_root, table, batch_id))


def write_starting_marks(spark: SparkSession, ledger_root: str, out_root: str) -> None:
    """Write the starting ledger's marks and empty starting folders.

    Only a query's first start does this; one that was interrupted while
    writing them writes them again.
    """
    t = Tables(spark, ledger_root)
    ids, lines = posting.ledger_marks(t.entries)
    _write(ids, out_root, "marks/ids", STARTING_BATCH)
    _write(lines, out_root, "marks/lines", STARTING_BATCH)
    empty_accounts = spark.createDataFrame([], ACCOUNTS)
    _write(empty_accounts, out_root, "accounts", STARTING_BATCH)


def _has_starting_marks(spark: SparkSession, out_root: str) -> bool:
    """Whether an earlier start wrote its marks, of which ``accounts`` comes last.
    They are kept, so a batch that is repeated after its lines reached the
    ledger gets the same ids."""
    try:
        spark.read.parquet(_batch_dir(out_root, "accounts", STARTING_BATCH))
    except AnalysisException:
        return False
    return True


def _current_marks(spark: SparkSession, out_root: str, batch_id: int) -> tuple[DataFrame, DataFrame]:
    ids = (
        _read_before(spark, out_root, "marks/ids", batch_id)
        .groupBy("book_id")
        .agg(F.max("last_entry_id").alias("last_entry_id"))
    )
    lines = (
        _read_before(spark, out_root, "marks/lines", batch_id)
        .groupBy("book_id", "journal", "period")
        .agg(F.max("last_line").alias("last_line"))
    )
    return ids, lines


def write_snapshot(spark: SparkSession, out_root: str, batch_id: int) -> None:
    """Write the marks and created accounts of all batches before ``batch_id``
    together. A repeated batch writes the same rows again."""
    ids, lines = _current_marks(spark, out_root, batch_id)
    accounts = _read_before(spark, out_root, "accounts", batch_id)
    for table, rows in (("marks/ids", ids), ("marks/lines", lines), ("accounts", accounts)):
        rows.write.mode("overwrite").parquet(_snapshot_dir(out_root, table, batch_id))


def post_micro_batch(
    spark: SparkSession,
    postings: DataFrame,
    batch_id: int,
    ledger_root: str,
    out_root: str,
    entered_at: Callable[[], dt.datetime],
) -> None:
    """Post one micro-batch of postings and write its outputs (see module)."""
    if batch_id and batch_id % SNAPSHOT_EVERY == 0:
        write_snapshot(spark, out_root, batch_id)
    t = Tables(spark, ledger_root)
    chart = t.accounts.unionByName(_read_before(spark, out_root, "accounts", batch_id))
    ids, lines = _current_marks(spark, out_root, batch_id)
    batch_books = postings.select("book_id").distinct()
    marks = (
        batch_books.join(ids, "book_id", "left").select(
            "book_id", F.coalesce("last_entry_id", F.lit(0)).cast("bigint").alias("last_entry_id")
        ),
        lines.join(batch_books, "book_id", "left_semi"),
    )

    def keep(table: DataFrame, name: str) -> DataFrame:
        _write(table, out_root, f"steps/{name}", batch_id)
        return spark.read.schema(table.schema).parquet(_batch_dir(out_root, f"steps/{name}", batch_id))

    result = posting.post_entries(postings, t.books, None, chart, t.cost_centre_rules, marks=marks, keep=keep)
    # The marks are taken from the written lines, so they agree with them
    # even if the batch's plan were evaluated again.
    _write(posting.ledger_rows(result.lines, entered_at(), keep=("seq",)), out_root, "lines", batch_id)
    written = spark.read.parquet(_batch_dir(out_root, "lines", batch_id))
    _write(written.groupBy("book_id").agg(F.max("entry_id").alias("last_entry_id")), out_root, "marks/ids", batch_id)
    _write(
        written.groupBy("book_id", "journal", "period").agg(F.max("folio_line").alias("last_line")),
        out_root,
        "marks/lines",
        batch_id,
    )
    _write(result.created_accounts, out_root, "accounts", batch_id)
    _write(result.rejected, out_root, "rejected", batch_id)
    _write(result.refused_accounts, out_root, "refused_accounts", batch_id)


def start_posting_stream(
    spark: SparkSession,
    postings_dir: str,
    ledger_root: str,
    out_root: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
    available_now: bool = False,
    processing_time: str | None = None,
    entered_at: Callable[[], dt.datetime] | None = None,
) -> StreamingQuery:
    """Start posting the postings files that arrive in ``postings_dir``.

    ``checkpoint_dir`` must be on storage every executor and the driver
    share, and must be kept with ``out_root``: together they are the
    query's progress.  ``available_now`` posts what is there and stops;
    otherwise ``processing_time`` (e.g. ``'1 minute'``) sets the trigger.
    """
    if not _has_starting_marks(spark, out_root):
        write_starting_marks(spark, ledger_root, out_root)
    clock = entered_at or (lambda: dt.datetime.now().replace(microsecond=0))
    source = (
        spark.readStream.schema(POSTINGS)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(postings_dir)
    )

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        # The batch feeds several writes; keep it rather than re-reading its
        # files for each (a lost cached block is recomputed from the files).
        kept = batch.persist()
        try:
            post_micro_batch(kept.sparkSession, kept, batch_id, ledger_root, out_root, clock)
        finally:
            kept.unpersist()

    writer = source.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


POSTED_LINE = StructType(
    list(ENTRIES.fields) + [StructField("seq", LongType()), StructField("batch", IntegerType())]
)


def posted_lines(spark: SparkSession, out_root: str) -> DataFrame:
    """Every ledger line the stream has posted so far, with the batch that posted it."""
    try:
        return spark.read.parquet(f"{out_root}/lines")
    except AnalysisException:
        return spark.createDataFrame([], POSTED_LINE)


def rejected_postings(spark: SparkSession, out_root: str) -> DataFrame:
    """Every posting the stream refused, with its reason."""
    return spark.read.parquet(f"{out_root}/rejected")
