"""Account totals that follow ledger lines as they arrive.

Lines may arrive in any order and more than once, however far apart. Which lines have
been seen is kept in Spark's state store, in the stream's checkpoint; each micro-batch
writes what its new lines add to every account, as one folder named after the batch.
A repeated batch writes the same folder again, so totals neither lose nor repeat a
line when the stream stops at any point. Every ``SNAPSHOT_EVERY`` batches the changes
so far are added up, so that reading the totals never gathers more folders than that.

The state grows with the number of ledger lines; for a large ledger, set the session's
state store to RocksDB, which keeps it on disk.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerspark.functions import to_money
from ledgerspark.operators.ledger import ACCOUNTING_LINE
from ledgerspark.schemas import ENTRIES

SNAPSHOT_EVERY = 50
TOTALS = "book_id long, account string, debit decimal(19,2), credit decimal(19,2), entry_count long, last_date date"


def _added_up(changes: DataFrame) -> DataFrame:
    return changes.groupBy("book_id", "account").agg(
        to_money(F.sum("debit")).alias("debit"), to_money(F.sum("credit")).alias("credit"),
        F.sum("entry_count").alias("entry_count"), F.max("last_date").alias("last_date"),
    )


def _read(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The tables at those of ``paths`` that exist."""
    found = spark.createDataFrame([], TOTALS)
    for path in paths:
        try:
            found = found.unionByName(spark.read.parquet(path))
        except AnalysisException:
            continue  # a batch without new lines may have written nothing
    return found


def _before(spark: SparkSession, out_root: str, batch_id: int) -> DataFrame:
    """Changes of all batches before ``batch_id``: the last snapshot and those since."""
    start = batch_id - 1 - (batch_id - 1) % SNAPSHOT_EVERY if batch_id else 0
    paths = [f"{out_root}/snapshots/before={start}"] * (start > 0) + [f"{out_root}/changes/batch={n}" for n in range(start, batch_id)]
    return _read(spark, paths)


def write_changes(new_lines: DataFrame, batch_id: int, out_root: str) -> None:
    """Write what one micro-batch adds to the totals of its accounts."""
    spark = new_lines.sparkSession
    if batch_id and batch_id % SNAPSHOT_EVERY == 0:
        _added_up(_before(spark, out_root, batch_id)).write.mode("overwrite").parquet(f"{out_root}/snapshots/before={batch_id}")
    ones = new_lines.select("book_id", "account", "debit", "credit", F.lit(1).cast("long").alias("entry_count"), F.col("entry_date").alias("last_date"))
    _added_up(ones).write.mode("overwrite").parquet(f"{out_root}/changes/batch={batch_id}")
    spark.range(batch_id, batch_id + 1).toDF("batch").write.mode("append").parquet(f"{out_root}/batches")


def live_account_balances(spark: SparkSession, out_root: str) -> DataFrame:
    """Every account's totals over all lines that have arrived: debit, credit,
    entry_count and last_date."""
    try:
        last = spark.read.parquet(f"{out_root}/batches").agg(F.max("batch")).first()[0]
    except AnalysisException:
        return spark.createDataFrame([], TOTALS)
    return _added_up(_before(spark, out_root, last + 1))


def start_balance_stream(
    spark: SparkSession, entries_dir: str, out_root: str, checkpoint_dir: str, files_per_batch: int = 1, processing_time: str | None = None
) -> StreamingQuery:
    """Follow the ledger files that arrive in ``entries_dir``, without end if
    ``processing_time`` (such as '1 minute') is given, else up to those there now.

    ``checkpoint_dir`` must be on storage that all executors share, and kept with
    ``out_root``: together they are the stream's progress.
    """
    lines = spark.readStream.schema(ENTRIES).option("maxFilesPerTrigger", files_per_batch).parquet(entries_dir)
    new_lines = (
        lines.filter(F.col("line_type") == ACCOUNTING_LINE)
        .select("book_id", "entry_id", "account", "debit", "credit", F.date_add("period", F.col("day") - 1).alias("entry_date"))
        .dropDuplicates(["book_id", "entry_id"])
    )
    writer = new_lines.writeStream.foreachBatch(lambda batch, batch_id: write_changes(batch, batch_id, out_root)).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)).start()
