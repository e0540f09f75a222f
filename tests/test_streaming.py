"""Continuous posting: the stream posts what the batch poster posts, numbers
gap-free per book, and posts each posting exactly once across restarts."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tables import sf_dir
from ledgerspark.operators import posting
from ledgerspark.sources import Tables
from ledgerspark.streaming import posting as stream

COMPARED = [
    "book_id", "seq", "line_type", "sub_line", "account", "journal", "folio", "period", "day", "debit",
    "credit", "label", "voucher", "due_date", "simple_due_date", "centre", "simple_centre", "split_amount",
]


def _run(spark, incoming, root, out, checkpoint):
    query = stream.start_posting_stream(
        spark, incoming, root, out, checkpoint, files_per_batch=1, available_now=True,
        entered_at=lambda: dt.datetime(2021, 1, 1),
    )
    query.awaitTermination()


def test_stream_survives_restart_and_matches_batch(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(stream, "SNAPSHOT_EVERY", 2)  # the fourth batch reads a snapshot
    root = sf_dir("sf0.001")
    t = Tables(spark, root)
    incoming = os.path.join(scratch_dir, "incoming")
    out = os.path.join(scratch_dir, "out")
    checkpoint = os.path.join(scratch_dir, "checkpoint")
    scattered = t.postings.withColumn("_part", F.pmod(F.xxhash64("seq"), F.lit(4)))
    # First two files arrive, the query stops, then two more arrive.
    for part in (0, 1):
        scattered.filter(F.col("_part") == part).drop("_part").write.parquet(f"{incoming}/p{part}")
    _run(spark, f"{incoming}/*", root, out, checkpoint)
    first = stream.posted_lines(spark, out).count()
    for part in (2, 3):
        scattered.filter(F.col("_part") == part).drop("_part").write.parquet(f"{incoming}/p{part}")
    _run(spark, f"{incoming}/*", root, out, checkpoint)
    # A restart with nothing new posts nothing.
    _run(spark, f"{incoming}/*", root, out, checkpoint)
    assert os.path.isdir(f"{out}/snapshots/marks/ids/before=2")
    lines = stream.posted_lines(spark, out).cache()
    assert lines.count() > first > 0

    batch = posting.post_entries(t.postings, t.books, t.entries, t.accounts, t.cost_centre_rules).lines
    got = sorted(tuple(r) for r in lines.select(COMPARED).collect())
    want = sorted(tuple(r) for r in batch.select(COMPARED).collect())
    assert got == want

    stored = t.entries.groupBy("book_id").agg(F.max("entry_id").alias("last"))
    per_book = lines.groupBy("book_id").agg(
        F.min("entry_id").alias("lo"), F.max("entry_id").alias("hi"), F.count("*").alias("n"),
        F.countDistinct("entry_id").alias("ids"),
    ).join(stored, "book_id", "left")
    for r in per_book.collect():
        assert r.lo == (r.last or 0) + 1 and r.hi - r.lo + 1 == r.n == r.ids

    e_lines = lines.filter("line_type = 'E'").alias("e")
    companions = lines.filter("line_type != 'E'").alias("c")
    paired = companions.join(
        e_lines, (F.col("c.book_id") == F.col("e.book_id")) & (F.col("c.seq") == F.col("e.seq")), "left"
    )
    assert paired.filter(
        (F.col("c.entry_id") != F.col("e.entry_id") + 1) | (F.col("c.folio_line") != F.col("e.folio_line"))
    ).count() == 0

    folio_start = t.entries.groupBy("book_id", "journal", "period").agg(F.max("folio_line").alias("last"))
    steps = e_lines.groupBy("book_id", "journal", "period").agg(
        F.min("folio_line").alias("lo"), F.max("folio_line").alias("hi"), F.count("*").alias("n")
    ).join(folio_start, ["book_id", "journal", "period"], "left")
    assert steps.filter(
        (F.col("lo") != F.coalesce("last", F.lit(0)) + 10) | (F.col("hi") - F.col("lo") != (F.col("n") - 1) * 10)
    ).count() == 0
    rejected = stream.rejected_postings(spark, out).count()
    assert rejected == posting.rejected_postings(t.postings, t.books).count()


def test_starting_marks_are_written_once(spark, scratch_dir):
    from ledgerspark.streaming import posting as stream

    assert not stream._has_starting_marks(spark, scratch_dir)
    stream.write_starting_marks(spark, sf_dir("sf0.001"), scratch_dir)
    assert stream._has_starting_marks(spark, scratch_dir)


def test_a_batch_is_prepared_once(spark, scratch_dir):
    root = sf_dir("sf0.001")
    postings = Tables(spark, root).postings
    stream.write_starting_marks(spark, root, scratch_dir)
    stream.post_micro_batch(spark, postings, 0, root, scratch_dir, lambda: dt.datetime(2021, 1, 1))
    step = lambda name: spark.read.parquet(f"{scratch_dir}/steps/{name}/batch=0")
    assert step("judged_postings").count() == postings.count()
    accounting = stream.posted_lines(spark, scratch_dir).filter("line_type = 'E'")
    assert step("prepared_postings").count() == accounting.count()
    created = spark.read.parquet(f"{scratch_dir}/accounts/batch=0")
    assert step("new_accounts").filter("created").count() == created.count()
