"""Ledger lines as the operators read them.

The ledger (``entries``) holds three line types: ``E`` accounting lines and
their ``A`` (cost-centre) and ``T`` (due-date) companions, which repeat the
amounts.  Money aggregates therefore read ``E`` lines only.  Re-exports can
leave exact copies of a line (same book_id and entry_id); they count once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ACCOUNTING_LINE = "E"
CENTRE_LINE = "A"
DUE_DATE_LINE = "T"
OPENING_JOURNAL = "AN"
# Ids of a book whose lines stay together in one task.
ID_BLOCK = 256


def distinct_lines(
    entries: DataFrame, columns: Sequence[str] | None = None, deduplicated: bool = False
) -> DataFrame:
    """One row per (book_id, entry_id), projected to ``columns``.

    Copies of a line are exact, so a key-only ``distinct`` over
    (book_id, entry_id, columns...) is the same as keeping one row per id;
    it plans as a hash aggregate with a map-side partial step, and its
    shuffle is keyed by line id, which has no hot values even when one book
    holds a large share of the ledger.  ``deduplicated=True`` skips it for a
    ledger already cleaned on load.
    """
    cols = ["book_id", "entry_id"] + [c for c in (columns or []) if c not in ("book_id", "entry_id")]
    projected = entries.select(*cols) if columns is not None else entries
    return projected if deduplicated else projected.distinct()


def accounting_lines(
    entries: DataFrame, columns: Sequence[str] | None = None, deduplicated: bool = False
) -> DataFrame:
    """Distinct ``E`` lines.  The line-type filter runs before the dedupe so it
    reaches the Parquet scan; copies share their line type, so this is exact."""
    return distinct_lines(entries.filter(F.col("line_type") == ACCOUNTING_LINE), columns, deduplicated)


def id_block() -> Column:
    """The block of ids that a line belongs to; lines without an id share one."""
    return F.coalesce(F.floor(F.col("entry_id") / ID_BLOCK), F.lit(-1))


def accounting_lines_by_block(
    entries: DataFrame, columns: Sequence[str], deduplicated: bool = False, within: Sequence[str] = ()
) -> DataFrame:
    """The same lines as ``accounting_lines`` with their ``id_block``; those of a
    book with the same block and ``within`` columns are in one task.

    Lines posted together have near ids and mostly share journal, month and page, so
    partial sums by these are few; ``distinct`` scatters a book's lines over all
    tasks.  Copies of a line meet in its block and are dropped there.  A large book
    or account has many blocks, so no task holds much of it.
    """
    lines = accounting_lines(entries, columns, deduplicated=True).withColumn("id_block", id_block())
    if deduplicated:
        return lines
    together = ["book_id", *within, "id_block"]
    copies = Window.partitionBy(*together, *[c for c in lines.columns if c not in together]).orderBy("entry_id")
    return lines.repartition(*together).withColumn("_copy", F.row_number().over(copies)).filter(F.col("_copy") == 1).drop("_copy")
