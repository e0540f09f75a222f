"""Supporting documents kept as table rows: bulk loading and linking.

A book keeps its supporting files (scanned vouchers, review documents)
under file names unique within the book.  Here the files are rows
(``book_id``, ``source_path``, ``content``) as Spark's ``binaryFile`` source
reads them, and the store is a table of (book_id, file_name, source_path,
content, md5).  Contents are stored unchanged; ``md5`` lets a reader check
them.

Naming.  A file's name is its base name (folders stripped).  Its stem and
extension split at the last dot, so ``a.b.pdf`` keeps ``.pdf``; a leading
dot (``.profile``) starts no extension.  A salted name inserts ``_`` and
three lower-case letters before the extension; the letters are derived
from the md5 of the source path and content, so the same file always gets
the same salt.

* Ledger documents are always salted (``scan.pdf`` -> ``scan_kqd.pdf``).
* Review documents keep their own name unless it is taken, by a stored
  document of the book or by an earlier file of the batch (in source path
  order); only those are salted.

Names still taken after salting are numbered: ``_2``, ``_3``... after the
salt, in source path order, continuing after the highest number already stored.

Every step is a join or a grouping on (book, name): groups hold files
that share a name, not a book's files, so a large book does not weigh on
a single task.  A file requested twice (same book and source path) is
stored once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.storage import checkpoint_root

NAME_TAKEN = "file name taken"
REFUSED_ID = "entry id 0"
SALT_LETTERS = 3


def base_name(path: Column) -> Column:
    """The last component of a path (after the last '/' or '\\')."""
    return F.regexp_extract(path, r"([^/\\]*)$", 1)


def name_stem(name: Column) -> Column:
    """The name before its extension (the whole name if it has none)."""
    return F.regexp_extract(name, r"^(.+?)(\.[^.]*)?$", 1)


def name_extension(name: Column) -> Column:
    """The extension with its dot, '' if none; a leading dot starts none."""
    return F.regexp_extract(name, r"^.+?(\.[^.]*)?$", 1)


def salt(path: Column, content_md5: Column) -> Column:
    """Three lower-case letters derived from the md5 of path and content."""
    digest = F.md5(F.concat_ws("|", path, content_md5))
    return F.translate(F.substring(digest, 1, SALT_LETTERS), "0123456789abcdef", "abcdefghijklmnop")


def salted_name(name: Column, letters: Column, number: Column | None = None) -> Column:
    """``stem_xyz.ext``, or ``stem_xyz_n.ext`` with a number."""
    tail = F.concat(F.lit("_"), letters)
    if number is not None:
        tail = F.concat(tail, F.lit("_"), number.cast("string"))
    return F.concat(name_stem(name), tail, name_extension(name))


@dataclass
class StoredDocuments:
    """``stored``: rows added to the document table.  ``refused``: files
    that could not be stored, with the reason."""

    stored: DataFrame
    refused: DataFrame


def _settle(df: DataFrame, candidate: Column, taken: DataFrame) -> DataFrame:
    """Files of ``df`` without a ``file_name`` yet try ``candidate``: it is
    theirs when no ``taken`` (book_id, _name) holds it and they are the
    first file (by source path) of ``df`` still looking that wants it.

    The first file is found with a grouped ``min`` (combined before the
    shuffle) rather than a window, so a name wanted by a large share of
    the batch is never sorted in one task."""
    looking = F.col("file_name").isNull()
    tried = df.withColumn("_name", F.when(looking, candidate))
    probe = taken.filter(F.col("_name").isNotNull()).distinct().withColumn("_taken", F.lit(True))
    firsts = (
        tried.filter(F.col("_name").isNotNull())
        .groupBy("book_id", "_name")
        .agg(F.min("source_path").alias("_first_path"))
    )
    won = F.col("_taken").isNull() & (F.col("source_path") == F.col("_first_path"))
    return (
        tried.join(probe, ["book_id", "_name"], "left")
        .join(firsts, ["book_id", "_name"], "left")
        .withColumn("file_name", F.when(looking & won, F.col("_name")).otherwise(F.col("file_name")))
        .drop("_name", "_taken", "_first_path")
    )


def _names_of(df: DataFrame) -> DataFrame:
    return df.filter(F.col("file_name").isNotNull()).select("book_id", F.col("file_name").alias("_name"))


def store_documents(
    files: DataFrame, stored: DataFrame, always_salt: bool, materialise: bool = True
) -> StoredDocuments:
    """Name a batch of files (book_id, source_path, content) against the
    names already ``stored`` (book_id, file_name); see the module rules.

    With ``materialise`` the named batch is checkpointed (to the session's
    checkpoint folder) once its names are settled, so that the stored and
    refused rows, and any filing that follows, read it instead of
    re-deriving the names."""
    taken = stored.select("book_id", F.col("file_name").alias("_name"))
    hashed = files.select("book_id", "source_path", F.md5("content").alias("md5"), "content")
    # Names are settled without the contents, which are joined back once.
    batch = (
        hashed.groupBy("book_id", "source_path")
        .agg(F.min("md5").alias("md5"))
        .withColumn("_own", base_name(F.col("source_path")))
        .withColumn("_salt", salt(F.col("source_path"), F.col("md5")))
        .withColumn("file_name", F.lit(None).cast("string"))
    )
    salted = salted_name(F.col("_own"), F.col("_salt"))
    named = _settle(batch, salted if always_salt else F.col("_own"), taken)
    if not always_salt:
        # Taken own names fall back to the salted name.
        named = _settle(named, salted, taken.unionByName(_names_of(named)))
    named = _number_taken(named.withColumn("_salted", salted), taken.unionByName(_names_of(named)))
    if materialise:
        checkpoint_root(named.sparkSession)
        named = named.checkpoint()
    refused = named.filter(F.col("file_name").isNull()).select(
        "book_id", "source_path", F.lit(NAME_TAKEN).alias("reason")
    )
    stored_rows = (
        hashed.join(named.filter(F.col("file_name").isNotNull()), ["book_id", "source_path", "md5"])
        .dropDuplicates(["book_id", "source_path"])
        .select("book_id", "file_name", "source_path", "content", "md5")
    )
    return StoredDocuments(stored=stored_rows, refused=refused)


def _number_taken(named: DataFrame, taken: DataFrame) -> DataFrame:
    """Files still without a name get their salted name with a number: from 2,
    or after the highest number that is taken with that name."""
    numbered = F.regexp_extract("_name", r"^.+_([0-9]{1,9})(\.[^.]*)?$", 1)
    plain = F.regexp_replace("_name", r"_[0-9]{1,9}(\.[^.]*)?$", "$1")
    highest = (
        taken.filter(numbered != "")
        .groupBy("book_id", plain.alias("_salted"))
        .agg(F.max(numbered.try_cast("bigint")).alias("_highest"))
    )
    rank = F.row_number().over(
        Window.partitionBy("book_id", F.col("file_name").isNull(), "_salted").orderBy("source_path")
    )
    number = F.greatest(F.coalesce("_highest", F.lit(1)), F.lit(1)) + F.col("_rank")
    return (
        named.withColumn("_rank", rank)
        .join(highest, ["book_id", "_salted"], "left")
        .withColumn("file_name", F.coalesce("file_name", salted_name(F.col("_own"), F.col("_salt"), number)))
        .select("book_id", "source_path", "md5", "file_name")
    )


def ingest_entry_documents(files: DataFrame, stored: DataFrame) -> StoredDocuments:
    """Supporting files for ledger lines: stored unchanged, always under a
    salted name."""
    return store_documents(files, stored, always_salt=True)


def ingest_review_documents(files: DataFrame, stored: DataFrame) -> StoredDocuments:
    """Review documents: stored under their own names, salted only when taken."""
    return store_documents(files, stored, always_salt=False)


def link_entry_documents(entries: DataFrame, links: DataFrame) -> DataFrame:
    """Set ``document_ref`` from link requests (seq, book_id, entry_id, file_name).

    The reference is the file's base name (folders stripped).  Requests for
    id 0 are refused and requests for unknown ids change nothing; when one
    line gets several requests the highest seq wins.  Returns the next ledger.
    """
    latest = (
        links.filter(F.col("entry_id") != 0)
        .groupBy("book_id", "entry_id")
        .agg(F.max_by("file_name", "seq").alias("_file"))
        .withColumn("_ref", base_name(F.col("_file")))
        .drop("_file")
    )
    return (
        entries.join(latest, ["book_id", "entry_id"], "left")
        .withColumn("document_ref", F.coalesce("_ref", "document_ref"))
        .select(*entries.columns)
    )


def refused_links(links: DataFrame) -> DataFrame:
    """Link requests refused outright (id 0), with the reason."""
    return links.filter(F.col("entry_id") == 0).withColumn("reason", F.lit(REFUSED_ID))
