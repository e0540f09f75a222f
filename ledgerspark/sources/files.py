"""Supporting files read with Spark's ``binaryFile`` source.

Files are expected under ``<folder>/<book_id>/...``: the book is the first
folder below the root whose name is all digits.  Contents are read as they
are; Spark skips empty files and names starting with ``_`` or ``.``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.schemas import STORED_DOCUMENTS


def read_book_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """(book_id, source_path, content, length) of every file below ``folder``
    whose name matches the glob ``pattern``."""
    root = folder.rstrip("/")
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", pattern)
        .load(root)
    )
    book = F.regexp_extract("path", r"/(\d+)/[^/]+(/[^/]+)*$", 1)
    return files.select(
        F.nullif(book, F.lit("")).cast("bigint").alias("book_id"),
        F.col("path").alias("source_path"),
        "content",
        "length",
    )


def write_documents(stored: DataFrame, path: str, mode: str = "append") -> None:
    """Append stored documents to the document table at ``path``, by book."""
    cols = [F.col(f.name).cast(f.dataType) for f in STORED_DOCUMENTS.fields]
    stored.select(*cols).write.mode(mode).partitionBy("book_id").parquet(path)
