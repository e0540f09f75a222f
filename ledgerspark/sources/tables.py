"""Typed reads of exported tables.

Tables are Parquet datasets named after the table under a root folder
(``<root>/<name>.parquet``, a file or a folder of part files, possibly
partitioned by ``book_id``).  They are always read with the declared schema;
``check_schema`` compares a dataset's own footer schema with it first so that
a renamed or retyped export column fails loudly instead of reading as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType, StructType

from ledgerspark.schemas import TABLES
from ledgerspark.storage import session_setting

# Columns that written tables are partitioned by.
PARTITION_COLUMNS = ("book_id",)
# Tables stored by book have thousands of folders. Spark lists each in its own task,
# up to this many tasks, and starting a task takes longer than listing a folder.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


class SchemaMismatch(ValueError):
    """An exported file's columns or types differ from the declared schema."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def check_schema(spark: SparkSession, path: str, declared: StructType) -> None:
    """Raise ``SchemaMismatch`` unless the dataset at ``path`` has exactly the
    declared columns with the declared types (footer metadata only)."""
    found = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    wanted = {f.name: f.dataType for f in declared.fields}
    missing = sorted(set(wanted) - set(found))
    extra = sorted(set(found) - set(wanted))

    def same_type(name: str) -> bool:
        # A book_id partition folder carries no type; Spark infers an integer.
        if name in PARTITION_COLUMNS and isinstance(found[name], IntegralType):
            return isinstance(wanted[name], IntegralType)
        return found[name] == wanted[name]

    retyped = sorted(
        f"{n}: {found[n].simpleString()} instead of {wanted[n].simpleString()}"
        for n in set(wanted) & set(found)
        if not same_type(n)
    )
    if missing or extra or retyped:
        raise SchemaMismatch(
            f"{path}: missing columns {missing}, unexpected columns {extra}, wrong types {retyped}"
        )


def read_table(spark: SparkSession, root: str, name: str, validate: bool = False) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema.

    Values are returned exactly as exported, "no date" values included;
    operators decide how to read them.
    """
    declared = TABLES[name]
    path = table_path(root, name)
    if validate:
        check_schema(spark, path, declared)
    with session_setting(spark, LISTING_TASKS, "64"):
        df = spark.read.schema(declared).parquet(path)
    return df.select(*[f.name for f in declared.fields])


class Tables:
    """Lazy accessor for the tables under one root: ``Tables(spark, root).entries``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
