"""Where jobs that must write intermediate tables put them.

Jobs write under the shared folder the cluster names in
``spark.checkpoint.dir``, which every executor and the driver can read. A
session on one machine may have none and then uses a temporary folder;
on a cluster a missing setting is an error.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Shuffle partitions for each partition that a table is read in. Lines take several
# times their size in compressed files once they are shuffled.
SHUFFLED_FROM_EACH = 8


class NoSharedFolder(ValueError):
    """The cluster's session names no folder that all executors share."""


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if context.master.split("[")[0] != "local":
            raise NoSharedFolder("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="ledgerspark-checkpoints-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Within this block the session's setting ``key`` is ``value``."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)


@contextmanager
def shuffles_sized_for(table: DataFrame) -> Iterator[None]:
    """Within this block shuffles have more partitions, not larger ones, the larger
    ``table`` is, so that what a task sorts and joins in memory doesn't grow with it.
    Spark merges partitions that turn out to be small."""
    spark, partitions = table.sparkSession, SHUFFLED_FROM_EACH * table.rdd.getNumPartitions()
    with session_setting(spark, "spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(partitions)):
        with session_setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "16m"):
            yield


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder name for one run of ``job`` under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/{job}-{uuid.uuid4().hex}"


def write_table(df: DataFrame, out_root: str, name: str) -> DataFrame:
    """``df`` written as ``<out_root>/<name>.parquet`` and read back."""
    path = f"{out_root}/{name}.parquet"
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def mark_finished(spark: SparkSession, out_root: str) -> None:
    """Note under ``out_root`` that all its tables are written."""
    spark.range(1).write.mode("overwrite").parquet(f"{out_root}/finished.parquet")


def is_finished(spark: SparkSession, out_root: str) -> bool:
    """Whether an earlier run noted that all tables under ``out_root`` are written."""
    try:
        spark.read.parquet(f"{out_root}/finished.parquet")
    except AnalysisException:
        return False
    return True
