"""Reading corpus tables and writing intermediate ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.storage import new_work_dir


def corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table `name` of the corpus under `root` (`<root>/<name>.parquet`)."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def text_key(text: Column) -> Column:
    """Identifies a text; null is an empty one."""
    text = F.coalesce(text, F.lit(""))
    return F.struct(F.xxhash64(text).alias("a"), F.hash(text).alias("b"), F.length(text).alias("c"))


def written(df: DataFrame, job: str) -> DataFrame:
    """`df` written once to a new folder in the shared checkpoint folder and
    read back, so that later steps neither repeat its work nor lose it with an
    executor."""
    spark = df.sparkSession
    path = new_work_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
