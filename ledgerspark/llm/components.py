"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.tables import written


def _stars(links: DataFrame, larger_only: bool) -> DataFrame:
    """Every node's neighbours linked to the least of them and itself instead:
    only the neighbours above the node, or only those below it."""
    near = links if not larger_only else links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = near.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    joined = near.join(least, "a")
    if larger_only:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    return joined.select(F.col("b").alias("a"), "least").unionAll(least).where("a != least").select("a", F.col("least").alias("b")).distinct()


def connected(links: DataFrame) -> DataFrame:
    """Per node of `links` (a, b: whole numbers): node and component, the least
    node connected with it. Rounds of alternating stars, each written once; no
    group of neighbours is gathered in one place. Links with themselves or with
    null are ignored."""
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    digest = None
    while True:
        links = written(_stars(_stars(links, True), False), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == digest or not now[0]:
            break
        digest = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(links.select("b", "b").distinct())
