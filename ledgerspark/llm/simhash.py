"""Near-duplicates by SimHash fingerprints and multi-index hashing.

A document's fingerprint has 64 bits. Each is set if it is set in more than half
of the hashes of the document's word shingles, so texts that share most of their
shingles differ in few bits. Documents link where their fingerprints differ in at
most `DISTANCE` bits.

To find such pairs without comparing all, fingerprints are cut into `SEGMENTS`
segments, each with a table of its values. Of a pair's differing bits, some segment
holds no more than its share, so it is enough to look up each segment's value and
its small Hamming ball in that table, and to verify the whole distance of what is
found there.

A table value shared by very many fingerprints would pair all of them. Those
fingerprints are linked exactly in another way: two of them differ in at most two
bits if and only if some point lies within one bit of both, and at most 65
fingerprints lie around any point.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerspark.llm.components import connected
from ledgerspark.llm.tables import corpus_table, written

SHINGLE_WORDS = 3
HASH_SEED = 42
BITS = 64
DISTANCE = 2
SEGMENTS = 2
#: A table value with more fingerprints than this isn't paired.
CROWDED = 128
#: Texts hashed at once.
TEXTS = 256


def shingle_hashes(text: bytes | None) -> list[int]:
    """The hash of each word shingle, repeats included. Words lie between ASCII
    white space, with A-Z in lower case; fewer words than a shingle are one."""
    words = (text or b"").lower().split()
    shingles = zip(*[words[i:] for i in range(SHINGLE_WORDS)]) if len(words) > SHINGLE_WORDS else [words] * bool(words)
    return [xxh64_intdigest(b" ".join(s), HASH_SEED) for s in shingles]


def majority_bits(hashes: list[list[int]]) -> np.ndarray:
    """Per list of hashes the 64 bits set in more than half of them, 0 if it is empty."""
    sizes = np.array([len(h) for h in hashes])
    found, filled = np.zeros(len(hashes), np.uint64), sizes > 0
    if filled.any():
        values = np.array([h for some in hashes for h in some], np.uint64)
        starts = (np.cumsum(sizes) - sizes)[filled]
        for bit in range(BITS):
            times = np.add.reduceat((values >> np.uint64(bit)) & np.uint64(1), starts)
            found[filled] |= (times * 2 > sizes[filled]).astype(np.uint64) << np.uint64(bit)
    return found


def fingerprints(documents: DataFrame) -> DataFrame:
    """doc_id and fingerprint (its 64 bits as a long) of each row of `documents`
    (doc_id, text)."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                part = batch.slice(at, TEXTS)
                found = majority_bits([shingle_hashes(t) for t in part.column("text").to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    doc_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(scan, f"doc_id {doc_type}, fingerprint long")


def _masks(radius: int, width: int) -> list[int]:
    """What changes 1 to `radius` of the lowest `width` bits of a number."""
    return [sum(1 << bit for bit in bits) for n in range(1, radius + 1) for bits in combinations(range(width), n)]


def _lookups(distinct: DataFrame) -> DataFrame:
    """Rows of (fingerprint, segment, value, own): for each segment its own value,
    and the values around it that may belong to a linked fingerprint. Of two
    fingerprints with different values, only the lower one looks up the other."""
    width, parts = BITS // SEGMENTS, []
    for segment in range(SEGMENTS):
        # The first segments may hold one bit more of the distance than the others.
        radius = DISTANCE // SEGMENTS - (segment > DISTANCE % SEGMENTS)
        own = F.shiftrightunsigned("fingerprint", segment * width).bitwiseAND(F.lit((1 << width) - 1))
        looked = F.array(own)
        if radius > 0:
            around = F.transform(F.array(*[F.lit(m).cast("long") for m in _masks(radius, width)]), lambda m: own.bitwiseXOR(m))
            looked = F.concat(looked, F.filter(around, lambda v: v > own))
        parts.append(distinct.select("fingerprint", F.lit(segment).alias("segment"), own.alias("is"), F.explode(looked).alias("value")))
    return reduce(DataFrame.unionAll, parts).select("fingerprint", "segment", "value", (F.col("is") == F.col("value")).alias("own"))


def fingerprint_links(distinct: DataFrame) -> DataFrame:
    """Links (a, b) between distinct fingerprints that differ in at most
    `DISTANCE` bits. They connect the same fingerprints as all such pairs do."""
    lookups = written(_lookups(distinct), "fingerprint-lookups")
    key = ["segment", "value"]
    table = lookups.where("own").select(*key, F.col("fingerprint").alias("other"))
    crowded = written(table.groupBy(*key).count().where(F.col("count") > CROWDED).select(*key), "crowded-values")

    pairs = lookups.join(crowded, key, "left_anti").join(table, key)
    differing = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other")))
    once = ~F.col("own") | (F.col("fingerprint") < F.col("other"))
    links = pairs.where(once & differing.between(1, DISTANCE)).select(F.col("fingerprint").alias("a"), F.col("other").alias("b"))

    flips = F.array(F.lit(0).cast("long"), *[F.shiftleft(F.lit(1).cast("long"), bit) for bit in range(BITS)])
    around = lookups.join(crowded, key, "left_semi").select("fingerprint").distinct()
    around = around.select("fingerprint", F.explode(F.transform(flips, lambda m: F.col("fingerprint").bitwiseXOR(m))).alias("point"))
    near = around.groupBy("point").agg(F.array_sort(F.collect_list("fingerprint")).alias("near")).where(F.size("near") > 1)
    return links.unionAll(near.select(F.col("near")[0].alias("a"), F.explode(F.slice("near", 2, BITS + 1)).alias("b")))


def similar_documents(documents: DataFrame) -> DataFrame:
    """Per row of `documents` (doc_id, text): doc_id, fingerprint (a long) and
    component_id, the smallest doc_id reachable over links, its own included.

    Null, empty and blank texts have fingerprint 0 and link like any other.
    Repeated rows each get their row. Rows without an id link others, and their
    component_id is null only if no reachable row has an id. Other columns are
    ignored, and an empty table gives no rows.
    """
    found = written(fingerprints(documents), "fingerprints")
    distinct = written(found.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    reached = written(connected(fingerprint_links(distinct.select("fingerprint"))).withColumnRenamed("node", "fingerprint"), "fingerprint-components")
    least = distinct.join(reached, "fingerprint").groupBy("component").agg(F.min("first").alias("least"))
    classes = distinct.join(reached.join(least, "component"), "fingerprint", "left")
    classes = classes.select("fingerprint", F.when(F.col("component").isNull(), F.col("first")).otherwise(F.col("least")).alias("component_id"))
    return found.join(written(classes, "fingerprint-classes"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def fingerprint_components(spark: SparkSession, root: str) -> DataFrame:
    """The fingerprint of every document, in hexadecimal, and its component."""
    found = similar_documents(corpus_table(spark, root, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), BITS // 4, "0")))
