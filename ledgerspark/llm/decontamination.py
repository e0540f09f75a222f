"""Benchmark decontamination by winnowing.

Words are runs of letters, digits and characters above ASCII, with A-Z in
lower case. A benchmark item is contaminating wherever `WINDOW` consecutive
words of it occur in a document; an item of fewer words counts as one window.

Of every window, the fingerprint is the least hash of its k-grams (k is about
half the window). Equal windows have equal fingerprints, so joining the
distinct fingerprints of documents and items finds every shared window. Hits
are then extended to the exact windows, compared as words.

All steps are DataFrame functions. Every row is fingerprinted; texts with a shared
fingerprint are then searched once for all their copies.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.tables import corpus_table, text_key, written

WINDOW = 13
#: A document is contaminated when at least one word in so many is hit.
CONTAMINATED_SHARE = 20
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """The words of a text; null has none."""
    parts = F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), SEPARATORS)
    return F.filter(parts, lambda w: w != "")


def _joined(values: Column, step: int, how) -> Column:
    """Each element combined with the one `step` places on."""
    return F.zip_with(values, F.slice(values, step + 1, F.greatest(F.size(values) - step, F.lit(0))), how)


def _over_span(df: DataFrame, column: str, span: int, how) -> DataFrame:
    """`column` replaced by `how` over each run of `span` elements, in
    logarithmically many passes. The last span - 1 results are meaningless."""
    covered = 1
    while covered < span:
        step = min(covered, span - covered)
        df = df.withColumn(column, _joined(F.col(column), step, how))
        covered += step
    return df


def with_fingerprints(df: DataFrame, length: int, column: str) -> DataFrame:
    """Adds `column`: for each window of `length` words (column `words`), in
    order, the least hash of its k-grams; none if there are fewer words."""
    k = length // 2 + 1
    df = df.withColumn(column, F.transform("words", lambda w: F.xxhash64(w)))
    df = _over_span(df, column, k, lambda a, b: F.xxhash64(a, b))
    df = _over_span(df, column, length - k + 1, lambda a, b: F.least(a, b))
    starts = F.greatest(F.size("words") - (length - 1), F.lit(0))
    return df.withColumn(column, F.slice(column, 1, starts))


def _fingerprint_places(texts: DataFrame, lengths: list[int]) -> DataFrame:
    """Rows of (text_key, length, place, fingerprint) for each window of `texts`."""
    parts = []
    for length in lengths:
        # A plain explode would first compute all fingerprints once more to see whether there are any.
        each = with_fingerprints(texts, length, "fingerprints").select("text_key", F.posexplode_outer("fingerprints").alias("place", "fingerprint"))
        parts.append(each.select("text_key", F.lit(length).alias("length"), "place", "fingerprint"))
    return reduce(DataFrame.unionAll, parts)


def _item_windows(items: DataFrame, length: int) -> DataFrame:
    """Rows of (item_id, length, fingerprint, passage) for each window of `items`."""
    each = with_fingerprints(items, length, "fingerprints")
    each = each.select("item_id", "words", F.posexplode_outer("fingerprints").alias("place", "fingerprint"))
    passage = F.array_join(F.slice("words", F.col("place") + 1, length), " ")
    return each.select("item_id", F.lit(length).alias("length"), "fingerprint", passage.alias("passage"))


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per row of `documents` (doc_id, text): doc_id, n_words, n_hit (words in
    a shared window), n_items (items with a shared window), items_sha256 (of
    those item ids, sorted as strings and joined by commas) and contaminated.

    Null and empty texts have no words and no hits. Repeated rows, and rows
    with a null or repeated doc_id, each get their own result. Items without
    words never match; repeated items count once, and items without an id
    mark words as hit but aren't counted. Other columns are ignored.
    """
    return _hits(documents, benchmark, window).drop("text_key")


def without_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of `documents` that aren't contaminated."""
    found = _hits(documents, benchmark, WINDOW).where("contaminated").select(F.col("text_key").alias("__found")).distinct()
    return documents.join(written(found, "contaminated-texts"), text_key(F.col("text")) == F.col("__found"), "left_anti")


def _hits(documents: DataFrame, benchmark: DataFrame, window: int) -> DataFrame:
    items = benchmark.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
    items = written(items.withColumn("length", F.least(F.size("words"), F.lit(window))), "benchmark-words")
    lengths = sorted(r.length for r in items.select("length").distinct().collect()) or [window]  # at most `window`

    item_windows = reduce(
        DataFrame.unionAll,
        [_item_windows(items.where(F.col("length") == n), n) for n in lengths],
    )
    item_windows = written(item_windows.distinct(), "benchmark-windows")
    # Windows with the same items share a group, so that a passage brings its items once.
    grouped = item_windows.groupBy("length", "passage").agg(
        F.hash(F.sum(F.xxhash64("item_id").cast("decimal(38,0)")), F.count("item_id")).cast("long").alias("low"),
        F.bit_xor(F.xxhash64("item_id", F.lit(1))).alias("high"),
    )
    passages = written(grouped, "benchmark-passages")
    group_items = (
        item_windows.where(F.col("item_id").isNotNull())
        .join(passages, ["length", "passage"])
        .select("low", "high", "item_id")
        .distinct()
    )

    key = text_key(F.col("text")).alias("text_key")
    scanned = documents.select("doc_id", key, words_of(F.col("text")).alias("words"))
    for n in lengths:
        scanned = with_fingerprints(scanned, n, f"of_{n}")
    every = F.concat(*[F.array_distinct(f"of_{n}") for n in lengths])
    scanned = written(
        scanned.select("doc_id", "text_key", F.size("words").cast("long").alias("n_words"), every.alias("fingerprints")),
        "document-fingerprints",
    )

    shared = (
        scanned.select("text_key", F.explode("fingerprints").alias("fingerprint"))
        .join(item_windows.select("fingerprint").distinct(), "fingerprint", "left_semi")
        .select("text_key")
        .distinct()
    )
    suspects = documents.select(key, "text").join(written(shared, "suspect-texts"), "text_key", "left_semi")
    # A few long texts may hold most of the words, so they are dealt out by text, not by size.
    tasks = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    suspects = suspects.dropDuplicates(["text_key"]).repartition(tasks, "text_key").select("text_key", words_of(F.col("text")).alias("words"))
    suspects = written(suspects, "suspect-words")
    known = item_windows.select("length", "fingerprint").distinct()
    # Only places whose fingerprint is an item's are compared as words.
    places = _fingerprint_places(suspects, lengths).join(known, ["length", "fingerprint"], "left_semi")
    places = places.groupBy("text_key").agg(F.collect_list(F.struct("length", "place")).alias("places"))
    passage = lambda p: F.struct(p["length"].alias("length"), p["place"].alias("place"), F.array_join(F.slice("words", p["place"] + 1, p["length"]), " ").alias("passage"))
    found = (
        suspects.join(places, "text_key")
        .select("text_key", F.explode(F.transform("places", passage)).alias("w"))
        .select("text_key", "w.*")
        .join(passages, ["length", "passage"])
        .select("text_key", "place", "length", "low", "high")
    )
    found = written(found, "shared-windows")

    # Overlapping windows: each adds the words past the furthest end before it.
    ends = F.expr("max(place + length) OVER (PARTITION BY text_key ORDER BY place, length ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)")
    added = F.greatest(F.lit(0), F.col("place") + F.col("length") - F.greatest("place", F.coalesce(ends, F.lit(0))))
    hit = found.select("text_key", added.alias("added")).groupBy("text_key").agg(F.sum("added").cast("long").alias("n_hit"))
    matched = (
        found.select("text_key", "low", "high").distinct().join(group_items, ["low", "high"])
        .groupBy("text_key")
        .agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))
        .select(
            "text_key",
            F.size("items").cast("long").alias("n_items"),
            F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        )
    )
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return (
        scanned.select("doc_id", "text_key", "n_words")
        .join(written(hit.join(matched, "text_key", "left"), "text-hits"), "text_key", "left")
        .select(
            "text_key",
            "doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            F.coalesce("n_items", F.lit(0).cast("long")).alias("n_items"),
            F.coalesce("items_sha256", F.sha2(F.lit(""), 256)).alias("items_sha256"),
            ((n_hit > 0) & (n_hit * CONTAMINATED_SHARE >= F.col("n_words"))).alias("contaminated"),
        )
    )


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document is benchmark text, and from how many items."""
    return benchmark_hits(corpus_table(spark, root, "documents"), corpus_table(spark, root, "benchmark"))
