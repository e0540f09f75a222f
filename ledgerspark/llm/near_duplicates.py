"""Near-duplicate texts by order min-hash.

A text's k-mers are its runs of five words, labelled by their occurrence so
that repeated ones differ. For each of several hash functions the sketch takes
the few least k-mers and keeps them in text order; texts that share such a
tuple are candidates. Candidates are verified by a banded alignment: two texts are
near-duplicates if the aligned k-mers are at least SIMILARITY of all distinct ones.
Classes are the connected components of these links.

Equal texts are sketched into one node. Inside a bucket of candidates, all are
first compared with one member chosen at random, unless a larger bucket has
already put both in one class; only those that this leaves in
different classes are compared with each other, so a large group of copies
costs few comparisons and no link between classes is lost. Where a common
passage puts many unlike texts in a bucket, only those are compared that share
one of their rarest k-mers, as any two texts at SIMILARITY must. Short texts have
too few k-mers for tuples to find all near copies, so they are compared in that way
as well.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.components import connected
from ledgerspark.llm.remembered import forget_rare
from ledgerspark.llm.tables import corpus_table, text_key, written

KMER_WORDS, SIMILARITY = 5, 0.8
#: Hash functions, and least k-mers that each keeps. Texts at SIMILARITY share
#: a tuple with probability 1 - (1 - 0.8**6)**32, over 0.9999, if they are long,
#: and over 0.9997 from SHORT on.
HASHES, LEAST = 32, 6
#: Texts of up to so many k-mers are also searched by their rarest ones.
SHORT = 30
#: Hashes held at once while a text is sketched, about.
HASHED_TOGETHER = 1 << 20
#: Buckets with more pairs than this for each text are searched by rare k-mers.
PAIRS_EACH = 2
#: Texts chosen for comparison among buckets that hold the same texts.
CHOICES = 4
#: Counters of k-mers, which tell rare from common ones.
COUNTERS = 1 << 20
TEXTS = 256
#: Words whose hashes one worker remembers before it forgets the rare ones.
REMEMBERED_WORDS = 250_000
WORD = re.compile(r"\w+")
_RANDOM = np.random.default_rng(11).integers(1, 2**63, (3, max(HASHES, KMER_WORDS)), dtype=np.uint64) | np.uint64(1)


class _WordHashes(dict):
    """Word to a 64-bit hash, remembered."""

    def __missing__(self, word: str) -> int:
        forget_rare(self, REMEMBERED_WORDS)
        self[word] = value = int.from_bytes(blake2b(word.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little")
        return value


_word_hashes = _WordHashes()


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


def kmers(text: str | None) -> np.ndarray:
    """Hashes of a text's occurrence-labelled k-mers in order; a text of fewer
    words is one k-mer, and one without words has none."""
    found = WORD.findall((text or "").lower())
    words = np.fromiter(map(_word_hashes.__getitem__, found), np.uint64, len(found))
    if not len(words):
        return words
    count = max(1, len(words) - KMER_WORDS + 1)
    out = np.zeros(count, np.uint64)
    for i in range(min(KMER_WORDS, len(words))):
        out += words[i : i + count] * _RANDOM[0, i]
    out = _mixed(out)
    order = np.argsort(out, kind="stable")
    runs = out[order]
    new = np.concatenate([[True], runs[1:] != runs[:-1]])
    if not new.all():
        first = np.maximum.accumulate(np.where(new, np.arange(count), 0))
        out[order] += (np.arange(count) - first).astype(np.uint64) * _RANDOM[1, 0]
        out = _mixed(out)
    return out


def _sequences(labelled: np.ndarray) -> np.ndarray:
    """A hash of each row of k-mers in their order."""
    return (_mixed(labelled) * _RANDOM[0, 0] ** np.arange(1, labelled.shape[-1] + 1, dtype=np.uint64)).sum(axis=-1)


def sketch(labelled: np.ndarray) -> np.ndarray:
    """For each hash function, a hash of the least k-mers in text order."""
    least, at_once = min(LEAST, len(labelled)), max(1, HASHED_TOGETHER // len(labelled))
    out = []
    for i in range(0, HASHES, at_once):
        hashed = (labelled ^ _RANDOM[1, i : i + at_once, None]) * _RANDOM[2, i : i + at_once, None]
        hashed ^= hashed >> np.uint64(32)
        places = np.sort(np.argpartition(hashed, least - 1, axis=1)[:, :least], axis=1)
        out.append(_sequences(labelled[places]))
    return np.unique(np.concatenate(out)).view(np.int64)


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether the best alignment of two k-mer sequences pairs at least
    SIMILARITY of their distinct k-mers. Each k-mer occurs once, so it is the
    longest rising run of common k-mers' places, within the band that so few
    insertions and deletions can reach."""
    needed = SIMILARITY * (len(a) + len(b)) / (1 + SIMILARITY) - 1e-9
    if min(len(a), len(b)) < needed:
        return False
    _, in_a, in_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    band = len(a) + len(b) - 2 * needed + 1
    near = abs(in_a - in_b) <= band
    in_a, in_b = in_a[near], in_b[near]
    if len(in_a) < needed:
        return False
    places = in_b[np.argsort(in_a)]
    if (places[1:] > places[:-1]).all():
        return True
    ends: list[int] = []
    for place in places.tolist():
        at = bisect_left(ends, place)
        ends[at : at + 1] = [place]
    return len(ends) >= needed


def _sketched(documents: DataFrame) -> DataFrame:
    """row, doc_id, text_key, n_kmers, kmers (binary) and tuples of each row."""
    keyed = documents.select("doc_id", text_key(F.col("text")).alias("text_key"), "text")
    doc_type = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {doc_type}, text_key struct<a: long, b: int, c: int>, n_kmers int, kmers binary, tuples array<long>"

    def sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                part = batch.slice(at, TEXTS)
                labelled = [kmers(t) for t in part.column("text").to_pylist()]
                tuples = [sketch(k) if len(k) else k.view(np.int64) for k in labelled]
                columns = [
                    part.column("doc_id"), part.column("text_key"), pa.array(map(len, labelled), pa.int32()),
                    pa.array([(k >> np.uint64(32)).astype("<u4").tobytes() for k in labelled], pa.binary()), pa.array(tuples, pa.list_(pa.int64())),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "n_kmers", "kmers", "tuples"])

    return written(keyed.mapInArrow(sketches, schema).withColumn("row", F.monotonically_increasing_id()), "text-sketches")


def _distinct(kmers: pa.BinaryScalar) -> np.ndarray:
    """Stored k-mers in order; the few that are equal in their 32 bits count once."""
    values = np.frombuffer(kmers.as_py(), "<u4")
    _, first = np.unique(values, return_index=True)
    return values if len(first) == len(values) else values[np.sort(first)]


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) of texts that are near-duplicates."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [similar(_distinct(x), _distinct(y)) for x, y in zip(batch.column("kmers_a"), batch.column("kmers_b"))]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    for side in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("row").alias(side), F.col("kmers").alias(f"kmers_{side}")), side)
    return pairs.select("a", "b", "kmers_a", "kmers_b").mapInArrow(check, "a long, b long")


def _counted(texts: DataFrame) -> np.ndarray:
    """How often the k-mers of each counter occur in `texts`."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            kmers = [_distinct(k) for k in batch.column("kmers")]
            counts += np.bincount(np.concatenate(kmers) % COUNTERS, minlength=COUNTERS) if kmers else 0
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(counts[used], pa.int64())], ["counter", "n"])

    # At most COUNTERS rows, however many texts there are.
    found = texts.select("kmers").mapInArrow(count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(COUNTERS, np.int64)
    counts[found["counter"].to_numpy()] = found["n"].to_numpy()
    return counts


def _sharing_rare_kmers(texts: DataFrame) -> DataFrame:
    """Pairs (a, b) of `texts` (row, component, kmers) in different components
    that can be near-duplicates. With k-mers in one order for all texts, the
    rarest first, two texts that share `needed` k-mers have their first common
    one before the last `needed` - 1 of each."""
    counts = texts.sparkSession.sparkContext.broadcast(_counted(texts))

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS):
                part, kept = batch.slice(start, TEXTS), []
                sizes = np.zeros(part.num_rows, np.int64)
                for i, stored in enumerate(part.column("kmers")):
                    kmers = _distinct(stored)
                    sizes[i] = len(kmers)
                    order = np.lexsort((kmers, counts.value[kmers % COUNTERS]))
                    kept.append(kmers[order[: len(kmers) - int(np.ceil(SIMILARITY * len(kmers) - 1e-9)) + 1]])
                owner = np.repeat(np.arange(len(kept)), [len(k) for k in kept])
                of_text = [part.column(c).take(pa.array(owner)) for c in ("row", "component")]
                places = np.concatenate([np.arange(len(k)) for k in kept])
                columns = [*of_text, pa.array(sizes[owner]), pa.array(places), pa.array(np.concatenate(kept).astype(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["node", "component", "size", "at", "kmer"])

    rare = texts.select("row", "component", "kmers").mapInArrow(rarest, "node long, component long, size long, at long, kmer long")
    rare = written(rare, "rare-kmers")
    share = SIMILARITY / (1 + SIMILARITY)
    # The shorter text of a pair has its first common k-mer still earlier.
    shorter = rare.where(F.col("size") - F.col("at") >= 2 * share * F.col("size") - 1e-6)
    needed = share * (F.col("x.size") + F.col("y.size")) - 1e-6
    longer = F.struct("x.size", "x.node") > F.struct("y.size", "y.node")
    fits = (F.col("x.size") - F.col("x.at") >= needed) & (F.col("y.size") - F.col("y.at") >= needed)
    pairs = rare.alias("x").join(
        shorter.alias("y"), (F.col("x.kmer") == F.col("y.kmer")) & (F.col("x.component") != F.col("y.component")) & longer & fits
    )
    return pairs.select(F.greatest("x.node", "y.node").alias("a"), F.least("x.node", "y.node").alias("b"))


def near_duplicate_classes(documents: DataFrame) -> DataFrame:
    """Per row of `documents` (doc_id, text): doc_id, class_id (the least
    doc_id of its class), class_size (rows) and kept (true for one row of each
    class, that of the least doc_id).

    Equal texts are always in one class; null counts as empty. Texts without
    words are only ever equal, not near. Repeated rows and rows with a null
    doc_id are rows of their own. Other columns are ignored.
    """
    rows = _sketched(documents)
    nodes = rows.groupBy("text_key").agg(F.min("row").alias("node"))
    texts = rows.join(nodes.select(F.col("node").alias("row")), "row", "left_semi")
    buckets = texts.select(F.col("row").alias("node"), "n_kmers", F.explode("tuples").alias("tuple"))
    # Buckets of the same texts mostly choose the same ones, so few pairs differ.
    turn = F.xxhash64("node", F.pmod("tuple", F.lit(CHOICES)))
    shared = buckets.groupBy("tuple").agg(F.count("*").alias("n"), F.min_by(F.struct("node", "n_kmers"), turn).alias("chosen")).where("n > 1")
    buckets = written(buckets.join(shared, "tuple"), "candidate-buckets")

    alike = lambda x, y: (F.col(x) >= SIMILARITY * F.col(y)) & (F.col(y) >= SIMILARITY * F.col(x))
    both = lambda x, y: (F.greatest(x, y).alias("a"), F.least(x, y).alias("b"))
    others = buckets.where((F.col("node") != F.col("chosen.node")) & alike("n_kmers", "chosen.n_kmers")).select("node", F.col("chosen.node").alias("chosen"), "n")
    # The text chosen in a node's largest bucket mostly settles its class, so that few other pairs are left.
    first = others.groupBy("node").agg(F.max_by("chosen", F.struct("n", "chosen")).alias("chosen"))
    first = written(first.select(*both("node", "chosen")).distinct(), "candidate-pairs")
    classes = connected(written(_verified(first, texts), "near-links"))
    others = others.join(classes, "node", "left").join(classes.toDF("chosen", "chosen_component"), "chosen", "left")
    others = others.where(F.coalesce("component", "node") != F.coalesce("chosen_component", "chosen")).select(*both("node", "chosen")).distinct()
    others = written(others.join(first, ["a", "b"], "left_anti"), "candidate-pairs")
    classes = connected(classes.toDF("a", "b").unionAll(written(_verified(others, texts), "near-links")))
    pairs = first.unionAll(others)

    # What this leaves in different classes of one bucket is compared with each other.
    placed = buckets.join(classes, "node", "left").withColumn("component", F.coalesce("component", "node"))
    members = placed.groupBy("tuple", "component").count().groupBy("tuple").agg(
        F.sum("count").alias("members"), F.sum(F.col("count") * F.col("count").cast("double")).alias("settled")
    )
    unsettled = (F.col("members") * F.col("members").cast("double") - F.col("settled")) / 2
    split = members.where(unsettled > 0).select("tuple", (unsettled > PAIRS_EACH * F.col("members")).alias("crowded"))
    placed = written(placed.join(split, "tuple"), "split-buckets")
    few = placed.where("NOT crowded")
    rest = few.alias("x").join(few.alias("y"), (F.col("x.tuple") == F.col("y.tuple")) & (F.col("x.component") > F.col("y.component")) & alike("x.n_kmers", "y.n_kmers"))
    rest = rest.select(F.greatest("x.node", "y.node").alias("a"), F.least("x.node", "y.node").alias("b"))
    crowded = placed.where("crowded").select(F.col("node").alias("row"), "component")
    # A near copy of a short text may itself be a little longer.
    short = texts.where(F.col("n_kmers").between(1, int(SHORT / SIMILARITY) + 1)).select(F.col("row").alias("node"))
    short = short.join(classes, "node", "left").select(F.col("node").alias("row"), F.coalesce("component", "node").alias("component"))
    crowded = written(crowded.unionAll(short).distinct(), "searched-by-rare-kmers")
    if not crowded.isEmpty():
        rest = rest.unionAll(_sharing_rare_kmers(texts.join(crowded, "row")))
    rest = rest.distinct()
    more = written(_verified(rest.join(pairs, ["a", "b"], "left_anti"), texts), "near-links")
    if not more.isEmpty():
        classes = connected(classes.select(F.col("node").alias("a"), F.col("component").alias("b")).unionAll(more))

    placed = rows.select("row", "doc_id", "text_key").join(nodes, "text_key").join(classes, "node", "left")
    placed = placed.withColumn("component", F.coalesce("component", "node"))
    first = F.min(F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("row"))).alias("first")
    sizes = placed.groupBy("component").agg(first, F.count("*").alias("class_size"))
    return placed.join(sizes, "component").select(
        "doc_id", F.col("first.doc_id").alias("class_id"), "class_size", (F.col("row") == F.col("first.row")).alias("kept"), "text_key"
    )


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """`documents` with one row of each class of near-duplicates."""
    kept = near_duplicate_classes(documents).where("kept").select(F.col("doc_id").alias("__kept_id"), F.col("text_key").alias("__kept_text"))
    kept = written(kept, "kept-documents")
    same = F.col("doc_id").eqNullSafe(F.col("__kept_id")) & (F.col("__text_key") == F.col("__kept_text"))
    keyed = documents.withColumn("__text_key", text_key(F.col("text")))
    repeated = written(keyed.groupBy("doc_id", "__text_key").count().where("count > 1").drop("count"), "repeated-rows")
    again = keyed["doc_id"].eqNullSafe(repeated["doc_id"]) & (keyed["__text_key"] == repeated["__text_key"])
    once = keyed.join(repeated, again, "left_anti").unionByName(keyed.join(repeated, again, "left_semi").dropDuplicates(["doc_id", "__text_key"]))
    return once.join(kept, same, "left_semi").select(*documents.columns)


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The class of near-duplicate texts that every document belongs to."""
    return near_duplicate_classes(corpus_table(spark, root, "documents")).drop("text_key")
