"""Ranked search for documents by the terms they share with a query.

Documents are indexed in shards of bounded size, each a row of posting lists. A
term's weight depends on how many documents of the whole corpus hold it, and a
list's scores on the weight, so every shard can be searched by itself and the best
documents of all shards are the best of the corpus.

In a shard, a query is answered in two ways at once. The lists of its rare terms are
short: they are added up at once, term at a time, into accumulators. From then on
these count as one list with a bound, its highest sum, beside the long lists of
frequent terms. All of them are read document at a time, in strides of documents:
lists whose bounds together can't lift a document among the best so far propose no
documents, and are only looked up for those that others propose.

Scores are whole numbers, so no result depends on the order of additions.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerspark.llm.decontamination import words_of
from ledgerspark.llm.tables import corpus_table, written

BEST = 50
#: A shard is full when it holds this many terms, repeats included.
SHARD_TERMS = 2_000_000
#: Queries that meet a shard together.
QUERY_BLOCK = 256
#: Lists of up to one in so many of a shard's documents are short.
SHORT_SHARE = 32
#: Documents read in one stride.
STRIDE = 4096
#: Bytes that belong to terms keep their place, A-Z in lower case; others become spaces.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()

INDEX_ARRAYS = {"lengths": "<i8", "starts": "<i8", "places": "<i4", "times": "<i4"}


def _shard_row(ids: pa.Array, lengths: list[int], codes: list[np.ndarray], terms: list[bytes]) -> pa.RecordBatch:
    """One shard: its documents by ascending id, and for each term the places of
    the documents that hold it, with how often they do."""
    order = pc.sort_indices(ids, null_placement="at_end").to_numpy()
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    postings, times = np.unique(np.concatenate(codes) << 32 | np.repeat(place, lengths), return_counts=True)
    starts = np.searchsorted(postings, np.arange(len(terms) + 1) << 32)
    arrays = {"lengths": np.array(lengths)[order], "starts": starts, "places": postings & 0xFFFFFFFF, "times": times}
    return pa.RecordBatch.from_arrays(
        [
            pa.array([ids.take(pa.array(order))], pa.list_(ids.type)),
            pa.array([terms], pa.list_(pa.string())),
            pa.array([np.diff(starts)], pa.list_(pa.int64())),
            *[pa.array([values.astype(INDEX_ARRAYS[name]).tobytes()], pa.binary()) for name, values in arrays.items()],
        ],
        ["doc_ids", "terms", "holders", *arrays],
    )


def build_index(documents: DataFrame) -> DataFrame:
    """The index of `documents` (doc_id, text), written once: per shard doc_ids,
    terms, holders (how many documents hold each term) and the posting lists."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, lengths, codes, found, known = [], [], [], 0, defaultdict()
        known.default_factory = known.__len__
        for batch in batches:
            first = 0  # document of the batch that begins the shard
            for at, text in enumerate(batch.column("text"), 1):
                words = (text.as_py() or b"").translate(TERM_BYTES).split()
                lengths.append(len(words))
                codes.append(np.fromiter(map(known.__getitem__, words), np.int64, len(words)))
                found += len(words)
                if found >= SHARD_TERMS or at == batch.num_rows:
                    ids.append(batch.column("doc_id").slice(first, at - first))
                    first = at
                if found >= SHARD_TERMS:
                    yield _shard_row(pa.concat_arrays(ids), lengths, codes, list(known))
                    ids, lengths, codes, found = [], [], [], 0
                    known.clear()
        if lengths:
            yield _shard_row(pa.concat_arrays(ids), lengths, codes, list(known))

    doc_type = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_ids array<{doc_type}>, terms array<string>, holders array<long>, " + ", ".join(f"{name} binary" for name in INDEX_ARRAYS)
    index_rows = documents.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(index, schema)
    return written(index_rows, "lexical-index")


def corpus_size(index: DataFrame) -> tuple[int, int]:
    """How many documents have a term, and the terms of all, repeats included."""

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = [np.frombuffer(v.as_buffer(), INDEX_ARRAYS["lengths"]) for v in batch.column("lengths")]
            yield pa.RecordBatch.from_pydict({"filled": [int((n > 0).sum()) for n in lengths], "terms": [int(n.sum()) for n in lengths]})

    row = index.select("lengths").mapInArrow(sizes, "filled long, terms long").agg(F.sum("filled"), F.sum("terms")).first()
    return row[0] or 0, row[1] or 0


def weighted_queries(index: DataFrame, queries: DataFrame, documents: int) -> DataFrame:
    """Blocks of queries: array of (item_id, terms), each term with its weight."""
    asked = written(queries.select("item_id", F.explode(words_of(F.col("text"))).alias("term")).distinct(), "query-terms")
    held = index.select(F.explode(F.arrays_zip("terms", "holders")).alias("t")).select(F.col("t.terms").alias("term"), F.col("t.holders").alias("holders"))
    held = held.join(asked.select("term").distinct(), "term").groupBy("term").agg(F.sum("holders").alias("holders"))
    rarity = F.lit(2.0 * documents + 2) / (2 * F.col("holders") + 1)
    weights = held.select("term", F.floor(1000 * F.log(rarity)).cast("long").alias("weight")).where("weight > 0")
    # A query has as many terms as its own text, and a block a bounded number of queries.
    items = written(asked.join(weights, "term").groupBy("item_id").agg(F.collect_list(F.struct("term", "weight")).alias("terms")), "weighted-queries")
    blocks = max(1, -(-items.count() // QUERY_BLOCK))
    return items.groupBy(F.pmod(F.xxhash64("item_id"), F.lit(blocks)).alias("block")).agg(F.collect_list(F.struct("item_id", "terms")).alias("queries"))


class PostingList:
    """Ascending places of documents with their scores, none above `bound`."""

    def __init__(self, places: np.ndarray, scores: np.ndarray):
        self.places, self.scores, self.bound = places, scores, int(scores.max(initial=0))

    def within(self, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores from `start` up to `end`."""
        a, b = np.searchsorted(self.places, (start, end))
        return self.places[a:b], self.scores[a:b]

    def at(self, places: np.ndarray) -> np.ndarray:
        """The score of each of some ascending places, 0 for those not in the list."""
        if not len(self.places):
            return np.zeros(len(places), np.int64)
        found = np.searchsorted(self.places, places).clip(max=len(self.places) - 1)
        return np.where(self.places[found] == places, self.scores[found], 0)


def accumulated(lists: list[PostingList]) -> PostingList:
    """The sum of several lists as one."""
    if not lists:
        return PostingList(np.zeros(0, np.int64), np.zeros(0, np.int64))
    places, back = np.unique(np.concatenate([p.places for p in lists]), return_inverse=True)
    sums = np.zeros(len(places), np.int64)
    np.add.at(sums, back, np.concatenate([p.scores for p in lists]))
    return PostingList(places, sums)


def best_documents(lists: list[PostingList], documents: int, best: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the `best` documents by the sum of their scores in
    `lists`, those above 0 only, highest first, ties to the lower place."""
    short = [p for p in lists if len(p.places) * SHORT_SHARE <= documents]
    together = accumulated(short)
    lists = sorted([together] + [p for p in lists if len(p.places) * SHORT_SHARE > documents], key=lambda p: p.bound)
    sums = np.cumsum([p.bound for p in lists])  # what a list and those before it can add at most
    least = int(np.partition(together.scores, -best)[-best]) if len(together.scores) >= best else 1
    top, top_scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for start in range(0, documents, STRIDE):
        looked_up = int(np.searchsorted(sums, max(least, 1)))  # lists that can't reach `least` by themselves
        total = np.zeros(min(STRIDE, documents - start), np.int64)
        for proposing in lists[looked_up:]:
            places, scores = proposing.within(start, start + STRIDE)
            total[places - start] += scores
        places = np.flatnonzero(total)
        scores, places = total[places], places + start
        for i in range(looked_up - 1, -1, -1):
            open_ = scores + sums[i] >= least
            places, scores = places[open_], scores[open_]
            scores = scores + lists[i].at(places)
        top, top_scores = np.concatenate([top, places]), np.concatenate([top_scores, scores])
        order = np.lexsort((top, -top_scores))[:best]
        top, top_scores = top[order], top_scores[order]
        if len(top) == best:
            least = max(least, int(top_scores[-1]))
    return top, top_scores


def _search(batches: Iterator[pa.RecordBatch], documents: int, terms: int, best: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            arrays = {name: np.frombuffer(batch.column(name)[row].as_buffer(), kind) for name, kind in INDEX_ARRAYS.items()}
            queries, starts = batch.column("queries")[row].values, arrays["starts"]
            asked = queries.field("terms")
            words, weights = asked.flatten().field("term"), asked.flatten().field("weight").to_numpy()
            numbers = pc.fill_null(pc.index_in(words, batch.column("terms")[row].values), -1).to_numpy()
            norms = 50 + 50 * arrays["lengths"] * documents // max(terms, 1)
            known: dict[int, PostingList] = {}  # a term has one weight for all queries

            def postings(number: int, weight: int) -> PostingList:
                if number not in known:
                    here = slice(starts[number], starts[number + 1])
                    places, times = arrays["places"][here].astype(np.int64), arrays["times"][here].astype(np.int64)
                    known[number] = PostingList(places, weight * (1_000_000_000 * times // (1000 * times + 20 * norms[places])))
                return known[number]

            owners, places, scores, at = [], [], [], 0
            for query, size in enumerate(pc.list_value_length(asked).to_pylist()):
                lists = [postings(n, w) for n, w in zip(numbers[at : at + size].tolist(), weights[at : at + size].tolist()) if n >= 0]
                found, sums = best_documents(lists, len(norms), best)
                at += size
                owners.append(np.full(len(found), query))
                places.append(found)
                scores.append(sums)
            yield pa.RecordBatch.from_arrays(
                [
                    queries.field("item_id").take(pa.array(np.concatenate(owners))),
                    batch.column("doc_ids")[row].values.take(pa.array(np.concatenate(places))),
                    pa.array(np.concatenate(scores)),
                ],
                ["item_id", "doc_id", "score"],
            )


def search_index(index: DataFrame, queries: DataFrame, best: int = BEST) -> DataFrame:
    """The `best` documents of an index for each of `queries` (item_id, text):
    item_id, rank, doc_id and score."""
    documents, terms = corpus_size(index)
    blocks = weighted_queries(index, queries, documents).select("queries")
    # Every block of queries meets every shard once.
    met = index.crossJoin(written(blocks, "query-blocks")).select("doc_ids", "terms", "queries", *INDEX_ARRAYS)
    id_types = [t.schema[c].dataType.simpleString() for t, c in ((queries, "item_id"), (index.select(F.explode("doc_ids").alias("d")), "d"))]
    found = met.mapInArrow(lambda b: _search(b, documents, terms, best), "item_id {}, doc_id {}, score long".format(*id_types))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    return found.withColumn("rank", rank).where(F.col("rank") <= best).select("item_id", "rank", "doc_id", "score")


def ranked_documents(documents: DataFrame, queries: DataFrame, best: int = BEST) -> DataFrame:
    """The `best` rows of `documents` (doc_id, text) for each item of `queries`
    (item_id, text): item_id, rank (from 1), doc_id and score, highest first.

    Null, empty and termless texts are never found, and queries without a term that
    some document holds give no rows. Rows that repeat an item_id are one query with
    the terms of all. Repeated documents are found as often as they occur, those
    without an id after others of their score. Other columns are ignored, and empty
    tables give no rows.
    """
    return search_index(build_index(documents), queries, best)


def benchmark_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The documents nearest to every benchmark item by their terms."""
    return ranked_documents(corpus_table(spark, root, "documents"), corpus_table(spark, root, "benchmark"))
