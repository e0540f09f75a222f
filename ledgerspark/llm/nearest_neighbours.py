"""Approximate nearest neighbours by robust-pruned directed graphs.

Vectors are dealt over shards of bounded size, and each shard gets a graph.
Nodes enter it in batches: a greedy beam search proposes neighbours, and robust
pruning keeps a neighbour only if no kept one is much closer to it than the
node is, which leaves edges in all directions. Queries search every shard with
a beam; the nearest over all shards are measured in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerspark.llm.tables import corpus_table, written

NEIGHBOURS = 10
#: Vectors in a shard, about; edges of a node; beams while building and searching.
#: A search costs much the same in a larger shard, so shards are as large as one task
#: can build in a few minutes.
SHARD_VECTORS, EDGES, BUILD_BEAM, SEARCH_BEAM = 16_000, 32, 64, 256
#: How much closer to a kept neighbour than to the node a dropped one is.
RELAXED = 1.2
BATCH = 256
#: Queries searched together in one row, and blocks of them that one task takes through a shard.
QUERY_BLOCK, TASK_BLOCKS = 512, 32
#: One vector in so many is a query of the registered job.
QUERIED = 100


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of each a (n, p, d) and b (n, q, d)."""
    a, b = a.astype(float), b.astype(float)  # near vectors differ in their last digits
    squares = (a**2).sum(-1)[:, :, None] + (b**2).sum(-1)[:, None, :]
    return np.maximum(squares - 2 * a @ b.transpose(0, 2, 1), 0)


def beam_search(vectors: np.ndarray, edges: np.ndarray, start: int, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """For each query the nodes nearest to it that a greedy search finds, and
    their squared distances, nearest first; -1 and infinity fill up. All
    queries advance together."""
    n = np.arange(len(queries))
    seen = np.zeros((len(queries), len(vectors) + 1), bool)
    nodes = np.full((len(queries), beam), -1)
    reach = np.full((len(queries), beam), np.inf, np.float32)
    done = np.ones((len(queries), beam), bool)
    nodes[:, 0], done[:, 0], seen[:, start], seen[:, -1] = start, False, True, True
    reach[:, 0] = ((queries - vectors[start]) ** 2).sum(-1)
    while True:
        open_reach = np.where(done, np.inf, reach)
        place = open_reach.argmin(axis=1)
        active = np.flatnonzero(open_reach[n, place] < np.inf)
        if not len(active):
            return nodes, reach
        done[active, place[active]] = True
        near = edges[nodes[active, place[active]]]
        fresh = ~seen[active[:, None], near]
        seen[active[:, None], near] = True
        gap = vectors[near] - queries[active, None]
        far = np.where(fresh, np.einsum("qrd,qrd->qr", gap, gap), np.inf)
        all_reach = np.hstack([reach[active], far])
        best = np.argsort(all_reach, axis=1, kind="stable")[:, :beam]
        take = lambda old, new: np.take_along_axis(np.hstack([old[active], new]), best, axis=1)
        nodes[active], done[active] = take(nodes, near), take(done, ~fresh)
        reach[active] = np.take_along_axis(all_reach, best, axis=1)


def robust_prune(vectors: np.ndarray, nodes: np.ndarray, proposed: np.ndarray) -> np.ndarray:
    """At most EDGES of each node's proposed neighbours (-1 fills up), each
    nearest one removing those that are RELAXED times closer to it."""
    gap = vectors[proposed] - vectors[nodes][:, None]
    reach = np.where((proposed < 0) | (proposed == nodes[:, None]), np.inf, np.einsum("nkd,nkd->nk", gap, gap))
    between, n = _distances(vectors[proposed], vectors[proposed]), np.arange(len(nodes))
    kept = np.full((len(nodes), EDGES), -1)
    for i in range(EDGES):
        nearest = reach.argmin(axis=1)
        found = reach[n, nearest] < np.inf
        if not found.any():
            break
        kept[found, i] = proposed[n, nearest][found]
        reach = np.where(RELAXED**2 * between[n, nearest] <= reach, np.inf, reach)
        reach[n, nearest] = np.inf
    return kept


def build_graph(vectors: np.ndarray, seed: int = 5) -> tuple[np.ndarray, int]:
    """The edges (-1 fills up) of a graph over distinct vectors, and the node
    where searches start."""
    edges = np.full((len(vectors), EDGES), -1)
    start = int(((vectors - vectors.mean(axis=0)) ** 2).sum(-1).argmin())
    order = np.random.default_rng(seed).permutation(len(vectors))
    order = order[order != start]
    for again in range(2):
        at = 0
        while at < len(order):
            batch = order[at : at + (BATCH if again else min(BATCH, max(1, at)))]
            at += len(batch)
            nodes, _ = beam_search(vectors, edges, start, vectors[batch], BUILD_BEAM)
            edges[batch] = robust_prune(vectors, batch, np.hstack([nodes, edges[batch]]) if again else nodes)
            incoming: dict[int, list[int]] = {}
            for node, kept in zip(batch.tolist(), edges[batch].tolist()):
                for other in kept:
                    if other >= 0:
                        incoming.setdefault(other, []).append(node)
            crowded, lists = [], []
            for node, new in incoming.items():
                both = list(dict.fromkeys([e for e in edges[node].tolist() if e >= 0] + new))
                if len(both) <= EDGES:
                    edges[node, : len(both)] = both
                else:
                    crowded.append(node)
                    lists.append(both)
            for i in range(0, len(crowded), BATCH):
                part = lists[i : i + BATCH]
                proposed = np.full((len(part), max(map(len, part))), -1)
                for row, both in zip(proposed, part):
                    row[: len(both)] = both
                edges[crowded[i : i + BATCH]] = robust_prune(vectors, np.array(crowded[i : i + BATCH]), proposed)
    return edges, start


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding (doubles) of vectors that have an id and a
    direction: neither null nor zero, all components finite."""
    values = F.col("embedding").cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select("vec_id", values.alias("embedding")).where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))


def build_index(vectors: DataFrame, neighbours: int = NEIGHBOURS) -> DataFrame:
    """One row per shard: shard, dimensions, vectors, owners (ids of each
    vector), edges and start. Equal vectors are one node, with the least
    neighbours + 1 of their ids: no answer can hold more."""
    rank = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    vectors = vectors.distinct().withColumn("rank", rank).where(F.col("rank") <= neighbours + 1)
    nodes = written(vectors.groupBy("embedding").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")), "distinct-vectors")
    shards = -(-nodes.count() // SHARD_VECTORS)
    shard = F.pmod(F.xxhash64("embedding"), F.lit(max(1, shards))).cast("int")

    def index(key: tuple, table: pa.Table) -> pa.Table:
        values = np.array(table["embedding"].to_pylist())
        edges, start = build_graph(values.astype(np.float32))
        row = {"shard": key[0], "dimensions": key[1], "vectors": values.tobytes(), "owners": table["ids"].combine_chunks(), "edges": edges.astype("<i4").tobytes(), "start": start}
        return pa.table({k: pa.array([v.as_py() if isinstance(v, pa.Scalar) else v.to_pylist() if isinstance(v, pa.Array) else v], types[k]) for k, v in row.items()})

    types = {"shard": pa.int32(), "dimensions": pa.int32(), "vectors": pa.binary(), "owners": pa.list_(pa.list_(pa.int64())), "edges": pa.binary(), "start": pa.int32()}
    dealt = nodes.select("embedding", F.col("ids").cast("array<long>").alias("ids"), shard.alias("shard"), F.size("embedding").alias("dimensions"))
    schema = "shard int, dimensions int, vectors binary, owners array<array<long>>, edges binary, start int"
    return written(dealt.groupBy("shard", "dimensions").applyInArrow(index, schema), "vector-graphs")


def search_index(index: DataFrame, queries: DataFrame, neighbours: int = NEIGHBOURS) -> DataFrame:
    """The nearest vectors of an index to each row of `queries` (vec_id,
    embedding), other than itself: query_id, rank, vec_id and score."""
    numbered = queries.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", F.size("embedding").alias("dimensions"))
    blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    numbered = numbered.groupBy("dimensions", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block")).agg(F.collect_list(F.struct("vec_id", "embedding")).alias("queries"))
    # Every shard meets every block of queries, each shard and part of the blocks in its own task.
    parts = -(-blocks // TASK_BLOCKS)
    shards = index.groupBy("dimensions").agg(F.collect_list("shard").alias("shards"))  # one number for each SHARD_VECTORS vectors
    asked = numbered.join(F.broadcast(shards), "dimensions").select("dimensions", "queries", F.explode("shards").alias("shard"), F.pmod("block", F.lit(parts)).alias("part"))
    graphs = index.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
    keys, tasks = ["dimensions", "shard", "part"], max(1, 2 * parts * index.count())

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                vectors = np.frombuffer(row["vectors"]).reshape(-1, row["dimensions"])
                edges = np.frombuffer(row["edges"], "<i4").reshape(len(vectors), -1)
                asked = np.array([q["embedding"] for q in row["queries"]])
                nodes, _ = beam_search(vectors.astype(np.float32), edges, row["start"], asked.astype(np.float32), SEARCH_BEAM)
                found = []
                for query, vector, near in zip(row["queries"], asked, nodes):
                    near = near[near >= 0]
                    scores = np.sqrt(((vectors[near] - vector) ** 2).sum(-1)).tolist()
                    answers = sorted((s, i) for s, node in zip(scores, near) for i in row["owners"][node] if i != query["vec_id"])
                    found += [(query["vec_id"], i, s) for s, i in answers[:neighbours]]
                columns = zip(*found) if found else ([], [], [])
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], ["query_id", "vec_id", "score"])

    found = graphs.repartition(tasks, *keys).join(asked.repartition(tasks, *keys), keys).select("vectors", "dimensions", "owners", "edges", "start", "queries")
    found = found.mapInArrow(search, "query_id long, vec_id long, score double").distinct()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")


def nearest(vectors: DataFrame, queries: DataFrame, neighbours: int = NEIGHBOURS) -> DataFrame:
    """The approximately nearest `vectors` (vec_id, embedding) to each of
    `queries` by Euclidean distance, ties to the smaller id.

    Vectors without an id, null, zero, or with null or non-finite components
    take no part; vectors are compared only with others of their length. Rows
    that repeat an id count as that id. Other columns are ignored, and empty
    tables give no rows.
    """
    return search_index(build_index(usable(vectors), neighbours), usable(queries), neighbours)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors to every hundredth one."""
    vectors = corpus_table(spark, root, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % QUERIED == 0))
