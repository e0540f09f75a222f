"""Best-fit packing of documents into fixed-length training sequences by
minimum bin slack.

Each sequence takes the longest piece left and then, by a subset-sum over the
lengths still available (a bitset), the combination that fills it fullest. A
combination stays the fullest for as long as its lengths last, so it is used
for as many sequences as they allow: the search works on the counts of at most
`capacity` lengths, however many documents there are. Spark counts the lengths,
numbers the pieces of each length and looks up the places of each number.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerspark.llm.tables import corpus_table, written
from ledgerspark.llm.tokens import encoder, tokenizer_path

SEQUENCE_TOKENS = 1024
END_ID = 2
VOCABULARY = "byte_bpe_50k.json"
#: Pieces of one length are numbered in groups of about this many.
NUMBERED_TOGETHER = 50_000
#: Texts encoded at once.
TEXTS = 256


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many of each length make up the largest total within `room`;
    among equal totals longer lengths are preferred."""
    steps: list[tuple[int, int, int]] = []  # length, how many at once, totals reachable before
    reachable, within = 1, (1 << (room + 1)) - 1
    for length in sorted(counts):
        left, at_once = min(counts[length], room // length), 1
        while left > 0:
            take = min(at_once, left)
            steps.append((length, take, reachable))
            reachable |= (reachable << (length * take)) & within
            left, at_once = left - take, at_once * 2
    total, chosen = reachable.bit_length() - 1, {}
    for length, take, before in reversed(steps):
        rest = total - length * take
        if rest >= 0 and before >> rest & 1:
            chosen[length] = chosen.get(length, 0) + take
            total = rest
    return chosen


def packing_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go: rows of (length, first number, end
    number, pieces in a sequence, first sequence, offset), `counts` being the
    number of pieces of each length."""
    left, used, sequence, plan = dict(counts), dict.fromkeys(counts, 0), 0, []
    while left:
        longest = max(left)
        rest = {n: c - (n == longest) for n, c in left.items() if c > (n == longest)}
        chosen = fullest(rest, capacity - longest)
        chosen[longest] = chosen.get(longest, 0) + 1
        times, offset = min(left[n] // k for n, k in chosen.items()), 0
        for n, k in sorted(chosen.items(), reverse=True):
            plan.append((n, used[n], used[n] + k * times, k, sequence, offset))
            used[n], left[n], offset = used[n] + k * times, left[n] - k * times, offset + n * k
            if not left[n]:
                del left[n]
        sequence += times
    return plan


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int, end_id: int, keep_ids: bool) -> DataFrame:
    """The pieces of each document: doc_id, piece, start, length, ids_crc32 and,
    if asked for, ids (little-endian unsigned 32-bit). Only the first piece of
    a document may be shorter than `capacity` if there are several."""
    end = end_id.to_bytes(4, "little")
    doc_type = documents.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                part = batch.slice(at, TEXTS)
                owners, rows = [], []
                for i, ids in enumerate(encode(part.column("text").to_pylist())):
                    ids += end
                    start, stop = 0, (len(ids) // 4 - 1) % capacity + 1
                    while start * 4 < len(ids):
                        piece = ids[start * 4 : stop * 4]
                        owners.append(i)
                        rows.append((0 if not start else rows[-1][0] + 1, start, stop - start, zlib.crc32(piece), piece))
                        start, stop = stop, stop + capacity
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
                names = ["piece", "start", "length", "ids_crc32", "ids"][: 4 + keep_ids]
                yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(owners, pa.int64())), *columns[: 4 + keep_ids]], ["doc_id", *names])

    schema = f"doc_id {doc_type}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * keep_ids
    return documents.select("doc_id", "text").mapInArrow(cut, schema)


def pack_documents(
    documents: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID, keep_ids: bool = False
) -> DataFrame:
    """Packs `documents` (doc_id, text) into sequences of at most `capacity`
    tokens: per piece doc_id, piece, start, length, ids_crc32, sequence_id and
    offset, and ids if asked for.

    A document is its text's ids and the end id; a null text is empty and so
    gives one piece of one token. Only documents longer than a sequence are
    cut. Repeated rows are packed as often as they occur, a null doc_id is
    kept, other columns are ignored, and an empty table gives no pieces.
    """
    spark = documents.sparkSession
    pieces = token_pieces(documents, tokenizer, capacity, end_id, keep_ids)
    pieces = written(pieces.withColumn("piece_key", F.monotonically_increasing_id()), "token-pieces")

    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most `capacity` rows
    groups = max(1, sum(counts.values()) // NUMBERED_TOGETHER)
    plan = spark.createDataFrame(
        packing_plan(counts, capacity),
        "length long, first long, end long, together long, first_sequence long, first_offset long",
    )

    numbered = pieces.withColumn("part", F.pmod(F.xxhash64("piece_key"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = numbered.groupBy("length", "part").count().withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0)))
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy("piece_key")) - 1
    numbered = numbered.withColumn("within", within).join(sizes.drop("count"), ["length", "part"])
    numbered = numbered.withColumn("number", F.col("before") + F.col("within"))

    # The plan's size is bounded by `capacity`, not by the documents.
    placed = numbered.alias("n").join(
        F.broadcast(plan).alias("p"),
        (F.col("n.length") == F.col("p.length")) & (F.col("number") >= F.col("first")) & (F.col("number") < F.col("end")),
    )
    nth = F.col("number") - F.col("first")
    return placed.select(
        "doc_id", "piece", "start", "n.length", "ids_crc32",
        (F.col("first_sequence") + F.floor(nth / F.col("together"))).cast("long").alias("sequence_id"),
        (F.col("first_offset") + nth % F.col("together") * F.col("n.length")).alias("offset"),
        *["ids"] * keep_ids,
    )


def packed_sequences(packed: DataFrame) -> DataFrame:
    """The sequences themselves: sequence_id, n_tokens and ids (little-endian
    unsigned 32-bit), from pieces packed with their ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda ids, part: F.concat(ids, part.ids))
    return packed.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), joined.alias("ids"))


def pack_corpus(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document's tokens in training sequences."""
    return pack_documents(corpus_table(spark, root, "documents"), tokenizer_path(VOCABULARY))
