"""Token ids in compressed files: static range asymmetric numeral systems.

Documents are ordered by id and their token ids encoded in blocks. The blocks
of one row share a frequency table. In a block, token t belongs to lane t mod
LANES; all lanes advance together, and the words they shed are interleaved.
Each block carries its checksum and, every CHECKPOINT steps, the lanes' states
and the place in the words, from which decoding can begin.

A file row has the documents' ids and lengths, the frequency table and the
blocks. Files are Parquet, so they can lie in any store that Spark reaches.

Block: steps, tokens and checkpoints (unsigned 32-bit each); per checkpoint the
place in the words (unsigned 32-bit) and the states (unsigned 64-bit); the
words (unsigned 32-bit); and the CRC-32 of all that. All are little-endian.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerspark.llm.tables import corpus_table
from ledgerspark.llm.tokens import encoder, tokenizer_path
from ledgerspark.storage import new_work_dir

VOCABULARY = "word_bpe_49k.json"
END_ID = 2
LANES, CHECKPOINT = 1024, 128
#: Frequencies of a table add up to this power of two.
SCALE_BITS = 18
#: Least state of a lane; below it a lane takes in a word.
LEAST = np.uint64(1 << 31)
BLOCK_TOKENS, ROW_TOKENS = 1 << 18, 1 << 22
TEXTS = 256
WORD, SCALE = np.uint64(32), np.uint64(SCALE_BITS)

FILE_SCHEMA = (
    "shard int, place int, n_tokens long, doc_ids array<{doc_id}>, lengths array<long>, "
    "symbols binary, frequencies binary, blocks array<binary>"
)


def frequency_table(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids and their frequencies, scaled to 2**SCALE_BITS, each
    at least 1."""
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    counts = counts[symbols]
    total = 1 << SCALE_BITS
    scaled = np.maximum(1, counts * total // max(1, counts.sum()))
    spare = total - int(scaled.sum())
    order = np.argsort(-scaled, kind="stable")
    if spare >= 0:
        scaled[order[:1]] += spare
    for i in order if spare < 0 else []:
        less = min(int(scaled[i]) - 1, -spare, max(1, int(scaled[i]) // 2))
        scaled[i] -= less
        spare += less
        if not spare:
            break
    return symbols.astype("<u4"), scaled.astype("<u4")


class Coder:
    """Encodes and decodes blocks under one frequency table."""

    def __init__(self, symbols: np.ndarray, frequencies: np.ndarray):
        self.symbols, self.frequencies = symbols, frequencies.astype(np.uint64)
        self.starts = np.concatenate([[0], np.cumsum(self.frequencies)[:-1]]).astype(np.uint64)
        self._slots: np.ndarray | None = None
        self._by_id: tuple[np.ndarray, np.ndarray] | None = None

    def encode(self, ids: np.ndarray) -> bytes:
        if self._by_id is None:
            self._by_id = tuple(np.zeros(int(self.symbols[-1]) + 1, np.uint64) for _ in range(2))
            for known, values in zip(self._by_id, (self.frequencies, self.starts)):
                known[self.symbols] = values
        frequency, start = (known[ids] for known in self._by_id)
        limit = ((LEAST >> SCALE) << WORD) * frequency
        steps = -(-len(ids) // LANES)
        states = np.full(LANES, LEAST)
        shed: list[np.ndarray] = [np.empty(0, "<u4")] * steps
        kept: dict[int, np.ndarray] = {}
        for step in range(steps - 1, -1, -1):
            part = slice(step * LANES, (step + 1) * LANES)
            f, x = frequency[part], states[: min(LANES, len(ids) - step * LANES)]
            full = x >= limit[part]
            shed[step] = x[full].astype("<u4")
            x = np.where(full, x >> WORD, x)
            times = x // f
            states[: len(x)] = (times << SCALE) + (x - times * f) + start[part]
            if step % CHECKPOINT == 0:
                kept[step] = states.copy()
        places = np.concatenate([[0], np.cumsum([len(s) for s in shed])])
        marks = b"".join(int(places[s]).to_bytes(4, "little") + kept[s].astype("<u8").tobytes() for s in sorted(kept))
        body = np.array([steps, len(ids), len(kept)], "<u4").tobytes() + marks + b"".join(s.tobytes() for s in shed)
        return body + zlib.crc32(body).to_bytes(4, "little")

    def decode(self, block: bytes, first: int = 0, end: int | None = None) -> np.ndarray:
        """The ids at places `first` to `end` of a block, from the nearest
        checkpoint on. Raises ValueError if the block is damaged."""
        if zlib.crc32(block[:-4]) != int.from_bytes(block[-4:], "little"):
            raise ValueError("a token block doesn't match its checksum")
        if self._slots is None:
            self._slots = np.repeat(np.arange(len(self.symbols), dtype=np.int32), self.frequencies.astype(np.int64))
        steps, tokens, marks = (int(x) for x in np.frombuffer(block, "<u4", 3))
        end = tokens if end is None else min(end, tokens)
        if first >= end:
            return np.empty(0, "<u4")
        mark = first // LANES // CHECKPOINT
        at, size = 12 + mark * (4 + 8 * LANES), 4 + 8 * LANES
        place = int.from_bytes(block[at : at + 4], "little")
        states = np.frombuffer(block, "<u8", LANES, at + 4).astype(np.uint64)
        words = np.frombuffer(block[12 + marks * size : -4], "<u4")
        begin, mask = mark * CHECKPOINT, np.uint64((1 << SCALE_BITS) - 1)
        stop = -(-end // LANES)
        out = np.empty((stop - begin) * LANES, np.int32)
        for step in range(begin, stop):
            active = min(LANES, tokens - step * LANES)
            x = states[:active]
            slot = x & mask
            where = self._slots[slot.astype(np.int64)]
            out[(step - begin) * LANES : (step - begin) * LANES + active] = where
            x = self.frequencies[where] * (x >> SCALE) + slot - self.starts[where]
            low = np.flatnonzero(x < LEAST)
            x[low] = (x[low] << WORD) | words[place : place + len(low)]
            place += len(low)
            states[:active] = x
        return self.symbols[out[first - begin * LANES : end - begin * LANES]]


def encoded_rows(documents: DataFrame, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """File rows of `documents` (doc_id, text), in ascending order of doc_id."""
    end = end_id.to_bytes(4, "little")
    schema = FILE_SCHEMA.format(doc_id=documents.schema["doc_id"].dataType.simpleString())

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, shard, place = encoder(tokenizer).encode, TaskContext.get().partitionId(), 0
        doc_ids: list[pa.Array] = []
        texts: list[bytes] = []
        waiting = 0

        def row() -> pa.RecordBatch:
            ids, blocks = np.frombuffer(b"".join(texts), "<u4"), []
            symbols, frequencies = frequency_table(ids)
            coder = Coder(symbols, frequencies)
            for at in range(0, len(ids), BLOCK_TOKENS):
                blocks.append(coder.encode(ids[at : at + BLOCK_TOKENS]))
            owners = pa.concat_arrays(doc_ids)
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([shard], pa.int32()), pa.array([place], pa.int32()), pa.array([len(ids)], pa.int64()),
                    pa.ListArray.from_arrays(pa.array([0, len(owners)], pa.int32()), owners),
                    pa.array([[len(t) // 4 for t in texts]], pa.list_(pa.int64())),
                    pa.array([symbols.tobytes()], pa.binary()), pa.array([frequencies.tobytes()], pa.binary()),
                    pa.array([blocks], pa.list_(pa.binary())),
                ],
                ["shard", "place", "n_tokens", "doc_ids", "lengths", "symbols", "frequencies", "blocks"],
            )

        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                part = batch.slice(at, TEXTS)
                new = [ids + end for ids in encode(part.column("text").to_pylist())]
                doc_ids.append(part.column("doc_id"))
                texts += new
                waiting += sum(map(len, new)) // 4
                if waiting >= ROW_TOKENS:
                    yield row()
                    doc_ids, texts, waiting, place = [], [], 0, place + 1
        if texts:
            yield row()

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return ordered.mapInArrow(rows, schema)


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Writes the token ids of `documents` to new files under `path`.

    A null text is empty; each document ends with `end_id`. Repeated rows are
    written as often as they occur, rows without a doc_id come first, other
    columns are ignored. An empty table gives files without rows.
    """
    encoded_rows(documents, tokenizer, end_id).write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str, keep_ids: bool = False) -> DataFrame:
    """Per document of the files under `path`: doc_id, start (ids of all
    documents before it), n_tokens, ids_crc32, and ids if asked for."""
    files = spark.read.parquet(path)
    doc_type = files.schema["doc_ids"].dataType.elementType.simpleString()

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                value = lambda name: batch.column(name)[i].as_py()
                coder = Coder(np.frombuffer(value("symbols"), "<u4"), np.frombuffer(value("frequencies"), "<u4"))
                ids = b"".join(coder.decode(b).tobytes() for b in value("blocks"))
                owners, lengths = batch.column("doc_ids")[i].values, value("lengths")
                ends = np.cumsum(lengths, dtype=np.int64)
                parts = [ids[(e - n) * 4 : e * 4] for e, n in zip(ends.tolist(), lengths)]
                columns = [
                    owners, pa.array(ends - lengths), pa.array(lengths, pa.int64()),
                    pa.array([zlib.crc32(p) for p in parts], pa.int64()),
                    *[pa.array(parts, pa.binary())] * keep_ids,
                ]
                columns += [pa.array([value(n)] * len(parts), pa.int32()) for n in ("shard", "place")]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "within", "n_tokens", "ids_crc32", *["ids"] * keep_ids, "shard", "place"])

    schema = f"doc_id {doc_type}, within long, n_tokens long, ids_crc32 long" + ", ids binary" * keep_ids + ", shard int, place int"
    decoded = files.drop("n_tokens").mapInArrow(documents, schema)

    # Ids before each row: those of earlier shards (one total each) and of earlier rows of its own.
    earlier = lambda *by: Window.partitionBy(*by[:-1]).orderBy(by[-1]).rowsBetween(Window.unboundedPreceding, -1)
    shards = files.groupBy("shard").agg(F.sum("n_tokens").alias("n")).select("shard", F.sum("n").over(earlier("shard")).alias("before_shard"))
    rows = files.select("shard", "place", F.sum("n_tokens").over(earlier("shard", "place")).alias("before_row")).join(shards, "shard")
    before = F.coalesce("before_shard", F.lit(0)) + F.coalesce("before_row", F.lit(0))
    return decoded.join(rows, ["shard", "place"]).select(
        "doc_id", (before + F.col("within")).alias("start"), "n_tokens", "ids_crc32", *["ids"] * keep_ids
    )


def encode_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Writes the token ids of every document to files and reads them back."""
    path = new_work_dir(spark, "token-files")
    write_token_files(corpus_table(spark, root, "documents"), path, tokenizer_path(VOCABULARY))
    return read_token_files(spark, path)
