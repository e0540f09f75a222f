"""Which tokens of two tokenizers stand for the same characters, and how often.

Both tokenizers encode a whole text, each text after one space. Where tokens of
both begin with a space at the same byte, all tokens before it end there as well:
such places are anchors that cut a document into short windows, mostly one word
with its space. A window's alignment depends only on its token ids, so each worker
computes it once for every pair of id sequences and remembers it.

Inside a window, the bytes at which tokens of both end cut it into groups, and all
tokens of a group's two sides are linked. How many documents hold an id pair linked
is counted over the corpus; each document is then told what its own links count.
For that, documents are kept in blocks that name each of their pairs once, so a
frequent pair is exchanged once for a block and not once for a document.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerspark.llm.remembered import forget_rare
from ledgerspark.llm.tables import corpus_table, written
from ledgerspark.llm.tokens import REMEMBERED_WORDS, TextEncoder, tokenizer_path

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
#: Texts aligned at once.
TEXTS = 256
#: A block of documents is full when it holds this many different links of documents.
BLOCK_LINKS = 1_000_000
#: Windows remembered by one worker before it forgets the rare ones (about 400 bytes each).
REMEMBERED_WINDOWS = 150_000
#: Room for a pair as one number: the product of both vocabularies' sizes.
PAIR_BITS = 48
#: What the piece vocabulary writes for a space.
PIECE_SPACE = "▁"

_aligners: dict[tuple[str, str], "Aligner"] = {}


class ByteEncoder(TextEncoder):
    """Ids of a space and a text by a byte-level vocabulary; strings of special
    tokens in the text are plain text."""

    def __init__(self, path: str):
        super().__init__(path)
        self._tokenizer.encode_special_tokens = True
        # Letters of the vocabulary stand for bytes: printable ones for themselves, the rest for those from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        letters = {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}
        tokens = {i: t for t, i in Tokenizer.from_file(path).get_vocab().items()}
        self.token_bytes = [bytes(letters[c] for c in tokens.get(i, "")) for i in range(max(tokens) + 1)]

    def encode(self, texts: list[str]) -> list[bytes]:
        before = len(self._whole("a"))  # a letter puts the text after a space
        return [ids[before:] for ids in super().encode(["a " + t for t in texts])]


class PieceEncoder(dict):
    """Ids of a text by a piece vocabulary, which puts a space before it. Pieces
    hold spaces only at their start, so words between single spaces are encoded
    apart and remembered."""

    def __init__(self, path: str):
        self._model = SentencePieceProcessor(model_file=path)
        pieces = [self._model.id_to_piece(i) for i in range(self._model.get_piece_size())]
        as_byte = lambda p: bytes([int(p[3:5], 16)]) if re.fullmatch("<0x[0-9A-F]{2}>", p) else p.replace(PIECE_SPACE, " ").encode()
        self.token_bytes = [as_byte(p) for p in pieces]
        self._by_word = not any(PIECE_SPACE in p.lstrip(PIECE_SPACE) for p in pieces)

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [array("I", ids).tobytes() for ids in self._model.encode(texts, num_threads=1)]

    def encode(self, texts: list[str]) -> list[bytes]:
        forget_rare(self, REMEMBERED_WORDS)
        split = [text.split(" ") if self._by_word and PIECE_SPACE not in text else [""] for text in texts]
        split = [words if all(words) else None for words in split]
        new = list(set().union(*[words for words in split if words]).difference(self))
        self.update(zip(new, self._whole(new)))
        return [b"".join(map(self.__getitem__, words)) if words else self._whole([text])[0] for text, words in zip(texts, split)]


class Alignments(dict):
    """Numbers windows by their two id sequences, and knows for each window its
    groups as text, its bytes (empty where the two sides differ), the number of its
    groups, and its linked pairs."""

    def __init__(self, a_bytes: list[bytes], b_bytes: list[bytes]):
        self._sides = []
        for token_bytes, last in ((a_bytes, "|"), (b_bytes, ";")):
            names = np.array([[f"{i}{end}" for i in range(len(token_bytes))] for end in (",", last)], object)
            self._sides.append((token_bytes, np.array([len(t) for t in token_bytes]), names))
        self.groups: list[str] = []
        self.bytes: list[bytes] = []
        self.n_groups, self.first, self.n_links, self.pairs = array("q"), array("q"), array("q"), array("q")

    def forget_rare(self, most: int) -> None:
        forget_rare(self, most)
        if len(self) < len(self.first):
            del self.pairs[self.first[len(self)] :]
            for known in (self.groups, self.bytes, self.n_groups, self.first, self.n_links):
                del known[len(self) :]

    def numbers(self, windows: list[tuple[bytes, bytes]]) -> np.ndarray:
        """The number of each window; new ones are aligned together."""
        found = list(map(self.get, windows))
        if None in found:
            self._align(list(dict.fromkeys([w for w, n in zip(windows, found) if n is None])))
            found = [self[w] if n is None else n for w, n in zip(windows, found)]
        return np.array(found, np.int64)

    def _align(self, windows: list[tuple[bytes, bytes]]) -> None:
        """Adds windows whose two sides have equally many bytes."""
        ids, ends, owners, spelt = [], [], [], []
        for side, (token_bytes, lengths, _) in zip(zip(*windows), self._sides):
            ids.append(np.frombuffer(b"".join(side), "<u4"))
            ends.append(np.cumsum(lengths[ids[-1]]))
            owners.append(np.repeat(np.arange(len(windows)), [len(w) // 4 for w in side]))
            spelt.append(b"".join([token_bytes[i] for i in ids[-1].tolist()]))
        total = len(spelt[0])
        shared = np.zeros((2, total + 1), np.int64)
        for row, stops in zip(shared, ends):
            row[stops] = 1
        shared = np.cumsum(shared[0] & shared[1])
        groups = [shared[stops - 1] for stops in ends]  # how many groups end before the token does
        members = [np.bincount(g, minlength=shared[-1]) for g in groups]

        # Tokens of the second side that each of the first is linked with.
        linked = members[1][groups[0]]
        partner = np.repeat(np.cumsum(members[1])[groups[0]] - np.cumsum(linked), linked) + np.arange(linked.sum())
        pairs = np.repeat(ids[0].astype(np.int64), linked) * len(self._sides[1][0]) + ids[1][partner]

        # Ids as text: those of a group's first side, then those of its second.
        order = np.argsort(np.concatenate([groups[0] * 2, groups[1] * 2 + 1]), kind="stable")
        is_last = [np.diff(g, append=-1) != 0 for g in groups]
        names = np.concatenate([side[2][last.astype(int), i] for side, last, i in zip(self._sides, is_last, ids)])[order]
        new_window = np.diff(np.concatenate(owners)[order], append=-1) != 0
        names[new_window] = [name[:-1] + "\n" for name in names[new_window]]

        sizes = np.bincount(owners[0], linked, len(windows)).astype(np.int64)
        group_owner = owners[0][is_last[0]]
        stops = ends[0][np.diff(owners[0], append=-1) != 0].tolist()
        texts = [(spelt[0][i:j], spelt[1][i:j]) for i, j in zip([0, *stops], stops)]
        self.update(zip(windows, range(len(self), len(self) + len(windows))))
        self.groups += "".join(names.tolist()).split("\n")[:-1]
        self.bytes += [x if x == y else b"" for x, y in texts]
        self.n_groups.frombytes(np.bincount(group_owner, minlength=len(windows)).tobytes())
        self.first.frombytes((np.cumsum(sizes) - sizes + len(self.pairs)).tobytes())
        self.n_links.frombytes(sizes.tobytes())
        self.pairs.frombytes(pairs.tobytes())


class Aligner:
    """Aligns texts by the tokenizer files at two paths."""

    def __init__(self, byte_path: str, piece_path: str):
        self.a, self.b = ByteEncoder(byte_path), PieceEncoder(piece_path)
        self.windows = Alignments(self.a.token_bytes, self.b.token_bytes)
        self._lengths = [np.array([len(t) for t in side.token_bytes]) for side in (self.a, self.b)]
        self._spaced = [np.array([t.startswith(b" ") for t in side.token_bytes]) for side in (self.a, self.b)]

    def align(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per text the number of its tokens in both vocabularies (two rows); all
        windows in order; and per text how many of them it has. A text that its
        tokens don't spell has neither tokens nor windows."""
        self.windows.forget_rare(REMEMBERED_WINDOWS)
        texts = [t or "" for t in texts]
        expected = [b" " + t.encode() if t else b"" for t in texts]
        sizes = np.array([len(e) for e in expected])
        encoded, spelt = [self.a.encode(texts), self.b.encode(texts)], sizes > 0
        for side, lengths in zip(encoded, self._lengths):
            upto = np.concatenate([[0], np.cumsum(lengths[np.frombuffer(b"".join(side), "<u4")])])
            spelt &= np.diff(upto[np.cumsum([len(ids) // 4 for ids in side])], prepend=0) == sizes
        kept = np.flatnonzero(spelt).tolist()

        first = np.cumsum(sizes[kept]) - sizes[kept]
        anchors, sides = np.ones(sizes[kept].sum(), bool), []
        for side, lengths, spaced in zip(encoded, self._lengths, self._spaced):
            ids = b"".join([side[i] for i in kept])
            numbers = np.frombuffer(ids, "<u4")
            starts = np.cumsum(lengths[numbers]) - lengths[numbers]
            marked = np.zeros(len(anchors), bool)
            marked[starts[spaced[numbers]]] = True
            anchors &= marked
            sides.append((ids, starts))
        anchors[first] = True  # every document begins a window
        windows = []
        for ids, starts in sides:
            cuts = [*(np.flatnonzero(anchors[starts]) * 4).tolist(), len(ids)]
            windows.append([ids[i:j] for i, j in zip(cuts, cuts[1:])])
        numbers = self.windows.numbers(list(zip(*windows)))
        held = np.zeros(len(texts), np.int64)
        held[kept] = np.bincount(np.searchsorted(first, np.flatnonzero(anchors), "right") - 1, minlength=len(kept))

        known, at = self.windows.bytes, 0
        for i in kept:
            end = at + held[i]
            if b"".join([known[w] for w in numbers[at:end].tolist()]) != expected[i]:
                numbers, held[i], spelt[i] = np.delete(numbers, slice(at, end)), 0, False
            at += held[i]
        return np.array([[len(ids) // 4 for ids in side] for side in encoded]) * spelt, numbers, held


def aligner(byte_path: str, piece_path: str) -> Aligner:
    """This worker's aligner for two tokenizer files."""
    if (byte_path, piece_path) not in _aligners:
        _aligners[byte_path, piece_path] = Aligner(byte_path, piece_path)
    return _aligners[byte_path, piece_path]


NUMBERS = ["n_a", "n_b", "n_groups", "n_links"]


def _document_links(numbers: np.ndarray, held: np.ndarray, known: Alignments) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different pairs linked in documents with so many windows each: how many
    a document has, the pairs, and how often each is linked."""
    sizes = np.array(known.n_links)[numbers]
    firsts = np.array(known.first)[numbers] - (np.cumsum(sizes) - sizes)
    pairs = np.array(known.pairs)[np.repeat(firsts, sizes) + np.arange(sizes.sum())]
    owners = np.repeat(np.repeat(np.arange(len(held)), held), sizes)
    found, times = np.unique(owners << PAIR_BITS | pairs, return_counts=True)
    return np.bincount(found >> PAIR_BITS, minlength=len(held)), found & ((1 << PAIR_BITS) - 1), times


def aligned_blocks(documents: DataFrame, byte_path: str, piece_path: str, keep_groups: bool) -> DataFrame:
    """Documents aligned, in blocks: what is known of each document, the block's
    different pairs with the number of its documents that hold them, and each
    document's pairs by their place among those."""
    doc_type = documents.schema["doc_id"].dataType.simpleString()
    fields = {"doc_ids": f"array<{doc_type}>", **{n: "array<long>" for n in NUMBERS}, "digests": "array<string>"}
    fields |= {"groups": "array<string>"} if keep_groups else {}
    fields |= {"block": "long", "pairs": "array<long>", "holders": "array<long>", "ends": "binary", "places": "binary", "times": "binary"}

    def block_row(number: int, columns: dict[str, list], links: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        sizes, pairs, times = (np.concatenate(parts) for parts in zip(*links))
        pairs, places, holders = np.unique(pairs, return_inverse=True, return_counts=True)
        ids = pa.concat_arrays(columns.pop("doc_ids"))
        row = [pa.array([ids], pa.list_(ids.type))]
        row += [pa.array([v], pa.list_(pa.int64() if n in NUMBERS else pa.string())) for n, v in columns.items()]
        row += [pa.array([number]), pa.array([pairs], pa.list_(pa.int64())), pa.array([holders], pa.list_(pa.int64()))]
        row += [pa.array([v.astype(t).tobytes()], pa.binary()) for v, t in ((np.cumsum(sizes), "<i8"), (places, "<i4"), (times, "<i4"))]
        return pa.RecordBatch.from_arrays(row, list(fields))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, number = aligner(byte_path, piece_path), TaskContext.get().partitionId() << 32
        columns, links, held = {n: [] for n in list(fields)[: 6 + keep_groups]}, [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                part = batch.slice(at, TEXTS)
                tokens, windows, sizes = own.align(part.column("text").to_pylist())
                links.append(_document_links(windows, sizes, own.windows))
                ends = np.cumsum(sizes)
                sums = [np.diff(np.concatenate([[0], np.cumsum(np.array(n)[windows])])[ends], prepend=0) for n in (own.windows.n_groups, own.windows.n_links)]
                groups = [own.windows.groups[w] for w in windows.tolist()]
                texts = [";".join(groups[i:j]) for i, j in zip([0, *ends.tolist()], ends.tolist())]
                columns["doc_ids"].append(part.column("doc_id"))
                digests = [sha256(t.encode()).hexdigest() if t else "" for t in texts]
                for values, more in zip(list(columns.values())[1:], (*tokens.tolist(), *[n.tolist() for n in sums], digests, texts)):
                    values += more
                held += len(links[-1][1])
                if held >= BLOCK_LINKS:
                    yield block_row(number, columns, links)
                    columns, links, held, number = {n: [] for n in list(fields)[: 6 + keep_groups]}, [], 0, number + 1
        if links:
            yield block_row(number, columns, links)

    return written(documents.select("doc_id", "text").mapInArrow(align, ", ".join(f"{n} {t}" for n, t in fields.items())), "aligned-blocks")


def pair_counts(blocks: DataFrame, second_ids: int) -> DataFrame:
    """Per linked pair the number of documents that hold it, and whether no pair of
    its first id has more. A pair is its first id times `second_ids` plus its second."""
    held = blocks.select(F.explode(F.arrays_zip("pairs", "holders")).alias("p")).groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.holders").alias("documents"))
    # A first id has at most as many pairs as the second vocabulary has ids.
    highest = F.max("documents").over(Window.partitionBy(F.floor(F.col("pair") / second_ids)))
    return held.withColumn("best", F.col("documents") == highest)


def aligned_tokens(documents: DataFrame, byte_path: str, piece_path: str, keep_groups: bool = False) -> DataFrame:
    """Per row of `documents` (doc_id, text): doc_id, n_a and n_b (its tokens in
    both vocabularies), n_groups, n_links, n_best (links whose pair is held by most
    documents among the pairs of its first id), count_sum (the documents that hold
    each link's pair, added up), groups_sha256 and, if asked for, groups: their ids
    as text, `a1,a2|b1;a3|b2,b3`.

    Null and empty texts, and texts that either vocabulary can't spell exactly, have
    no tokens: zeros and empty strings. Repeated rows count as often as they occur,
    a null doc_id is kept, other columns are ignored, and an empty table gives no rows.
    """
    blocks = aligned_blocks(documents, byte_path, piece_path, keep_groups)
    counts = written(pair_counts(blocks, SentencePieceProcessor(model_file=piece_path).get_piece_size()), "pair-counts")
    known = blocks.select("block", F.posexplode("pairs").alias("place", "pair")).join(counts, "pair")
    # A block has a bounded number of pairs.
    known = known.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("place", "documents", "best"))).alias("known"))
    doc_type = documents.schema["doc_id"].dataType.simpleString()
    outputs = ["doc_id", *NUMBERS, "n_best", "count_sum", "groups_sha256"] + ["groups"] * keep_groups

    def tell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                value = {n: batch.column(n)[row] for n in batch.schema.names}
                places, times = (np.frombuffer(value[n].as_buffer(), "<i4") for n in ("places", "times"))
                ends, sums = np.frombuffer(value["ends"].as_buffer(), "<i8"), []
                for name in ("best", "documents"):
                    counted = value["known"].values.field(name).cast(pa.int64()).to_numpy() if value["known"].is_valid else np.zeros(0, np.int64)
                    upto = np.concatenate([[0], np.cumsum(counted[places] * times)])
                    sums.append(pa.array(np.diff(upto[ends], prepend=0)))
                given = [value[n].values for n in ("doc_ids", *NUMBERS)]
                texts = [value[n].values for n in ["digests"] + ["groups"] * keep_groups]
                yield pa.RecordBatch.from_arrays([*given, *sums, *texts], outputs)

    told = blocks.drop("pairs", "holders").join(known, "block", "left")
    types = [doc_type, *["long"] * 6, *["string"] * (1 + keep_groups)]
    return told.mapInArrow(tell, ", ".join(f"{n} {t}" for n, t in zip(outputs, types)))


def align_corpus(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers align in every document."""
    documents = corpus_table(spark, root, "documents")
    return aligned_tokens(documents, tokenizer_path(BYTE_VOCABULARY), tokenizer_path(PIECE_VOCABULARY))
