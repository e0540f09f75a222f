"""Removal of passages that repeat anywhere in a corpus, by recompression.

Words are symbols. In each of ROUNDS rounds, every symbol falls by its name on
the left or right side, and each left symbol followed by a right one becomes a
pair, named by the hash of the two names. Names depend on content alone, so all
tasks name equal pairs alike, and equal passages are cut alike inside. Equal
neighbours, as in runs of a word, fall on one side and stay cut apart.

After the rounds a symbol has at most 2**ROUNDS words, and whether a place is
cut is settled by fewer words than that on either side. So every window of 35
words holds a cut that begins PHRASE of its words and is found wherever the
window repeats. Phrases that occur once rule out nearly all windows; the others
are compared by the hash of their whole word sequence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.tables import corpus_table, text_key, written

WINDOW, ROUNDS = 35, 3
#: Words of a phrase: what a window has beyond the context of a cut and the
#: longest symbol.
PHRASE = WINDOW - 2 * 2**ROUNDS + 1
#: Hashes compared in one group, about.
COMPARED_TOGETHER = 1 << 21
TEXTS, REMEMBERED_WORDS = 512, 500_000
WORD = re.compile(r"[^\x20\x09-\x0D]+")
_BASE, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


class _WordNames(dict):
    """Word to its 64-bit name, remembered."""

    def __missing__(self, word: str) -> int:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        self[word] = name = int.from_bytes(blake2b(word.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little")
        return name


_names = _WordNames()


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _MIX
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(32))


def word_names(words: list[str]) -> np.ndarray:
    return np.fromiter(map(_names.__getitem__, words), np.uint64, len(words))


def sequence_hashes(names: np.ndarray, length: int) -> np.ndarray:
    """The hash of the `length` words from each place on."""
    if len(names) < length:
        return names[:0]
    out, step = names.copy(), 1  # hashes of the `step` words from each place on
    done, covered = np.zeros(len(names) - length + 1, np.uint64), 0
    while True:
        if length & step:
            done = _mixed(done * _BASE + out[covered : covered + len(done)])
            covered += step
        if covered == length:
            return done
        out = _mixed(out[:-step] * _BASE + out[step:])
        step *= 2


def cuts(names: np.ndarray) -> np.ndarray:
    """The places where symbols begin after all rounds."""
    places = np.arange(len(names))
    for turn in range(ROUNDS):
        right = (_mixed(names + np.uint64(turn)) & np.uint64(1)).astype(bool)
        pair = np.flatnonzero(~right[:-1] & right[1:])
        names = names.copy()
        names[pair] = _mixed(names[pair] * _BASE + names[pair + 1])
        keep = np.ones(len(names), bool)
        keep[pair + 1] = False
        names, places = names[keep], places[keep]
    return places


def phrases(names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places and hashes of the phrases that begin at cuts."""
    hashes = sequence_hashes(names, PHRASE) if len(names) >= WINDOW else names[:0]
    places = cuts(names) if len(hashes) else np.empty(0, np.int64)
    places = places[places < len(hashes)]
    return places, hashes[places]


def repeated(table: DataFrame, total: int) -> DataFrame:
    """Of the hashes (binary) of each row (long), those that occur elsewhere
    too: rows of (row, hashes). Tasks exchange packed hashes, first grouped by value
    and then, those that repeat, by row; `total` is how many there are."""
    groups = max(1, -(-total // COMPARED_TOGETHER))

    def packed(group: np.ndarray, rows: np.ndarray, hashes: np.ndarray) -> pa.Table:
        """The hashes of each group, with their rows."""
        order = np.argsort(group, kind="stable")
        found, first = np.unique(group[order], return_index=True)
        out = []
        for part in np.split(order, first[1:]) if len(found) else []:
            used, owner = np.unique(rows[part], return_inverse=True)
            out.append((used.astype("<i8").tobytes(), owner.astype("<u4").tobytes(), hashes[part].tobytes()))
        columns = zip(*out) if out else [()] * 3
        return pa.table([pa.array(found, pa.int32()), *[pa.array(c, pa.binary()) for c in columns]], ["part", "rows", "owners", "hashes"])

    def unpacked(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        read = lambda name, kind: [np.frombuffer(x.as_py(), kind) for x in table[name]]
        rows = np.concatenate([r[o] for r, o in zip(read("rows", "<i8"), read("owners", "<u4"))])
        return rows, np.concatenate(read("hashes", "<u8"))

    def group_of(values: np.ndarray) -> np.ndarray:
        return (_mixed(values) % np.uint64(groups)).astype(np.int64)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [np.frombuffer(x.as_py(), "<u8") for x in batch.column("hashes")]
            hashes = np.concatenate(values)
            rows = np.repeat(batch.column("row").to_numpy(zero_copy_only=False), [len(v) for v in values])
            yield from packed(group_of(hashes), rows, hashes).to_batches()

    def compare(table: pa.Table) -> pa.Table:
        rows, hashes = unpacked(table)
        order = np.argsort(hashes, kind="stable")
        same = hashes[order][1:] == hashes[order][:-1]
        again = order[np.concatenate([[False], same]) | np.concatenate([same, [False]])]
        rows, hashes = rows[again], hashes[again]
        return packed(group_of(rows.astype(np.uint64)), rows, hashes)

    def gather(table: pa.Table) -> pa.Table:
        rows, hashes = unpacked(table)
        order = np.lexsort((hashes, rows))
        owners, first = np.unique(rows[order], return_index=True)
        found = [np.unique(h).tobytes() for h in np.split(hashes[order], first[1:])]
        return pa.table({"row": pa.array(owners, pa.int64()), "hashes": pa.array(found, pa.binary())})

    kind = "part int, rows binary, owners binary, hashes binary"
    repeats = table.select("row", "hashes").mapInArrow(deal, kind).groupBy("part").applyInArrow(compare, kind)
    return repeats.groupBy("part").applyInArrow(gather, "row long, hashes binary")


def _digest(words: list[str]) -> str:
    return sha256(" ".join(words).encode("utf-8", "surrogatepass")).hexdigest()


def _scan(texts: DataFrame) -> DataFrame:
    """text_key, n_words, sha256 and phrase hashes of every text."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                part, out = batch.slice(at, TEXTS), []
                for text in part.column("text").to_pylist():
                    words = WORD.findall(text or "")
                    out.append((len(words), _digest(words), phrases(word_names(words))[1].tobytes()))
                columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.string(), pa.binary()))]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("text_key"), *columns], ["doc_id", "text_key", "n_words", "sha256", "hashes"])

    doc_type = texts.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {doc_type}, text_key struct<a: long, b: int, c: int>, n_words long, sha256 string, hashes binary"
    return texts.mapInArrow(scan, schema)


def _candidate_windows(texts: DataFrame) -> DataFrame:
    """The hashes of those windows of each text that hold a repeated phrase."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, known in zip(batch.column("text").to_pylist(), batch.column("hashes").to_pylist()):
                names = word_names(WORD.findall(text))
                places, found = phrases(names)
                places = places[np.isin(found, np.frombuffer(known, "<u8"))]
                hashes = sequence_hashes(names, WINDOW)
                near = np.zeros(len(names) + 1, np.int64)
                np.add.at(near, np.maximum(places - (WINDOW - PHRASE), 0), 1)
                np.add.at(near, places + 1, -1)
                out.append(hashes[np.cumsum(near)[: len(hashes)] > 0].tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("text"), pa.array(out, pa.binary())], ["row", "text", "hashes"])

    return texts.select("row", "text", "hashes").mapInArrow(windows, "row long, text string, hashes binary")


def _without(texts: DataFrame, keep_text: bool) -> DataFrame:
    """Each text less the words that its repeated windows cover."""

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, known in zip(batch.column("text").to_pylist(), batch.column("hashes").to_pylist()):
                words = WORD.findall(text)
                starts = np.flatnonzero(np.isin(sequence_hashes(word_names(words), WINDOW), np.frombuffer(known, "<u8")))
                change = np.zeros(len(words) + 1, np.int64)
                change[starts] += 1
                np.add.at(change, starts + WINDOW, -1)
                covered = np.cumsum(change)[:-1] > 0
                kept = [w for w, c in zip(words, covered.tolist()) if not c]
                out.append((int(covered.sum()), _digest(kept), " ".join(kept)))
            columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.string(), pa.string()))]
            yield pa.RecordBatch.from_arrays([batch.column("row"), *columns[: 2 + keep_text]], ["row", "removed", "kept", "kept_text"][: 3 + keep_text])

    return texts.select("row", "text", "hashes").mapInArrow(remove, "row long, removed long, kept string" + ", kept_text string" * keep_text)


def remove_repeats(documents: DataFrame, keep_text: bool = False) -> DataFrame:
    """Removes from each row of `documents` (doc_id, text) every word covered
    by a window of WINDOW words that also starts elsewhere: doc_id, n_words,
    n_removed, kept_sha256 (of the kept words joined by spaces) and, if asked
    for, kept_text, null where nothing is removed.

    Null and empty texts have no words. Texts under WINDOW words are never
    touched, equal longer ones are removed whole, and so are repeated rows.
    Windows are compared by 64-bit hashes. Other columns are ignored.
    """
    keyed = documents.select("doc_id", text_key(F.col("text")).alias("text_key"), "text")
    rows = written(_scan(keyed).withColumn("row", F.monotonically_increasing_id()), "text-phrases")
    total = lambda table: int(table.agg(F.sum(F.length("hashes"))).first()[0] or 0) // 8

    found = repeated(rows, total(rows))
    suspects = rows.select("row", "text_key").join(found, "row").groupBy("text_key").agg(
        F.count("*").alias("copies"), F.min_by(F.struct("row", "hashes"), "row").alias("one")
    )
    suspects = written(suspects.select("text_key", "copies", "one.row", "one.hashes"), "suspect-texts")
    texts = keyed.select("text_key", "text").join(suspects, "text_key").dropDuplicates(["text_key"])
    texts = written(_candidate_windows(texts), "candidate-windows")
    copied = suspects.where("copies > 1").select("row", F.lit(True).alias("copied"))
    windows = repeated(texts, total(texts))
    cut = _without(texts.select("row", "text").join(windows, "row"), keep_text)

    nothing = F.sha2(F.lit(""), 256)
    results = suspects.select("text_key", "row").join(copied, "row", "left").join(cut, "row", "left").drop("row")
    whole = F.coalesce("copied", F.lit(False))
    return rows.select("doc_id", "text_key", "n_words", "sha256").join(written(results, "cut-texts"), "text_key", "left").select(
        "doc_id",
        "n_words",
        F.when(whole, F.col("n_words")).otherwise(F.coalesce("removed", F.lit(0))).cast("long").alias("n_removed"),
        F.when(whole, nothing).otherwise(F.coalesce("kept", "sha256")).alias("kept_sha256"),
        *[F.when(whole, "").otherwise(F.col("kept_text")).alias("kept_text")] * keep_text,
    )


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages that repeat."""
    return remove_repeats(corpus_table(spark, root, "documents"))
