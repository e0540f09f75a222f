"""Toxicity of texts by a convolutional classifier.

Words and their beginnings are hashed to embeddings. Filters over one to three words each keep their
strongest response anywhere in the text, and a logistic unit weighs them. The
classifier learns from every labelled text: in each of ROUNDS rounds, all tasks go on
from the same parameters with the texts they hold, and the parameters that they reach are
averaged. Decision thresholds are calibrated for each language on a fifth of the
labelled texts, which aren't learnt from; the language is no input of a score.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from copy import deepcopy
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, StructType

from ledgerspark.llm.remembered import forget_rare
from ledgerspark.llm.tables import corpus_table, text_key, written

#: Rounds of learning, and passes of a task over its texts in each.
ROUNDS, PASSES = 3, 2
#: Texts and their characters held at once while a task learns, about, and words of a text read at once.
LEARNT_TOGETHER, CHARS_TOGETHER, READ_TOGETHER = 4000, 1 << 24, 1 << 16
BUCKETS, DIMENSIONS, FILTERS, WIDTHS = 1 << 22, 8, 8, (1, 2, 3)
#: Lengths of the beginnings that are hashed besides the word, and all parts of a word.
BEGINNINGS = (4, 5, 6)
PARTS = 1 + len(BEGINNINGS)
#: A bucket gets an embedding if so many of the learnt texts use it, and this share
#: of them when both labels weigh the same.
LEAST_TEXTS, LEAST_SHARE = 4, 0.001
RATE, DECAY = 0.08, 1e-4
#: A text whose score errs by less than this changes nothing.
SETTLED = 1e-3
#: Parameters are averaged as whole multiples of 1 / PRECISION, so their order doesn't matter.
PRECISION = 1 << 24
TOXIC_FROM = 0.7
#: Toxic texts of a language needed to calibrate its threshold, and its range.
CALIBRATED_FROM, THRESHOLDS = 20, (0.5, 0.9)
#: Of so many parts of the labelled texts, one is for calibration.
PARTS_CHECKED = 5
TEXTS = 128
REMEMBERED_WORDS = 200_000
WORD = re.compile(r"\w+")


def word_buckets(word: str) -> list[int]:
    """The buckets of a word and of its beginnings, which unseen forms of a
    known word share."""
    whole = word.encode("utf-8", "surrogatepass")
    if len(whole) == len(word):
        parts = [whole, *[whole[:n] + b"-" for n in BEGINNINGS if len(word) >= n]]
    else:
        parts = [whole, *[(word[:n] + "-").encode("utf-8", "surrogatepass") for n in BEGINNINGS if len(word) >= n]]
    return [zlib.crc32(p) % BUCKETS for p in parts] + [-1] * (PARTS - len(parts))


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


class LabelledTexts:
    """Texts as places in the table of their distinct words, whose buckets are
    kept once. Place 0 is a gap."""

    GAP = [0] * max(WIDTHS)

    def __init__(self, texts: list[str]):
        places_of = {"": 0}
        self.places = [np.array([places_of.setdefault(w, len(places_of)) for w in words_of(t)] + self.GAP, np.int32) for t in texts]
        self.buckets = np.full((len(places_of), PARTS), -1, np.int32)
        for word, place in islice(places_of.items(), 1, None):
            self.buckets[place] = word_buckets(word)


class TextClassifier:
    """A classifier. `known` are the buckets with an embedding, in
    order; row 0 of `embeddings` stands for all others and is zero. A word's
    embedding is the sum of its buckets'."""

    def __init__(self, known: np.ndarray, random: np.random.Generator):
        self.known = known
        self.embeddings = np.vstack([np.zeros((1, DIMENSIONS)), random.normal(0, 0.1, (len(known), DIMENSIONS))])
        self.filters = {w: random.normal(0, 0.3, (w, DIMENSIONS, FILTERS)) for w in WIDTHS}
        self.offsets = {w: np.zeros(FILTERS) for w in WIDTHS}
        self.weights = random.normal(0, 0.3, len(WIDTHS) * FILTERS)
        self.bias = np.zeros(1)
        # Sums of squared gradients, by which steps grow smaller.
        self.word_squares = np.full(len(self.embeddings), 1e-2)
        self.squares = {k: np.full_like(v, 1e-2) for k, v in {"weights": self.weights, "bias": self.bias, **self.filters}.items()}
        self._words: dict[str, int] = {}
        self._vectors = np.zeros((0, DIMENSIONS))

    def _parameters(self) -> list[np.ndarray]:
        return [self.embeddings, self.weights, self.bias, self.word_squares, *self.filters.values(), *self.offsets.values(), *self.squares.values()]

    def state(self) -> np.ndarray:
        """All that learning changes, in one row."""
        return np.concatenate([p.ravel() for p in self._parameters()])

    def restore(self, state: np.ndarray) -> None:
        at = 0
        for p in self._parameters():
            p[...] = state[at : at + p.size].reshape(p.shape)
            at += p.size

    def rows(self, buckets: np.ndarray) -> np.ndarray:
        if not len(self.known):
            return np.zeros_like(buckets)
        where = np.searchsorted(self.known, buckets).clip(max=len(self.known) - 1)
        return np.where(self.known[where] == buckets, where + 1, 0)

    def _look_up(self, texts: list[list[str]]) -> list[np.ndarray]:
        """Places of the texts' words in `_vectors`, whose row 0 is a gap."""
        if not self._words:
            self._words, self._vectors = {"": 0}, np.zeros((1, DIMENSIONS))
        forget_rare(self._words, REMEMBERED_WORDS)
        self._vectors = self._vectors[: len(self._words)]
        new = list({w for t in texts for w in t}.difference(self._words))
        if new:
            self._words.update(zip(new, range(len(self._words), len(self._words) + len(new))))
            rows = self.rows(np.array([word_buckets(w) for w in new], np.int64))
            self._vectors = np.vstack([self._vectors, self.embeddings[rows].sum(axis=1)])
        return [np.fromiter(map(self._words.__getitem__, t), np.int64, len(t)) for t in texts]

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """The probability that each text is toxic."""
        gap = np.zeros(max(WIDTHS), np.int64)
        parts = [np.concatenate([t, gap]) for t in self._look_up([words_of(t) for t in texts])]
        ends = np.cumsum([len(p) for p in parts])
        starts, vectors = ends - [len(p) for p in parts], self._vectors[np.concatenate(parts)]
        between = (ends[:, None] - np.arange(1, len(gap))).ravel()  # windows from here would reach the next text
        pooled = []
        for width in WIDTHS:
            response = vectors @ self.filters[width][0]
            for i in range(1, width):
                response[:-i] += vectors[i:] @ self.filters[width][i]
            response[between] = -np.inf
            pooled.append(np.maximum(np.maximum.reduceat(response, starts) + self.offsets[width], 0))
        return 1 / (1 + np.exp(-(np.concatenate(pooled, axis=1) @ self.weights + self.bias)))

    def _strongest(self, word_rows: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each width, every filter's strongest response in a text and where it begins."""
        length = max(1, len(places) - len(LabelledTexts.GAP))
        best, begins = np.full((len(WIDTHS), FILTERS), -np.inf), np.zeros((len(WIDTHS), FILTERS), np.int64)
        for at in range(0, length, READ_TOGETHER):
            count = min(READ_TOGETHER, length - at)
            rows = word_rows[places[at : at + count + max(WIDTHS) - 1]]
            vectors = sum(self.embeddings.take(rows[:, i], axis=0) for i in range(PARTS))
            for k, width in enumerate(WIDTHS):
                response = sum(vectors[i : i + count] @ self.filters[width][i] for i in range(width))
                first = response.argmax(axis=0)
                found = response[first, np.arange(FILTERS)]
                begins[k] = np.where(found > best[k], first + at, begins[k])
                best[k] = np.maximum(found, best[k])
        return best + list(self.offsets.values()), begins

    def learn(self, texts: LabelledTexts, toxic: list[int], weight: dict[int, float], random: np.random.Generator) -> None:
        """PASSES passes over labelled texts by adaptive gradient steps. `weight` is
        that of a text of each label."""

        def step(name, gradient: np.ndarray) -> np.ndarray:
            self.squares[name] += gradient**2
            return RATE * gradient / np.sqrt(self.squares[name])

        word_rows = self.rows(texts.buckets)
        for k in (k for _ in range(PASSES) for k in random.permutation(len(toxic))):
            pooled, begins = self._strongest(word_rows, texts.places[k])
            hidden = np.maximum(pooled.ravel(), 0)
            error = weight[toxic[k]] * (1 / (1 + np.exp(-(hidden @ self.weights + self.bias))) - toxic[k])
            if abs(error[0]) < SETTLED:
                continue
            back = np.where(hidden > 0, error * self.weights, 0).reshape(len(WIDTHS), FILTERS)
            self.weights -= step("weights", error * hidden + DECAY * self.weights)
            self.bias -= step("bias", error)
            for width, begin, g in zip(WIDTHS, begins, back):
                words = word_rows[texts.places[k][begin[:, None] + np.arange(width)]]  # filters x width x parts
                to_filter = np.einsum("f,fwd->wdf", g, self.embeddings[words].sum(axis=2))
                to_words = np.einsum("f,wdf->fwd", g, self.filters[width]).reshape(-1, DIMENSIONS)
                self.offsets[width] -= RATE * 0.1 * g
                self.filters[width] -= step(width, to_filter + DECAY * self.filters[width])
                words, to_words = words.ravel(), np.repeat(to_words, PARTS, axis=0)
                np.add.at(self.word_squares, words, (to_words**2).mean(axis=1))
                np.subtract.at(self.embeddings, words, RATE * to_words / np.sqrt(self.word_squares[words])[:, None])
                self.embeddings[0] = 0


def distinct_texts(labelled: DataFrame) -> DataFrame:
    """Each labelled text (text, lang, toxic) once for each label, dealt out by its hash
    and in a fixed order."""
    usable = labelled.where("toxic IN (0, 1) AND text IS NOT NULL").select("text", F.col("lang").cast("string").alias("lang"), F.col("toxic").cast("int").alias("toxic"))
    once = usable.groupBy(F.xxhash64("text").alias("text_hash"), "text", "toxic").agg(F.min("lang").alias("lang"))
    return once.sortWithinPartitions("text_hash", "text", "toxic").select("text", "lang", "toxic")


def _together(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[LabelledTexts, list[int]]]:
    """The labelled texts of a task in portions that fit in memory."""
    texts, toxic, chars = [], [], 0
    for batch in batches:
        for text, label in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            texts.append(text)
            toxic.append(label)
            chars += len(text)
            if len(texts) >= LEARNT_TOGETHER or chars >= CHARS_TOGETHER:
                yield LabelledTexts(texts), toxic
                texts, toxic, chars = [], [], 0
    if texts:
        yield LabelledTexts(texts), toxic


def _known_buckets(learnt: DataFrame, sizes: dict[int, int]) -> np.ndarray:
    """The buckets that enough of the texts use. Their number is bounded by the
    words of a text, not by how many texts there are."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        users = np.zeros((2, BUCKETS), np.int32)
        for texts, toxic in _together(batches):
            for places, label in zip(texts.places, toxic):
                used = np.unique(texts.buckets[places])
                users[label, used[used >= 0]] += 1
        used = np.flatnonzero(users.any(axis=0))
        for at in range(0, len(used), 1 << 16):
            part = used[at : at + (1 << 16)]
            yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int32)) for x in (part, *users[:, part])], ["bucket", "clean", "toxic"])

    users = learnt.select("text", "toxic").mapInArrow(count, "bucket int, clean int, toxic int").groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    share = (F.col("clean") / max(1, sizes.get(0, 0)) + F.col("toxic") / max(1, sizes.get(1, 0))) / 2
    known = users.where((F.col("clean") + F.col("toxic") >= LEAST_TEXTS) & (share >= LEAST_SHARE)).select("bucket").toArrow()
    return np.sort(known["bucket"].to_numpy())


def train(learnt: DataFrame, toxic_share: float = 0.5, seed: int = 3) -> TextClassifier:
    """A classifier fitted to all texts of `learnt` (text, toxic), both labels weighing the
    same. Its scores then hold for a corpus in which `toxic_share` of the texts are toxic."""
    context = learnt.sparkSession.sparkContext
    sizes = {r["toxic"]: r["count"] for r in learnt.groupBy("toxic").count().collect()}
    weight = {label: sum(sizes.values()) / 2 / max(1, sizes.get(label, 0)) for label in (0, 1)}
    model = TextClassifier(_known_buckets(learnt, sizes), np.random.default_rng(seed))
    for turn in range(ROUNDS if sizes else 0):
        start = context.broadcast(model)

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, count = deepcopy(start.value), 0
            for texts, toxic in _together(batches):
                own.learn(texts, toxic, weight, np.random.default_rng([seed, turn, count]))
                count += len(toxic)
            if count:
                state = np.rint(np.append(own.state(), 1) * count * PRECISION).astype("<i8")
                yield pa.RecordBatch.from_arrays([pa.array([state.tobytes()], pa.binary())], ["state"])

        states = learnt.select("text", "toxic").mapInArrow(learn, "state binary").rdd
        total = states.map(lambda row: np.frombuffer(row["state"], "<i8")).treeReduce(np.add)
        model.restore(total[:-1] / total[-1])
        start.unpersist()
    model.bias += np.log(toxic_share / (1 - toxic_share))
    return model


def language_thresholds(model: TextClassifier, checked: DataFrame) -> dict[str, float]:
    """For each language with enough toxic texts in `checked` (text, lang, toxic), the threshold within
    THRESHOLDS that errs least, the nearest to TOXIC_FROM among equals."""
    tried = np.round(np.linspace(*THRESHOLDS, 41), 2).tolist()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                part = batch.slice(at, TEXTS)
                columns = [part.column("lang"), part.column("toxic"), pa.array(model.scores(part.column("text").to_pylist()))]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "toxic", "score"])

    scored = checked.where("lang IS NOT NULL").select("text", "lang", "toxic").mapInArrow(score, "lang string, toxic int, score double")
    wrong = [F.count_if((F.col("score") >= t) != (F.col("toxic") == 1)) for t in tried]
    found = scored.groupBy("lang").agg(F.sum("toxic").alias("toxic"), F.array(*wrong).alias("wrong")).where(F.col("toxic") >= CALIBRATED_FROM)
    return {r["lang"]: min(zip(r["wrong"], [abs(t - TOXIC_FROM) for t in tried], tried))[2] for r in found.collect()}


def _scored(documents: DataFrame, labelled: DataFrame, toxic_share: float | None, keep: list[str]) -> DataFrame:
    """score, predicted, threshold and toxic of each document, with a struct
    `row` of the columns to keep."""
    texts = written(distinct_texts(labelled), "labelled-texts")
    share = toxic_share or labelled.where("toxic IN (0, 1) AND text IS NOT NULL").agg(F.avg(F.col("toxic").cast("double"))).first()[0]
    model, thresholds = None, {}
    if texts.select("toxic").distinct().count() == 2:
        part = F.crc32(F.col("text").cast("binary")) % PARTS_CHECKED
        model = train(texts.where(part != 0), share)
        thresholds = language_thresholds(model, texts.where(part == 0))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                part = batch.slice(at, TEXTS)
                scores = model.scores(part.column("text").to_pylist()) if model else np.zeros(part.num_rows)
                limits = np.array([thresholds.get(x, TOXIC_FROM) for x in part.column("lang").to_pylist()])
                columns = [scores, (scores >= TOXIC_FROM).astype(np.int32), limits, scores >= limits]
                yield pa.RecordBatch.from_arrays([part.column("row"), *map(pa.array, columns)], ["row", "score", "predicted", "threshold", "toxic"])

    rows = documents.select(F.struct(*keep).alias("row"), "text", F.col("lang").cast("string").alias("lang"))
    kind = rows.schema["row"].dataType
    schema = StructType().add("row", kind).add("score", DoubleType()).add("predicted", IntegerType())
    return rows.mapInArrow(score, schema.add("threshold", DoubleType()).add("toxic", BooleanType()))


def toxicity_scores(documents: DataFrame, labelled: DataFrame, toxic_share: float | None = None) -> DataFrame:
    """Per row of `documents` (doc_id, text, lang): doc_id, score (0 to 1),
    predicted (1 from TOXIC_FROM on), threshold (its language's) and toxic
    (whether the score reaches it).

    `labelled` has text, lang and toxic (0 or 1) of the texts to learn from;
    rows with a null label are ignored. Scores hold for a corpus with `toxic_share`
    toxic texts, by default the share in `labelled`. Null and empty texts are scored like a
    text of unknown words. Languages that are null or have few toxic texts use
    TOXIC_FROM. Without labelled texts of both kinds every score is 0. Other
    columns are ignored.
    """
    return _scored(documents, labelled, toxic_share, ["doc_id"]).select("row.doc_id", "score", "predicted", "threshold", "toxic")


def without_toxic(documents: DataFrame, labelled: DataFrame, toxic_share: float | None = None) -> DataFrame:
    """The rows of `documents` whose score (see `toxicity_scores`) stays below their
    language's threshold, with all their columns."""
    return _scored(documents, labelled, toxic_share, documents.columns).where("NOT toxic").select("row.*")


#: Of three folds of documents by a hash of their id, the one never learnt from.
FOLDS, HELD_OUT = 3, 1


def fold(doc_id: str) -> Column:
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS


def learnable(documents: DataFrame, labels: DataFrame) -> tuple[DataFrame, float | None]:
    """All labelled documents outside the held-out fold (text, lang, toxic), and the
    share of toxic ones among them.

    The same text counts once for each label; copies are told by their keys, before
    any text is moved.
    """
    usable = documents.where(F.col("text").isNotNull() & (fold("doc_id") != HELD_OUT)).select("doc_id", "text", "lang", text_key(F.col("text")).alias("text_key"))
    known = written(usable.select("doc_id", "text_key").join(labels.where("toxic IN (0, 1)").select("doc_id", "toxic"), "doc_id"), "labelled-keys")
    share = known.agg(F.avg(F.col("toxic").cast("double"))).first()[0]
    once = known.groupBy("toxic", "text_key").agg(F.min("doc_id").alias("doc_id"))
    return usable.join(once, ["doc_id", "text_key"]).select("text", "lang", "toxic"), share


def score_corpus(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document, and whether it belongs to the fold that
    the classifier never learns from."""
    documents = corpus_table(spark, root, "documents")
    scores = toxicity_scores(documents, *learnable(documents, corpus_table(spark, root, "labels")))
    held_out = F.coalesce(fold("doc_id") == HELD_OUT, F.lit(False)).alias("held_out")
    return scores.select("doc_id", held_out, "score", "predicted", "threshold", "toxic")
