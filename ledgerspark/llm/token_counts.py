"""Token counts under a unigram vocabulary, by dynamic programming over a trie
of words.

A word's best segmentation up to a letter depends only on the letters before
it. Distinct words are visited in alphabetical order, which is the depth-first
order of their trie: scores of the letters shared with the word before are
kept, and only new letters are scored. Each word's count is stored at its end
and looked up for every text that has the word.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from ledgerspark.llm.tables import corpus_table
from ledgerspark.llm.tokens import tokenizer_path

VOCABULARY = "piece_bpe_32k.model"
#: Stands for the space before a word in the vocabulary.
SPACE = "▁"
#: Score of each byte of a letter that no piece covers.
BYTE_SCORE = -20.0
TEXTS = 256
REMEMBERED_WORDS = 800_000

_counters: dict[str, "TokenCounter"] = {}


def piece_scores(path: str) -> dict[str, float]:
    """The pieces of a vocabulary file with their log-probability. Files list
    pieces by falling frequency, so Zipf's law gives it from the rank."""
    model = SentencePieceProcessor(model_file=path)
    plain = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i))]
    total = sum(1 / rank for rank in range(1, len(plain) + 1))
    return {model.id_to_piece(i): -log(rank * total) for rank, i in enumerate(plain, 1)}


class TokenCounter:
    """Counts the tokens of words' best segmentations."""

    def __init__(self, scores: dict[str, float]):
        self._scores = scores
        self._longest = max(map(len, scores), default=1)
        self._counts: dict[str, int] = {"": 0}

    def count_words(self, words: set[str]) -> None:
        """Stores the count of each word."""
        best, tokens, before = [0.0], [0], ""
        score, longest = self._scores.get, self._longest
        for word in sorted(words):
            marked = SPACE + word
            shared = len(os.path.commonprefix((before, marked)))
            del best[shared + 1 :], tokens[shared + 1 :]
            for end in range(shared + 1, len(marked) + 1):
                size = len(marked[end - 1].encode("utf-8", "surrogatepass"))
                top, number = best[-1] + BYTE_SCORE * size, tokens[-1] + size
                for start in range(max(0, end - longest), end):
                    piece = score(marked[start:end])
                    if piece is not None and (total := best[start] + piece, -tokens[start] - 1) > (top, -number):
                        top, number = total, tokens[start] + 1
                best.append(top)
                tokens.append(number)
            self._counts[word], before = tokens[-1], marked

    def count(self, texts: list[str | None]) -> list[tuple[int, int]]:
        """Words and tokens of each text."""
        split = [(t or "").split() for t in texts]
        if len(self._counts) > REMEMBERED_WORDS:
            self._counts = {"": 0}
        self.count_words({w for words in split for w in words}.difference(self._counts))
        return [(len(words), sum(map(self._counts.__getitem__, words))) for words in split]


def token_counts(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Per row of `documents` (doc_id, text): doc_id, n_words (parts between
    white space) and n_tokens (of the words' best segmentations; among equal
    ones the fewest).

    Null, empty and blank texts have no words and no tokens. Repeated rows and
    null ids each give their row; other columns are ignored. A word of any
    length is scored whole.
    """
    doc_type = documents.schema["doc_id"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if vocabulary not in _counters:
            _counters[vocabulary] = TokenCounter(piece_scores(vocabulary))
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                part = batch.slice(at, TEXTS)
                words, tokens = zip(*_counters[vocabulary].count(part.column("text").to_pylist()))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())], ["doc_id", "n_words", "n_tokens"]
                )

    return documents.select("doc_id", "text").mapInArrow(count, f"doc_id {doc_type}, n_words long, n_tokens long")


def count_corpus_tokens(spark: SparkSession, root: str) -> DataFrame:
    """The number of tokens of every document."""
    return token_counts(corpus_table(spark, root, "documents"), tokenizer_path(VOCABULARY))
