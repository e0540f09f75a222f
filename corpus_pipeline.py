"""Prepares a corpus of documents for language-model training: toxic documents
go, one of each class of near-duplicates stays, benchmark texts go, secrets are
masked, and what is left is packed into training sequences.

Each stage takes the session, the documents and the folder of the corpus
tables. All but the last return documents with unchanged columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.llm.decontamination import without_contaminated
from ledgerspark.llm.near_duplicates import without_near_duplicates
from ledgerspark.llm.packing import VOCABULARY, pack_documents
from ledgerspark.llm.secrets import mask_secrets, secret_findings
from ledgerspark.llm.tables import corpus_table, written
from ledgerspark.llm.tokens import tokenizer_path
from ledgerspark.llm.toxicity import learnable, without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity classifier doesn't reject."""
    return without_toxic(docs, *learnable(docs, corpus_table(spark, sf_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return without_near_duplicates(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no notable share of benchmark text."""
    return without_contaminated(docs, corpus_table(spark, sf_dir, "benchmark"))


def mask_found_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with their secrets masked."""
    return mask_secrets(docs, secret_findings(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document's tokens in training sequences."""
    return pack_documents(docs, tokenizer_path(VOCABULARY))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_texts),
    ("secrets", mask_found_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents under `sf_dir`, each result written and
    read again by the next."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
