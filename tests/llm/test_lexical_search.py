"""Ranked search against a plain ranking of every document, over made-up rows."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
import oracle
import pytest
from corpus_rows import documents, odd_texts, prose
from tables import sf_dir

from ledgerspark import reference_sql
from ledgerspark.llm import lexical_search


def terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranking(texts, items, best: int) -> dict:
    counted = [(i, Counter(terms(t))) for i, t in texts]
    filled = [c for _, c in counted if c]
    size, total, held = len(filled), sum(c.total() for c in filled), Counter(t for c in filled for t in c)
    asked = defaultdict(set)
    for item, text in items:
        asked[item].update(terms(text))
    found = {}
    for item, words in asked.items():
        scores = []
        for doc, c in counted:
            m = 50 + 50 * c.total() * size // total
            score = sum(math.floor(1000 * math.log((2 * size + 2) / (2 * held[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 20 * m)) for w in words if c[w])
            scores += [(-score, doc is None, doc or 0)] * (score > 0)
        if scores:
            found[item] = [(None if null else doc, -s) for s, null, doc in sorted(scores)[:best]]
    return found


@pytest.mark.parametrize("shard", [2_000_000, 150])
def test_ranking_matches_plain_scores(spark, monkeypatch, shard):
    monkeypatch.setattr(lexical_search, "SHARD_TERMS", shard)
    common = "the of and to"
    texts = odd_texts() + [(100 + k, f"{common} {prose(k % 7, 5 + k % 9)} The THE é-{k % 3}") for k in range(90)]
    items = [(1, f"{common} {prose(3, 12)}"), (2, prose(1, 30)), (2, "the É é"), (3, None), (4, ""), (5, "nowhereatall"), (None, prose(2, 3)), (6, common), (6, common)]
    rows = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, rank int")
    found = defaultdict(dict)
    for r in lexical_search.ranked_documents(documents(spark, texts), rows, 20).collect():
        found[r.item_id][r.rank] = (r.doc_id, r.score)
    assert {i: [f[k] for k in sorted(f)] for i, f in found.items()} == plain_ranking(texts, items, 20)
    assert all(sorted(f) == list(range(1, len(f) + 1)) for f in found.values())


def test_skipping_loses_no_document(monkeypatch):
    monkeypatch.setattr(lexical_search, "STRIDE", 64)
    own = np.random.default_rng(5)
    for _ in range(60):
        size, lists, total = 1000, [], np.zeros(1000, np.int64)
        for share in own.choice([0.002, 0.01, 0.2, 0.9], 8):
            places = np.flatnonzero(own.random(size) < share)
            scores = own.integers(1, max(2, int(2 / share)), len(places))  # few values: many ties
            total[places] += scores
            lists.append(lexical_search.PostingList(places, scores))
        found, scores = lexical_search.best_documents(lists, size, 10)
        order = np.lexsort((np.arange(size), -total))[:10]
        assert found.tolist() == [p for p in order.tolist() if total[p]] and scores.tolist() == total[found].tolist()


def test_empty_tables_find_nothing(spark):
    some, none = documents(spark, [(1, "a b")]), documents(spark, [])
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.ranked_documents(none, items).count() == lexical_search.ranked_documents(some, items.limit(0)).count() == 0


def test_ranking_matches_sql(spark, monkeypatch):
    monkeypatch.setattr(oracle, "TABLE_NAMES", ["documents", "benchmark"])
    root = sf_dir("sf0.001")
    oracle.assert_same_rows(lexical_search.benchmark_neighbours(spark, root), reference_sql.statement("benchmark_neighbours"), root)
