"""Bounded memory of words, with made-up texts."""

from __future__ import annotations

import numpy as np

from ledgerspark.llm import near_duplicates, toxicity
from ledgerspark.llm.remembered import forget_rare


def test_the_first_half_stays():
    words = {f"w{n}": n for n in range(10)}
    forget_rare(words, 10)
    assert len(words) == 10
    forget_rare(words, 8)
    assert words == {"w0": 0, "w1": 1, "w2": 2, "w3": 3}


def test_scores_do_not_depend_on_what_is_remembered(monkeypatch):
    texts = [" ".join(f"word{n * k % 97}" for n in range(30)) for k in range(20)]
    buckets = sorted({b for t in texts for w in t.split() for b in toxicity.word_buckets(w) if b >= 0})
    model = lambda: toxicity.TextClassifier(np.array(buckets), np.random.default_rng(1))
    expected, small = model().scores(texts), model()
    monkeypatch.setattr(toxicity, "REMEMBERED_WORDS", 40)
    found = [small.scores([t])[0] for t in texts]
    assert np.allclose(found, expected)
    assert "word0" in small._words and len(small._words) == len(small._vectors) <= 70


def test_frequent_word_hashes_stay_remembered(monkeypatch):
    monkeypatch.setattr(near_duplicates, "REMEMBERED_WORDS", 10)
    known = near_duplicates._WordHashes()
    hashes = [known[f"word{n}"] for n in range(30)]
    assert "word0" in known and len(known) <= 11 and known["word20"] == hashes[20]
