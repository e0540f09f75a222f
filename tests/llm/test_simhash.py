"""Fingerprints and their components against plain versions, over made-up rows."""

from __future__ import annotations

import random

import pytest
from corpus_rows import documents, odd_texts, prose
from xxhash import xxh64_intdigest

from ledgerspark.llm import simhash


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints: list[int]) -> list[int]:
    """The least index connected with each fingerprint."""
    least = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            new = min(least[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 2)
            changed |= new < least[i]
            least[i] = min(least[i], new)
    return least


def test_documents_match_plain_fingerprints(spark):
    base = prose(11, 400).split()
    near = [" ".join(w if i != 7 * k else "changed" for i, w in enumerate(base)) for k in range(1, 30)]
    texts = odd_texts() + [(100 + k, t) for k, t in enumerate(near)] + [(50, "One"), (51, "one "), (52, "a b"), (53, "a b c")]
    found = simhash.similar_documents(documents(spark, texts)).collect()
    texts.sort(key=lambda t: (t[0] is None, t[0]))
    prints = [plain_fingerprint(t) for _, t in texts]
    expected = [(i, f, texts[c][0]) for (i, _), f, c in zip(texts, prints, plain_components(prints))]
    assert sorted(((r.doc_id, r.fingerprint % 2**64, r.component_id) for r in found), key=str) == sorted(expected, key=str)
    assert simhash.similar_documents(documents(spark, [])).count() == 0


@pytest.mark.parametrize("crowded", [128, 3, 0])
def test_links_connect_all_near_fingerprints(spark, monkeypatch, crowded):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    own = random.Random(3)
    prints = {0, 2**63, 2**64 - 1}
    for _ in range(25):
        point = own.getrandbits(64)
        for _ in range(8):
            prints.add(point)
            for bit in own.sample(range(64), own.choice([1, 2, 3])):
                point ^= 1 << bit
    prints = sorted(p - 2**64 * (p >> 63) for p in prints)
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long")).collect()
    assert all(1 <= ((r.a ^ r.b) % 2**64).bit_count() <= 2 for r in links)
    reached = {r.node: r.component for r in simhash.connected(spark.createDataFrame(links, "a long, b long")).collect()}
    unsigned = [p % 2**64 for p in prints]
    assert [reached.get(p, p) for p in prints] == [prints[i] for i in plain_components(unsigned)]
