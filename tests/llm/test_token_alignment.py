"""Alignment of two tokenizers against a plain version over whole texts, with
made-up rows."""

from __future__ import annotations

from collections import Counter, defaultdict
from hashlib import sha256
from itertools import accumulate

import pytest
from corpus_rows import documents, odd_texts, prose
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, decoders

from ledgerspark.llm import token_alignment
from ledgerspark.llm.tokens import tokenizer_path

PATHS = [tokenizer_path(token_alignment.BYTE_VOCABULARY), tokenizer_path(token_alignment.PIECE_VOCABULARY)]


def plain_groups(texts: list[str | None]) -> list[tuple[int, int, list[tuple[list[int], list[int]]]]]:
    a_model, b_model = Tokenizer.from_file(PATHS[0]), SentencePieceProcessor(model_file=PATHS[1])
    a_model.encode_special_tokens = True
    alphabet = token_alignment.ByteEncoder(PATHS[0]).token_bytes
    assert all(decoders.ByteLevel().decode([a_model.id_to_token(i)]) == alphabet[i].decode() for i in range(0, 50257, 7) if alphabet[i].isascii())

    def b_bytes(i: int) -> bytes:
        piece = b_model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if b_model.is_byte(i) else piece.replace("▁", " ").encode()

    found = []
    for text in texts:
        a, b = a_model.encode(" " + (text or ""), add_special_tokens=False).ids, b_model.encode(text or "")
        if not text or not (b"".join(alphabet[i] for i in a) == b"".join(map(b_bytes, b)) == b" " + text.encode()):
            found.append((0, 0, []))
            continue
        ends = []
        for sizes in ([len(alphabet[i]) for i in a], [len(b_bytes(i)) for i in b]):
            ends.append(list(accumulate(sizes)))
        shared = sorted(set(ends[0]) & set(ends[1]))
        group = {e: n for n, e in enumerate(shared)}
        sides = []
        for ids, stops in zip((a, b), ends):
            side, now = [[] for _ in shared], 0
            for i, e in zip(ids, stops):
                side[now].append(i)
                now += e in group
            sides.append(side)
        found.append((len(a), len(b), list(zip(*sides))))
    return found


@pytest.mark.parametrize("links", [4_000_000, 500])
def test_alignment_matches_whole_texts(spark, monkeypatch, links):
    monkeypatch.setattr(token_alignment, "BLOCK_LINKS", links)
    texts = odd_texts() + [
        (20, " leading"), (21, "trailing "), (22, "a  b   c"), (23, "▁ lower block"), (24, "x▁ y"), (25, "日本語 テキスト 🙂🙂 ok"), (26, "\n\nline\n feeds"),
        (27, "It's 1234567 co-operative, naïve; <s> </s> <0x41> <|endoftext|>"), (28, "x" * 3000), (29, "nul\0 byte"), (30, " hard space wide"), (31, prose(9, 60)),
    ]
    plain = plain_groups([t for _, t in texts])
    linked = [Counter((x, y) for left, right in groups for x in left for y in right) for _, _, groups in plain]
    held = Counter(pair for pairs in linked for pair in pairs)
    highest = defaultdict(int)
    for (x, _), n in held.items():
        highest[x] = max(highest[x], n)
    expected = []
    for (doc, _), (n_a, n_b, groups), pairs in zip(texts, plain, linked):
        written = ";".join(",".join(map(str, left)) + "|" + ",".join(map(str, right)) for left, right in groups)
        best = sum(n for p, n in pairs.items() if held[p] == highest[p[0]])
        digest = sha256(written.encode()).hexdigest() if groups else ""
        expected.append((doc, n_a, n_b, len(groups), pairs.total(), best, sum(n * held[p] for p, n in pairs.items()), digest, written))
    found = token_alignment.aligned_tokens(documents(spark, texts), *PATHS, keep_groups=True).collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)
    assert sum(n > 0 for _, n, *_ in expected) > len(texts) - 8


def test_windows_are_remembered(monkeypatch):
    own = token_alignment.Aligner(*PATHS)
    own.align(["one two one two", "two one"])
    assert len(own.windows) == 2
    monkeypatch.setattr(token_alignment, "REMEMBERED_WINDOWS", 1)
    assert own.align(["three"])[1].tolist() == [0]


def test_no_documents_give_no_rows(spark):
    assert token_alignment.aligned_tokens(documents(spark, []), *PATHS).count() == 0


def test_frequent_windows_stay_remembered(monkeypatch):
    monkeypatch.setattr(token_alignment, "REMEMBERED_WINDOWS", 10)
    own = token_alignment.Aligner(*PATHS)
    own.align(["the first words of a text"])
    own.align([" ".join(f"rare{n}" for n in range(50))])
    text = "the first words come again, then rare7 and rare49"
    numbers, windows, _ = own.align([text])
    fresh = token_alignment.Aligner(*PATHS)
    assert 5 <= len(own.windows) <= 20 and windows[:3].tolist() == [0, 1, 2]
    expected, its_windows, _ = fresh.align([text])
    told = lambda aligner, found: [(aligner.windows.groups[w], aligner.windows.bytes[w], aligner.windows.n_links[w]) for w in found]
    assert (numbers == expected).all() and told(own, windows) == told(fresh, its_windows)
