"""Small corpora for the tests: plain rows made up here, and odd ones."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, row string, hashes int, count int, length string"


def prose(seed: int, words: int) -> str:
    """Invented words in a fixed order for each seed."""
    own = random.Random(seed)
    return " ".join("".join(own.choice("abcdefgilmnorstu") for _ in range(own.randint(2, 7))) for _ in range(words))


def documents(spark, texts: list[tuple[int | None, str | None]]):
    """Documents with columns whose names the operators use themselves."""
    rows = [(i, t, None if i is None else "en", None, len(t or ""), "r", 1, 2, "l") for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts() -> list[tuple[int | None, str | None]]:
    """Null and empty texts, a repeated row, a null id, copies, a near copy,
    odd white space and one very long text."""
    base, long = prose(1, 120), prose(2, 30_000)
    near = base.split()
    near[60] = "changed"
    return [
        (1, base), (2, base), (3, " ".join(near)), (4, None), (5, ""), (6, " \t\n"), (7, prose(3, 80)), (7, prose(3, 80)),
        (None, prose(4, 50)), (8, long), (9, "one  two\t three é́ <|endoftext|> it's 123"), (10, prose(5, 40) + " " + base[: len(base) // 2]),
    ]
