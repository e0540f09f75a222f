"""How much a worker remembers of the words it has seen."""

from __future__ import annotations

from itertools import islice


def forget_rare(remembered: dict, most: int) -> None:
    """If `remembered` has more than `most` entries, leave the half of `most` that
    came first: frequent words come early, so few of those left out are needed again."""
    if len(remembered) > most:
        first = list(islice(remembered.items(), most // 2))
        dict.clear(remembered)
        remembered.update(first)
