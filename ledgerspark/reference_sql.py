"""Plain SQL statements of what several operators compute.

Each ``.sql`` file beside an operator module states one result directly over
the exported tables (registered as views under their table names), in the
DuckDB dialect.  They document the operators' semantics and serve as
independent checks of the Spark plans.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent


def available() -> dict[str, Path]:
    """Name -> path of every reference statement shipped with the package."""
    return {p.stem: p for p in sorted(_HERE.rglob("*.sql"))}


_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def statement(name: str) -> str:
    """Text of the reference statement ``name``; ``{{other}}`` stands for the
    statement ``other`` as a subquery, so results build on each other."""
    text = available()[name].read_text()
    return _INCLUDE.sub(lambda m: "(" + statement(m.group(1)) + ")", text)
