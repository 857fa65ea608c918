"""Names for columns that an operator adds for itself."""

from __future__ import annotations

from collections.abc import Iterable


def unused_name(taken: Iterable[str], name: str) -> str:
    """``name`` with as many underscores before it as it takes to differ from all ``taken`` ones."""
    lowered = {column.lower() for column in taken}
    name = f"_{name}"
    while name.lower() in lowered:
        name = f"_{name}"
    return name
