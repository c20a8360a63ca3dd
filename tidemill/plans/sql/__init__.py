"""Reference SQL (DuckDB dialect) stating what some jobs return, over tables named as in the lake."""

from __future__ import annotations

import re
from importlib import resources


def reference_sql(name: str) -> str:
    """Text of ``<name>.sql`` in this package.

    In it, ``{{other}}`` stands for the result of another query and ``{{with other}}`` for the text of another file.
    """
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")

    def filled(place: re.Match) -> str:
        other = reference_sql(place[2])
        return other if place[1] else f"(\n{other})"

    return re.sub(r"\{\{(with )?(\w+)\}\}", filled, text)
