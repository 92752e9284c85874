"""DuckDB SQL that states what some jobs return, used to test them.

Each ``<name>.sql`` file computes the result of the job of the same name over
the tables registered as views under their own names.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """``{job name: SQL text}`` for every SQL file in this folder."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
