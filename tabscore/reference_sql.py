"""Reference SQL for queries whose result SQL can state exactly.

Each query's SQL lives in a ``.sql`` file beside the job that computes it (``tabscore/plans``),
named after the query; tests run it with DuckDB over the same tables and compare.
"""

from __future__ import annotations

from importlib import resources


def _load() -> dict[str, str]:
    out = {}
    for f in resources.files("tabscore.plans").iterdir():
        if f.name.endswith(".sql"):
            out[f.name[:-4]] = f.read_text()
    return out


QUERIES: dict[str, str] = _load()
