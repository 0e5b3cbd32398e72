"""Reference SQL (DuckDB dialect) stating the exact result of a query.

Each ``<query>.sql`` file here computes what the query of the same name
returns, over views named like the input tables. ``{{name}}`` placeholders
expand to the shared subqueries of this folder (``_<name>.sql``), e.g. the
cleaned application table. Tests run them with DuckDB and compare.
"""

from __future__ import annotations

import re
from pathlib import Path

HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The reference SQL of query ``name`` with shared subqueries expanded."""
    text = (HERE / f"{name}.sql").read_text()
    for _ in range(5):
        new = re.sub(r"\{\{(\w+)\}\}", lambda m: "(" + (HERE / f"_{m.group(1)}.sql").read_text().strip() + ")", text)
        if new == text:
            break
        text = new
    return text


def available() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql") if not p.stem.startswith("_"))
