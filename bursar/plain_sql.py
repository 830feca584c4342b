"""Load each job's reference implementation, written as single-node DuckDB SQL.

The statements live in the ``sql`` folder next to the job's code, and the tests compare the two results.
A ``{{name}}`` placeholder expands to the statement with that name, wrapped in parentheses.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("**/sql/*.sql")}


def has_statement(name: str) -> bool:
    return name in _SQL_FILES


def load_statement(name: str) -> str:
    """Return the fully expanded SQL for ``name``. It expects the ledger's tables and feeds as views."""
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])})", template
    )
