"""Operator input and output types: a ledger snapshot and a change set to apply to it."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import singledispatch

from pyspark.sql import DataFrame

# Tables by name. A plain dict works; `bursar.sources.store.Snapshot` is the persisted implementation.
Ledger = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Change:
    """Rows to commit atomically, keyed by table name. A table may appear in only one write mode.

    ``replace`` overwrites the table, ``append`` adds rows to it, and ``upsert`` inserts or replaces
    rows using the first column as the key.
    """

    replace: Mapping[str, DataFrame] = field(default_factory=dict)
    append: Mapping[str, DataFrame] = field(default_factory=dict)
    upsert: Mapping[str, DataFrame] = field(default_factory=dict)


@singledispatch
def highest_id(ledger: Ledger, name: str) -> int:
    """Return the maximum of a table's first column, or 0 if empty. Persisted ledgers may skip the scan."""
    df = ledger[name]
    return df.selectExpr(f"coalesce(max({df.columns[0]}), 0)").first()[0]


@singledispatch
def narrowed(
    ledger: Ledger, name: str, keep: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Filter a table with ``keep``. Persisted ledgers push the filter down to the file scan."""
    return keep(ledger[name])
