"""Helpers for running the library's plain SQL statements in DuckDB."""

from __future__ import annotations

import duckdb

from bursar import plain_sql
from bursar.schema import FEEDS, LEDGER_TABLES


def query(data_dir: str, sql: str) -> list[dict]:
    """Run ``sql`` against the tables and feeds in ``data_dir`` and return the rows as dicts."""
    with duckdb.connect() as connection:
        for table in (*LEDGER_TABLES, *FEEDS):
            connection.execute(
                f"CREATE VIEW {table.name} AS FROM '{data_dir}/{table.name}.parquet'"
            )
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def run_statement(data_dir: str, name: str) -> list[dict]:
    """Run the library's SQL statement called ``name`` and return its rows."""
    return query(data_dir, plain_sql.load_statement(name))
