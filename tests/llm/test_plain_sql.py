"""Compare the two jobs that are fully expressible in SQL with their reference queries in DuckDB."""

from __future__ import annotations

from collections import Counter

import duckdb
import pytest

from bursar.llm import jobs
from bursar.plain_sql import load_statement


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (jobs.exact_dedup, "exact_duplicate_groups"),
        (jobs.near_dedup, "near_duplicate_groups"),
    ],
)
def test_job_matches_reference_sql(spark, samples, job, name):
    source = str(samples / "sf0.001")
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{source}/documents.parquet'"
        )
        expected = connection.sql(load_statement(name)).fetchall()
    assert Counter(map(tuple, job(spark, source).collect())) == Counter(expected)
