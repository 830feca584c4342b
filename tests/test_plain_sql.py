"""Check that every job with a reference SQL statement returns exactly that statement's rows."""

from __future__ import annotations

import re

import pytest

from bursar import plain_sql
from bursar.cli import JOBS
from tests.duck import run_statement
from tests.tables import assert_same_rows, get_physical_plan, collect_rows


@pytest.mark.parametrize(
    "name", [name for name in JOBS if plain_sql.has_statement(name)]
)
def test_job_matches_reference_sql(spark, source, name):
    result_df = JOBS[name](spark, source)
    expected = run_statement(source, name)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", get_physical_plan(result_df)
    )
    if expected:
        assert result_df.columns == list(expected[0])
    is_sorted = re.search(
        r"^ORDER BY .*\n\Z", plain_sql.load_statement(name), re.MULTILINE
    )
    if is_sorted:
        assert collect_rows(result_df) == expected
    else:
        assert_same_rows(result_df, expected)
