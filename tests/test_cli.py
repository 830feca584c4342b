from __future__ import annotations

import json
import logging
from pathlib import Path

import pytest

from bursar import cli
from tests.tables import due, student, collect_values, write_tables


@pytest.fixture(autouse=True)
def restored_log_level():
    """Restore the log level, since CLI commands set it process-wide and it would leak into other tests."""
    logger = logging.getLogger("bursar")
    original_level = logger.level
    yield
    logger.setLevel(original_level)


@pytest.fixture
def ledger(spark, tmp_path) -> str:
    return write_tables(
        tmp_path / "ledger", students=[student(1), student(2)], dues=[due(1), due(2)]
    )


def test_every_job_is_a_documented_command():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text and job.__doc__ for name, job in cli.JOBS.items())


def test_passes_options_to_job_and_chains_output_ledger(spark, ledger, tmp_path):
    fined_ledger = str(tmp_path / "fined")
    output_path = str(tmp_path / "result")
    options = [
        "--target",
        fined_ledger,
        "--rate",
        "1.25",
        "--today",
        "2025-04-07",
        "--corrected",
    ]
    cli.main(["apply_late_fines", ledger, *options])
    cli.main(["top_outstanding", fined_ledger, "--count", "1", "--output", output_path])
    assert collect_values(spark.read.parquet(output_path), "late_fine") == [2.5]


@pytest.mark.parametrize(("name", "matches"), [("Student 1", 1), ("x' OR 'a' = 'a", 0)])
def test_sql_arguments_are_bound_to_prevent_injection(ledger, capsys, name, matches):
    sql = "SELECT 'found ' || count(*) AS answer FROM student_financial_summary WHERE full_name = :name"
    cli.main(
        ["sql_query", ledger, "--sql", sql, "--arguments", json.dumps({"name": name})]
    )
    assert f"found {matches}" in capsys.readouterr().out


def test_parses_rules_and_ids_from_command_line(spark, ledger, tmp_path):
    rule = json.dumps({"where": "due_id = 2", "values": {"late_fine": "7"}})
    cli.main(["adjust_dues_by_rule", ledger, "--target", ledger, "--rules", rule])
    cli.main(
        [
            "student_statement",
            ledger,
            "--student-ids",
            "2",
            "9",
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert collect_values(
        spark.read.parquet(str(tmp_path / "out")), "student_id", "late_fine"
    ) == [(2, 7)]


def test_run_cleans_up_scratch_tables_and_checkpoints(spark, sample, tmp_path):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    files_before = set(checkpoint_dir.rglob("part-*"))
    cli.main(["payment_anomaly_scores", sample, "--output", str(tmp_path / "out")])
    assert set(checkpoint_dir.rglob("part-*")) <= files_before
    assert not spark.read.parquet(str(tmp_path / "out")).isEmpty()
