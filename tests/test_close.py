from __future__ import annotations

from collections import Counter
from pathlib import Path

import pytest

from bursar.operators.posting import awards, edits, fines, jobs, payments
from bursar.sources.store import open_store
from bursar.sources.tables import open_ledger
from tests.duck import run_statement
from tests.one_by_one import apply_edits, overdue_fine, post_payments
from tests.tables import (
    TODAY,
    assert_same_rows,
    due,
    make_payment_request,
    read_tables,
    write_tables,
)


def expected_summary(source: str, tmp_dir: Path) -> list[Counter]:
    tables = read_tables(source)
    dues = post_payments({**tables, "dues": apply_edits(tables).dues}).dues
    department_totals = {row["department"]: Counter() for row in tables["students"]}
    department_totals_by_student = {
        row["student_id"]: department_totals[row["department"]]
        for row in tables["students"]
    }
    for due in dues:
        is_fined = due["status"] in ("Unpaid", "Partial") and due["due_date"] < TODAY
        department_totals_by_student.get(due["student_id"], Counter()).update(
            due_count=1,
            overdue_count=is_fined or due["status"] == "Overdue",
            total_expected=due["total_fee"],
            total_collected=due["amount_paid"] or 0,
            total_outstanding=due["balance"] or 0,
            total_fines=(overdue_fine(due) if is_fined else due["late_fine"]) or 0,
            payments_posted=due["payments_posted"],
            dues_fined=is_fined,
        )
    for row in run_statement(
        write_tables(tmp_dir, **{**tables, "dues": dues}), "applications_after_awards"
    ):
        if row["status"] == "Approved":
            department_totals_by_student.get(row["student_id"], Counter())[
                "total_awarded"
            ] += (row["awarded_amount"] or 0)
    return [
        Counter({**metrics, "department": name})
        for name, metrics in department_totals.items()
    ]


def test_daily_close_matches_sequential_reference(spark, source, tmp_path):
    assert_same_rows(
        jobs.daily_close(spark, source), expected_summary(source, tmp_path)
    )


def test_interrupted_close_commits_nothing_and_resumes_from_failed_stage(
    spark, awkward, tmp_path, monkeypatch
):
    def raise_interrupted(*_, **__):
        raise InterruptedError

    target = str(tmp_path / "closed")
    expected = expected_summary(awkward, tmp_path)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(awards, "award_scholarships", raise_interrupted)
        jobs.daily_close(spark, awkward, target)
    assert open_store(spark, target).version == 0

    monkeypatch.setattr(edits, "update_dues", raise_interrupted)
    monkeypatch.setattr(payments, "record_payments", raise_interrupted)
    assert_same_rows(jobs.daily_close(spark, awkward, target), expected)

    monkeypatch.setattr(fines, "impose", raise_interrupted)
    assert_same_rows(jobs.daily_close(spark, awkward, target), expected)
    assert open_ledger(spark, target).version == 1


def test_repeated_close_warns_about_unprocessed_requests(spark, tmp_path, caplog):
    source = write_tables(
        tmp_path / "ledger",
        dues=[due(1)],
        payment_requests=[make_payment_request(1, 10)],
    )
    later_feeds = write_tables(
        tmp_path / "later",
        payment_requests=[
            make_payment_request(1, 10),
            make_payment_request(2, 10),
            make_payment_request(3, 10),
            make_payment_request(3, 10),
        ],
    )
    for feeds in (source, source, later_feeds):
        jobs.daily_close(spark, source, source, feeds)
    assert caplog.messages == [
        f"{TODAY} is closed already; 2 requests wait for a later day's close"
    ]
    assert open_ledger(spark, source)["payments"].count() == 1
