"""Check what jobs write to their target, and that reruns are idempotent."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from bursar.operators.posting import jobs as posting
from bursar.operators.reporting import jobs as reporting
from bursar.sources.store import open_store
from bursar.sources.tables import open_ledger
from tests.duck import run_statement
from tests.tables import (
    NOW,
    TODAY,
    make_application,
    assert_same_rows,
    due,
    fee,
    read_tables,
    make_request,
    collect_rows,
    scheme,
    student,
    collect_values,
    write_tables,
)


@pytest.mark.parametrize(
    ("corrected", "fines"),
    [(False, [1000, 1500, None, 0, 0]), (True, [75, 1500, 75, 0, 0])],
)
def test_late_dues_are_fined_once(spark, tmp_path, corrected, fines):
    source = write_tables(
        tmp_path,
        dues=[
            due(1),
            due(2, status="Partial", late_fine=1500),
            due(3, late_fine=None),
            due(4, status="Overdue"),
            due(5, due_date=TODAY),
        ],
    )
    for expected in ([True, True, True, False, False], [False] * 5):
        result_df = posting.apply_late_fines(
            spark, source, source, Decimal("7.50"), corrected=corrected
        )
        assert collect_values(result_df, "fined") == expected
        assert collect_values(open_ledger(spark, source)["dues"], "late_fine") == fines


@pytest.mark.parametrize(
    ("corrected", "outcomes", "stored"),
    [
        (
            False,
            ["APPROVED", "REJECTED", "APPROVED", "APPROVED"],
            [(7, 1, 750), (8, 3, 750), (9, 4, None)],
        ),
        (True, ["APPROVED", "REJECTED", "REJECTED", "NO_DUE"], [(7, 1, 750)]),
    ],
)
def test_approvals_are_upserted_once(spark, tmp_path, corrected, outcomes, stored):
    source = write_tables(
        tmp_path,
        students=[
            student(n, gpa=gpa)
            for n, gpa in enumerate(["3.50", "3.49", None, "4.00"], 1)
        ],
        scholarships=[scheme(1, min_gpa_required="3.50")],
        dues=[due(1), due(2), due(3), due(5, student_id=1, total_fee=2000)],
        scholarship_applications=[make_application(7, status="Rejected")],
        award_requests=[
            make_request(n, student_id=n, scholarship_id=1) for n in (1, 2, 3, 4)
        ],
    )
    for _ in range(2):
        outcomes_df = posting.award_scholarships(
            spark, source, source, corrected=corrected
        )
        applications_df = open_ledger(spark, source)["scholarship_applications"]
        assert collect_values(outcomes_df, "outcome") == outcomes
        assert (
            collect_values(
                applications_df, "application_id", "student_id", "awarded_amount"
            )
            == stored
        )
    assert collect_values(outcomes_df, "message")[:2] == [
        "APPROVED: Rs. 750.00 awarded via Fund 1",
        "REJECTED: Student GPA (3.49) is below minimum required (3.50) for Fund 1",
    ]


def test_term_billing_is_idempotent(spark, sample, tmp_path):
    billed_rows = collect_rows(
        posting.term_billing(spark, sample, str(tmp_path)).filter("outcome = 'BILLED'")
    )
    assert billed_rows
    assert "BILLED" not in collect_values(
        posting.term_billing(spark, sample, str(tmp_path)), "outcome"
    )

    defaults = {
        "amount_paid": 0,
        "late_fine": 0,
        "status": "Unpaid",
        "last_updated": NOW,
    }
    new_dues = [{**row, **defaults, "balance": row["total_fee"]} for row in billed_rows]
    assert_same_rows(
        open_ledger(spark, str(tmp_path))["dues"],
        read_tables(sample)["dues"] + new_dues,
    )


def test_duplicate_fee_structures_do_not_double_bill(spark, tmp_path):
    duplicate_fees = [
        fee(n, semester=2, academic_year="2025-26", total_fee=100 * n) for n in (4, 3)
    ]
    source = write_tables(tmp_path, students=[student(1)], fee_structure=duplicate_fees)
    assert collect_values(
        posting.term_billing(spark, source), "fee_id", "due_id", "total_fee"
    ) == [(3, 1, 300)]


def test_report_pack_overwrites_previous_output_and_writes_sorted_files(
    spark, sample, awkward, tmp_path
):
    reporting.report_pack(
        spark, awkward, str(tmp_path), today=TODAY - timedelta(days=1)
    )
    reporting.report_pack(spark, sample, str(tmp_path))

    reports = open_store(spark, str(tmp_path))
    assert len(reports) == 15
    assert_same_rows(
        reports["program_net_revenue"], run_statement(sample, "program_net_revenue")
    )
    for name in set(reports) - {"program_net_revenue"}:
        (folder,) = reports.tables[name].folders
        files = sorted((tmp_path / folder).glob("part-*"))
        assert [
            row for file in files for row in pq.read_table(file).to_pylist()
        ] == run_statement(sample, name)


def test_republishing_replaces_views_in_session_and_target(
    spark, awkward, empty, tmp_path
):
    for source in (empty, awkward):
        view_names = collect_values(
            reporting.publish_views(spark, source, str(tmp_path)), "view_name"
        )

    assert len(view_names) == 4
    for name in view_names:
        assert_same_rows(spark.table(name), run_statement(awkward, name))
        assert_same_rows(
            open_store(spark.newSession(), str(tmp_path))[name],
            run_statement(awkward, name),
        )


def test_dashboard_refresh_overwrites_every_dataset(spark, sample, awkward, tmp_path):
    for source in (sample, awkward):
        reporting.dashboard_refresh(spark, source, str(tmp_path))

    datasets = open_store(spark, str(tmp_path))
    assert len(datasets) == 11
    for name in set(datasets) - {"closing_summary"}:
        assert_same_rows(datasets[name], run_statement(awkward, name))
