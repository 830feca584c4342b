from __future__ import annotations

from datetime import datetime

import pytest

from bursar.operators.posting import jobs, payments, statuses
from bursar.sources.tables import open_ledger
from tests.one_by_one import post_payments
from tests.tables import (
    assert_same_rows,
    due,
    make_payment_request,
    payment,
    read_tables,
    collect_values,
    write_tables,
)


def test_posting_matches_sequential_reference_and_is_idempotent(
    spark, source, tmp_path
):
    tables = read_tables(source)
    target = str(tmp_path)
    expected = post_payments(tables)

    assert_same_rows(jobs.record_payments(spark, source, target), expected.outcomes)
    assert_same_rows(jobs.dues_after_payments(spark, source, target), expected.dues)

    ledger = open_ledger(spark, target)
    assert ledger.version == 1
    assert_same_rows(ledger["payments"], tables["payments"] + expected.added)
    assert_same_rows(ledger[payments.JOURNAL], expected.outcomes)


def test_corrected_posting_matches_sequential_reference(spark, source):
    expected = post_payments(read_tables(source), corrected=True)
    assert_same_rows(jobs.dues_after_payments_corrected(spark, source), expected.dues)


@pytest.mark.parametrize(
    ("corrected", "expected"),
    [
        (
            False,
            [
                ("Partial", 600, 50),
                ("Paid", 500, 50),
                ("Paid", 0, 50),
                ("Partial", 399, 50),
            ],
        ),
        (
            True,
            [
                ("Partial", 600, 50),
                ("Partial", 500, 50),
                ("Paid", 0, 0),
                ("Partial", 399, 50),
            ],
        ),
    ],
)
def test_due_status_balance_and_late_fine_after_payments(
    spark, tmp_path, corrected, expected
):
    student_payments = [(1, 400), (2, 500), (3, 1000), (4, 600), (4, 1)]
    source = write_tables(
        tmp_path,
        dues=[due(n, late_fine=50, status="Overdue") for n in (1, 2, 3, 4)],
        payment_requests=[
            make_payment_request(n, amount, student_id=student_id)
            for n, (student_id, amount) in enumerate(student_payments)
        ],
    )
    dues_df = jobs.dues_after_payments(spark, source, corrected=corrected)
    assert collect_values(dues_df, "status", "balance", "late_fine") == expected


def test_payment_request_outcomes(spark, tmp_path):
    cases = [
        (make_payment_request(1, 600), "OK"),
        (make_payment_request(2, 700, receipt_no="again"), "EXCEEDS_BALANCE"),
        (make_payment_request(3, 0), "INVALID"),
        (make_payment_request(4, None), "INVALID"),
        (make_payment_request(5, 1, payment_method="Card"), "INVALID"),
        (make_payment_request(6, 1, receipt_no="x" * 31), "INVALID"),
        (make_payment_request(7, 1, receipt_no="óld-1"), "DUPLICATE_RECEIPT"),
        (make_payment_request(8, 1, receipt_no="OLD-1 ", payment_method="CASH"), "OK"),
        (make_payment_request(9, 399, receipt_no="again"), "OK"),
        (
            make_payment_request(10, 1, student_id=2, receipt_no="AGAIN"),
            "DUPLICATE_RECEIPT",
        ),
        (make_payment_request(11, 1, student_id=3), "AMBIGUOUS_DUE"),
        (make_payment_request(12, 1, student_id=5), "NO_DUE"),
        (make_payment_request(13, 1, student_id=None), "NO_DUE"),
        (make_payment_request(14, 2, student_id=2), "EXCEEDS_BALANCE"),
        (
            make_payment_request(
                15, 999, student_id=2, requested_at=datetime(2025, 3, 1)
            ),
            "OK",
        ),
    ]
    source = write_tables(
        tmp_path,
        dues=[due(1), due(2), due(3), due(4, student_id=3), due(5, amount_paid=None)],
        payments=[payment(1)],
        payment_requests=[request for request, _ in cases] * 2,
    )
    outcomes = collect_values(jobs.record_payments(spark, source), "outcome")
    assert outcomes == [outcome for _, outcome in cases]


def test_sync_due_status_reports_ambiguous_bills_and_is_idempotent(spark, tmp_path):
    amount_paid_by_due = {1: 0, 2: 300, 3: 1000}
    source = write_tables(
        tmp_path,
        dues=[
            due(n, amount_paid=amount, late_fine=50)
            for n, amount in amount_paid_by_due.items()
        ]
        + [due(4, amount_paid=1), due(5, student_id=4), due(6, amount_paid=1000)],
        payments=[payment(n, student_id=n) for n in (1, 2, 3, 4)],
    )
    jobs.sync_due_status(spark, source, source)

    ledger = open_ledger(spark, source)
    assert collect_values(ledger["dues"], "status", "late_fine") == [
        ("Unpaid", 50),
        ("Partial", 50),
        ("Paid", 0),
        *[("Unpaid", 0)] * 3,
    ]
    assert collect_values(
        ledger[statuses.AMBIGUOUS_BILLS_TABLE], "student_id", "due_count"
    ) == [(4, 2)]
    assert "CHANGED" not in collect_values(
        jobs.sync_due_status(spark, source, source), "outcome"
    )
