"""Test reports against hand-computed values for a three-student ledger.

Student 1 has dues of 1000 and 500, awards of 100 and 50, and paid 600 early and 400 ten days late.
Student 2 has a due of 800 and paid 200 of it 45 days late. Student 3 has no dues but paid 50.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from bursar.operators.analysis import jobs as analysis
from bursar.operators.reporting import jobs as reporting
from tests.tables import (
    make_application,
    due,
    fee,
    payment,
    scheme,
    student,
    collect_values,
    write_tables,
)


@pytest.fixture(scope="module")
def ledger(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("by_hand"),
        students=[student(1, gpa="3.90"), student(2, gpa="3.81"), student(3, gpa=None)],
        fee_structure=[fee(1, tuition_fee=200, lab_fee=100, library_fee=None)],
        scholarships=[
            scheme(1, min_gpa_required="3.85"),
            scheme(2),
            scheme(3, min_gpa_required=4),
        ],
        dues=[
            due(1, due_date=date(2023, 1, 10), amount_paid=1000, status="Paid"),
            due(
                2,
                due_date=date(2023, 1, 10),
                total_fee=800,
                amount_paid=200,
                status="Partial",
                late_fine=30,
            ),
            due(
                3,
                student_id=1,
                due_date=date(2023, 4, 10),
                total_fee=500,
                status="Overdue",
            ),
        ],
        payments=[
            payment(1, amount_paid=600, payment_date=date(2023, 1, 5)),
            payment(2, amount_paid=400, payment_date=date(2023, 1, 20)),
            payment(3, student_id=2, amount_paid=200, payment_date=date(2023, 2, 24)),
            payment(
                4,
                student_id=3,
                amount_paid=50,
                payment_date=date(2023, 2, 1),
                payment_method="Online",
            ),
        ],
        scholarship_applications=[
            make_application(1),
            make_application(2, scholarship_id=2, awarded_amount=50),
            make_application(3, student_id=2, status="Rejected"),
        ],
    )


def test_settles_oldest_due_first(spark, ledger):
    settlements = collect_values(
        analysis.due_settlement(spark, ledger), "settled_on", "days_to_settle"
    )
    assert settlements == [(date(2023, 1, 20), 10), (None, None), (None, None)]


def test_provision_uses_historical_loss_rate_per_aging_bucket(spark, tmp_path):
    # Of the historical due of 1000, 700 was outstanding on overdue day 1, 300 on day 31, and 200 was never paid.
    historical_due_date = date(2023, 1, 10)
    installments = [
        (300, historical_due_date),
        (400, date(2023, 2, 9)),
        (100, date(2023, 2, 10)),
    ]
    source = write_tables(
        tmp_path,
        students=[student(n) for n in (1, 2, 3, 4)],
        dues=[
            due(1, due_date=historical_due_date, amount_paid=800),
            due(2, due_date=date(2025, 4, 15)),
            due(3, due_date=date(2025, 4, 14)),
            due(4, due_date=date(2025, 3, 15)),
        ],
        payments=[
            payment(n, amount_paid=amount, payment_date=paid_on)
            for n, (amount, paid_on) in enumerate(installments)
        ],
    )
    provisions_df = analysis.bad_debt_provision(spark, source)
    assert dict(collect_values(provisions_df, "age_bucket", "provision")) == {
        "not due": 200,
        "1-30": Decimal("285.70"),
        "31-60": Decimal("666.70"),
        "over 90": 200,
    }


def test_take_up_counts_only_eligible_applicants(spark, ledger):
    take_up_df = analysis.scholarship_take_up(spark, ledger)
    assert collect_values(
        take_up_df, "eligible_students", "eligible_applicants", "take_up_pct"
    ) == [
        (1, 1, 100),
        (2, 1, 50),
        (0, 0, None),
    ]


def test_receivables_net_credits_per_student_and_forward_fill_empty_months(
    spark, ledger
):
    receivables_df = analysis.month_end_receivables(spark, ledger).drop("department")
    assert collect_values(receivables_df, *receivables_df.columns) == [
        ("2023-01", 1800, 1000, 1, 800),
        ("2023-02", 0, 250, 1, 600),
        ("2023-03", 0, 0, 1, 600),
        ("2023-04", 500, 0, 2, 1100),
    ]


def test_quartiles_whiskers_and_outliers(spark, tmp_path):
    # Quartile positions among the six non-null GPAs are 1.25, 2.5 and 3.75; the fences are 3.05 - 0.75 and 3.55 + 0.75.
    gpas = ["0.00", "3.00", "3.20", "3.40", "3.60", "4.00", None]
    source = write_tables(
        tmp_path, students=[student(n, gpa=gpa) for n, gpa in enumerate(gpas)]
    )
    expected_stats = map(Decimal, ("3.05", "3.3", "3.55", "3", "4"))
    assert reporting.gpa_box_stats(spark, source).collect() == [
        ("BS IT", 6, *expected_stats, 1, "0.00")
    ]


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        ("financial_kpis", [(3, 3800, 2200, 1600, 30, Decimal("57.89"), 300, 2, 1, 2)]),
        ("program_net_revenue", [("BS IT", 3800, 2200, 300, 3500, Decimal("7.89"))]),
        (
            "gpa_bracket_coverage",
            [
                ("3.80 - 4.00 (Outstanding)", 3, 2, Decimal("66.7"), Decimal("3.87")),
                ("Below 2.80", 1, 0, 0, None),
            ],
        ),
    ],
)
def test_uncorrected_reports_count_each_due_once_per_award(
    spark, ledger, job, expected
):
    assert getattr(reporting, job)(spark, ledger).collect() == expected


def test_corrected_reports_do_not_double_count(spark, ledger):
    kpis_df = reporting.financial_kpis_corrected(spark, ledger)
    assert collect_values(
        kpis_df, "total_fees_expected", "total_scholarship_awarded"
    ) == [(2300, 150)]
    assert collect_values(
        reporting.program_net_revenue_corrected(spark, ledger), "net_revenue"
    ) == [2150]
    coverage_df = reporting.gpa_bracket_coverage_corrected(spark, ledger)
    assert collect_values(coverage_df, "total_students", "on_scholarship") == [
        (2, 1),
        (1, 0),
    ]


def test_trial_balance(spark, ledger):
    # One third of each due is allocated to the Lab account: 333.33, 266.67 and 166.67.
    lab_share = Decimal("166.67")
    assert sorted(analysis.general_ledger_posting(spark, ledger).collect()) == [
        ("2023-01", "Cash", 1000, 0, 1000),
        ("2023-01", "Fines", 0, 30, -30),
        ("2023-01", "Lab", 0, 600, -600),
        ("2023-01", "Receivable", 1830, 1000, 830),
        ("2023-01", "Tuition", 0, 1200, -1200),
        ("2023-02", "Cash", 200, 0, 1200),
        ("2023-02", "Online", 50, 0, 50),
        ("2023-02", "Receivable", 0, 250, 580),
        ("2023-04", "Lab", 0, lab_share, -600 - lab_share),
        ("2023-04", "Receivable", 500, 0, 1080),
        ("2023-04", "Tuition", 0, 500 - lab_share, -1700 + lab_share),
        ("2024-09", "Awards Payable", 0, 150, -150),
        ("2024-09", "Scholarships", 150, 0, 150),
    ]
