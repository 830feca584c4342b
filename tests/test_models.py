"""Tests for the ML models, evaluated by their accuracy on held-out data."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, timedelta
from random import Random

import numpy as np
import pytest

from bursar.operators.models import jobs
from bursar.operators.models.segments import FEATURE_COLUMNS
from tests.tables import (
    assert_same_rows,
    due,
    read_tables,
    collect_rows,
    collect_values,
    write_tables,
)

SCORED_FROM = date(2024, 9, 1)
SCORED_TO = date(2025, 3, 31)


def copy_ledger_with_payment_cutoff(cutoff_date: date, source: str, folder) -> str:
    """Copy the ledger in reverse row order, dropping payments on or after the cutoff date."""
    tables = {name: rows[::-1] for name, rows in read_tables(source).items()}
    tables["payments"] = [
        row for row in tables["payments"] if row["payment_date"] < cutoff_date
    ]
    return write_tables(folder, **tables)


def test_late_payment_labels_and_baseline(spark, source):
    tables = read_tables(source)
    payments_by_bill = defaultdict(list)
    due_counts = Counter()
    late_counts = Counter()
    for row in tables["payments"]:
        payments_by_bill[row["student_id"], row["fee_id"]].append(row)
    for row in tables["dues"]:
        bill_payments = payments_by_bill[row["student_id"], row["fee_id"]]
        paid_on_time = sum(
            p["amount_paid"]
            for p in bill_payments
            if p["payment_date"] <= row["due_date"]
        )
        row["was_late"] = paid_on_time < row["total_fee"]
        if row["due_date"] < SCORED_FROM:
            due_counts[row["student_id"]] += 1
            late_counts[row["student_id"]] += row["was_late"]
    expected = [
        {
            **row,
            "baseline": (late_counts[row["student_id"]] + 1)
            / (due_counts[row["student_id"]] + 3),
        }
        for row in tables["dues"]
        if SCORED_FROM <= row["due_date"] <= SCORED_TO
    ]

    scored_df = jobs.late_payment_risk(spark, source)
    assert_same_rows(scored_df.drop("risk"), expected)
    assert all(0 <= risk <= 1 for risk in collect_values(scored_df, "risk"))


def test_risk_model_beats_baseline_without_data_leakage(spark, sample, tmp_path):
    scored_df = jobs.late_payment_risk(spark, sample)
    was_late, baseline, risk = np.array(
        collect_values(scored_df, "was_late", "baseline", "risk")
    ).T
    assert np.mean((risk - was_late) ** 2) < np.mean((baseline - was_late) ** 2)

    cutoff_scored_df = jobs.late_payment_risk(
        spark, copy_ledger_with_payment_cutoff(SCORED_FROM, sample, tmp_path)
    )
    assert collect_values(cutoff_scored_df, "risk") == list(risk)


def test_forecast_actuals_and_baseline(spark, source):
    tables = read_tables(source)
    monthly_totals = Counter()
    program_by_student = {
        row["student_id"]: row["program"] for row in tables["students"]
    }
    for row in tables["payments"]:
        payment_date = row["payment_date"]
        monthly_totals[
            program_by_student.get(row["student_id"]),
            payment_date.year,
            payment_date.month,
        ] += row["amount_paid"]
    expected = [
        {
            "program": program,
            "forecast_month": f"{year}-{month:02}",
            "actual": monthly_totals[program, year, month],
            "baseline": monthly_totals[program, year - 1, month],
        }
        for program in set(program_by_student.values())
        for year, month in [
            (2024, 10),
            (2024, 11),
            (2024, 12),
            (2025, 1),
            (2025, 2),
            (2025, 3),
        ]
    ]

    forecast_df = jobs.collections_forecast(spark, source)
    assert_same_rows(forecast_df.drop("forecast"), expected)
    assert all(amount >= 0 for amount in collect_values(forecast_df, "forecast"))


def test_forecast_beats_prior_year_baseline_without_data_leakage(
    spark, sample, tmp_path
):
    rows = collect_rows(jobs.collections_forecast(spark, sample))
    model_error = sum(abs(row["forecast"] - float(row["actual"])) for row in rows)
    assert model_error < sum(abs(row["baseline"] - row["actual"]) for row in rows)

    cutoff_forecast_df = jobs.collections_forecast(
        spark, copy_ledger_with_payment_cutoff(date(2024, 10, 1), sample, tmp_path)
    )
    assert_same_rows(cutoff_forecast_df.drop("actual"), rows)


@pytest.mark.parametrize("source", ["sample", "awkward"], indirect=True)
def test_segments_are_compact_ordered_and_deterministic(spark, source, tmp_path):
    dues_by_student, expected = defaultdict(list), []
    for row in read_tables(source)["dues"]:
        dues_by_student[row["student_id"]].append(row)
    for student_id, dues in dues_by_student.items():
        billed, paid = (
            float(sum(d[name] or 0 for d in dues))
            for name in ("total_fee", "amount_paid")
        )
        fined_count, outstanding_count = (
            sum((d[name] or 0) > 0 for d in dues) for name in ("late_fine", "balance")
        )
        if billed > 0:
            features = (
                max(0, min(1, paid / billed)),
                fined_count / len(dues),
                outstanding_count / len(dues),
            )
            expected.append(
                {"student_id": student_id, **dict(zip(FEATURE_COLUMNS, features))}
            )

    segments_df = jobs.payer_segments(spark, source)
    assert_same_rows(segments_df.drop("segment"), expected)
    points = np.array(collect_values(segments_df, *FEATURE_COLUMNS))
    segments = np.array(collect_values(segments_df, "segment"))
    clusters = [points[segments == n] for n in (1, 2, 3, 4)]
    assert set(segments) == {1, 2, 3, 4}
    assert (
        sum(len(c) * c.var(axis=0).sum() for c in clusters)
        <= 0.4 * len(points) * points.var(axis=0).sum()
    )
    assert np.all(np.diff([cluster[:, 0].mean() for cluster in clusters]) >= 0)

    reordered_source = copy_ledger_with_payment_cutoff(date.max, source, tmp_path)
    assert collect_values(
        jobs.payer_segments(spark, reordered_source), "segment"
    ) == list(segments)


@pytest.mark.parametrize(
    ("paid", "segments"),
    [
        ([], []),
        (["5", "5"], [1, 1]),
        (["900", "0", "900"], [2, 1, 2]),
        (["0.03", "0.02", "1000", "0.01", "0.01"], [3, 2, 4, 1, 1]),
    ],
)
def test_few_or_near_identical_students_get_one_segment_per_distinct_point(
    spark, tmp_path, paid, segments
):
    source = write_tables(
        tmp_path, dues=[due(n, amount_paid=amount) for n, amount in enumerate(paid)]
    )
    assert collect_values(jobs.payer_segments(spark, source), "segment") == segments


def test_every_payment_gets_anomaly_score_and_review_rank(spark, source):
    review_queue = collect_rows(jobs.payment_anomaly_scores(spark, source))
    payments = read_tables(source)["payments"]
    scores = [row["anomaly_score"] for row in review_queue]

    assert sorted(row["payment_id"] for row in review_queue) == sorted(
        row["payment_id"] for row in payments
    )
    assert [row["review_rank"] for row in review_queue] == list(
        range(1, len(payments) + 1)
    )
    assert scores == sorted(scores, reverse=True)
    assert all(0 <= score < np.inf for score in scores)


def test_injected_anomalies_rank_near_top_of_review_queue(spark, sample, tmp_path):
    tables = read_tables(sample)
    billed_keys = {
        (row["student_id"], row["fee_id"])
        for row in tables["dues"]
        if row["total_fee"] > 0
    }
    billed_payments = [
        row
        for row in tables["payments"]
        if (row["student_id"], row["fee_id"]) in billed_keys
    ]
    # Inject anomalies into these payments: a misplaced decimal point or the wrong year.
    injected_anomalies = {}
    for n, row in enumerate(Random(4).sample(billed_payments, 60)):
        injected_anomalies[row["payment_id"]] = "amount" if n % 2 else "timing"
        if n % 2:
            row["amount_paid"] *= 100
        else:
            row["payment_date"] -= timedelta(days=730)

    review_queue = collect_rows(
        jobs.payment_anomaly_scores(spark, write_tables(tmp_path, **tables))
    )
    top_ranked = review_queue[: len(review_queue) // 50]
    detected = [
        row
        for row in top_ranked
        if injected_anomalies.get(row["payment_id"]) == row["main_reason"]
    ]
    assert len(detected) >= 0.85 * len(injected_anomalies)
