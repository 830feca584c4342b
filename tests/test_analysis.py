"""Tests for the analysis jobs that have no reference SQL query."""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import product

from bursar.operators.analysis import jobs
from tests.one_by_one import find_components
from tests.tables import assert_same_rows, read_tables, collect_rows


def test_identity_clusters_match_reference_connected_components(spark, source):
    tables = read_tables(source)
    first_student_by_contact = {}
    edges = []
    for row in tables["students"]:
        contacts = [("mail", re.sub(r"\+[^@]*(?=@)", "", row["email"].lower()))]
        digits = "".join(c for c in row["phone"] or "" if c in "0123456789")
        if len(digits) >= 7 and int(digits):
            contacts.append(("phone", digits))
        edges += [
            (
                first_student_by_contact.setdefault(c, row["student_id"]),
                row["student_id"],
            )
            for c in contacts
        ]
    clusters = find_components([row["student_id"] for row in tables["students"]], edges)
    sizes = Counter(clusters.values())
    outstanding = Counter()
    for row in tables["dues"]:
        outstanding[clusters.get(row["student_id"])] += max(row["balance"] or 0, 0)

    expected = [
        {
            "student_id": student_id,
            "cluster_id": cluster_id,
            "cluster_size": sizes[cluster_id],
            "cluster_outstanding": outstanding[cluster_id],
        }
        for student_id, cluster_id in clusters.items()
    ]
    assert_same_rows(jobs.student_identity_clusters(spark, source), expected)


def test_award_allocation_matches_sequential_greedy_assignment(spark, source):
    tables = read_tables(source)
    gpa_by_student = {
        row["student_id"]: row["gpa"]
        for row in tables["students"]
        if row["gpa"] is not None
    }
    active_scholarships = {
        row["scholarship_id"]: row for row in tables["scholarships"] if row["is_active"]
    }
    candidates = [
        {
            **row,
            **active_scholarships[row["scholarship_id"]],
            "gpa": gpa_by_student[row["student_id"]],
        }
        for row in tables["scholarship_applications"]
        if row["status"] == "Pending"
        and row["scholarship_id"] in active_scholarships
        and row["student_id"] in gpa_by_student
    ]
    candidates = [
        row for row in candidates if row["gpa"] >= (row["min_gpa_required"] or 0)
    ]
    candidates.sort(
        key=lambda c: (
            -c["gpa"],
            c["student_id"],
            -c["coverage_percent"],
            c["scholarship_id"],
        )
    )
    candidate_counts = Counter(row["scholarship_id"] for row in candidates)
    grant_counts = Counter()
    awarded_students = set()
    for row in candidates:
        row.update(
            places=(candidate_counts[row["scholarship_id"]] + 1) // 2,
            outcome="NO_PLACE",
        )
        if row["student_id"] in awarded_students:
            row["outcome"] = "NOT_NEEDED"
        elif grant_counts[row["scholarship_id"]] < row["places"]:
            row["outcome"] = "GRANTED"
            grant_counts[row["scholarship_id"]] += 1
            awarded_students.add(row["student_id"])
    assert_same_rows(jobs.pending_award_allocation(spark, source), candidates)


def test_approx_distinct_payers_are_within_five_percent(spark, source):
    payers = defaultdict(list)
    for row in read_tables(source)["payments"]:
        for group_key in product(
            [f"{row['payment_date']:%Y-%m}", "ALL"], [row["payment_method"], "ALL"]
        ):
            payers[group_key].append(row["student_id"])

    for row in collect_rows(jobs.approx_distinct_payers(spark, source)):
        student_ids = payers.pop((row["payment_month"], row["payment_method"]))
        assert row["payment_count"] == len(student_ids)
        assert abs(row["approx_payers"] - len(set(student_ids))) <= 0.05 * len(
            set(student_ids)
        )
    assert not payers


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, source):
    tables = read_tables(source)
    amounts = defaultdict(list)
    year_by_fee = {
        row["fee_id"]: row["academic_year"] for row in tables["fee_structure"]
    }
    for row in tables["payments"]:
        if row["fee_id"] in year_by_fee:
            amounts[year_by_fee[row["fee_id"]], row["payment_method"]].append(
                row["amount_paid"]
            )

    actual = collect_rows(jobs.approx_payment_quantiles(spark, source))
    assert len(actual) == 5 * len(amounts)
    for row in actual:
        group = sorted(amounts[row["academic_year"], row["payment_method"]])
        min_rank = bisect_left(group, row["approx_amount"]) + 1
        max_rank = bisect_right(group, row["approx_amount"])
        tolerance = 1 + 0.005 * len(group)
        assert row["payment_count"] == len(group)
        assert min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= len(group) * row["pct"] / 100
            <= max_rank + tolerance
        )


def test_frequent_accounts_include_all_heavy_hitters_and_exclude_rare_keys(
    spark, source
):
    payments = read_tables(source)["payments"]
    counts = Counter(
        (column, row[column]) for row in payments for column in ("student_id", "fee_id")
    )

    for row in collect_rows(jobs.approx_frequent_accounts(spark, source)):
        exact_count = counts.pop((row["key_column"], row["key_value"]))
        assert row["total_payments"] == len(payments)
        assert (
            abs(row["approx_count"] - exact_count)
            <= 0.005 * len(payments)
            <= exact_count
        )
    assert all(count < 0.01 * len(payments) for count in counts.values())
