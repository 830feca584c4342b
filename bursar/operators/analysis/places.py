"""Scholarship demand reporting and capacity-constrained award allocation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr

from bursar.functions.labels import first_matching_label
from bursar.functions.money import coalesce_zero, percent
from bursar.ledger import Ledger
from bursar.plans.claims import granted_claims
from bursar.plans.frames import repartition_for_skew_join, union_all
from bursar.plans.workspace import materialize


def pending_award_allocation(ledger: Ledger) -> DataFrame:
    """Label each eligible pending application GRANTED, NOT_NEEDED or NO_PLACE.

    An active scholarship's capacity is half its eligible applicants, rounded up. Students are processed
    in descending GPA order, and each gets at most one place: the highest coverage still available.
    """
    eligible_applications = (
        ledger["scholarship_applications"]
        .filter("status = 'Pending'")
        .join(ledger["scholarships"].filter("is_active"), "scholarship_id")
        .join(ledger["students"], "student_id")
        .filter("gpa >= coalesce(min_gpa_required, 0)")
        .selectExpr(
            "application_id",
            "student_id",
            "scholarship_id",
            "struct(-gpa, student_id, -coverage_percent, scholarship_id, application_id) AS turn",
        )
    )
    capacities = eligible_applications.groupBy("scholarship_id").agg(
        expr("(count(*) + 1) div 2 AS places")
    )
    candidates = materialize(
        eligible_applications.join(
            repartition_for_skew_join(capacities, "scholarship_id"), "scholarship_id"
        )
    )
    claims = candidates.selectExpr(
        "application_id AS claim_id",
        "turn",
        "scholarship_id AS pool",
        "places AS capacity",
        "1L AS amount",
        "student_id AS token",
    )
    grants = claims.join(granted_claims(claims), "claim_id", "left_semi").selectExpr(
        "token AS student_id", "turn AS taken"
    )
    outcome = first_matching_label(
        {"GRANTED": "taken = turn", "NOT_NEEDED": "taken < turn"}, otherwise="NO_PLACE"
    )
    return candidates.join(grants, "student_id", "left").select(
        "application_id",
        "student_id",
        "scholarship_id",
        "places",
        outcome.alias("outcome"),
    )


def scholarship_take_up(ledger: Ledger) -> DataFrame:
    """For each active scholarship, count the active students who meet its minimum GPA and how many applied.

    To avoid a cross join of students and scholarships, eligible counts come from a cumulative sum over
    the GPA histogram, with the scholarship minimums added as zero-count bins.
    """
    students = (
        ledger["students"]
        .filter("status = 'Active' AND gpa IS NOT NULL")
        .select("student_id", "gpa")
    )
    scholarships = (
        ledger["scholarships"]
        .filter("is_active")
        .selectExpr(
            "scholarship_id",
            "scholarship_name",
            "coalesce(min_gpa_required, 0.00) AS minimum",
        )
    )
    eligible_counts = (
        union_all(
            [
                students.withColumnRenamed("gpa", "minimum"),
                scholarships.select("minimum"),
            ]
        )
        .groupBy("minimum")
        .agg(count("student_id").alias("students"))
        .withColumn(
            "eligible_students", F.sum("students").over(Window.orderBy(desc("minimum")))
        )
    )
    applicant_counts = (
        ledger["scholarship_applications"]
        .select("student_id", "scholarship_id")
        .distinct()
        .join(scholarships, "scholarship_id")
        .join(students, "student_id")
        .filter("gpa >= minimum")
        .groupBy("scholarship_id")
        .agg(count("*").alias("applicants"))
    )
    return (
        scholarships.join(eligible_counts, "minimum")
        .join(applicant_counts, "scholarship_id", "left")
        .select(
            "scholarship_id",
            "scholarship_name",
            "eligible_students",
            coalesce_zero("applicants").alias("eligible_applicants"),
            percent(coalesce_zero("applicants"), "eligible_students", 5, 2).alias(
                "take_up_pct"
            ),
        )
    )
