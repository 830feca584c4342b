"""Evaluate scholarship requests and upsert the approved ones as applications.

A request is ``UNKNOWN`` if its student or scheme does not exist, ``REJECTED`` if the student's GPA is
below the scheme's minimum, and otherwise ``APPROVED``. No other checks apply, and an award never
reduces a due. By default a null GPA passes, and a student without a due is approved with a null
amount. With ``corrected=True``, the former is rejected and the latter gets ``NO_DUE``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from bursar.functions.labels import first_matching_label
from bursar.functions.money import coalesce_zero
from bursar.ledger import Change, Ledger, highest_id
from bursar.operators.accounts import expected_award_amount, first_bill_per_student
from bursar.operators.rows import to_table_rows, prefilter_by_keys
from bursar.plans.frames import repartition_for_skew_join, union_all
from bursar.plans.numbering import assign_sequential_ids
from bursar.plans.workspace import materialize
from bursar.schema import APPLICATIONS

JOURNAL = "award_outcomes"

# Messages shown to the awards office. A message is null if any value it includes is null.
_MESSAGE_SQL = """
    CASE outcome
        WHEN 'REJECTED' THEN 'REJECTED: Student GPA (' || gpa || ') is below minimum required ('
            || min_gpa_required || ') for ' || scholarship_name
        WHEN 'APPROVED' THEN 'APPROVED: Rs. ' || award || ' awarded via ' || scholarship_name
    END
"""

APPLICATION_KEY = ["student_id", "scholarship_id"]


def award_scholarships(
    ledger: Ledger, requests: DataFrame, today: date, corrected: bool = False
) -> Change:
    """Journal each request's outcome and upsert an Approved application for each approved key.

    For an existing application of any status, only the status, approval date and amount are updated.
    """
    outcomes = materialize(_evaluate_requests(ledger, requests, corrected))
    approved = (
        outcomes.filter("outcome = 'APPROVED'")
        .selectExpr(*APPLICATION_KEY, "awarded_amount AS award", "is_first_application")
        .distinct()
    )
    approval_columns = {
        "status": lit("Approved"),
        "approved_date": lit(today),
        "awarded_amount": col("award"),
    }
    applications = prefilter_by_keys(
        ledger, APPLICATIONS.name, outcomes, *APPLICATION_KEY
    )
    updated = applications.join(
        repartition_for_skew_join(approved, *APPLICATION_KEY), APPLICATION_KEY
    ).withColumns(approval_columns)
    inserted = assign_sequential_ids(
        approved.filter("is_first_application"),
        highest_id(ledger, APPLICATIONS.name),
        "application_id",
        APPLICATION_KEY,
    ).withColumns({**approval_columns, "applied_date": lit(today)})
    upserted = union_all(
        [APPLICATIONS.conform(updated), to_table_rows(inserted, APPLICATIONS, today)]
    )
    return Change(upsert={APPLICATIONS.name: upserted}, append={JOURNAL: outcomes})


def _evaluate_requests(
    ledger: Ledger, requests: DataFrame, corrected: bool
) -> DataFrame:
    filtered_tables = {
        name: prefilter_by_keys(ledger, name, requests, "student_id")
        for name in ("students", "dues")
    }
    students = (
        filtered_tables["students"]
        .join(first_bill_per_student(filtered_tables), "student_id", "left")
        .selectExpr("student_id", "gpa", "first_bill", "true AS is_student")
    )
    schemes = ledger["scholarships"].withColumn("is_scheme", lit(True))
    existing_keys = (
        prefilter_by_keys(ledger, APPLICATIONS.name, requests, "student_id")
        .select(*APPLICATION_KEY)
        .distinct()
    )
    rejection_rules = {
        "UNKNOWN": "is_student IS NULL OR is_scheme IS NULL",
        "REJECTED": "gpa < min_gpa_required",
    }
    if corrected:
        schemes = schemes.withColumn(
            "min_gpa_required", coalesce_zero("min_gpa_required")
        )
        rejection_rules["REJECTED"] += " OR gpa IS NULL"
        rejection_rules["NO_DUE"] = "first_bill IS NULL"
    return (
        requests.distinct()
        .join(schemes, "scholarship_id", "left")
        .join(repartition_for_skew_join(students, "student_id"), "student_id", "left")
        .join(
            repartition_for_skew_join(existing_keys, *APPLICATION_KEY).withColumn(
                "has_applied", lit(True)
            ),
            APPLICATION_KEY,
            "left",
        )
        .withColumns(
            {
                "outcome": first_matching_label(rejection_rules, "APPROVED"),
                "award": expected_award_amount(),
            }
        )
        .selectExpr(
            "request_id",
            *APPLICATION_KEY,
            "outcome",
            "IF(outcome = 'APPROVED', award, NULL) AS awarded_amount",
            f"{_MESSAGE_SQL} AS message",
            "has_applied IS NULL AS is_first_application",
        )
    )


def with_change_kind(applications: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Add ``change_kind`` (INSERTED, UPDATED or KEPT) to each application, based on ``outcomes``."""
    approved = (
        outcomes.filter("outcome = 'APPROVED'")
        .groupBy(*APPLICATION_KEY)
        .agg(expr("bool_or(is_first_application) AS is_new"))
    )
    change_kind = first_matching_label(
        {"INSERTED": "is_new", "UPDATED": "NOT is_new"}, otherwise="KEPT"
    )
    return (
        applications.join(
            repartition_for_skew_join(approved, *APPLICATION_KEY),
            APPLICATION_KEY,
            "left",
        )
        .withColumn("change_kind", change_kind)
        .drop("is_new")
    )


def summarize_schemes(ledger: Ledger, outcomes: DataFrame) -> DataFrame:
    """Return request outcome counts and current application totals for each scheme in the ledger."""
    request_counts = outcomes.groupBy("scholarship_id").agg(
        expr("count_if(outcome = 'APPROVED') AS requests_approved"),
        expr("count_if(outcome = 'REJECTED') AS requests_rejected"),
    )
    application_totals = (
        with_change_kind(ledger["scholarship_applications"], outcomes)
        .groupBy("scholarship_id")
        .agg(
            expr("count_if(change_kind = 'INSERTED') AS new_applications"),
            expr("count(*) AS total_applications"),
            expr("count_if(status = 'Approved') AS approved"),
            expr(
                "sum(IF(status = 'Approved', awarded_amount, NULL)) AS approved_amount"
            ),
        )
    )
    return (
        ledger["scholarships"]
        .select("scholarship_id")
        .join(request_counts, "scholarship_id", "left")
        .join(application_totals, "scholarship_id", "left")
        .fillna(0)
    )
