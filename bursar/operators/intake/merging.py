"""Deduplicate students by merging each person's registrations into the latest one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, isnotnull

from bursar.functions.money import coalesce_zero, sum_or_zero
from bursar.ledger import Change, Ledger
from bursar.operators.analysis.identity import resolve_identities
from bursar.operators.rows import prefilter_by_keys
from bursar.plans.frames import repartition_for_skew_join, union_all
from bursar.plans.workspace import materialize
from bursar.schema import APPLICATIONS, BILL_KEY, DUES, PAYMENTS, STUDENTS

MERGED_STUDENTS_TABLE = "merged_students"
SUPERSEDED_APPLICATIONS_TABLE = "applications_set_aside"

_APPLICATION_KEY = ["student_id", "scholarship_id"]


def merge_students(ledger: Ledger) -> Change:
    """Keep each person's registration with the highest ID, and reassign their child rows to that survivor.

    Applications are deduplicated per survivor and scholarship, preferring Approved status and then the
    lowest ID. Removed students and applications are archived in two separate tables under the survivor's
    ID. Rows that reference unknown students are left as is, and unchanged ledger tables are not written.
    """
    students = ledger[STUDENTS.name]
    identities = materialize(resolve_identities(students))
    survivors = identities.groupBy("component").agg(
        F.max("student_id").alias("survivor_id")
    )
    id_mapping = identities.join(
        repartition_for_skew_join(survivors, "component"), "component"
    ).filter("student_id != survivor_id")
    id_mapping = materialize(id_mapping.drop("component"))
    applications = materialize(_rank_applications(ledger, id_mapping))

    removed = students.join(id_mapping, "student_id")
    superseded = APPLICATIONS.conform(applications.filter("NOT stays"))
    if MERGED_STUDENTS_TABLE in ledger:
        removed = removed.unionByName(
            _remap_student_ids(
                ledger[MERGED_STUDENTS_TABLE], id_mapping, "survivor_id"
            ).drop("is_moved")
        )
        superseded = superseded.unionByName(
            _remap_student_ids(
                ledger[SUPERSEDED_APPLICATIONS_TABLE], id_mapping, "student_id"
            ).drop("is_moved")
        )
    replacements = {
        MERGED_STUDENTS_TABLE: removed,
        SUPERSEDED_APPLICATIONS_TABLE: superseded,
    }
    upserts = {}
    if not applications.filter("is_moved OR NOT stays").isEmpty():
        replacements[APPLICATIONS.name] = APPLICATIONS.conform(
            applications.filter("stays")
        )
    if not id_mapping.isEmpty():
        replacements[STUDENTS.name] = students.join(
            id_mapping, "student_id", "left_anti"
        )
        for table in (DUES, PAYMENTS):
            candidate_rows = prefilter_by_keys(
                ledger, table.name, id_mapping, "student_id"
            )
            upserts[table.name] = table.conform(
                _remap_student_ids(candidate_rows, id_mapping, "student_id").filter(
                    "is_moved"
                )
            )
    return Change(replace=replacements, upsert=upserts)


def summarize_merged_accounts(ledger: Ledger) -> DataFrame:
    """Return merge counts and current account totals for each student in a merged ledger."""
    bills = (
        ledger[DUES.name]
        .groupBy(*BILL_KEY)
        .agg(count("*").alias("due_count"), F.sum("total_fee").alias("billed"))
    )
    entries = union_all(
        [
            ledger[MERGED_STUDENTS_TABLE].selectExpr(
                "survivor_id AS student_id", "1 AS records_merged"
            ),
            bills.withColumn("repeated_fees", expr("int(due_count > 1)")),
            ledger[PAYMENTS.name].selectExpr(
                "student_id", "1 AS payment_count", "amount_paid AS received"
            ),
            ledger[APPLICATIONS.name].selectExpr(
                "student_id",
                "1 AS application_count",
                "IF(status = 'Approved', awarded_amount, NULL) AS awarded",
            ),
            ledger[SUPERSEDED_APPLICATIONS_TABLE].selectExpr(
                "student_id", "1 AS applications_set_aside"
            ),
        ]
    )
    count_columns = "records_merged due_count payment_count application_count applications_set_aside repeated_fees"
    totals = entries.groupBy("student_id").agg(
        *(coalesce_zero(F.sum(name)).alias(name) for name in count_columns.split()),
        *(sum_or_zero(name).alias(name) for name in ("billed", "received", "awarded")),
    )
    return (
        ledger[STUDENTS.name]
        .select("student_id")
        .join(totals, "student_id", "left")
        .fillna(0)
    )


def _remap_student_ids(df: DataFrame, id_mapping: DataFrame, column: str) -> DataFrame:
    """Replace merged student IDs in ``column`` with their survivor IDs, flagging those rows as ``is_moved``."""
    return (
        df.join(
            id_mapping.selectExpr(f"student_id AS {column}", "survivor_id AS new_id"),
            column,
            "left",
        )
        .withColumn(column, coalesce("new_id", column))
        .select(*df.columns, isnotnull("new_id").alias("is_moved"))
    )


def _rank_applications(ledger: Ledger, id_mapping: DataFrame) -> DataFrame:
    remapped = _remap_student_ids(ledger[APPLICATIONS.name], id_mapping, "student_id")
    duplicate_groups = (
        remapped.groupBy(*_APPLICATION_KEY)
        .agg(
            expr("count(*) AS rivals"),
            expr(
                "min_by(application_id, struct(NOT status <=> 'Approved', application_id)) AS winner"
            ),
        )
        .filter("rivals > 1")
        .join(ledger[STUDENTS.name], "student_id", "left_semi")
    )
    return remapped.join(
        repartition_for_skew_join(duplicate_groups, *_APPLICATION_KEY),
        _APPLICATION_KEY,
        "left",
    ).selectExpr(*remapped.columns, "coalesce(application_id = winner, true) AS stays")
