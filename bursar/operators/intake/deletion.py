"""Delete students, fees and scholarships while preserving referential integrity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from bursar.functions.labels import first_matching_label
from bursar.functions.text import quote_literal
from bursar.ledger import Change, Ledger
from bursar.plans.frames import semi_join, union_all
from bursar.plans.workspace import materialize
from bursar.schema import CHILD_TABLES, PARENT_TABLES, STUDENTS

JOURNAL_TABLE = "deletion_requests"
OUTCOMES_TABLE = "deletion_outcomes"

_TARGET_KEY = ["target_table", "row_id"]

_COUNT_COLUMNS = {
    "dues": "due_rows",
    "payments": "payment_rows",
    "scholarship_applications": "application_rows",
}


def delete_rows(ledger: Ledger, requests: DataFrame) -> Change:
    """Delete the requested rows and report each as DELETED, BLOCKED or NOT_FOUND.

    Students are deleted first, cascading to their dues, payments and applications. A fee or scholarship
    is blocked if a remaining row still references it. Only tables with deleted rows are rewritten.
    A previously deleted row keeps its DELETED outcome if it is requested again.
    """
    students_to_delete = materialize(
        semi_join(ledger["students"], requests, "student_id").select("student_id")
    )
    outcomes = materialize(_compute_outcomes(ledger, requests, students_to_delete))
    deleted = outcomes.filter("outcome = 'DELETED'")
    deleted_counts = deleted.selectExpr(
        *(
            f"count_if(target_table = {quote_literal(parent.name)}) AS {parent.name}"
            for parent in PARENT_TABLES
        ),
        *(
            f"sum({count_col}) AS {child}"
            for child, count_col in _COUNT_COLUMNS.items()
        ),
    ).first()
    remaining = {
        child.name: child.conform(
            ledger[child.name].join(students_to_delete, "student_id", "left_anti")
        )
        for child in CHILD_TABLES
    }
    for parent in PARENT_TABLES:
        deleted_ids = deleted.filter(col("target_table") == parent.name).selectExpr(
            f"row_id AS {parent.id}"
        )
        remaining[parent.name] = ledger[parent.name].join(
            deleted_ids, parent.id, "left_anti"
        )
    changed_tables = {
        name: df for name, df in remaining.items() if deleted_counts[name]
    }
    return Change(
        replace={
            **changed_tables,
            OUTCOMES_TABLE: _upsert_outcomes(ledger.get(OUTCOMES_TABLE), outcomes),
        },
        append={JOURNAL_TABLE: requests.select("request_id").distinct()},
    )


def get_request_outcomes(ledger: Ledger, requests: DataFrame) -> DataFrame:
    """Return the stored outcome for each row targeted by ``requests``."""
    return ledger[OUTCOMES_TABLE].join(
        _get_target_rows(requests), _TARGET_KEY, "left_semi"
    )


def _get_target_rows(requests: DataFrame) -> DataFrame:
    return (
        requests.selectExpr(
            *(f"{parent.id} AS {parent.name}" for parent in PARENT_TABLES)
        )
        .unpivot([], None, *_TARGET_KEY)
        .filter("row_id IS NOT NULL")
        .distinct()
    )


def _upsert_outcomes(existing: DataFrame | None, outcomes: DataFrame) -> DataFrame:
    if existing is None:
        return outcomes
    already_deleted = existing.filter("outcome = 'DELETED'").withColumn(
        "outcome", lit("NOT_FOUND")
    )
    updates = outcomes.join(already_deleted, [*_TARGET_KEY, "outcome"], "left_anti")
    return existing.join(updates, _TARGET_KEY, "left_anti").unionByName(updates)


def _compute_outcomes(
    ledger: Ledger, requests: DataFrame, students_to_delete: DataFrame
) -> DataFrame:
    stored_ids = union_all(
        ledger[parent.name].selectExpr(
            f"{quote_literal(parent.name)} AS target_table",
            f"{parent.id} AS row_id",
            "true AS is_stored",
        )
        for parent in PARENT_TABLES
    )
    count_cols = list(_COUNT_COLUMNS.values())
    outcome = first_matching_label(
        {
            "NOT_FOUND": "is_stored IS NULL",
            "BLOCKED": f"target_table != 'students' AND {' + '.join(count_cols)} > 0",
        },
        otherwise="DELETED",
    )
    return (
        _get_target_rows(requests)
        .join(stored_ids, _TARGET_KEY, "left")
        .join(_count_dependent_rows(ledger, students_to_delete), _TARGET_KEY, "left")
        .select(
            *_TARGET_KEY,
            outcome.alias("outcome"),
            *(
                expr(f"IF(is_stored, coalesce({name}, 0), 0) AS {name}")
                for name in count_cols
            ),
        )
    )


def _count_dependent_rows(ledger: Ledger, students_to_delete: DataFrame) -> DataFrame:
    """Count child rows under their student if it is being deleted, else under their other parent."""
    child_dfs = []
    for child in CHILD_TABLES:
        (other_fk,) = (key for key in child.foreign_keys if key.parent != STUDENTS.name)
        child_dfs.append(
            ledger[child.name].selectExpr(
                f"{quote_literal(child.name)} AS child",
                "student_id",
                f"{quote_literal(other_fk.parent)} AS other_table",
                f"{other_fk.name} AS other_id",
            )
        )
    count_exprs = (
        f"count_if(child = {quote_literal(child)}) AS {name}"
        for child, name in _COUNT_COLUMNS.items()
    )
    return (
        union_all(child_dfs)
        .groupBy("student_id", "other_table", "other_id")
        .agg(*map(expr, count_exprs))
        .join(students_to_delete.withColumn("leaves", lit(True)), "student_id", "left")
        .groupBy(
            expr("IF(leaves, 'students', other_table) AS target_table"),
            expr("IF(leaves, student_id, other_id) AS row_id"),
        )
        .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS.values()))
    )
