"""Helpers for building small test ledgers and comparing rows. All people and receipts are fictitious."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime, timedelta
from decimal import Decimal
from io import StringIO
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from bursar.schema import FEEDS, LEDGER_TABLES

TODAY = date(2025, 4, 15)
NOW = datetime(2025, 4, 15)
EARLIER = datetime(2025, 1, 1, 8, 30)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "smallint": pa.int16(),
    "tinyint": pa.int8(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    **{
        f"decimal({precision},2)": pa.decimal128(precision, 2)
        for precision in (3, 5, 10, 12, 20)
    },
}


def write_tables(directory: Path, **tables: list[dict]) -> str:
    """Write all tables and feeds as Parquet, creating empty ones for any not provided."""
    directory.mkdir(parents=True, exist_ok=True)
    for table in (*LEDGER_TABLES, *FEEDS):
        columns = {}
        for field in table.fields:
            values = [row.get(field.name) for row in tables.get(table.name, [])]
            if field.type.startswith("decimal"):
                values = [None if value is None else Decimal(value) for value in values]
            columns[field.name] = pa.array(values, _ARROW_TYPES[field.type])
        pq.write_table(pa.table(columns), directory / f"{table.name}.parquet")
    return str(directory)


def read_tables(directory: str) -> dict[str, list[dict]]:
    return {
        table.name: pq.read_table(f"{directory}/{table.name}.parquet").to_pylist()
        for table in (*LEDGER_TABLES, *FEEDS)
    }


def create_df(spark: SparkSession, rows: list[tuple], ddl: str) -> DataFrame:
    columns = (column.split() for column in ddl.split(", "))
    schema = pa.schema((name, _ARROW_TYPES[data_type]) for name, data_type in columns)
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema)
    )


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def summarize_rows(rows: list[dict]) -> dict[str, int]:
    cells = [value for row in rows for value in row.values()]
    return {
        "row_count": len(rows),
        "null_cells": cells.count(None),
        "text_chars": sum(len(value) for value in cells if isinstance(value, str)),
    }


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, which is the final executed plan if ``df`` has been collected."""
    with redirect_stdout(StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_values(df: DataFrame, *columns: str) -> list:
    """Collect ``columns`` as tuples (scalars for a single column), ordered by the first column of ``df``."""
    rows = collect_rows(df.orderBy(df.columns[0]))
    selected = [tuple(row[name] for name in columns) for row in rows]
    return selected if len(columns) > 1 else [value for (value,) in selected]


def assert_same_rows(df: DataFrame, expected: Iterable[dict]) -> None:
    """Assert that ``df`` has exactly the expected rows, ignoring row order and extra columns in ``expected``."""
    actual_counts = Counter(tuple(row.values()) for row in collect_rows(df))
    expected_counts = Counter(
        tuple(row[name] for name in df.columns) for row in expected
    )
    unexpected = sorted(actual_counts - expected_counts, key=str)
    missing = sorted(expected_counts - actual_counts, key=str)
    assert (
        not unexpected and not missing
    ), f"{df.columns}\nsurplus {unexpected[:3]}\nmissing {missing[:3]}"


def student(student_id: int, **overrides) -> dict:
    return {
        "student_id": student_id,
        "reg_no": f"R-{student_id}",
        "full_name": f"Student {student_id}",
        "email": f"s{student_id}@example.edu",
        "program": "BS IT",
        "department": "Information Technology",
        "semester": 1,
        "gpa": "3.00",
        "gender": "Female",
        "admission_year": 2024,
        "status": "Active",
        "created_at": EARLIER,
        **overrides,
    }


def fee(fee_id: int, **overrides) -> dict:
    return {
        "fee_id": fee_id,
        "program": "BS IT",
        "semester": 1,
        "tuition_fee": 1000,
        "lab_fee": 0,
        "library_fee": 0,
        "exam_fee": 0,
        "total_fee": 1000,
        "academic_year": "2024-25",
        **overrides,
    }


def scheme(scholarship_id: int, **overrides) -> dict:
    return {
        "scholarship_id": scholarship_id,
        "scholarship_name": f"Fund {scholarship_id}",
        "scholarship_type": "Merit",
        "coverage_percent": 75,
        "min_gpa_required": 0,
        "is_active": True,
        **overrides,
    }


def due(due_id: int, **overrides) -> dict:
    """Build a due row, defaulting to a fee of 1000 and a ``student_id`` equal to ``due_id``."""
    row = {
        "due_id": due_id,
        "student_id": due_id,
        "fee_id": 1,
        "total_fee": 1000,
        "amount_paid": 0,
        "due_date": TODAY - timedelta(days=10),
        "late_fine": 0,
        "status": "Unpaid",
        "last_updated": EARLIER,
        **overrides,
    }
    amount_paid = row["amount_paid"]
    return {
        "balance": (
            None
            if amount_paid is None
            else Decimal(row["total_fee"]) - Decimal(amount_paid)
        ),
        **row,
    }


def payment(payment_id: int, **overrides) -> dict:
    return {
        "payment_id": payment_id,
        "student_id": 1,
        "fee_id": 1,
        "amount_paid": 100,
        "payment_date": date(2025, 1, 1),
        "payment_method": "Cash",
        "receipt_no": f"OLD-{payment_id}",
        "created_at": EARLIER,
        **overrides,
    }


def make_application(application_id: int, **overrides) -> dict:
    return {
        "application_id": application_id,
        "student_id": 1,
        "scholarship_id": 1,
        "applied_date": date(2024, 9, 1),
        "status": "Approved",
        "awarded_amount": 100,
        **overrides,
    }


def make_request(request_id: int, **columns) -> dict:
    """Build a row for any request feed, timestamped ``request_id`` minutes after 2025-04-01 00:00."""
    requested_at = datetime(2025, 4, 1) + timedelta(minutes=request_id)
    return {
        "request_id": request_id,
        "update_id": request_id,
        "requested_at": requested_at,
        **columns,
    }


def make_payment_request(request_id: int, amount, **overrides) -> dict:
    defaults = {
        "student_id": 1,
        "fee_id": 1,
        "payment_method": "Cash",
        "receipt_no": f"N-{request_id}",
    }
    return make_request(request_id, amount=amount, **{**defaults, **overrides})


def line(
    line_id: int, target_table: str | None, payload: str | None, statement_id: int = 1
) -> dict:
    return {
        "line_id": line_id,
        "statement_id": statement_id,
        "target_table": target_table,
        "payload": payload,
    }
