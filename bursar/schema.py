"""Schemas for the ledger's tables and feeds: the types, defaults, keys and constraints all jobs share."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

# Allowed values for each enum column, in report sort order.
PROGRAMS = (
    "BS Data Science",
    "BS Computer Science",
    "BS Software Engineering",
    "BS IT",
)
DEPARTMENTS = (
    "Data Science",
    "Computer Science",
    "Software Engineering",
    "Information Technology",
)
GENDERS = ("Male", "Female")
STUDENT_STATUSES = ("Active", "Graduated", "Suspended", "Dropped")
PAYMENT_METHODS = ("Cash", "Bank Transfer", "Online", "Cheque")
AWARD_TYPES = (
    "Merit",
    "Need-Based",
    "Sports",
    "Hafiz-e-Quran",
    "Disability",
    "Government",
)
APPLICATION_STATUSES = ("Pending", "Approved", "Rejected")
DUE_STATUSES = ("Paid", "Partial", "Unpaid", "Overdue")

MONEY = "decimal(10,2)"
MONEY_TOTAL = "decimal(20,2)"
TIMESTAMP = "timestamp_ntz"


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints.

    ``default`` and the inclusive ``minimum`` and ``maximum`` are strings in the raw input format.
    ``parent`` names the table that a foreign key references. A computed column is the sum of the
    columns in ``adds`` minus those in ``subtracts``.
    """

    name: str
    type: str
    required: bool = False
    default: str | None = None
    max_length: int | None = None
    choices: tuple[str, ...] = ()
    minimum: str | None = None
    maximum: str | None = None
    parent: str | None = None
    adds: tuple[str, ...] = ()
    subtracts: tuple[str, ...] = ()

    @property
    def inputs(self) -> tuple[str, ...]:
        """The source columns of a computed column; empty for a regular column."""
        return self.adds + self.subtracts


@dataclass(frozen=True)
class Table:
    """A table or feed schema. The first column is the id; ``unique`` maps unique key names to columns."""

    name: str
    fields: tuple[Field, ...]
    unique: Mapping[str, tuple[str, ...]] = field(default_factory=dict)

    def __getitem__(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]

    @property
    def id(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{f.name} {f.type}" for f in self.fields)

    @property
    def supplied(self) -> list[Field]:
        """The fields provided by the source: all except the id, computed columns and timestamps."""
        return [f for f in self.fields[1:] if not f.inputs and f.type != TIMESTAMP]

    @property
    def computed(self) -> list[Field]:
        return [f for f in self.fields if f.inputs]

    @property
    def stamps(self) -> list[Field]:
        return [f for f in self.fields if f.type == TIMESTAMP]

    @property
    def foreign_keys(self) -> list[Field]:
        return [f for f in self.fields if f.parent]

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns in schema order and cast them to their declared types."""
        return df.selectExpr(
            *(f"CAST({f.name} AS {f.type}) AS {f.name}" for f in self.fields)
        )


STUDENTS = Table(
    "students",
    (
        Field("student_id", "bigint", required=True),
        Field("reg_no", "string", required=True, max_length=20),
        Field("full_name", "string", required=True, max_length=100),
        Field("email", "string", required=True, max_length=100),
        Field("phone", "string", max_length=15),
        Field("program", "string", required=True, choices=PROGRAMS),
        Field("department", "string", required=True, choices=DEPARTMENTS),
        Field("semester", "tinyint", required=True, minimum="1", maximum="8"),
        Field("gpa", "decimal(3,2)", default="0.00", minimum="0", maximum="4"),
        Field("gender", "string", required=True, choices=GENDERS),
        Field(
            "admission_year", "smallint", required=True, minimum="1901", maximum="2155"
        ),
        Field("status", "string", default="Active", choices=STUDENT_STATUSES),
        Field("created_at", TIMESTAMP),
    ),
    unique={"reg_no": ("reg_no",), "email": ("email",)},
)

FEE_STRUCTURE = Table(
    "fee_structure",
    (
        Field("fee_id", "bigint", required=True),
        Field("program", "string", required=True, choices=PROGRAMS),
        Field("semester", "tinyint", required=True, minimum="1", maximum="8"),
        Field("tuition_fee", MONEY, required=True),
        Field("lab_fee", MONEY, default="0.00"),
        Field("library_fee", MONEY, default="500.00"),
        Field("exam_fee", MONEY, default="1500.00"),
        Field(
            "total_fee",
            MONEY,
            adds=("tuition_fee", "lab_fee", "library_fee", "exam_fee"),
        ),
        Field("academic_year", "string", required=True, max_length=10),
    ),
    unique={"program_semester_year": ("program", "semester", "academic_year")},
)

SCHOLARSHIPS = Table(
    "scholarships",
    (
        Field("scholarship_id", "bigint", required=True),
        Field("scholarship_name", "string", required=True, max_length=100),
        Field("scholarship_type", "string", required=True, choices=AWARD_TYPES),
        Field(
            "coverage_percent",
            "decimal(5,2)",
            required=True,
            minimum="1",
            maximum="100",
        ),
        Field("min_gpa_required", "decimal(3,2)", default="0.00"),
        Field("max_family_income", "decimal(12,2)"),
        Field("description", "string", max_length=300),
        Field("is_active", "boolean", default="true"),
    ),
)

DUES = Table(
    "dues",
    (
        Field("due_id", "bigint", required=True),
        Field("student_id", "bigint", required=True, parent="students"),
        Field("fee_id", "bigint", required=True, parent="fee_structure"),
        Field("total_fee", MONEY, required=True),
        Field("amount_paid", MONEY, default="0.00"),
        Field("balance", MONEY, adds=("total_fee",), subtracts=("amount_paid",)),
        Field("due_date", "date", required=True),
        Field("late_fine", MONEY, default="0.00"),
        Field("status", "string", default="Unpaid", choices=DUE_STATUSES),
        Field("last_updated", TIMESTAMP),
    ),
)

PAYMENTS = Table(
    "payments",
    (
        Field("payment_id", "bigint", required=True),
        Field("student_id", "bigint", required=True, parent="students"),
        Field("fee_id", "bigint", required=True, parent="fee_structure"),
        Field("amount_paid", MONEY, required=True, minimum="0.01"),
        Field("payment_date", "date", required=True),
        Field("payment_method", "string", required=True, choices=PAYMENT_METHODS),
        Field("receipt_no", "string", required=True, max_length=30),
        Field("remarks", "string", max_length=200),
        Field("created_at", TIMESTAMP),
    ),
    unique={"receipt_no": ("receipt_no",)},
)

APPLICATIONS = Table(
    "scholarship_applications",
    (
        Field("application_id", "bigint", required=True),
        Field("student_id", "bigint", required=True, parent="students"),
        Field("scholarship_id", "bigint", required=True, parent="scholarships"),
        Field("applied_date", "date", required=True),
        Field("status", "string", default="Pending", choices=APPLICATION_STATUSES),
        Field("approved_date", "date"),
        Field("awarded_amount", MONEY, default="0.00"),
        Field("reviewed_by", "string", max_length=100),
        Field("remarks", "string", max_length=300),
    ),
    unique={"student_scholarship": ("student_id", "scholarship_id")},
)

LEDGER_TABLES = (STUDENTS, FEE_STRUCTURE, SCHOLARSHIPS, DUES, PAYMENTS, APPLICATIONS)
PARENT_TABLES = (STUDENTS, FEE_STRUCTURE, SCHOLARSHIPS)
CHILD_TABLES = (DUES, PAYMENTS, APPLICATIONS)
TABLES_BY_NAME = {table.name: table for table in LEDGER_TABLES}

# Join key from a payment to its due. It is not guaranteed to be unique in the dues table.
BILL_KEY = ["student_id", "fee_id"]


def _define_feed(name: str, /, **column_types: str) -> Table:
    return Table(
        name,
        tuple(Field(column, data_type) for column, data_type in column_types.items()),
    )


# Feeds are unvalidated input. Ids increase in order of first arrival, and a request may be
# redelivered as an exact duplicate.
PAYMENT_REQUESTS = _define_feed(
    "payment_requests",
    request_id="bigint",
    requested_at=TIMESTAMP,
    student_id="bigint",
    fee_id="bigint",
    amount=MONEY,
    payment_method="string",
    receipt_no="string",
)
AWARD_REQUESTS = _define_feed(
    "award_requests",
    request_id="bigint",
    requested_at=TIMESTAMP,
    student_id="bigint",
    scholarship_id="bigint",
)
STATEMENT_REQUESTS = _define_feed(
    "statement_requests",
    request_id="bigint",
    requested_at=TIMESTAMP,
    student_id="bigint",
)
DELETE_REQUESTS = _define_feed(
    "delete_requests",
    request_id="bigint",
    requested_at=TIMESTAMP,
    student_id="bigint",
    fee_id="bigint",
    scholarship_id="bigint",
)
DUE_UPDATES = _define_feed(
    "due_updates",
    update_id="bigint",
    requested_at=TIMESTAMP,
    due_id="bigint",
    new_total_fee=MONEY,
    new_amount_paid=MONEY,
    new_due_date="date",
    new_late_fine=MONEY,
    new_status="string",
)
LOAD_LINES = _define_feed(
    "load_lines",
    line_id="bigint",
    statement_id="bigint",
    target_table="string",
    payload="string",
)

FEEDS = (
    PAYMENT_REQUESTS,
    AWARD_REQUESTS,
    STATEMENT_REQUESTS,
    DELETE_REQUESTS,
    DUE_UPDATES,
    LOAD_LINES,
)
