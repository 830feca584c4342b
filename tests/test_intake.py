from __future__ import annotations

import json
from collections import Counter, defaultdict
from decimal import Decimal

from bursar import schema
from bursar.operators.intake import jobs, loading
from bursar.sources.tables import open_ledger
from tests import one_by_one
from tests.one_by_one import (
    get_unique_keys,
    parse_json_fields,
    read_line,
    get_stored_ids,
)
from tests.tables import (
    make_application,
    assert_same_rows,
    due,
    fee,
    line,
    payment,
    read_tables,
    make_request,
    collect_rows,
    scheme,
    student,
    collect_values,
    write_tables,
)


def assert_ledger_matches(spark, folder, expected):
    ledger = open_ledger(spark, folder)
    for name, rows in expected.items():
        assert_same_rows(ledger[name], rows)


def test_applies_defaults(spark, source):
    expected = []
    for load_line in read_tables(source)["load_lines"]:
        if (json_fields := parse_json_fields(load_line)) is not None:
            table = schema.TABLES_BY_NAME[load_line["target_table"]]
            defaults = {f.name: f.default for f in table.supplied if f.default}
            column_values = {
                name: (json_fields.get(name, text), name not in json_fields)
                for name, text in defaults.items()
            }
            column_values |= {
                f.name: ("2025-04-15 00:00:00", True) for f in table.stamps
            }
            for name, (text, defaulted) in column_values.items():
                expected.append(
                    {
                        **load_line,
                        "column_name": name,
                        "value_text": text,
                        "defaulted": defaulted,
                    }
                )
    assert_same_rows(jobs.apply_defaults(spark, source), expected)


def test_computes_generated_columns(spark, source):
    expected = [
        {
            **parsed.line,
            "column_name": field.name,
            "computed_value": parsed.values[field.name],
        }
        for parsed in map(read_line, read_tables(source)["load_lines"])
        if parsed.table
        for field in parsed.table.computed
    ]
    assert_same_rows(jobs.generated_columns(spark, source), expected)


def test_reports_column_rule_violations(spark, source):
    expected = [
        {**parsed.line, "column_name": name, "broken_rule": rule}
        for parsed in map(read_line, read_tables(source)["load_lines"])
        for name, rule in parsed.broken.items()
    ]
    assert_same_rows(jobs.check_rows(spark, source), expected)


def test_reports_unique_key_violations(spark, source):
    tables = read_tables(source)
    stored_ids_by_key = defaultdict(list)
    lines_by_key = defaultdict(list)
    for table in schema.LEDGER_TABLES:
        for row in tables[table.name]:
            for key in get_unique_keys(table, row):
                stored_ids_by_key[key].append(row[table.id])
    for parsed in map(read_line, tables["load_lines"]):
        for key in parsed.keys():
            lines_by_key[key].append(parsed.line)
    expected = [
        {
            **load_line,
            "key_name": key[0],
            "stored_id": min(stored_ids_by_key[key], default=None),
            "line_count": len(load_lines),
            "first_line_id": min(other["line_id"] for other in load_lines),
        }
        for key, load_lines in lines_by_key.items()
        if len(load_lines) > 1 or stored_ids_by_key[key]
        for load_line in load_lines
    ]
    assert_same_rows(jobs.check_unique(spark, source), expected)


def test_reports_foreign_key_violations(spark, source):
    tables = read_tables(source)
    stored_ids = get_stored_ids(tables)
    child_rows = [
        ("stored", t, row[t.id], row)
        for t in schema.CHILD_TABLES
        for row in tables[t.name]
    ]
    child_rows += [
        ("load", parsed.table, parsed.line["line_id"], parsed.values)
        for parsed in map(read_line, tables["load_lines"])
        if parsed.table
    ]
    expected = [
        {
            "origin": origin,
            "child_table": table.name,
            "row_key": row_key,
            "column_name": key.name,
            "missing_id": row[key.name],
        }
        for origin, table, row_key, row in child_rows
        for key in table.foreign_keys
        if row[key.name] is not None and row[key.name] not in stored_ids[key.parent]
    ]
    assert_same_rows(jobs.check_references(spark, source), expected)


def test_bulk_insert_matches_sequential_reference_and_is_idempotent(
    spark, source, tmp_path
):
    outcomes, ledger = one_by_one.load(read_tables(source))
    for _ in range(2):
        assert_same_rows(jobs.bulk_insert(spark, source, str(tmp_path)), outcomes)
    quarantined = [row for row in outcomes if row["new_id"] is None]
    assert_ledger_matches(
        spark, str(tmp_path), {**ledger, loading.QUARANTINE_TABLE: quarantined}
    )


def test_atomic_insert_rejects_whole_statement_on_invalid_line(spark, source, tmp_path):
    outcomes, ledger = one_by_one.load(read_tables(source), atomic=True)
    outcomes_by_statement = defaultdict(list)
    for row in outcomes:
        outcomes_by_statement[row["statement_id"]].append(row)
    expected = []
    for statement_id, rows in outcomes_by_statement.items():
        failed_rows = [row for row in rows if row["outcome"] != "INSERTED"]
        expected.append(
            {
                "statement_id": statement_id,
                "line_count": len(rows),
                "bad_lines": len(failed_rows),
                "is_committed": not failed_rows,
                "rows_stored": 0 if failed_rows else len(rows),
                "first_bad_line_id": failed_rows[0]["line_id"] if failed_rows else None,
                "first_error": failed_rows[0]["outcome"] if failed_rows else None,
            }
        )
    assert_same_rows(jobs.bulk_insert_atomic(spark, source, str(tmp_path)), expected)
    quarantined = [row for row in outcomes if row["new_id"] is None]
    assert_ledger_matches(
        spark, str(tmp_path), {**ledger, loading.QUARANTINE_TABLE: quarantined}
    )


def test_enrol_students_matches_sequential_reference(spark, source):
    _, ledger = one_by_one.load(read_tables(source))
    expected = [{"line_id": None, **row} for row in ledger["students"]]
    assert_same_rows(jobs.enrol_students(spark, source), expected)


def test_column_rule_boundary_values(spark, tmp_path):
    valid_student = {
        **student(1),
        "created_at": "ignored",
        "student_id": "ignored",
        "nickname": "ignored",
    }
    cases = [
        ("semester", "08", None),
        ("semester", 9, "range"),
        ("semester", 128, "type"),
        ("semester", "1.0", "type"),
        ("gpa", "4.004", None),
        ("gpa", "4.005", "range"),
        ("gpa", "-0.004", None),
        ("gpa", "9.995", "type"),
        ("gpa", None, None),
        ("gpa", "", "type"),
        ("admission_year", 1900, "range"),
        ("admission_year", 2155, None),
        ("reg_no", "🎓" * 20, None),
        ("reg_no", "x" * 21, "length"),
        ("reg_no", "", None),
        ("reg_no", None, "not_null"),
        ("gender", "FÉMALE", None),
        ("gender", "Female ", "enum"),
    ]
    lines = [
        line(n, "students", json.dumps({**valid_student, column: value}))
        for n, (column, value, _) in enumerate(cases)
    ]
    violations_df = jobs.check_rows(spark, write_tables(tmp_path, load_lines=lines))
    assert collect_values(violations_df, "line_id", "column_name", "broken_rule") == [
        (n, column, rule) for n, (column, _, rule) in enumerate(cases) if rule
    ]


def test_unquoted_json_numbers_parse_without_precision_loss(spark, tmp_path):
    payloads = [
        '{"total_fee": 12345678.90, "amount_paid": 0.005}',
        '{"note": "a\\": 1.50", "total_fee": 1.004999999999999999999}',
        '{"total_fee": 1e2}',
    ]
    source = write_tables(
        tmp_path, load_lines=[line(n, "dues", p) for n, p in enumerate(payloads)]
    )
    computed_values = collect_values(
        jobs.generated_columns(spark, source), "computed_value"
    )
    assert computed_values == [Decimal("12345678.89"), Decimal("1.00"), None]


def test_ledger_build_reports_rule_violations_and_overwrites_on_rerun(spark, tmp_path):
    source = write_tables(
        tmp_path / "export",
        students=[
            student(1),
            student(2, reg_no="r-1", semester=9),
            student(3, gender="Other"),
        ],
        fee_structure=[fee(1)],
        dues=[due(1, balance=5), due(4, fee_id=2)],
    )
    target = str(tmp_path / "ledger")
    for _ in range(2):
        jobs.ledger_build(spark, source, target)

    ledger = open_ledger(spark, target)
    assert collect_values(ledger["dues"], "balance") == [1000, 1000]
    assert Counter(
        tuple(row.values()) for row in collect_rows(ledger[jobs.RULE_VIOLATIONS_TABLE])
    ) == Counter(
        [
            ("students", 2, "reg_no", "unique"),
            ("students", 2, "semester", "range"),
            ("students", 3, "gender", "enum"),
            ("dues", 4, "student_id", "parent"),
            ("dues", 4, "fee_id", "parent"),
        ]
    )


def test_delete_cascades_from_students_and_keeps_referenced_rows(spark, tmp_path):
    source = write_tables(
        tmp_path,
        students=[student(1), student(2)],
        fee_structure=[fee(1), fee(2)],
        scholarships=[scheme(1), scheme(2)],
        dues=[due(1), due(2, fee_id=2), due(9, fee_id=2)],
        payments=[payment(1), payment(2, student_id=2, fee_id=2)],
        scholarship_applications=[
            make_application(1),
            make_application(2, student_id=2, scholarship_id=2),
        ],
        delete_requests=[
            make_request(1, fee_id=1, scholarship_id=1),
            make_request(2, student_id=1),
            make_request(3, student_id=9, fee_id=2, scholarship_id=2),
        ],
    )
    jobs.delete_rows(spark, source, source)

    ledger = open_ledger(spark, source)
    for table in schema.LEDGER_TABLES:
        assert ledger[table.name].columns == table.columns
        assert collect_values(ledger[table.name], table.id) == (
            [2, 9] if table is schema.DUES else [2]
        )
