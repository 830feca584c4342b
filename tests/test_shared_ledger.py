"""Tests for multiple jobs, and repeated runs of one job, sharing the same stored ledger."""

from __future__ import annotations

import json

from bursar.operators.intake import jobs as intake
from bursar.operators.intake import loading
from bursar.operators.posting import jobs as posting
from bursar.operators.reporting import jobs as reporting
from bursar.sources.tables import open_ledger
from bursar.streaming.feeds import start_stream
from bursar.streaming.posting import load_stream
from tests.one_by_one import normalize_text
from tests.tables import (
    TODAY,
    due,
    fee,
    line,
    make_payment_request,
    payment,
    make_request,
    scheme,
    student,
    collect_values,
    write_tables,
)


def make_load_line(line_id: int, table: str, row: dict, statement_id: int = 1) -> dict:
    return line(line_id, table, json.dumps(row, default=str), statement_id)


def test_atomic_insert_accounts_for_lines_processed_by_another_job(spark, tmp_path):
    lines = [
        make_load_line(1, "students", student(5, semester=99), 1),
        make_load_line(2, "dues", due(1), 1),
        make_load_line(3, "students", student(6), 2),
        make_load_line(4, "dues", due(1), 2),
        make_load_line(5, "dues", due(1, total_fee=7), 3),
    ]
    source = write_tables(
        tmp_path, students=[student(1)], fee_structure=[fee(1)], load_lines=lines
    )
    intake.enrol_students(spark, source, source)
    statements_df = intake.bulk_insert_atomic(spark, source, source)

    assert collect_values(
        statements_df, "is_committed", "rows_stored", "first_error"
    ) == [
        (False, 0, "INVALID"),
        (False, 1, "PARTLY_STORED"),
        (True, 1, None),
    ]
    assert collect_values(open_ledger(spark, source)["dues"], "total_fee") == [7]


def test_streamed_line_requires_parent_to_exist_at_stream_start_and_at_insert(
    spark, tmp_path
):
    source = write_tables(
        tmp_path / "ledger",
        students=[student(1), student(2), student(3)],
        fee_structure=[fee(1)],
        delete_requests=[make_request(1, student_id=2)],
    )

    def run_stream(input_dir: str, *lines: dict) -> None:
        write_tables(tmp_path / input_dir / str(lines[0]["line_id"]), load_lines=lines)
        input_glob = f"{tmp_path}/{input_dir}/*/load_lines.parquet"
        start_stream(
            open_ledger(spark, source), load_stream(TODAY), input_glob
        ).awaitTermination()

    run_stream("first", make_load_line(1, "students", student(4)))
    intake.delete_rows(spark, source, source)
    run_stream(
        "first",
        make_load_line(2, "dues", due(2)),
        make_load_line(3, "dues", due(4)),
        make_load_line(4, "dues", due(3)),
    )
    run_stream("second", make_load_line(5, "dues", due(4)))

    ledger = open_ledger(spark, source)
    assert collect_values(ledger[loading.JOURNAL], "outcome") == [
        "INSERTED",
        "ORPHAN",
        "ORPHAN",
        "INSERTED",
        "INSERTED",
    ]
    assert collect_values(ledger["dues"], "due_id", "student_id") == [(1, 3), (2, 4)]


def test_delete_rewrites_only_affected_tables_and_persists_outcomes(spark, tmp_path):
    requests = [
        make_request(1, student_id=2),
        make_request(2, fee_id=1),
        make_request(3, scholarship_id=9),
    ]
    tables = {
        "students": [student(1), student(2)],
        "fee_structure": [fee(1)],
        "scholarships": [scheme(1)],
    }
    source = write_tables(
        tmp_path / "a",
        **tables,
        dues=[due(1), due(2)],
        payments=[payment(1)],
        delete_requests=requests,
    )
    redelivery_path = write_tables(
        tmp_path / "b", delete_requests=[*requests, make_request(4, student_id=2)]
    )
    before = open_ledger(spark, source)

    for feeds_path in (source, source, redelivery_path):
        outcomes_df = intake.delete_rows(spark, source, source, feeds_path)
        assert collect_values(outcomes_df, "outcome", "due_rows") == [
            ("BLOCKED", 1),
            ("NOT_FOUND", 0),
            ("DELETED", 1),
        ]
    after = open_ledger(spark, source)
    rewritten_tables = {
        name for name in before if after[name].inputFiles() != before[name].inputFiles()
    }
    assert rewritten_tables == {"students", "dues"}
    assert after.version == 2
    assert len(list((tmp_path / "a" / "dues").iterdir())) == 1


def test_status_sync_can_be_limited_to_new_payments(spark, tmp_path):
    dues = [due(n, amount_paid=100, status="Overdue") for n in (1, 2)]
    source = write_tables(
        tmp_path, dues=dues, payments=[payment(1), payment(2, student_id=2)]
    )
    assert collect_values(
        posting.sync_due_status(spark, source, source, after_payment_id=1), "due_id"
    ) == [2]
    assert collect_values(open_ledger(spark, source)["dues"], "status") == [
        "Overdue",
        "Partial",
    ]


def test_payment_history_includes_newly_posted_payment(spark, tmp_path):
    existing_payments = [payment(1), payment(2, student_id=2)]
    source = write_tables(
        tmp_path,
        dues=[due(1)],
        payments=existing_payments,
        payment_requests=[make_payment_request(1, 5)],
    )
    posting.record_payments(spark, source, source)
    history_df = reporting.student_payment_history(spark, source, student_ids=[1])
    assert collect_values(history_df, "payment_id", "line_no") == [(1, 2), (3, 1)]


def test_unique_keys_ignore_accents_but_not_spaces(spark, tmp_path):
    pairs = [
        ("Łukasz", "lukasz"),
        ("Søren", "soren"),
        ("Đ1", "d1"),
        ("كَتَبَ", "كتب"),
        ("آ", "آ"),
        ("a b", "ab"),
    ]
    source = write_tables(
        tmp_path,
        students=[student(1)],
        fee_structure=[fee(1)],
        dues=[due(1)],
        payments=[payment(n, receipt_no=old) for n, (old, _) in enumerate(pairs)],
        load_lines=[
            make_load_line(n, "payments", payment(0, receipt_no=new))
            for n, (_, new) in enumerate(pairs)
        ],
        payment_requests=[
            make_payment_request(n, 1, receipt_no=new)
            for n, (_, new) in enumerate(pairs)
        ],
    )
    assert [normalize_text(old) == normalize_text(new) for old, new in pairs] == [
        True
    ] * 5 + [False]
    assert collect_values(intake.check_unique(spark, source), "stored_id") == [
        0,
        1,
        2,
        3,
        4,
    ]
    assert collect_values(intake.bulk_insert(spark, source), "outcome") == [
        "DUPLICATE"
    ] * 5 + ["INSERTED"]
    assert collect_values(posting.record_payments(spark, source), "outcome") == [
        "DUPLICATE_RECEIPT"
    ] * 5 + ["OK"]
