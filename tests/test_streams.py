"""Tests for streams that have no reference SQL query, and for restart behaviour of all streams."""

from __future__ import annotations

import shutil
from collections import defaultdict
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from bursar.operators.posting import awards, payments
from bursar.sources.store import Snapshot, open_store
from bursar.sources.tables import open_for_update, open_ledger
from bursar.streaming import daily_totals, jobs, posting, sessions
from bursar.streaming.feeds import start_stream
from tests import one_by_one
from tests.duck import run_statement
from tests.tables import (
    TODAY,
    assert_same_rows,
    due,
    make_payment_request,
    payment,
    read_tables,
    make_request,
    scheme,
    student,
    collect_values,
    write_tables,
)


def expected_payments(source: str) -> list[dict]:
    return one_by_one.post_payments(read_tables(source), order=["request_id"]).outcomes


def expected_alerts(source: str) -> list[dict]:
    return one_by_one.apply_edits(read_tables(source), order=["update_id"]).added


def expected_loads(source: str) -> list[dict]:
    groups = defaultdict(list)
    for row in one_by_one.load(read_tables(source))[0]:
        groups[
            "*" if row["outcome"] == "MALFORMED" else row["target_table"],
            row["outcome"],
        ].append(row)
    return [
        {
            "target_table": table,
            "outcome": outcome,
            "line_count": len(rows),
            "first_line_id": rows[0]["line_id"],
            "last_line_id": rows[-1]["line_id"],
            "min_new_id": rows[0]["new_id"],
            "max_new_id": rows[-1]["new_id"],
        }
        for (table, outcome), rows in groups.items()
    ]


REFERENCE_IMPLEMENTATIONS = {
    "payment_stream": expected_payments,
    "overdue_alert_stream": expected_alerts,
    "load_stream": expected_loads,
}


@pytest.mark.parametrize("name", REFERENCE_IMPLEMENTATIONS)
@pytest.mark.parametrize("source", ["sample", "empty"], indirect=True)
def test_stream_matches_sequential_reference(spark, source, name):
    assert_same_rows(
        getattr(jobs, name)(spark, source), REFERENCE_IMPLEMENTATIONS[name](source)
    )


@pytest.mark.parametrize(
    "name",
    [
        *REFERENCE_IMPLEMENTATIONS,
        "award_stream",
        "collections_stream",
        "payment_session_stream",
    ],
)
def test_batch_replayed_after_failure_is_applied_exactly_once(
    spark, awkward, tmp_path, monkeypatch, name
):
    job = getattr(jobs, name)
    target = str(tmp_path)
    original_commit = Snapshot.commit

    def commit_then_fail(*args, **kwargs):
        original_commit(*args, **kwargs)
        raise RuntimeError("stopped before the stream recorded its batch")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Snapshot, "commit", commit_then_fail)
        job(spark, awkward, target, batches=4)

    expected = (
        REFERENCE_IMPLEMENTATIONS[name](awkward)
        if name in REFERENCE_IMPLEMENTATIONS
        else run_statement(awkward, name)
    )
    assert_same_rows(job(spark, awkward, target, batches=2), expected)
    version = open_ledger(spark, target).version
    assert_same_rows(job(spark, awkward, target), expected)
    assert open_ledger(spark, target).version == version


@pytest.mark.parametrize(
    ("name", "counted"),
    [
        ("collections_stream", "payment_count"),
        ("award_stream", "requests_approved"),
        ("payment_session_stream", "request_count"),
    ],
)
def test_resumed_stream_processes_late_row_with_lower_id(
    spark, tmp_path, name, counted
):
    for ids in ([1, 5], [1, 3, 5, 6]):
        source = write_tables(
            tmp_path / str(len(ids)),
            students=[student(1)],
            scholarships=[scheme(1)],
            payments=[payment(n) for n in ids],
            payment_requests=[make_payment_request(n, 10) for n in ids],
            award_requests=[
                make_request(n, student_id=1, scholarship_id=1) for n in ids
            ],
        )
        result_df = getattr(jobs, name)(
            spark, source, str(tmp_path / "target"), batches=1
        )
        assert collect_values(result_df, counted) == [len(ids)]


@pytest.mark.parametrize(
    "name", ["collections_stream", "award_stream", "payment_session_stream"]
)
def test_out_of_order_and_redelivered_rows_give_same_result(
    spark, awkward, tmp_path, name
):
    store = open_for_update(spark, awkward, str(tmp_path / "target"))
    stream, get_result = {
        "collections_stream": (
            daily_totals.totals_stream(store["students"]),
            lambda s: s[daily_totals.TOTALS_TABLE],
        ),
        "award_stream": (
            posting.award_stream(TODAY),
            lambda s: awards.summarize_schemes(s, s[awards.JOURNAL]),
        ),
        "payment_session_stream": (
            sessions.session_stream(),
            lambda s: s[sessions.SESSIONS_TABLE],
        ),
    }[name]
    rows = 2 * read_tables(awkward)[stream.feed.name]
    Random(0).shuffle(rows)
    for n in range(3):
        write_tables(tmp_path / f"sent-{n}", **{stream.feed.name: rows[n::3]})
        start_stream(
            store, stream, f"{tmp_path}/sent-*/{stream.feed.name}.parquet"
        ).awaitTermination()
    assert_same_rows(get_result(store.latest()), run_statement(awkward, name))


def test_live_stream_deduplicates_redelivered_request(spark, tmp_path):
    source = write_tables(tmp_path / "ledger", dues=[due(1)])
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    ledger = open_for_update(spark, source, source)
    query = start_stream(
        ledger, posting.payment_stream(TODAY), str(input_dir), every="1 second"
    )
    batches = [
        [make_payment_request(1, 300)],
        [
            make_payment_request(1, 300),
            make_payment_request(2, 1, receipt_no="n-1"),
            make_payment_request(3, 700),
        ],
    ]
    try:
        for n, requests in enumerate(batches):
            staging_dir = write_tables(
                tmp_path / f"sent-{n}", payment_requests=requests
            )
            shutil.move(
                f"{staging_dir}/payment_requests.parquet", input_dir / f"{n}.parquet"
            )
            query.processAllAvailable()
    finally:
        query.stop()

    outcomes = collect_values(
        ledger.latest()[payments.JOURNAL], "outcome", "balance_after"
    )
    assert outcomes == [("OK", 700), ("DUPLICATE_RECEIPT", 700), ("OK", 0)]


def test_two_streams_on_same_feed_can_share_ledger_directory(spark, tmp_path):
    source = write_tables(
        tmp_path, dues=[due(1)], payment_requests=[make_payment_request(1, 10)]
    )
    sessions_df = jobs.payment_session_stream(spark, source, source)
    outcomes_df = jobs.payment_stream(spark, source, source)
    assert (
        collect_values(sessions_df, "request_count"),
        collect_values(outcomes_df, "outcome"),
    ) == ([1], ["OK"])


def test_live_stream_resumes_from_backfill(spark, tmp_path):
    source = write_tables(
        tmp_path / "ledger", students=[student(1)], payments=[payment(1), payment(2)]
    )
    target = str(tmp_path / "totals")
    input_dir = tmp_path / "inbox"
    jobs.collections_stream(spark, source, target, batches=2)

    input_dir.mkdir()
    shutil.move(
        f"{write_tables(tmp_path / 'sent', payments=[payment(3)])}/payments.parquet",
        input_dir,
    )
    stream = daily_totals.totals_stream(open_ledger(spark, source)["students"])
    start_stream(open_store(spark, target), stream, str(input_dir)).awaitTermination()
    assert collect_values(
        open_store(spark, target)[daily_totals.TOTALS_TABLE], "payment_count"
    ) == [3]


def test_late_request_merges_two_sessions(spark, tmp_path):
    minutes = [0, 60, 91, 30]
    requests = [
        {**make_payment_request(minute, 10), "request_id": n}
        for n, minute in enumerate(minutes)
    ]
    source = write_tables(tmp_path, payment_requests=requests)
    sessions_df = jobs.payment_session_stream(spark, source, batches=2).drop(
        "student_id"
    )
    assert collect_values(sessions_df, "request_count", "requested_amount") == [
        (3, 30),
        (1, 10),
    ]
