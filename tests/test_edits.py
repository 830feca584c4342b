from __future__ import annotations

from datetime import timedelta
from random import Random

from bursar.operators.posting import edits, jobs
from bursar.operators.posting.overflow import find_overflowing_edits
from bursar.plans.running import OrderedGroups
from bursar.schema import DUE_UPDATES
from bursar.sources.tables import open_ledger, read_feed
from tests.one_by_one import apply_edits
from tests.tables import (
    EARLIER,
    NOW,
    TODAY,
    assert_same_rows,
    due,
    read_tables,
    make_request,
    collect_values,
    write_tables,
)


def test_update_dues_matches_sequential_reference_and_is_idempotent(
    spark, source, tmp_path
):
    expected = apply_edits(read_tables(source))
    target = str(tmp_path)
    for _ in range(2):
        assert_same_rows(jobs.update_dues(spark, source, target), expected.dues)

    ledger = open_ledger(spark, target)
    assert ledger.version == 1
    assert_same_rows(ledger[edits.REJECTED_EDITS_TABLE], expected.outcomes)
    assert_same_rows(ledger[edits.ALERTS_TABLE], expected.added)


def test_late_fine_on_transition_to_overdue(spark, tmp_path):
    overdue_update = {
        "new_status": "overdue",
        "new_late_fine": 5,
        "new_due_date": TODAY - timedelta(99),
    }
    source = write_tables(
        tmp_path,
        dues=[
            due(1),
            due(2, late_fine=1500),
            due(3, late_fine=None),
            due(4, status=None),
            due(5, status="Overdue"),
            due(6),
        ],
        due_updates=[make_request(n, due_id=n, **overdue_update) for n in range(1, 6)]
        + [make_request(6, due_id=6, new_status="Unpaid", new_total_fee=1000)],
    )
    assert collect_values(
        jobs.update_dues(spark, source), "late_fine", "last_updated"
    ) == [
        (1000, NOW),
        (1500, NOW),
        (None, NOW),
        (5, NOW),
        (5, NOW),
        (0, EARLIER),
    ]


def test_detects_overflows_across_chunks(spark, tmp_path):
    rng = Random(3)
    amounts = [None, None, None, 0, 70_000_000, -70_000_000]
    source = write_tables(
        tmp_path,
        dues=[due(1), due(2, amount_paid=None)],
        due_updates=[
            make_request(
                n,
                due_id=rng.choice([1, 1, 2]),
                new_total_fee=rng.choice(amounts),
                new_amount_paid=rng.choice(amounts),
            )
            for n in range(200)
        ],
    )
    edits_df = read_feed(spark, source, DUE_UPDATES).join(
        open_ledger(spark, source)["dues"], "due_id"
    )
    edits_by_due = OrderedGroups(edits_df, ["due_id"], edits.BY_REQUEST_TIME)

    expected = apply_edits(read_tables(source)).outcomes
    assert len(expected) > 10
    assert_same_rows(
        find_overflowing_edits(edits_df, edits_by_due, chunk_size=4), expected
    )
