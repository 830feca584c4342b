"""Streams that post to the ledger, using journals to make batch processing idempotent."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from bursar.ledger import Change
from bursar.operators.intake import loading
from bursar.operators.posting import awards, edits, payments
from bursar.schema import (
    AWARD_REQUESTS,
    DUE_UPDATES,
    LOAD_LINES,
    PARENT_TABLES,
    PAYMENT_REQUESTS,
)
from bursar.sources.journal import post_idempotently
from bursar.sources.store import Snapshot
from bursar.streaming.feeds import Batch, Stream

HELD_KEYS_TABLE = "load_held_keys"

# Key in the snapshot notes that records, per inbox, each parent table's maximum id when the stream began.
_INITIAL_PARENTS_KEY = "load_stream_parents"


def payment_stream(today: date, corrected: bool = False) -> Stream:
    """Build a stream that posts payment requests in arrival order."""
    handler = partial(
        payments.record_payments,
        today=today,
        corrected=corrected,
        order=payments.BY_ARRIVAL,
    )
    return Stream.journaled(payments.JOURNAL, PAYMENT_REQUESTS, handler)


def award_stream(today: date, corrected: bool = False) -> Stream:
    """Build a stream that evaluates scholarship requests and upserts the approvals."""
    handler = partial(awards.award_scholarships, today=today, corrected=corrected)
    return Stream.journaled(awards.JOURNAL, AWARD_REQUESTS, handler)


def edit_stream(today: date) -> Stream:
    """Build a stream that merges clerks' edits in arrival order and appends an alert when a due becomes Overdue."""
    handler = partial(edits.update_dues, today=today, order=edits.BY_ARRIVAL)
    return Stream.journaled(edits.JOURNAL, DUE_UPDATES, handler)


def load_stream(today: date) -> Stream:
    """Build a stream that treats all raw lines from one inbox as a single load, regardless of batch boundaries.

    The keys of duplicate lines stay reserved across batches. Valid parents are the rows that existed
    before the inbox's first batch and still exist.
    """

    def load_lines(ledger: Snapshot, lines: DataFrame, inbox: str) -> Change:
        max_ids = ledger.notes[_INITIAL_PARENTS_KEY][inbox]
        parents = {
            t.name: ledger[t.name].filter(col(t.id) <= max_ids[t.name])
            for t in PARENT_TABLES
        }
        held_keys = (
            ledger[HELD_KEYS_TABLE].filter(col("inbox") == inbox).select("key")
            if HELD_KEYS_TABLE in ledger
            else None
        )
        classified = loading.classify_lines(
            ledger, lines, parents=parents, held_keys=held_keys
        )
        change_set = loading.store_lines(ledger, classified, today)
        new_held_keys = classified.keys_of_duplicates().withColumn("inbox", lit(inbox))
        return replace(
            change_set, append={**change_set.append, HELD_KEYS_TABLE: new_held_keys}
        )

    def process_batch(ledger: Snapshot, batch: Batch) -> Snapshot:
        max_ids_by_inbox = ledger.notes.get(_INITIAL_PARENTS_KEY, {})
        if batch.inbox not in max_ids_by_inbox:
            max_ids = {
                table.name: ledger.highest_id(table.name) for table in PARENT_TABLES
            }
            ledger = ledger.commit(
                Change(),
                **{_INITIAL_PARENTS_KEY: {**max_ids_by_inbox, batch.inbox: max_ids}},
            )
        return post_idempotently(
            ledger, loading.JOURNAL, batch.rows, partial(load_lines, inbox=batch.inbox)
        )

    return Stream(loading.JOURNAL, LOAD_LINES, process_batch)
