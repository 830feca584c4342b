"""Process a feed in micro-batches, either live or replayed from a stored table."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from bursar.plans.frames import run_concurrently, anti_join
from bursar.plans.workspace import NO_SUCCESS_MARKER_OPTIONS, materialize, scratch_scope
from bursar.schema import Table
from bursar.sources.files import Location
from bursar.sources.journal import RequestHandler, post_idempotently
from bursar.sources.store import Snapshot

REPLAY_BATCHES = 3

_DELIVERY_PREFIX = "delivery_"


@dataclass(frozen=True)
class Batch:
    """The rows of a micro-batch and the inbox they were read from."""

    rows: DataFrame
    inbox: str


@dataclass(frozen=True)
class Stream:
    """A feed and its processing step. ``name`` separates its checkpoints from other streams' in a store.

    ``step`` takes the latest snapshot and a batch, and commits the batch's changes. Spark reprocesses
    a batch if the query stopped before checkpointing it, so the step must be idempotent.
    """

    name: str
    feed: Table
    step: Callable[[Snapshot, Batch], Snapshot]

    @classmethod
    def journaled(cls, journal: str, feed: Table, handler: RequestHandler) -> Stream:
        """Build a stream that uses a journal table to process each request exactly once."""
        return cls(
            journal,
            feed,
            lambda store, batch: post_idempotently(store, journal, batch.rows, handler),
        )


def start_stream(
    store: Snapshot, stream: Stream, inbox: str, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query over the Parquet files that arrive in ``inbox``.

    With a trigger interval in ``every``, such as ``"5 minutes"``, the query runs until stopped;
    otherwise it terminates after processing the available data. Each inbox has its own checkpoint
    under the store root, from which the next run resumes.
    """
    spark = store.spark
    inbox = Location(spark, inbox).uri()
    checkpoint_path = f"{store.root}/_streams/{stream.name}/{uuid.uuid5(uuid.NAMESPACE_URL, inbox).hex}"

    def process_batch(rows: DataFrame, _batch_id: int) -> None:
        with scratch_scope(spark):
            stream.step(store.latest(), Batch(materialize(rows, reader=spark), inbox))

    return (
        spark.readStream.schema(stream.feed.ddl)
        .parquet(inbox)
        .writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint_path)
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .start()
    )


def replay(
    store: Snapshot, stream: Stream, rows: DataFrame, num_batches: int = REPLAY_BATCHES
) -> Snapshot:
    """Replay stored rows through a stream in id order and return the resulting snapshot.

    This backfills a stream from historical data. Each batch is an id range, written to an inbox by
    all executors and consumed before the next becomes visible. A rerun sends every row whose id is
    not yet in the inbox, even if that id is lower than those already delivered.
    """
    inbox = f"{store.root}/inbox/{stream.name}"
    delivery_glob = f"{inbox}/{_DELIVERY_PREFIX}*"
    row_id = col(stream.feed.id)

    num_delivered = sum(
        name.startswith(_DELIVERY_PREFIX)
        for name in Location(store.spark, inbox).names()
    )
    with scratch_scope(store.spark):
        if num_delivered:
            start_stream(store, stream, delivery_glob).awaitTermination()
            delivered_df = store.spark.read.schema(stream.feed.ddl).parquet(
                delivery_glob
            )
            rows = materialize(anti_join(rows, delivered_df, stream.feed.id))
            if rows.isEmpty():
                return store.latest()
        writes = {}
        for batch_number, last_id in enumerate(
            _compute_batch_boundaries(rows, row_id, num_batches), num_delivered
        ):
            writes[f"{_DELIVERY_PREFIX}{batch_number:08d}"] = partial(
                _stage_batch, rows.filter(row_id <= last_id), inbox
            )
            rows = rows.filter(row_id > last_id)
        for name, staging_dir in run_concurrently(store.spark, writes).items():
            staging_dir.rename(name)
            start_stream(store, stream, delivery_glob).awaitTermination()
    return store.latest()


def _compute_batch_boundaries(
    rows: DataFrame, row_id: Column, num_batches: int
) -> list[int]:
    """Return the inclusive upper id bounds of roughly equal batches. Empty input yields one empty batch."""
    fractions = [i / num_batches for i in range(1, num_batches + 1)]
    quantiles, max_id = rows.agg(
        percentile_approx(row_id, fractions), F.max(row_id)
    ).first()
    return (
        [0]
        if max_id is None
        else sorted({*(min(bound, max_id) for bound in quantiles[:-1]), max_id})
    )


def _stage_batch(rows: DataFrame, inbox: str) -> Location:
    """Write a batch to a staging directory that the stream ignores until it is renamed."""
    staging_path = f"{inbox}/writing-{uuid.uuid4().hex}"
    rows.write.options(**NO_SUCCESS_MARKER_OPTIONS).parquet(staging_path)
    return Location(rows.sparkSession, staging_path)
