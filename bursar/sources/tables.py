"""Open ledgers and feeds with their declared schemas."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from bursar.plans.workspace import new_shared_path
from bursar.schema import LEDGER_TABLES, Table
from bursar.sources.store import Snapshot, StoredTable, open_store

log = logging.getLogger(__name__)


def open_ledger(spark: SparkSession, source: str) -> Snapshot:
    """Open the latest ledger in ``source``, falling back to ``<table>.parquet`` for unpublished tables."""
    snapshot = open_store(spark, source)
    fallback_tables = {
        t.name: StoredTable(t.ddl, (f"{t.name}.parquet",)) for t in LEDGER_TABLES
    }
    return replace(snapshot, tables={**fallback_tables, **snapshot.tables})


def open_for_update(spark: SparkSession, source: str, target: str | None) -> Snapshot:
    """Open the ledger in ``target`` for writing, initialized from the ledger in ``source``.

    Pass the same path for both to update a ledger in place. Without a target the job is a dry
    run that writes its ledger to a new path in the shared directory.
    """
    ledger = open_ledger(spark, source).continued_at(
        target or new_shared_path(spark, "ledger")
    )
    log.info("updating version %d of %s", ledger.version, ledger.root)
    return ledger


def empty_ledger(spark: SparkSession, target: str | None) -> Snapshot:
    """Return a ledger of six empty, typed tables that replaces the contents of ``target`` on commit."""
    tables = {table.name: StoredTable(table.ddl) for table in LEDGER_TABLES}
    return replace(open_store(spark, target), tables=tables, notes={})


def read_feed(spark: SparkSession, directory: str, feed: Table) -> DataFrame:
    """Read ``<directory>/<feed>.parquet`` without deduplicating redelivered rows."""
    return spark.read.schema(feed.ddl).parquet(f"{directory}/{feed.name}.parquet")
