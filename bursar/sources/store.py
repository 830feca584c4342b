"""A versioned Parquet store with atomic multi-table commits.

Parquet files are immutable, and a payment must never be visible without its effect on the due.
Jobs therefore write to new directories, then add a small manifest that lists the directories of
every table. Readers use the latest manifest, and nothing is ever overwritten::

    <root>/<table>/<unique name>/part-*.parquet
    <root>/_versions/00000001.json

To avoid rewriting a large table for a small batch, upserted rows are stored in one extra directory,
the table's patch, and merged on read until ``compact_ledger`` compacts them into the table.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bursar.ledger import Change, highest_id, narrowed
from bursar.plans.frames import run_concurrently
from bursar.plans.workspace import (
    NO_SUCCESS_MARKER_OPTIONS,
    materialize,
    new_shared_path,
)
from bursar.sources.files import Location

_VERSIONS_DIR = "_versions"


class ConcurrentChangeError(RuntimeError):
    """Another job published this version first. Nothing was changed, so the job is safe to retry."""


@dataclass(frozen=True)
class StoredTable:
    """A table's schema and data directories, given as full URIs or paths relative to the store root.

    ``highest`` caches the maximum id, if a job has requested it since the table was last replaced.
    """

    ddl: str
    folders: Sequence[str] = ()
    patch: str | None = None
    highest: int | None = None


@dataclass(frozen=True, eq=False)
class Snapshot(Mapping[str, DataFrame]):
    """An immutable version of the tables under ``root``, keyed by table name.

    ``notes`` holds job metadata that is committed with the data, such as the last batch posted.
    """

    spark: SparkSession
    root: str
    tables: Mapping[str, StoredTable] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)
    version: int = 0
    history: str = _VERSIONS_DIR
    _highest_found: dict[str, int | None] = field(
        default_factory=dict, init=False, repr=False
    )

    def __getitem__(self, name: str) -> DataFrame:
        return self.narrowed(name, lambda df: df)

    def __contains__(self, name: object) -> bool:
        return name in self.tables

    def __iter__(self) -> Iterator[str]:
        return iter(self.tables)

    def __len__(self) -> int:
        return len(self.tables)

    def narrowed(
        self, name: str, filter_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Read the table with ``filter_fn`` pushed down, so rows are filtered before the patch is merged."""
        table = self.tables[name]
        base_df = filter_fn(self._read(table.ddl, *table.folders))
        if table.patch is None:
            return base_df
        patch_df = self._read(table.ddl, table.patch)
        key = patch_df.columns[0]
        return base_df.join(patch_df.select(key), key, "left_anti").unionByName(
            filter_fn(patch_df)
        )

    def highest_id(self, name: str) -> int:
        """Return the table's maximum id, or 0. It is computed once, then updated incrementally on commit."""
        if self.tables[name].highest is None and name not in self._highest_found:
            self._highest_found[name] = _get_max_id(self[name])
        return self._known(name).highest or 0

    def at(self, version: int) -> Snapshot:
        """Return the snapshot as of ``version``."""
        manifest = json.loads(self._listing(version).read_text())
        tables = {
            name: StoredTable(**table) for name, table in manifest["tables"].items()
        }
        return replace(self, tables=tables, notes=manifest["notes"], version=version)

    def latest(self) -> Snapshot:
        """Return the latest snapshot, or this one if nothing newer has been published."""
        filenames = Location(self.spark, f"{self.root}/{self.history}").names()
        latest_version = max(
            (int(f.removesuffix(".json")) for f in filenames if f.endswith(".json")),
            default=0,
        )
        return self.at(latest_version) if latest_version > self.version else self

    def continued_at(self, root: str) -> Snapshot:
        """Return the latest snapshot under another root, inheriting any tables it lacks from this one.

        This is a shallow clone: no data is copied, and unchanged tables are still read from here.
        """
        tables = {
            name: replace(
                t,
                folders=[*map(self._uri, t.folders)],
                patch=t.patch and self._uri(t.patch),
            )
            for name, t in self.tables.items()
        }
        target = open_store(self.spark, root)
        return replace(target, tables={**tables, **target.tables})

    def draft(self, name: str | None = None) -> Snapshot:
        """Branch from this snapshot so that commits are hidden from readers. A named draft can be resumed."""
        history = f"_drafts/{name or uuid.uuid4().hex}-from-{self.version}"
        return replace(self, history=history, version=0, notes={}).latest()

    def commit(self, change_set: Change, **notes: Any) -> Snapshot:
        """Write the change set and publish it as the next version."""
        writes = {
            **{
                name: partial(self._replaced, name, df)
                for name, df in change_set.replace.items()
            },
            **{
                name: partial(self._appended, name, df)
                for name, df in change_set.append.items()
            },
            **{
                name: partial(self._upserted, name, df)
                for name, df in change_set.upsert.items()
            },
        }
        current_tables = {name: self._known(name) for name in self.tables}
        return self.publish(
            {**current_tables, **run_concurrently(self.spark, writes)}, **notes
        )

    def publish(self, tables: Mapping[str, StoredTable], **notes: Any) -> Snapshot:
        """Publish already written tables, such as those of a draft, as the next version."""
        next_snapshot = replace(
            self, tables=tables, notes={**self.notes, **notes}, version=self.version + 1
        )
        manifest = {
            "tables": {name: asdict(table) for name, table in tables.items()},
            "notes": next_snapshot.notes,
        }
        try:
            self._listing(next_snapshot.version).create_text(
                json.dumps(manifest, indent=1)
            )
        except FileExistsError as exc:
            raise ConcurrentChangeError(f"{exc} was published by another job") from exc
        return next_snapshot

    def _replaced(self, name: str, df: DataFrame) -> StoredTable:
        return StoredTable(_to_ddl(df), [self._write(name, df)])

    def _appended(self, name: str, df: DataFrame) -> StoredTable:
        table, path = self._added(name, df)
        return replace(table, folders=[*table.folders, path]) if path else table

    def _upserted(self, name: str, df: DataFrame) -> StoredTable:
        table = self._table_for(name, df)
        if table.patch is not None:
            df = _upsert(self._read(table.ddl, table.patch), df)
        table, path = self._added(name, df)
        return replace(table, patch=path)

    def _added(self, name: str, df: DataFrame) -> tuple[StoredTable, str | None]:
        """Write ``df``; return the table with its updated maximum id, and the path (None if ``df`` is empty)."""
        table = self._table_for(name, df)
        path = self._write(name, df)
        written_df = self._read(table.ddl, path)
        if (
            table.highest is not None
            and (max_id := _get_max_id(written_df)) is not None
        ):
            return replace(table, highest=max(table.highest, max_id)), path
        if written_df.isEmpty():
            Location(self.spark, self._uri(path)).remove()
            return table, None
        return table, path

    def _known(self, name: str) -> StoredTable:
        table = self.tables[name]
        return replace(table, highest=self._highest_found.get(name, table.highest))

    def _table_for(self, name: str, df: DataFrame) -> StoredTable:
        table = self._known(name) if name in self else StoredTable(_to_ddl(df))
        if table.ddl != _to_ddl(df):
            raise ValueError(
                f"cannot add rows of ({_to_ddl(df)}) to {name} ({table.ddl})"
            )
        return table

    def _read(self, ddl: str, *paths: str) -> DataFrame:
        return self.spark.read.schema(ddl).parquet(*map(self._uri, paths))

    def _write(self, name: str, df: DataFrame) -> str:
        path = f"{name}/{self.version + 1:08d}-{uuid.uuid4().hex}"
        df.write.options(**NO_SUCCESS_MARKER_OPTIONS).parquet(self._uri(path))
        return path

    def _uri(self, path: str) -> str:
        return path if ":/" in path else f"{self.root}/{path}"

    def _listing(self, version: int) -> Location:
        return Location(self.spark, f"{self.root}/{self.history}/{version:08d}.json")


highest_id.register(Snapshot, Snapshot.highest_id)
narrowed.register(Snapshot, Snapshot.narrowed)


def open_store(spark: SparkSession, root: str | None) -> Snapshot:
    """Open the latest snapshot under ``root``, or a new store in the shared directory if no root is given."""
    return Snapshot(
        spark, Location(spark, root or new_shared_path(spark, "output")).uri()
    ).latest()


def _to_ddl(df: DataFrame) -> str:
    return ", ".join(f"{column} {dtype}" for column, dtype in df.dtypes)


def _get_max_id(df: DataFrame) -> int | None:
    return df.agg(F.max(df.columns[0])).first()[0]


def _upsert(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    updates_df = materialize(updates_df)
    return existing_df.join(
        updates_df.select(existing_df.columns[0]), existing_df.columns[0], "left_anti"
    ).unionByName(updates_df)
