from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from bursar.ledger import Change
from bursar.schema import LEDGER_TABLES
from bursar.sources.store import ConcurrentChangeError, open_store
from bursar.sources.tables import open_for_update, open_ledger
from tests.tables import due, student, collect_values, write_tables


def test_snapshot_is_immutable(spark, tmp_path):
    first = open_store(spark, str(tmp_path)).commit(
        Change(append={"a": spark.range(2), "b": spark.range(2)})
    )
    second = first.commit(
        Change(append={"a": spark.range(5, 6)}, replace={"b": spark.range(5, 6)})
    )

    latest = open_store(spark, str(tmp_path))
    assert latest.version == second.version == 2
    assert (collect_values(latest["a"], "id"), collect_values(latest["b"], "id")) == (
        [0, 1, 5],
        [5],
    )
    assert (
        collect_values(first["a"], "id")
        == collect_values(latest.at(1)["b"], "id")
        == [0, 1]
    )


def test_empty_append_leaves_no_data_directory(spark, tmp_path):
    store = open_store(spark, str(tmp_path)).commit(
        Change(append={"t": spark.range(0)})
    )
    assert (store["t"].count(), list(store.tables["t"].folders)) == (0, [])
    assert not list((tmp_path / "t").iterdir())


def test_append_without_higher_id_preserves_cached_max_id(spark, tmp_path):
    store = open_store(spark, str(tmp_path)).commit(
        Change(replace={"t": spark.range(5, 7)})
    )
    assert store.highest_id("t") == 6
    null_id_df = spark.sql("SELECT bigint(NULL) AS id")
    for df, folder_count, row_count in [
        (spark.range(0), 1, 2),
        (spark.range(2), 2, 4),
        (null_id_df, 3, 5),
    ]:
        store = store.commit(Change(append={"t": df}))
        assert (store.tables["t"].highest, store["t"].count()) == (6, row_count)
        assert (
            len(store.tables["t"].folders)
            == len(list((tmp_path / "t").iterdir()))
            == folder_count
        )


def test_max_id_is_updated_on_append_and_reset_on_replace(spark, tmp_path):
    store = open_store(spark, str(tmp_path)).commit(
        Change(replace={"t": spark.range(5)})
    )
    assert store.highest_id("t") == 4
    store.commit(Change(append={"t": spark.range(7, 9)}))

    reopened = open_store(spark, str(tmp_path))
    assert reopened.tables["t"].highest == reopened.highest_id("t") == 8
    assert reopened.commit(Change(replace={"t": spark.range(2)})).highest_id("t") == 1


def test_failed_commit_publishes_no_tables(spark, tmp_path):
    store = open_store(spark, str(tmp_path)).commit(
        Change(append={"good": spark.range(1)})
    )
    failing_df = spark.range(1).select(
        raise_error("disk full").cast("bigint").alias("id")
    )
    with pytest.raises(PySparkException, match="disk full"):
        store.commit(Change(append={"good": spark.range(1, 2), "bad": failing_df}))

    assert list(store.latest()) == ["good"]
    assert collect_values(store.latest()["good"], "id") == [0]


def test_commit_from_stale_snapshot_is_rejected(spark, tmp_path):
    store = open_store(spark, str(tmp_path))
    store.commit(Change(replace={"a": spark.range(1)}))
    with pytest.raises(ConcurrentChangeError):
        store.commit(Change(replace={"a": spark.range(9)}))
    assert store.latest()["a"].count() == 1


def test_append_rejects_schema_mismatch(spark, empty):
    with pytest.raises(ValueError, match="cannot add rows"):
        open_for_update(spark, empty, None).commit(
            Change(append={"dues": spark.range(1)})
        )


def test_commit_to_separate_target_does_not_modify_or_copy_source(spark, tmp_path):
    source = write_tables(
        tmp_path / "source", students=[student(1)], dues=[due(1), due(2)]
    )
    paths_before = sorted((tmp_path / "source").rglob("*"))
    ledger = open_for_update(spark, source, str(tmp_path / "target"))
    ledger.commit(Change(replace={"dues": ledger["dues"].filter("due_id = 2")}))

    updated = open_ledger(spark, str(tmp_path / "target"))
    assert (updated["dues"].count(), updated["students"].count()) == (1, 1)
    assert sorted((tmp_path / "source").rglob("*")) == paths_before
    assert not (tmp_path / "target" / "students").exists()
