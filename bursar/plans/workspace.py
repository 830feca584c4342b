"""Store intermediate results in the cluster's shared folder so that they survive executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from bursar.sources.files import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Write options for output whose path is only exposed once complete, and so needs no _SUCCESS marker.
NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}

# Paths created in the current scratch scope, or None outside a scope.
_scratch_scope_paths: ContextVar[list[str] | None] = ContextVar(
    "scratch_scope", default=None
)
_setup_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _setup_lock:
        checkpoint_dir = sc.getCheckpointDir()
        folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
        if folder is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
                )
            folder = tempfile.mkdtemp(prefix="bursar-")
        if checkpoint_dir is None:
            sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path for an intermediate result, deleted when the enclosing scratch scope exits."""
    return _register_for_cleanup(new_shared_path(spark, "scratch"))


def materialize(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, using the ``reader`` session if given.

    Unlike a checkpoint, a Parquet table has a known size and supports column pruning. Spark therefore
    broadcasts it in later joins when it is small, and shuffles it otherwise. Disabling dictionary
    encoding keeps the file size close to the in-memory size and speeds up the write.
    """
    spark = reader or rows.sparkSession
    return _write_and_read_back(rows, spark, new_scratch_path(spark))


def materialize_and_clean_up(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df``, then immediately delete its larger intermediate tables."""
    path = new_scratch_path(spark)
    with scratch_scope(spark):
        return _write_and_read_back(build_df(), spark, path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows``, preserving partitioning and row order."""
    get_shared_folder(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    _register_for_cleanup(
        checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
    )
    return checkpointed_df


@contextmanager
def reusing(rows: DataFrame) -> Iterator[None]:
    """Cache ``rows`` for all queries in the block that contain the same plan.

    Lineage is preserved, so partitions on a lost executor are recomputed.
    """
    rows.persist()
    try:
        yield
    finally:
        rows.unpersist()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the intermediate tables and checkpoints created in the block.

    Results are evaluated lazily from those files, so write or collect them inside the block.
    """
    scratch_paths: list[str] = []
    token = _scratch_scope_paths.set(scratch_paths)
    try:
        yield
    finally:
        _scratch_scope_paths.reset(token)
        for path in scratch_paths:
            Location(spark, path).remove()


def _write_and_read_back(rows: DataFrame, reader: SparkSession, path: str) -> DataFrame:
    rows.write.options(**NO_SUCCESS_MARKER_OPTIONS).option(
        "parquet.enable.dictionary", False
    ).parquet(path)
    return reader.read.schema(rows.schema).parquet(path)


def _register_for_cleanup(path: str) -> str:
    if (scratch_paths := _scratch_scope_paths.get()) is not None:
        scratch_paths.append(path)
    return path
