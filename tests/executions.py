"""Capture the executed plans of a job's queries, including those whose results are only written."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter, SparkSession


@contextmanager
def plans_run(spark: SparkSession) -> Iterator[dict[str, int]]:
    """Record the executed plan of each DataFrame collected or written inside the ``with`` block.

    Yields a dict that maps each plan to the row count of its largest shuffle.
    """
    plans, df_class = {}, type(spark.range(0))
    original_collect = df_class.collect
    original_write = DataFrameWriter.parquet

    def collect_and_record_plan(df):
        rows = original_collect(df)
        plan = df._jdf.queryExecution().executedPlan()
        plans[plan.toString()] = _max_shuffle_size(plan)
        return rows

    def record_plan_and_write(writer, path):
        collect_and_record_plan(writer._df)
        original_write(writer, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(df_class, "collect", collect_and_record_plan)
        patch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
        yield plans


def _max_shuffle_size(plan) -> int:
    node_name = plan.nodeName()
    if node_name == "AdaptiveSparkPlan":
        return _max_shuffle_size(plan.executedPlan())
    if node_name.endswith("QueryStage"):
        return _max_shuffle_size(plan.plan())
    shuffled_rows = (
        plan.longMetric("shuffleRecordsWritten").value()
        if node_name == "Exchange"
        else 0
    )
    children = plan.children()
    return max(
        [
            shuffled_rows,
            *(_max_shuffle_size(children.apply(i)) for i in range(children.size())),
        ]
    )
