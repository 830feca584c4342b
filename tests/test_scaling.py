"""Check physical plan properties that large ledgers depend on but small result sets do not reveal."""

from __future__ import annotations

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from bursar.cli import JOBS
from bursar.operators.analysis import audits
from bursar.operators.intake import checks
from bursar.operators.reporting import jobs, reports, views
from bursar.plans.workspace import materialize
from bursar.schema import FEEDS, LOAD_LINES
from bursar.sources.tables import open_ledger, read_feed
from tests.executions import plans_run
from tests.tables import (
    TODAY,
    configured,
    payment,
    get_physical_plan,
    read_tables,
    write_tables,
)

# Disable automatic broadcast joins and lower the AQE thresholds so that one of eight partitions of a few KB can count as skewed.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def as_if_huge(spark):
    with configured(spark, LARGE_SCALE_SETTINGS):
        yield


@pytest.fixture(scope="module")
def hot_ledger(spark, sample):
    """Return the sample ledger with 90% of dues skewed to a single (student_id, fee_id) key."""
    ledger = open_ledger(spark, sample)
    skewed_dues_df = ledger["dues"].selectExpr(
        "* EXCEPT (student_id, fee_id)",
        "IF(due_id % 10 = 0, student_id, 1) AS student_id",
        "IF(due_id % 10 = 0, fee_id, 1) AS fee_id",
    )
    return {**ledger, "dues": materialize(skewed_dues_df.repartition(4))}


@pytest.mark.parametrize(
    ("build", "joins_of_dues"),
    [
        (lambda ledger: views.overdue_students(ledger, TODAY), 1),
        (reports.awardees_with_balance, 1),
        (audits.billing_audit, 3),
    ],
    ids=["overdue_students", "awardees_with_balance", "billing_audit"],
)
def test_row_level_joins_split_skewed_key(hot_ledger, as_if_huge, build, joins_of_dues):
    result_df = build(hot_ledger)
    result_df.collect()
    final_plan = get_physical_plan(result_df).split("== Initial Plan ==")[0]
    assert final_plan.count("skew=true") >= joins_of_dues


@pytest.mark.parametrize("table", ["dues", "scholarship_applications"])
def test_financial_summary_splits_skewed_student_across_tasks(
    spark, sample, as_if_huge, table
):
    ledger = open_ledger(spark, sample)
    skewed_ledger = {
        **ledger,
        table: ledger[table].withColumn("student_id", lit(1).cast("bigint")),
    }
    result_df = views.join_dues_and_awards(
        ledger["students"], skewed_ledger
    ).withColumn("task", spark_partition_id())
    rows_per_task = Counter(
        row.task for row in result_df.collect() if row.student_id == 1
    )
    assert max(rows_per_task.values()) < rows_per_task.total() / 3


@pytest.mark.parametrize(
    ("job", "table", "key"),
    [
        ("payment_anomaly_scores", "payments", "student_id"),
        ("student_payment_history", "payments", "student_id"),
        ("delete_rows", "payments", "student_id"),
        ("check_references", "payments", "student_id"),
        ("record_payments", "payment_requests", "student_id"),
        ("record_payments", "payment_requests", "receipt_key"),
    ],
)
def test_jobs_split_skewed_join_key(
    spark, sample, as_if_huge, tmp_path, job, table, key
):
    tables = read_tables(sample)
    hot_key_values = (
        {"receipt_no": "HOT"}
        if key == "receipt_key"
        else {"student_id": 1, "fee_id": 1}
    )
    tables[table] = [
        {**row, **hot_key_values} if n % 5 else row
        for n, row in enumerate(tables[table])
    ]
    source = write_tables(tmp_path, **tables)
    # AQE splits a skewed partition by the map tasks that wrote it, so the table must be read by several tasks.
    pq.write_table(
        pq.read_table(f"{source}/{table}.parquet"),
        f"{source}/{table}.parquet",
        row_group_size=300,
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "32k"}), plans_run(
        spark
    ) as plans:
        JOBS[job](spark, source).collect()
    assert any(re.search(rf"Join\(skew=true\) \[{key}#", plan) for plan in plans)


@pytest.mark.parametrize(
    "build",
    [
        lambda spark, source: jobs.student_financial_summary(spark, source).filter(
            "student_id = 7"
        ),
        lambda spark, source: jobs.student_statement(spark, source, student_ids=[7]),
    ],
    ids=["summary", "statement"],
)
def test_student_filter_is_pushed_down_to_every_scan(spark, sample, as_if_huge, build):
    pushed_filters = re.findall(
        r"PushedFilters: (.*)\nReadSchema: .*student_id",
        get_physical_plan(build(spark, sample)),
    )
    assert (
        len(pushed_filters)
        == len(
            re.findall(
                "ReadSchema: .*student_id", get_physical_plan(build(spark, sample))
            )
        )
        == 3
    )
    assert all("EqualTo(student_id,7)" in filters for filters in pushed_filters)


def test_financial_summary_scans_each_table_once_and_prunes_columns(
    spark, sample, as_if_huge
):
    summary_df = jobs.student_financial_summary(spark, sample)
    operator_counts = Counter(
        re.findall(r"^\(\d+\) (\w+)", get_physical_plan(summary_df), re.MULTILINE)
    )
    assert (operator_counts["Scan"], operator_counts["Exchange"]) == (5, 7)
    assert "EqualTo(status,Approved)" in get_physical_plan(summary_df)
    assert "full_name" not in get_physical_plan(summary_df.select("due_id"))


@pytest.mark.parametrize(
    "job", ["record_payments", "award_scholarships", "update_dues", "bulk_insert"]
)
def test_small_batch_shuffles_few_rows_and_avoids_max_id_scan(
    spark, sample, as_if_huge, tmp_path, job
):
    tables = read_tables(sample)
    target = str(tmp_path / "ledger")
    first_batch, second_batch = (
        write_tables(
            tmp_path / str(start),
            **{feed.name: tables[feed.name][start : start + 20] for feed in FEEDS},
        )
        for start in (0, 20)
    )
    JOBS[job](spark, sample, target, first_batch)
    with plans_run(spark) as plans:
        JOBS[job](spark, sample, target, second_batch)
    assert 0 < max(plans.values()) < len(tables["students"]) / 4
    assert not any(
        "max(payment_id" in plan and "payments.parquet" in plan for plan in plans
    )


def test_payment_history_numbers_rows_only_for_requested_students(spark, sample):
    history_df = jobs.student_payment_history(spark, sample)
    windowed_row_count = spark.read.parquet(*history_df.inputFiles()).count()
    assert (
        windowed_row_count
        == history_df.count()
        < open_ledger(spark, sample)["payments"].count()
    )


def test_top_n_reports_avoid_global_sort(spark, sample):
    for job in (jobs.top_outstanding, jobs.top_defaulters_table):
        assert "TakeOrderedAndProject" in get_physical_plan(job(spark, sample))


def test_load_lines_are_scanned_and_parsed_once(spark, sample):
    plan = get_physical_plan(checks.check_rows(read_feed(spark, sample, LOAD_LINES)))
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.MULTILINE)) == 1
    assert plan.count("from_json") == 1
