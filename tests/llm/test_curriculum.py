from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from bursar.llm import jobs
from bursar.llm.curriculum import expand_in_training_order, plan_curriculum
from tests.llm.brute_force import check_mix, compute_mix_targets, split_words
from tests.llm.corpus import create_corpus_df, read_rows
from tests.tables import get_physical_plan, collect_rows

SCHEDULES = {
    "rising": [0.0, 4.0],
    "steady": [1.0],
    "late": [0.0, 0.0, 6.0, 0.0],
    "never": [0.0, -1.0, None],
}


@pytest.fixture(scope="module")
def planned(spark):
    sources = [*SCHEDULES, "unscheduled"]
    documents = [
        {"doc_id": n, "text": "word " * (1 + n % 7), "source": sources[n % 5]}
        for n in range(3000)
    ]
    schedules_df = spark.createDataFrame(
        list(SCHEDULES.items()), "source string, weights array<double>"
    )
    return plan_curriculum(
        create_corpus_df(spark, "documents", documents),
        schedules_df,
        budget=1.6,
        max_repeats=3,
    )


def test_sampled_words_per_source_are_within_half_a_document_of_target(spark, corpus):
    documents = read_rows(corpus)
    sampled_words = Counter()
    rows = collect_rows(jobs.plan_mix(jobs.read_table(spark, corpus, "documents")))
    for row in rows:
        sampled_words[row["document"]["source"]] += row["taken"]
    targets = check_mix(documents, sampled_words)

    assert Counter(str(row["document"]) for row in rows) == Counter(map(str, documents))
    for row in rows:
        assert row["size"] == len(split_words(row["document"]["text"]))
        assert row["taken"] in (0, row["size"], 2 * row["size"])
        assert row["target"] == pytest.approx(targets[row["document"]["source"]])

    job_rows = jobs.curriculum_mix(spark, corpus).select("doc_id", "taken").collect()
    assert Counter(map(tuple, job_rows)) == Counter(
        (row["document"]["doc_id"], row["taken"]) for row in rows
    )


def test_cumulative_word_count_tracks_schedule_integral(planned):
    occurrences, sizes = defaultdict(list), Counter()
    for row in collect_rows(planned):
        sizes[row["document"]["source"]] += row["size"]
        occurrences[row["document"]["source"]] += [
            (position, row["size"]) for position in row["positions"]
        ]
    targets = compute_mix_targets(sizes, {"rising": 2, "steady": 1, "late": 2}, 1.6, 3)

    assert occurrences["never"] == occurrences["unscheduled"] == []
    grid = (np.arange(10_000) + 0.5) / 10_000
    for source, target in targets.items():
        weights = np.interp(
            grid, np.linspace(0, 1, len(SCHEDULES[source])), SCHEDULES[source]
        )
        for progress in (0.1, 0.3, 0.5, 0.7, 0.9, 1):
            cumulative_words = sum(
                size for position, size in occurrences[source] if position <= progress
            )
            assert cumulative_words == pytest.approx(
                target * weights[grid < progress].sum() / weights.sum(), abs=4
            )


def test_training_order_sorts_occurrences_by_position_without_python_udfs(planned):
    occurrences = sorted(
        (pos, row["draw"], row["document"]["doc_id"])
        for row in collect_rows(planned)
        for pos in row["positions"]
    )
    ordered_df = expand_in_training_order(planned)
    assert [row["doc_id"] for row in collect_rows(ordered_df)] == [
        doc_id for *_, doc_id in occurrences
    ]
    assert "rangepartitioning" in get_physical_plan(ordered_df)
    assert not re.search(
        "Python|Pandas|InArrow|SinglePartition", get_physical_plan(ordered_df)
    )


def test_mix_plan_is_independent_of_partitioning(spark, awkward_corpus):
    documents_df = jobs.read_table(spark, awkward_corpus, "documents")
    plans = (
        collect_rows(jobs.plan_mix(df))
        for df in (documents_df, documents_df.repartition(5))
    )
    assert Counter(map(str, next(plans))) == Counter(map(str, next(plans)))
