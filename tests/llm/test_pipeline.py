from __future__ import annotations

from collections import Counter

import corpus_pipeline
from bursar.llm.jobs import quality_scores, read_table
from bursar.plans.workspace import materialize
from tests.llm.brute_force import (
    check_mix,
    check_packing,
    exact_duplicate_groups,
    near_duplicate_groups,
    split_words,
)
from tests.llm.corpus import read_rows
from tests.tables import collect_rows


def ids(rows: list[dict]) -> Counter:
    return Counter(row["doc_id"] for row in rows)


def test_each_stage_processes_full_output_of_previous_stage(spark, corpus):
    documents_df = read_table(spark, corpus, "documents")
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        documents_df = materialize(stage(spark, documents_df, corpus))
        stage_outputs.append(collect_rows(documents_df))
    filtered, exact_deduped, near_deduped, mixed, pieces = stage_outputs

    input_rows = set(map(str, read_rows(corpus)))
    assert all(str(row) in input_rows for rows in stage_outputs[:-1] for row in rows)
    assert ids(filtered) == ids(
        collect_rows(quality_scores(spark, corpus).filter("predicted = 1"))
    )
    assert ids(exact_deduped) == Counter(
        row[0] for row in exact_duplicate_groups(filtered) if row[3]
    )
    assert ids(near_deduped) == Counter(
        row[0] for row in near_duplicate_groups(exact_deduped).elements() if row[3]
    )

    words_by_source = Counter()
    for row in mixed:
        words_by_source[row["source"]] += len(split_words(row["text"]))
    check_mix(near_deduped, words_by_source)
    assert ids(mixed) <= ids(near_deduped + near_deduped)
    check_packing(mixed, pieces)


def test_pipeline_packs_retained_documents(spark, samples):
    source = str(samples / "sf0.001")
    pieces = collect_rows(corpus_pipeline.run(spark, source))
    documents_by_id = {row["doc_id"]: row for row in read_rows(source)}
    assert len(documents_by_id) / 2 < len(ids(pieces)) < len(documents_by_id)
    check_packing(
        [documents_by_id[piece["doc_id"]] for piece in pieces if piece["piece"] == 0],
        pieces,
    )
