from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
import pytest

from bursar.llm import jobs
from bursar.llm.quality import drop_low_quality, fit_quality_model
from bursar.llm.text_statistics import STATISTIC_NAMES, statistics_matrix
from tests.llm.corpus import (
    as_documents,
    generate_edge_case_tables,
    create_corpus_df,
    make_junk_text,
    prose,
    read_rows,
    write_corpus,
)
from tests.tables import assert_same_rows, collect_rows


def is_held_out(doc_id: int | None) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 3 == 1


def test_scores_every_row_and_predicts_held_out_labels(spark, corpus):
    rows = collect_rows(jobs.quality_scores(spark, corpus))
    labels = {
        row["doc_id"]: row["quality"] for row in reversed(read_rows(corpus, "labels"))
    }
    assert len(rows) == len(read_rows(corpus))
    for row in rows:
        assert 0 <= row["score"] <= 1
        assert (row["held_out"], row["predicted"]) == (
            is_held_out(row["doc_id"]),
            row["score"] >= 0.5,
        )
    is_correct = [
        row["predicted"] == labels[row["doc_id"]]
        for row in rows
        if row["held_out"] and row["doc_id"] in labels
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)


def test_scores_are_independent_of_held_out_labels_source_and_row_order(
    spark, awkward_corpus, tmp_path
):
    tables = generate_edge_case_tables()
    labels = [
        {**row, "quality": 0} if is_held_out(row["doc_id"]) else row
        for row in tables["labels"]
    ]
    documents = [{**row, "source": "other"} for row in reversed(tables["documents"])]
    actual_df = jobs.quality_scores(
        spark, write_corpus(tmp_path, documents=documents, labels=labels)
    )
    assert_same_rows(
        actual_df, collect_rows(jobs.quality_scores(spark, awkward_corpus))
    )


def test_scores_match_regularized_discriminant_analysis(spark):
    texts = [prose(n, 20 + n) for n in range(60)]
    labels = np.arange(60) % 3 > 0
    labels_df = create_corpus_df(
        spark,
        "labels",
        [{"doc_id": n, "quality": int(label)} for n, label in enumerate(labels)],
    )
    model = fit_quality_model(
        create_corpus_df(spark, "documents", as_documents(texts)),
        labels_df,
        pooling=0.25,
        shrinkage=0.1,
    )

    features = statistics_matrix(pa.array(texts))
    features_by_class = features[~labels], features[labels]
    pooled_cov = (
        sum(
            len(class_rows) * np.cov(class_rows.T, bias=True)
            for class_rows in features_by_class
        )
        / 60
    )
    densities = []
    for class_rows in features_by_class:
        covariance = 0.9 * (
            0.75 * np.cov(class_rows.T, bias=True) + 0.25 * pooled_cov
        ) + 0.1 * np.diag(features.var(axis=0) + 0.01)
        centered = features - class_rows.mean(axis=0)
        mahalanobis_sq = (centered @ np.linalg.inv(covariance) * centered).sum(axis=1)
        densities.append(
            (len(class_rows) + 1)
            * np.exp(-mahalanobis_sq / 2)
            / np.sqrt(np.linalg.det(covariance))
        )
    assert model.probability(features) == pytest.approx(
        densities[1] / sum(densities), abs=1e-3
    )


@pytest.mark.parametrize(
    ("qualities", "kept"), [([], 3), ([1, 1], 3), ([0], 0), ([1, 0], 2)]
)
def test_fits_model_with_few_or_no_labels(spark, qualities, kept):
    documents_df = create_corpus_df(
        spark,
        "documents",
        as_documents([prose(0, 80), make_junk_text(0, 80), prose(1, 80)]),
    )
    labels_df = create_corpus_df(
        spark,
        "labels",
        [{"doc_id": n, "quality": quality} for n, quality in enumerate(qualities)],
    )
    assert (
        drop_low_quality(
            documents_df, fit_quality_model(documents_df, labels_df)
        ).count()
        == kept
    )


def test_text_statistics_match_hand_computed_values():
    empty_stats, text_stats = (
        dict(zip(STATISTIC_NAMES, row))
        for row in statistics_matrix(pa.array(["", "a b c a b c a\nWord 42!."]))
    )
    byte_counts = {
        "capitals": 1,
        "digits": 2,
        "sentence_marks": 1,
        "symbols": 1,
        "line_ends": 1,
    }
    word_counts = {
        "short_words": 7,
        "repeated_words": 4,
        "commonest_word": 2,
        "repeated_triples": 2,
    }
    assert text_stats == pytest.approx(
        {"words": math.log(17), "word_length": math.log(71 / 17)}
        | {name: math.sqrt(count / 71) for name, count in byte_counts.items()}
        | {name: math.sqrt(count / 17) for name, count in word_counts.items()}
    )
    assert list(empty_stats.values()) == pytest.approx(
        [math.log(8), math.log(6), *[0] * 9]
    )
