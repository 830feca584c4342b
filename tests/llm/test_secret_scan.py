"""Tests for secret scanning. All credentials in this file are fake."""

from __future__ import annotations

import string
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bursar.llm import jobs
from bursar.llm.secret_model import generate_labelled_samples, train_secret_model
from bursar.llm.secret_scan import find_secrets
from tests.llm.brute_force import find_secrets_by_pattern, sha256
from tests.llm.corpus import as_documents, read_rows, write_corpus
from tests.tables import collect_rows

HEX = "0123456789abcdef"
ACCESS = "AKIA" + "MADEUP00000000"
TEXTS_WITH_SECRETS = [
    f'\U0001f600 é API_KEY\' =  "{HEX}" and {ACCESS}, token:{ACCESS}',
    f"{HEX[1:]} {ACCESS[:-1]} passwd=elevenchars {HEX.upper()}",
    "token=secret = abcdefghijklmnop",
    "password\t= abcdefghijklmnop toKen=abcdefghijklmnop secret=abcdefſhijklmnop",
    "word " * 50_000 + f"apikey: {HEX * 2}.x",
]


@pytest.fixture(scope="module")
def model(spark, sample):
    return train_secret_model(
        generate_labelled_samples(jobs.read_table(spark, sample, "documents"))
    )


@pytest.fixture(scope="module")
def planted(tmp_path_factory) -> str:
    return write_corpus(
        tmp_path_factory.mktemp("planted"), documents=as_documents(TEXTS_WITH_SECRETS)
    )


def flagged_fraction(values: list[str], model) -> float:
    return np.mean([bool(spans) for spans in find_secrets(values, model, 0.5)])


@pytest.mark.parametrize(
    "corpus", ["sample", "awkward_corpus", "empty_corpus", "planted"], indirect=True
)
def test_reports_every_pattern_match(spark, corpus):
    expected = Counter()
    rows = collect_rows(jobs.secret_scan(spark, corpus))
    for document in read_rows(corpus):
        spans = find_secrets_by_pattern(document["text"])
        kind_counts = Counter(kind for kind, *_ in spans)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        expected[
            document["doc_id"],
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
            sha256(serialized),
            serialized,
        ] += 1
    for row in rows:
        row["spans"] = ",".join(
            span for span in row["spans"].split(",") if not span.startswith("random")
        )
    assert Counter(tuple(row.values()) for row in rows) == expected


def test_assignment_span_includes_name_but_min_length_applies_to_value(spark, tmp_path):
    texts = [f'é Token = "{HEX}"', "passwd:twelve.chars", "password = elevenchars"]
    rows = collect_rows(
        jobs.secret_scan(
            spark, write_corpus(tmp_path, documents=as_documents(texts))
        ).orderBy("doc_id")
    )
    expected = ["assign:2:27,hex:11:27", "assign:0:19", ""]
    assert [(row["spans"], row["base_sha256"]) for row in rows] == [
        (spans, sha256(spans)) for spans in expected
    ]


def test_nested_matches_are_listed_after_enclosing_assignment(model):
    texts = [
        f"\U0001f600 my_ApiKey': '{ACCESS}'",
        f"secret=token={HEX}",
        f"{HEX}api_key={HEX}",
    ]
    assert [
        [span for span in spans if span[0] != "random"]
        for spans in find_secrets(texts, model, 0.5)
    ] == [
        [("assign", 5, 33), ("access", 15, 33)],
        [("assign", 0, 29), ("hex", 13, 29)],
        [("hex", 0, 17), ("assign", 16, 40), ("hex", 24, 40)],
    ]


@pytest.mark.parametrize(
    "alphabet",
    [
        string.ascii_letters + string.digits + "+/",
        string.ascii_letters,
        string.ascii_uppercase + string.digits,
        string.ascii_lowercase + string.digits,
        "0123456789ABCDEF",
    ],
)
def test_detects_unseen_random_keys(model, alphabet):
    rng = Random(0)
    assert (
        flagged_fraction(
            ["".join(rng.choices(alphabet, k=32)) for _ in range(500)], model
        )
        > 0.95
    )


def test_low_false_positive_rate_on_unseen_identifiers_and_prose(model, sample):
    identifiers = [
        name
        for module in (F, DataFrame, pa, np, pytest)
        for name in dir(module)
        if len(name) >= 16
    ]
    assert len(identifiers) > 100
    assert flagged_fraction(identifiers, model) < 0.02
    spans_per_document = find_secrets(
        [row["text"] for row in read_rows(sample)], model, 0.5
    )
    assert all(kind != "random" for spans in spans_per_document for kind, *_ in spans)


def test_model_adds_spans_without_duplicating_pattern_matches(model):
    key = "q7ZxK2mVb9Rt4LwYp0HsJd8N"
    assert find_secrets([f"é {key}. token={key}"], model, 0.5) == [
        [("random", 2, 26), ("assign", 28, 58)]
    ]


def test_model_learns_from_training_labels(spark):
    rows = [
        ("abababab", True),
        ("aaaabbbb", False),
        (None, True),
        ("", False),
        ("aaaa", None),
    ]
    trained_model = train_secret_model(
        spark.createDataFrame(rows, "value string, is_secret boolean")
    )
    alternating_score, repeated_score, empty_score = trained_model.log_likelihood_ratio(
        pa.array(["ababab", "aaabbb", ""])
    )
    assert alternating_score > empty_score == 0 > repeated_score
