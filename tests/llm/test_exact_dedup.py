from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from bursar.llm import jobs
from bursar.llm.exact_dedup import (
    Snapshot,
    drop_exact_duplicates,
    get_duplicate_groups,
    write_snapshot,
)
from bursar.llm.fuse_filter import FuseFilter
from tests.llm.brute_force import exact_duplicate_groups
from tests.llm.corpus import as_documents, create_corpus_df, read_rows
from tests.tables import collect_rows


@pytest.mark.parametrize("size", [0, 1, 2, 3, 10, 1_000, 250_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(size):
    keys, absent_keys = np.split(
        np.random.default_rng(size).integers(-(2**63), 2**63, size + 100_000), [size]
    )
    fuse_filter = FuseFilter.build(np.concatenate([keys, keys]))
    assert fuse_filter.may_contain(keys).all()
    assert fuse_filter.may_contain(absent_keys).mean() < 0.005
    assert len(fuse_filter.table) < 1.2 * size + 500


def test_duplicate_groups_match_brute_force(spark, corpus):
    assert Counter(
        map(tuple, jobs.exact_dedup(spark, corpus).collect())
    ) == exact_duplicate_groups(read_rows(corpus))


@pytest.mark.parametrize("digest_bits", [64, 2])
def test_incremental_dedup_compares_content_against_all_previous_snapshots(
    spark, tmp_path, digest_bits
):
    batches = [
        ["a b", "c", "c", "d"],
        ["e", " a\nb ", "ab", "f", "f"],
        ["f ", "d", "g", None, " "],
    ]
    documents = as_documents([text for batch in batches for text in batch])
    rows, paths = iter(documents), []
    for batch in batches:
        previous_snapshots = [Snapshot.open(spark, path) for path in paths]
        paths.append(str(tmp_path / str(len(paths))))
        write_snapshot(
            create_corpus_df(spark, "documents", [next(rows) for _ in batch]),
            paths[-1],
            previous_snapshots,
            digest_bits,
        )

    groups_df = get_duplicate_groups(
        [Snapshot.open(spark, path) for path in paths]
    ).drop("key")
    assert Counter(map(tuple, groups_df.collect())) == exact_duplicate_groups(documents)


def test_drop_exact_duplicates_keeps_one_unchanged_row_per_group(spark, awkward_corpus):
    documents = read_rows(awkward_corpus)
    deduplicated = collect_rows(
        drop_exact_duplicates(jobs.read_table(spark, awkward_corpus, "documents"))
    )
    assert all(row in documents for row in deduplicated)
    assert Counter(
        (row[0], row[4]) for row in exact_duplicate_groups(deduplicated).elements()
    ) == Counter(
        (row[0], row[4]) for row in exact_duplicate_groups(documents) if row[3]
    )
