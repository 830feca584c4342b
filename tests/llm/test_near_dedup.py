from __future__ import annotations

from collections import Counter
from fractions import Fraction
from random import Random

import numpy as np
import pytest

from bursar.llm import jobs, near_dedup
from bursar.llm.minhash import MinHasher, SimilarityConfig, min_required_matches
from tests.llm.brute_force import near_duplicate_groups
from tests.llm.corpus import (
    as_documents,
    replace_random_words,
    create_corpus_df,
    prose,
    read_rows,
)


def collect_duplicate_groups(spark, documents: list[dict], **options) -> Counter:
    groups_df = near_dedup.find_near_duplicates(
        create_corpus_df(spark, "documents", documents), **options
    )
    return Counter(
        map(
            tuple,
            groups_df.select("doc_id", "n_shingles", "component_id", "kept").collect(),
        )
    )


def make_word_sequence(prefix: object, start: int, end: int) -> str:
    return " ".join(f"{prefix}-{n}" for n in range(start, end))


def test_duplicate_groups_match_brute_force(spark, corpus):
    assert Counter(
        map(tuple, jobs.near_dedup(spark, corpus).collect())
    ) == near_duplicate_groups(read_rows(corpus))


def test_links_pairs_at_threshold_but_not_just_below(spark):
    # 104 words yield 100 shingles; the first 79 words share 75 of them and the first 78 share 74.
    texts = [
        make_word_sequence(pair, 0, end)
        for pair in range(200)
        for end in (104, 79 - pair % 2)
    ]
    documents = as_documents(texts)
    expected = near_duplicate_groups(documents)
    assert sum(kept for *_, kept in expected) == 300
    assert collect_duplicate_groups(spark, documents) == expected


@pytest.mark.parametrize("block_weight", [near_dedup.BLOCK_WEIGHT, 5_000])
def test_finds_all_links_in_skewed_groups_chains_and_shared_passages(
    spark, block_weight
):
    original = prose(1, 150)
    omitted_original = prose(2, 150)
    passage = prose(3, 100)
    texts = [original] * 50 + [
        replace_random_words(original, n, 1 + n % 6) for n in range(150)
    ]
    texts += [replace_random_words(omitted_original, n, 2 + n % 2) for n in range(100)]
    texts += [f"{passage} {prose(n, 10 + n % 60)}" for n in range(150)]
    texts += [
        f"{passage} {replace_random_words(prose(n // 2 + 1000, 90), n, 2)}"
        for n in range(60)
    ]
    texts += [make_word_sequence("chain", 10 * n, 10 * n + 100) for n in range(40)]
    Random(0).shuffle(texts)
    documents = as_documents(texts)
    assert collect_duplicate_groups(
        spark, documents, block_weight=block_weight
    ) == near_duplicate_groups(documents)


def test_texts_sharing_only_a_passage_are_pruned_before_comparison(spark, monkeypatch):
    original_prune = near_dedup._without_loners
    tiled_row_counts = []

    def prune_and_count(members_df, *args):
        pruned_df = original_prune(members_df, *args)
        tiled_row_counts.extend(
            near_dedup._assign_tiles(df, 1_200).count()
            for df in (members_df, pruned_df)
        )
        return pruned_df

    monkeypatch.setattr(near_dedup, "_without_loners", prune_and_count)
    # A block holds only two texts, so most LSH bands of the shared passage produce an oversized bucket.
    documents = as_documents(
        [
            f"{make_word_sequence('passage', 0, 70)} {make_word_sequence(n, 0, 30)}"
            for n in range(600)
        ]
    )
    assert all(
        kept
        for *_, kept in collect_duplicate_groups(spark, documents, block_weight=1_200)
    )
    count_before, count_after = tiled_row_counts
    assert count_after < count_before / 50


def test_pruning_bound_matches_beta_posterior():
    def posterior(matches: int) -> float:
        rates = (np.arange(200_000) + 0.5) / 200_000
        density = rates**matches * (1 - rates) ** (96 - matches)
        return density[rates >= 0.75].sum() / density.sum()

    min_matches = min_required_matches(96, Fraction(3, 4), 1e-4)
    assert posterior(min_matches - 1) < 1e-4 <= posterior(min_matches)


@pytest.mark.parametrize(("shared", "survivors"), [(150, 500), (80, 0)])
def test_signatures_estimate_jaccard_similarity_and_prune_only_dissimilar_pairs(
    shared, survivors
):
    hasher = MinHasher(SimilarityConfig())
    rng = np.random.default_rng(0)
    estimates = []
    num_unpruned = 0
    for _ in range(500):
        union = rng.integers(0, 2**64, 200, np.uint64)
        signatures = np.array(
            [
                np.frombuffer(hasher.signature(s), np.uint16)
                for s in (union, union[:shared])
            ]
        )
        estimates.append((signatures[0] == signatures[1]).mean())
        num_unpruned += len(hasher.survivors(signatures, 0, np.array([1])))
    similarity = shared / 200
    assert num_unpruned == survivors
    assert np.mean(estimates) == pytest.approx(similarity, abs=0.005)
    assert np.var(estimates) == pytest.approx(
        similarity * (1 - similarity) / hasher.length, rel=0.2
    )
