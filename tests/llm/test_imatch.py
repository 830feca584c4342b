from __future__ import annotations

import math
import re
import string
from collections import Counter

import numpy as np
import xxhash

from bursar.llm.imatch import IMatch, build_lexicon, fingerprint_similarity
from bursar.llm.jobs import read_table
from tests.llm.corpus import (
    as_documents,
    replace_random_words,
    create_corpus_df,
    prose,
    read_rows,
)
from tests.tables import assert_same_rows, collect_rows, collect_values


def hash_terms(text: str | None) -> set[int]:
    words = re.findall(
        rf"[^\x20\x09-\x0D{re.escape(string.punctuation)}]+", (text or "").lower()
    )
    return {
        int.from_bytes(xxhash.xxh3_64_digest(word.encode()), signed=True)
        for word in words
    }


def test_first_hash_covers_sorted_terms_within_idf_range(spark, sample):
    terms_by_doc = {row["doc_id"]: hash_terms(row["text"]) for row in read_rows(sample)}
    doc_frequencies = Counter(term for terms in terms_by_doc.values() for term in terms)
    idf_range = math.log(len(terms_by_doc) / 50.5), math.log(len(terms_by_doc) / 2.5)
    expected_terms = {
        term for term, count in doc_frequencies.items() if 3 <= count <= 50
    }

    documents_df = read_table(spark, sample, "documents")
    lexicon_df = build_lexicon(documents_df, idf_range)
    assert collect_values(lexicon_df, "term") == sorted(expected_terms)
    for doc_id, fingerprint in collect_values(
        IMatch(lexicon_df).with_fingerprints(documents_df), "doc_id", "fingerprint"
    ):
        term_hashes = np.array(
            sorted(terms_by_doc[doc_id] & expected_terms or terms_by_doc[doc_id]),
            np.int64,
        )
        assert fingerprint.split(".")[0] == xxhash.xxh64_hexdigest(
            term_hashes.tobytes()
        )


def test_joined_and_broadcast_lexicons_produce_same_fingerprints(spark, corpus):
    documents_df = read_table(spark, corpus, "documents")
    lexicon_df = build_lexicon(documents_df)
    rows = collect_rows(IMatch(lexicon_df).with_fingerprints(documents_df))
    assert len(rows) == documents_df.count()
    assert len({(row["text"] or "", row["fingerprint"]) for row in rows}) == len(
        {row["text"] or "" for row in rows}
    )
    assert_same_rows(
        IMatch(lexicon_df, broadcast_terms=-1).with_fingerprints(
            documents_df.repartition(3)
        ),
        rows,
    )


def test_similarity_decreases_with_more_edits(spark):
    texts = [prose(n, 200) for n in range(100)]
    documents_df = create_corpus_df(spark, "documents", as_documents(texts))
    imatch = IMatch(build_lexicon(documents_df))

    def mean_similarity(other_texts: list[str]) -> float:
        rows = [
            {**row, "content": other_text}
            for row, other_text in zip(as_documents(texts), other_texts)
        ]
        pairs_df = imatch.with_fingerprints(
            imatch.with_fingerprints(create_corpus_df(spark, "documents", rows)),
            "content",
            "other",
        )
        return np.mean(
            collect_values(
                pairs_df.withColumn(
                    "near", fingerprint_similarity("fingerprint", "other")
                ),
                "near",
            )
        )

    reordered = [" ".join(text.upper().split()[::-1] * 2) + " the of" for text in texts]
    assert mean_similarity(reordered) == 1
    light_edit_score, heavy_edit_score = (
        mean_similarity([replace_random_words(text, 0, num_edits) for text in texts])
        for num_edits in (2, 50)
    )
    assert 1 > light_edit_score > 2 * heavy_edit_score > 0.2
    assert mean_similarity(texts[::-1]) < 0.01


def test_texts_without_terms_match_only_each_other(spark):
    pairs_df = spark.sql(
        "VALUES (1, '..', '..'), (2, '..', 'a..'), (3, 'a.b.', 'c.b.')"
    )
    assert collect_values(
        pairs_df.withColumn("near", fingerprint_similarity("col2", "col3")), "near"
    ) == [1, 0, 0.5]
