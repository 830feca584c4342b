from __future__ import annotations

from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from bursar.llm import jobs
from bursar.llm.token_counts import TokenCounter, with_token_counts
from bursar.llm.vocabularies import resolve_tokenizer_path
from tests.llm.corpus import read_rows

PARTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    " ",
    "\x1c",
    "'s",
    "'",
    "a",
    "aa",
    "é",
    "1",
    ".",
    "<|endoftext|>",
]
LATIN_CHARACTER_TEXTS = [
    f"{c} a{c}B {c}{c}'S '{c} 1{c}. {c}'ll" for c in map(chr, range(0x180))
]
tricky_texts = st.lists(
    st.lists(st.sampled_from(PARTS) | st.text(max_size=3), max_size=12).map("".join),
    min_size=1,
)


@pytest.fixture(scope="module")
def definition() -> str:
    return Path(resolve_tokenizer_path(jobs.COUNTING_TOKENIZER)).read_text(
        encoding="utf-8"
    )


def test_counts_match_reference_tokenizer(spark, corpus, definition):
    tokenizer = Tokenizer.from_str(definition)
    expected = Counter()
    for row in read_rows(corpus):
        token_count = len(tokenizer.encode(row["text"] or "", add_special_tokens=False))
        expected[
            row["doc_id"],
            len((row["text"] or "").encode()),
            token_count,
            token_count > 512,
        ] += 1
    assert Counter(map(tuple, jobs.token_counts(spark, corpus).collect())) == expected


def test_counts_match_reference_tokenizer_on_whitespace_and_special_tokens(definition):
    tokenizer = Tokenizer.from_str(definition)
    counter = TokenCounter(definition)

    @settings(max_examples=500, deadline=None, database=None, derandomize=True)
    @given(tricky_texts)
    @example(LATIN_CHARACTER_TEXTS)
    def check_token_counts(texts):
        expected = [
            len(tokenizer.encode(text, add_special_tokens=False)) for text in texts
        ]
        batches = [pa.array(texts)[i : i + 3] for i in range(0, len(texts), 3)]
        assert pa.chunked_array(counter.count(batches)).to_pylist() == expected

    check_token_counts()


def test_rejects_unsupported_tokenizer_type(spark, sample):
    with pytest.raises(ValueError, match="plain byte-level BPE"):
        with_token_counts(
            jobs.read_table(spark, sample, "documents"),
            resolve_tokenizer_path(jobs.PACKING_TOKENIZER),
        )
