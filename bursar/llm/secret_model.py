"""Character-level Markov models of random strings and ordinary identifiers, with training data generation."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_sort,
    lit,
    pmod,
    split,
    struct,
    transform,
    xxhash64,
)

from bursar.llm.batches import segment_sums, to_utf8_buffer

# Character classes used in keys and identifiers. All other bytes map to one extra symbol, which also
# serves as the start-of-string marker.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "_-",
    "+/=",
)
_ALPHABET = "".join(_CHAR_CLASSES)
_OTHER_SYMBOL = len(_ALPHABET)
_NUM_SYMBOLS = _OTHER_SYMBOL + 1
_BYTE_TO_SYMBOL = np.array(
    [_ALPHABET.find(chr(byte)) % _NUM_SYMBOLS for byte in range(256)]
)
_SYMBOL_TO_CLASS = np.repeat(
    np.arange(len(_CHAR_CLASSES) + 1), [*map(len, _CHAR_CLASSES), 1]
)
# Log-likelihood ratios are stored as fixed-point integers so that their sums are exact.
_FIXED_POINT_UNIT = 1e-6

# Common words in source code, so that identifiers are recognised regardless of the corpus language.
_CODE_WORDS = """
    abstract account adapter address application array async attribute background balance base binary
    buffer builder button cache callback change check child class click client column command component
    config connection container content context controller count create current customer data database
    default delete description dialog directory display document download element empty enable entity error
    event exception factory field file filter find first format function get global group handler header
    helper history http id image implementation index info input instance interface item json key label
    layout length level library line list load local lock log manager map max message method model module
    name network next node number object offset option order output package page parameter parser path
    payment policy process product project property provider proxy public query queue read record
    reference remove request resource response result return row schema search security server service
    session set settings size source start state status stream string style system table task template
    test text thread time to transaction type update url user util value version view window with worker
    write zone
"""


class SecretModel:
    """Per-bigram log-likelihood ratios of secrets versus ordinary identifiers."""

    def __init__(self, ordinary_counts: np.ndarray, secret_counts: np.ndarray) -> None:
        log_ratios = np.log(
            _transition_probabilities(secret_counts)
            / _transition_probabilities(ordinary_counts)
        )
        self._ratios = np.rint(log_ratios.ravel() / _FIXED_POINT_UNIT).astype(np.int64)

    def log_likelihood_ratio(self, values: pa.StringArray) -> np.ndarray:
        """Return ln P(value | secret) - ln P(value | ordinary) for each value."""
        bigrams, offsets = _encode_bigrams(values)
        return segment_sums(self._ratios[bigrams], offsets) * _FIXED_POINT_UNIT


def train_secret_model(samples: DataFrame) -> SecretModel:
    """Train the model from bigram counts in ``(value, is_secret)`` samples, skipping rows with nulls."""

    def count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for values, is_secret in (batch.columns for batch in batches):
            bigrams, offsets = _encode_bigrams(values.cast(pa.string()))
            labels = np.repeat(
                is_secret.to_numpy(zero_copy_only=False), np.diff(offsets)
            )
            counts = np.bincount(labels * _NUM_SYMBOLS**2 + bigrams)
            yield pa.record_batch(
                {"cell": np.flatnonzero(counts), "count": counts[counts > 0]}
            )

    partial_counts = (
        samples.select("value", "is_secret")
        .dropna()
        .mapInArrow(count_bigrams, "cell bigint, count bigint")
    )
    counts = np.zeros(2 * _NUM_SYMBOLS**2)
    for cell, total in partial_counts.groupBy("cell").sum("count").collect():
        counts[cell] = total
    return SecretModel(*counts.reshape(2, _NUM_SYMBOLS, _NUM_SYMBOLS))


def generate_labelled_samples(
    documents: DataFrame, sample_documents: int = 500, random_keys: int = 5_000
) -> DataFrame:
    """Generate synthetic ``value, is_secret`` samples for a corpus with no hand-labelled secrets.

    Negative samples are identifiers in common naming conventions, built from common programming words
    and from the distinct words of about ``sample_documents`` hash-sampled texts. Positive samples are
    ``random_keys`` random keys, each in several common encodings.
    """
    spark = documents.sparkSession
    sampling_modulus = max(1, documents.count() // sample_documents)
    sampled_texts = (
        documents.filter(pmod(xxhash64("text"), lit(sampling_modulus)) == 0)
        .select("text")
        .distinct()
    )
    corpus_word_lists = sampled_texts.selectExpr(
        "array_distinct(regexp_extract_all(text, r'\\b[a-z]{2,15}\\b', 0)) AS words"
    )
    code_words = split(lit(" ".join(_CODE_WORDS.split())), " ")
    shuffled_words = array_sort(
        transform(code_words, lambda w: struct(xxhash64(w, "id"), w.alias("word")))
    )
    code_word_lists = spark.range(sample_documents).select(
        shuffled_words["word"].alias("words")
    )
    identifiers = (
        corpus_word_lists.union(code_word_lists)
        .selectExpr(
            "inline(transform(words, (a, i) -> struct(a, get(words, i + 1) AS b)))"
        )
        .toDF("a", "b")
        .selectExpr("*", "string(pmod(xxhash64(a, b), 3000)) AS number")
        .selectExpr(
            """elt(int(pmod(xxhash64(b, a), 9)) + 1,
                   a || b, a || initcap(b), initcap(a) || initcap(b), a || '_' || b, upper(a || '_' || b),
                   a || '-' || b, a || '/' || b, '__' || a || b || '__',
                   a || '_' || number || '-' || right(number, 2)) AS value""",
            "false AS is_secret",
        )
    )
    keys = (
        spark.range(random_keys)
        .selectExpr(
            "sha2(string(id), 256) AS hex",
            "base64(unhex(sha2(string(id), 384))) AS base64",
        )
        .selectExpr(
            """explode(array(hex, upper(hex), base64, translate(base64, '+/', '-_'),
                             regexp_replace(base64, '[^A-Z0-9]', ''),
                             regexp_replace(base64, '[^a-z0-9]', ''))) AS value""",
            "true AS is_secret",
        )
    )
    return identifiers.union(keys)


def _encode_bigrams(values: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat (previous symbol, symbol) index of each byte, and the byte offsets of the values."""
    data, offsets = to_utf8_buffer(values)
    symbols = _BYTE_TO_SYMBOL[data]
    prev_symbols = np.append(_OTHER_SYMBOL, symbols)
    prev_symbols[offsets] = _OTHER_SYMBOL
    return prev_symbols[:-1] * _NUM_SYMBOLS + symbols, offsets


def _transition_probabilities(counts: np.ndarray) -> np.ndarray:
    """Return P(next symbol | symbol), interpolated with character-class transitions at a weight of 0.2.

    This smoothing gives an unseen bigram, such as a rare letter pair, a probability based on its classes.
    """
    class_one_hot = np.eye(len(_CHAR_CLASSES) + 1)[_SYMBOL_TO_CLASS]
    class_counts = class_one_hot.T @ counts @ class_one_hot + 1
    class_probs = (
        class_counts
        / class_counts.sum(axis=1, keepdims=True)
        / class_one_hot.sum(axis=0)
    )[np.ix_(_SYMBOL_TO_CLASS, _SYMBOL_TO_CLASS)]
    symbol_probs = (counts + class_probs) / (counts.sum(axis=1, keepdims=True) + 1)
    return 0.8 * symbol_probs + 0.2 * class_probs
