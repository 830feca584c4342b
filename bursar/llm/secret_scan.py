"""Detect credentials in text using regex patterns and a statistical model of random strings."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from bursar.llm.batches import map_texts
from bursar.llm.secret_model import SecretModel

# Maps each secret kind to its regex and the minimum length of the regex's last capture group.
SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}
MODEL_KIND = "random"

_CANDIDATE_PATTERN = r"[A-Za-z0-9+/_-]{16,}={0,2}"
_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)

Span = tuple[str, int, int]


def with_secrets(
    documents: DataFrame,
    model: SecretModel,
    threshold: float = 0.5,
    text_col: str = "text",
    output_col: str = "secrets",
) -> DataFrame:
    """Scan each full text and add an array of ``kind, start, end`` spans, in code points with end exclusive.

    Every match of ``SECRET_PATTERNS`` is reported in full, even where kinds overlap: an assignment
    spans from its name, such as ``token``, to the end of its value. Any other run of 16 or more key
    characters is reported as ``random`` if the model's per-character log-likelihood ratio is at least
    ``threshold``. Spans are ordered by start and then by kind. Null and empty texts have no spans. Rows
    and other columns are unchanged, except that an existing ``output_col`` is overwritten.
    """

    def scan_batch(texts: pa.StringArray) -> pa.Array:
        return pa.array(find_secrets(texts.to_pylist(), model, threshold), _SPANS_TYPE)

    return documents.withColumn(
        output_col,
        map_texts(
            text_col,
            scan_batch,
            "array<struct<kind: string, start: bigint, end: bigint>>",
        ),
    )


def find_secrets(
    texts: list[str], model: SecretModel, threshold: float
) -> list[list[Span]]:
    spans_per_text = [_find_pattern_spans(text) for text in texts]
    candidates = [
        (spans, match)
        for spans, text in zip(spans_per_text, texts)
        for match in _find_uncovered_candidates(text, spans)
    ]
    log_ratios = model.log_likelihood_ratio(
        pa.array([match[0] for _, match in candidates], pa.string())
    )
    for (spans, match), log_ratio in zip(candidates, log_ratios):
        if log_ratio >= threshold * len(match[0]):
            spans.append((MODEL_KIND, *match.span()))
    return [sorted(spans, key=lambda span: span[1]) for spans in spans_per_text]


def _find_pattern_spans(text: str) -> list[Span]:
    return [
        (kind, *match.span())
        for kind, (pattern, min_length) in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[match.lastindex]) >= min_length
    ]


def _find_uncovered_candidates(text: str, spans: list[Span]) -> list[re.Match]:
    """Return the matches of ``_CANDIDATE_PATTERN`` that are not fully covered by ``spans``."""
    covered = np.zeros(len(text), bool)
    for _, start, end in spans:
        covered[start:end] = True
    return [
        match
        for match in re.finditer(_CANDIDATE_PATTERN, text)
        if not covered[match.start() : match.end()].all()
    ]
