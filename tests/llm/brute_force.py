"""Brute-force reference implementations of the operators, and validators for results that are not unique."""

from __future__ import annotations

import hashlib
import re
import struct
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from tokenizers import Tokenizer

from bursar.llm.vocabularies import resolve_tokenizer_path


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def null_last(value):
    return value is None, value


def exact_duplicate_groups(documents: list[dict]) -> Counter:
    """Return the expected ``(doc_id, keep_id, group_size, kept, text_sha256)`` rows with their counts."""
    groups = defaultdict(list)
    for document in documents:
        groups["".join(split_words(document["text"]))].append(document)
    rows = Counter()
    for content, members in groups.items():
        members.sort(key=lambda d: (-len(d["text"] or ""), null_last(d["doc_id"])))
        for rank, member in enumerate(members):
            rows[
                member["doc_id"],
                members[0]["doc_id"],
                len(members),
                rank == 0,
                sha256(content),
            ] += 1
    return rows


def shingles(text: str | None) -> frozenset:
    words = [word.encode().lower() for word in split_words(text)]
    return frozenset(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def near_duplicate_groups(documents: list[dict]) -> Counter:
    """Return the expected ``(doc_id, n_shingles, component_id, kept)`` rows with their counts.

    Considers every pair of documents that share a shingle.
    """
    shingle_sets = [shingles(document["text"]) for document in documents]
    inverted_index = defaultdict(list)
    for row, shingle_set in enumerate(shingle_sets):
        for shingle in shingle_set:
            inverted_index[shingle].append(row)
    components = [{row} for row in range(len(shingle_sets))]
    for a, b in {
        pair
        for rows in set(map(tuple, inverted_index.values()))
        for pair in combinations(rows, 2)
    }:
        overlap = (
            len(shingle_sets[a] & shingle_sets[b])
            if components[a] is not components[b]
            else 0
        )
        if 100 * overlap >= 75 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            merged = components[a] | components[b]
            for row in merged:
                components[row] = merged
    min_ids = [
        min((documents[row]["doc_id"] for row in component), key=null_last)
        for component in components
    ]
    return Counter(
        (d["doc_id"], len(s), min_id, d["doc_id"] == min_id)
        for d, s, min_id in zip(documents, shingle_sets, min_ids)
    )


def compute_mix_targets(
    sizes: dict, weights: dict, budget: float, max_repeats: int
) -> dict:
    """Allocate the budget by weight, capping each source at ``max_repeats`` and redistributing the excess."""
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining = budget * sum(sizes.values()) - sum(capped.values())
        shares = {
            source: remaining * weight / (sum(uncapped.values()) or 1)
            for source, weight in uncapped.items()
        }
        newly_capped = {
            s: max_repeats * sizes[s]
            for s, share in shares.items()
            if share > max_repeats * sizes[s]
        }
        if not newly_capped:
            return shares | capped
        capped |= newly_capped


def check_mix(documents: list[dict], sampled_words: Counter) -> dict:
    """Assert that the sampled word count per source matches the production mix, and return the targets."""
    sizes, max_doc_sizes = Counter(), Counter()
    for document in documents:
        size = len(split_words(document["text"]))
        sizes[document["source"]] += size
        max_doc_sizes[document["source"]] = max(max_doc_sizes[document["source"]], size)
    weights = {
        source: (3, 1, 2)[i % 3]
        for i, source in enumerate(sorted(sizes, key=null_last))
    }
    targets = compute_mix_targets(sizes, weights, 1.5, 2)
    for source, target in targets.items():
        assert sampled_words[source] == pytest.approx(
            target, abs=max_doc_sizes[source] / 2 + 1e-6
        )
    return targets


def find_secrets_by_pattern(text: str | None) -> list[tuple[str, int, int]]:
    text = text or ""
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        *(
            ("assign", *m.span())
            for m in re.finditer(assignment_pattern, text, re.I | re.A)
            if len(m[2]) >= 12
        ),
        *(
            ("access", *m.span())
            for m in re.finditer("AKIA[A-Z0-9]+", text)
            if len(m[0]) >= 18
        ),
        *(
            ("hex", *m.span())
            for m in re.finditer("[0-9a-f]+", text)
            if len(m[0]) >= 16
        ),
    ]
    return sorted(spans, key=lambda span: span[1])


def check_packing(
    documents: list[dict], pieces: list[dict], capacity: int = 4096
) -> int:
    """Assert that the pieces match the tokenized documents and are contiguous; return the sequence count."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    expected = Counter()
    for document in documents:
        token_ids = [
            *tokenizer.encode(document["text"] or "", add_special_tokens=False).ids,
            1,
        ]
        for piece, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            expected[
                document["doc_id"],
                piece,
                start,
                len(chunk),
                zlib.crc32(struct.pack(f"<{len(chunk)}I", *chunk)),
            ] += 1
    assert (
        Counter(
            (p["doc_id"], p["piece"], p["start"], p["length"], p["ids_crc32"])
            for p in pieces
        )
        == expected
    )
    return check_sequences(pieces, capacity)


def check_sequences(pieces: list[dict], capacity: int) -> int:
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert max(sequence_lengths.values(), default=0) <= capacity
    return len(sequence_lengths)
