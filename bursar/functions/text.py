"""Text normalization for ledger keys: case- and accent-insensitive, but whitespace-sensitive.

Comparisons use a folded copy of the text rather than a collation, because a plain string can be
hash-aggregated, stored in Parquet and joined again in a later run.

Functions ending in ``_sql`` take and return Spark SQL strings, for use inside larger expressions.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from functools import cache
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

# Letters whose stroke or dot is treated as an accent but that have no canonical Unicode decomposition.
_STROKED_LETTER_MAP = str.maketrans("øđħłŀ", "odhll")
# Combining classes to preserve: class 0, viramas, and the vowel signs of Telugu, Thai, Lao and
# Tibetan. Stripping them would conflate different words.
_NON_ACCENT_COMBINING_CLASSES = {0, 9, 84, 91, 103, 118, 129, 130, 132}
# All diacritics and accented letters are in the first two Unicode planes, outside the CJK and Hangul ranges.
_CODE_POINTS = [*range(0x80, 0x3400), *range(0xA000, 0xAC00), *range(0xFB00, 0x20000)]


def quote_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _is_accent(character: str) -> bool:
    return unicodedata.combining(character) not in _NON_ACCENT_COMBINING_CLASSES


@cache
def _build_accent_pattern() -> str:
    """Build a regex that matches the combining accents and vowel points of every script."""
    runs = (
        list(run)
        for is_accent, run in groupby(_CODE_POINTS, lambda c: _is_accent(chr(c)))
        if is_accent
    )
    return "[" + "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs) + "]"


@cache
def _build_base_letter_map() -> dict[str, str]:
    """Map each lowercase or caseless letter to its base letter, where the two differ."""
    letter_map = {}
    for letter in filter(str.isalpha, map(chr, _CODE_POINTS)):
        unaccented = "".join(
            c for c in unicodedata.normalize("NFD", letter) if not _is_accent(c)
        )
        base_letter = unaccented.casefold().translate(_STROKED_LETTER_MAP)
        if letter == letter.lower() and len(base_letter) == 1 and base_letter != letter:
            letter_map[letter] = base_letter
    return letter_map


def fold_text_sql(expr: str) -> str:
    """Build SQL that lowercases ``expr`` and strips accents, with a fast path for ASCII."""
    letter_map = _build_base_letter_map()
    from_chars = quote_literal("".join(letter_map))
    to_chars = quote_literal("".join(letter_map.values()))
    stripped_sql = (
        f"regexp_replace(lower({expr}), {quote_literal(_build_accent_pattern())}, '')"
    )
    return (
        f"IF(octet_length({expr}) = length({expr}), lower({expr}),"
        f" translate({stripped_sql}, {from_chars}, {to_chars}))"
    )


def canonical_choice_map_sql(choices: Sequence[str]) -> str:
    """Build a SQL map from each choice's folded form to its canonical spelling."""
    pairs = ", ".join(
        f"{quote_literal(choice.lower())}, {quote_literal(choice)}"
        for choice in choices
    )
    return f"CAST(map({pairs}) AS map<string,string>)"


def canonical_choice_sql(expr: str, choices: Sequence[str]) -> str:
    """Build SQL that resolves ``expr`` to the matching entry in ``choices``, or null if none matches."""
    return f"{canonical_choice_map_sql(choices)}[{fold_text_sql(expr)}]"


def fold_text(column: str) -> Column:
    """Apply :func:`fold_text_sql` to the named column."""
    return F.expr(fold_text_sql(column))


def canonical_choice(column: str, choices: Sequence[str]) -> Column:
    """Apply :func:`canonical_choice_sql` to the named column."""
    return F.expr(canonical_choice_sql(column, choices))
