"""Spark SQL builders for the :mod:`bursar.schema` constraints, for both raw and stored rows."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from bursar.functions.text import fold_text_sql, quote_literal, canonical_choice_map_sql
from bursar.schema import Field, Table

# Accepted input formats. A plain cast would also allow spaces, plus signs, exponents and partial dates.
_INTEGER_PATTERN = r"-?[0-9]+"
_TYPE_PATTERNS = {
    "tinyint": _INTEGER_PATTERN,
    "smallint": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "decimal": _INTEGER_PATTERN + r"(\.[0-9]+)?",
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "boolean": r"(true|false)",
}

# Wide enough for every column that has a minimum or maximum.
_BOUND_TYPE = "decimal(12,2)"


def strict_cast_sql(expr: str, data_type: str) -> str:
    """Build SQL that casts ``expr`` to ``data_type``, yielding null on invalid format or overflow."""
    pattern = quote_literal(rf"\A{_TYPE_PATTERNS[data_type.partition('(')[0]]}\z")
    return f"IF({expr} RLIKE {pattern}, try_cast({expr} AS {data_type}), NULL)"


class ColumnRuleSql(NamedTuple):
    """A column's metadata and constraints as SQL expressions, typed consistently across columns."""

    name: str
    kind: str
    is_required: str
    is_computed: str
    default_text: str
    max_length: str
    spellings: str
    minimum: str
    maximum: str

    @classmethod
    def of(cls, field: Field) -> ColumnRuleSql:
        """Build the rule for ``field`` from SQL literals."""

        def typed_literal(value: object, data_type: str) -> str:
            return f"CAST({'NULL' if value is None else quote_literal(str(value))} AS {data_type})"

        return cls(
            name=quote_literal(field.name),
            kind=quote_literal("enum" if field.choices else field.type),
            is_required=str(field.required),
            is_computed=str(bool(field.inputs)),
            default_text=typed_literal(field.default, "string"),
            max_length=typed_literal(field.max_length, "int"),
            spellings=canonical_choice_map_sql(field.choices),
            minimum=typed_literal(field.minimum, _BOUND_TYPE),
            maximum=typed_literal(field.maximum, _BOUND_TYPE),
        )

    @classmethod
    def in_columns(cls) -> ColumnRuleSql:
        """Build a rule that references the columns produced by inlining an :meth:`as_struct` struct."""
        return cls(*cls._fields)

    def as_struct(self) -> str:
        return f"struct({', '.join(f'{sql} AS {name}' for name, sql in self._asdict().items())})"


def violated_rule_sql(rule: ColumnRuleSql, raw_value: str, parsed_value: str) -> str:
    """Build SQL for the name of the first constraint a value violates, or null if it is valid."""
    numeric_value = f"CAST(string({parsed_value}) AS {_BOUND_TYPE})"
    return f"""
        CASE WHEN {raw_value} IS NULL THEN IF({rule.is_required}, 'not_null', NULL)
             WHEN {parsed_value} IS NULL THEN IF({rule.kind} = 'enum', 'enum', 'type')
             WHEN {rule.max_length} < length(string({parsed_value})) THEN 'length'
             WHEN {rule.minimum} > {numeric_value} OR {rule.maximum} < {numeric_value} THEN 'range'
        END"""


def formula_sql(field: Field, resolve_column: Callable[[str], str] = str) -> str:
    """Build a computed column's formula at full precision. ``resolve_column`` maps input names to SQL."""
    sum_sql = " + ".join(map(resolve_column, field.adds))
    return f"({' - '.join([sum_sql, *map(resolve_column, field.subtracts)])})"


def computed_value_sql(field: Field, resolve_column: Callable[[str], str] = str) -> str:
    """Build SQL for a computed column's value, which is null on a null input or overflow."""
    return f"try_cast({formula_sql(field, resolve_column)} AS {field.type})"


def unique_keys_sql(table: Table, resolve_column: Callable[[str], str] = str) -> str:
    """Build SQL for an array of a row's unique keys, encoded as ``<key name>:<column>:<column>...``.

    Equal keys have equal encodings, and an encoding is null if any of its columns is null. Only
    the last column of a key is free text, so the separator cannot cause collisions.
    """

    def encode_column(column: str) -> str:
        is_string = table[column].type == "string"
        return (
            fold_text_sql(resolve_column(column))
            if is_string
            else f"string({resolve_column(column)})"
        )

    keys = (
        " || ':' || ".join([quote_literal(name), *map(encode_column, key)])
        for name, key in table.unique.items()
    )
    return f"array({', '.join(keys)})"


def key_name_sql(encoded_key: str) -> str:
    """Build SQL that extracts the key name from a key encoded by :func:`unique_keys_sql`."""
    return f"substring_index({encoded_key}, ':', 1)"
