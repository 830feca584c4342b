"""Parse and validate raw load lines, each a table name and a JSON object of column values.

JSON fields map to columns by exact name. Unknown fields, and those for ids, computed columns and
timestamps, are ignored. An omitted column takes its default, while an explicit null stays null. Values
are parsed from their text, quoted or not, and are never trimmed. Decimals are rounded to two places,
and enum values are normalized to their declared spelling.

Each payload is parsed once, regardless of its table. Column rules are then evaluated on one row per
line and column, which keeps the generated code small enough for the JVM to compile. Using a separate
expression for every column of every table exceeds that limit and is several times slower.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    from_json,
    lit,
    regexp_replace,
    when,
)

from bursar.functions.rules import (
    ColumnRuleSql,
    violated_rule_sql,
    formula_sql,
    strict_cast_sql,
    unique_keys_sql,
)
from bursar.functions.text import canonical_choice_sql, fold_text_sql, quote_literal
from bursar.plans.frames import repartition_evenly
from bursar.schema import CHILD_TABLES, LEDGER_TABLES, TABLES_BY_NAME, Field, Table

# Spark parses an unquoted 12345678.90 as a double and returns 1.23456789E7, so such numbers are
# quoted before parsing. The pattern skips JSON strings to leave their contents unchanged.
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_INEXACT_NUMBER_LOOKAHEAD = r"(?=-?\d++[.eE]|-?\d{20}|-0)"
_INEXACT_NUMBER_PATTERN = (
    _INEXACT_NUMBER_LOOKAHEAD + r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?"
)
_UP_TO_INEXACT_NUMBER_PATTERN = rf'\G((?:{_JSON_STRING_PATTERN}|[^":]++|:(?!\s*{_INEXACT_NUMBER_PATTERN}))*+:\s*)({_INEXACT_NUMBER_PATTERN})'
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def case_by_table_sql(expressions: Mapping[str, str], otherwise: str = "NULL") -> str:
    """Build a CASE that selects the expression for a well-formed line's table, else ``otherwise``."""
    cases = " ".join(
        f"WHEN {quote_literal(name)} THEN {sql}" for name, sql in expressions.items()
    )
    return f"CASE line_table {cases} ELSE {otherwise} END"


def _evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so Spark does not inline it into downstream filters."""
    return explode(array(expr))


def parse(lines: DataFrame, only: Iterable[Table] | None = None) -> DataFrame:
    """Parse the payload into ``members``, a map of strings that replaces it, and add ``line_table``.

    ``line_table`` is the target table for well-formed lines and null otherwise. If ``only`` is given,
    lines for other tables are filtered out before parsing.
    """
    if only is not None:
        lines = lines.filter(col("target_table").isin([table.name for table in only]))
    payload = when(
        col("payload").rlike(rf":\s*+{_INEXACT_NUMBER_LOOKAHEAD}"),
        regexp_replace("payload", _UP_TO_INEXACT_NUMBER_PATTERN, '$1"$2"'),
    ).otherwise(col("payload"))
    # from_json ignores anything after the first value. To detect trailing content, wrap the payload in
    # an array with a hash sentinel appended, then check that the sentinel is the second of two elements.
    sentinel = F.expr("string(xxhash64(payload))")
    wrapped_payload = concat(lit("["), payload, lit(',{"seal":"'), sentinel, lit('"}]'))
    parsed = from_json(
        wrapped_payload, "array<map<string,string>>", _STRICT_JSON_OPTIONS
    )
    is_well_formed = (
        col("target_table").isin(*TABLES_BY_NAME)
        & F.expr("size(parsed) = 2 AND get(parsed, 0) IS NOT NULL")
        & (F.expr("get(parsed, 1)['seal']") == sentinel)
    )
    with_json = repartition_evenly(lines).withColumn("parsed", _evaluate_once(parsed))
    return with_json.select(
        *(name for name in lines.columns if name != "payload"),
        F.expr("get(parsed, 0) AS members"),
        when(is_well_formed, col("target_table")).alias("line_table"),
    )


def json_field_text_sql(name: str, default: str) -> str:
    """Build SQL for a JSON field's text, or ``default`` if it is omitted. An explicit null stays null."""
    return f"coalesce(members[{name}], IF(map_contains_key(members, {name}), NULL, {default}))"


def value_sql(table: Table, column: str) -> str:
    """Build SQL for a supplied column's typed value after defaults; null if it cannot be parsed."""
    field = table[column]
    text_sql = f"members[{quote_literal(column)}]"
    if field.default is not None:
        text_sql = json_field_text_sql(
            quote_literal(column), quote_literal(field.default)
        )
    if field.choices:
        return canonical_choice_sql(text_sql, field.choices)
    return text_sql if field.type == "string" else strict_cast_sql(text_sql, field.type)


def explode_cells(
    parsed: DataFrame, get_fields: Callable[[Table], list[Field]]
) -> DataFrame:
    """Explode each well-formed line into one row per selected field; other lines get one row of nulls.

    Each row has a ``column_name``, the parsed ``value`` as text, and its ``broken_rule``, if any.
    A table's single computed column is parsed like the others, from the text of its exact result.
    """
    tables = list(filter(get_fields, LEDGER_TABLES))
    rules = {
        t.name: f"array({', '.join(ColumnRuleSql.of(f).as_struct() for f in get_fields(t))})"
        for t in tables
    }
    formulas = {
        table.name: f"string({formula_sql(field, partial(value_sql, table))})"
        for table in tables
        for field in table.computed
    }
    casts = " ".join(
        f"WHEN {quote_literal(data_type)} THEN string({strict_cast_sql('text', data_type)})"
        for data_type in sorted(
            {field.type for table in tables for field in get_fields(table)} - {"string"}
        )
    )
    text_sql = json_field_text_sql("name", "default_text")
    return (
        parsed.withColumn("computed", F.expr(case_by_table_sql(formulas)))
        .selectExpr("*", f"inline_outer({case_by_table_sql(rules)})")
        .withColumn("text", F.expr(f"IF(is_computed, computed, {text_sql})"))
        .withColumn(
            "value",
            F.expr(
                f"CASE kind WHEN 'enum' THEN spellings[{fold_text_sql('text')}] {casts} ELSE text END"
            ),
        )
        .selectExpr(
            *parsed.columns,
            "name AS column_name",
            "value",
            f"{violated_rule_sql(ColumnRuleSql.in_columns(), 'text', 'value')} AS broken_rule",
        )
    )


def find_line_violations(parsed: DataFrame) -> DataFrame:
    """Return one row per line and column that violates a rule; malformed lines use column ``*``."""
    violated_rule = F.expr("IF(line_table IS NULL, 'malformed', broken_rule)")
    return (
        explode_cells(parsed, lambda table: table.supplied + table.computed)
        .select(
            "line_id",
            F.expr("coalesce(column_name, '*') AS column_name"),
            "target_table",
            _evaluate_once(violated_rule).alias("broken_rule"),
        )
        .filter("broken_rule IS NOT NULL")
    )


def with_unique_keys(parsed: DataFrame) -> DataFrame:
    """Add ``keys``, an array of the line's unique keys; a key is null if any of its columns is invalid."""

    def column_alias(table: Table, column: str) -> str:
        return f"{table.name}_{column}"

    typed_cols, validated_cols = {}, {}
    for table in LEDGER_TABLES:
        for column in chain(*table.unique.values()):
            name = column_alias(table, column)
            violated_rule = violated_rule_sql(
                ColumnRuleSql.of(table[column]), name, name
            )
            typed_cols[name] = F.expr(
                case_by_table_sql({table.name: value_sql(table, column)})
            )
            validated_cols[name] = F.expr(f"IF({violated_rule} IS NULL, {name}, NULL)")
    keys_by_table = {
        table.name: unique_keys_sql(table, partial(column_alias, table))
        for table in LEDGER_TABLES
    }
    return (
        parsed.withColumns(typed_cols)
        .withColumns(validated_cols)
        .selectExpr(*parsed.columns, f"{case_by_table_sql(keys_by_table)} AS keys")
    )


def with_parent_ids(parsed: DataFrame) -> DataFrame:
    """Add a column for each foreign key, null on lines that do not reference that parent table."""
    fk_exprs: dict[str, dict[str, str]] = {}
    for table in CHILD_TABLES:
        for field in table.foreign_keys:
            fk_exprs.setdefault(field.name, {})[table.name] = value_sql(
                table, field.name
            )
    return parsed.withColumns(
        {name: F.expr(case_by_table_sql(exprs)) for name, exprs in fk_exprs.items()}
    )
