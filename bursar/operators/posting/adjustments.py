"""Apply a sequence of conditional bulk updates to dues in a single pass, without a shuffle."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct, when

from bursar.functions.dates import days_since, midnight_timestamp
from bursar.functions.rules import ColumnRuleSql, violated_rule_sql
from bursar.functions.text import canonical_choice_sql, quote_literal
from bursar.operators.posting.fines import compute_overdue_fine
from bursar.operators.rows import with_computed_columns
from bursar.plans.workspace import materialize
from bursar.schema import DUES

log = logging.getLogger(__name__)

ADJUSTABLE_COLUMNS = ("total_fee", "amount_paid", "due_date", "late_fine", "status")


class RuleViolationError(ValueError):
    """Raised when a rule would violate a column constraint. No changes are applied."""


@dataclass(frozen=True)
class Rule:
    """A predicate and column assignments, as Spark SQL over the columns of a due and the date ``today``.

    All assignments are evaluated against the row as it was before this rule.
    """

    where: str
    values: Mapping[str, str]

    def __post_init__(self) -> None:
        if unknown := sorted(set(self.values) - set(ADJUSTABLE_COLUMNS)):
            raise ValueError(
                f"a rule can set only {', '.join(ADJUSTABLE_COLUMNS)}, not {', '.join(unknown)}"
            )


# The office's mid-month cleanup: extend unpaid bills due so far this month by 30 days, and sync statuses with balances.
CLEANUP_RULES = (
    Rule("amount_paid IS NULL", {"amount_paid": "0"}),
    Rule(
        "balance > 0 AND due_date BETWEEN trunc(today, 'month') AND today",
        {"due_date": "due_date + 30"},
    ),
    Rule("balance > 0 AND due_date < today", {"status": "'Overdue'"}),
    Rule("balance <= 0", {"status": "'Paid'", "late_fine": "0"}),
)


def apply_adjustment_rules(
    dues: DataFrame, rules: Sequence[Rule], today: date
) -> DataFrame:
    """Apply the rules in order and return every due with ``rules_matched`` and ``change_count``.

    Each rule sees the output of the previous ones, with the balance recomputed. A rule that changes a
    due's status to Overdue also sets the fine, as a manual edit would.
    """
    dues = with_computed_columns(dues, DUES).withColumn("today", lit(today))
    for index, rule in enumerate(rules):
        dues = _apply_rule(dues, rule, today, f"effect_{index}")
    effect_columns = [f"effect_{index}" for index in range(len(rules))]
    dues = materialize(dues)

    stats_exprs = (
        f"struct(count_if({c}.matched), count_if({c}.changed), min({c}.fault))"
        for c in effect_columns
    )
    for rule, (matched_count, changed_count, violation) in zip(
        rules, dues.selectExpr(*stats_exprs, "count(*)").first()
    ):
        if violation:
            raise RuleViolationError(f"where {rule.where}: {violation}")
        log.info(
            "where %s: %d dues matched, %d changed",
            rule.where,
            matched_count,
            changed_count,
        )

    def count_rules_sql(flag: str) -> str:
        return " + ".join(
            ["0", *(f"int({column}.{flag})" for column in effect_columns)]
        )

    with_counts = dues.selectExpr(
        *DUES.columns,
        f"{count_rules_sql('matched')} AS rules_matched",
        f"{count_rules_sql('changed')} AS change_count",
    )
    last_updated = when(col("change_count") > 0, midnight_timestamp(today)).otherwise(
        col("last_updated")
    )
    return with_counts.withColumn("last_updated", last_updated)


def _apply_rule(
    dues: DataFrame, rule: Rule, today: date, effect_column: str
) -> DataFrame:
    """Apply one rule, adding an ``effect_column`` struct with matched and changed flags and any violation."""
    raw_values = {
        f"asked_{name}": when(col("matched"), expr(sql))
        for name, sql in rule.values.items()
    }
    updates, violation_exprs = {}, []
    for name in rule.values:
        field, raw_column = DUES[name], f"asked_{name}"
        value = f"try_cast({raw_column} AS {field.type})"
        value = canonical_choice_sql(value, field.choices) if field.choices else value
        updates[name] = expr(f"IF(matched, {value}, {name})")
        violation_exprs.append(
            f"{quote_literal(f'{name} breaks the rule ')} || {violated_rule_sql(ColumnRuleSql.of(field), raw_column, value)}"
        )
    if {"total_fee", "amount_paid"} & set(updates):
        violation_exprs.append(
            "IF(balance IS NULL AND amount_paid IS NOT NULL, 'balance does not fit', NULL)"
        )

    fine = compute_overdue_fine(col("old.late_fine"), days_since("old.due_date", today))
    becomes_overdue = expr("status = 'Overdue' AND old.status != 'Overdue'")
    updated = (
        dues.withColumns(
            {
                "matched": expr(rule.where).eqNullSafe(True),
                "old": struct(*ADJUSTABLE_COLUMNS),
            }
        )
        .withColumns(raw_values)
        .withColumns(updates)
        .withColumn(
            "late_fine", when(becomes_overdue, fine).otherwise(col("late_fine"))
        )
    )
    return with_computed_columns(updated, DUES).selectExpr(
        *dues.columns,
        f"""struct(matched, old != struct({", ".join(ADJUSTABLE_COLUMNS)}) AS changed,
                   IF(matched, coalesce({", ".join([*violation_exprs, "string(NULL)"])}), NULL) AS fault) AS {effect_column}""",
    )
