"""Detect edits that would overflow a due's balance column.

Whether an edit overflows depends on the amounts left by earlier edits, and therefore on which of
those overflowed. Each due's edits are folded in order, in chunks of bounded size, using fixed-point
iteration: all chunks are folded in parallel from estimated starting amounts, then folded again from
the output of the preceding chunks until the starting amounts converge. Each iteration resolves at
least one more chunk, and usually all of them, since edits overwrite amounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from bursar.plans.frames import semi_join
from bursar.plans.running import OrderedGroups, preceding_count, preceding_last_value
from bursar.plans.workspace import materialize
from bursar.schema import MONEY

EDITS_PER_CHUNK = 1000

_MAX_BALANCE = "99999999.99"

_OVERFLOW_FOLD_SQL = f"""
    aggregate(
        edits,
        struct(
            CAST(NULL AS {MONEY}) AS total, CAST(NULL AS {MONEY}) AS paid,
            CAST(array() AS array<bigint>) AS refused
        ),
        (so_far, edit) -> IF(
            abs(coalesce(edit.new_total_fee, so_far.total, entry_total)
                - coalesce(edit.new_amount_paid, so_far.paid, entry_paid)) > {_MAX_BALANCE},
            struct(
                so_far.total AS total, so_far.paid AS paid,
                array_append(so_far.refused, edit.update_id) AS refused
            ),
            struct(
                coalesce(edit.new_total_fee, so_far.total) AS total,
                coalesce(edit.new_amount_paid, so_far.paid) AS paid,
                so_far.refused AS refused
            )
        )
    )
"""


def find_overflowing_edits(
    edits: DataFrame, edit_groups: OrderedGroups, chunk_size: int = EDITS_PER_CHUNK
) -> DataFrame | None:
    """Return the ``update_id`` of each overflowing edit, or None if no due is at risk of overflow.

    Each edit must include its due's stored ``total_fee`` and ``amount_paid``.
    """
    at_risk_dues = _find_dues_at_overflow_risk(edits)
    if at_risk_dues.isEmpty():
        return None
    edit_struct_sql = "struct(place, update_id, new_total_fee, new_amount_paid)"
    chunks = (
        edit_groups.look_back(
            semi_join(edits, at_risk_dues, "due_id"), place=preceding_count()
        )
        .groupBy(
            "due_id",
            "total_fee",
            "amount_paid",
            F.expr(f"place div {chunk_size} AS chunk"),
        )
        .agg(F.expr(f"sort_array(collect_list({edit_struct_sql})) AS edits"))
        .withColumns(
            {"entry_total": col("total_fee"), "entry_paid": col("amount_paid")}
        )
    )
    carry_in_exprs = {
        "entry_total": "coalesce(set_total, total_fee)",
        "entry_paid": "coalesce(set_paid, amount_paid)",
    }
    converged_sql = " AND ".join(
        f"{name} <=> {expr}" for name, expr in carry_in_exprs.items()
    )
    while True:
        folded = materialize(chunks.withColumn("result", F.expr(_OVERFLOW_FOLD_SQL)))
        propagated = OrderedGroups(folded, ["due_id"], ["chunk"]).look_back(
            folded,
            set_total=preceding_last_value("result.total"),
            set_paid=preceding_last_value("result.paid"),
        )
        if propagated.filter(f"NOT ({converged_sql})").isEmpty():
            return folded.selectExpr("explode(result.refused) AS update_id")
        next_estimates = {name: F.expr(expr) for name, expr in carry_in_exprs.items()}
        chunks = propagated.withColumns(next_estimates).drop("set_total", "set_paid")


def _find_dues_at_overflow_risk(edits: DataFrame) -> DataFrame:
    """Return the dues where any combination of stored or new total and paid amount would overflow."""
    total_args = "(total_fee, new_total_fee)"
    paid_args = "(amount_paid, new_amount_paid)"
    return (
        edits.groupBy("due_id")
        .agg(
            F.expr(f"max(greatest{total_args}) - min(least{paid_args}) AS highest"),
            F.expr(f"min(least{total_args}) - max(greatest{paid_args}) AS lowest"),
        )
        .filter(f"greatest(highest, -lowest) > {_MAX_BALANCE}")
    )
