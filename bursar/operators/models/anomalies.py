"""Rank payments for review by anomaly score, highest first.

Each payment gets four surprisal scores. All are in natural-log units, so they can be summed:

- ``amount_score``: its amount, compared with the student's other payments.
- ``timing_score``: its offset from the due date, compared with the student's other payments.
- ``method_score``: how rarely the student's other payments use the same method.
- ``bill_score``: if it has no bill or exceeds its bill, how rare that is for the student.

Each payment is excluded from the student's own statistics (leave-one-out). These are smoothed with a
program-level prior whose influence shrinks as the student makes more payments. This avoids false positives
on short histories, and scores consistently atypical accounts, like the cashiers' counter, against their own baseline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, min_by

from bursar.functions.labels import first_matching_label
from bursar.functions.text import quote_literal
from bursar.ledger import Ledger
from bursar.plans.frames import repartition_for_skew_join
from bursar.plans.numbering import add_row_numbers
from bursar.plans.workspace import materialize
from bursar.schema import BILL_KEY, PAYMENT_METHODS

# Weight of the program-level prior, as an equivalent number of the student's own payments.
_PRIOR_PAYMENTS = 5
# Degrees of freedom of the t distribution. Heavy tails keep one outlier from dominating the other scores.
_TAIL = 6

# Maps each feature to its SQL expression and minimum standard deviation. Features are integers so that
# their sums do not depend on row order.
_NUMERIC_FEATURES = {
    "amount": ("bigint(100 * ln(greatest(amount_paid, 0.01)))", 10),
    "timing": ("bigint(datediff(payment_date, bill.due_date))", 3),
}
_BINARY_FEATURES = {
    **{
        f"method_{i}": f"payment_method = {quote_literal(name)}"
        for i, name in enumerate(PAYMENT_METHODS)
    },
    "off_bill": "coalesce(amount_paid > bill.total_fee, true)",
}

_OUTPUT_COLUMNS = (
    "payment_id",
    *BILL_KEY,
    "amount_paid",
    "payment_date",
    "payment_method",
)


def payment_anomaly_scores(ledger: Ledger) -> DataFrame:
    """Return every payment with its scores, its top component as ``main_reason``, and its ``review_rank``."""
    bills = (
        ledger["dues"]
        .groupBy(*BILL_KEY)
        .agg(
            *(min_by(name, "due_id").alias(name) for name in ("due_date", "total_fee"))
        )
        .selectExpr(*BILL_KEY, "struct(due_date, total_fee) AS bill")
    )
    payments = materialize(
        ledger["payments"]
        .join(repartition_for_skew_join(bills, *BILL_KEY), BILL_KEY, "left")
        .selectExpr(
            *_OUTPUT_COLUMNS,
            *(f"{sql} AS {name}" for name, (sql, _) in _NUMERIC_FEATURES.items()),
            *(f"{sql} AS {name}" for name, sql in _BINARY_FEATURES.items()),
        )
    )
    method_score_sql = " + ".join(
        _binary_surprisal_sql(name) for name in _BINARY_FEATURES if name != "off_bill"
    )
    score_exprs = {
        "amount": _numeric_surprisal_sql("amount"),
        "timing": _numeric_surprisal_sql("timing"),
        "method": method_score_sql,
        "bill": _binary_surprisal_sql("off_bill"),
    }
    score_columns = [f"{name}_score" for name in score_exprs]
    max_score_sql = f"greatest({', '.join(score_columns)})"
    scored = (
        payments.join(
            repartition_for_skew_join(
                _build_payment_profiles(payments, ledger["students"]), "student_id"
            ),
            "student_id",
        )
        .selectExpr(
            *_OUTPUT_COLUMNS,
            *(f"round({sql}, 4) AS {name}_score" for name, sql in score_exprs.items()),
        )
        .withColumns(
            {
                "anomaly_score": expr(f"round({' + '.join(score_columns)}, 4)"),
                "main_reason": first_matching_label(
                    {name: f"{name}_score = {max_score_sql}" for name in score_exprs}
                ),
            }
        )
    )
    return add_row_numbers(scored, [desc("anomaly_score"), "payment_id"], "review_rank")


def _build_payment_profiles(payments: DataFrame, students: DataFrame) -> DataFrame:
    """Return each paying student's payment statistics as ``own`` and their program's as ``peers``."""
    agg_exprs = {
        "payments": "count(*)",
        **{name: f"count_if({name})" for name in _BINARY_FEATURES},
    }
    for name in _NUMERIC_FEATURES:
        agg_exprs[f"{name}_count"] = f"count({name})"
        agg_exprs[f"{name}_sum"] = f"sum({name})"
        agg_exprs[f"{name}_squares"] = f"sum(CAST({name} * {name} AS decimal(18,0)))"
    student_stats = materialize(
        payments.groupBy("student_id")
        .agg(*(expr(f"{sql} AS {name}") for name, sql in agg_exprs.items()))
        .join(students.select("student_id", "program"), "student_id", "left")
        .fillna("Unknown", ["program"])
    )
    program_stats = student_stats.groupBy("program").agg(
        expr(
            f"struct({', '.join(f'double(sum({name})) AS {name}' for name in agg_exprs)}) AS peers"
        )
    )
    return student_stats.join(
        repartition_for_skew_join(program_stats, "program"), "program"
    ).selectExpr(
        "student_id",
        f"struct({', '.join(f'double({name}) AS {name}' for name in agg_exprs)}) AS own",
        "peers",
    )


def _numeric_surprisal_sql(feature: str) -> str:
    """Build SQL for the value's surprisal relative to the student's smoothed mean, or 0 if it is null."""

    def smoothed_mean_sql(stat: str, current_value: str) -> str:
        prior = f"{_PRIOR_PAYMENTS} * try_divide(peers.{feature}_{stat}, peers.{feature}_count)"
        return f"(own.{feature}_{stat} - {current_value} + {prior}) / (own.{feature}_count - 1 + {_PRIOR_PAYMENTS})"

    mean = smoothed_mean_sql("sum", feature)
    mean_square = smoothed_mean_sql("squares", f"{feature} * {feature}")
    variance = f"greatest({mean_square} - pow({mean}, 2), {_NUMERIC_FEATURES[feature][1] ** 2})"
    return f"coalesce({(_TAIL + 1) / 2} * log1p(pow({feature} - {mean}, 2) / {variance} / {_TAIL}), 0)"


def _binary_surprisal_sql(feature: str) -> str:
    """Build SQL for the negative log of the student's smoothed feature rate, or 0 if the feature is false."""
    prior = f"{_PRIOR_PAYMENTS} * peers.{feature} / peers.payments"
    return f"IF({feature}, ln((own.payments - 1 + {_PRIOR_PAYMENTS}) / (own.{feature} - 1 + {prior})), 0)"
