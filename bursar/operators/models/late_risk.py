"""Predict the probability that a due is not paid in full on time, using logistic regression on past dues."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from bursar.functions.money import coalesce_zero
from bursar.ledger import Ledger
from bursar.plans.frames import run_concurrently, repartition_for_skew_join, union_all
from bursar.plans.workspace import materialize
from bursar.schema import BILL_KEY, PROGRAMS

# Features known at prediction time. All have low cardinality, so identical dues train as one weighted row.
_FEATURE_COLUMNS = (
    "other_dues",
    "other_late",
    "gpa",
    "program",
    "due_month",
    "is_prepaid",
)

# The longer a student's history, the less the other features add, so they decay with the number of dues.
# Each candidate pair gives the due counts that halve the student-level and the due-level features.
_FEATURE_SCALE_CANDIDATES = ((1, 10), (3, 100), (10, 1000))
# One in this many students is held out as a validation set for choosing among the candidates.
_VALIDATION_MODULUS = 4

MAX_WEIGHT_PER_STUDENT = 10
# Task completion order affects the last digits of the coefficients. Rounding makes reruns reproducible.
_COEFFICIENT_DECIMALS = 4


def late_payment_risk(
    ledger: Ledger,
    first_day: date,
    last_day: date,
    max_weight_per_student: int = MAX_WEIGHT_PER_STUDENT,
) -> DataFrame:
    """Score the dues from ``first_day`` to ``last_day``, using only payments made before that period.

    ``baseline`` is the student's smoothed late rate, and ``was_late`` is the actual outcome. ``risk``
    falls back to the baseline unless the training data has both late and on-time dues. All past dues
    are used for training, but each student's total weight is capped at ``max_weight_per_student``
    so that a high-volume account, such as the cashiers' counter, does not dominate the model.
    """
    dues = materialize(_build_due_features(ledger, first_day, last_day))
    # Zero-fee dues cannot be late and would only add noise to the training data.
    training = materialize(
        dues.filter("is_past AND total_fee > 0")
        .withColumn(
            "is_set_aside",
            expr(f"pmod(xxhash64(student_id), {_VALIDATION_MODULUS}) = 0"),
        )
        .groupBy(*_FEATURE_COLUMNS, "is_set_aside", expr("double(was_late) AS label"))
        .agg(
            expr(
                f"count(*) * least(1, {max_weight_per_student} / (other_dues + 1)) AS weight"
            )
        )
    )
    has_both_classes = (
        training.filter("NOT is_set_aside")
        .selectExpr("min(label) < max(label)")
        .first()[0]
    )
    risk = (
        _fit_risk_model(training, _select_feature_scales(training))
        if has_both_classes
        else col("baseline")
    )
    return (
        dues.filter("NOT is_past")
        .withColumn("baseline", expr("(other_late + 1) / (other_dues + 3)"))
        .withColumn("risk", when(col("total_fee") > 0, risk).otherwise(0.0))
        .select("due_id", "student_id", "was_late", "baseline", "risk")
    )


def _select_feature_scales(training: DataFrame) -> tuple[int, int]:
    """Return the candidate scales with the lowest weighted squared error on the validation set."""
    fit_tasks = {
        str(scales): partial(
            _fit_risk_model, training.filter("NOT is_set_aside"), scales
        )
        for scales in _FEATURE_SCALE_CANDIDATES
    }
    risks = run_concurrently(training.sparkSession, fit_tasks).values()
    errors = (col("weight") * (risk - col("label")) ** 2 for risk in risks)
    validation_losses = training.filter("is_set_aside").agg(
        *(coalesce_zero(F.sum(e.cast("decimal(28,9)"))) for e in errors)
    )
    return min(zip(validation_losses.first(), _FEATURE_SCALE_CANDIDATES))[1]


def _build_feature_exprs(fading: tuple[int, int]) -> list[str]:
    fast_decay, slow_decay = (f"{scale} / (other_dues + {scale})" for scale in fading)
    return [
        "ln((other_late + 1) / (other_dues - other_late + 2))",
        f"{fast_decay} * coalesce(gpa - 3, 0)",
        f"IF(gpa = 0, {fast_decay}, 0)",
        *(f"IF(program = '{program}', {fast_decay}, 0)" for program in PROGRAMS),
        f"{slow_decay} * coalesce(gpa - 3, 0)",
        f"IF(due_month <= 7, {slow_decay}, 0)",
        f"IF(is_prepaid, {slow_decay}, 0)",
    ]


def _fit_risk_model(training: DataFrame, fading: tuple[int, int]) -> Column:
    """Fit the model and return it as a column expression, which scores faster than ``transform``."""
    features = _build_feature_exprs(fading)
    vector = array_to_vector(expr(f"array({', '.join(features)})"))
    estimator = LogisticRegression(weightCol="weight", regParam=0.001, tol=1e-5)
    model = estimator.fit(training.withColumn("features", vector))
    terms = [(model.intercept, "1"), *zip(model.coefficients, features)]
    log_odds = " + ".join(
        f"{coefficient:.{_COEFFICIENT_DECIMALS}f}D * ({sql})"
        for coefficient, sql in terms
    )
    return expr(f"1 / (1 + exp(-({log_odds})))")


def compute_mean_squared_errors(scored: DataFrame) -> DataFrame:
    """Return one row with the mean squared error of the ``model`` and the ``baseline``."""
    return scored.selectExpr(
        "avg(pow(risk - double(was_late), 2)) AS model",
        "avg(pow(baseline - double(was_late), 2)) AS baseline",
    )


def _build_due_features(ledger: Ledger, first_day: date, last_day: date) -> DataFrame:
    """Build features for each due up to ``last_day``, excluding a past due's own label to avoid leakage."""
    dues = materialize(
        _add_late_label(
            ledger["dues"].filter(col("due_date") <= last_day), ledger["payments"]
        )
        .withColumn("first_day", lit(first_day))
        .selectExpr(
            "due_id",
            "student_id",
            "total_fee",
            "was_late",
            "due_date < first_day AS is_past",
            "month(due_date) AS due_month",
            # Evaluate a past due as of the preceding anniversary of `first_day`, to match the scoring cutoff.
            "coalesce(first_paid < add_months(first_day,"
            " 12 * int(least(0, floor(months_between(due_date, first_day) / 12)))), false)"
            " AS is_prepaid",
        )
    )
    student_features = (
        dues.groupBy("student_id")
        .agg(
            expr("count_if(is_past) AS past_dues"),
            expr("count_if(is_past AND was_late) AS past_late"),
        )
        .join(
            ledger["students"].select("student_id", "gpa", "program"),
            "student_id",
            "left",
        )
    )
    return dues.join(
        repartition_for_skew_join(student_features, "student_id"), "student_id"
    ).selectExpr(
        *dues.columns,
        "gpa",
        "program",
        "past_dues - int(is_past) AS other_dues",
        "past_late - int(is_past AND was_late) AS other_late",
    )


def _add_late_label(dues: DataFrame, payments: DataFrame) -> DataFrame:
    """Add ``was_late`` and ``first_paid``. Each window partition has at most one row per calendar day."""
    events = union_all(
        [
            dues.selectExpr(*BILL_KEY, "due_date AS day", "true AS is_due"),
            payments.selectExpr(*BILL_KEY, "payment_date AS day", "amount_paid"),
        ]
    )
    cumulative_window = Window.partitionBy(*BILL_KEY).orderBy("day")
    paid_by_due_date = (
        events.groupBy(*BILL_KEY, "day")
        .agg(expr("bool_or(is_due) AS is_due"), expr("sum(amount_paid) AS paid"))
        .withColumns(
            {
                "paid_in_time": F.sum("paid").over(cumulative_window),
                "first_paid": expr("min(IF(paid IS NULL, NULL, day))").over(
                    cumulative_window
                ),
            }
        )
        .filter("is_due")
        .selectExpr(*BILL_KEY, "day AS due_date", "paid_in_time", "first_paid")
    )
    join_keys = [*BILL_KEY, "due_date"]
    return dues.join(
        repartition_for_skew_join(paid_by_due_date, *join_keys), join_keys
    ).withColumn("was_late", expr("coalesce(paid_in_time, 0) < total_fee"))
