"""Assess and apply late fines."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, greatest, isnotnull, when

from bursar.functions.dates import days_since, midnight_timestamp
from bursar.functions.money import coalesce_zero
from bursar.ledger import Change, Ledger
from bursar.policy import LATE_FINE_PER_DAY, OVERDUE_FINE_PER_DAY
from bursar.schema import DUES, MONEY

FINED_DUES_TABLE = "last_fined_dues"


def compute_overdue_fine(old_fine: Column, days_late: Column) -> Column:
    """Return the fine on transition to Overdue: the greater of ``old_fine`` and the accrued daily fine.

    A null ``old_fine`` stays null. A null ``days_late`` leaves the fine unchanged.
    """
    new_fine = greatest(old_fine, days_late * OVERDUE_FINE_PER_DAY)
    return when(isnotnull(old_fine), new_fine.cast(MONEY))


def assess_late_fines(
    ledger: Ledger,
    today: date,
    rate: Decimal = LATE_FINE_PER_DAY,
    corrected: bool = False,
) -> DataFrame:
    """Return all dues with late fines applied, adding ``fined`` and, for fined dues, ``days_late``.

    Unpaid and Partial dues past their due date become Overdue. By default the fine comes from
    :func:`compute_overdue_fine`, so ``rate`` has no effect. With ``corrected=True``, ``rate`` applies
    and a null fine is treated as 0. Dues that are already Overdue are skipped, so reruns are idempotent.
    """
    days_late = days_since("due_date", today)
    is_open = expr("status IS NOT NULL AND status IN ('Unpaid', 'Partial')")
    is_late = is_open & (col("due_date") < today)
    if corrected:
        fine = greatest(coalesce_zero("late_fine"), days_late * rate).cast(MONEY)
    else:
        fine = compute_overdue_fine(col("late_fine"), days_late)
    return ledger["dues"].withColumns(
        {
            "fined": is_late,
            "days_late": when(is_late, days_late),
            "status": when(is_late, "Overdue").otherwise(col("status")),
            "late_fine": when(is_late, fine).otherwise(col("late_fine")),
            "last_updated": when(is_late, midnight_timestamp(today)).otherwise(
                col("last_updated")
            ),
        }
    )


def impose(assessed_dues: DataFrame) -> Change:
    """Upsert the dues fined by :func:`assess_late_fines` and overwrite the fined dues table."""
    fined_dues = assessed_dues.filter("fined")
    fine_records = fined_dues.select("due_id", "student_id", "days_late", "late_fine")
    return Change(
        upsert={"dues": DUES.conform(fined_dues)},
        replace={FINED_DUES_TABLE: fine_records},
    )
