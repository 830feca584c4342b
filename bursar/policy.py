"""Business dates, rates and thresholds set by the bursar's office."""

from datetime import date
from decimal import Decimal

# Jobs never read the system clock, so reruns are deterministic. This is the default for "today"
# unless the caller overrides it; modified rows are timestamped at midnight on that date.
BUSINESS_DATE = date(2025, 4, 15)

# Daily fine rates: the rate applied whenever a due becomes Overdue, and the rate a late-fine run requests.
OVERDUE_FINE_PER_DAY = Decimal("100.00")
LATE_FINE_PER_DAY = Decimal("25.00")

# The term for which the next billing run creates dues.
NEXT_ACADEMIC_YEAR = "2025-26"
NEXT_DUE_DATE = date(2025, 10, 10)

# Merit award tiers as (minimum GPA, label).
MERIT_TIERS = (
    (Decimal("3.80"), "Eligible: VC Merit Award (100%)"),
    (Decimal("3.50"), "Eligible: Dean List (75%)"),
    (Decimal("3.20"), "Eligible: Academic Excellence (50%)"),
)

# GPA brackets as (minimum GPA, label), and the fallback bracket.
GPA_BRACKETS = (
    (Decimal("3.80"), "3.80 - 4.00 (Outstanding)"),
    (Decimal("3.50"), "3.50 - 3.79 (Excellent)"),
    (Decimal("3.20"), "3.20 - 3.49 (Very Good)"),
    (Decimal("2.80"), "2.80 - 3.19 (Good)"),
)
LOWEST_GPA_BRACKET = "Below 2.80"

# Status bands as (minimum collection rate in percent, colour), and the fallback for lower rates.
COLLECTION_BANDS = ((80, "green"), (50, "orange"))
LOWEST_COLLECTION_BAND = "red"

# Ageing buckets as (minimum days past due, label), and the bucket for dues not yet past due.
AGE_BUCKETS = ((91, "over 90"), (61, "61-90"), (31, "31-60"), (1, "1-30"))
YOUNGEST_AGE_BUCKET = "not due"
