"""Column builders shared by the reports: exact means, rates and RAG statuses.

All money is decimal.  Means and rates are computed as exact decimal
quotients (at least 16 fractional digits for any realistic count) and then
rounded half away from zero to two places, the way a SQL ``NUMERIC`` round
does.  Doubles appear only in the final, already-rounded result.  ``avg`` of a
decimal is never used: it rounds its quotient to few places and a second
round could then go the wrong way.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

APPROVED = "Approved"
DENIED = "Denied"

GREEN, AMBER, RED = "Green", "Amber", "Red"

# Display colours of the three statuses (standard traffic-light palette).
DEFAULT_COLORS: Mapping[str, str] = {GREEN: "#00B050", AMBER: "#FFC000", RED: "#FF0000"}

# Published KPI thresholds.
FRAUD_GREEN_BELOW = 20
FRAUD_RED_ABOVE = 30
APPROVAL_GREEN_FROM = 80
APPROVAL_RED_BELOW = 60
AVG_CLAIM_GREEN_BELOW = 45000
AVG_CLAIM_RED_ABOVE = 70000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def count_where(cond: Column) -> Column:
    """Rows where ``cond`` is true (NULL counts as false); 0 over no rows."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def is_fraud(col: Column | str = "fraud_reported") -> Column:
    return _col(col) == F.lit(True)


def is_approved(col: Column | str = "claim_status") -> Column:
    return _col(col) == F.lit(APPROVED)


def is_denied(col: Column | str = "claim_status") -> Column:
    return _col(col) == F.lit(DENIED)


def exact_ratio(num: Column, den: Column) -> Column:
    """Unrounded ``num / den`` as a high-scale decimal; NULL when ``den`` is 0 or NULL.

    ``num`` should be a decimal with at most 22 digits (a sum of money or a
    scaled count) so that the quotient keeps 16 or more fractional digits.
    """
    return F.try_divide(num, den.cast("decimal(20,0)"))


def round2(value: Column) -> Column:
    """Round a decimal half away from zero to 2 places and hand it out as a double."""
    return F.round(value, 2).cast("double")


def mean2(total: Column, n: Column) -> Column:
    """Exact mean ``total / n`` of a decimal sum, rounded to 2 places; NULL when n = 0."""
    return round2(exact_ratio(total.cast("decimal(22,2)"), n))


def pct_exact(part: Column, whole: Column) -> Column:
    """Unrounded ``100 * part / whole`` of two counts as a decimal."""
    return exact_ratio((part.cast("long") * 100).cast("decimal(22,0)"), whole)


def pct2(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` rounded to 2 places; NULL when ``whole`` is 0."""
    return round2(pct_exact(part, whole))


def money_sum(col: Column | str) -> Column:
    """Exact sum of a ``decimal(12,2)`` column as ``decimal(22,2)``."""
    return F.sum(_col(col)).cast("decimal(22,2)")


def fraud_status(rate: Column) -> Column:
    """Fraud rate %: Green below 20, Amber 20 to 30 inclusive, Red above 30."""
    return (F.when(rate < FRAUD_GREEN_BELOW, F.lit(GREEN))
            .when(rate <= FRAUD_RED_ABOVE, F.lit(AMBER))
            .when(rate > FRAUD_RED_ABOVE, F.lit(RED)))


def approval_status(rate: Column) -> Column:
    """Approval rate %: Green from 80, Amber 60 to under 80, Red below 60."""
    return (F.when(rate >= APPROVAL_GREEN_FROM, F.lit(GREEN))
            .when(rate >= APPROVAL_RED_BELOW, F.lit(AMBER))
            .when(rate < APPROVAL_RED_BELOW, F.lit(RED)))


def avg_claim_status(mean: Column) -> Column:
    """Average claim: Green below 45,000, Amber 45,000 to 70,000 inclusive, Red above."""
    return (F.when(mean < AVG_CLAIM_GREEN_BELOW, F.lit(GREEN))
            .when(mean <= AVG_CLAIM_RED_ABOVE, F.lit(AMBER))
            .when(mean > AVG_CLAIM_RED_ABOVE, F.lit(RED)))


def status_color(status: Column, colors: Mapping[str, str] | None = None) -> Column:
    """Display colour of a status; NULL for a NULL status."""
    colors = dict(colors or DEFAULT_COLORS)
    lookup = F.create_map(*[F.lit(x) for kv in colors.items() for x in kv])
    return F.try_element_at(lookup, status) if colors else F.lit(None).cast("string")


def worst_status(*statuses: Column) -> Column:
    """The worst of several statuses, Red over Amber over Green; NULL if all are NULL."""
    rank = [F.when(s == RED, 3).when(s == AMBER, 2).when(s == GREEN, 1) for s in statuses]
    worst = F.greatest(*rank)
    return F.when(worst == 3, F.lit(RED)).when(worst == 2, F.lit(AMBER)).when(worst == 1, F.lit(GREEN))


def month_start(date_col: Column | str) -> Column:
    """First day of the calendar month of a date, as a date."""
    return F.trunc(_col(date_col), "month")


def claim_status_expected(fraud: Column) -> Column:
    """Status implied by the fraud flag: Denied when true, Approved otherwise."""
    return F.when(fraud == F.lit(True), F.lit(DENIED)).otherwise(F.lit(APPROVED))
