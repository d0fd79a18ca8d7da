"""Money arithmetic.

Amounts are summed as DECIMAL(18,2) so totals do not depend on row order, and
rounded once at the end, half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c) -> Column:
    """An amount column as an exact two-decimal value."""
    return _col(c).cast(MONEY)


def money_sum(c, null_as_zero: bool = True) -> Column:
    """Exact sum of an amount column; an empty or all-null group gives 0."""
    total = F.sum(money(c))
    return F.coalesce(total, F.lit(0).cast(MONEY)) if null_as_zero else total


def round_half_up(c, digits: int) -> Column:
    """Round half away from zero and return a double."""
    return F.round(_col(c), digits).cast("double")


def exact_ratio(num, den, digits: int) -> Column:
    """num / den of whole numbers, rounded once, half away from zero; null unless den is positive.

    Computed on integers, so a quotient just below a half is never rounded up on the way.
    """
    n, d = _col(num).cast("decimal(38,0)"), _col(den).cast("decimal(38,0)")
    steps = F.call_function("div", F.abs(n) * F.lit(2 * 10 ** digits) + d, F.when(d > 0, d * F.lit(2)))
    return F.when(n < 0, -steps).otherwise(steps).cast("double") / F.lit(float(10 ** digits))


def pct_of_counts(part, whole, digits: int = 1) -> Column:
    """100 * part / whole from integer counts, rounded exactly; null when whole is 0."""
    return exact_ratio(_col(part).cast("decimal(38,0)") * F.lit(100), whole, digits)
