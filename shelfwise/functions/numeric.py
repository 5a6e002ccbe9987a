"""Money types and rounding/ratio expressions.

Money stays ``decimal(18,2)`` through every sum. Ratios are taken on doubles
and rounded half away from zero with an explicit floor expression, which
behaves identically in Spark and in other SQL engines (the built-in ``round``
on doubles does not).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)
RATE = DecimalType(6, 4)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c) -> Column:
    """Cast an expression to the money type ``decimal(18,2)``."""
    return _col(c).cast(MONEY)


def round_half_away(c, scale: int = 2) -> Column:
    """Round a double half away from zero to ``scale`` decimals (NULL stays NULL)."""
    x = _col(c).cast("double")
    factor = float(10**scale)
    return F.signum(x) * F.floor(F.abs(x) * factor + F.lit(0.5)) / F.lit(factor) + F.lit(0.0)


def rounded_ratio(num, den, scale: int = 2, factor: int = 1) -> Column:
    """``factor x num / den`` of counts or money, rounded half away from zero as a double.

    The division is done in decimals, so exact ties round as they are written
    (23 of 4,000 is 0.575 %, which gives 0.58). NULL on a zero or NULL denominator.
    """
    exact = DecimalType(20, 2)
    return F.round(F.try_divide(_col(num).cast(exact) * F.lit(factor), _col(den).cast(exact)), scale).cast("double")


def rounded_mean(c, scale: int = 2) -> Column:
    """Mean of money or rounded figures, rounded half away from zero as a double.

    Taken in decimals, so the mean of 1.00 and 1.01 gives 1.01.
    """
    return F.round(F.avg(_col(c).cast(DecimalType(26, 12))), scale).cast("double")


def share_at_most(part, total, percent: float) -> Column:
    """Whether ``part`` is at most ``percent`` % of ``total``, compared exactly; NULL without a total."""
    limit = _col(total).cast(DecimalType(24, 2)) * F.lit(Decimal(str(percent))).cast(DecimalType(8, 4))
    return F.when(_col(total) != 0, _col(part).cast(DecimalType(24, 2)) * F.lit(100) <= limit)


def ratio(num, den) -> Column:
    """``num / den`` as a double, NULL when the denominator is zero or NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def ratio_or_zero(num, den) -> Column:
    """``num / den`` as a double, 0 on a zero denominator (BI ``DIVIDE`` semantics)."""
    return F.coalesce(ratio(num, den), F.lit(0.0))


def pct(num, den, scale: int | None = 2) -> Column:
    """100 x num / den, rounded half away from zero (unrounded when scale is None)."""
    if scale is not None:
        return rounded_ratio(num, den, scale, factor=100)
    return F.try_divide(F.lit(100.0) * _col(num).cast("double"), _col(den).cast("double"))
