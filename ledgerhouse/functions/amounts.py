"""Relative gap between two amounts, in percent of the larger one."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The gap is reported in units of 0.0001 percent, i.e. 100 * (1 - smaller / larger) with
# four decimals, so one unit of the quotient is 1e-6 of the larger amount.
_UNITS_PER_ONE = 1_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def relative_difference(a, b, result_type: str = "decimal(20,4)") -> Column:
    """``100 * (1 - smaller / larger)`` rounded half away from zero to 4 decimals.

    * both NULL -> NULL; exactly one NULL, or equal amounts -> 0
    * larger amount 0 and the amounts differ -> NULL (the quotient is undefined)
    * a gap too large for ``result_type`` -> NULL
    * two negative amounts give a negative gap; opposite signs give more than 100.

    The rounding is done in exact integer arithmetic on the decimals: with ``d`` the
    (non-negative) difference and ``h`` the larger amount, the gap in 1e-4 units is
    ``sign(h) * floor((2e6 * d + |h|) / (2 * |h|))``. This never rounds the quotient
    twice, so the fourth decimal is exact for any decimal input.
    """
    a, b = _col(a), _col(b)
    lo = F.least(a, b)
    hi = F.greatest(a, b)
    diff = hi - lo
    mag = F.abs(hi)
    above, below = diff * F.lit(2 * _UNITS_PER_ONE) + mag, mag * F.lit(2)
    units = (above - above % below) / below  # whole, so the decimal division is exact
    signed = F.when(hi < 0, -units).otherwise(units)
    gap = (signed.cast("decimal(30,0)") * F.lit(0.0001).cast("decimal(4,4)")).try_cast(result_type)
    zero = F.lit(0).cast(result_type)
    return (
        F.when(a.isNull() & b.isNull(), F.lit(None).cast(result_type))
        .when(a.isNull() | b.isNull() | (a == b), zero)
        .when(hi == 0, F.lit(None).cast(result_type))
        .otherwise(gap)
    )


def exact_mean(total, count, scale: int = 8, result_type: str = "decimal(20,8)") -> Column:
    """``total / count`` rounded half away from zero to ``scale`` decimals, exactly.

    ``total`` is a decimal with at most ``scale`` decimals and ``count`` a positive integer;
    the result is NULL when ``count`` is 0 or ``total`` is NULL. The quotient of the
    unscaled total by the count is floored in decimal arithmetic, corrected by one if the
    division rounded up, and the remainder decides the last digit, so nothing is rounded twice.
    """
    total, count = _col(total), _col(count)
    unit = 10 ** scale
    one_unit = F.lit("0." + "0" * (scale - 1) + "1").cast(f"decimal({scale + 1},{scale})")
    n = count.cast("decimal(20,0)")
    # Unscaled |total| as an integer: decimal(28,8) * decimal(9,0) stays within 38 digits.
    scaled = (F.abs(total).cast(f"decimal(28,{scale})")
              * F.lit(unit).cast(f"decimal({len(str(unit))},0)")).cast("decimal(38,0)")
    q0 = F.floor(scaled / n).cast("decimal(38,0)")
    q = F.when(q0 * n > scaled, q0 - 1).otherwise(q0)
    rem = scaled - q * n
    rounded = F.when(rem * 2 >= n, q + 1).otherwise(q)
    signed = F.when(total < 0, -rounded).otherwise(rounded)
    value = signed.cast(f"decimal({38 - scale - 2},0)") * one_unit
    return F.when(count > 0, value.cast(result_type))
