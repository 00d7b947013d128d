"""Exact ratio arithmetic on integer columns.

Reports round ratios of counts to two places, half away from zero, from the
exact ratio. Floating-point ``round`` disagrees between engines on half-way
cases such as 201/200, so the rounding is done in integer arithmetic on
DECIMAL(38, 0), which cannot overflow for 64-bit inputs. Threshold tests on
rates use cross-multiplication for the same reason.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_WIDE = T.DecimalType(38, 0)


def _c(value) -> Column:
    return value if isinstance(value, Column) else F.col(value)


def rounded_ratio(numerator, denominator, places: int = 2, scale: int = 1) -> Column:
    """``round(scale * numerator / denominator, places)`` as a double, half away from zero.

    NULL when the denominator is NULL or zero, or the numerator is NULL.
    """
    unit = 10 ** places
    n = _c(numerator).cast(_WIDE) * F.lit(scale * unit).cast(_WIDE)
    d = F.nullif(_c(denominator).cast(_WIDE), F.lit(0).cast(_WIDE))
    # Integer division: a decimal quotient keeps few places and would be rounded twice.
    magnitude = F.call_function("div", F.abs(n) * 2 + F.abs(d), F.abs(d) * 2)
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    return (magnitude * sign).cast(T.DoubleType()) / F.lit(float(unit))


def ratio_at_least(numerator, denominator, threshold_num: int, threshold_den: int = 1) -> Column:
    """True when ``numerator / denominator >= threshold_num / threshold_den``.

    Exact for any sign; NULL (treated as false by ``when``) when the
    denominator is NULL or zero. Uses ``n * d * tden >= tnum * d * d``, which
    multiplies both sides by the positive ``d * d``.
    """
    n = _c(numerator).cast(_WIDE)
    d = F.nullif(_c(denominator).cast(_WIDE), F.lit(0).cast(_WIDE))
    return n * d * F.lit(threshold_den) >= F.lit(threshold_num) * d * d


def ratio_at_most(numerator, denominator, threshold_num: int, threshold_den: int = 1) -> Column:
    """True when ``numerator / denominator <= threshold_num / threshold_den``."""
    n = _c(numerator).cast(_WIDE)
    d = F.nullif(_c(denominator).cast(_WIDE), F.lit(0).cast(_WIDE))
    return n * d * F.lit(threshold_den) <= F.lit(threshold_num) * d * d


def zero_if_null(*names: str) -> list[Column]:
    """``coalesce(name, 0)`` for each column, keeping the name."""
    return [F.coalesce(F.col(name), F.lit(0).cast(T.LongType())).alias(name) for name in names]
