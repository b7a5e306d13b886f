"""Numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest finite half-precision value and the point from which rounding overflows.
_HALF_MAX = 65504.0
_HALF_OVERFLOW = 65520.0


def half_precision(c: str | Column) -> Column:
    """Round a double to the nearest IEEE half-precision value, returned as a float.

    The spacing of half-precision values around ``x`` is ``2**(e - 10)`` with
    ``e = max(floor(log2 |x|), -14)``; rounding is half to even (``rint``).
    0.92 becomes 0.919921875.  Magnitudes that overflow become infinite.
    """
    x = F.col(c) if isinstance(c, str) else c
    exponent = F.greatest(F.floor(F.log2(F.abs(x))), F.lit(-14))
    unit = F.pow(F.lit(2.0), exponent - 10)
    rounded = F.rint(x / unit) * unit
    inf = F.lit(float("inf"))
    return (
        F.when(x.isNull(), None)
        .when(x >= _HALF_OVERFLOW, inf)
        .when(x <= -_HALF_OVERFLOW, -inf)
        .when(x == 0, x)
        .otherwise(F.least(F.greatest(rounded, F.lit(-_HALF_MAX)), F.lit(_HALF_MAX)))
        .cast("float")
    )


def threshold_flag(c: str | Column, bound: float) -> Column:
    """1 when the value is above ``bound``, 0 when at or below it, null when null."""
    x = F.col(c) if isinstance(c, str) else c
    return F.when(x > bound, 1).when(x <= bound, 0).cast("int")
