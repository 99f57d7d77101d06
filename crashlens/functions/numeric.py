"""Percentages and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percentage(part: Column, whole: Column) -> Column:
    """part / whole * 100 as doubles, dividing first.

    A zero or NULL denominator gives NULL instead of failing the job; NaN
    propagates.
    """
    return F.try_divide(part.cast("double"), whole.cast("double")) * F.lit(100)


def round_half_away(x: Column, digits: int = 2) -> Column:
    """Round to ``digits`` decimals with halves away from zero.

    Computed as the nearest integer to x * 10^digits, divided back, so the
    result does not depend on how a decimal rounding mode treats the binary
    value of x. NULL and NaN pass through.
    """
    scale = float(10 ** digits)
    return F.round(x * F.lit(scale)) / F.lit(scale)
