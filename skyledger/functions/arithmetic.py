"""Numeric helpers."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_HALF_TOLERANCE = 1e-9
_LARGEST_WITH_FRACTION = 2.0**52


def is_finite(value: Column) -> Column:
    """Return whether the value is neither NaN nor infinite."""
    return F.abs(value) < math.inf


def round_half_away(value: Column, decimals: int) -> Column:
    """Round half away from zero, treating values within 1e-9 of the midpoint as ties.

    Floating-point sums depend on summation order. The tolerance prevents a mean such as 20.005
    from rounding up in one run and down in the next. NaN and infinite values are returned unchanged.
    """
    scale = 10.0**decimals
    scaled = F.abs(value) * scale
    rounded = F.floor(scaled + (0.5 + _HALF_TOLERANCE * scale))
    signed = F.when(value < 0, -rounded).otherwise(rounded)
    return F.when(scaled < _LARGEST_WITH_FRACTION, signed / scale).otherwise(value)
