"""Numeric column helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Smaller magnitudes are treated as floating-point error, such as the result of sin(2 * pi).
ZERO_TOLERANCE = 1e-9


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null so that it does not propagate through averages."""
    return F.when(~F.isnan(value), value)


def zero_if_null(value: Column) -> Column:
    return F.coalesce(value, F.lit(0))


def snap_to_zero(value: Column) -> Column:
    """Replace values whose magnitude is below ``ZERO_TOLERANCE`` with exactly zero."""
    return F.when(F.abs(value) < ZERO_TOLERANCE, 0.0).otherwise(value)


def clip_non_negative(value: Column) -> Column:
    """Replace negative, NaN and null case counts with zero, without rounding."""
    return F.greatest(F.lit(0.0), F.nanvl(value.cast("double"), F.lit(0.0)))
