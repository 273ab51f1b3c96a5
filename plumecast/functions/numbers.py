"""Numeric column expressions: missing values, floating-point tolerance and order-independent sums."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, lit, rint, try_divide, when

# Differences below this threshold are treated as floating-point noise.
FLOAT_TOLERANCE = 1e-9

# Adding and subtracting this rounds a double to a multiple of 2**-20.
_COARSE_ROUNDING_OFFSET = 1.5 * 2.0**32


def finite(number: Column) -> Column:
    """Replace NaN and infinities with null, which represents missing values throughout the library."""
    return when(F.abs(number) < math.inf, number)


def stable_round(number: Column, decimals: int = 9) -> Column:
    """Round so that values differing only by floating-point noise compare equal. Normalizes -0.0 to 0.0."""
    return rint(number * 10.0**decimals) / 10.0**decimals + 0.0


def denoised(number: Column) -> Column:
    """Replace values within `FLOAT_TOLERANCE` of zero with exactly 0."""
    return when(F.abs(number) < FLOAT_TOLERANCE, 0.0).otherwise(number)


def usable_scale(spread: Column, flat: Column | float = 1.0) -> Column:
    """Return `spread` as a safe divisor, falling back to `flat` for a constant series."""
    return when(spread < FLOAT_TOLERANCE, flat).otherwise(spread)


def stable_sum(number: Column) -> Column:
    """Compute a floating-point sum that does not depend on row order or partitioning.

    Each value is split into a coarse part and a remainder. Both have few enough significant bits that,
    at typical sensor magnitudes, they sum without rounding error. Otherwise, downstream tree splits and
    time warping paths would amplify a last-digit difference into a visibly different result.
    """
    coarse = (number + _COARSE_ROUNDING_OFFSET) - _COARSE_ROUNDING_OFFSET
    return F.sum(coarse) + F.sum(number - coarse)


def normal_density(x: Column, mean: Column, variance: Column) -> Column:
    return exp(-(x - mean) * (x - mean) * try_divide(lit(0.5), variance)) * F.pow(
        2 * math.pi * variance, -0.5
    )
