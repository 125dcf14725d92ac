"""Tail probabilities for the drift tests, computed by series expansion with an absolute error below 1e-9."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_KOLMOGOROV_TERMS = 40
_KOLMOGOROV_LOWER_CUTOFF = 0.15
_STIRLING_SHIFT = 16


def _log_gamma(value: Column) -> Column:
    """Approximate the log-gamma function with Stirling's series.

    The argument is shifted up for accuracy, and the gamma recurrence relation undoes the shift.
    """
    shifted = value + _STIRLING_SHIFT
    stirling = (
        (shifted - 0.5) * F.log(shifted)
        - shifted
        + 0.5 * math.log(2 * math.pi)
        + F.pow(shifted, -1) / 12
        - F.pow(shifted, -3) / 360
        + F.pow(shifted, -5) / 1260
    )
    offsets = F.sequence(F.lit(0), F.lit(_STIRLING_SHIFT - 1))
    return F.aggregate(
        offsets, stirling, lambda acc, offset: acc - F.log(value + offset)
    )


def chi_square_tail(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Return P(X >= statistic) for a chi-square variable, using the lower incomplete gamma series."""
    shape, x = degrees_of_freedom / 2, statistic / 2
    # For x > shape + margin the tail is below 1e-20; otherwise 2 * margin terms are enough.
    margin = 12 * F.sqrt(shape) + 50
    term_indices = F.sequence(F.ceil(2 * margin), F.lit(1))
    series_sum = F.aggregate(
        term_indices, F.lit(1.0), lambda acc, n: 1 + acc * x / (shape + n)
    )
    cdf = series_sum * F.exp(shape * F.log(x) - x - _log_gamma(shape + 1))
    return (
        F.when(statistic <= 0, 1.0)
        .when(x > shape + margin, 0.0)
        .when(statistic.isNotNull(), F.greatest(1 - cdf, F.lit(0.0)))
    )


def normal_two_sided_tail(z: Column) -> Column:
    """Return P(|Z| >= |z|) for a standard normal variable, whose square is chi-square with one degree of freedom."""
    return chi_square_tail(F.pow(z, 2), F.lit(1))


def kolmogorov_tail(point: Column) -> Column:
    """Return the upper tail probability of the limiting Kolmogorov distribution."""
    term_indices = F.sequence(F.lit(_KOLMOGOROV_TERMS), F.lit(1))
    alternating_sum = F.aggregate(
        term_indices, F.lit(0.0), lambda acc, k: F.exp(-2 * F.pow(k * point, 2)) - acc
    )
    return F.when(point < _KOLMOGOROV_LOWER_CUTOFF, 1.0).otherwise(2 * alternating_sum)
