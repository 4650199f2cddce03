"""Special mathematical functions missing from Spark SQL, implemented with native expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tundish.functions import ColumnOrName, as_column

_N_TERMS = 80
_SERIES_THRESHOLD = 3.0
_DIRECT_FACTORS = 20


def two_sided_normal_tail(z: ColumnOrName) -> Column:
    """Return the two-sided tail probability of ``z`` under the standard normal distribution.

    Accurate to about 13 digits. Uses a power series near zero and Laplace's continued fraction in
    the tail, where the series would suffer catastrophic cancellation.
    """
    x = F.abs(z)
    doubled_density = F.exp(x * x / -2) * math.sqrt(2 / math.pi)
    indices_desc = F.sequence(F.lit(_N_TERMS), F.lit(1))
    series = F.aggregate(
        indices_desc, F.lit(1.0), lambda acc, n: 1 + acc * x * x / (2 * n + 1)
    )
    continued_fraction = F.aggregate(indices_desc, x, lambda acc, n: x + n / acc)
    return F.when(x < _SERIES_THRESHOLD, 1 - doubled_density * x * series).otherwise(
        doubled_density / continued_fraction
    )


def log_rising_factorial(base: ColumnOrName, count: ColumnOrName) -> Column:
    """Return the log of ``base * (base + 1) * ...`` with ``count`` factors, for a positive base.

    The logs of the leading factors are summed directly. The rest use the difference of two Stirling
    series, rearranged to avoid cancellation, so the cost is independent of ``count``.
    """
    base, count = as_column(base), as_column(count)
    head = F.aggregate(
        F.sequence(F.lit(0), F.lit(_DIRECT_FACTORS - 1)),
        F.lit(0.0),
        lambda acc, n: acc + F.when(n < count, F.log(base + n)).otherwise(0.0),
    )
    start = base + _DIRECT_FACTORS
    n_remaining = F.greatest(count - _DIRECT_FACTORS, F.lit(0))
    end = start + n_remaining
    tail = (start - 0.5) * F.log1p(n_remaining / start) + n_remaining * (F.log(end) - 1)
    return head + tail + _stirling_correction(end) - _stirling_correction(start)


def _stirling_correction(x: Column) -> Column:
    return 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5) - 1 / (1680 * x**7)
