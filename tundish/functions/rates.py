"""Rate, aggregation and rounding helpers shared by the reports."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from tundish.functions import ColumnOrName, as_column


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator`` as a percentage, or null if the denominator is zero."""
    return F.try_divide(as_column(numerator) * 100.0, denominator)


def round_half_up(value: ColumnOrName, digits: int) -> Column:
    """Round a double, with ties rounded away from zero.

    Scaling first determines ties from the binary value. ``F.round(value, digits)`` uses the shortest
    decimal representation instead, and would round 23 / 4,000 to 0.58% rather than 0.57%.
    """
    scale = 10.0**digits
    return F.round(as_column(value) * scale) / scale


def round_half_even(value: ColumnOrName, digits: int) -> Column:
    """Round a double like :func:`round_half_up`, but with ties rounded to even."""
    scale = 10.0**digits
    return F.rint(as_column(value) * scale) / scale


def count_true(flag: ColumnOrName) -> Column:
    """Count the true values in a group, returning null if all values are null."""
    return F.sum(as_column(flag).cast("int"))


def sum_where(condition: Column, amount: ColumnOrName | int) -> Column:
    """Sum ``amount`` over the rows in a group that match ``condition``, returning 0 if none do."""
    return F.sum(F.when(condition, as_column(amount)).otherwise(0))


def sum_columns(*names: str) -> list[Column]:
    """Build a sum aggregate for each column, aliased to its original name."""
    return [F.sum(name).alias(name) for name in names]


def any_true(flag: ColumnOrName) -> Column:
    """Check whether any value in a group is true, treating null as false."""
    return F.bool_or(is_true(flag))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine row-level conditions with logical OR."""
    return reduce(or_, conditions)


def is_true(flag: ColumnOrName) -> Column:
    """Check whether a flag is true, treating null as false."""
    return as_column(flag).eqNullSafe(True)
