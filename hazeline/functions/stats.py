"""Aggregate expressions that compare two series. Undefined statistics are null, not errors."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    count_if,
    covar_pop,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    var_pop,
    when,
)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with a logical AND."""
    return reduce(operator.and_, conditions)


def has_variance(values: Column | str) -> Column:
    """Check for at least two distinct values. A constant's computed variance may not be 0."""
    return F.min(values) < F.max(values)


def rmse(predicted: Column, actual: Column) -> Column:
    """Compute the root mean squared error."""
    return sqrt(_mean_square(predicted - actual))


def r_squared(predicted: Column, actual: Column) -> Column:
    """Compute the coefficient of determination, which may be negative."""
    unexplained_ratio = try_divide(_mean_square(predicted - actual), var_pop(actual))
    return when(has_variance(actual), 1 - unexplained_ratio)


def correlation(left: Column, right: Column) -> Column:
    """Compute the Pearson correlation coefficient."""
    std_product = stddev_pop(left) * stddev_pop(right)
    return when(
        has_variance(left) & has_variance(right),
        try_divide(covar_pop(left, right), std_product),
    )


def parity(left: Column, right: Column) -> Column:
    """Return a struct of paired, left-only and right-only counts, and `right - left` statistics."""
    difference = right - left
    return struct(
        count(difference).alias("n_compared"),
        count_if(left.isNotNull() & right.isNull()).alias("only_left"),
        count_if(left.isNull() & right.isNotNull()).alias("only_right"),
        F.max(F.abs(difference)).alias("max_abs_diff"),
        avg(difference).alias("mean_diff"),
    )


def _mean_square(values: Column) -> Column:
    return avg(values * values)
