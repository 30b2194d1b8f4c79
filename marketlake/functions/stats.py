"""Numeric predicates, and statistical functions that return null when undefined."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    covar_pop,
    get,
    log,
    min_by,
    shiftright,
    stddev_pop,
    struct,
    try_divide,
    when,
)

# Spark orders NaN above infinity, so a comparison with infinity excludes both.
_INFINITY = float("inf")


def is_finite(value: Column) -> Column:
    """Check that the value is neither NaN nor infinite."""
    return F.abs(value) < _INFINITY


def is_positive(value: Column) -> Column:
    """Check that the value is finite and positive. Two bounds allow Parquet predicate pushdown."""
    return (value > 0) & (value < _INFINITY)


def is_non_negative(value: Column) -> Column:
    """Check that the value is finite and non-negative."""
    return (value >= 0) & (value < _INFINITY)


def clip(value: Column, limit: float) -> Column:
    """Clip the value to ``[-limit, limit]``, preserving nulls."""
    return when(value > limit, limit).when(value < -limit, -limit).otherwise(value)


def log_ratio(numerator: Column, denominator: Column) -> Column:
    """Return the natural log of the ratio of two positive values.

    The result is finite even if the ratio overflows or underflows a double.
    """
    ratio = numerator / denominator
    return when(is_positive(ratio), log(ratio)).otherwise(
        log(numerator) - log(denominator)
    )


def midpoint(low: Column, high: Column) -> Column:
    """Return the mean of two values without overflowing."""
    return low / 2 + high / 2


def sorted_median(values: Column) -> Column:
    """Return the median of a sorted array."""
    size = array_size(values)
    low = shiftright(size - 1, 1)
    high = shiftright(size, 1)
    return midpoint(get(values, low), get(values, high))


def varies(value: Column) -> Column:
    """Aggregate function: check whether the column is non-constant.

    Compares min and max because rounding errors can give a constant column a nonzero variance.
    """
    return F.min(value) < F.max(value)


def correlation(x: Column, y: Column) -> Column:
    """Aggregate function: return the Pearson correlation over rows where both values are non-null.

    The result is null if either column is constant.
    """
    x, y = when(y.isNotNull(), x), when(x.isNotNull(), y)
    corr = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(varies(x) & varies(y), clip(corr, 1.0))


def min_row(columns: list[str]) -> Column:
    """Aggregate function: return a struct of ``columns`` from the row sorted first, nulls last."""
    sort_keys = [key for name in columns for key in (col(name).isNull(), col(name))]
    return min_by(struct(*columns), struct(*sort_keys))
