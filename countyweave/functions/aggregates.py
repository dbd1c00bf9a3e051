"""Aggregate expressions that return null instead of failing on division by zero."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def exact_mean(value: str, places: int = 2) -> Column:
    """Return the mean of a decimal column, rounded once. Using ``avg`` would round twice and can misround near-ties."""
    return expr(f"round(try_divide(sum({value}), count({value})), {places})")


def weighted_mean(value: str, weight: str) -> Column:
    """Return the weighted mean over rows where ``value`` is not null."""
    return expr(
        f"try_divide(sum(double({value}) * {weight}), sum(if({value} IS NULL, NULL, {weight})))"
    )


def has_multiple_values(value: str) -> Column:
    """Return whether a group has at least two distinct values."""
    return expr(f"min({value}) < max({value})")


def pearson(x: str, y: str) -> Column:
    """Return the Pearson correlation, or null where ``corr`` would divide by zero."""
    return expr(f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))")
