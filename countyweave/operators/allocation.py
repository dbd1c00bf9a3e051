"""Allocation of totals between overlapping geographies."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, expr

from countyweave.operators.ordering import with_row_numbers
from countyweave.operators.skew import salted_join, with_group_totals
from countyweave.storage.scratch import materialize


def with_shares(
    df: DataFrame, group_col: str, value_col: str, share_col: str
) -> DataFrame:
    """Add each row's share of its group's ``value_col`` total as ``share_col``; null for a null group or zero total."""
    with_totals = with_group_totals(
        df, [group_col], expr(f"sum({value_col}) AS _total")
    )
    return with_totals.selectExpr(
        *df.columns, f"try_divide({value_col}, _total) AS {share_col}"
    )


def allocate(
    crosswalk: DataFrame,
    totals: DataFrame,
    source: str,
    group_cols: Sequence[str],
    *aggs: Column,
) -> DataFrame:
    """Join ``totals`` to the crosswalk on ``source``, then compute ``aggs`` per ``group_cols``."""
    return salted_join(crosswalk, totals, [source]).groupBy(*group_cols).agg(*aggs)


def apportion(
    crosswalk: DataFrame, source: str, target: str, weight: str, total: str
) -> DataFrame:
    """Split each source's integer total across its crosswalk rows using the largest remainder method.

    ``weight`` is a positive integer and ``total`` a non-negative integer repeated on every row of
    a source. The added ``portion`` sums to the total exactly; tied remainders favour the smaller target.
    """
    crosswalk = materialize(crosswalk, "links")
    with_weight_totals = with_group_totals(
        crosswalk, [source], expr(f"sum({weight}) AS _weights")
    )
    quotas = with_weight_totals.selectExpr(
        *crosswalk.columns,
        f"bigint({total}) * {weight} DIV _weights AS _floor",
        f"bigint({total}) * {weight} % _weights AS _remainder",
    )
    ranked = with_row_numbers(quotas, [source], [desc("_remainder"), target])
    with_leftover = with_group_totals(
        ranked, [source], expr(f"max({total}) - sum(_floor) AS _leftover")
    )
    return with_leftover.selectExpr(
        *crosswalk.columns, "_floor + int(position <= _leftover) AS portion"
    )


def fit_rates(
    crosswalk: DataFrame, source: str, target: str, weight: str, total: str, passes: int
) -> DataFrame:
    """Estimate one rate per target so that the rates explain the source totals.

    This is expectation maximisation for areal interpolation (Flowerdew and Green, 1989). All rates start
    at 1. Each pass splits every total across its crosswalk rows in proportion to weight times rate, then sets
    each target's rate to its allocation per unit of weight. Returns the target, its summed weight,
    ``received`` and ``rate``.
    """
    if passes < 1:
        raise ValueError("At least one pass is needed")
    crosswalk = materialize(crosswalk.select(source, target, weight, total), "links")
    scaled = crosswalk.selectExpr("*", f"double({weight}) AS _claim")
    for remaining in reversed(range(passes)):
        shares = with_shares(scaled, source, "_claim", "_share")
        received = expr(f"sum(coalesce({total} * _share, 0)) AS received")
        target_totals = shares.groupBy(target).agg(
            expr(f"sum({weight}) AS {weight}"), received
        )
        fitted = target_totals.selectExpr("*", f"received / {weight} AS rate")
        if remaining:
            rates = materialize(fitted.select(target, "rate"), "rates")
            scaled = salted_join(crosswalk, rates, [target]).selectExpr(
                *crosswalk.columns, f"{weight} * rate AS _claim"
            )
    return fitted
