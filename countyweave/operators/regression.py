"""Least-squares regression and bootstrap resampling using distributed aggregations."""

import math
from collections.abc import Sequence
from itertools import accumulate, groupby

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    count_distinct,
    expr,
    lit,
    sort_array,
    when,
)

from countyweave.functions.aggregates import pearson, has_multiple_values
from countyweave.operators.frames import create_literal_df
from countyweave.operators.skew import repartition_evenly, with_group_totals
from countyweave.storage.scratch import materialize

# Below this sum of squares, the fixed effects have absorbed all variation in the regressor.
MIN_VARIATION = 1e-6

_POISSON_CDF = list(accumulate(math.exp(-1) / math.factorial(k) for k in range(12)))


def fit_linear_regressions(
    df: DataFrame, group_cols: Sequence[str], x: str, y: str
) -> DataFrame:
    """Fit an OLS regression of ``y`` on ``x`` per group. Both columns must be non-null.

    Returns ``row_count``, ``slope``, ``intercept``, ``r_squared`` and the standard error ``slope_error``. The
    estimates are null for fewer than three rows or a constant ``x``; ``r_squared`` is also null for a constant ``y``.
    """
    stats = df.groupBy(*group_cols).agg(
        expr("count(*) AS row_count"),
        *(expr(f"regr_{stat}({y}, {x}) AS {stat}") for stat in ("sxx", "sxy", "syy")),
        expr(f"avg(double({x})) AS mean_x"),
        expr(f"avg(double({y})) AS mean_y"),
        has_multiple_values(x).alias("x_varies"),
        has_multiple_values(y).alias("y_varies"),
    )
    slope = expr("if(row_count >= 3 AND x_varies, try_divide(sxy, sxx), NULL)")
    return stats.withColumn("slope", slope).selectExpr(
        *group_cols,
        "row_count",
        "slope",
        "mean_y - slope * mean_x AS intercept",
        "if(y_varies, try_divide(slope * sxy, syy), NULL) AS r_squared",
        "sqrt(try_divide(abs(syy - slope * sxy), (row_count - 2) * sxx)) AS slope_error",
    )


def fit_two_way_effects(
    df: DataFrame, group_col: str, unit_col: str, period_col: str, x: str, y: str
) -> DataFrame:
    """Fit a regression of ``y`` on ``x`` per group, with unit and period fixed effects.

    Returns ``slope``, ``row_count``, ``unit_count`` and the unit-clustered standard error ``clustered_error``.
    The panel may be unbalanced, with at most one row per unit and period. Demeaning removes the unit effects,
    leaving one equation per period. That system is solved directly, so the fit is exact without iterating.
    """
    unit_window = Window.partitionBy(group_col, unit_col)
    demeaned = df.select(
        group_col,
        unit_col,
        period_col,
        (col(x) - avg(x).over(unit_window)).alias("x"),
        (col(y) - avg(y).over(unit_window)).alias("y"),
        sort_array(collect_list(period_col).over(unit_window)).alias("periods"),
    )
    demeaned = materialize(demeaned, "centred")
    unit_stats = (
        demeaned.join(
            broadcast(_period_effects(demeaned, group_col, period_col)),
            [group_col, period_col],
        )
        .groupBy(group_col, unit_col)
        .agg(
            expr("count(*) AS rows"),
            expr("regr_sxx(y - y_effect, x - x_effect) AS xx"),
            expr("regr_sxy(y - y_effect, x - x_effect) AS xy"),
        )
    )
    slope = expr(
        f"if(sum(xx) >= {MIN_VARIATION}, try_divide(sum(xy), sum(xx)), NULL) AS slope"
    )
    return (
        with_group_totals(unit_stats, [group_col], slope)
        .groupBy(group_col)
        .agg(
            expr("sum(rows) AS row_count"),
            expr("count(*) AS unit_count"),
            expr("max(slope) AS slope"),
            expr(
                "try_divide(sqrt(sum(pow(xy - slope * xx, 2))), sum(xx)) AS clustered_error"
            ),
        )
    )


def _period_effects(demeaned: DataFrame, group_col: str, period_col: str) -> DataFrame:
    """Solve the normal equations for the period effects. Each system's size depends only on the number of periods."""
    pattern_stats = demeaned.groupBy(group_col, period_col, "periods").agg(
        expr("count(*) AS units"), expr("sum(x) AS x"), expr("sum(y) AS y")
    )
    equations = (
        pattern_stats.selectExpr("*", "explode(periods) AS other")
        .groupBy(group_col, period_col, "other")
        .agg(
            expr(
                f"sum(units * (int({period_col} = other) - 1 / size(periods))) AS coefficient"
            ),
            expr("sum(x) AS x"),
            expr("sum(y) AS y"),
        )
    )
    effects = []
    for group_key, terms in groupby(
        sorted(equations.collect()), key=lambda term: term[group_col]
    ):
        terms = list(terms)
        diagonal = [term for term in terms if term[period_col] == term.other]
        period_index = {term.other: i for i, term in enumerate(diagonal)}
        matrix = np.zeros((len(period_index), len(period_index)))
        for term in terms:
            matrix[period_index[term[period_col]], period_index[term.other]] = (
                term.coefficient
            )
        solution = np.linalg.lstsq(
            matrix, [(term.x, term.y) for term in diagonal], rcond=1e-13
        )[0]
        effects += [
            (group_key, period, *solution[i].tolist())
            for period, i in period_index.items()
        ]
    schema = demeaned.selectExpr(
        group_col, period_col, "x AS x_effect", "y AS y_effect"
    ).schema
    return create_literal_df(demeaned.sparkSession, effects, schema)


def bootstrap_pearson(
    df: DataFrame, unit_col: str, x: str, y: str, num_resamples: int, seed: int
) -> DataFrame:
    """Compute the ``pearson`` correlation of two non-null columns, with a cluster bootstrap over units.

    Returns one row that also has ``row_count``, ``unit_count``, ``standard_error`` and the 95% confidence
    interval (``low``, ``high``). The statistics are null for fewer than three units or a constant column.

    Uses a Poisson bootstrap: each unit gets a hash-derived Poisson weight in each resample.
    Units are pre-aggregated to six sums, so the resamples are never materialized.
    """
    df = materialize(
        df.selectExpr(unit_col, f"double({x}) AS x", f"double({y}) AS y"), "pairs"
    )
    summary = df.agg(
        expr("count(*) AS row_count"),
        count_distinct(unit_col).alias("unit_count"),
        when(
            has_multiple_values("x")
            & has_multiple_values("y")
            & (count_distinct(unit_col) >= 3),
            pearson("x", "y"),
        ).alias("pearson"),
        expr("avg(x) AS mean_x"),
        expr("avg(y) AS mean_y"),
    ).first()
    demeaned = df.withColumns(
        {"x": col("x") - lit(summary.mean_x), "y": col("y") - lit(summary.mean_y)}
    )
    moments = {
        "n": "1D",
        "x": "x",
        "y": "y",
        "xx": "x * x",
        "yy": "y * y",
        "xy": "x * y",
    }
    sum_exprs = [expr(f"sum({term}) AS {name}") for name, term in moments.items()]
    unit_stats = repartition_evenly(
        demeaned.groupBy(unit_col).agg(*sum_exprs), unit_col
    )
    weight_cases = " ".join(
        f"WHEN chance < {bound!r}D THEN {k}" for k, bound in enumerate(_POISSON_CDF)
    )
    correlations = (
        unit_stats.selectExpr(
            "*", f"explode(sequence(1, {num_resamples:d})) AS resample"
        )
        .selectExpr(
            "*",
            f"xxhash64({seed:d}L, {unit_col}, resample) / pow(2, 64) + 0.5D AS chance",
        )
        .selectExpr("*", f"CASE {weight_cases} ELSE {len(_POISSON_CDF)} END AS times")
        .groupBy("resample")
        .agg(*(expr(f"sum(times * {name}) AS {name}") for name in moments))
        .selectExpr(
            "n * xx - x * x AS sxx",
            "n * yy - y * y AS syy",
            "n * xy - x * y AS sxy",
            "n",
            "xx",
            "yy",
        )
        # Correlation is undefined for a resample in which either column is constant, up to floating-point error.
        .filter(
            lit(summary.pearson is not None)
            & expr("sxx > 1e-12 * n * xx AND syy > 1e-12 * n * yy")
        )
        .selectExpr("sxy / sqrt(sxx * syy) AS correlation")
    )
    # Round off differences caused by floating-point summation order, so results are reproducible for a given seed.
    return correlations.agg(
        lit(summary.row_count).cast("bigint").alias("row_count"),
        lit(summary.unit_count).cast("bigint").alias("unit_count"),
        F.round(lit(summary.pearson).cast("double"), 12).alias("pearson"),
        expr("round(stddev(correlation), 10) AS standard_error"),
        expr("round(percentile(correlation, 0.025), 10) AS low"),
        expr("round(percentile(correlation, 0.975), 10) AS high"),
    )
