"""Time series transformations for county home price indexes.

Each county's index is 100 in its own first year, so only growth and rebased indexes are comparable across
counties. Window partitions hold one county's or state's yearly rows, so the number of years bounds their size.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    exp,
    expr,
    lag,
    lead,
    lit,
    row_number,
    try_divide,
    when,
)

from countyweave.functions.rounding import round_to_places
from countyweave.plans.reports import with_state
from countyweave.plans.star import COUNTY_YEAR

LOAN_MONTHS = 360
# The largest index that the housing fact table can store.
MAX_INDEX = 99_999_999.99


def _county_history_window() -> WindowSpec:
    return Window.partitionBy("county_fips").orderBy("year")


def _base_year_value(value_col: str, base_year: int) -> Column:
    unbounded_window = _county_history_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return expr(f"max(if(year = {base_year:d}, {value_col}, NULL))").over(
        unbounded_window
    )


def _with_previous_index(indexes: DataFrame) -> DataFrame:
    """Add the index of the ``previous`` calendar year, which is null after a gap."""
    previous_year, previous_index = (
        lag(name).over(_county_history_window())
        for name in ("year", "housing_price_index")
    )
    return indexes.withColumn(
        "previous", when(previous_year == expr("year - 1"), previous_index)
    )


def compute_annual_indexes(hpi: DataFrame) -> DataFrame:
    """Average the index per county and year to two decimals, dropping results that are non-positive or too large to store."""
    mean_index = expr(f"{round_to_places('avg(value)', 2)} AS housing_price_index")
    valid_hpi = hpi.filter("county_fips IS NOT NULL AND year IS NOT NULL")
    return (
        valid_hpi.groupBy(COUNTY_YEAR)
        .agg(mean_index)
        .filter(f"housing_price_index BETWEEN 0.01D AND {MAX_INDEX}D")
    )


def with_growth(indexes: DataFrame) -> DataFrame:
    """Add year-over-year ``growth_pct``, which is null if the previous calendar year is missing."""
    growth_expr = round_to_places("100 * (housing_price_index / previous - 1)", 4)
    return _with_previous_index(indexes).selectExpr(
        *indexes.columns, f"{growth_expr} AS growth_pct"
    )


def with_rebased_index(indexes: DataFrame, base_year: int) -> DataFrame:
    """Add a ``rebased_index`` that is 100 in ``base_year``; null for counties that lack that year."""
    with_base = indexes.withColumn(
        "base", _base_year_value("housing_price_index", base_year)
    )
    return with_base.selectExpr(
        *indexes.columns,
        f"{round_to_places('100 * housing_price_index / base', 4)} AS rebased_index",
    )


def interpolate_missing_years(indexes: DataFrame) -> DataFrame:
    """Interpolate gaps between each county's first and last year at a constant growth rate, flagging them as ``filled``."""
    spans = indexes.withColumns(
        {
            "span": coalesce(
                lead("year").over(_county_history_window()) - col("year"), lit(1)
            ),
            "factor": lead("housing_price_index").over(_county_history_window())
            / col("housing_price_index"),
        }
    )
    return spans.selectExpr("*", "explode(sequence(0, span - 1)) AS step").selectExpr(
        "county_fips",
        "year + step AS year",
        "housing_price_index * if(step = 0, 1, pow(factor, step / span)) AS housing_price_index",
        "step > 0 AS filled",
    )


def compute_max_drawdowns(indexes: DataFrame) -> DataFrame:
    """Compute the maximum peak-to-trough drawdown and its recovery year for each county whose prices ever fell.

    Ties are broken by earliest year. ``recovery_year`` is null while prices remain below the peak.
    """
    history_window = _county_history_window()
    year_at_peak = expr("if(housing_price_index = peak, year, NULL)")
    drawdowns = (
        indexes.withColumn("peak", F.max("housing_price_index").over(history_window))
        .withColumn("peak_year", F.max(year_at_peak).over(history_window))
        .withColumn(
            "recovery_year",
            F.min(year_at_peak).over(history_window.orderBy(desc("year"))),
        )
        .filter("housing_price_index < peak")
        .withColumn(
            "drawdown_pct",
            expr(round_to_places("100 * (1 - housing_price_index / peak)", 4)),
        )
        .withColumn(
            "place",
            row_number().over(history_window.orderBy(desc("drawdown_pct"), "year")),
        )
    )
    return drawdowns.filter("place = 1").selectExpr(
        "county_fips",
        "peak_year",
        "year AS trough_year",
        "drawdown_pct",
        "recovery_year",
    )


def chain_state_indexes(indexes: DataFrame, dim_county: DataFrame) -> DataFrame:
    """Build a chain-linked state index from the geometric mean growth of counties present in both consecutive years."""
    year_pairs = with_state(
        _with_previous_index(indexes).filter("previous IS NOT NULL"), dim_county
    )
    state_growth = year_pairs.groupBy("state_abbr", "year").agg(
        expr("count(*) AS county_count"),
        expr("avg(ln(housing_price_index / previous)) AS log_ratio"),
    )
    cumulative_log_ratio = F.sum("log_ratio").over(
        Window.partitionBy("state_abbr").orderBy("year")
    )
    return state_growth.select(
        "state_abbr",
        "year",
        "county_count",
        exp("log_ratio").alias("yearly_ratio"),
        (100 * exp(cumulative_log_ratio)).alias("chained_index"),
    )


def compute_affordability(
    indexes: DataFrame, national: DataFrame, base_year: int
) -> DataFrame:
    """Compute the monthly payment on a 30-year loan and the price-to-rent ratio, both indexed to 100 in ``base_year``."""
    monthly_rate = "(mortgage_rate_30yr / 1200)"
    # expm1 and log1p keep the annuity factor accurate for rates near zero.
    annuity_factor = (
        f"try_divide({monthly_rate}, -expm1(-{LOAN_MONTHS} * log1p({monthly_rate})))"
    )
    costs = (
        indexes.join(national, "year")
        .filter("mortgage_rate_30yr > 0")
        .selectExpr(
            "*",
            f"housing_price_index * {annuity_factor} AS payment",
            "if(average_rent > 0, housing_price_index / average_rent, NULL) AS price_to_rent",
        )
    )
    rebased_cols = [
        (100 * try_divide(cost_col, _base_year_value(cost_col, base_year))).alias(
            f"{cost_col}_index"
        )
        for cost_col in ("payment", "price_to_rent")
    ]
    return costs.select(*COUNTY_YEAR, "mortgage_rate_30yr", *rebased_cols)
