"""The county-year panel, and the analyses that use it to compare housing costs with health and homelessness."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, expr, lit, ln, stddev_pop, struct

from countyweave.functions.aggregates import pearson, has_multiple_values, weighted_mean
from countyweave.functions.rounding import PRE_ROUND_PLACES
from countyweave.operators.frames import create_literal_df
from countyweave.operators.neighbours import nearest_neighbours
from countyweave.operators.ordering import (
    top_per_group,
    with_mean_ranks,
    with_row_numbers,
)
from countyweave.operators.regression import fit_two_way_effects
from countyweave.plans.star import COUNTY_YEAR
from countyweave.storage.scratch import materialize

OUTCOMES = ["poor_mental_health_pct", "poor_sleep_pct", "homeless_per_10k"]


def build_panel(
    health: DataFrame,
    growth: DataFrame,
    national: DataFrame,
    populations: DataFrame,
    allocation: DataFrame,
) -> DataFrame:
    """Left-join all county and national measures onto the health fact table, which must include the state."""
    joined = (
        health.join(growth, COUNTY_YEAR, "left")
        .join(populations, COUNTY_YEAR, "left")
        .join(allocation, COUNTY_YEAR, "left")
        .join(national, "year", "left")
    )
    return joined.selectExpr(
        *COUNTY_YEAR,
        "state_abbr",
        "double(poor_mental_health_pct) AS poor_mental_health_pct",
        "double(poor_sleep_pct) AS poor_sleep_pct",
        "housing_price_index",
        "growth_pct",
        "mortgage_rate_30yr",
        "average_rent",
        "population",
        "double(estimated_homeless_count) AS estimated_homeless_count",
        "10000 * double(estimated_homeless_count) / population AS homeless_per_10k",
    )


def compute_population_weighted_means(panel: DataFrame) -> DataFrame:
    """Compute population-weighted means per state and year, plus national rollup rows with a null state."""
    value_cols = [
        "poor_mental_health_pct",
        "poor_sleep_pct",
        "growth_pct",
        "homeless_per_10k",
    ]
    return (
        panel.filter("population IS NOT NULL")
        .groupingSets([["state_abbr", "year"], ["year"]], "state_abbr", "year")
        .agg(
            expr("count(*) AS county_count"),
            expr("sum(population) AS population"),
            *(weighted_mean(name, "population").alias(name) for name in value_cols),
        )
    )


def rank_most_worsened_counties(
    health: DataFrame, indexes: DataFrame, first_year: int, last_year: int, count: int
) -> DataFrame:
    """Return each state's top ``count`` counties by increase in poor mental health, among those whose prices also rose."""
    endpoint_aggs = [
        expr(f"max(if(year = {year:d}, {value_col}, NULL)) AS {prefix}_{name}")
        for prefix, year in (("first", first_year), ("last", last_year))
        for name, value_col in (
            ("health", "poor_mental_health_pct"),
            ("price", "housing_price_index"),
        )
    ]
    worsened = (
        health.filter(col("year").isin(first_year, last_year))
        .join(indexes, COUNTY_YEAR)
        .groupBy("state_abbr", "county_fips")
        .agg(*endpoint_aggs)
        .filter("last_health > first_health AND last_price > first_price")
        .selectExpr(
            "state_abbr",
            "county_fips",
            "last_health - first_health AS mental_health_change",
            "last_price / first_price AS price_ratio",
        )
    )
    sort_cols = [desc("mental_health_change"), "county_fips"]
    top_counties = top_per_group(
        worsened, ["state_abbr"], sort_cols, count, "county_fips"
    )
    return top_counties.select(
        "state_abbr", "place", "county_fips", "mental_health_change", "price_ratio"
    )


def summarize_by_growth_quintile(panel: DataFrame) -> DataFrame:
    """Compute mean outcomes per year and county price growth quintile, from slowest (1) to fastest (5)."""
    county_years = panel.filter("growth_pct IS NOT NULL").select(
        *COUNTY_YEAR, "growth_pct", *OUTCOMES
    )
    ranked = with_row_numbers(county_years, ["year"], ["growth_pct", "county_fips"])
    return ranked.groupBy(
        "year", expr("int(5 * (position - 1) DIV group_size) + 1 AS quintile")
    ).agg(
        expr("count(*) AS county_count"),
        expr("min(growth_pct) AS min_growth_pct"),
        expr("max(growth_pct) AS max_growth_pct"),
        *(expr(f"avg({name}) AS {name}") for name in OUTCOMES),
    )


def _unpivot_outcomes(panel: DataFrame, *carry: str) -> DataFrame:
    return panel.unpivot([*COUNTY_YEAR, *carry], OUTCOMES, "outcome", "value").filter(
        "value IS NOT NULL"
    )


def compute_lagged_correlations(
    panel: DataFrame, growth: DataFrame, lags: Sequence[int]
) -> DataFrame:
    """Compute Pearson and Spearman correlations with lagged price growth, per outcome, lag (in years) and year."""
    prior_growth = growth.filter("growth_pct IS NOT NULL").selectExpr(
        "county_fips", "year AS growth_year", "growth_pct"
    )
    # Growth is already partitioned by county, with one row per county and year. Joining on the county alone avoids
    # reshuffling it, and shuffles the panel before it fans out by lag and outcome.
    lagged = (
        panel.select(*COUNTY_YEAR, *OUTCOMES)
        .join(prior_growth, "county_fips")
        .withColumn("lag_years", expr("year - growth_year"))
        .filter(col("lag_years").isin(list(lags)))
    )
    outcomes = _unpivot_outcomes(lagged, "lag_years", "growth_pct").withColumn(
        "settled", F.round("value", PRE_ROUND_PLACES)
    )
    group_cols = ["outcome", "lag_years", "year"]
    pairs = materialize(
        outcomes.select(*group_cols, "growth_pct", "value", "settled"), "pairs"
    )

    # Ranking shuffles whole rows, so drop each value column as soon as its rank is computed.
    ranks = pairs.drop("value")
    for name in ("growth_pct", "settled"):
        ranks = with_mean_ranks(ranks, group_cols, [name]).drop(name)
    spearman_stats = ranks.groupBy(group_cols).agg(
        pearson("growth_pct_rank", "settled_rank").alias("spearman")
    )
    pearson_stats = pairs.groupBy(group_cols).agg(
        expr("count(*) AS county_count"),
        pearson("growth_pct", "value").alias("pearson"),
        (
            expr("count(*) >= 3")
            & has_multiple_values("growth_pct")
            & has_multiple_values("settled")
        ).alias("defined"),
    )
    correlation_exprs = [
        f"if(defined, {name}, NULL) AS {name}" for name in ("pearson", "spearman")
    ]
    return pearson_stats.join(spearman_stats, group_cols).selectExpr(
        *group_cols, "county_count", *correlation_exprs
    )


def join_growth_and_mental_health(health: DataFrame, growth: DataFrame) -> DataFrame:
    """Return the county-years that have both a price growth and a mental health value."""
    return health.join(growth, COUNTY_YEAR).filter(
        "growth_pct IS NOT NULL AND poor_mental_health_pct IS NOT NULL"
    )


def estimate_growth_effects(panel: DataFrame) -> DataFrame:
    """Regress each outcome on price growth, with county and year fixed effects and county-clustered standard errors."""
    observations = _unpivot_outcomes(
        panel.filter("growth_pct IS NOT NULL"), "growth_pct"
    )
    fits = fit_two_way_effects(
        observations, "outcome", "county_fips", "year", "growth_pct", "value"
    )
    all_outcomes = create_literal_df(
        panel.sparkSession, [(name,) for name in OUTCOMES], "outcome string"
    )
    return all_outcomes.join(fits, "outcome", "left").selectExpr(
        "outcome",
        "coalesce(row_count, 0) AS row_count",
        "coalesce(unit_count, 0) AS county_count",
        "slope",
        "clustered_error",
    )


def find_peer_counties(panel_year: DataFrame, count: int) -> DataFrame:
    """Find each county's nearest neighbours in one year by standardized mental health, price growth and log population."""
    feature_cols = ["poor_mental_health_pct", "growth_pct", "log_population"]
    features = panel_year.withColumn("log_population", ln("population"))
    counties = materialize(
        features.select("county_fips", *feature_cols).dropna(), "counties"
    )
    feature_stats = counties.agg(
        *(struct(avg(name), stddev_pop(name)).alias(name) for name in feature_cols)
    ).first()
    standardized_cols = [
        ((col(name) - mean) / stddev if stddev else lit(0.0)).alias(name)
        for name, (mean, stddev) in zip(feature_cols, feature_stats, strict=True)
    ]
    peers = nearest_neighbours(
        counties.select("county_fips", *standardized_cols),
        "county_fips",
        feature_cols,
        count,
    )
    return peers.withColumnRenamed("neighbour", "peer_fips")
