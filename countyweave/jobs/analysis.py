"""Analysis jobs that test whether rising housing costs are associated with worse health and more homelessness."""

from pyspark.sql import DataFrame, SparkSession

from countyweave.dataset import Dataset
from countyweave.operators.regression import bootstrap_pearson, fit_linear_regressions
from countyweave.plans import panel, prices
from countyweave.settings import DEFAULT_SETTINGS, Settings
from countyweave.storage.store import TableStore


def county_year_panel(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write the analysis panel: health, prices, population and homelessness per county for all years."""
    return TableStore(spark, output_dir).replace(
        "county_year_panel", Dataset(spark, input_dir, settings).panel
    )


def weighted_summary(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report population-weighted health, price growth and homelessness at state and national level."""
    return panel.compute_population_weighted_means(
        Dataset(spark, input_dir, settings).panel
    )


def worsening_counties(
    spark: SparkSession,
    input_dir: str,
    first_year: int = 2019,
    last_year: int = 2023,
    count: int = 10,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Find each state's counties where mental health worsened most while home prices rose."""
    data = Dataset(spark, input_dir, settings)
    indexes = prices.compute_annual_indexes(data.county_hpi_in([first_year, last_year]))
    return panel.rank_most_worsened_counties(
        data.county_health, indexes, first_year, last_year, count
    )


def growth_quintile_outcomes(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare health and homelessness across county price growth quintiles."""
    return panel.summarize_by_growth_quintile(Dataset(spark, input_dir, settings).panel)


def outcome_correlations(
    spark: SparkSession,
    input_dir: str,
    lags: tuple[int, ...] = (0, 1, 2),
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Correlate each outcome with same-year and lagged price growth."""
    data = Dataset(spark, input_dir, settings)
    growth = data.price_growth_in(
        [year - lag for year in data.health_years for lag in lags]
    )
    return panel.compute_lagged_correlations(data.panel, growth, lags)


def state_regressions(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit a linear regression of poor mental health on county price growth for each state and year."""
    data = Dataset(spark, input_dir, settings)
    pairs = panel.join_growth_and_mental_health(
        data.county_health, data.price_growth_in(data.health_years)
    )
    regressions = fit_linear_regressions(
        pairs, ["state_abbr", "year"], "growth_pct", "poor_mental_health_pct"
    )
    return regressions.withColumnRenamed("row_count", "county_count")


def fixed_effects_regression(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Regress each outcome on price growth with county and year fixed effects."""
    return panel.estimate_growth_effects(Dataset(spark, input_dir, settings).panel)


def bootstrap_correlation(
    spark: SparkSession,
    input_dir: str,
    resamples: int = 1000,
    seed: int = 0,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Bootstrap a confidence interval for the correlation of price growth and poor mental health, resampling counties."""
    data = Dataset(spark, input_dir, settings)
    pairs = panel.join_growth_and_mental_health(
        data.fact_health, data.price_growth_in(data.health_years)
    )
    interval = bootstrap_pearson(
        pairs, "county_fips", "growth_pct", "poor_mental_health_pct", resamples, seed
    )
    return interval.withColumnsRenamed(
        {"row_count": "pair_count", "unit_count": "county_count"}
    )


def peer_counties(
    spark: SparkSession,
    input_dir: str,
    year: int = 2023,
    count: int = 5,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Find each county's closest peers by population, price growth and mental health."""
    return panel.find_peer_counties(
        Dataset(spark, input_dir, settings).panel_in([year]), count
    )
