"""Housing jobs for price histories and economic time series."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from countyweave.dataset import Dataset
from countyweave.plans import prices, reports, series, staging
from countyweave.plans.star import pivot_national_by_year
from countyweave.settings import DEFAULT_SETTINGS, Settings
from countyweave.sources import raw


def series_annual_means(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate each series to annual grain and report completeness per year."""
    data = Dataset(spark, input_dir, settings)
    return series.with_series_metadata(
        _compute_annual_means(data), data.raw(raw.SERIES_CATALOG)
    )


def series_monthly_filled(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resample the latest revisions of all series to monthly grain, forward-filling gaps."""
    return series.forward_fill_months(_read_all_releases(spark, input_dir))


def series_revisions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure the difference between each series' first and latest releases, to help decide when to reload."""
    return series.summarize_revisions(_read_all_releases(spark, input_dir))


def housing_context_fallback(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Look up the mortgage rate and rent for each housing fact row, falling back from county to state to national."""
    data = Dataset(spark, input_dir, settings)
    county_years = reports.with_state(
        data.star.fact_housing.accepted, data.star.dim_county.accepted
    )
    return series.resolve_most_granular_series(
        county_years, _compute_annual_means(data), data.raw(raw.SERIES_CATALOG)
    )


def hpi_growth(spark: SparkSession, input_dir: str, base_year: int = 2015) -> DataFrame:
    """Compute year-over-year growth and rebase county price indexes to ``base_year`` so they are comparable."""
    return prices.with_rebased_index(Dataset(spark, input_dir).price_growth, base_year)


def hpi_gap_fill(spark: SparkSession, input_dir: str) -> DataFrame:
    """Interpolate missing years within each county's price history."""
    return prices.interpolate_missing_years(Dataset(spark, input_dir).price_indexes)


def hpi_drawdowns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find each county's maximum peak-to-trough drawdown in home prices and its recovery year."""
    return prices.compute_max_drawdowns(Dataset(spark, input_dir).price_indexes)


def state_hpi_chained(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build chained state price indexes that aren't distorted by differing base years or newly covered counties."""
    data = Dataset(spark, input_dir, settings)
    return prices.chain_state_indexes(
        data.price_indexes, data.geography.dim_county.accepted
    )


def affordability_index(
    spark: SparkSession,
    input_dir: str,
    base_year: int = 2015,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Track the monthly cost of buying a home and the price-to-rent ratio for each county."""
    data = Dataset(spark, input_dir, settings)
    return prices.compute_affordability(
        data.price_indexes, pivot_national_by_year(data.national_series), base_year
    )


def _read_all_releases(spark: SparkSession, input_dir: str) -> DataFrame:
    raw_observations = raw.read_table(spark, input_dir, raw.SERIES_OBSERVATIONS)
    return staging.clean_observations(
        raw_observations, staging.observation_rules(date.min), series.REVISION_ORDER
    )


def _compute_annual_means(data: Dataset) -> DataFrame:
    rules = staging.observation_rules(data.settings.start_date)
    return series.compute_annual_means(
        staging.clean_observations(data.raw(raw.SERIES_OBSERVATIONS), rules)
    )
