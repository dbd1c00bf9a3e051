"""Homelessness jobs for historical counts and improved CoC-to-county allocation methods."""

from pyspark.sql import DataFrame, SparkSession

from countyweave.dataset import Dataset
from countyweave.plans import health, homelessness, staging
from countyweave.settings import DEFAULT_SETTINGS, Settings
from countyweave.sources import raw
from countyweave.storage.scratch import tidies_up
from countyweave.storage.store import TableStore
from countyweave.warehouse import Warehouse


@tidies_up
def backfill_homelessness(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    year: int | None = None,
) -> DataFrame:
    """Backfill the yearly homelessness history table from all sheets, or reload only ``year`` if given."""
    warehouse = Warehouse(spark, output_dir)
    staged_counts = staging.clean_homelessness(
        raw.read_table(spark, input_dir, raw.PIT_COUNTS), year
    )
    load = homelessness.build_history_load(staged_counts)
    return warehouse.reload(load) if year is None else warehouse.reload_year(load, year)


def coc_name_history(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the CoC dimension as dated versions (SCD Type 2), since names change between annual sheets."""
    staged_counts = staging.clean_homelessness(
        raw.read_table(spark, input_dir, raw.PIT_COUNTS), carry=["row_id"]
    )
    return TableStore(spark, output_dir).replace(
        "dim_coc_versions", homelessness.build_coc_name_history(staged_counts)
    )


def homelessness_trend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each CoC's year-over-year change, sheltered share and consecutive years of increase."""
    return homelessness.compute_trends(
        Dataset(spark, input_dir).homelessness_history.accepted
    )


def estimate_unsheltered(spark: SparkSession, input_dir: str) -> DataFrame:
    """Impute the unsheltered population for sheltered-only counts, so totals are comparable across years."""
    return homelessness.impute_comparable_totals(
        Dataset(spark, input_dir).homelessness_history.accepted
    )


def state_homelessness_history(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate each state's homelessness total and unsheltered share for all years.

    A CoC is included for the years it reported, even if it has since closed.
    """
    data = Dataset(spark, input_dir, settings)
    bridge = data.geography.unpruned_bridge.accepted
    counties = data.geography.dim_county.accepted
    return homelessness.estimate_state_totals(
        data.homelessness_history.accepted, bridge, counties
    )


def coc_year_profile(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate county health and price growth to CoC level, where homelessness is counted rather than estimated."""
    data = Dataset(spark, input_dir, settings)
    history = data.homelessness_history.accepted
    bridge = data.star.bridge.accepted
    return homelessness.build_coc_profiles(
        history, bridge, data.star.fact_health.accepted, data.price_growth
    )


@tidies_up
def population_allocation(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Allocate each CoC's count to its counties by population, as integers that sum to the original count."""
    return homelessness.allocate_by_residents(
        _get_populated_overlaps(Dataset(spark, input_dir, settings))
    )


@tidies_up
def iterative_allocation(
    spark: SparkSession,
    input_dir: str,
    passes: int = 10,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Iteratively refine county estimates so that a county spanning several CoCs has one consistent rate."""
    return homelessness.allocate_by_fitted_rates(
        _get_populated_overlaps(Dataset(spark, input_dir, settings)), passes
    )


@tidies_up
def overlap_regions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group CoCs and counties into connected components, forming regions that can be compared without allocation."""
    return homelessness.find_connected_components(Dataset(spark, input_dir).crosswalk)


def _get_populated_overlaps(data: Dataset) -> DataFrame:
    return homelessness.get_populated_overlaps(
        data.geography.bridge.accepted,
        data.crosswalk_percentages,
        health.get_populations(data.raw(raw.HEALTH_MEASURES), ["county_fips"]),
        data.geography.fact_homelessness.accepted,
    )
