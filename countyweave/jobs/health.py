"""Health jobs that analyze the estimates beyond the two measures in the fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from countyweave.dataset import Dataset
from countyweave.plans import health, staging
from countyweave.settings import (
    AGE_ADJUSTED,
    CRUDE,
    DEFAULT_SETTINGS,
    HEALTH_MEASURES,
    Settings,
)
from countyweave.sources import raw


def health_value_types(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare crude and age-adjusted values for each measure."""
    raw_health = raw.read_table(spark, input_dir, raw.HEALTH_MEASURES)
    return health.compare_value_types(
        staging.clean_health(raw_health, CRUDE, AGE_ADJUSTED)
    )


def health_carry_forward(
    spark: SparkSession,
    input_dir: str,
    max_age: int = 2,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Forward-fill measures that are missing in some years with the county's most recent value."""
    return health.forward_fill_measures(
        Dataset(spark, input_dir, settings).fact_health, max_age
    )


def significant_health_changes(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find the changes in mental health and sleep that exceed the estimates' published uncertainty."""
    measure_filter = (col("data_value_type") == settings.value_type) & col(
        "measure_id"
    ).isin(*HEALTH_MEASURES)
    return health.find_significant_changes(
        raw.read_table(spark, input_dir, raw.HEALTH_MEASURES).filter(measure_filter)
    )


def approx_county_coverage(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute approximate distinct county counts by measure, state and year, with all subtotals."""
    return health.build_coverage_cube(Dataset(spark, input_dir, settings).health)


def approx_health_quantiles(
    spark: SparkSession,
    input_dir: str,
    percentiles: tuple[int, ...] = (5, 25, 50, 75, 95),
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute approximate quantiles per measure and year, for map class breaks and plausibility bounds."""
    return health.compute_approx_quantiles(
        Dataset(spark, input_dir, settings).health, percentiles
    )


def sample_staged_health(
    spark: SparkSession,
    input_dir: str,
    count: int = 5,
    seed: int = 0,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Sample staged rows for a spot check, stratified by state and measure. Redelivered rows count once."""
    raw_health = raw.read_table(spark, input_dir, raw.HEALTH_MEASURES)
    return health.draw_stratified_sample(
        staging.clean_health(raw_health, settings.value_type, carry=["row_id"]),
        count,
        seed,
    )
