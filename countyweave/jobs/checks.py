"""Data quality checks that report warehouse constraint violations without loading the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from countyweave.dataset import Dataset
from countyweave.plans import checks
from countyweave.settings import DEFAULT_SETTINGS, Settings
from countyweave.storage.store import TableStore


def check_unique(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find duplicate keys among candidate rows in the four tables where they can occur."""
    star = Dataset(spark, input_dir, settings).star
    return checks.key_repeats(
        [star.dim_county, star.dim_coc, star.bridge, star.fact_homelessness]
    )


def check_foreign_keys(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find the staged counties, CoCs and years that have no matching dimension row."""
    return checks.staged_orphans(
        Dataset(spark, input_dir, settings).with_all_feeds().star
    )


def check_not_null(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Count the nulls in each required column and write the violating rows to a report."""
    loads = (
        Dataset(spark, input_dir, settings).with_all_feeds().star.materialized_loads()
    )
    TableStore(spark, output_dir).report(
        "missing_values", checks.rows_with_nulls(loads)
    )
    return checks.null_counts(loads)


def check_domains(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find values that exceed the string length or numeric range of their warehouse columns."""
    return checks.values_out_of_range(
        Dataset(spark, input_dir, settings).with_all_feeds().star.loads
    )
