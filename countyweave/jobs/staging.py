"""Staging jobs: clean the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from countyweave.dataset import Dataset
from countyweave.plans import tables
from countyweave.settings import DEFAULT_SETTINGS, Settings
from countyweave.sources import raw
from countyweave.warehouse import Warehouse


def stage_health(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Overwrite the health staging table with the valid rows of the configured value type."""
    return Warehouse(spark, output_dir).stage(
        tables.STAGED_HEALTH, Dataset(spark, input_dir, settings)
    )


def stage_national_series(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Average the national mortgage rate and rent index per year, and quarantine undated observations."""
    data = Dataset(spark, input_dir, settings)
    Warehouse(spark, output_dir).quarantine(
        raw.SERIES_OBSERVATIONS, data.undated_observations
    )
    return data.national_series


def stage_county_hpi(spark: SparkSession, input_dir: str) -> DataFrame:
    """Convert the county house price index sheet to long-format housing rows."""
    return Dataset(spark, input_dir).county_hpi


def stage_housing(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Overwrite the housing staging table, which combines national series and county price indexes."""
    return Warehouse(spark, output_dir).stage(
        tables.STAGED_HOUSING, Dataset(spark, input_dir, settings)
    )


def stage_homelessness(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Overwrite the homelessness staging table with the CoC rows from the configured year's sheet."""
    return Warehouse(spark, output_dir).stage(
        tables.STAGED_HOMELESSNESS, Dataset(spark, input_dir, settings)
    )


def stage_crosswalk(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the CoC-to-county crosswalk staging table, and report CoCs with inconsistent weights."""
    return Warehouse(spark, output_dir).stage(
        tables.STAGED_CROSSWALK, Dataset(spark, input_dir)
    )
