"""Load jobs: rebuild a single star schema table from the raw tables and quarantine rejected rows."""

from pyspark.sql import DataFrame, SparkSession

from countyweave.dataset import Dataset
from countyweave.settings import DEFAULT_SETTINGS, Settings
from countyweave.storage.scratch import tidies_up
from countyweave.warehouse import Warehouse


@tidies_up
def load_dim_county(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Rebuild the county dimension from the codes, names and states in the health estimates."""
    return Warehouse(spark, output_dir).reload(
        Dataset(spark, input_dir, settings).geography.dim_county
    )


@tidies_up
def load_dim_year(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Rebuild the year dimension from the years in the health data and the year of the homelessness sheet."""
    return Warehouse(spark, output_dir).reload(
        Dataset(spark, input_dir, settings).geography.dim_year
    )


@tidies_up
def load_dim_coc(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Rebuild the Continuum of Care (CoC) dimension from the codes and names in the homelessness sheet."""
    return Warehouse(spark, output_dir).reload(
        Dataset(spark, input_dir, settings).geography.dim_coc
    )


@tidies_up
def load_bridge(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Rebuild the weighted bridge table between known CoCs and counties, and report the number of pruned pairs."""
    data = Dataset(spark, input_dir, settings)
    warehouse = Warehouse(spark, output_dir)
    bridge_load = data.geography.bridge.materialized()
    warehouse.report_pruning(data.crosswalk_percentages, bridge_load)
    return warehouse.reload(bridge_load)


@tidies_up
def load_fact_health(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Rebuild the health fact table: poor mental health and poor sleep per county and year."""
    return Warehouse(spark, output_dir).reload(
        Dataset(spark, input_dir, settings).star.fact_health
    )


@tidies_up
def load_fact_housing(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Rebuild the housing fact table: county price indexes with the national mortgage rate and rent index."""
    return Warehouse(spark, output_dir).reload(
        Dataset(spark, input_dir, settings).star.fact_housing
    )


@tidies_up
def load_fact_homelessness(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Rebuild the homelessness fact table: total and sheltered persons per CoC and year."""
    return Warehouse(spark, output_dir).reload(
        Dataset(spark, input_dir, settings).geography.fact_homelessness
    )
