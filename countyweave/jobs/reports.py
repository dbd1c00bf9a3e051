"""Report jobs: the state summary and its underlying county-level views."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from countyweave.dataset import Dataset
from countyweave.plans import reports, requests
from countyweave.settings import DEFAULT_SETTINGS, Settings
from countyweave.sources import raw
from countyweave.storage.scratch import materialize
from countyweave.storage.store import TableStore


def state_summary(
    spark: SparkSession,
    input_dir: str,
    state: str | None = None,
    year: str | int | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Report health, housing cost and estimated homelessness per state and year, from the raw tables.

    The ``year`` filter is pushed down to the price, series and count scans. Health data is read in full
    because county names are resolved across all years.
    """
    state, year = requests.parse_arguments(spark, state, year)
    star = Dataset(
        spark, input_dir, settings if year is None else settings.narrowed_to(year)
    ).summary_tables
    if year is not None:
        star = star._replace(
            fact_homelessness=star.fact_homelessness.filter(col("year") == year)
        )
    return requests.filter_summary(reports.summarize_states(star), state, year)


def state_summary_coverage(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the counties contributing to each state summary metric, since a mean may be based on very few."""
    return reports.compute_summary_coverage(
        Dataset(spark, input_dir, settings).summary_tables
    )


def state_summary_requests(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Validate each logged state summary request and count the rows it returns."""
    data = Dataset(spark, input_dir, settings)
    return requests.count_request_results(
        data.raw(raw.REPORT_REQUESTS), reports.summarize_states(data.summary_tables)
    )


def state_summary_json(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Export one response per distinct valid filter in the request log, in JSON Lines format."""
    data = Dataset(spark, input_dir, settings)
    summary = reports.summarize_states(data.summary_tables)
    responses = materialize(
        requests.build_responses(data.raw(raw.REPORT_REQUESTS), summary), "responses"
    )
    output_path = TableStore(spark, output_dir).path("state_summary_json")
    responses.write.options(**requests.JSON_OPTIONS).json(
        output_path, mode="overwrite", encoding="UTF-8"
    )
    return requests.serialize_responses(responses)


def county_allocation(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate homelessness per county by allocating each CoC's total using the bridge table weights."""
    geography = Dataset(spark, input_dir, settings).geography
    return reports.allocate_to_counties(
        geography.bridge.accepted, geography.fact_homelessness.accepted
    )


def county_detail(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the county-years that have health and housing values, with one row per overlapping CoC."""
    return reports.build_county_details(
        Dataset(spark, input_dir, settings).report_tables
    )


def county_detail_first(
    spark: SparkSession,
    input_dir: str,
    count: int = 15,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the first ``count`` detail rows ordered by state and county name, for spot-checking a load."""
    return reports.preview_county_details(
        county_detail(spark, input_dir, settings), count
    )
