"""Audit jobs that profile staged data and report rows that don't reach the warehouse. Findings never fail a run."""

from pyspark.sql import DataFrame, SparkSession

from countyweave.dataset import Dataset
from countyweave.operators.frames import merge_single_rows, union_with_labels
from countyweave.plans import audits, health, staging
from countyweave.settings import DEFAULT_SETTINGS, Settings
from countyweave.sources import raw
from countyweave.storage.scratch import materialize


def profile_health(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report the row count and the county and year coverage of each staged health measure."""
    return audits.health_profile(Dataset(spark, input_dir, settings).health)


def preview_counties(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List all name variants of each county in the staged health rows."""
    return audits.list_county_name_variants(Dataset(spark, input_dir, settings).health)


def profile_housing(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report the row count and year coverage of each staged housing measure."""
    return audits.housing_profile(Dataset(spark, input_dir, settings).housing_history)


def profile_homelessness(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report the row count and national total of the staged homelessness sheet."""
    return audits.homelessness_profile(Dataset(spark, input_dir, settings).homelessness)


def audit_weights(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the CoCs whose staged weights don't sum to approximately 1."""
    return audits.check_weight_sums(Dataset(spark, input_dir).crosswalk)


def audit_county_shares(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check that each county's percentages sum to 100%, which the weights normalized per CoC don't show."""
    return audits.sum_county_shares(Dataset(spark, input_dir).crosswalk_percentages)


def audit_unmatched(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the CoCs missing from the crosswalk, whose homelessness counts can't be allocated to any county."""
    data = Dataset(spark, input_dir, settings)
    return audits.find_unmatched_cocs(data.homelessness, data.crosswalk_percentages)


def audit_match_coverage(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the CoCs in the homelessness sheet and how many of them match the crosswalk."""
    data = Dataset(spark, input_dir, settings)
    return audits.compute_match_coverage(data.homelessness, data.crosswalk_percentages)


def audit_join_sample(
    spark: SparkSession,
    input_dir: str,
    count: int = 10,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the first rows of the homelessness-to-county join for manual inspection."""
    data = Dataset(spark, input_dir, settings)
    return audits.preview_crosswalk_join(data.homelessness, data.crosswalk, count)


def audit_load_counts(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row of control totals: staged rows, counties, years, and crosswalk pairs before and after pruning."""
    data = Dataset(spark, input_dir, settings).with_all_feeds()
    health_summary = data.star.health_digest
    return merge_single_rows(
        [
            health_summary.selectExpr(
                "coalesce(sum(staged_rows), 0) AS health_rows",
                "count(DISTINCT county_fips) AS health_counties",
                "sort_array(collect_set(year)) AS health_years",
            ),
            data.national_series.selectExpr("count(*) AS national_year_rows"),
            data.county_hpi.selectExpr(
                "count(*) AS hpi_rows", "count(DISTINCT county_fips) AS hpi_counties"
            ),
            data.homelessness.selectExpr("count(*) AS homelessness_rows"),
            data.crosswalk_percentages.selectExpr("count(*) AS pairs_before"),
            data.star.bridge.candidates.selectExpr("count(*) AS pairs_after"),
        ]
    )


def audit_dropped_rows(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count each raw table's rows by staging outcome: kept, or the reason they were dropped."""
    rules = {
        raw.HEALTH_MEASURES: staging.health_rules(settings.value_type),
        raw.SERIES_OBSERVATIONS: staging.national_series_rules(settings),
        raw.COUNTY_HPI: staging.hpi_rules(),
        raw.PIT_COUNTS: staging.homelessness_rules(settings.sheet_year),
        raw.COC_CROSSWALK: staging.crosswalk_rules(),
    }
    data = Dataset(spark, input_dir).with_all_feeds()
    return union_with_labels(
        {
            name: audits.count_staging_outcomes(data.raw(name), rules[name])
            for name in rules
        },
        "source_table",
    )


def audit_county_coverage(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report which sources contain each county code and whether it is in the county dimension."""
    data = Dataset(spark, input_dir, settings)
    health_summary = data.star.health_digest
    counties = data.star.dim_county.accepted
    return audits.compute_county_coverage(
        health_summary, data.county_hpi, data.crosswalk_percentages, counties
    )


def reconcile_allocation(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report how much of each CoC's homelessness count is lost in the county allocation, and why."""
    data = Dataset(spark, input_dir, settings)
    counts = data.geography.fact_homelessness.accepted
    bridge = data.geography.bridge.accepted
    return audits.compute_allocation_losses(counts, data.crosswalk_percentages, bridge)


def health_outliers(
    spark: SparkSession,
    input_dir: str,
    threshold: float = 5.0,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Flag mental health values far from their state's median, such as those with a misplaced decimal point."""
    return health.find_outliers(
        Dataset(spark, input_dir, settings).county_health, threshold
    )


def suggest_county_codes(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Suggest a county for price rows with an unknown county code, matching on state and name."""
    data = Dataset(spark, input_dir, settings)
    counties = materialize(data.geography.dim_county.accepted, "counties")
    return audits.code_suggestions(data.raw(raw.COUNTY_HPI), counties)
