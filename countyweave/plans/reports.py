"""Reports over the star schema."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import asc_nulls_last, count, count_distinct, expr

from countyweave.functions.aggregates import exact_mean
from countyweave.operators.allocation import allocate
from countyweave.operators.skew import fan_out_join, salted_join
from countyweave.plans.star import COUNTY_YEAR, ReportTables

DETAIL_VALUES = [
    "year",
    "poor_mental_health_pct",
    "poor_sleep_pct",
    "housing_price_index",
    "mortgage_rate_30yr",
    "total_homeless_count",
    "overlap_ratio",
]


def allocate_to_counties(bridge: DataFrame, counts: DataFrame) -> DataFrame:
    """Allocate each CoC's yearly total to its counties by the stored weights, using exact arithmetic.

    A county whose CoCs all lack a total gets null. Shares of pairs missing from the bridge remain unallocated.
    """
    estimate = expr(
        "sum(total_homeless_count * overlap_ratio) AS estimated_homeless_count"
    )
    totals = counts.select("coc_code", "year", "total_homeless_count")
    return allocate(bridge, totals, "coc_code", COUNTY_YEAR, estimate)


def with_state(df: DataFrame, dim_county: DataFrame) -> DataFrame:
    """Add ``state_abbr`` from the county dimension, dropping unmatched rows."""
    return df.join(dim_county.select("county_fips", "state_abbr"), "county_fips")


def _group_by_state_and_year(tables: ReportTables) -> GroupedData:
    """Left-join housing costs and estimated homelessness onto the county health rows, and group by state and year.

    Homelessness is aggregated to one row per county and year before the join, so a county in several
    CoCs is counted once.
    """
    allocation = allocate_to_counties(tables.bridge, tables.fact_homelessness)
    county_years = tables.county_health.join(
        tables.fact_housing, COUNTY_YEAR, "left"
    ).join(allocation, COUNTY_YEAR, "left")
    return county_years.groupBy(expr("state_abbr AS state"), "year")


def summarize_states(tables: ReportTables, keys_may_repeat: bool = False) -> DataFrame:
    """Aggregate health, housing cost and estimated homelessness per state and year. A measure without values is null."""
    metrics = {
        "average_poor_mental_health_pct": exact_mean("poor_mental_health_pct"),
        "average_poor_sleep_pct": exact_mean("poor_sleep_pct"),
        "average_housing_price_index": exact_mean("housing_price_index"),
        "mortgage_rate_30yr": exact_mean("mortgage_rate_30yr"),
        "average_rent": exact_mean("average_rent"),
        "estimated_homeless_count": expr("round(sum(estimated_homeless_count), 2)"),
    }
    return _group_by_state_and_year(tables).agg(
        (count_distinct("county_fips") if keys_may_repeat else count("*")).alias(
            "county_count"
        ),
        *(metric.cast("double").alias(name) for name, metric in metrics.items()),
    )


def compute_summary_coverage(tables: ReportTables) -> DataFrame:
    """Count the counties with a non-null value for each county-level measure, per row of the state summary."""
    return _group_by_state_and_year(tables).agg(
        expr("count(*) AS county_count"),
        expr("count(poor_mental_health_pct) AS mental_health_counties"),
        expr("count(poor_sleep_pct) AS sleep_counties"),
        expr("count(housing_price_index) AS price_counties"),
        expr("count(estimated_homeless_count) AS homelessness_counties"),
    )


def build_county_details(tables: ReportTables) -> DataFrame:
    """Return each county-year with health and housing data, once per overlapping CoC, with that CoC's unallocated total."""
    county_years = tables.county_health.join(tables.fact_housing, COUNTY_YEAR).drop(
        "id"
    )
    overlaps = fan_out_join(county_years, tables.bridge, ["county_fips"])
    details = salted_join(
        overlaps, tables.fact_homelessness, ["coc_code", "year"], "left"
    )
    return details.select(
        "county_fips", "coc_code", "county_name", "state_abbr", *DETAIL_VALUES
    )


def preview_county_details(details: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` rows by state and county name. The other output columns break ties deterministically."""
    sort_cols = [
        asc_nulls_last(name) for name in ("state_abbr", "county_name", *DETAIL_VALUES)
    ]
    return (
        details.select("county_name", "state_abbr", *DETAIL_VALUES)
        .orderBy(*sort_cols)
        .limit(limit)
    )
