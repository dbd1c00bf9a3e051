"""Clean raw rows into the four staging tables.

Staging drops only rows that are out of scope or have no value. Duplicates, unknown geographies and nulls
are kept for load validation and audits. Each feed's filters are defined as named rules, so that
the audit of dropped rows cannot drift from the staging logic. ``carry`` lists raw columns to pass through
as the leading columns, such as a file or row id.
"""

import operator
from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, create_map, expr, lit

from countyweave.functions.parsing import (
    is_coc_code,
    is_number,
    pad_county_code,
    parse_count,
    parse_date,
    parse_year,
)
from countyweave.operators.allocation import with_shares
from countyweave.operators.frames import require_columns
from countyweave.settings import HPI_SERIES, Settings

# Ordered predicates that a row must satisfy, keyed by the drop reason reported when it fails.
Rules = dict[str, Column]

HEALTH_RAW_COLUMNS = (
    "data_year",
    "state_abbr",
    "location_name",
    "location_id",
    "measure_id",
    "data_value_type",
    "data_value",
)
SERIES_RAW_COLUMNS = ("series_id", "obs_date", "obs_value")
HPI_RAW_COLUMNS = ("fips_code", "hpi_year", "hpi")
PIT_RAW_COLUMNS = (
    "sheet_year",
    "coc_number",
    "coc_name",
    "count_types",
    "overall_homeless",
    "sheltered_total_homeless",
)
CROSSWALK_RAW_COLUMNS = ("coc_number", "county_fips", "pct_cnty_pop_coc")


def health_rules(*value_types: str) -> Rules:
    """Return rules requiring one of the given value types and a numeric value."""
    return {
        "other_value_type": col("data_value_type").isin(*value_types),
        "bad_value": is_number("data_value"),
    }


def observation_rules(start_date: date) -> Rules:
    """Return rules requiring a valid date on or after ``start_date`` and a numeric value."""
    parsed_date = parse_date("obs_date")
    return {
        "bad_date": parsed_date.isNotNull(),
        "before_start": col("obs_date") >= start_date.isoformat(),
        "bad_value": is_number("obs_value"),
    }


def national_series_rules(settings: Settings) -> Rules:
    """Return the observation rules, restricted to the configured national series."""
    is_configured_series = col("series_id").isin(list(dict(settings.national_series)))
    return {
        "other_series": is_configured_series,
        **observation_rules(settings.start_date),
    }


def hpi_rules() -> Rules:
    """Return rules requiring a numeric price index."""
    return {"bad_value": is_number("hpi")}


def homelessness_rules(sheet_year: int | None) -> Rules:
    """Return rules requiring a matching ``sheet_year``, if given, and a valid CoC code."""
    matches_year = lit(True) if sheet_year is None else col("sheet_year") == sheet_year
    return {"other_year": matches_year, "bad_code": is_coc_code("coc_number")}


def crosswalk_rules() -> Rules:
    """Return rules requiring a non-empty county code and a numeric percentage."""
    return {
        "no_county": col("county_fips") != "",
        "bad_value": is_number("pct_cnty_pop_coc"),
    }


def _filter_valid_rows(
    raw: DataFrame, required_columns: Sequence[str], rules: Rules
) -> DataFrame:
    require_columns(raw, required_columns)
    return raw.filter(reduce(operator.and_, rules.values()))


def filter_by_years(
    raw: DataFrame, year_column: str, years: Iterable[int]
) -> DataFrame:
    """Filter raw rows by year. Unlike a filter on the parsed year, this predicate is pushed down to the scan."""
    return raw.filter(
        col(year_column).isin([f"{year:04d}" for year in sorted(set(years))])
    )


def clean_health(
    raw: DataFrame, *value_types: str, carry: Sequence[str] = ()
) -> DataFrame:
    """Clean health estimates of the given value types, keeping duplicates and national rows."""
    return _filter_valid_rows(
        raw, HEALTH_RAW_COLUMNS, health_rules(*value_types)
    ).select(
        *carry,
        pad_county_code("location_id").alias("county_fips"),
        expr("location_name AS county_name"),
        "state_abbr",
        parse_year("data_year").alias("year"),
        "measure_id",
        expr("try_cast(data_value AS double) AS data_value"),
        "data_value_type",
    )


def clean_observations(
    raw: DataFrame, rules: Rules, carry: Sequence[str] = ()
) -> DataFrame:
    """Return the observations that pass ``rules``, as ``series_id``, ``day`` and ``value``."""
    return _filter_valid_rows(raw, SERIES_RAW_COLUMNS, rules).selectExpr(
        *carry,
        "series_id",
        "try_cast(obs_date AS date) AS day",
        "try_cast(obs_value AS double) AS value",
    )


def compute_national_annual_means(raw: DataFrame, settings: Settings) -> DataFrame:
    """Return each national series' unweighted annual means as long-format housing rows, including partial years."""
    observations = clean_observations(raw, national_series_rules(settings))
    means = observations.groupBy("series_id", expr("year(day) AS year")).agg(
        expr("avg(value) AS value")
    )
    measure_by_series = create_map(
        *(lit(text) for pair in settings.national_series for text in pair)
    )
    return means.withColumn(
        "measure_name", measure_by_series[col("series_id")]
    ).selectExpr(
        "series_id",
        "measure_name",
        "value",
        "year",
        "string(NULL) AS county_fips",
        "'national' AS rate_geography_level",
    )


def undated_observations(raw: DataFrame, settings: Settings) -> DataFrame:
    """Return national series observations that have no valid date, tagged with a rejection ``reason``."""
    rules = national_series_rules(settings)
    return raw.filter(rules["other_series"] & ~rules["bad_date"]).withColumn(
        "reason", lit("bad_date")
    )


def clean_hpi(raw: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Clean the county home price indexes for all years into long-format housing rows."""
    return _filter_valid_rows(raw, HPI_RAW_COLUMNS, hpi_rules()).select(
        *carry,
        lit(HPI_SERIES).alias("series_id"),
        expr("'housing_price_index' AS measure_name"),
        expr("try_cast(hpi AS double) AS value"),
        parse_year("hpi_year").alias("year"),
        pad_county_code("fips_code").alias("county_fips"),
        expr("'county' AS rate_geography_level"),
    )


def clean_homelessness(
    raw: DataFrame, sheet_year: int | None = None, carry: Sequence[str] = ()
) -> DataFrame:
    """Clean the CoC rows of one year's sheet, or of all sheets, dropping totals and footnotes."""
    return _filter_valid_rows(
        raw, PIT_RAW_COLUMNS, homelessness_rules(sheet_year)
    ).select(
        *carry,
        expr("coc_number AS coc_code"),
        "coc_name",
        expr("count_types AS count_type_flag"),
        parse_count("overall_homeless").alias("total_homeless_count"),
        parse_count("sheltered_total_homeless").alias("sheltered_count"),
        expr("sheet_year AS year"),
    )


def clean_crosswalk(raw: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Return crosswalk rows with the ``percentage`` of the county that lies inside the CoC."""
    return _filter_valid_rows(raw, CROSSWALK_RAW_COLUMNS, crosswalk_rules()).select(
        *carry,
        expr("coc_number AS coc_code"),
        pad_county_code("county_fips").alias("county_fips"),
        expr("try_cast(pct_cnty_pop_coc AS double) AS percentage"),
    )


def compute_crosswalk_weights(raw: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Normalize crosswalk percentages into an ``overlap_ratio`` that sums to one per CoC.

    The published percentage is relative to the county, so every county in a CoC may show 100. Without
    normalization, the CoC's homeless population would be counted once per county.
    """
    return with_shares(
        clean_crosswalk(raw, carry), "coc_code", "percentage", "overlap_ratio"
    ).drop("percentage")
