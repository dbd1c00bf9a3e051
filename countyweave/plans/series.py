"""Resample weekly, monthly and quarterly economic series and join them to counties."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    get,
    lag,
    lead,
    lit,
    months_between,
    nullifzero,
    try_divide,
)

from countyweave.functions.parsing import pad_county_code
from countyweave.operators.ordering import latest_per_key
from countyweave.operators.skew import salted_join
from countyweave.settings import NATIONAL_MEASURES

REVISION_ORDER = ["released_at", "row_id"]

# Geography levels from most to least granular, each mapped to the SQL expression for its join key.
_GEO_LEVEL_KEYS = {"county": "county_fips", "state": "state_abbr", "national": "''"}


def compute_annual_means(observations: DataFrame) -> DataFrame:
    """Compute the unweighted mean, observation count and distinct month count per series and calendar year."""
    return observations.groupBy("series_id", expr("year(day) AS year")).agg(
        expr("avg(value) AS value"),
        expr("count(*) AS observation_count"),
        # Count months with a bitmask to avoid the extra shuffle of a distinct count.
        expr("bigint(bit_count(bit_or(shiftleft(1, month(day))))) AS month_count"),
    )


def with_series_metadata(annual_means: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add each series' measure name and geography level, or nulls if it is missing from the catalog."""
    return annual_means.join(catalog, "series_id", "left").select(
        "series_id",
        "year",
        "measure_name",
        "rate_geography_level",
        "value",
        "observation_count",
        "month_count",
    )


def forward_fill_months(observations: DataFrame) -> DataFrame:
    """Resample each series' latest revisions to monthly means and forward-fill the gaps.

    ``months_stale`` is the number of months since the last month with observations.
    ``year_ratio`` is the ratio of a month's value to that of the same month a year earlier.
    """
    latest = latest_per_key(observations, ["series_id", "day"], REVISION_ORDER)
    monthly = latest.groupBy("series_id", expr("trunc(day, 'month') AS month")).agg(
        expr("avg(value) AS value")
    )
    series_window = Window.partitionBy("series_id")
    span = months_between(
        lead("month").over(series_window.orderBy("month")), "month"
    ).cast("int")
    filled = (
        monthly.withColumn("span", span)
        .selectExpr("*", "explode(sequence(0, coalesce(span, 1) - 1)) AS months_stale")
        .selectExpr(
            "series_id",
            "add_months(month, months_stale) AS month_start",
            "value",
            "months_stale",
        )
    )
    prior_year_value = lag("value", 12).over(series_window.orderBy("month_start"))
    return filled.withColumn("year_ratio", try_divide("value", prior_year_value))


def summarize_revisions(observations: DataFrame) -> DataFrame:
    """Summarize, per series, how often and by how much the latest values differ from the first release.

    The means and maximum cover revised dates only. A ``mean_revision`` far from zero indicates a biased first release.
    """
    release_key = f"struct({', '.join(REVISION_ORDER)})"
    revision = expr(
        f"max_by(value, {release_key}) - min_by(value, {release_key}) AS revision"
    )
    revisions = (
        observations.groupBy("series_id", "day")
        .agg(revision)
        .withColumn("revision", nullifzero("revision"))
    )
    return revisions.groupBy("series_id").agg(
        expr("count(*) AS date_count"),
        expr("count(revision) AS revised_dates"),
        expr("avg(revision) AS mean_revision"),
        expr("avg(abs(revision)) AS mean_absolute_revision"),
        expr("max(abs(revision)) AS largest_revision"),
    )


def resolve_most_granular_series(
    county_years: DataFrame, annual_means: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Resolve the mortgage rate and rent per county-year, falling back from county to state to national series.

    Series are averaged per geography first, so each lookup matches at most one row per level.
    """
    geo_key_cases = " ".join(
        f"WHEN '{level}' THEN {key}" for level, key in _GEO_LEVEL_KEYS.items()
    )
    series_geography = (
        catalog.filter(col("measure_name").isin(*NATIONAL_MEASURES))
        .withColumn("county_fips", pad_county_code("county_fips"))
        .withColumnRenamed("rate_geography_level", "level")
        .selectExpr(
            "series_id",
            "measure_name",
            "level",
            f"CASE level {geo_key_cases} END AS place",
        )
    )
    join_keys = ["measure_name", "year", "level", "place"]
    geo_means = (
        annual_means.join(series_geography, "series_id")
        .groupBy(join_keys)
        .agg(expr("count(*) AS series_count"), expr("avg(value) AS value"))
    )
    stack_args = ", ".join(
        f"{rank}, '{level}', {key}"
        for rank, (level, key) in enumerate(_GEO_LEVEL_KEYS.items())
    )
    lookups = county_years.withColumn(
        "measure_name", explode(lit(list(NATIONAL_MEASURES)))
    ).selectExpr(
        "county_fips",
        "year",
        "measure_name",
        f"stack({len(_GEO_LEVEL_KEYS)}, {stack_args}) AS (rank, level, place)",
    )
    joined = salted_join(lookups, geo_means, join_keys, "left").withColumn(
        "rank", expr("if(series_count > 0, rank, NULL)")
    )
    return joined.groupBy("county_fips", "year", "measure_name").agg(
        get(lit(list(_GEO_LEVEL_KEYS)), F.min("rank")).alias("rate_geography_level"),
        expr("coalesce(min_by(series_count, rank), 0) AS series_count"),
        expr("min_by(value, rank) AS value"),
    )
