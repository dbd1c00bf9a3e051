"""County health transformations beyond the fact table: revisions, gap filling, outliers, populations and sampling."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    hll_sketch_agg,
    isnull,
    lag,
    last,
    lit,
    percentile_approx,
    pmod,
    struct,
    when,
)

from countyweave.functions.parsing import pad_county_code, parse_number, parse_year
from countyweave.operators.frames import lookup_by_key
from countyweave.operators.ordering import latest_per_key, median_and_mad, top_per_group
from countyweave.operators.skew import salted_join
from countyweave.plans.star import COUNTY_YEAR, drop_national_rows
from countyweave.settings import AGE_ADJUSTED, CRUDE
from countyweave.storage.scratch import materialize

ESTIMATE_KEY = ["county_fips", "year", "measure_id", "data_value_type"]
RELEASE_ORDER = ["released_at", "row_id"]

# 2**14 registers put the standard error of a distinct count below one percent.
HLL_LG_CONFIG_K = 14
# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 1000

_SHORT_NAMES = {"poor_mental_health_pct": "mental_health", "poor_sleep_pct": "sleep"}


def filter_county_measurements(health: DataFrame) -> DataFrame:
    """Return the staged county-level rows with a non-null county, year and measure."""
    return drop_national_rows(health).filter(
        "county_fips IS NOT NULL AND year IS NOT NULL AND measure_id IS NOT NULL"
    )


def count_rows_by_year(raw: DataFrame) -> dict[int, int]:
    """Count raw rows per valid year. Years have four digits, which bounds the size of the collected result."""
    raw_year_counts = raw.groupBy("data_year").count()
    counts = raw_year_counts.groupBy(parse_year("data_year")).sum("count").collect()
    return {year: row_count for year, row_count in counts if year is not None}


def get_populations(raw: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the maximum positive ``population`` in the raw data, per county or per county and year."""
    parsed = raw.select(
        pad_county_code("location_id").alias("county_fips"),
        parse_year("data_year").alias("year"),
        parse_number("total_population").alias("population"),
    )
    return (
        parsed.groupBy(*group_cols)
        .agg(expr("max(population) AS population"))
        .filter("population > 0")
    )


def get_latest_releases(
    raw: DataFrame, numeric_cols: Sequence[str] = ("data_value",)
) -> DataFrame:
    """Return the ``numeric_cols`` of each estimate's latest release. Null values are kept, as they mark withdrawals."""
    releases = raw.select(
        pad_county_code("location_id").alias("county_fips"),
        parse_year("data_year").alias("year"),
        "measure_id",
        "data_value_type",
        *(parse_number(name).alias(name) for name in numeric_cols),
        "row_id",
        "released_at",
    )
    return latest_per_key(
        releases.dropna(subset=ESTIMATE_KEY), ESTIMATE_KEY, RELEASE_ORDER
    )


def filter_newer_releases(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the incoming estimates that are new or were released after the stored version."""
    release_expr = f"struct({', '.join(RELEASE_ORDER)})"
    existing = lookup_by_key(stored, incoming, ESTIMATE_KEY).selectExpr(
        *ESTIMATE_KEY, f"{release_expr} AS stored"
    )
    joined = incoming.join(existing, ESTIMATE_KEY, "left")
    return joined.filter(f"stored IS NULL OR {release_expr} > stored").drop("stored")


def find_significant_changes(raw: DataFrame) -> DataFrame:
    """Find changes between a county's successive estimates of a measure whose confidence intervals don't overlap.

    Only each estimate's latest release is used, and only if its interval contains its value.
    """
    numeric_cols = ["data_value", "low_confidence_limit", "high_confidence_limit"]
    series_window = Window.partitionBy(
        "county_fips", "measure_id", "data_value_type"
    ).orderBy("year")
    is_disjoint = "low_confidence_limit > before.high_confidence_limit OR high_confidence_limit < before.low_confidence_limit"
    return (
        get_latest_releases(drop_national_rows(raw), numeric_cols)
        .filter("data_value BETWEEN low_confidence_limit AND high_confidence_limit")
        .withColumn("before", lag(struct("year", *numeric_cols)).over(series_window))
        .filter(is_disjoint)
        .selectExpr(
            *COUNTY_YEAR,
            "measure_id",
            "data_value",
            "before.year AS previous_year",
            "data_value - before.data_value AS change",
        )
    )


def diff_health_facts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the county-years added, removed or changed between two health fact tables, with old and new values."""

    def prefix_columns(fact: DataFrame, prefix: str) -> DataFrame:
        value_exprs = [
            f"{name} AS {prefix}_{short_name}_pct"
            for name, short_name in _SHORT_NAMES.items()
        ]
        return fact.selectExpr(*COUNTY_YEAR, f"true AS in_{prefix}", *value_exprs)

    is_unchanged = " AND ".join(
        f"old_{short_name}_pct <=> new_{short_name}_pct"
        for short_name in _SHORT_NAMES.values()
    )
    change_expr = f"""CASE WHEN in_old IS NULL THEN 'added'
                      WHEN in_new IS NULL THEN 'removed'
                      WHEN NOT ({is_unchanged}) THEN 'changed' END AS change"""
    value_cols = [
        f"{prefix}_{short_name}_pct"
        for short_name in _SHORT_NAMES.values()
        for prefix in ("old", "new")
    ]
    joined = prefix_columns(old, "old").join(
        prefix_columns(new, "new"), COUNTY_YEAR, "full"
    )
    return joined.selectExpr(*COUNTY_YEAR, change_expr, *value_cols).filter(
        "change IS NOT NULL"
    )


def compare_value_types(health: DataFrame) -> DataFrame:
    """Compute the mean and count of crude and age-adjusted values per county, year and measure."""
    values_by_type = {
        name: when(col("data_value_type") == value_type, col("data_value"))
        for name, value_type in (("crude", CRUDE), ("age_adjusted", AGE_ADJUSTED))
    }
    return (
        filter_county_measurements(health)
        .groupBy(*COUNTY_YEAR, "measure_id")
        .agg(
            *(
                avg(value).alias(f"{name}_pct")
                for name, value in values_by_type.items()
            ),
            *(
                count(value).alias(f"{name}_rows")
                for name, value in values_by_type.items()
            ),
        )
    )


def forward_fill_measures(fact: DataFrame, max_age_years: int) -> DataFrame:
    """Forward-fill each measure per county for up to ``max_age_years``, and add each value's source year."""
    lookback_window = (
        Window.partitionBy("county_fips")
        .orderBy("year")
        .rangeBetween(-max_age_years, 0)
    )
    filled_cols = []
    for name, short_name in _SHORT_NAMES.items():
        filled_cols.append(
            last(name, ignorenulls=True).over(lookback_window).alias(name)
        )
        filled_cols.append(
            expr(f"max(if({name} IS NULL, NULL, year))")
            .over(lookback_window)
            .alias(f"{short_name}_year")
        )
    return fact.select(*COUNTY_YEAR, *filled_cols)


def find_outliers(fact_with_state: DataFrame, threshold: float) -> DataFrame:
    """Find mental health values more than ``threshold`` median absolute deviations from their state-year median."""
    group_cols = ["state_abbr", "year"]
    value_col = "poor_mental_health_pct"
    measurements = fact_with_state.select(*COUNTY_YEAR, "state_abbr", value_col)
    group_stats = median_and_mad(measurements, group_cols, value_col).filter(
        "median_deviation > 0"
    )
    max_deviation = lit(Decimal(str(threshold))) * col("median_deviation")
    return (
        salted_join(measurements, group_stats, group_cols)
        .filter(expr(f"abs({value_col} - median)") > max_deviation)
        .selectExpr(
            *measurements.columns,
            "double(median) AS state_median",
            "double(median_deviation) AS median_deviation",
        )
    )


def build_coverage_cube(health: DataFrame) -> DataFrame:
    """Build a cube of exact row counts and approximate distinct county counts over measure, state and year.

    HyperLogLog sketches are built once, at the finest grain, and merged for the seven subtotals.
    """
    dimensions = ["measure_id", "state_abbr", "year"]
    sketches = (
        health.dropna(subset=["county_fips", *dimensions])
        .groupBy(dimensions)
        .agg(
            expr("count(*) AS rows"),
            hll_sketch_agg("county_fips", HLL_LG_CONFIG_K).alias("counties"),
        )
    )
    return sketches.cube(dimensions).agg(
        expr("sum(rows) AS row_count"),
        expr("hll_sketch_estimate(hll_union_agg(counties)) AS approx_counties"),
    )


def compute_approx_quantiles(
    health: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Approximate each percentile with an observed value, using one mergeable sketch per measure and year."""
    group_cols = ["measure_id", "year"]
    quantiles = percentile_approx(
        "data_value",
        [percentile / 100 for percentile in percentiles],
        QUANTILE_ACCURACY,
    )
    summaries = (
        health.dropna(subset=group_cols)
        .groupBy(group_cols)
        .agg(expr("count(*) AS row_count"), quantiles.alias("values"))
        .withColumn("percentiles", lit(list(percentiles)))
    )
    exploded = summaries.selectExpr(
        "*", "inline(arrays_zip(percentiles, values)) AS (percentile, approx_value)"
    )
    return exploded.select(*group_cols, "percentile", "row_count", "approx_value")


def draw_stratified_sample(staged: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Draw ``sample_size`` random staged rows per state and measure. Only exact duplicates may share a ``row_id``.

    Rows are ordered by a hash of the seed and id, so the sample is unaffected by input order or task retries.
    A first pass over the ids alone counts each group and finds an upper bound on the sampled rows' hashes.
    Only the few rows within that bound are then deduplicated and sorted with all their columns.
    """
    group_cols = ["state_abbr", "measure_id"]
    row_hash = expr(f"xxhash64({seed:d}L, row_id)")
    num_buckets = max(sample_size, 1)
    eligible = staged.dropna(subset=group_cols)
    # If all ``sample_size`` buckets are non-empty, at least that many rows hash at or below the largest bucket minimum.
    group_stats = (
        eligible.select(*group_cols, "row_id")
        .distinct()
        .groupBy(*group_cols, pmod(row_hash, lit(num_buckets)))
        .agg(expr("count(*) AS _rows"), F.min(row_hash).alias("_best"))
        .groupBy(group_cols)
        .agg(
            expr("sum(_rows) AS group_rows"),
            expr(f"if(count(*) = {num_buckets:d}, max(_best), NULL) AS _limit"),
        )
    )
    joined = salted_join(eligible, materialize(group_stats, "group-sizes"), group_cols)
    candidates = joined.filter(
        isnull("_limit") | (row_hash <= col("_limit"))
    ).distinct()
    return top_per_group(
        candidates, group_cols, [row_hash, "row_id"], sample_size, "row_id"
    ).select(*eligible.columns, "group_rows")
