"""Staging table profiles and data quality audits of records dropped before they reach the warehouse."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, coalesce, col, expr, lit, when

from countyweave.functions.parsing import pad_county_code
from countyweave.operators.frames import union_by_name
from countyweave.operators.fuzzy import one_edit_matches
from countyweave.operators.skew import salted_join
from countyweave.plans import tables
from countyweave.plans.staging import Rules

# Tolerance range for a CoC's weights, which should sum to 1.
WEIGHT_SUM_BAND = (0.999, 1.001)
# Tolerance range for a county's coverage percentages, which should sum to 100.
COUNTY_SHARE_BAND = (99, 101)


def _year_range_aggs() -> list[Column]:
    return [expr("min(year) AS min_year"), expr("max(year) AS max_year")]


def health_profile(health: DataFrame) -> DataFrame:
    """Return the row count, distinct county count and year range per measure."""
    count_aggs = [
        expr("count(*) AS row_count"),
        expr("count(DISTINCT county_fips) AS county_count"),
    ]
    return (
        health.groupBy("measure_id")
        .agg(*count_aggs, *_year_range_aggs())
        .orderBy(asc_nulls_last("measure_id"))
    )


def list_county_name_variants(health: DataFrame) -> DataFrame:
    """List distinct combinations of FIPS code, name and state, sorted by code, including those the load rejects."""
    columns = tables.DIM_COUNTY.columns
    return health.select(columns).distinct().orderBy(*map(asc_nulls_last, columns))


def housing_profile(housing: DataFrame) -> DataFrame:
    """Return the row count and year range per measure and geography level."""
    group_cols = ["measure_name", "rate_geography_level"]
    return (
        housing.groupBy(group_cols)
        .agg(expr("count(*) AS row_count"), *_year_range_aggs())
        .orderBy(group_cols)
    )


def homelessness_profile(homelessness: DataFrame) -> DataFrame:
    """Return one row with the row count, year range and national total."""
    total = expr("sum(total_homeless_count) AS national_total")
    return homelessness.agg(expr("count(*) AS cocs"), *_year_range_aggs(), total)


def sum_weights_by_coc(crosswalk: DataFrame) -> DataFrame:
    """Return each CoC's ``pair_count``, ``weight_sum`` (0 if all null) and out-of-tolerance flag ``is_off``."""
    weight_sums = (
        crosswalk.filter("coc_code IS NOT NULL")
        .groupBy("coc_code")
        .agg(
            expr("count(*) AS pair_count"),
            expr("coalesce(double(sum(overlap_ratio)), 0) AS weight_sum"),
        )
    )
    return weight_sums.withColumn(
        "is_off", ~col("weight_sum").between(*WEIGHT_SUM_BAND)
    )


def check_weight_sums(crosswalk: DataFrame) -> DataFrame:
    """Return one row with the number of CoCs checked and the number whose weight sum is out of tolerance."""
    return sum_weights_by_coc(crosswalk).selectExpr(
        "count(*) AS checked_cocs", "count_if(is_off) AS off_cocs"
    )


def sum_county_shares(percentages: DataFrame) -> DataFrame:
    """Return each county's CoC count, total percentage covered and coverage status.

    Duplicate county-CoC pairs are deduplicated by keeping the largest percentage.
    """
    pairs = percentages.dropna(subset="coc_code").groupBy("county_fips", "coc_code")
    county_totals = (
        pairs.agg(expr("max(percentage) AS percentage"))
        .groupBy("county_fips")
        .agg(
            expr("count(*) AS coc_count"),
            expr("round(sum(percentage), 4) AS covered_pct"),
        )
    )
    covered_pct, (low, high) = col("covered_pct"), COUNTY_SHARE_BAND
    status = (
        when(covered_pct < low, "under")
        .when(covered_pct > high, "over")
        .otherwise("complete")
    )
    return county_totals.withColumn("status", status)


def _join_on_coc(df: DataFrame, lookup_df: DataFrame, how: str) -> DataFrame:
    return salted_join(df, lookup_df.select("coc_code").distinct(), ["coc_code"], how)


def find_unmatched_cocs(homelessness: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Return the CoC code and name of each homelessness row with no match in the crosswalk."""
    return _join_on_coc(
        homelessness.select("coc_code", "coc_name"), crosswalk, "left_anti"
    )


def compute_match_coverage(homelessness: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Return one row with the number of distinct CoCs in the homelessness data and how many match the crosswalk."""
    crosswalk_cocs = crosswalk.selectExpr("coc_code", "true AS matched").distinct()
    cocs = (
        homelessness.select("coc_code")
        .distinct()
        .join(crosswalk_cocs, "coc_code", "left")
    )
    return cocs.selectExpr("count(*) AS total_cocs", "count(matched) AS matched_cocs")


def preview_crosswalk_join(
    homelessness: DataFrame, crosswalk: DataFrame, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of the homelessness-crosswalk join, sorted by all output columns.

    Duplicate keys on both sides can make the full join quadratic, so each side is limited first. This is safe
    because the first ``limit`` joined rows can only come from the first ``limit`` matched rows of each side.
    """
    output_cols = [
        "coc_code",
        "coc_name",
        "county_fips",
        "overlap_ratio",
        "total_homeless_count",
        "sheltered_count",
    ]

    def sort_and_limit(df: DataFrame) -> DataFrame:
        columns = [name for name in output_cols if name in df.columns]
        return df.select(columns).orderBy(*map(asc_nulls_last, columns)).limit(limit)

    counts = sort_and_limit(_join_on_coc(homelessness, crosswalk, "left_semi"))
    overlaps = sort_and_limit(_join_on_coc(crosswalk, homelessness, "left_semi"))
    return sort_and_limit(counts.join(overlaps, "coc_code"))


def count_staging_outcomes(raw_df: DataFrame, rules: Rules) -> DataFrame:
    """Count raw rows by ``outcome``: the first staging rule that they fail, or 'kept'."""
    violations = [
        when(~condition.eqNullSafe(True), outcome)
        for outcome, condition in rules.items()
    ]
    return raw_df.groupBy(coalesce(*violations, lit("kept")).alias("outcome")).agg(
        expr("count(*) AS row_count")
    )


def compute_county_coverage(
    health: DataFrame, hpi: DataFrame, crosswalk: DataFrame, dim_county: DataFrame
) -> DataFrame:
    """Count health years, HPI years and CoCs per FIPS code in any source, and flag codes present in ``dim_county``."""
    combined = union_by_name(
        [
            health.selectExpr("county_fips", "year AS health_year"),
            hpi.selectExpr("county_fips", "year AS hpi_year"),
            crosswalk.select("county_fips", "coc_code"),
            dim_county.selectExpr("county_fips", "true AS known"),
        ]
    )
    return (
        combined.filter("county_fips IS NOT NULL")
        .distinct()
        .groupBy("county_fips")
        .agg(
            expr("count(health_year) AS health_years"),
            expr("count(hpi_year) AS hpi_years"),
            expr("count(coc_code) AS coc_count"),
            expr("count(known) > 0 AS in_dimension"),
        )
    )


def compute_allocation_losses(
    counts: DataFrame, crosswalk: DataFrame, bridge: DataFrame
) -> DataFrame:
    """Return the counts allocated and not allocated to counties per CoC and year, with the first applicable reason."""
    pair_stats = (
        union_by_name(
            [
                crosswalk.selectExpr("coc_code", "true AS staged"),
                bridge.select("coc_code", "overlap_ratio"),
            ]
        )
        .groupBy("coc_code")
        .agg(
            expr("count(staged) AS staged_pairs"),
            expr("count(overlap_ratio) AS loaded_pairs"),
            expr("sum(overlap_ratio) AS reach"),
        )
    )
    allocated_expr = "total_homeless_count * coalesce(reach, 0)"
    allocations = counts.join(pair_stats, "coc_code", "left").selectExpr(
        "coc_code",
        "year",
        "total_homeless_count",
        "coalesce(staged_pairs, 0) AS staged_pairs",
        "coalesce(loaded_pairs, 0) AS loaded_pairs",
        f"cast({allocated_expr} AS decimal(26,4)) AS allocated",
        f"cast(total_homeless_count - {allocated_expr} AS decimal(26,4)) AS unallocated",
    )
    status = """CASE WHEN total_homeless_count IS NULL THEN 'no_count'
                     WHEN staged_pairs = 0 THEN 'no_crosswalk'
                     WHEN loaded_pairs < staged_pairs THEN 'pairs_dropped'
                     WHEN unallocated <> 0 THEN 'rounding'
                     ELSE 'complete' END"""
    return allocations.withColumn("status", expr(status))


def code_suggestions(raw_hpi: DataFrame, dim_county: DataFrame) -> DataFrame:
    """Suggest a FIPS code for each HPI county missing from ``dim_county`` by fuzzy matching names within its state.

    Names are lowercased and trimmed, then matched with an edit distance of at most one. ``match_count``
    is the number of counties tied for the closest match; ``suggested_fips`` is the lowest of their codes.
    """
    normalized_name = "lower(trim(county_name)) AS name"
    hpi_counties = raw_hpi.select(
        pad_county_code("fips_code").alias("county_fips"), "state_abbr", "county_name"
    )
    unmatched = (
        hpi_counties.dropna()
        .distinct()
        .join(dim_county, "county_fips", "left_anti")
        .selectExpr("*", normalized_name)
    )
    candidates = dim_county.groupBy("state_abbr", expr(normalized_name)).agg(
        expr("count(*) AS counties"), expr("min(county_fips) AS first_fips")
    )
    # Lowercasing can expand one character into at most two.
    max_length = 2 * max(column.max_length for column in tables.DIM_COUNTY.fields)
    best_matches = (
        one_edit_matches(unmatched, candidates, ["state_abbr"], "name", max_length)
        .join(candidates.withColumnRenamed("name", "match"), ["state_abbr", "match"])
        .groupBy("state_abbr", "name")
        .agg(
            expr("min(struct(distance, first_fips)) AS best"),
            expr(
                "coalesce(sum(if(distance = 0, counties, NULL)), sum(counties)) AS match_count"
            ),
        )
    )
    return salted_join(
        unmatched, best_matches, ["state_abbr", "name"], "left"
    ).selectExpr(
        "county_fips AS unknown_fips",
        "state_abbr",
        "county_name",
        "best.first_fips AS suggested_fips",
        "best.distance AS distance",
        "coalesce(match_count, 0) AS match_count",
    )
