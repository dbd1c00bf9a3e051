"""Homelessness count history, and mappings between Continuums of Care (CoCs) and counties."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lag, lead, when

from countyweave.functions.aggregates import weighted_mean
from countyweave.functions.rounding import round_to_scaled_long
from countyweave.operators.allocation import apportion, fit_rates
from countyweave.operators.components import connected_components
from countyweave.operators.constraints import Load
from countyweave.operators.frames import union_by_name
from countyweave.operators.ordering import latest_per_key
from countyweave.operators.skew import salted_join, with_group_totals
from countyweave.plans import tables
from countyweave.plans.star import COUNTY_YEAR
from countyweave.settings import FULL_COUNT, SHELTERED_ONLY
from countyweave.storage.scratch import materialize

COC_COUNTY = ["coc_code", "county_fips"]
COC_YEAR = ["coc_code", "year"]

# More residents than this in one overlap is a data error. The limit also keeps quotas within 64 bits.
MAX_RESIDENTS = 1_000_000_000


def _coc_history_window() -> WindowSpec:
    return Window.partitionBy("coc_code").orderBy("year")


def build_history_load(sheets: DataFrame) -> Load:
    """Build the load of one count per CoC and year from the cleaned sheets. Each year is validated independently."""
    return Load(
        tables.HOMELESSNESS_HISTORY, sheets.select(tables.HOMELESSNESS_HISTORY.columns)
    )


def build_coc_name_history(sheets: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of CoC names from cleaned sheets that have a ``row_id``.

    A version is valid from its first year until the next version starts. ``last_seen`` is the last year it appears.
    """
    names = sheets.select(*COC_YEAR, "row_id", "coc_name").filter(
        "coc_name IS NOT NULL"
    )
    is_renamed = ~col("coc_name").eqNullSafe(
        lag("coc_name").over(_coc_history_window())
    )
    return (
        latest_per_key(names, COC_YEAR, ["row_id"])
        .withColumn("renamed", is_renamed)
        .withColumn(
            "valid_from",
            expr("max(if(renamed, year, NULL))").over(_coc_history_window()),
        )
        .groupBy("coc_code", "valid_from", "coc_name")
        .agg(expr("max(year) AS last_seen"))
        .withColumn(
            "valid_to",
            lead("valid_from").over(
                Window.partitionBy("coc_code").orderBy("valid_from")
            ),
        )
    )


def compute_trends(history: DataFrame) -> DataFrame:
    """Compute each count's sheltered share, year-over-year change and number of consecutive annual increases.

    A sheltered-only count is not comparable with a full count, so the change is null unless the count types match.
    """
    previous_year_window = _coc_history_window().rangeBetween(-1, -1)
    change = when(
        col("count_type_flag") == F.max("count_type_flag").over(previous_year_window),
        col("total_homeless_count").cast("bigint")
        - F.max("total_homeless_count").over(previous_year_window),
    )
    streak_start_year = expr("max(if(change > 0, NULL, year))").over(
        _coc_history_window()
    )
    return history.withColumn("change", change).select(
        *COC_YEAR,
        "total_homeless_count",
        expr("try_divide(sheltered_count, total_homeless_count) AS sheltered_share"),
        "change",
        (col("year") - streak_start_year).alias("rising_years"),
    )


def impute_comparable_totals(history: DataFrame) -> DataFrame:
    """Return each CoC-year's unsheltered count, the total including it, and the ``basis`` of both.

    For sheltered-only counts, the value is linearly interpolated between the CoC's nearest full counts, or carried
    forward or backward if only one side has a full count. Imputed values are never used to impute others.
    """
    is_full_count = f"count_type_flag = '{FULL_COUNT}' AND sheltered_count BETWEEN 0 AND total_homeless_count"
    observed = expr(
        f"if({is_full_count}, struct(year, double(total_homeless_count - sheltered_count) AS people), NULL)"
    )
    observation_cols = {
        "counted": observed,
        "earlier": F.max(observed).over(_coc_history_window()),
        "later": F.min(observed).over(
            _coc_history_window().rowsBetween(0, Window.unboundedFollowing)
        ),
    }
    basis = (
        when(isnotnull("counted"), "counted")
        .when(
            expr(
                f"(count_type_flag = '{SHELTERED_ONLY}' AND sheltered_count >= 0) IS NOT TRUE"
            ),
            "unknown",
        )
        .when(isnotnull("earlier") & isnotnull("later"), "interpolated")
        .when(isnotnull("earlier") | isnotnull("later"), "carried")
        .otherwise("unknown")
    )
    interpolation_expr = "earlier.people + (later.people - earlier.people) * try_divide(year - earlier.year, span)"
    unsheltered_expr = f"if(basis = 'unknown', NULL, coalesce({interpolation_expr}, earlier.people, later.people)) AS unsheltered_count"
    return (
        history.withColumns(observation_cols)
        .withColumns({"basis": basis, "span": expr("later.year - earlier.year")})
        .selectExpr("*", unsheltered_expr)
        .withColumn("comparable_total", expr("sheltered_count + unsheltered_count"))
        .select(
            *COC_YEAR,
            "total_homeless_count",
            "unsheltered_count",
            "comparable_total",
            "basis",
        )
    )


def estimate_state_totals(
    history: DataFrame, bridge: DataFrame, dim_county: DataFrame
) -> DataFrame:
    """Compute the number of CoCs, allocated homeless counts and unsheltered share per state and year.

    The unsheltered share uses full counts only, as sheltered-only counts don't measure it. The bridge
    is pre-aggregated to one weight per CoC and state before the join with the yearly counts.
    """
    bridge_with_state = salted_join(
        bridge, dim_county.select("county_fips", "state_abbr"), ["county_fips"]
    )
    weights = bridge_with_state.groupBy("coc_code", "state_abbr").agg(
        expr("sum(overlap_ratio) AS weight")
    )
    is_full_count = f"count_type_flag = '{FULL_COUNT}' AND sheltered_count BETWEEN 0 AND total_homeless_count"
    counts = history.selectExpr(
        "*", f"if({is_full_count}, total_homeless_count, NULL) AS full_count"
    )
    unsheltered_sum = "double(sum(weight * (full_count - sheltered_count)))"
    full_count_sum = "double(sum(weight * full_count))"
    return (
        weights.join(counts, "coc_code")
        .groupBy("state_abbr", "year")
        .agg(
            expr("count(*) AS coc_count"),
            expr(
                "double(sum(weight * total_homeless_count)) AS estimated_homeless_count"
            ),
            expr("double(sum(weight * sheltered_count)) AS estimated_sheltered_count"),
            expr(
                f"try_divide({unsheltered_sum}, {full_count_sum}) AS unsheltered_share"
            ),
        )
    )


def compute_weighted_coc_means(
    bridge: DataFrame, county_years: DataFrame, value_cols: Sequence[str]
) -> DataFrame:
    """Compute the overlap-weighted mean of each county value per CoC and year, ignoring nulls."""
    means = [weighted_mean(name, "overlap_ratio").alias(name) for name in value_cols]
    return (
        salted_join(bridge, county_years, ["county_fips"]).groupBy(COC_YEAR).agg(*means)
    )


def build_coc_profiles(
    history: DataFrame, bridge: DataFrame, fact_health: DataFrame, growth: DataFrame
) -> DataFrame:
    """Enrich each count with the CoC's number of counties and their mean health measures and price growth."""
    health_cols = ["poor_mental_health_pct", "poor_sleep_pct"]
    value_cols = [*health_cols, "growth_pct"]
    county_years = union_by_name(
        [
            fact_health.select(*COUNTY_YEAR, *health_cols),
            growth.select(*COUNTY_YEAR, "growth_pct"),
        ]
    )
    means = compute_weighted_coc_means(bridge, county_years, value_cols)
    county_counts = bridge.groupBy("coc_code").agg(expr("count(*) AS pairs"))
    return (
        history.join(county_counts, "coc_code", "left")
        .join(means, COC_YEAR, "left")
        .selectExpr(
            *COC_YEAR,
            "total_homeless_count",
            "coalesce(pairs, 0) AS county_count",
            *value_cols,
        )
    )


def get_populated_overlaps(
    bridge: DataFrame, crosswalk: DataFrame, populations: DataFrame, counts: DataFrame
) -> DataFrame:
    """Return the bridge pairs that have ``residents``, joined to their CoC's total for a single year.

    ``crosswalk`` holds the published percentage of each county's population that belongs to the CoC.
    """
    percentages = crosswalk.groupBy(COC_COUNTY).agg(
        expr("max(percentage) AS percentage")
    )
    residents_expr = (
        f"{round_to_scaled_long('population * percentage / 100')} AS residents"
    )
    overlaps = (
        salted_join(bridge.join(percentages, COC_COUNTY), populations, ["county_fips"])
        .selectExpr(*COC_COUNTY, residents_expr)
        .filter(f"residents BETWEEN 1 AND {MAX_RESIDENTS}")
    )
    totals = counts.select("coc_code", "total_homeless_count").filter(
        "total_homeless_count >= 0"
    )
    return salted_join(overlaps, totals, ["coc_code"])


def allocate_by_residents(overlaps: DataFrame) -> DataFrame:
    """Allocate each CoC's count to its overlaps in proportion to residents, as integers that sum to the count."""
    allocations = apportion(
        overlaps, "coc_code", "county_fips", "residents", "total_homeless_count"
    )
    return allocations.selectExpr(
        *COC_COUNTY, "residents", "portion AS allocated_count"
    )


def allocate_by_fitted_rates(overlaps: DataFrame, iterations: int) -> DataFrame:
    """Estimate county homelessness by fitting a single rate per county, even if it spans several CoCs."""
    fitted = fit_rates(
        overlaps,
        "coc_code",
        "county_fips",
        "residents",
        "total_homeless_count",
        iterations,
    )
    return fitted.selectExpr(
        "county_fips",
        "residents",
        "received AS estimated_homeless_count",
        "10000 * rate AS homeless_per_10k",
    )


def find_connected_components(crosswalk: DataFrame) -> DataFrame:
    """Label each linked CoC and county with its connected component, identified by the lowest CoC code in it.

    Most counties lie in a single CoC and add no connectivity, so the graph has only CoC nodes.
    Each CoC gets an edge to the lowest CoC code of every county it overlaps.
    """
    links = crosswalk.filter("overlap_ratio > 0").select(COC_COUNTY).distinct()
    edges = materialize(
        with_group_totals(links, ["county_fips"], expr("min(coc_code) AS first_coc")),
        "links",
    )
    roots = connected_components(edges.select("coc_code", "first_coc"))
    members = edges.selectExpr(
        "stack(2, 'coc', coc_code, coc_code, 'county', county_fips, first_coc) AS (member_type, member_code, node)"
    ).distinct()
    labeled = salted_join(members, roots, ["node"], "left").selectExpr(
        "member_type", "member_code", "coalesce(root, node) AS region_id"
    )
    member_counts = [
        expr(f"count_if(member_type = '{member_type}') AS {member_type}_count")
        for member_type in ("coc", "county")
    ]
    return with_group_totals(labeled, ["region_id"], *member_counts).select(
        *labeled.columns, "coc_count", "county_count"
    )
