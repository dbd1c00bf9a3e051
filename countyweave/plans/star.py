"""Build the star schema from the staging tables."""

from collections.abc import Sequence
from functools import cached_property
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit

from countyweave.operators.constraints import Load, aggregate_with_dimension
from countyweave.operators.frames import create_literal_df, pivot_mean
from countyweave.operators.skew import salted_join
from countyweave.plans import tables
from countyweave.session import map_in_parallel
from countyweave.settings import (
    HEALTH_MEASURES,
    NATIONAL_ABBR,
    NATIONAL_MEASURES,
    Settings,
)
from countyweave.storage.scratch import materialize

COUNTY_YEAR = ["county_fips", "year"]


class StagingTables(Protocol):
    """The four staging tables, whether stored or derived on the fly. Years that aren't loaded may be absent."""

    health: DataFrame
    housing: DataFrame
    homelessness: DataFrame
    crosswalk: DataFrame


class ReportTables(NamedTuple):
    """Report inputs: ``county_health``, the health fact with county name and state, and the tables joined to it."""

    county_health: DataFrame
    bridge: DataFrame
    fact_housing: DataFrame
    fact_homelessness: DataFrame


def drop_national_rows(health: DataFrame) -> DataFrame:
    """Drop national-level rows. Rows with a null state are kept so that the load can report them."""
    return health.filter(f"state_abbr IS DISTINCT FROM '{NATIONAL_ABBR}'")


def preaggregate_health(health: DataFrame, value_type: str) -> DataFrame:
    """Pre-aggregate staged health rows to sums and counts per county code, name, state and year.

    The health feed is by far the largest. This single pass feeds both dimensions and the fact, and
    reduces skewed counties before the shuffle.
    """
    aggs = [expr("count(*) AS staged_rows"), expr("count(measure_id) AS measured_rows")]
    for measure, name in HEALTH_MEASURES.items():
        aggs.append(
            expr(f"sum(if(measure_id = '{measure}', data_value, NULL)) AS {name}_sum")
        )
        aggs.append(expr(f"count_if(measure_id = '{measure}') AS {name}_rows"))
    filtered = health.filter(col("data_value_type") == value_type)
    return filtered.groupBy("county_fips", "county_name", "state_abbr", "year").agg(
        *aggs
    )


def _health_fact_aggs(value_type: str) -> list[Column]:
    """Return the fact's aggregations over pre-aggregated rows. A county-year with only other measures gets nulls."""
    means = [
        expr(f"try_divide(sum({name}_sum), sum({name}_rows)) AS {name}")
        for name in HEALTH_MEASURES.values()
    ]
    return [
        *means,
        lit(value_type).alias("data_value_type"),
        expr("sum(measured_rows) > 0 AS measured"),
    ]


def _filter_measured(county_years: DataFrame) -> DataFrame:
    return county_years.filter(
        "measured AND county_fips IS NOT NULL AND year IS NOT NULL"
    ).drop("measured")


def county_health(health: DataFrame, value_type: str) -> DataFrame:
    """Return health fact rows with county name and state, without building the fact or dimension first."""
    preaggregated = preaggregate_health(drop_national_rows(health), value_type)
    county_years = aggregate_with_dimension(
        preaggregated, tables.DIM_COUNTY, ["year"], *_health_fact_aggs(value_type)
    )
    return Load(
        tables.COUNTY_HEALTH, _filter_measured(county_years), keys_are_unique=True
    ).accepted


def pivot_national_by_year(housing: DataFrame) -> DataFrame:
    """Pivot the national mortgage rate and rent index to one row per year.

    Years have four digits, so the result has at most 10,000 rows and is marked for broadcast.
    """
    national = housing.filter("rate_geography_level = 'national'")
    column_names = {measure: measure for measure in NATIONAL_MEASURES}
    return broadcast(
        pivot_mean(national, ["year"], "measure_name", "value", column_names)
    )


def build_county_housing(housing: DataFrame, years: Sequence[int]) -> DataFrame:
    """Compute the mean price index per county code and year, joined to that year's national rate and rent."""
    housing = housing.filter(col("year").isin(list(years)))
    return (
        housing.filter("rate_geography_level = 'county'")
        .groupBy(COUNTY_YEAR)
        .agg(
            expr("'county' AS rate_geography_level"),
            expr("avg(value) AS housing_price_index"),
        )
        .join(pivot_national_by_year(housing), "year", "left")
    )


class GeographyLoads:
    """Loads for the dimensions, the CoC-county bridge and the homelessness fact. None depends on health values."""

    def __init__(self, staged: StagingTables, settings: Settings):
        self.staged = staged
        self.settings = settings

    @cached_property
    def county_rows(self) -> DataFrame:
        """County-level rows, with names as they appear in the health feed."""
        return drop_national_rows(self.staged.health)

    @cached_property
    def dim_county(self) -> Load:
        """The county dimension. A code with conflicting valid names or states is rejected as ambiguous."""
        return Load(
            tables.DIM_COUNTY,
            self.county_rows.select(tables.DIM_COUNTY.columns).distinct(),
        )

    @cached_property
    def dim_year(self) -> Load:
        """The year dimension: all years in the health rows, plus the homelessness sheet year."""
        years = self.county_rows.select("year")
        sheet_year = create_literal_df(
            years.sparkSession, [(self.settings.sheet_year,)], years.schema
        )
        return Load(
            tables.DIM_YEAR, years.union(sheet_year).distinct(), keys_are_unique=True
        )

    @cached_property
    def dim_coc(self) -> Load:
        """The dimension of Continuums of Care (CoCs), the regions for which homelessness is counted."""
        return Load(
            tables.DIM_COC,
            self.staged.homelessness.select(tables.DIM_COC.columns).distinct(),
        )

    @cached_property
    def unpruned_bridge(self) -> Load:
        """The bridge for all counties and CoCs, including CoCs that the loaded sheet no longer lists."""
        return Load(tables.BRIDGE, self.staged.crosswalk)

    @cached_property
    def bridge_to_any_county(self) -> Load:
        """The bridge before unknown counties are pruned, which is sufficient for lookups by known county."""
        return Load(tables.BRIDGE, self._of_known_cocs(self.staged.crosswalk))

    @cached_property
    def bridge(self) -> Load:
        """Weighted pairs of known CoCs and known counties. Weights are not rescaled after pruning."""
        pairs = self.bridge_to_any_county.candidates
        return Load(
            tables.BRIDGE,
            salted_join(pairs, self.dim_county.accepted, ["county_fips"], "left_semi"),
        )

    @cached_property
    def fact_homelessness(self) -> Load:
        """Integer homelessness counts per known CoC and year."""
        counts = self.staged.homelessness.select(tables.FACT_HOMELESSNESS.columns)
        return Load(tables.FACT_HOMELESSNESS, self._of_known_cocs(counts))

    def _of_known_cocs(self, df: DataFrame) -> DataFrame:
        return salted_join(df, self.dim_coc.accepted, ["coc_code"], "left_semi")


class StarSchema(GeographyLoads):
    """All seven star schema loads. Each is built lazily, and all share one pass over the health rows.

    Foreign keys are checked only where a candidate row could violate them. The others hold by construction:
    the rows were pruned against the dimension, or the dimension was derived from the same rows.
    """

    @cached_property
    def health_digest(self) -> DataFrame:
        """The pre-aggregated health rows, materialized as a table."""
        return materialize(
            preaggregate_health(self.staged.health, self.settings.value_type),
            "health-digest",
        )

    @cached_property
    def county_rows(self) -> DataFrame:
        """The pre-aggregated health rows, excluding national rows."""
        return drop_national_rows(self.health_digest)

    @cached_property
    def fact_health(self) -> Load:
        """Mean prevalence of poor mental health and poor sleep per county and year."""
        wide = _filter_measured(
            self.county_rows.groupBy(COUNTY_YEAR).agg(
                *_health_fact_aggs(self.settings.value_type)
            )
        )
        return Load(
            tables.FACT_HEALTH,
            wide,
            {"county_fips": self.dim_county.accepted},
            keys_are_unique=True,
        )

    @cached_property
    def fact_housing(self) -> Load:
        """Housing costs per known county and year."""
        wide = build_county_housing(self.staged.housing, self.settings.housing_years)
        # Use an inner join, since Spark would push a semi join below the aggregate and onto the raw rows.
        matched = wide.join(
            self.dim_county.accepted.select("county_fips"), "county_fips"
        )
        broadcast_years = broadcast(self.dim_year.accepted)
        return Load(
            tables.FACT_HOUSING,
            matched,
            {"year": broadcast_years},
            keys_are_unique=True,
        )

    @property
    def loads(self) -> list[Load]:
        """The dimension, bridge and fact loads."""
        return [
            self.dim_county,
            self.dim_year,
            self.dim_coc,
            self.bridge,
            self.fact_health,
            self.fact_housing,
            self.fact_homelessness,
        ]

    def materialized_loads(self) -> list[Load]:
        """Materialize all seven loads, dimensions first so that the other loads don't recompute them."""
        spark = self.county_rows.sparkSession
        dimensions = [self.dim_county, self.dim_year, self.dim_coc]
        self.dim_county, self.dim_year, self.dim_coc = map_in_parallel(
            spark, Load.materialized, dimensions
        )
        return map_in_parallel(spark, Load.materialized, self.loads)


def build_direct_report_tables(
    staged: StagingTables, settings: Settings, prune_bridge: bool = True
) -> ReportTables:
    """Build the report tables directly from staging, as one plan that bypasses the warehouse and writes nothing.

    The bridge and the housing rows aren't pruned against the county and year dimensions. Reports are
    unaffected, as they look up only the counties and years of the health fact, which are all in the dimensions.
    """
    geography = GeographyLoads(staged, settings)
    housing = build_county_housing(staged.housing, settings.housing_years)
    return ReportTables(
        county_health(staged.health, settings.value_type),
        (
            geography.bridge_to_any_county
            if prune_bridge
            else geography.unpruned_bridge
        ).accepted,
        Load(tables.FACT_HOUSING, housing, keys_are_unique=True).accepted,
        geography.fact_homelessness.accepted,
    )
