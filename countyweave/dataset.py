"""Access to a directory of raw tables and the DataFrames that jobs derive from them."""

from collections.abc import Collection, Mapping
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from countyweave.operators.constraints import Load
from countyweave.plans import (
    health,
    homelessness,
    panel,
    prices,
    reports,
    staging,
    tables,
)
from countyweave.plans.star import (
    COUNTY_YEAR,
    GeographyLoads,
    ReportTables,
    StarSchema,
    county_health,
    build_direct_report_tables,
    pivot_national_by_year,
)
from countyweave.session import map_in_parallel
from countyweave.settings import DEFAULT_SETTINGS, Settings
from countyweave.sources import raw


class Dataset:
    """The lineage from raw tables to the analysis panel. Each step is planned lazily on first access.

    ``raw_overrides`` maps raw table names to DataFrames, such as parsed files, used instead of those in ``input_dir``.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        settings: Settings = DEFAULT_SETTINGS,
        raw_overrides: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.input_dir = input_dir
        self.settings = settings
        self._raw = dict(raw_overrides or {})

    def raw(self, name: str) -> DataFrame:
        """Return a raw table by name, reading it on first access."""
        if name not in self._raw:
            self._raw[name] = raw.read_table(self.spark, self.input_dir, name)
        return self._raw[name]

    def with_health_as_of(self, cutoff: datetime) -> "Dataset":
        """Return a copy of the dataset with health rows limited to those ingested before ``cutoff``."""
        health_snapshot = self.raw(raw.HEALTH_MEASURES).filter(
            raw.landed_before(cutoff)
        )
        return Dataset(
            self.spark,
            self.input_dir,
            self.settings,
            self._raw | {raw.HEALTH_MEASURES: health_snapshot},
        )

    def with_all_feeds(self) -> "Dataset":
        """Open the raw tables of all five feeds in parallel, since file listing and schema reads are slow."""
        map_in_parallel(self.spark, self.raw, raw.FEED_TO_TABLE.values())
        return self

    @cached_property
    def health(self) -> DataFrame:
        """Staged health estimates."""
        return staging.clean_health(
            self.raw(raw.HEALTH_MEASURES), self.settings.value_type
        )

    @cached_property
    def national_series(self) -> DataFrame:
        """Staged annual means of the national series."""
        return staging.compute_national_annual_means(
            self.raw(raw.SERIES_OBSERVATIONS), self.settings
        )

    @cached_property
    def undated_observations(self) -> DataFrame:
        """National series observations that staging drops because they have no valid date."""
        return staging.undated_observations(
            self.raw(raw.SERIES_OBSERVATIONS), self.settings
        )

    @cached_property
    def county_hpi(self) -> DataFrame:
        """Staged county price indexes."""
        return staging.clean_hpi(self.raw(raw.COUNTY_HPI))

    def county_hpi_in(self, years: Collection[int]) -> DataFrame:
        """Return staged county price indexes for ``years``. The source has decades more history than most jobs need."""
        return staging.clean_hpi(
            staging.filter_by_years(self.raw(raw.COUNTY_HPI), "hpi_year", years)
        )

    @cached_property
    def housing_history(self) -> DataFrame:
        """National and county housing rows for all years, in long format."""
        return self.national_series.unionByName(self.county_hpi)

    @cached_property
    def housing(self) -> DataFrame:
        """Like ``housing_history``, with county rows limited to the configured housing years."""
        return self.national_series.unionByName(
            self.county_hpi_in(self.settings.housing_years)
        )

    @cached_property
    def homelessness(self) -> DataFrame:
        """The staged homelessness sheet for the configured year."""
        return staging.clean_homelessness(
            self.raw(raw.PIT_COUNTS), self.settings.sheet_year
        )

    @cached_property
    def crosswalk(self) -> DataFrame:
        """Staged CoC-county pairs with their weights."""
        return staging.compute_crosswalk_weights(self.raw(raw.COC_CROSSWALK))

    @cached_property
    def crosswalk_percentages(self) -> DataFrame:
        """Staged CoC-county pairs with the published percentages. Unlike ``crosswalk``, this needs no shuffle."""
        return staging.clean_crosswalk(self.raw(raw.COC_CROSSWALK))

    @cached_property
    def geography(self) -> GeographyLoads:
        """The dimension, bridge and homelessness loads, for jobs that need no health or housing values."""
        return GeographyLoads(self, self.settings)

    @cached_property
    def star(self) -> StarSchema:
        """The full star schema."""
        return StarSchema(self, self.settings)

    @cached_property
    def report_tables(self) -> ReportTables:
        """Input tables for reports, built directly from the raw tables."""
        return build_direct_report_tables(self.with_all_feeds(), self.settings)

    @cached_property
    def summary_tables(self) -> ReportTables:
        """Input tables for summaries. The bridge needs no pruning: it is only joined via counts, whose CoCs are all known."""
        return build_direct_report_tables(
            self.with_all_feeds(), self.settings, prune_bridge=False
        )

    @cached_property
    def county_health(self) -> DataFrame:
        """Health fact rows with each county's name and state."""
        return county_health(self.health, self.settings.value_type)

    @cached_property
    def fact_health(self) -> DataFrame:
        """Health fact rows without surrogate ids."""
        return self.county_health.select(tables.FACT_HEALTH.columns)

    @cached_property
    def price_indexes(self) -> DataFrame:
        """One price index per county and year, over the full history."""
        return prices.compute_annual_indexes(self.county_hpi)

    @cached_property
    def price_growth(self) -> DataFrame:
        """Price indexes with year-over-year growth."""
        return prices.with_growth(self.price_indexes)

    def price_growth_in(self, years: Collection[int]) -> DataFrame:
        """Return price growth for ``years``. Filters early because Spark cannot push the predicate below the window."""
        filtered_hpi = self.county_hpi_in(
            [year - lag for year in years for lag in (0, 1)]
        )
        return prices.with_growth(prices.compute_annual_indexes(filtered_hpi)).filter(
            col("year").isin(list(years))
        )

    @cached_property
    def health_years(self) -> list[int]:
        """The distinct years in the health feed, sorted."""
        return sorted(health.count_rows_by_year(self.raw(raw.HEALTH_MEASURES)))

    @cached_property
    def homelessness_history(self) -> Load:
        """The load of homelessness counts from all annual sheets."""
        return homelessness.build_history_load(
            staging.clean_homelessness(self.raw(raw.PIT_COUNTS))
        )

    @cached_property
    def panel(self) -> DataFrame:
        """Health, prices, national context, population and homelessness per county and year."""
        return self.panel_in(self.with_all_feeds().health_years)

    def panel_in(self, years: Collection[int]) -> DataFrame:
        """Build the panel for ``years``. Only the county dimension depends on rows from other years."""
        year_filter = col("year").isin(list(years))
        bridge = self.with_all_feeds().geography.bridge_to_any_county.accepted
        return panel.build_panel(
            self.county_health.filter(year_filter),
            self.price_growth_in(years),
            pivot_national_by_year(self.national_series),
            health.get_populations(
                staging.filter_by_years(
                    self.raw(raw.HEALTH_MEASURES), "data_year", years
                ),
                COUNTY_YEAR,
            ),
            reports.allocate_to_counties(
                bridge, self.homelessness_history.accepted.filter(year_filter)
            ),
        )
