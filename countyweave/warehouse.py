"""Warehouse storage: write staging tables and validated loads, and read the tables back."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countyweave.dataset import Dataset
from countyweave.operators.constraints import Load, TableSpec
from countyweave.operators.frames import (
    count_table_rows,
    create_literal_df,
    lookup_by_key,
    require_columns,
)
from countyweave.plans import audits, tables
from countyweave.plans.star import ReportTables, StarSchema
from countyweave.session import map_in_parallel, run_in_parallel
from countyweave.settings import Settings
from countyweave.sources import raw
from countyweave.storage import paths
from countyweave.storage.journal import Journal
from countyweave.storage.store import TableStore

REPORT_TABLE_SPECS = (
    tables.FACT_HEALTH,
    tables.DIM_COUNTY,
    tables.BRIDGE,
    tables.FACT_HOUSING,
    tables.FACT_HOMELESSNESS,
)


class StoredStaging(NamedTuple):
    """The staging tables as read from a warehouse."""

    health: DataFrame
    housing: DataFrame
    homelessness: DataFrame
    crosswalk: DataFrame


class ValidationResult(NamedTuple):
    """The seven loads, validated but not yet published, and each table's quarantined rows."""

    loads: list[Load]
    rejected: dict[str, DataFrame]


class InsertResult(NamedTuple):
    """The starting id of the rows appended to a table, and its quarantined rows."""

    first_id: int
    rejected: DataFrame


class Warehouse(TableStore):
    """A table store for the staging tables and the star schema."""

    def table(self, spec: TableSpec) -> DataFrame:
        """Read a table with its declared schema."""
        return self.read(spec.name, spec.schema)

    def staging_tables(self) -> dict[str, DataFrame]:
        """Return the four staging tables, keyed by name."""
        return {
            name: self.read(name, schema)
            for name, schema in tables.STAGING_SCHEMAS.items()
        }

    def star_tables(self) -> dict[str, DataFrame]:
        """Return the seven star schema tables, keyed by name."""
        return {spec.name: self.table(spec) for spec in tables.STAR_TABLES}

    def report_tables(self) -> ReportTables:
        """Return the tables used by reports."""
        return _build_report_tables(
            {spec.name: self.table(spec) for spec in REPORT_TABLE_SPECS}
        )

    def lies_at(self, location: str) -> bool:
        """Return whether ``location`` resolves to this warehouse's root directory."""
        return paths.qualify_path(self.spark, self.root) == paths.qualify_path(
            self.spark, location
        )

    def create_absent_tables(
        self, specs: Sequence[TableSpec] = tables.STAR_TABLES
    ) -> None:
        """Create any missing tables as empty tables with their declared schemas."""
        missing_specs = [spec for spec in specs if not self.has(spec.name)]
        map_in_parallel(
            self.spark,
            lambda spec: self._write(
                spec, create_literal_df(self.spark, [], spec.schema)
            ),
            missing_specs,
        )

    def stage(self, table: str, dataset: Dataset) -> DataFrame:
        """Overwrite one staging table and store any quarantined rows or audit report alongside it."""
        match table:
            case tables.STAGED_HEALTH:
                return self.replace(table, dataset.health)
            case tables.STAGED_HOUSING:
                housing = dataset.housing_history
                undated = dataset.undated_observations
                staged, _ = run_in_parallel(
                    self.spark,
                    lambda: self.replace(table, housing),
                    lambda: self.quarantine(raw.SERIES_OBSERVATIONS, undated),
                )
                return staged
            case tables.STAGED_HOMELESSNESS:
                return self.replace(table, dataset.homelessness)
            case tables.STAGED_CROSSWALK:
                staged = self.replace(table, dataset.crosswalk)
                self.report("crosswalk_weights", audits.check_weight_sums(staged))
                return staged
        raise ValueError(f"There is no staging table named {table}")

    def stage_all(self, dataset: Dataset) -> None:
        """Overwrite the four staging tables in parallel. An interrupted refresh cannot be resumed afterwards."""
        Journal(self).end()
        map_in_parallel(
            self.spark, lambda table: self.stage(table, dataset), tables.STAGING_SCHEMAS
        )

    def report_pruning(self, crosswalk: DataFrame, bridge: Load) -> DataFrame:
        """Record the number of crosswalk pairs before and after dropping those with unknown geographies."""
        name = bridge.spec.name
        pair_counts = count_table_rows(
            pairs_before={name: crosswalk}, pairs_after={name: bridge.candidates}
        )
        return self.report("bridge_pruning", pair_counts)

    def reload(self, load: Load) -> DataFrame:
        """Overwrite one table with the valid rows, restarting its ids, and quarantine the rejected rows."""
        load = load.materialized()
        stored, _ = run_in_parallel(
            self.spark,
            lambda: self._write(load.spec, load.final_rows()),
            lambda: self.quarantine(load.spec.name, load.rejected),
        )
        return stored

    def reload_year(self, load: Load, year: int) -> DataFrame:
        """Overwrite one year of a table that has no surrogate ids. The load must contain only that year."""
        load = load.materialized()
        self.create_absent_tables([load.spec])
        self.quarantine(f"{load.spec.name}_{year:d}", load.rejected)
        return self.replace_year(load.spec.name, load.accepted, year)

    def insert(self, load: Load) -> DataFrame:
        """Append one load using :meth:`insert_all` and return its table."""
        self.insert_all([load])
        return self.table(load.spec)

    def insert_all(self, loads: Sequence[Load]) -> dict[str, InsertResult]:
        """Append valid rows with new keys whose foreign keys exist in the stored dimensions, continuing the ids.

        All loads are validated before any is written. Existing rows are never updated, so the insert is
        idempotent. A dimension that is missing from the warehouse adds no foreign key check.
        """

        def validate_load(load: Load) -> Load:
            dimensions = {
                name: parent
                for name, parent in load.spec.references.items()
                if self.has(parent.name)
            }
            parent_keys = {
                name: self.table(parent).select(name).distinct()
                for name, parent in dimensions.items()
            }
            existing_keys = (
                lookup_by_key(self.table(load.spec), load.candidates, load.spec.key)
                .select(*load.spec.key)
                .distinct()
            )
            return replace(
                load,
                parents={**load.parents, **parent_keys},
                stored_keys=existing_keys,
                written=None,
            ).materialized()

        def append_load(load: Load) -> tuple[str, InsertResult]:
            spec = load.spec
            last_id = (
                self.table(spec).agg(F.max("id")).first()[0] if spec.numbered else None
            )
            first_id = (last_id or 0) + 1
            self.append(spec.name, load.final_rows(first_id), spec.partition_by)
            return spec.name, InsertResult(
                first_id, self.quarantine(spec.name, load.rejected)
            )

        return dict(
            map_in_parallel(
                self.spark,
                append_load,
                map_in_parallel(self.spark, validate_load, loads),
            )
        )

    def validate(self, settings: Settings) -> ValidationResult:
        """Validate all seven loads from the stored staging tables without modifying the star schema tables."""
        star = StarSchema(StoredStaging(*self.staging_tables().values()), settings)
        loads = star.materialized_loads()
        rejected, _ = run_in_parallel(
            self.spark,
            lambda: map_in_parallel(
                self.spark,
                lambda load: self.quarantine(load.spec.name, load.rejected),
                loads,
            ),
            lambda: self.report_pruning(star.staged.crosswalk, star.bridge),
        )
        return ValidationResult(
            loads,
            {load.spec.name: df for load, df in zip(loads, rejected, strict=True)},
        )

    def publish(
        self,
        loads: Sequence[Load],
        on_table_published: Callable[[str], None] | None = None,
    ) -> None:
        """Overwrite tables with their validated loads. All ids are assigned before any table is overwritten."""
        rows_by_load = dict(
            zip(loads, map_in_parallel(self.spark, Load.final_rows, loads), strict=True)
        )

        def publish_load(load: Load) -> None:
            self._write(load.spec, rows_by_load[load])
            if on_table_published is not None:
                on_table_published(load.spec.name)

        map_in_parallel(self.spark, publish_load, loads)

    def row_counts(self, **extra_counts: dict[str, DataFrame]) -> DataFrame:
        """Return the ``row_count`` of all eleven stored tables, plus any ``extra_counts`` per table."""
        return count_table_rows(
            row_count=self.staging_tables() | self.star_tables(), **extra_counts
        )

    def _write(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        return self.replace(spec.name, df, spec.partition_by)


def read_star(
    spark: SparkSession, location: str, specs: Sequence[TableSpec] = tables.STAR_TABLES
) -> dict[str, DataFrame]:
    """Read warehouse tables written by a refresh or exported as ``stored_<name>.parquet``.

    Raises an error if a table or column is missing, or if a numeric column does not have its declared type.
    """
    warehouse = Warehouse(spark, location)

    def read_and_validate(spec: TableSpec) -> tuple[str, DataFrame]:
        if not warehouse.has(spec.name) and paths.exists(
            spark, raw.table_path(location, f"stored_{spec.name}")
        ):
            df = inferred_df = raw.read_table(spark, location, f"stored_{spec.name}")
        else:
            df = warehouse.table(spec)
            inferred_df = warehouse.read(spec.name) if df.inputFiles() else df
        column_names = [column.name for column in spec.stored_fields]
        actual_types = dict(inferred_df.dtypes)
        require_columns(inferred_df, column_names)
        for column in spec.stored_fields:
            if column.type not in ("string", actual_types[column.name]):
                raise TypeError(
                    f"Column {column.name} of {spec.name} is {actual_types[column.name]}, not {column.type}"
                )
        return spec.name, df.select(column_names)

    return dict(map_in_parallel(spark, read_and_validate, specs))


def read_report_tables(spark: SparkSession, location: str) -> ReportTables:
    """Read the tables used by reports with :func:`read_star`."""
    return _build_report_tables(read_star(spark, location, REPORT_TABLE_SPECS))


def _build_report_tables(star_tables: Mapping[str, DataFrame]) -> ReportTables:
    health, counties, *lookup_tables = (
        star_tables[spec.name] for spec in REPORT_TABLE_SPECS
    )
    return ReportTables(health.join(counties, "county_fips"), *lookup_tables)
