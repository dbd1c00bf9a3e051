"""Incremental load jobs that update a stored table without rebuilding it.

If the target table doesn't exist in the output location, the job writes its initial state first.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from countyweave.dataset import Dataset
from countyweave.operators.constraints import ORPHAN, Load
from countyweave.operators.frames import union_by_name, union_with_labels
from countyweave.plans import health, tables
from countyweave.session import map_in_parallel
from countyweave.settings import DEFAULT_SETTINGS, Settings
from countyweave.sources import raw
from countyweave.storage import paths
from countyweave.storage.keyed import KeyedTable
from countyweave.storage.scratch import materialize, tidies_up
from countyweave.storage.store import TableStore
from countyweave.warehouse import Warehouse, read_star

PREVIOUS_LOAD_TIME = datetime(2024, 7, 1)
HEALTH_BY_YEAR = "mental_health_by_year"
CURRENT_HEALTH = "current_health_values"


@tidies_up
def append_fact_health(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    year: int = 2023,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Append a new year to the health fact table, rejecting existing keys and continuing the id sequence.

    The batch includes the previous year to pick up late-arriving county data. Columns are matched by name,
    not position. New counties and years from the feed are first inserted into the existing dimension tables.
    """
    data = Dataset(spark, input_dir, settings)
    warehouse = Warehouse(spark, output_dir)
    fact = materialize(data.fact_health, "fact-health")
    if not warehouse.has(tables.FACT_HEALTH.name):
        warehouse.publish(
            [
                Load(
                    tables.FACT_HEALTH,
                    fact.filter(col("year") < year),
                    keys_are_unique=True,
                )
            ]
        )
    dimensions = (data.geography.dim_county, data.geography.dim_year)
    warehouse.insert_all([load for load in dimensions if warehouse.has(load.spec.name)])
    batch = fact.filter(col("year") >= year - 1).select(sorted(fact.columns))
    return warehouse.insert(Load(tables.FACT_HEALTH, batch, keys_are_unique=True))


@tidies_up
def append_to_warehouse(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Append fact rows derived from the raw tables to a warehouse and return each row's outcome.

    Warehouse tables missing from the output location are first copied from the input directory.
    """
    data = Dataset(spark, input_dir, settings)
    warehouse = Warehouse(spark, output_dir)
    missing_specs = [
        spec for spec in tables.STAR_TABLES if not warehouse.has(spec.name)
    ]
    seed_tables = read_star(spark, input_dir, missing_specs)
    map_in_parallel(
        spark,
        lambda spec: warehouse.replace(
            spec.name, seed_tables[spec.name], spec.partition_by
        ),
        missing_specs,
    )
    source_loads = (
        data.star.fact_health,
        data.star.fact_housing,
        data.homelessness_history,
    )
    batches = map_in_parallel(
        spark, lambda load: materialize(load.accepted, "batch"), source_loads
    )
    loads = [
        Load(spec, batch, keys_are_unique=True)
        for spec, batch in zip(tables.FACTS, batches, strict=True)
    ]
    return _append_facts(warehouse, loads)


@tidies_up
def append_batches(
    spark: SparkSession, input_dir: str, warehouse_dir: str
) -> DataFrame:
    """Append the ``<fact>.parquet`` tables in the input directory to a warehouse and return each row's outcome."""
    available_specs = [
        spec
        for spec in tables.FACTS
        if paths.exists(spark, raw.table_path(input_dir, spec.name))
    ]
    if not available_specs:
        raise FileNotFoundError(
            f"{input_dir} holds no table that is named after a fact"
        )
    loads = [
        Load(spec, raw.read_table(spark, input_dir, spec.name))
        for spec in available_specs
    ]
    return _append_facts(Warehouse(spark, warehouse_dir), loads)


def _append_facts(warehouse: Warehouse, loads: Sequence[Load]) -> DataFrame:
    """Insert the loads and return each input row's key and ``outcome``, plus the ``id`` read back for appended rows."""
    insert_results = warehouse.insert_all(loads)
    outcomes = {}
    outcome = (
        when(isnull("reason"), "appended")
        .when(col("reason") == f"{ORPHAN}: year", "unknown_year")
        .when(col("reason").startswith(ORPHAN), "unknown_place")
        .otherwise(col("reason"))
    )
    for spec in (load.spec for load in loads):
        first_id, rejected = insert_results[spec.name]
        rows = union_by_name(
            [
                warehouse.table(spec).filter(col("id") >= first_id),
                rejected.select(*spec.key, "reason"),
            ]
        )
        place_code = col(spec.key[0]).alias("place_code")
        outcomes[spec.name] = rows.select(
            place_code, "year", outcome.alias("outcome"), "id"
        )
    return union_with_labels(outcomes, "table_name")


def reload_health_year(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    year: int = 2023,
    cutoff: datetime = PREVIOUS_LOAD_TIME,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Refresh one year's partition of a health table loaded as of ``cutoff``, leaving other partitions unchanged."""
    data = Dataset(spark, input_dir, settings)
    store = TableStore(spark, output_dir)
    if not store.has(HEALTH_BY_YEAR):
        store.replace(
            HEALTH_BY_YEAR,
            data.with_health_as_of(cutoff).fact_health,
            partition_by=["year"],
        )
    return store.replace_year(HEALTH_BY_YEAR, data.fact_health, year)


@tidies_up
def upsert_health_corrections(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = PREVIOUS_LOAD_TIME,
) -> DataFrame:
    """Upsert the health rows ingested before and after ``cutoff`` into a table of each estimate's current value.

    A correction replaces its estimate instead of being averaged with it, and one without a numeric value
    deletes it. Deletes are kept as tombstones, so a late-arriving older release can't restore the estimate.
    """
    raw_health = raw.read_table(spark, input_dir, raw.HEALTH_MEASURES)
    before_cutoff = raw.landed_before(cutoff)
    batches = [
        health.get_latest_releases(raw_health.filter(condition))
        for condition in (before_cutoff, ~before_cutoff)
    ]
    table = KeyedTable(
        spark,
        TableStore(spark, output_dir).path(CURRENT_HEALTH),
        batches[0].schema,
        health.ESTIMATE_KEY,
    )
    for batch in batches:
        changes = (
            health.filter_newer_releases(materialize(batch, "releases"), table.read())
            if table.exists()
            else batch
        )
        table.upsert(changes)
    return table.read().filter("data_value IS NOT NULL").drop("released_at")


def fact_health_changes(
    spark: SparkSession,
    input_dir: str,
    cutoff: datetime = PREVIOUS_LOAD_TIME,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the differences between the health fact table as of ``cutoff`` and a full reload."""
    data = Dataset(spark, input_dir, settings)
    return health.diff_health_facts(
        data.with_health_as_of(cutoff).fact_health, data.fact_health
    )
