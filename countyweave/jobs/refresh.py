"""Refresh jobs: rebuild the four staging tables and the seven star schema tables."""

import hashlib
from collections.abc import Callable
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from countyweave.dataset import Dataset
from countyweave.operators.frames import (
    count_table_rows,
    create_literal_df,
    union_by_name,
)
from countyweave.plans import tables
from countyweave.settings import DEFAULT_SETTINGS, Settings
from countyweave.storage.journal import Journal
from countyweave.storage.scratch import tidies_up
from countyweave.warehouse import Warehouse

LOAD_TASK = "load"
TASKS = {
    "health": [tables.STAGED_HEALTH],
    "housing": [tables.STAGED_HOUSING],
    "homelessness": [tables.STAGED_HOMELESSNESS, tables.STAGED_CROSSWALK],
    LOAD_TASK: [spec.name for spec in tables.STAR_TABLES],
}


class _StopRequested(Exception):
    """Raised to interrupt a run at the requested stop point."""


@tidies_up
def refresh_warehouse(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run a full refresh, quarantine invalid rows, and return loaded and rejected row counts per table.

    Idempotent: rerunning on the same inputs produces the same tables, including ids.
    """
    warehouse = Warehouse(spark, output_dir)
    warehouse.stage_all(Dataset(spark, input_dir, settings))
    validation = warehouse.validate(settings)
    warehouse.publish(validation.loads)
    return warehouse.row_counts(rejected_count=validation.rejected)


@tidies_up
def refresh_strict(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Rebuild the star schema only if no rows are rejected; otherwise leave it unchanged.

    Returns candidate, rejected and stored row counts per table, and whether the load was ``published``.
    Violation counts are written to ``reports/violations``.
    """
    warehouse = Warehouse(spark, output_dir)
    warehouse.stage_all(Dataset(spark, input_dir, settings))
    warehouse.create_absent_tables()
    validation = warehouse.validate(settings)
    reasons = union_by_name(
        df.select("table_name", "reason") for df in validation.rejected.values()
    )
    violations = reasons.groupBy("table_name", "reason").agg(
        expr("count(*) AS row_count")
    )
    should_publish = warehouse.report("violations", violations).isEmpty()
    if should_publish:
        warehouse.publish(validation.loads)
    counts = count_table_rows(
        candidate_count={load.spec.name: load.candidates for load in validation.loads},
        rejected_count=validation.rejected,
        stored_count=warehouse.star_tables(),
    )
    return counts.select(
        "table_name",
        "candidate_count",
        "rejected_count",
        lit(should_publish).alias("published"),
        "stored_count",
    )


@tidies_up
def refresh_in_tasks(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Rebuild the warehouse task by task, skipping tasks already completed by an interrupted run.

    Completed tasks are reused only if the input location and settings are unchanged. Returns each table's
    row count and the number of the run that wrote it.
    """
    warehouse = Warehouse(spark, output_dir)
    run_by_task = _run_tasks(
        Dataset(spark, input_dir, settings), warehouse, lambda table: None
    )
    runs = [(table, run) for task, run in run_by_task.items() for table in TASKS[task]]
    return warehouse.row_counts().join(
        create_literal_df(spark, runs, "table_name string, written_by_run int"),
        "table_name",
    )


@tidies_up
def refresh_resume(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    stop_after: str = tables.STAGED_HOMELESSNESS,
) -> DataFrame:
    """Simulate failure recovery: interrupt a refresh once ``stop_after`` is written, then resume from storage."""
    if not any(stop_after in output_tables for output_tables in TASKS.values()):
        raise ValueError(f"A refresh writes no table named {stop_after}")
    warehouse = Warehouse(spark, output_dir)

    def stop_if_requested(table: str) -> None:
        if table == stop_after:
            raise _StopRequested

    with suppress(_StopRequested):
        _run_tasks(Dataset(spark, input_dir, settings), warehouse, stop_if_requested)
    return refresh_in_tasks(spark, input_dir, warehouse.root, settings)


def _config_fingerprint(data: Dataset) -> str:
    return hashlib.sha256(
        repr((data.input_dir.rstrip("/"), data.settings)).encode()
    ).hexdigest()[:16]


def _run_tasks(
    data: Dataset, warehouse: Warehouse, on_table_written: Callable[[str], None]
) -> dict[str, int]:
    """Run pending tasks in order. A task is complete only once all of its tables are written."""
    journal = Journal(warehouse)
    journal.begin_or_resume(_config_fingerprint(data))
    for task, output_tables in TASKS.items():
        if task in journal.finished_tasks() and all(map(warehouse.has, output_tables)):
            continue
        if task == LOAD_TASK:
            warehouse.publish(warehouse.validate(data.settings).loads, on_table_written)
        else:
            for table in output_tables:
                warehouse.stage(table, data)
                on_table_written(table)
        journal.finish_task(task)
    journal.end()
    return journal.finished_tasks()
