"""Warehouse refresh tests on the worked example: full refresh, constraint enforcement and resuming interrupted runs."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from countyweave import Settings
from countyweave.jobs import loading, refresh, staging
from countyweave.plans import tables
from countyweave.settings import AGE_ADJUSTED
from countyweave.warehouse import Warehouse
from tests.support import assert_same_rows, collect_rows
from tests.worked_example import (
    ROW_COUNTS,
    STAGED_ROW_COUNTS,
    EXPECTED_STAR_TABLES,
    write_tables,
)


def assert_example_star(spark, warehouse_dir: str) -> None:
    for name, df in Warehouse(spark, warehouse_dir).star_tables().items():
        assert_same_rows(df, EXPECTED_STAR_TABLES[name])


def make_row_updater(where: dict, **updates):
    return lambda rows: [
        row | updates if where.items() <= row.items() else row for row in rows
    ]


def test_refresh_writes_expected_rows_and_column_types(spark, refreshed):
    assert_example_star(spark, refreshed)
    for spec in tables.STAR_TABLES:
        stored_dtypes = spark.read.parquet(f"{refreshed}/{spec.name}").drop("id").dtypes
        assert dict(stored_dtypes) == {
            column.name: column.type for column in spec.fields
        }


def test_refresh_applies_settings_and_overwrites_existing_rows(
    spark, example_dir, loaded
):
    settings = Settings(
        value_type=AGE_ADJUSTED, start_date=date(2023, 7, 1), housing_years=(2021, 2023)
    )
    refresh.refresh_warehouse(spark, example_dir, loaded, settings)
    warehouse = Warehouse(spark, loaded)
    assert collect_rows(warehouse.table(tables.FACT_HEALTH)) == [
        (1, "01001", 2023, 99.0, None, AGE_ADJUSTED)
    ]
    assert collect_rows(warehouse.table(tables.FACT_HOUSING)) == [
        (1, "01001", 2023, "county", 210.5, 6.75, None)
    ]
    assert collect_rows(
        warehouse.read("quarantine/fact_housing").select("year", "reason")
    ) == [(2021, "orphan: year")]


@pytest.mark.parametrize(
    ("job", "change", "reasons"),
    [
        (
            loading.load_dim_county,
            {
                "health_measures": lambda rows: [
                    *rows,
                    rows[0] | {"location_name": "Elder"},
                ]
            },
            ["repeated_key"] * 2,
        ),
        (
            loading.load_dim_county,
            {
                "health_measures": make_row_updater(
                    {"location_name": "Birch"}, state_abbr=None
                )
            },
            ["missing: state_abbr"],
        ),
        (
            loading.load_dim_county,
            {
                "health_measures": make_row_updater(
                    {"location_name": "Birch"}, location_id="123456"
                )
            },
            ["too_long: county_fips"],
        ),
        (
            loading.load_fact_health,
            {
                "health_measures": make_row_updater(
                    {"location_name": "Birch"}, state_abbr=None
                )
            },
            ["orphan: county_fips"],
        ),
        (
            loading.load_fact_housing,
            {
                "health_measures": lambda rows: [
                    row for row in rows if row["data_year"] != "2022"
                ]
            },
            ["orphan: year"],
        ),
        (
            loading.load_bridge,
            {"coc_crosswalk": lambda rows: [*rows, rows[0]]},
            ["repeated_key"] * 2,
        ),
        (
            loading.load_bridge,
            {
                "coc_crosswalk": make_row_updater(
                    {"coc_number": "AA-500"}, pct_cnty_pop_coc="0"
                )
            },
            ["missing: overlap_ratio"] * 2,
        ),
    ],
)
def test_constraint_violations_are_quarantined(spark, tmp_path, job, change, reasons):
    job(spark, write_tables(tmp_path / "in", **change), str(tmp_path / "out"))
    (quarantine_path,) = (tmp_path / "out" / "quarantine").iterdir()
    assert pq.read_table(quarantine_path)["reason"].to_pylist() == reasons


@pytest.mark.parametrize(
    ("stop_after", "kept"),
    [
        (tables.STAGED_HEALTH, []),
        (tables.STAGED_CROSSWALK, [tables.STAGED_HEALTH, tables.STAGED_HOUSING]),
        (tables.BRIDGE.name, list(STAGED_ROW_COUNTS)),
    ],
)
def test_interrupted_refresh_completes_on_resume(
    spark, example_dir, tmp_path, stop_after, kept
):
    result_df = refresh.refresh_resume(
        spark, example_dir, str(tmp_path), stop_after=stop_after
    )
    assert_same_rows(
        result_df,
        [(name, count, 1 if name in kept else 2) for name, count in ROW_COUNTS.items()],
    )
    assert_example_star(spark, str(tmp_path))


@pytest.mark.parametrize(
    ("settings", "health_run"), [(Settings(), 1), (Settings(housing_years=(2023,)), 2)]
)
def test_refresh_aborts_on_task_failure_and_resumes_only_with_same_settings(
    spark, tmp_path, settings, health_run
):
    input_dir = write_tables(tmp_path / "in")
    output_dir = tmp_path / "out"
    hpi_path = Path(input_dir) / "county_hpi.parquet"
    hpi_table = pq.read_table(hpi_path)
    pq.write_table(hpi_table.drop_columns("hpi"), hpi_path)
    with pytest.raises(ValueError, match="absent: hpi"):
        refresh.refresh_in_tasks(spark, input_dir, str(output_dir))
    assert sorted(path.name for path in output_dir.iterdir()) == [
        "_journal",
        tables.STAGED_HEALTH,
    ]
    first_run_files = set((output_dir / tables.STAGED_HEALTH).iterdir())

    pq.write_table(hpi_table, hpi_path)
    runs = dict(
        refresh.refresh_in_tasks(spark, input_dir, str(output_dir), settings)
        .drop("row_count")
        .collect()
    )
    assert runs == dict.fromkeys(ROW_COUNTS, 2) | {tables.STAGED_HEALTH: health_run}
    assert (set((output_dir / tables.STAGED_HEALTH).iterdir()) == first_run_files) == (
        health_run == 1
    )


def test_standalone_jobs_and_full_refresh_write_same_reports(
    spark, example_dir, refreshed, tmp_path
):
    for job in (
        staging.stage_national_series,
        staging.stage_crosswalk,
        loading.load_bridge,
    ):
        job(spark, example_dir, str(tmp_path))
    for warehouse in (Warehouse(spark, str(tmp_path)), Warehouse(spark, refreshed)):
        invalid_dates_df = warehouse.read("quarantine/series_observations").select(
            "obs_date", "reason"
        )
        assert collect_rows(invalid_dates_df) == [("2023-02-30", "bad_date")]
        assert collect_rows(warehouse.read("reports/crosswalk_weights")) == [(4, 1)]
        assert collect_rows(warehouse.read("reports/bridge_pruning")) == [
            ("bridge_coc_county", 7, 4)
        ]
