"""Test that incremental loads preserve unaffected data and are idempotent."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from countyweave.jobs import homelessness, incremental
from countyweave.jobs.stored import verify_warehouse
from countyweave.operators.constraints import Load
from countyweave.operators.frames import create_literal_df
from countyweave.plans import tables
from countyweave.settings import CRUDE
from countyweave.warehouse import Warehouse
from tests import awkward
from tests.support import (
    assert_same_rows,
    run_reference_query,
    make_records,
    collect_rows,
    write_raw,
)


@pytest.fixture(scope="module")
def input_dir(tmp_path_factory) -> str:
    return awkward.write_random_tables(tmp_path_factory.mktemp("awkward"), seed=2)


def test_insert_matches_columns_by_name_and_continues_from_max_id(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    spec = tables.FACT_HOMELESSNESS
    warehouse.replace(
        spec.name,
        create_literal_df(spark, [(7, "B", 2022, 10, 1)], spec.schema),
        spec.partition_by,
    )
    batch = [
        (2.0, 20.5, 2023, "B"),
        (None, 30.0, 2022, "A"),
        (9.0, 99.0, 2022, "B"),
        (1e10, 1.0, 2023, "C"),
    ]
    reversed_schema = (
        "sheltered_count double, total_homeless_count double, year int, coc_code string"
    )
    batch_df = create_literal_df(spark, batch, reversed_schema)
    stored_df = warehouse.insert(Load(spec, batch_df))
    assert_same_rows(
        stored_df,
        [(7, "B", 2022, 10, 1), (8, "A", 2022, 30, None), (9, "B", 2023, 21, 2)],
    )
    quarantine_df = warehouse.read(f"quarantine/{spec.name}").select(
        "coc_code", "reason"
    )
    assert_same_rows(
        quarantine_df, [("B", "already_stored"), ("C", "overflow: sheltered_count")]
    )


def test_append_is_idempotent(spark, input_dir, tmp_path):
    for _ in range(2):
        stored_df = incremental.append_fact_health(spark, input_dir, str(tmp_path))
        assert_same_rows(
            stored_df, run_reference_query("append_fact_health", input_dir)
        )


def test_append_with_new_counties_and_year_preserves_warehouse_integrity(
    spark, loaded, tmp_path
):
    base_record = {
        "data_year": "2024",
        "state_abbr": "AA",
        "measure_id": "MHLTH",
        "data_value_type": CRUDE,
        "data_value": "9",
    }
    rows = [
        base_record | location
        for location in make_records(
            "location_id location_name", ("1001", "Alder"), ("77777", "Dogwood")
        )
    ]
    stored_df = incremental.append_fact_health(
        spark, write_raw(tmp_path / "new", health_measures=rows), loaded, 2024
    )
    assert_same_rows(
        stored_df.filter("year = 2024").select("id", "county_fips"),
        [(6, "01001"), (7, "77777")],
    )
    assert verify_warehouse(spark, loaded).isEmpty()


def test_no_batch_is_written_unless_all_pass_schema_validation(spark, loaded, tmp_path):
    counts = [
        ("AA-500", 2022, 1, 1),
        ("AA-500", 2023, 1, 1),
        ("AA-500", 1999, 1, 1),
        ("ZZ-999", 1999, 1, 1),
    ]
    schema = "coc_code string, year int, total_homeless_count int, sheltered_count int"
    for batch_dir in ("faulty", "fit"):
        create_literal_df(spark, counts, schema).write.parquet(
            str(tmp_path / batch_dir / "fact_homelessness.parquet")
        )
    spark.sql("SELECT '01001' county_fips, 2022 year").write.parquet(
        str(tmp_path / "faulty" / "fact_housing.parquet")
    )
    with pytest.raises(ValueError, match="absent"):
        incremental.append_batches(spark, str(tmp_path / "faulty"), loaded)
    outcomes_df = incremental.append_batches(
        spark, str(tmp_path / "fit"), loaded
    ).select("outcome", "id")
    rejections = [
        (reason, None) for reason in ("already_stored", "unknown_year", "unknown_place")
    ]
    assert_same_rows(outcomes_df, [("appended", 4), *rejections])


def test_year_reload_does_not_rewrite_other_partitions(spark, input_dir, tmp_path):
    initial_files = set(
        incremental.reload_health_year(spark, input_dir, str(tmp_path)).inputFiles()
    )
    reloaded_df = incremental.reload_health_year(spark, input_dir, str(tmp_path))
    assert (
        initial_files & set(reloaded_df.inputFiles())
        == {file for file in initial_files if "year=2023" not in file}
        != set()
    )
    assert_same_rows(reloaded_df, run_reference_query("reload_health_year", input_dir))


def test_correction_upserts_are_order_independent_and_idempotent(spark, tmp_path):
    def write_batch(name: str, *rows: tuple) -> str:
        base_record = {
            "data_year": "2023",
            "measure_id": "MHLTH",
            "data_value_type": CRUDE,
        }
        releases = [
            base_record | row
            for row in make_records("row_id location_id released_at data_value", *rows)
        ]
        return write_raw(tmp_path / name, health_measures=releases)

    old_ts = datetime(2024, 1, 1)
    new_ts = datetime(2024, 2, 1)
    drafts_dir = write_batch(
        "drafts",
        (1, "1", old_ts, "10"),
        (2, "2", old_ts, "20"),
        (3, "3", old_ts, "*"),
        (4, "4", new_ts, "40"),
    )
    corrections_dir = write_batch(
        "later",
        (5, "1", new_ts, "11"),
        (6, "2", new_ts, "*"),
        (7, "3", new_ts, "31"),
        (8, "4", new_ts, "41"),
    )
    for i, batch_dirs in enumerate(
        [(drafts_dir, corrections_dir), (corrections_dir, drafts_dir, drafts_dir)]
    ):
        for batch_dir in batch_dirs:
            current_df = incremental.upsert_health_corrections(
                spark, batch_dir, str(tmp_path / f"out{i}")
            )
        assert_same_rows(
            current_df.select("data_value", "row_id"), [(11.0, 5), (31.0, 7), (41.0, 8)]
        )


def test_applying_changes_to_old_snapshot_reproduces_new_snapshot(spark, input_dir):
    snapshot = {
        row[:2]: row[2:4]
        for row in collect_rows(run_reference_query("early_fact_health", input_dir))
    }
    for county, year, change_type, _, mental_health, _, sleep in collect_rows(
        incremental.fact_health_changes(spark, input_dir)
    ):
        assert (snapshot.pop((county, year), None) is None) == (change_type == "added")
        if change_type != "removed":
            snapshot[county, year] = (mental_health, sleep)
    assert snapshot == {
        row[1:3]: row[3:5]
        for row in collect_rows(run_reference_query("load_fact_health", input_dir))
    }


def test_year_by_year_backfill_matches_full_backfill(spark, input_dir, tmp_path):
    years = set(
        pq.read_table(f"{input_dir}/pit_counts.parquet")["sheet_year"].to_pylist()
    )
    for year in [2020, *sorted(years, reverse=True)]:
        history_df = homelessness.backfill_homelessness(
            spark, input_dir, str(tmp_path), year
        )
    assert_same_rows(
        history_df, run_reference_query("backfill_homelessness", input_dir)
    )
