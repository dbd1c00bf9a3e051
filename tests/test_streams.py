"""Tests that streams match batch results across out-of-order files, multiple micro-batches, restarts and replays."""

import random
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from countyweave.jobs import streams
from tests import worked_example
from tests.support import (
    assert_same_rows,
    run_reference_query,
    get_physical_plan,
    make_raw_table,
    make_records,
    collect_rows,
    write_raw,
)


@pytest.mark.parametrize(("hot_rows", "shuffles"), [(0, 1), (500, 1), (120_000, 2)])
def test_history_shuffles_once_unless_skew_requires_preaggregation(
    spark, tmp_path, monkeypatch, hot_rows, shuffles
):
    early_release = datetime(2021, 1, 1)
    late_release = datetime(2022, 1, 1)
    dates = [
        f"{year}-{month:02d}-01" for year in (2019, 2020) for month in range(1, 13)
    ]
    base_rows = [
        (f"S{i}", obs_date, str(i + offset), early_release)
        for i in range(40)
        for offset, obs_date in enumerate(dates)
    ]
    revised_rows = [
        ("S0", dates[0], "7", late_release),
        ("S0", dates[0], "9", early_release),
        ("S1", dates[0], "1.0", late_release),
    ]
    # These invalid values are synthetic test data.
    invalid_rows = [
        ("S2", None, "1", late_release),
        ("S2", dates[0], None, late_release),
        ("S2", "", ".", late_release),
        (None, dates[0], "3", late_release),
    ]
    skewed_rows = [("S3", dates[0], str(i), late_release) for i in range(hot_rows)]
    rows = [
        (row_id, *row)
        for row_id, row in enumerate(
            base_rows + revised_rows + invalid_rows + skewed_rows
        )
    ]
    observations = make_records(
        "row_id series_id obs_date obs_value released_at", *rows, *rows[::100]
    )
    input_dir = write_raw(tmp_path / "in", series_observations=observations)
    output_dir = tmp_path / "out"
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    means_df = streams.stream_annual_means(spark, input_dir, str(output_dir))
    assert_same_rows(means_df, run_reference_query("stream_annual_means", input_dir))
    assert plans[0].count("Exchange") == shuffles and "REBALANCE" not in plans[0]
    assert {
        len(list(partition_dir.glob("*.parquet")))
        for partition_dir in output_dir.glob("*_details/*/part=*")
    } == {1}


def test_annual_means_resume_after_first_batch_without_valid_rows(spark, tmp_path):
    landing_dir = tmp_path / "series_observations.parquet"
    landing_dir.mkdir()
    for batch_index, (value, expected) in enumerate(
        [(None, []), ("2", [("S", 2020, 2.0, 1, 0)])]
    ):
        rows = make_records(
            "row_id series_id obs_date obs_value",
            (batch_index, "S", "2020-01-01", value),
        )
        pq.write_table(
            make_raw_table("series_observations", rows),
            landing_dir / f"{batch_index}.parquet",
        )
        assert_same_rows(
            streams.stream_annual_means(spark, str(tmp_path), str(tmp_path / "out")),
            expected,
        )


def test_county_estimates_reflect_bridge_table_changes(spark, conf, tmp_path):
    conf({"spark.sql.shuffle.partitions": 2})
    input_dir = worked_example.write_tables(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    rows_before = collect_rows(
        streams.stream_county_allocation(spark, input_dir, output_dir)
    )
    crosswalk_subset = make_raw_table(
        "coc_crosswalk", worked_example.RAW_TABLES["coc_crosswalk"][1:]
    )
    pq.write_table(crosswalk_subset, tmp_path / "in" / "coc_crosswalk.parquet")
    rows_after = collect_rows(
        streams.stream_county_allocation(spark, input_dir, output_dir)
    )
    assert len(rows_after) < len(rows_before)
    assert_same_rows(
        rows_after, run_reference_query("stream_county_allocation", input_dir)
    )


def test_missing_table_raises_but_empty_directory_returns_no_rows(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        streams.stream_stage_health(spark, str(tmp_path))
    (tmp_path / "health_measures.parquet").mkdir()
    assert streams.stream_stage_health(spark, str(tmp_path)).isEmpty()
