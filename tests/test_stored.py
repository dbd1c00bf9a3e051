"""Tests for reports, constraint checks and ad hoc queries on the worked example's stored warehouse."""

import json

import pytest
from countyweave.jobs import incremental, stored
from countyweave.operators.frames import create_literal_df
from countyweave.plans import tables
from countyweave.plans.requests import BAD_REQUEST_MESSAGES, InvalidArgumentError
from countyweave.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    run_reference_query,
    get_physical_plan,
    make_records,
    collect_rows,
    write_raw,
)
from tests.worked_example import EXPECTED_STATE_SUMMARY


def test_state_summary_prunes_partitions_by_year(spark, refreshed):
    assert (
        collect_rows(stored.stored_state_summary(spark, refreshed))
        == EXPECTED_STATE_SUMMARY
    )
    single_year_df = stored.stored_state_summary(spark, refreshed, "aa", 2023)
    fact_scans = [
        line
        for line in get_physical_plan(single_year_df).splitlines()
        if "FileScan" in line and "year#" in line
    ]
    assert len(fact_scans) == 3
    assert all("= 2023" in line.split("PartitionFilters")[1] for line in fact_scans)
    assert collect_rows(single_year_df) == EXPECTED_STATE_SUMMARY[1:2]


def test_single_request_returns_json_document(spark, refreshed):
    (response,) = stored.stored_state_response(spark, refreshed, "bb", "2022").collect()
    document = json.loads(response.document)
    assert [
        tuple(row.values()) for row in document.pop("data")
    ] == EXPECTED_STATE_SUMMARY[2:3]
    assert document == {"filters": {"state": "BB", "year": 2022}, "result_count": 1}


def test_county_detail_matches_reference_query_on_raw_tables(
    spark, refreshed, example_dir
):
    assert_same_rows(
        stored.stored_county_detail(spark, refreshed),
        run_reference_query("county_detail", example_dir),
    )


@pytest.fixture
def damaged(spark, loaded) -> str:
    # Synthetic rows that violate every constraint type, appended directly to bypass load validation.
    invalid_rows_by_table = {
        tables.DIM_COUNTY: [
            ("01001", None, "AA"),
            ("77777", "Dogwood", "AAA"),
            ("01003", "Beech", "AA"),
        ],
        tables.DIM_YEAR: [(2022,), (2022,)],
        tables.FACT_HOUSING: [(None, "01001", 2022, "county", None, None, None)],
        tables.FACT_HOMELESSNESS: [
            (1, "ZZ-999", 1999, 5, 5),
            (9, "AA-500", 2023, 1000, 600),
        ],
    }
    for spec, rows in invalid_rows_by_table.items():
        Warehouse(spark, loaded).append(
            spec.name, create_literal_df(spark, rows, spec.schema), spec.partition_by
        )
    return loaded


def test_repair_cascades_and_writes_valid_copy(spark, damaged, tmp_path):
    expected = [
        ("dim_county", 6, 2, 0, 0, 2, 2),
        ("dim_year", 4, 0, 0, 2, 0, 2),
        ("dim_coc", 3, 0, 0, 0, 0, 3),
        ("bridge_coc_county", 4, 0, 2, 0, 0, 2),
        ("fact_mental_health", 5, 0, 1, 0, 0, 4),
        ("fact_housing", 4, 0, 1, 0, 0, 3),
        ("fact_homelessness", 5, 0, 1, 1, 0, 3),
    ]
    assert_same_rows(
        stored.repair_warehouse(spark, damaged, str(tmp_path / "sound")), expected
    )
    assert stored.verify_warehouse(spark, str(tmp_path / "sound")).isEmpty()
    with pytest.raises(InvalidArgumentError):
        stored.repair_warehouse(spark, damaged, f"{damaged}/")


@pytest.mark.parametrize(
    ("columns", "error"), [("2023L AS year", TypeError), ("2023 AS years", ValueError)]
)
def test_verify_warehouse_raises_on_schema_mismatch(spark, loaded, columns, error):
    Warehouse(spark, loaded).replace("dim_year", spark.range(1).selectExpr(columns))
    with pytest.raises(error, match="year"):
        stored.verify_warehouse(spark, loaded)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (stored.verify_warehouse, "stored_violations"),
        (stored.stored_sheet_year_summary, "summary_of_stored_year"),
        (incremental.append_to_warehouse, "append_outcomes"),
    ],
)
def test_jobs_on_exported_warehouse_match_reference_queries(
    spark, data_root, job, statement
):
    assert_same_rows(
        job(spark, str(data_root / "sf0.01")),
        run_reference_query(statement, data_root / "sf0.01"),
    )


def test_every_distinct_request_gets_a_response(spark, loaded, tmp_path):
    null_state_df = create_literal_df(
        spark, [("01003", "Birch", None)], tables.DIM_COUNTY.schema
    )
    Warehouse(spark, loaded).append("dim_county", null_state_df)
    requests = [
        (None, "2023"),
        (None, "2023"),
        ("", "2023"),
        ("aa", None),
        ("ZZ", None),
        ("A1", "x"),
        ("AA", "x"),
    ]
    requests_dir = write_raw(
        tmp_path / "calls",
        report_requests=make_records("state_arg year_arg", *requests),
    )
    responses = {
        row[:2]: row
        for row in stored.stored_state_responses(spark, loaded, requests_dir).collect()
    }
    assert {request: row[2:6] for request, row in responses.items()} == {
        (None, "2023"): (2, 200, None, 3),
        ("", "2023"): (1, 200, None, 3),
        ("aa", None): (1, 200, None, 2),
        ("ZZ", None): (1, 200, None, 0),
        ("A1", "x"): (1, 400, BAD_REQUEST_MESSAGES["bad_state"], None),
        ("AA", "x"): (1, 400, BAD_REQUEST_MESSAGES["bad_year"], None),
    }
    assert [
        row["state"] for row in json.loads(responses[None, "2023"].document)["data"]
    ] == ["AA", "BB", None]
    assert json.loads(responses["AA", "x"].document) == {
        "error": BAD_REQUEST_MESSAGES["bad_year"]
    }


@pytest.mark.parametrize(("state", "status_code"), [("A1", 400), ("AA", 500)])
def test_request_returns_error_document_when_warehouse_is_missing(
    spark, tmp_path, state, status_code
):
    response = stored.stored_state_response(spark, str(tmp_path), state).first()
    assert (response.status_code, json.loads(response.document)) == (
        status_code,
        {"error": response.error},
    )


def test_query_warehouse_binds_parameters_and_allows_only_single_queries(
    spark, refreshed
):
    sql = "SELECT county_fips FROM dim_county WHERE county_name IN (:first, :second)"
    params = (("first", "Alder"), ("second", "') OR ('1' = '1"))
    assert collect_rows(stored.query_warehouse(spark, refreshed, sql, params)) == [
        ("01001",)
    ]
    assert stored.query_warehouse(spark, refreshed).count() == 3
    for statement in (
        "DROP VIEW dim_year",
        "FROM dim_year INSERT INTO dim_year SELECT 1",
        "SELECT 1; SELECT 2",
    ):
        with pytest.raises(InvalidArgumentError):
            stored.query_warehouse(spark, refreshed, statement)
