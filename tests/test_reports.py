"""Test reports and audits on the worked example."""

import json

import pytest

from countyweave.jobs import audits, reports
from countyweave.plans.requests import InvalidArgumentError, parse_arguments
from tests.support import assert_same_rows, make_records, collect_rows
from tests.worked_example import EXPECTED_STATE_SUMMARY, write_tables


@pytest.mark.parametrize(
    ("state", "year", "expected"),
    [
        (None, None, EXPECTED_STATE_SUMMARY),
        ("aa", "2023", EXPECTED_STATE_SUMMARY[1:2]),
        ("ZZ", "99999999999", []),
    ],
)
def test_state_summary(spark, example_dir, state, year, expected):
    assert (
        collect_rows(reports.state_summary(spark, example_dir, state, year)) == expected
    )


@pytest.mark.parametrize(
    ("state", "year", "filters"),
    [
        ("", "0", (None, None)),
        ("éx", " +02022 ", ("ÉX", 2022)),
        ("ß", "", ("SS", None)),
        (None, -1, (None, -1)),
    ],
)
def test_arguments_are_parsed_into_filters(spark, state, year, filters):
    assert parse_arguments(spark, state, year) == filters


@pytest.mark.parametrize(
    ("state", "year"),
    [("A1", None), ("AAA", None), (" A", None), (None, "x"), (None, "1 OR 1=1")],
)
def test_malformed_arguments_are_rejected(spark, state, year):
    with pytest.raises(InvalidArgumentError):
        parse_arguments(spark, state, year)


def test_json_responses_include_null_fields_and_overwrite_previous_export(
    spark, tmp_path
):
    arguments = [
        (None, None),
        ("", "0"),
        ("bb", None),
        (None, "2023"),
        ("ZZ", "1"),
        ("A1", "1"),
    ]
    requests = make_records("state_arg year_arg", *arguments)
    export_dir = tmp_path / "out" / "state_summary_json"
    export_dir.mkdir(parents=True)
    (export_dir / "earlier.json").write_text("{}")
    input_dir = write_tables(tmp_path / "in", report_requests=lambda rows: requests)
    responses = reports.state_summary_json(
        spark, input_dir, str(tmp_path / "out")
    ).collect()
    summary = [
        dict(zip(reports.state_summary(spark, input_dir).columns, row, strict=True))
        for row in EXPECTED_STATE_SUMMARY
    ]
    rows_by_filter = {
        (None, None): summary,
        ("BB", None): summary[2:],
        (None, 2023): summary[1::2],
        ("ZZ", 1): [],
    }
    expected = {
        (state, year, len(rows)): {
            "filters": {"state": state, "year": year},
            "result_count": len(rows),
            "data": rows,
        }
        for (state, year), rows in rows_by_filter.items()
    }
    assert {
        response[:3]: json.loads(response.document) for response in responses
    } == expected
    exported_lines = [
        line
        for file in export_dir.glob("*.json")
        for line in file.read_text("utf-8").splitlines()
    ]
    assert sorted(exported_lines) == sorted(response.document for response in responses)


def test_allocation_does_not_redistribute_unallocated_shares(spark, example_dir):
    expected = [("01001", 2023, 333.3), ("01003", 2023, 408.3), ("48001", 2023, 225.0)]
    assert_same_rows(reports.county_allocation(spark, example_dir), expected)
    audit_df = audits.reconcile_allocation(spark, example_dir).select(
        "coc_code", "unallocated", "status"
    )
    expected_audit = [
        ("AA-500", 333.4, "pairs_dropped"),
        ("BB-501", 0.0, "complete"),
        ("BB-502a", 50.0, "no_crosswalk"),
    ]
    assert_same_rows(audit_df, expected_audit)


def test_county_detail_first_returns_sorted_rows_with_unweighted_totals(
    spark, example_dir
):
    assert collect_rows(reports.county_detail_first(spark, example_dir, count=3)) == [
        ("Alder", "AA", 2022, None, 35.0, 200.0, 4.25, None, 0.3333),
        ("Alder", "AA", 2023, 17.5, None, 210.5, 6.63, 1000, 0.3333),
        ("Birch", "AA", 2023, 16.11, None, 300.0, 6.63, 300, 0.25),
    ]


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (
            audits.profile_health,
            [
                ("MHLTH", 5, 4, 2023, 2023),
                ("OTHER", 1, 1, 2022, 2022),
                ("SLEEP", 1, 1, 2022, 2022),
            ],
        ),
        (
            audits.preview_counties,
            [
                ("00059", None, "US"),
                ("01001", "Alder", "AA"),
                ("01003", "Birch", "AA"),
                ("48001", "Cedar", "BB"),
            ],
        ),
        (
            audits.profile_housing,
            [
                ("average_rent", "national", 2, 2022, 2023),
                ("housing_price_index", "county", 5, 2021, 2023),
                ("mortgage_rate_30yr", "national", 2, 2022, 2023),
            ],
        ),
        (audits.profile_homelessness, [(3, 2023, 2023, 1350.0)]),
        (audits.audit_weights, [(4, 1)]),
        (audits.audit_unmatched, [("BB-502a", "Cedar Region")]),
        (audits.audit_match_coverage, [(3, 2)]),
        (audits.audit_load_counts, [(7, 4, [2022, 2023], 4, 5, 3, 3, 7, 4)]),
    ],
)
def test_audits(spark, example_dir, job, expected):
    assert collect_rows(job(spark, example_dir)) == expected
