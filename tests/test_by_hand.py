"""Test audit and analysis jobs against manually calculated results for a small synthetic dataset."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from countyweave.jobs.catalog import all_jobs
from countyweave.settings import AGE_ADJUSTED, CRUDE, FULL_COUNT, SHELTERED_ONLY
from tests.support import assert_same_rows, make_records, collect_rows, write_raw

ALDER = "01001"
BIRCH = "01003"
CEDAR = "48001"
UNKNOWN = "99999"
OPEN, CLOSED = "AA-500", "BB-501"
RATE, RENT = "MORTGAGE30US", "CUSR0000SEHA"
_ = None

TABLES = {
    "health_measures": make_records(
        "data_year state_abbr location_name location_id measure_id data_value_type data_value "
        "low_confidence_limit high_confidence_limit total_population",
        ("2019", "AA", "Alder", "1001", "MHLTH", CRUDE, "10", "9", "11", "1000"),
        ("2020", "AA", "Alder", "1001", "SLEEP", CRUDE, "30", "29", "31", "1000"),
        ("2022", "AA", "Alder", "1001", "MHLTH", CRUDE, "12", "11", "13", "1000"),
        ("2023", "AA", "Alder", "1001", "MHLTH", CRUDE, "15", "14", "16", "900"),
        ("2023", "AA", "Alder", "1001", "MHLTH", AGE_ADJUSTED, "16", _, _, "1000"),
        ("2019", "AA", "Birch", "1003", "MHLTH", CRUDE, "14", "13", "15", "3000"),
        ("2023", "AA", "Birch", "1003", "MHLTH", CRUDE, "19", "18", "20", "3000"),
        ("2023", "BB", "Cedar", CEDAR, "MHLTH", CRUDE, "20", _, _, "0"),
        ("2023", "BB", "Cedar", CEDAR, "SLEEP", CRUDE, "*", _, _, _),
        ("2023", "US", _, "59", "MHLTH", CRUDE, "17", _, _, _),
    ),
    "county_hpi": make_records(
        "fips_code hpi_year hpi",
        *(
            (ALDER, year, index)
            for year, index in {
                "2019": "100",
                "2020": "200",
                "2022": "50",
                "2023": "200",
            }.items()
        ),
        *(
            (BIRCH, year, index)
            for year, index in {"2019": "100", "2022": "800", "2023": "800"}.items()
        ),
        (CEDAR, "2023", "0"),
        *(
            (UNKNOWN, year, index)
            for year, index in {"2015": "100", "2016": "110", "2017": "."}.items()
        ),
    ),
    "series_observations": make_records(
        "series_id obs_date obs_value",
        (RATE, "2015-12-01", "6"),
        (RATE, "2016-02-01", "5"),
        (RATE, "2016-02-01", "7"),
        (RATE, "2016-02-30", "9"),
        (RATE, "2016-03-01", "."),
        (RENT, "2014-12-01", "100"),
        (RENT, "2015-12-01", "200"),
        ("STATE", "2023-01-01", "10"),
        ("LOCAL", "2023-01-01", "30"),
    ),
    "series_catalog": make_records(
        "series_id measure_name rate_geography_level state_abbr county_fips",
        (RATE, "mortgage_rate_30yr", "national", _, _),
        ("STATE", "average_rent", "state", "AA", _),
        ("LOCAL", "average_rent", "county", "AA", "1001"),
    ),
    "pit_counts": make_records(
        "sheet_year coc_number coc_name count_types overall_homeless sheltered_total_homeless",
        (2019, OPEN, "Old", FULL_COUNT, "100", "50"),
        (2020, OPEN, "New", FULL_COUNT, "200", "100"),
        (2021, OPEN, "New", FULL_COUNT, "300", "200"),
        (2022, OPEN, "Old", SHELTERED_ONLY, "150", "150"),
        (2023, OPEN, "Old", FULL_COUNT, "400", "100"),
        (2019, CLOSED, "Gone", FULL_COUNT, "80", "20"),
        (2020, CLOSED, _, FULL_COUNT, _, "10"),
        (2021, CLOSED, _, SHELTERED_ONLY, "30", "30"),
        (2023, _, "Total", _, "400", "100"),
    ),
    "coc_crosswalk": make_records(
        "coc_number county_fips pct_cnty_pop_coc",
        (OPEN, ALDER, "25"),
        (OPEN, BIRCH, "75"),
        (OPEN, _, "5"),
        (OPEN, CEDAR, "*"),
        (CLOSED, CEDAR, "100"),
        ("ZZ-999", ALDER, "74"),
        ("ZZ-999", CEDAR, "1.5"),
    ),
}

EXPECTED = {
    # A CoC that closed before the latest sheet is still included for the years it reported.
    "state_homelessness_history": [
        ("AA", 2019, 1, 100, 50, 0.5),
        ("AA", 2020, 1, 200, 100, 0.5),
        ("AA", 2021, 1, 300, 200, 1 / 3),
        ("AA", 2022, 1, 150, 150, _),
        ("AA", 2023, 1, 400, 100, 0.75),
        ("BB", 2019, 1, 80, 20, 0.75),
        ("BB", 2020, 1, _, 10, _),
        ("BB", 2021, 1, 30, 30, _),
    ],
    "state_summary_coverage": [
        ("AA", 2019, 2, 2, 0, 0, 0),
        ("AA", 2020, 1, 0, 1, 0, 0),
        ("AA", 2022, 1, 1, 0, 1, 0),
        ("AA", 2023, 2, 2, 0, 2, 2),
        ("BB", 2023, 1, 1, 0, 1, 0),
    ],
    "audit_county_shares": [
        (ALDER, 2, 99, "complete"),
        (BIRCH, 1, 75, "under"),
        (CEDAR, 2, 101.5, "over"),
    ],
    # A change is not significant if the confidence intervals share an endpoint, as Alder's do in 2019 and 2022.
    "significant_health_changes": [
        (ALDER, 2023, "MHLTH", 15, 2022, 3),
        (BIRCH, 2023, "MHLTH", 19, 2019, 5),
    ],
    "series_revisions": [
        (RATE, 2, 1, 2, 2, 2),
        (RENT, 2, 0, _, _, _),
        ("STATE", 1, 0, _, _, _),
        ("LOCAL", 1, 0, _, _, _),
    ],
    # Matching the previous peak exactly counts as a recovery, and a flat index is not a drawdown.
    "hpi_drawdowns": [(ALDER, 2020, 2022, 75, 2023)],
    "audit_dropped_rows": [
        (table, outcome, count)
        for table, outcomes in {
            "health_measures": {"kept": 8, "other_value_type": 1, "bad_value": 1},
            "series_observations": {
                "kept": 4,
                "other_series": 2,
                "bad_date": 1,
                "before_start": 1,
                "bad_value": 1,
            },
            "county_hpi": {"kept": 10, "bad_value": 1},
            "pit_counts": {"kept": 1, "other_year": 7, "bad_code": 1},
            "coc_crosswalk": {"kept": 5, "no_county": 1, "bad_value": 1},
        }.items()
        for outcome, count in outcomes.items()
    ],
    "audit_county_coverage": [
        (ALDER, 4, 4, 2, True),
        (BIRCH, 2, 3, 1, True),
        (CEDAR, 1, 1, 2, True),
        ("00059", 1, 0, 0, False),
        (UNKNOWN, 0, 2, 0, False),
    ],
    "health_value_types": [
        (ALDER, 2019, "MHLTH", 10, _, 1, 0),
        (ALDER, 2020, "SLEEP", 30, _, 1, 0),
        (ALDER, 2022, "MHLTH", 12, _, 1, 0),
        (ALDER, 2023, "MHLTH", 15, 16, 1, 1),
        (BIRCH, 2019, "MHLTH", 14, _, 1, 0),
        (BIRCH, 2023, "MHLTH", 19, _, 1, 0),
        (CEDAR, 2023, "MHLTH", 20, _, 1, 0),
    ],
    # The 2020 sleep value is forward-filled to 2022 but not to 2023.
    "health_carry_forward": [
        (ALDER, 2019, 10, 2019, _, _),
        (ALDER, 2020, 10, 2019, 30, 2020),
        (ALDER, 2022, 12, 2022, 30, 2020),
        (ALDER, 2023, 15, 2023, _, _),
        (BIRCH, 2019, 14, 2019, _, _),
        (BIRCH, 2023, 19, 2023, _, _),
        (CEDAR, 2023, 20, 2023, _, _),
    ],
    "series_annual_means": [
        (RATE, 2015, "mortgage_rate_30yr", "national", 6, 1, 1),
        (RATE, 2016, "mortgage_rate_30yr", "national", 6, 2, 1),
        (RENT, 2015, _, _, 200, 1, 1),
        ("STATE", 2023, "average_rent", "state", 10, 1, 1),
        ("LOCAL", 2023, "average_rent", "county", 30, 1, 1),
    ],
    "series_monthly_filled": [
        (RATE, date(2015, 12, 1), 6, 0, _),
        (RATE, date(2016, 1, 1), 6, 1, _),
        (RATE, date(2016, 2, 1), 7, 0, _),
        (RENT, date(2014, 12, 1), 100, 0, _),
        *((RENT, date(2015, month, 1), 100, month, _) for month in range(1, 12)),
        (RENT, date(2015, 12, 1), 200, 0, 2),
        ("STATE", date(2023, 1, 1), 10, 0, _),
        ("LOCAL", date(2023, 1, 1), 30, 0, _),
    ],
    "hpi_growth": [
        (ALDER, 2019, 100, _, _),
        (ALDER, 2020, 200, 100, _),
        (ALDER, 2022, 50, _, _),
        (ALDER, 2023, 200, 300, _),
        (BIRCH, 2019, 100, _, _),
        (BIRCH, 2022, 800, _, _),
        (BIRCH, 2023, 800, 0, _),
        (UNKNOWN, 2015, 100, _, 100),
        (UNKNOWN, 2016, 110, 10, 110),
    ],
    "hpi_gap_fill": [
        *(
            (ALDER, year, index, year == 2021)
            for year, index in enumerate([100, 200, 100, 50, 200], 2019)
        ),
        *(
            (BIRCH, year, index, year in (2020, 2021))
            for year, index in enumerate([100, 200, 400, 800, 800], 2019)
        ),
        (UNKNOWN, 2015, 100, False),
        (UNKNOWN, 2016, 110, False),
    ],
    "state_hpi_chained": [("AA", 2020, 1, 2, 200), ("AA", 2023, 2, 2, 400)],
    "affordability_index": [(UNKNOWN, 2015, 6, 100, 100), (UNKNOWN, 2016, 6, 110, _)],
    "housing_context_fallback": [
        (ALDER, 2023, "average_rent", "county", 1, 30),
        (BIRCH, 2023, "average_rent", "state", 1, 10),
        *(
            (*county_year, "average_rent", _, 0, _)
            for county_year in [(ALDER, 2022), (BIRCH, 2022), (CEDAR, 2023)]
        ),
        *(
            (county, year, "mortgage_rate_30yr", _, 0, _)
            for county in (ALDER, BIRCH)
            for year in (2022, 2023)
        ),
        (CEDAR, 2023, "mortgage_rate_30yr", _, 0, _),
    ],
    "coc_name_history": [
        (OPEN, 2019, "Old", 2019, 2020),
        (OPEN, 2020, "New", 2021, 2022),
        (OPEN, 2022, "Old", 2023, _),
        (CLOSED, 2019, "Gone", 2019, _),
    ],
    "homelessness_trend": [
        (OPEN, 2019, 100, 0.5, _, 0),
        (OPEN, 2020, 200, 0.5, 100, 1),
        (OPEN, 2021, 300, 2 / 3, 100, 2),
        (OPEN, 2022, 150, 1, _, 0),
        (OPEN, 2023, 400, 0.25, _, 0),
        (CLOSED, 2019, 80, 0.25, _, 0),
        (CLOSED, 2020, _, _, _, 0),
        (CLOSED, 2021, 30, 1, _, 0),
    ],
    "estimate_unsheltered": [
        (OPEN, 2019, 100, 50, 100, "counted"),
        (OPEN, 2020, 200, 100, 200, "counted"),
        (OPEN, 2021, 300, 100, 300, "counted"),
        (OPEN, 2022, 150, 200, 350, "interpolated"),
        (OPEN, 2023, 400, 300, 400, "counted"),
        (CLOSED, 2019, 80, 60, 80, "counted"),
        (CLOSED, 2020, _, _, _, "unknown"),
        (CLOSED, 2021, 30, 60, 90, "carried"),
    ],
    "coc_year_profile": [
        (OPEN, 2019, 100, 2, 13, _, _),
        (OPEN, 2020, 200, 2, _, 30, 100),
        (OPEN, 2021, 300, 2, _, _, _),
        (OPEN, 2022, 150, 2, 12, _, _),
        (OPEN, 2023, 400, 2, 18, _, 75),
        *(
            (CLOSED, year, total, 0, _, _, _)
            for year, total in enumerate([80, _, 30], 2019)
        ),
    ],
    "county_year_panel": [
        (ALDER, 2019, "AA", 10, _, 100, _, _, _, 1000, 25, 250),
        (ALDER, 2020, "AA", _, 30, 200, 100, _, _, 1000, 50, 500),
        (ALDER, 2022, "AA", 12, _, 50, _, _, _, 1000, 37.5, 375),
        (ALDER, 2023, "AA", 15, _, 200, 300, _, _, 1000, 100, 1000),
        (BIRCH, 2019, "AA", 14, _, 100, _, _, _, 3000, 75, 250),
        (BIRCH, 2023, "AA", 19, _, 800, 0, _, _, 3000, 300, 1000),
        (CEDAR, 2023, "BB", 20, _, _, _, _, _, _, _, _),
    ],
    "weighted_summary": [
        (state, *metrics)
        for state in ("AA", _)
        for metrics in [
            (2019, 2, 4000, 13, _, _, 250),
            (2020, 1, 1000, _, 30, 100, 500),
            (2022, 1, 1000, 12, _, _, 375),
            (2023, 2, 4000, 18, _, 75, 1000),
        ]
    ],
    "worsening_counties": [("AA", 1, ALDER, 5, 2), ("AA", 2, BIRCH, 5, 8)],
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    input_dir = write_raw(tmp_path_factory.mktemp("by_hand"), **TABLES)
    jobs = all_jobs()
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(
                lambda job: collect_rows(job(spark, input_dir)), jobs[name]
            )
            for name in names
        }
        pool.shutdown(cancel_futures=True)


def ints_to_floats(rows):
    return [
        tuple(float(value) if type(value) is int else value for value in row)
        for row in rows
    ]


@pytest.mark.parametrize("name", EXPECTED)
def test_job_matches_manually_calculated_rows(name, results):
    assert_same_rows(
        ints_to_floats(results[name].result()), ints_to_floats(EXPECTED[name])
    )
