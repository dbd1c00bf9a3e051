"""Small synthetic raw tables with a deliberately high rate of invalid and edge-case values."""

import random
from datetime import datetime, timedelta
from pathlib import Path

from countyweave.settings import AGE_ADJUSTED, CRUDE
from tests.support import write_raw

BAD_NUMBERS = [
    None,
    "",
    " ",
    "*",
    ".",
    "NaN",
    "inf",
    "1d",
    "1f",
    "0x10",
    "17,5",
    "1e999",
]
BAD_NUMBERS += ["5\n", "\t5", "٣", "1e", "+-1"]
EDGE_CASE_NUMBERS = [
    "0",
    "-0",
    "-1",
    " 7.5 ",
    "+.5",
    "5.",
    "1.005",
    "2.5e1",
    "999.994",
    "999.995",
    "-9999",
    "1e8",
    "1e40",
]
EDGE_CASE_INDEXES = ["0", "0.004", "-1", "99999999.995", "1e40"]
EDGE_CASE_PERCENTAGES = ["0", "4e-3", "-90", "-100"]
BAD_YEARS = [
    None,
    "",
    "'22",
    "2021-2022",
    " 2023",
    "2023\n",
    "+202",
    "20.0",
    "２０２３",
    "0999",
]
BAD_DATES = [
    None,
    "",
    "2021-02-30",
    "2020-7",
    "2022-01-01 ",
    "2022-01-01T00",
    "03/04/2021",
    "0000-01-01",
]
BAD_COCS = [
    None,
    "",
    "Total",
    "aa-500",
    "AA-500 ",
    "AA-500\n",
    "AA-5000",
    "AA-500A",
    "AA-501b",
]
NAMES = [
    "Alder",
    "Aldér",
    "alder ",
    "Alders",
    "Birch",
    "Birch 🌲",
    "de la Mer",
    "DeKalb",
    "x" * 100 + "  ",
    "",
    "Ürch",
]
STATES = ["AA", "AA", "BB", "ÉX"]


def write_random_tables(output_dir: Path, seed: int) -> str:
    """Generate and write one random set of raw tables."""
    rng = random.Random(seed)
    choice = rng.choice

    def maybe_corrupt(
        value: object, replacements: list, probability: float = 0.05
    ) -> object:
        return choice(replacements) if rng.random() < probability else value

    def random_number(low: float, high: float, decimals: int) -> str | None:
        return maybe_corrupt(
            f"{rng.uniform(low, high):.{decimals}f}",
            BAD_NUMBERS + EDGE_CASE_NUMBERS,
            0.12,
        )

    def noisy_fips(county: str) -> str | None:
        return maybe_corrupt(
            choice([county, county.lstrip("0")]),
            [None, "", county + "9", county + " ", "99999"],
        )

    def random_date() -> str | None:
        return maybe_corrupt(
            f"{choice([2014, 2015, 2020, 2022, 2023])}-{choice(['01', '02', '12'])}-0{choice('18')}",
            BAD_DATES,
        )

    def random_timestamps() -> dict:
        released_at = datetime(2024, 6, 3) + timedelta(hours=12 * rng.randrange(70))
        return {
            "released_at": released_at,
            "landed_at": released_at + timedelta(hours=choice([0, 1, 168, 169, 900])),
        }

    def shuffle_with_duplicates(rows: list[dict]) -> list[dict]:
        rows_with_ids = [
            {"row_id": i, **row} for i, row in enumerate(rng.sample(rows, len(rows)))
        ]
        return rows_with_ids + rng.sample(rows_with_ids, len(rows_with_ids) // 25)

    def random_repeats(max_repeats: int = 2) -> range:
        return range(choice([0, *[1] * 8, max_repeats]))

    counties = [
        (f"{choice('019')}{i:03d}{choice('1E')}", choice(NAMES), choice(STATES))
        for i in range(36)
    ]
    cocs = [
        f"{choice(['AA', 'BB'])}-{500 + i}{choice(['', '', 'c'])}" for i in range(14)
    ]
    health = [
        {
            "data_year": maybe_corrupt(str(year), BAD_YEARS),
            "state_abbr": maybe_corrupt(
                state, [None, "US", "Unknown", None, "US"] * 9 + ["aa"]
            ),
            "location_name": maybe_corrupt(name, [None, "y" * 101] * 20 + [name + "!"]),
            "location_id": noisy_fips(county),
            "measure_id": maybe_corrupt(measure, [None, "mhlth", "SLEEP "]),
            "data_value_type": maybe_corrupt(
                CRUDE, [AGE_ADJUSTED, AGE_ADJUSTED, None, CRUDE.lower()], 0.2
            ),
            "data_value": random_number(12, 20, 1),
            "total_population": random_number(100, 90000, 0),
            **random_timestamps(),
        }
        for county, name, state in counties
        for year in (2017, 2019, 2020, 2022, 2023)
        for measure in ("MHLTH", "SLEEP", "OTHER")
        for _ in random_repeats(4)
    ]
    prices = [
        {
            "state_abbr": maybe_corrupt(state, [None, "Boilerplate"]),
            "county_name": maybe_corrupt(
                name,
                [None, name.upper(), name[1:], f" {name}é", "z" * 300, *NAMES],
                0.5,
            ),
            "fips_code": noisy_fips(county),
            "hpi_year": maybe_corrupt(str(year), BAD_YEARS, 0.02),
            "hpi": maybe_corrupt(
                f"{rng.uniform(100, 130):.2f}", BAD_NUMBERS + EDGE_CASE_INDEXES
            ),
        }
        for county, name, state in counties
        for year in range(2013, 2025)
        for _ in random_repeats()
    ]
    catalog = [
        {
            "series_id": f"S{i}",
            "measure_name": choice(
                ["mortgage_rate_30yr", "average_rent", "average_rent", "vacancy_rate"]
            ),
            "rate_geography_level": choice(["county", "county", "state", "County"]),
            "state_abbr": choice([*STATES, None]),
            "county_fips": noisy_fips(choice(counties[:6])[0]),
        }
        for i in range(16)
    ] + [
        {
            "series_id": "MORTGAGE30US",
            "measure_name": "mortgage_rate_30yr",
            "rate_geography_level": "national",
        }
    ]
    observations = [
        {
            "series_id": series,
            "obs_date": random_date(),
            "obs_value": maybe_corrupt(
                f"{rng.uniform(2, 8):.2f}",
                [*BAD_NUMBERS, *EDGE_CASE_NUMBERS[:-2]],
                0.12,
            ),
            **random_timestamps(),
        }
        for series in [
            "MORTGAGE30US",
            "CUSR0000SEHA",
            "mortgage30us",
            *(f"S{i}" for i in range(15)),
        ]
        for _ in range(40)
    ]
    edge_case_counts = [
        "0",
        "-3",
        "2.5",
        "-2.5",
        "2,147,483,647.4",
        "2,147,483,647.5",
        "1e30",
        *BAD_NUMBERS[:5],
    ]
    pit_counts = [
        {
            "sheet_year": year,
            "coc_number": maybe_corrupt(coc, BAD_COCS),
            "coc_name": maybe_corrupt(
                f"Region {coc}", [None, "n" * 151, "n" * 150 + " ", "Renamed"], 0.15
            ),
            "count_types": maybe_corrupt(
                "Sheltered and Unsheltered Count", ["Sheltered-Only Count", None], 0.2
            ),
            "overall_homeless": maybe_corrupt(
                f"{rng.randrange(3000):,}", edge_case_counts, 0.15
            ),
            "sheltered_total_homeless": maybe_corrupt(
                f"{rng.randrange(900):,}", edge_case_counts, 0.1
            ),
            "landed_at": random_timestamps()["landed_at"],
        }
        for coc in cocs
        for year in range(2016, 2024)
        for _ in random_repeats()
    ]
    crosswalk = [
        {
            "coc_number": maybe_corrupt(choice(cocs), BAD_COCS),
            "county_fips": noisy_fips(county),
            "pct_cnty_pop_coc": maybe_corrupt(
                choice(["100", "50", "33.25"]),
                EDGE_CASE_PERCENTAGES + BAD_NUMBERS[:4],
                0.2,
            ),
        }
        for county, _, _ in counties
        for _ in range(choice([1, 1, 2, 3]))
    ]
    state_args = [
        None,
        "",
        "aa",
        "AA",
        "bB",
        "éx",
        "ZZ",
        "A1",
        " AA",
        "AA\n",
        "A",
        "'; DROP TABLE x --",
    ]
    year_args = [
        None,
        "",
        " ",
        "0",
        "-0",
        "2023",
        " +02022 ",
        "23",
        "-1",
        "2023.0",
        "x",
        "9" * 18,
        "9" * 19,
        "٢٠٢٣",
    ]
    limits_rng = random.Random(seed)
    for row in health:
        row["low_confidence_limit"] = limits_rng.choice(
            [*map(str, range(11, 19)), None, "-inf", "1d"]
        )
        row["high_confidence_limit"] = limits_rng.choice(
            [*map(str, range(14, 22)), "", "1e999", " 2e1 "]
        )
    return write_raw(
        output_dir,
        health_measures=shuffle_with_duplicates(health),
        county_hpi=shuffle_with_duplicates(prices),
        series_observations=shuffle_with_duplicates(observations),
        series_catalog=catalog,
        pit_counts=shuffle_with_duplicates(pit_counts),
        coc_crosswalk=shuffle_with_duplicates(crosswalk),
        report_requests=[
            {"state_arg": state, "year_arg": year}
            for state in state_args
            for year in year_args
        ],
    )
