"""Five small synthetic input tables and their hand-calculated expected results."""

import csv
import io
import json
from collections.abc import Callable
from pathlib import Path

from countyweave.plans import feeds
from countyweave.settings import AGE_ADJUSTED, CRUDE, FULL_COUNT
from tests.support import make_records, build_sheet_xml, build_workbook, write_raw

RAW_TABLES = {
    "health_measures": make_records(
        "data_year state_abbr location_name location_id measure_id data_value_type data_value",
        ("2023", "AA", "Alder", "1001", "MHLTH", CRUDE, "17.0"),
        ("2023", "AA", "Alder", "1001", "MHLTH", CRUDE, "18.0"),
        ("2023", "AA", "Alder", "1001", "MHLTH", AGE_ADJUSTED, "99.0"),
        ("2022", "AA", "Alder", "1001", "SLEEP", CRUDE, "35.0"),
        ("2023", "AA", "Birch", "1003", "MHLTH", CRUDE, "16.11"),
        ("2022", "AA", "Birch", "1003", "SLEEP", CRUDE, "*"),
        ("2023", "BB", "Cedar", "48001", "MHLTH", CRUDE, "20.0"),
        ("2022", "BB", "Cedar", "48001", "OTHER", CRUDE, "5.0"),
        ("2023", "US", None, "59", "MHLTH", CRUDE, "15.0"),
    ),
    "series_observations": make_records(
        "series_id obs_date obs_value",
        ("MORTGAGE30US", "2014-12-25", "3.80"),
        ("MORTGAGE30US", "2022-01-06", "3.00"),
        ("MORTGAGE30US", "2022-07-07", "5.50"),
        ("MORTGAGE30US", "2023-01-05", "6.50"),
        ("MORTGAGE30US", "2023-01-12", "."),
        ("MORTGAGE30US", "2023-07-06", "6.75"),
        ("MORTGAGE30US", "2023-02-30", "9.00"),
        ("CUSR0000SEHA", "2022-01-01", "360.0"),
        ("CUSR0000SEHA", "2023-01-01", "390.0"),
        ("CUSR0000SEHA", "2023-02-01", "401.0"),
    ),
    "county_hpi": make_records(
        "state_abbr county_name fips_code hpi_year hpi",
        ("AA", "Alder", "1001", "2021", "190.0"),
        ("AA", "Alder", "1001", "2022", "200.0"),
        ("AA", "Alder", "1001", "2023", "210.5"),
        ("AA", "Birch", "1003", "2023", "300.0"),
        ("BB", "Cedar", "48001", "2023", None),
        ("ZZ", "Unknown", "99999", "2023", "150.0"),
    ),
    "pit_counts": make_records(
        "sheet_year coc_number coc_name count_types overall_homeless sheltered_total_homeless",
        (2023, "AA-500", "Alder Region", FULL_COUNT, "1,000", "600"),
        (2023, "BB-501", "O’Neil, City", "Sheltered-Only Count", "300", "300"),
        (2023, "BB-502a", "Cedar Region", FULL_COUNT, "50", None),
        (2023, None, "Total", None, "1,350", "900"),
        (2023, "a Footnote that runs\nover two lines", None, None, None, None),
    ),
    "coc_crosswalk": make_records(
        "coc_number county_fips pct_cnty_pop_coc",
        ("AA-500", "1001", "75"),
        ("AA-500", "01003", "75"),
        ("AA-500", "99999", "75"),
        ("BB-501", "48001", "75"),
        ("BB-501", "1003", "25"),
        ("BB-501", None, "100"),
        ("BB-502", "48001", "25"),
        ("CC-503", "48001", "0"),
    ),
}

EXPECTED_STATE_SUMMARY = [
    ("AA", 2022, 1, None, 35.0, 200.0, 4.25, 360.0, None),
    ("AA", 2023, 2, 16.81, None, 255.25, 6.63, 395.5, 741.6),
    ("BB", 2022, 1, None, None, None, None, None, None),
    ("BB", 2023, 1, 20.0, None, None, None, None, 225.0),
]

EXPECTED_STAR_TABLES = {
    "dim_county": [
        ("01001", "Alder", "AA"),
        ("01003", "Birch", "AA"),
        ("48001", "Cedar", "BB"),
    ],
    "dim_year": [(2022,), (2023,)],
    "dim_coc": [
        ("AA-500", "Alder Region"),
        ("BB-501", "O’Neil, City"),
        ("BB-502a", "Cedar Region"),
    ],
    "bridge_coc_county": [
        ("AA-500", "01001", 0.3333),
        ("AA-500", "01003", 0.3333),
        ("BB-501", "01003", 0.25),
        ("BB-501", "48001", 0.75),
    ],
    "fact_mental_health": [
        (1, "01001", 2022, None, 35.0, CRUDE),
        (2, "01001", 2023, 17.5, None, CRUDE),
        (3, "01003", 2023, 16.11, None, CRUDE),
        (4, "48001", 2022, None, None, CRUDE),
        (5, "48001", 2023, 20.0, None, CRUDE),
    ],
    "fact_housing": [
        (1, "01001", 2022, "county", 200.0, 4.25, 360.0),
        (2, "01001", 2023, "county", 210.5, 6.63, 395.5),
        (3, "01003", 2023, "county", 300.0, 6.63, 395.5),
    ],
    "fact_homelessness": [
        (1, "AA-500", 2023, 1000, 600),
        (2, "BB-501", 2023, 300, 300),
        (3, "BB-502a", 2023, 50, None),
    ],
}

STAGED_ROW_COUNTS = {
    "staged_health": 7,
    "staged_housing": 9,
    "staged_homelessness": 3,
    "staged_crosswalk": 7,
}
ROW_COUNTS = STAGED_ROW_COUNTS | {
    name: len(rows) for name, rows in EXPECTED_STAR_TABLES.items()
}


def write_tables(
    raw_dir: Path, **transforms: Callable[[list[dict]], list[dict]]
) -> str:
    """Write the example as raw tables, applying any per-table function given in ``transforms``."""
    table_names = RAW_TABLES.keys() | transforms.keys()
    return write_raw(
        raw_dir,
        **{
            name: transforms.get(name, list)(RAW_TABLES.get(name, []))
            for name in table_names
        },
    )


def build_landing_files() -> dict[str, bytes]:
    """Return the example as source file contents, keyed by path relative to the landing directory."""
    hpi_rows = [
        [row["hpi"] and float(row["hpi"]), int(row["fips_code"]), int(row["hpi_year"])]
        for row in RAW_TABLES["county_hpi"]
    ]
    sheet = build_sheet_xml(
        {
            1: ["A title"],
            6: ["HPI", "FIPS code", "Year"],
            **dict(enumerate(hpi_rows, 7)),
        }
    )
    content_by_path = {
        "health/health.csv": _to_csv("health_measures", feeds.HEALTH_HEADERS).encode(
            "utf-8-sig"
        ),
        "pit/2023/counts.csv": _to_csv("pit_counts", feeds.PIT_HEADERS).encode(
            "cp1252"
        ),
        "pit/2022.csv": _to_csv("pit_counts", feeds.PIT_HEADERS).encode("cp1252"),
        "crosswalk/crosswalk.csv": _to_csv(
            "coc_crosswalk", feeds.CROSSWALK_HEADERS
        ).encode("cp1252"),
        "hpi/prices.xlsx": build_workbook({"county": sheet}),
    }
    for series_id in ("MORTGAGE30US", "CUSR0000SEHA"):
        rows = [
            row
            for row in RAW_TABLES["series_observations"]
            if row["series_id"] == series_id
        ]
        observations = [
            {"date": row["obs_date"], "value": row["obs_value"]} for row in rows
        ]
        content_by_path[f"series/{series_id}.json"] = json.dumps(
            {"observations": observations}
        ).encode()
    return content_by_path


def write_landing_files(landing_dir: Path) -> str:
    """Write the example's source files to the landing directory."""
    for relative_path, content in build_landing_files().items():
        (landing_dir / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / relative_path).write_bytes(content)
    return str(landing_dir)


def _to_csv(table_name: str, headers: dict[str, str]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerows(
        [
            headers,
            *(
                [row[column] for column in headers.values()]
                for row in RAW_TABLES[table_name]
            ),
        ]
    )
    return buffer.getvalue()
