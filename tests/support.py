"""Helpers for building test inputs and comparing results."""

import io
import math
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from xml.sax.saxutils import escape

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from countyweave.jobs.definitions import definition
from countyweave.plans.tables import STAR_TABLES

COLUMNS = {
    "health_measures": (
        "row_id data_year state_abbr location_name location_id measure_id data_value_type data_value "
        "low_confidence_limit high_confidence_limit total_population released_at landed_at"
    ),
    "county_hpi": "row_id state_abbr county_name fips_code hpi_year hpi",
    "series_observations": "row_id series_id obs_date obs_value released_at landed_at",
    "series_catalog": "series_id measure_name rate_geography_level state_abbr county_fips",
    "pit_counts": (
        "row_id sheet_year coc_number coc_name count_types overall_homeless sheltered_total_homeless landed_at"
    ),
    "coc_crosswalk": "row_id coc_number county_fips pct_cnty_pop_coc",
    "source_files": "file_id feed file_name file_label file_bytes landed_at",
    "source_addresses": "file_id feed file_label address",
    "report_requests": "request_id state_arg year_arg",
}
_ID_COLUMNS = ("row_id", "file_id", "request_id")
_TIMESTAMP_COLUMNS = ("released_at", "landed_at")
_COLUMN_TYPES = {
    **dict.fromkeys(_ID_COLUMNS, pa.int64()),
    **dict.fromkeys(_TIMESTAMP_COLUMNS, pa.timestamp("us")),
    "sheet_year": pa.int32(),
    "file_bytes": pa.binary(),
}


def make_raw_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build a raw table, defaulting to sequential IDs and fixed timestamps where the rows omit them."""
    schema = pa.schema(
        {
            column: _COLUMN_TYPES.get(column, pa.string())
            for column in COLUMNS[name].split()
        }
    )
    timestamps = dict.fromkeys(_TIMESTAMP_COLUMNS, datetime(2024, 1, 1))
    return pa.Table.from_pylist(
        [
            dict.fromkeys(_ID_COLUMNS, i) | timestamps | dict(row)
            for i, row in enumerate(rows, 1)
        ],
        schema,
    )


def write_raw(output_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all raw tables as Parquet and return the directory path. Omitted tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in COLUMNS:
        pq.write_table(
            make_raw_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def make_records(header: str, *rows: Sequence) -> list[dict]:
    """Convert rows to dictionaries keyed by the space-separated column names in ``header``."""
    return [dict(zip(header.split(), row, strict=True)) for row in rows]


def connect_duckdb(input_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each raw or stored table in ``input_dir``."""
    connection = duckdb.connect()
    for name in [*COLUMNS, *(f"stored_{spec.name}" for spec in STAR_TABLES)]:
        path = Path(input_dir) / f"{name}.parquet"
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def run_reference_query(job_name: str, input_dir: str | Path) -> pa.Table:
    """Run a job's reference SQL in DuckDB and return the result."""
    with connect_duckdb(input_dir) as connection:
        return pa.table(connection.sql(definition(job_name)))


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, preserving order and converting decimals to floats."""
    rows = (
        table.collect()
        if isinstance(table, DataFrame)
        else [row.values() for row in table.to_pylist()]
    )
    return [
        tuple(float(value) if isinstance(value, Decimal) else value for value in row)
        for row in rows
    ]


def assert_same_rows(
    actual: DataFrame | pa.Table | Sequence, expected: DataFrame | pa.Table | Sequence
) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared with a tolerance."""

    def sort_rows(rows: DataFrame | pa.Table | Sequence) -> list[tuple]:
        rows = rows if isinstance(rows, Sequence) else collect_rows(rows)
        return sorted(map(tuple, rows), key=_sort_key)

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for got, wanted in zip(actual, expected, strict=False):
        assert len(got) == len(wanted) and all(
            map(_is_close, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert len(actual) == len(expected)


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(None if isinstance(value, float) else value) for value in row]
    return non_float_key, [
        float(f"{value:.9g}") for value in row if isinstance(value, float)
    ]


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-7)
    return got == wanted


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action, this is the final adaptive query execution (AQE) plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def build_sheet_xml(
    rows: Mapping[int, Sequence], shared_strings: list[str] | None = None
) -> str:
    """Build XML for rows keyed by row number. Text is appended to ``shared_strings`` if given, otherwise inlined."""

    def render_cell(cell_ref: str, value: object) -> str:
        if value is None:
            return ""
        if not isinstance(value, str):
            return f'<c r="{cell_ref}"><v>{value}</v></c>'
        if shared_strings is None:
            return (
                f'<c r="{cell_ref}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
            )
        shared_strings.append(f"<t>{escape(value)}</t>")
        return f'<c r="{cell_ref}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_row(row_number: int, values: Sequence) -> str:
        cells = "".join(
            render_cell(f"{chr(ord('A') + i)}{row_number}", value)
            for i, value in enumerate(values)
        )
        return f'<row r="{row_number}">{cells}</row>'

    return "".join(
        render_row(row_number, values) for row_number, values in rows.items()
    )


def build_workbook(
    sheets: Mapping[str, str], shared_strings: Sequence[str] = ()
) -> bytes:
    """Build an XLSX file from XML fragments for each sheet's rows and each shared string."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_uri = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

    def render_relationships(*targets: tuple[str, str]) -> str:
        relationships = "".join(
            f'<Relationship Id="r{i}" Type="{rels_uri}/{kind}" Target="{path}"/>'
            for i, (kind, path) in enumerate(targets)
        )
        package_xmlns = (
            'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'
        )
        return f"<Relationships {package_xmlns}>{relationships}</Relationships>"

    entries = "".join(
        f'<sheet name="{name}" r:id="r{i}"/>' for i, name in enumerate(sheets)
    )
    targets = [("worksheet", f"worksheets/s{i}.xml") for i in range(len(sheets))]
    parts = {
        "_rels/.rels": render_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook {main_xmlns} xmlns:r="{rels_uri}"><sheets>{entries}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": render_relationships(
            *targets, ("sharedStrings", "/xl/strings.xml")
        ),
        "xl/strings.xml": f"<sst {main_xmlns}>{''.join(f'<si>{item}</si>' for item in shared_strings)}</sst>",
    }
    for (_, target), rows_xml in zip(targets, sheets.values(), strict=True):
        parts[f"xl/{target}"] = (
            f"<worksheet {main_xmlns}><sheetData>{rows_xml}</sheetData></worksheet>"
        )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()
