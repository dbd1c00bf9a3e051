"""Parse XLSX workbooks. Spark has no reader for them, so tasks unzip them and extract the required cells."""

import io
import posixpath
import zipfile
import zlib
from collections.abc import Iterator, Mapping, Sequence
from string import digits
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame

from countyweave.sources.files import FILE_COLUMNS, MISSING_HEADER, NO_CONTENT

INVALID_WORKBOOK = "invalid_workbook"
MISSING_SHEET = "missing_sheet"

# Exceptions that the archive and XML modules raise on corrupt content.
_CORRUPT_WORKBOOK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


class UnreadableWorkbookError(Exception):
    """Raised when a workbook cannot be parsed. The message is the reason code."""


def parse_workbooks(
    files_df: DataFrame, sheet: str, header_row: int, columns: Mapping[str, str]
) -> DataFrame:
    """Parse one sheet of each workbook into string columns. ``columns`` maps required headers to column names.

    A task holds one sheet in memory at a time, which the format limits to about a million rows.
    """
    headers = list(columns)
    output_columns = ["reason", *columns.values()]

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, content in enumerate(batch.column("file_bytes")):
                try:
                    rows = [
                        (None, *row)
                        for row in read_sheet(
                            content.as_py(), sheet, header_row, headers
                        )
                    ]
                except UnreadableWorkbookError as error:
                    rows = [(str(error), *(None for _ in headers))]
                if rows:
                    metadata = batch.select(FILE_COLUMNS).take([index] * len(rows))
                    arrays = [
                        pa.array(values, pa.string())
                        for values in zip(*rows, strict=True)
                    ]
                    yield pa.RecordBatch.from_arrays(
                        [*metadata.columns, *arrays], [*FILE_COLUMNS, *output_columns]
                    )

    schema = ", ".join(
        [
            "file_id bigint",
            *(f"{name} string" for name in (*FILE_COLUMNS[1:], *output_columns)),
        ]
    )
    return files_df.mapInArrow(parse_batches, schema)


def read_sheet(
    content: bytes | None, sheet: str, header_row: int, headers: Sequence[str]
) -> list[tuple]:
    """Return the values of the ``headers`` columns as strings, for every row below ``header_row``."""
    if content is None:
        raise UnreadableWorkbookError(NO_CONTENT)
    selected_columns, rows = None, []
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            sheet_path, shared_strings = _find_sheet(archive, sheet)
            for row_number, cells in _iter_sheet_rows(archive, sheet_path):
                if row_number == header_row:
                    header_to_column = {
                        _cell_text(cell, shared_strings): column
                        for column, cell in reversed(cells.items())
                    }
                    if header_to_column.keys() >= set(headers):
                        selected_columns = [
                            header_to_column[header] for header in headers
                        ]
                elif selected_columns is not None:
                    rows.append(
                        tuple(
                            [
                                _cell_text(cells.get(column), shared_strings)
                                for column in selected_columns
                            ]
                        )
                    )
    except _CORRUPT_WORKBOOK_ERRORS as error:
        raise UnreadableWorkbookError(INVALID_WORKBOOK) from error
    if selected_columns is None:
        raise UnreadableWorkbookError(MISSING_HEADER)
    return rows


def _read_relationships(archive: zipfile.ZipFile, part_path: str) -> dict[str, str]:
    """Return the relationship targets of an OOXML part, keyed by both relationship id and type."""
    folder, name = posixpath.split(part_path)
    targets = {}
    for relationship in ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join("/", folder, relationship.attrib["Target"])
        ).lstrip("/")
        targets[relationship.attrib["Id"]] = targets[
            posixpath.basename(relationship.attrib["Type"])
        ] = target
    return targets


def _find_sheet(archive: zipfile.ZipFile, sheet: str) -> tuple[str, list[str]]:
    """Return the sheet's path in the archive and the workbook's shared strings table."""
    workbook_path = _read_relationships(archive, "")["officeDocument"]
    targets = _read_relationships(archive, workbook_path)
    sheet_to_rel_id = {
        entry.get("name"): rel_id
        for entry in ElementTree.fromstring(archive.read(workbook_path)).iterfind(
            "{*}sheets/{*}sheet"
        )
        for attribute, rel_id in entry.items()
        if attribute.endswith("}id")
    }
    if sheet not in sheet_to_rel_id:
        raise UnreadableWorkbookError(MISSING_SHEET)
    shared_strings = []
    if "sharedStrings" in targets:
        shared_strings = [
            _rich_text(item)
            for item in ElementTree.fromstring(archive.read(targets["sharedStrings"]))
        ]
    return targets[sheet_to_rel_id[sheet]], shared_strings


def _iter_sheet_rows(
    archive: zipfile.ZipFile, sheet_path: str
) -> Iterator[tuple[int, dict[str, ElementTree.Element]]]:
    """Yield each row's number and cells by column letter. A row or cell with no reference follows the previous one."""
    row_number = 0
    with archive.open(sheet_path) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.endswith("}row"):
                row_number, column, cells = (
                    int(element.get("r", row_number + 1)),
                    "",
                    {},
                )
                for cell in element:
                    column = cell.get("r", "").rstrip(digits) or _next_column(column)
                    cells[column] = cell
                yield row_number, cells
                element.clear()


def _next_column(letters: str) -> str:
    prefix = letters.rstrip("Z")
    incremented = prefix[:-1] + chr(ord(prefix[-1]) + 1) if prefix else "A"
    return incremented + "A" * (len(letters) - len(prefix))


def _rich_text(item: ElementTree.Element) -> str:
    """Return the text of a plain or rich text string item, excluding phonetic hints."""
    return "".join(
        (child.text or "") if child.tag.endswith("}t") else _rich_text(child)
        for child in item
        if child.tag.endswith(("}t", "}r", "}is"))
    )


def _cell_text(
    cell: ElementTree.Element | None, shared_strings: Sequence[str]
) -> str | None:
    if cell is None:
        return None
    cell_type = cell.get("t", "n")
    if cell_type == "inlineStr":
        return _rich_text(cell)
    value = cell.findtext(cell.tag.removesuffix("c") + "v")
    if not value or cell_type == "e":
        return None
    if cell_type == "s":
        return shared_strings[int(value)]
    if cell_type == "b":
        return "TRUE" if value == "1" else "FALSE"
    if cell_type == "n" and (number := float(value)).is_integer():
        return str(int(number))
    return value
