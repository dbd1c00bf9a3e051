"""Test the CSV, JSON and XLSX parsers. All input is synthetic, and much of it is deliberately malformed."""

import csv
import io
import random
from itertools import pairwise, product

import pytest

from countyweave.operators.frames import create_literal_df
from countyweave.sources.delimited import NULL_TOKENS, UTF_8, WINDOWS_1252, parse_csv
from countyweave.sources.files import read_folder
from countyweave.sources.large_files import (
    MAX_HEADER_BYTES,
    UnreadableFileError,
    find_split_offsets,
    parse_large_csv,
    scan_range,
)
from countyweave.sources.payloads import parse_series
from countyweave.sources.workbooks import (
    UnreadableWorkbookError,
    parse_workbooks,
    read_sheet,
)
from tests.support import assert_same_rows, build_sheet_xml, build_workbook

COLUMN_MAPPING = {"a": "first", "b": "second"}


def create_files_df(spark, contents):
    rows = [
        (file_id, f"file{file_id}", "label", content)
        for file_id, content in enumerate(contents)
    ]
    return create_literal_df(
        spark,
        rows,
        "file_id bigint, file_name string, file_label string, file_bytes binary",
    )


def assert_parse_results(parser, spark, cases) -> None:
    """Check parser output for cases that pair file content with the expected records or error reason."""
    parsed_df = parser(create_files_df(spark, [content for content, _ in cases])).drop(
        "file_name", "file_label", "series_id"
    )
    expected = []
    for file_id, (_, outcome) in enumerate(cases):
        error_rows = [(file_id, outcome, *[None] * (len(parsed_df.columns) - 2))]
        expected += (
            error_rows
            if isinstance(outcome, str)
            else [(file_id, None, *record) for record in outcome]
        )
    assert_same_rows(parsed_df, expected)


def test_csv_parser_handles_layout_variants_and_malformed_files(spark):
    cases = [
        (b"a,b\n1,2\n1,2", [("1", "2"), ("1", "2")]),
        (b'\xef\xbb\xbf"b",x,a\r\n\r\n2,y,01\r\n\n', [("01", "2")]),
        (b'\n\na,b\n"1,\r\n""one""",5" pipe\n', [('1,\r\n"one"', '5" pipe')]),
        (b"a,b,a\n1\n1,2,3,4\n", [("1", None), ("1", "2")]),
        (
            b'a,b\nNA,"n/a"\n"",na\n NA,NULL\n',
            [(None, None), (None, "na"), (" NA", None)],
        ),
        ("a,b\nÜ ,\x00🌲\n".encode(), [("Ü ", "\x00🌲")]),
        (b'a,b\n"' + b'long ""\n' * 100_000 + b'",2', [('long "\n' * 100_000, "2")]),
        (b"a,b\n", []),
        (None, "no_content"),
        (b"", "missing_header"),
        (b"a,B\n1,2\n", "missing_header"),
        (b"<html>Service unavailable</html>", "missing_header"),
        (b"a,b\n1,\x92\n", "undecodable"),
        (b'a,b\n1,2\n3,"cut o', "ends_inside_quotes"),
        (b'a,b\n1,"2""\n', "ends_inside_quotes"),
    ]
    assert_parse_results(
        lambda files_df: parse_csv(files_df, COLUMN_MAPPING, UTF_8), spark, cases
    )


def test_windows_1252_decodes_defined_high_bytes_and_rejects_undefined(spark):
    defined_bytes = bytes(
        code for code in range(0x80, 0x100) if code not in b"\x81\x8d\x8f\x90\x9d"
    )
    cases = [
        (
            b"a,b\nO\x92Neil \x96 Coast," + defined_bytes,
            [("O’Neil – Coast", defined_bytes.decode("cp1252"))],
        ),
        (b"a,b\n\x81,2", "undecodable"),
    ]
    assert_parse_results(
        lambda files_df: parse_csv(files_df, COLUMN_MAPPING, WINDOWS_1252), spark, cases
    )


def test_csv_parser_matches_stdlib_on_all_short_inputs(spark):
    cases = []
    for length in range(7):
        for chars in product('x,"\n', repeat=length):
            text = "a,b\n" + "".join(chars)
            *rows, last = csv.reader(io.StringIO(text + "\nend", newline=""))
            records = [
                tuple(cell or None for cell in [*row, ""][:2])
                for row in rows[1:]
                if row
            ]
            cases.append(
                (text.encode(), records if last == ["end"] else "ends_inside_quotes")
            )
    assert_parse_results(
        lambda files_df: parse_csv(files_df, COLUMN_MAPPING), spark, cases
    )


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_csv_round_trip(spark, quoting):
    rng = random.Random(5)
    rows = [
        ["".join(rng.choices('NA é,"\r\n\\', k=rng.randrange(6))) for _ in "ab"]
        for _ in range(3000)
    ]
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows([list(COLUMN_MAPPING), *rows])
    records = [
        tuple(None if cell in NULL_TOKENS else cell for cell in row) for row in rows
    ]
    assert_parse_results(
        lambda files_df: parse_csv(files_df, COLUMN_MAPPING),
        spark,
        [(buffer.getvalue().encode(), records)],
    )


def test_series_parser_handles_valid_and_malformed_payloads(spark):
    elements = b'{"value": 1.5, "date": "d", "y": []}, null, 3, {"value": "."}'
    mixed_payload = (
        b'{"x": {"observations": 1},\n "observations": [' + elements + b"]}\n"
    )
    cases = [
        (
            mixed_payload,
            [(1, "d", "1.5"), (2, None, None), (3, None, None), (4, None, ".")],
        ),
        (b'\xef\xbb\xbf{"observations": [{"value": null}]}', [(1, None, None)]),
        (b'{"observations": []}', []),
        (None, "no_content"),
        (b'{"observations": [{"date": "\xff"}]}', "undecodable"),
        (b"", "invalid_json"),
        (b'{"observations": [{"date": "d"}]', "invalid_json"),
        (b'{"observations": [{"date": "d"}]} {}', "invalid_json"),
        (b'{"observations": [{"date": "d"}]}}', "invalid_json"),
        (b'{"observations": [{"date": "d"}]}, "x": 1', "invalid_json"),
        (rb'{"observations": [" {\"date\": \"d\"}"]}', [(1, None, None)]),
        (b"{'observations': [{}]}", "invalid_json"),
        (b'{"observations": [{"value": NaN}]}', "invalid_json"),
        (b'{"error_code": 429}', "no_observations"),
        (b'{"observations": {"date": "d"}}', "no_observations"),
        (b'[{"observations": [{}]}]', "no_observations"),
    ]
    assert_parse_results(parse_series, spark, cases)


def test_workbook_parser_handles_layout_variants_and_malformed_files(spark):
    shared_strings = []
    table = {
        1: ["a", "b"],
        3: ["x", "b", "a"],
        4: [None, 1001.0, "0100"],
        9: ["y", 1.25],
        10: [None, 1e20, " & "],
    }
    records = [("0100", "1001"), (None, "1.25"), (" & ", "1" + "0" * 20)]
    valid_workbook = build_workbook(
        {
            "notes": build_sheet_xml({3: ["a", "b"], 4: [0, 0]}),
            "data": build_sheet_xml(table),
        }
    )
    cases = [
        (valid_workbook, records),
        (
            build_workbook(
                {"data": build_sheet_xml(table, shared_strings)}, shared_strings
            ),
            records,
        ),
        (build_workbook({"data": build_sheet_xml({3: ["a", "b"]})}), []),
        (None, "no_content"),
        (b"", "invalid_workbook"),
        (valid_workbook[:-40], "invalid_workbook"),
        (
            build_workbook({"data": build_sheet_xml(table) + "<row>"}),
            "invalid_workbook",
        ),
        (build_workbook({"data": build_sheet_xml(table, [])}), "invalid_workbook"),
        (build_workbook({"Data": build_sheet_xml(table)}), "missing_sheet"),
        (
            build_workbook(
                {"data": build_sheet_xml({2: ["a", "b"], 4: ["a", "b"], 5: [1, 2]})}
            ),
            "missing_header",
        ),
    ]
    assert_parse_results(
        lambda files_df: parse_workbooks(files_df, "data", 3, COLUMN_MAPPING),
        spark,
        cases,
    )


def test_read_sheet_handles_missing_cell_references_and_rich_text():
    shared_strings = ["<r><t>a</t></r><r><rPr/><t>b</t></r><rPh><t>hint</t></rPh>"]
    header = '<row><c t="s"><v>0</v></c><c r="AA1" t="str"><f>1</f><v>far</v></c></row>'
    body = '<row><c t="e"><v>#N/A</v></c><c r="Z2"/><c><f>A1</f><v>2.0E3</v></c></row>'
    assert read_sheet(
        build_workbook({"s": header + body}, shared_strings), "s", 1, ["ab", "far"]
    ) == [(None, "2000")]


def test_workbook_with_corrupted_byte_parses_correctly_or_is_rejected():
    valid_workbook = build_workbook({"s": build_sheet_xml({1: ["a"], 2: [1]})})
    for offset, mask in product(range(len(valid_workbook)), (0x01, 0xFF)):
        corrupted_workbook = (
            valid_workbook[:offset]
            + bytes([valid_workbook[offset] ^ mask])
            + valid_workbook[offset + 1 :]
        )
        try:
            assert read_sheet(corrupted_workbook, "s", 1, ["a"]) == [("1",)]
        except UnreadableWorkbookError as error:
            assert str(error) == "invalid_workbook"


def test_read_folder_labels_files_by_subdirectory_or_file_name(spark, tmp_path):
    input_dir = tmp_path / "with space"
    (input_dir / "2023").mkdir(parents=True)
    (input_dir / "2023" / "counts.csv").write_bytes(b"1")
    (input_dir / "SERIES.A 1+.json").write_bytes(b"2")
    (input_dir / ".draft").write_bytes(b"3")
    files_df = read_folder(spark, str(input_dir)).loaded.drop("file_id")
    assert_same_rows(
        files_df,
        [("2023/counts.csv", "2023", b"1"), ("SERIES.A 1+.json", "SERIES.A 1+", b"2")],
    )


def test_splits_align_with_record_boundaries():
    def parse_records(content: bytes) -> list[list[str]]:
        return [
            row for row in csv.reader(io.StringIO(content.decode(), newline="")) if row
        ]

    for length, split_size in product(range(8), (1, 3)):
        for chars in product(b'x,"\n', repeat=length):
            content = b"a,b\n" + bytes(chars)
            if parse_records(content + b"\nend")[-1] != ["end"]:
                with pytest.raises(UnreadableFileError, match="ends_inside_quotes"):
                    find_split_offsets(
                        io.BytesIO(content), COLUMN_MAPPING, UTF_8, split_size
                    )
                continue
            _, offsets = find_split_offsets(
                io.BytesIO(content), COLUMN_MAPPING, UTF_8, split_size
            )
            assert [
                row
                for start, end in pairwise(offsets)
                for row in parse_records(content[start:end])
            ] == parse_records(content)[1:]


def test_split_offsets_use_range_scans_without_reading_entire_file():
    record = '"é\n""𝔴""",5" pipe\n'.encode()
    content = b"a,b\n" + record * 20_000
    scans = [
        scan_range(io.BytesIO(content), start, UTF_8, 1_009)
        for start in range(0, len(content), 1_009)
    ]
    _, offsets = find_split_offsets(
        io.BytesIO(content[:MAX_HEADER_BYTES]), COLUMN_MAPPING, UTF_8, 1_009, scans
    )
    assert len(offsets) > len(scans) and offsets[-1] == len(content)
    assert all((end - len(b"a,b\n")) % len(record) == 0 for end in offsets[1:])


def test_undecodable_bytes_are_detected_regardless_of_split_boundaries():
    # These byte sequences are synthetic examples of invalid UTF-8.
    for invalid_bytes, split_size in product(
        (b"\x80", b"\xc3", "𝔴".encode() + b"\x80", b"\xf0\x9d\x94x"), range(1, 12)
    ):
        with pytest.raises(UnreadableFileError, match="undecodable"):
            find_split_offsets(
                io.BytesIO(b"a,b\n1," + invalid_bytes),
                COLUMN_MAPPING,
                UTF_8,
                split_size,
            )


def test_large_file_is_parsed_across_multiple_partitions(spark, tmp_path):
    rows = [(f'line\r\n"{i}" é', str(i)) for i in range(500)]
    with (tmp_path / "large.csv").open("w", encoding="utf-8-sig", newline="") as file:
        csv.writer(file).writerows([list(COLUMN_MAPPING), *rows])
    source_files = read_folder(spark, str(tmp_path), largest=1_000)
    parsed_df = parse_large_csv(source_files.large, COLUMN_MAPPING, UTF_8, 1_000)
    actual = parsed_df.selectExpr("first", "second", "spark_partition_id()").collect()
    assert_same_rows([row[:2] for row in actual], rows)
    assert len({row[2] for row in actual}) > 2 and source_files.loaded.isEmpty()
