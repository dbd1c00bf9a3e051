"""Parse CSV files, resolving columns by each file's own header.

Spark's CSV reader applies one header to all files by position, cannot decode Windows-1252 and doesn't
detect truncated files. These column expressions avoid all three problems while still running in the JVM.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    expr,
    get,
    isnull,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    translate,
    try_element_at,
    try_validate_utf8,
    when,
)

from countyweave.sources.files import (
    FILE_COLUMNS,
    MISSING_HEADER,
    NO_CONTENT,
    UNDECODABLE,
    strip_byte_order_mark,
)

UTF_8 = "utf-8"
WINDOWS_1252 = "windows-1252"
UNCLOSED_QUOTE = "ends_inside_quotes"

# Field values that are parsed as null.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "NaN")

# A field is quoted only if it starts with a quote. Possessive quantifiers keep matching linear.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!"))[^,\r\n]*+'
_QUOTED_FIELD_PATTERN = r'(?s)"((?:[^"]++|"")*+)"(.*)'
_COMPLETE_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
# Unquoted text, quoted fields and stray quotes up to a line break. An unclosed quote consumes the rest of the file.
_RECORD_PATTERN = r'(?:[^"\r\n]++|(?<![^,\r\n])"(?:[^"]++|"")*+"?|")++'

# Windows-1252 matches Latin-1 except for bytes 0x80 to 0x9F, five of which are undefined.
_LATIN1_TO_CP1252 = {
    chr(code): bytes([code]).decode(WINDOWS_1252, "ignore")
    for code in range(0x80, 0xA0)
}
_REMAPPED_CHARS = "".join(
    latin1 for latin1, cp1252 in _LATIN1_TO_CP1252.items() if cp1252
)
_UNDEFINED_CHARS = "".join(
    latin1 for latin1, cp1252 in _LATIN1_TO_CP1252.items() if not cp1252
)


def decode(column: str, encoding: str) -> Column:
    """Decode a binary column to a string, or null if the bytes aren't valid in the encoding."""
    if encoding == UTF_8:
        return try_validate_utf8(col(column).cast("string"))
    if encoding == WINDOWS_1252:
        latin1 = F.decode(column, "ISO-8859-1")
        return when(
            ~latin1.rlike(f"[{_UNDEFINED_CHARS}]"),
            translate(latin1, _REMAPPED_CHARS, "".join(_LATIN1_TO_CP1252.values())),
        )
    raise ValueError(f"Unsupported encoding: {encoding}")


def _split_fields(record: Column) -> Column:
    """Split a record into fields, preserving quotes. Most records have none and use a much cheaper plain split."""
    matched = regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD_PATTERN}),"))
    return when(record.contains('"'), matched).otherwise(split(record, ","))


def _unquote_field(cell: Column) -> Column:
    quoted, suffix = (
        regexp_extract(cell, _QUOTED_FIELD_PATTERN, group) for group in (1, 2)
    )
    return when(
        cell.startswith('"'), concat(replace(quoted, lit('""'), lit('"')), suffix)
    ).otherwise(cell)


def _parse_field(position: Column) -> Column:
    cell = try_element_at("cells", position)
    return when(
        ~cell.isin(*NULL_TOKENS, *(f'"{token}"' for token in NULL_TOKENS)),
        _unquote_field(cell),
    )


def parse_csv(
    files: DataFrame, columns: Mapping[str, str], encoding: str = UTF_8
) -> DataFrame:
    """Parse CSV files into string columns. ``columns`` maps each required header to its output column name.

    Blank lines, unmapped columns and extra fields are ignored, and missing fields are null. Quoted fields
    may contain commas, doubled quotes and line breaks.
    """
    decoded = strip_byte_order_mark(files).withColumn(
        "text", decode("file_bytes", encoding)
    )
    reason = (
        when(isnull("file_bytes"), NO_CONTENT)
        .when(isnull("records"), UNDECODABLE)
        .when(
            ~expr("try_element_at(records, -1)").rlike(_COMPLETE_RECORD_PATTERN),
            UNCLOSED_QUOTE,
        )
        .when(expr("coalesce(array_min(positions), 0) = 0"), MISSING_HEADER)
    )
    parsed_files = (
        decoded.withColumn(
            "records", regexp_extract_all("text", lit(_RECORD_PATTERN), 0)
        )
        .withColumn(
            "header", transform(_split_fields(get("records", 0)), _unquote_field)
        )
        .withColumn(
            "positions",
            array(
                *(array_position("header", header).cast("int") for header in columns)
            ),
        )
        .withColumn("reason", reason)
    )
    record_expr = "explode_outer(if(reason IS NULL, slice(records, 2, size(records)), NULL)) AS record"
    # Use a single transform: an expression per column would generate more code than the JVM compiles.
    values = when(isnull("reason"), transform("positions", _parse_field))
    return (
        parsed_files.selectExpr(*FILE_COLUMNS, "reason", "positions", record_expr)
        .filter("reason IS NOT NULL OR record IS NOT NULL")
        .withColumn("cells", _split_fields(col("record")))
        .withColumn("picked", values)
        .selectExpr(
            *FILE_COLUMNS,
            "reason",
            *(f"picked[{i}] AS {name}" for i, name in enumerate(columns.values())),
        )
    )
