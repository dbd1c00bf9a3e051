"""Parse CSV files that are too large for a single task.

Quoted line breaks make it impossible to find record boundaries from an arbitrary offset. Fixed byte ranges are
therefore scanned in parallel, once per possible initial parser state, and the results are chained from the
start of the file. The splits between the actual record boundaries are then read and parsed in parallel.
"""

import codecs
import csv
import io
import re
from collections.abc import Collection, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_list,
    explode,
    expr,
    sort_array,
    struct,
    xxhash64,
)

from countyweave.operators.frames import union_by_name
from countyweave.operators.skew import repartition_evenly
from countyweave.sources.delimited import UNCLOSED_QUOTE, parse_csv
from countyweave.sources.files import (
    FILE_COLUMNS,
    MISSING_HEADER,
    UNDECODABLE,
    open_file,
    read_ranges,
)
from countyweave.storage.scratch import materialize

MAX_HEADER_BYTES = 2**17

# Matches unquoted text, closed quoted strings at the start of a field, and literal quotes elsewhere.
_RECORD_BODY_PATTERN = (
    rb'(?:[^"\r\n]++|(?<![^,\r\n])"(?:[^"]++|"")*+"|(?<=[^,\r\n])")*+'
)
_RECORD_PATTERN = re.compile(_RECORD_BODY_PATTERN)
_TERMINATED_RECORDS_PATTERN = re.compile(rb"(?:" + _RECORD_BODY_PATTERN + rb"[\r\n])*+")
_UTF8_CONTINUATION_PATTERN = re.compile(rb"[\x80-\xbf]{0,3}")
# One prefix per parser state: start of a field, in an unquoted field, in a quoted field, after a closing quote.
_PARSER_STATE_PREFIXES = (b"", b"x", b'"', b'"x"')
_SCAN_SCHEMA = "file_id bigint, start bigint, end bigint, decodes boolean, cuts array<bigint>, closings array<bigint>"


class UnreadableFileError(Exception):
    """Raised when a file cannot be parsed. The message is the reason code."""


def parse_large_csv(
    listing_df: DataFrame, columns: Mapping[str, str], encoding: str, split_bytes: int
) -> DataFrame:
    """Parse the file at each ``address`` like ``parse_csv``, in splits so that no task loads a whole file."""

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for byte_range in (row for batch in batches for row in batch.to_pylist()):
            with open_file(byte_range["address"]) as stream:
                summary = scan_range(stream, byte_range["start"], encoding, split_bytes)
            yield pa.RecordBatch.from_pylist(
                [{"file_id": byte_range["file_id"], **summary}]
            )

    def plan_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, uri in enumerate(batch["address"].to_pylist()):
                try:
                    with open_file(uri) as stream:
                        scans = batch["scans"][index].as_py()
                        reason, (header, offsets) = None, find_split_offsets(
                            stream, columns, encoding, split_bytes, scans
                        )
                except UnreadableFileError as error:
                    reason, header, offsets = str(error), b"", [0, 0]
                metadata = {
                    name: batch[name][index : index + 1] for name in metadata_columns
                }
                metadata |= {
                    "reason": pa.array([reason], pa.string()),
                    "lead": [header],
                }
                yield from (
                    pa.record_batch(metadata | {"start": [start], "end": [end]})
                    for start, end in pairwise(offsets)
                )

    metadata_columns = [*FILE_COLUMNS, "address"]
    start_offsets = explode(
        expr(f"sequence(0L, greatest(length - 1, 0), {split_bytes}L)")
    ).alias("start")
    ranges_df = listing_df.select("file_id", "address", start_offsets).withColumn(
        "part", xxhash64("file_id", "start")
    )
    scans_df = repartition_evenly(ranges_df, "part").mapInArrow(
        scan_batches, _SCAN_SCHEMA
    )
    summaries_df = scans_df.groupBy("file_id").agg(
        sort_array(collect_list(struct("*"))).alias("scans")
    )
    files_df = repartition_evenly(
        listing_df.select(metadata_columns).join(summaries_df, "file_id"), "file_id"
    )
    schema = f"{listing_df.select(metadata_columns).schema.toDDL()}, reason string, lead binary, start bigint, end bigint"
    splits_df = materialize(files_df.mapInArrow(plan_splits, schema), "file-parts")
    readable_df = splits_df.filter("reason IS NULL").withColumn(
        "part", xxhash64("file_id", "start")
    )
    records_df = parse_csv(
        read_ranges(repartition_evenly(readable_df, "part")), columns, encoding
    )
    return union_by_name(
        [
            records_df,
            splits_df.filter("reason IS NOT NULL").select(*FILE_COLUMNS, "reason"),
        ]
    )


def scan_range(stream: BinaryIO, start: int, encoding: str, split_bytes: int) -> dict:
    """Scan ``split_bytes`` bytes from ``start`` for each initial parser state, and check whether they decode.

    Per initial state, ``cuts`` holds the offset after the last complete record (or 0) and ``closings`` the final state.
    """
    stream.seek(0)
    bom_length = (
        len(codecs.BOM_UTF8)
        if stream.read(len(codecs.BOM_UTF8)) == codecs.BOM_UTF8
        else 0
    )
    block_start = max(start, bom_length)
    size = max(start + split_bytes - block_start, 0)
    stream.seek(block_start)
    content = stream.read(size + 3)
    block = content[:size]
    split_offsets = []
    end_states = []
    for state_prefix in _PARSER_STATE_PREFIXES:
        text = state_prefix + block
        remainder = text[_TERMINATED_RECORDS_PATTERN.match(text).end() :]
        split_offsets.append(
            block_start + len(block) - len(remainder)
            if len(remainder) < len(block)
            else 0
        )
        end_states.append(_PARSER_STATE_PREFIXES.index(_to_state_prefix(remainder)))
    # A multi-byte character that spans two ranges belongs to the range in which it starts.
    decode_start = (
        _UTF8_CONTINUATION_PATTERN.match(content).end()
        if block_start > bom_length
        else 0
    )
    try:
        content[
            decode_start : _UTF8_CONTINUATION_PATTERN.match(content, len(block)).end()
        ].decode(encoding)
        is_decodable = True
    except UnicodeDecodeError:
        is_decodable = False
    return {
        "start": start,
        "end": block_start + len(block),
        "decodes": is_decodable,
        "cuts": split_offsets,
        "closings": end_states,
    }


def find_split_offsets(
    stream: BinaryIO,
    required_headers: Collection[str],
    encoding: str,
    split_bytes: int,
    scans: Iterable[dict] | None = None,
) -> tuple[bytes, list[int]]:
    """Return a file's header line and record-aligned split offsets about ``split_bytes`` apart.

    If ``scans`` is given, it must cover all ranges in order, and only the start of the file is read.
    """
    head = stream.read(MAX_HEADER_BYTES)
    lines = head.removeprefix(codecs.BOM_UTF8).lstrip(b"\r\n")
    header = _RECORD_PATTERN.match(lines)[0]
    position = len(head) - len(lines)
    if scans is None:
        start_offsets = range(0, stream.seek(0, io.SEEK_END), split_bytes)
        scans = (
            scan_range(stream, start, encoding, split_bytes) for start in start_offsets
        )
    offsets, state = [position + len(header)], 0
    for scan in scans:
        if not scan["decodes"]:
            raise UnreadableFileError(UNDECODABLE)
        if scan["cuts"][state] > offsets[-1]:
            offsets.append(scan["cuts"][state])
        position = scan["end"]
        state = scan["closings"][state]
    if _PARSER_STATE_PREFIXES[state] == b'"':
        raise UnreadableFileError(UNCLOSED_QUOTE)
    if not set(required_headers) <= set(
        next(csv.reader([header.decode(encoding, "replace")]))
    ):
        raise UnreadableFileError(MISSING_HEADER)
    return header + b"\n", [*offsets, position]


def _to_state_prefix(partial_record: bytes) -> bytes:
    """Return the prefix that leaves the parser in the same state as ``partial_record``."""
    if not _RECORD_PATTERN.fullmatch(partial_record):
        return b'"'
    if not partial_record.endswith(b'"'):
        return b"" if partial_record[-1:] in b",\r\n" else b"x"
    return b"x" if _RECORD_PATTERN.fullmatch(partial_record + b'"') else b'"x"'
