"""Read downloaded files as rows of ``file_id``, ``file_name``, ``file_label`` and ``file_bytes``.

The parsers in this package turn such rows into one row per record, with a null ``reason``, and one
row per unreadable file, with the failure reason and null data columns.
"""

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from countyweave.operators.frames import create_literal_df
from countyweave.operators.skew import repartition_evenly, with_group_totals
from countyweave.sources import raw
from countyweave.storage import paths
from countyweave.storage.scratch import materialize

FILE_COLUMNS = ["file_id", "file_name", "file_label"]

NO_CONTENT = "no_content"
UNDECODABLE = "undecodable"
MISSING_HEADER = "missing_header"

# Non-data files: Spark success markers, Hadoop checksums and incomplete downloads.
IGNORED_FILE_PATTERN = re.compile(r"_SUCCESS|\..*\.crc|\.draft.*|.*\._COPYING_")


class FeedFiles(NamedTuple):
    """A feed's files: ``loaded`` includes their bytes, and ``large`` lists any oversized files by ``address``."""

    loaded: DataFrame
    large: DataFrame | None = None


class ParseResult(NamedTuple):
    """The parsed records and unreadable files of a feed."""

    records: DataFrame
    unreadable: DataFrame


def list_available_feeds(spark: SparkSession, input_dir: str) -> list[str]:
    """Return the feeds that have a subdirectory, or all feeds if a ``source_files`` table exists."""
    has_source_table = paths.exists(spark, raw.table_path(input_dir, raw.SOURCE_FILES))
    return [
        feed
        for feed in raw.FEED_TO_TABLE
        if has_source_table or paths.exists(spark, f"{input_dir}/{feed}")
    ]


def read_feed(
    spark: SparkSession, input_dir: str, feed: str, largest: int | None = None
) -> FeedFiles:
    """Read the files of one feed.

    ``input_dir`` contains a ``source_files`` table, one subdirectory per feed, or just the feed's files.
    """
    input_dir = input_dir.rstrip("/")
    if paths.exists(spark, raw.table_path(input_dir, raw.SOURCE_FILES)):
        source_df = raw.read_table(spark, input_dir, raw.SOURCE_FILES)
        # A feed's files may be clustered in a few row groups, and parsing a file costs far more than shuffling it.
        return FeedFiles(
            repartition_evenly(
                source_df.filter(col("feed") == feed).select(
                    *FILE_COLUMNS, "file_bytes"
                ),
                "file_id",
            )
        )
    return read_folder(
        spark,
        f"{input_dir}/{feed}" if list_available_feeds(spark, input_dir) else input_dir,
        largest,
    )


def read_folder(
    spark: SparkSession, folder: str, largest: int | None = None
) -> FeedFiles:
    """Read a directory recursively. Files over ``largest`` bytes are listed but not loaded.

    Spark's reader skips empty files and names that start with a dot or an underscore, so a directory
    listing is anti-joined against its output and the skipped files are read directly by URI.

    A file's label (its series id or sheet year) is its subdirectory name, or else its own name
    without the extension, percent-decoded. Its id is a hash of its path relative to ``folder``.
    """
    depth = len(
        [segment for segment in paths.qualify_path(spark, folder).split("/") if segment]
    )

    def select_file_columns(df: DataFrame, *extra_exprs: str) -> DataFrame:
        parts_expr = f"slice(array_remove(split(path, '/'), ''), {depth + 1}, length(path)) AS parts"
        label_expr = (
            r"if(size(parts) > 1, parts[0], regexp_replace(parts[0], r'\.[^.]*\z', ''))"
        )
        return df.selectExpr("*", parts_expr).selectExpr(
            "xxhash64(parts) AS file_id",
            "array_join(parts, '/') AS file_name",
            f"coalesce(try_url_decode(replace({label_expr}, '+', '%2B')), {label_expr}) AS file_label",
            *extra_exprs,
        )

    listing = [
        (unquote(uri), uri, length)
        for uri, length in paths.list_files(spark, folder)
        if not IGNORED_FILE_PATTERN.fullmatch(uri.rpartition("/")[2])
    ]
    listing_df = select_file_columns(
        create_literal_df(spark, listing, "path string, address string, length bigint"),
        "address",
        "length",
    )
    within_limit = lit(True) if largest is None else col("length") <= largest
    binary_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(folder)
        .filter(within_limit)
    )
    loaded_df = select_file_columns(
        binary_df.filter("length > 0"), "content AS file_bytes"
    )
    skipped_df = listing_df.filter(within_limit).join(
        loaded_df.select("file_name"), "file_name", "left_anti"
    )
    ranges_df = repartition_evenly(skipped_df, "file_id").selectExpr(
        "*", "X'' AS lead", "0L AS start", "length AS end"
    )
    has_large_files = largest is not None and any(
        length > largest for *_, length in listing
    )
    return FeedFiles(
        loaded_df.unionByName(read_ranges(ranges_df)),
        listing_df.filter(~within_limit) if has_large_files else None,
    )


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for reading inside a task."""
    file_system, path = FileSystem.from_uri(uri)
    return file_system.open_input_file(path)


def read_ranges(ranges_df: DataFrame) -> DataFrame:
    """Read bytes ``start`` to ``end`` of each row's ``address`` into ``file_bytes``, prefixed with its ``lead``."""

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, byte_range in enumerate(batch.to_pylist()):
                content = byte_range["lead"]
                if byte_range["end"] > byte_range["start"]:
                    with open_file(byte_range["address"]) as stream:
                        content += stream.read_at(
                            byte_range["end"] - byte_range["start"], byte_range["start"]
                        )
                yield batch.select(FILE_COLUMNS).slice(index, 1).append_column(
                    "file_bytes", pa.array([content])
                )

    return ranges_df.mapInArrow(
        read_batches,
        "file_id bigint, file_name string, file_label string, file_bytes binary",
    )


def strip_byte_order_mark(files_df: DataFrame) -> DataFrame:
    """Strip a leading UTF-8 byte order mark (BOM) from ``file_bytes``."""
    content = expr(
        "if(substr(file_bytes, 1, 3) = X'EFBBBF', substr(file_bytes, 4), file_bytes)"
    )
    return files_df.withColumn("file_bytes", content)


def split_parser_output(parsed_df: DataFrame) -> ParseResult:
    """Split materialized parser output into records and unreadable files."""
    return ParseResult(
        records=parsed_df.filter("reason IS NULL").drop("reason"),
        unreadable=parsed_df.filter("reason IS NOT NULL").select(
            *FILE_COLUMNS, "reason"
        ),
    )


def build_file_inventory(feed_files: FeedFiles, parsed_df: DataFrame) -> DataFrame:
    """Return each file's size, record count, failure ``reason`` and, for duplicates, the original in ``copy_of``.

    Among files with identical content, the one with the smallest id is treated as the original.
    """
    digests_df = feed_files.loaded.selectExpr(
        "file_id",
        "file_name",
        "bigint(octet_length(file_bytes)) AS byte_count",
        "sha2(file_bytes, 256) AS digest",
    )
    if feed_files.large is not None:
        digests_df = digests_df.union(
            repartition_evenly(feed_files.large, "file_id").mapInArrow(
                _compute_streamed_digests, digests_df.schema
            )
        )
    with_original_df = with_group_totals(
        materialize(digests_df, "digests"), ["digest"], expr("min(file_id) AS original")
    )
    parse_stats_df = parsed_df.groupBy("file_id").agg(
        expr("count_if(reason IS NULL) AS record_count"), expr("max(reason) AS reason")
    )
    return with_original_df.join(parse_stats_df, "file_id", "left").selectExpr(
        "file_id",
        "file_name",
        "byte_count",
        "coalesce(record_count, 0) AS record_count",
        "reason",
        "nullif(original, file_id) AS copy_of",
    )


def _compute_streamed_digests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for file in (file for batch in batches for file in batch.to_pylist()):
        with open_file(file["address"]) as stream:
            metadata = {
                "byte_count": file["length"],
                "digest": hashlib.file_digest(stream, "sha256").hexdigest(),
            }
        yield pa.RecordBatch.from_pylist(
            [{"file_id": file["file_id"], "file_name": file["file_name"], **metadata}]
        )
