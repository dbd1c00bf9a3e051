"""File formats and header-to-raw-column mappings for the five source feeds."""

from pyspark.sql import DataFrame, SparkSession

from countyweave.functions.parsing import parse_date, parse_number, parse_year
from countyweave.sources.delimited import UTF_8, WINDOWS_1252, parse_csv
from countyweave.sources.files import FeedFiles, read_feed
from countyweave.sources.large_files import parse_large_csv
from countyweave.sources.payloads import parse_series
from countyweave.sources.workbooks import parse_workbooks

# Source headers as published, plus the sheet name and header row of the HPI workbook.
HEALTH_HEADERS = {
    "Year": "data_year",
    "StateAbbr": "state_abbr",
    "LocationName": "location_name",
    "LocationID": "location_id",
    "MeasureId": "measure_id",
    "Data_Value_Type": "data_value_type",
    "Data_Value": "data_value",
}
PIT_HEADERS = {
    "CoC Number": "coc_number",
    "CoC Name": "coc_name",
    "Count Types": "count_types",
    "Overall Homeless": "overall_homeless",
    "Sheltered Total Homeless": "sheltered_total_homeless",
}
CROSSWALK_HEADERS = {
    name: name for name in ("coc_number", "county_fips", "pct_cnty_pop_coc")
}
HPI_HEADERS = {"FIPS code": "fips_code", "Year": "hpi_year", "HPI": "hpi"}
HPI_SHEET = "county"
HPI_HEADER_ROW = 6

CSV_FEEDS = {
    "health": (HEALTH_HEADERS, UTF_8),
    "pit": (PIT_HEADERS, WINDOWS_1252),
    "crosswalk": (CROSSWALK_HEADERS, WINDOWS_1252),
}
# CSV files larger than this are parsed in chunks of about this size.
PART_BYTES = 8 * 2**20


def open_feed(spark: SparkSession, input_dir: str, feed: str) -> FeedFiles:
    """Read a feed's files, deferring large ones if their format is splittable."""
    return read_feed(spark, input_dir, feed, PART_BYTES if feed in CSV_FEEDS else None)


def parse_feed(feed: str, feed_files: FeedFiles) -> DataFrame:
    """Parse a feed's files into its raw table schema, so that the same staging rules apply."""
    if feed == "series":
        return parse_series(feed_files.loaded)
    if feed == "hpi":
        return parse_workbooks(
            feed_files.loaded, HPI_SHEET, HPI_HEADER_ROW, HPI_HEADERS
        )
    df = parse_csv(feed_files.loaded, *CSV_FEEDS[feed])
    if feed_files.large is not None:
        df = df.unionByName(
            parse_large_csv(feed_files.large, *CSV_FEEDS[feed], PART_BYTES)
        )
    return (
        df.withColumn("sheet_year", parse_year("file_label")) if feed == "pit" else df
    )


def parse_typed_observations(records: DataFrame) -> DataFrame:
    """Parse the date and value of every series observation. Unparseable fields become null."""
    return records.select(
        "file_id",
        "position",
        "series_id",
        parse_date("obs_date").alias("obs_date"),
        parse_number("obs_value").alias("value"),
    )
