"""Raw tables: unmodified source values stored as strings, in one Parquet table per feed."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from countyweave.storage import paths

HEALTH_MEASURES = "health_measures"
COUNTY_HPI = "county_hpi"
SERIES_OBSERVATIONS = "series_observations"
SERIES_CATALOG = "series_catalog"
PIT_COUNTS = "pit_counts"
COC_CROSSWALK = "coc_crosswalk"
SOURCE_FILES = "source_files"
SOURCE_ADDRESSES = "source_addresses"
REPORT_REQUESTS = "report_requests"

FEED_TO_TABLE = {
    "health": HEALTH_MEASURES,
    "series": SERIES_OBSERVATIONS,
    "hpi": COUNTY_HPI,
    "pit": PIT_COUNTS,
    "crosswalk": COC_CROSSWALK,
}

STREAM_SCHEMAS = {
    HEALTH_MEASURES: (
        "row_id bigint, data_year string, state_abbr string, location_name string, location_id string, "
        "measure_id string, data_value_type string, data_value string, "
        "released_at timestamp_ntz, landed_at timestamp_ntz"
    ),
    SERIES_OBSERVATIONS: (
        "row_id bigint, series_id string, obs_date string, obs_value string, released_at timestamp_ntz"
    ),
    PIT_COUNTS: (
        "row_id bigint, sheet_year int, coc_number string, coc_name string, count_types string, "
        "overall_homeless string, sheltered_total_homeless string, landed_at timestamp_ntz"
    ),
}


def table_path(input_dir: str, name: str) -> str:
    """Return the path of a raw table, which may be a single file or a directory."""
    return f"{input_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read a raw table, inferring the schema so that a missing column is an error instead of null."""
    return spark.read.parquet(table_path(input_dir, name))


def stream_table(
    spark: SparkSession, input_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a raw table as a streaming file source."""
    if not paths.exists(spark, table_path(input_dir, name)):
        raise FileNotFoundError(f"No raw table at {table_path(input_dir, name)}")
    reader = spark.readStream.schema(STREAM_SCHEMAS[name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source rejects the path of a single file, but accepts a glob that matches only that path.
    return reader.parquet(table_path(input_dir, f"{{{name}}}"))


def landed_before(cutoff: datetime) -> Column:
    """Return a predicate for rows that landed before ``cutoff``, a naive UTC timestamp like ``landed_at``."""
    return expr(f"landed_at < TIMESTAMP_NTZ '{cutoff.isoformat()}'")
