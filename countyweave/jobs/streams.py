"""Streaming jobs: update tables incrementally as new files arrive in the raw tables.

Each stream is checkpointed in its output location, so a run with the same ``output_dir`` resumes where
the previous one stopped, without losing or double-counting rows.
"""

from pyspark.sql import DataFrame, SparkSession

from countyweave.dataset import Dataset
from countyweave.plans import series, staging
from countyweave.settings import DEFAULT_SETTINGS, Settings
from countyweave.sources import raw
from countyweave.storage.store import TableStore
from countyweave.streaming import queries
from countyweave.streaming.runner import AVAILABLE_NOW, TriggerConfig, StreamTarget


def stream_stage_health(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Stage incoming health rows with exactly-once semantics."""
    stream_df = raw.stream_table(
        spark, input_dir, raw.HEALTH_MEASURES, pace.files_per_batch
    )
    target = StreamTarget(TableStore(spark, output_dir), "live_staged_health", pace)
    return target.append_once(
        staging.clean_health(stream_df, settings.value_type, carry=["row_id"]), "row_id"
    )


def stream_fact_health(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Update health values per county and year as estimates and corrections arrive."""
    stream_df = raw.stream_table(
        spark, input_dir, raw.HEALTH_MEASURES, pace.files_per_batch
    )
    target = StreamTarget(TableStore(spark, output_dir), "live_county_health", pace)
    return queries.maintain_health_means(
        staging.clean_health(stream_df, settings.value_type), target
    )


def stream_annual_means(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Update the annual means of all series, using the latest revision of each observation."""
    stream_df = raw.stream_table(
        spark, input_dir, raw.SERIES_OBSERVATIONS, pace.files_per_batch
    )
    rules = staging.observation_rules(settings.start_date)
    target = StreamTarget(TableStore(spark, output_dir), "live_annual_means", pace)
    return queries.AnnualMeans(
        staging.clean_observations(stream_df, rules, series.REVISION_ORDER), target
    ).maintain()


def stream_county_allocation(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Update county homelessness estimates as new and revised counts arrive."""
    bridge = Dataset(spark, input_dir, settings).geography.bridge.accepted
    stream_df = raw.stream_table(spark, input_dir, raw.PIT_COUNTS, pace.files_per_batch)
    pit_counts = staging.clean_homelessness(stream_df, carry=queries.ARRIVAL_ORDER)
    target = StreamTarget(
        TableStore(spark, output_dir), "live_county_homelessness", pace
    )
    return queries.maintain_county_estimates(pit_counts, bridge, target)


def stream_arrival_monitor(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    late_after_days: int = 7,
) -> DataFrame:
    """Monitor the health feed for weekly volume, invalid values and late-arriving rows."""
    stream_df = raw.stream_table(
        spark, input_dir, raw.HEALTH_MEASURES, pace.files_per_batch
    )
    target = StreamTarget(TableStore(spark, output_dir), "live_health_arrivals", pace)
    return queries.maintain_arrival_metrics(stream_df, target, late_after_days)
