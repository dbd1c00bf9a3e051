"""Upserts that read and compact only the affected partitions."""

import math
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import approx_count_distinct, col, count, lit, pmod, xxhash64

from countyweave.operators.frames import create_literal_df
from countyweave.operators.skew import get_shuffle_partitions
from countyweave.storage import paths
from countyweave.storage.keyed import CHANGES, SNAPSHOT, KeyedTable

# Partitions per year. This is part of the on-disk layout.
NUM_BUCKETS = 8
# A partial snapshot containing only the partitions that changed since the previous snapshot or patch.
PATCH = "patch"
# Columns added by gather() that identify a row's target partition and writer task.
PLACEMENT_COLUMNS = ("part", "_task")
# Each task writes one file per year, so to avoid small files a bucket is not split across tasks for fewer rows.
MIN_TASK_ROWS = 100_000
# Maximum fraction of a task's rows that may be duplicate keys, which use memory until they are merged.
MAX_DUPLICATE_RATIO = 0.25


class PartitionedTable(KeyedTable):
    """A keyed table whose snapshots are partitioned by ``year`` and by a hash of the first key column.

    The key must determine the year. A partition's directory may be expired once a later version has that partition.
    """

    def read_near(self, df: DataFrame, before: int | None = None) -> DataFrame:
        """Read the table like ``read``, pruned to the partitions that the rows of ``df`` belong to."""
        return self._merged_parts(self._live_versions(before), self._parts_of(df))

    def plan_tasks(self, df: DataFrame) -> tuple[int, Column | None]:
        """Return the task count for ``gather`` and a predicate for the rows to pre-aggregate, if any.

        One job counts rows and distinct keys in one bucket per shuffle partition. Hot keys show up as duplicates.
        Pre-aggregating skewed buckets costs another scan, so it is skipped below ``MIN_TASK_ROWS`` duplicates.
        """
        shuffle_partitions = get_shuffle_partitions(df)
        bucket = self._bucket(shuffle_partitions)
        counts = (
            df.groupBy(bucket)
            .agg(count("*"), approx_count_distinct(xxhash64(*self.key)))
            .collect()
        )
        target_tasks = min(
            shuffle_partitions,
            1 + sum(num_rows for _, num_rows, _ in counts) // MIN_TASK_ROWS,
        )
        duplicate_counts = {
            bucket_id: num_rows - num_keys
            for bucket_id, num_rows, num_keys in counts
            if num_rows - num_keys > MAX_DUPLICATE_RATIO * num_rows
        }
        is_skewed = (
            bucket.isin(list(duplicate_counts))
            if sum(duplicate_counts.values()) >= MIN_TASK_ROWS
            else None
        )
        return NUM_BUCKETS * math.ceil(target_tasks / NUM_BUCKETS), is_skewed

    def gather(self, df: DataFrame, num_tasks: int) -> DataFrame:
        """Add ``PLACEMENT_COLUMNS`` and repartition so that each writer task gets a slice of one bucket.

        Grouping by those columns and the key then produces a snapshot without another shuffle.
        """
        assigned_df = df.withColumns(
            {"part": self._part, "_task": self._bucket(num_tasks).cast("int")}
        )
        return assigned_df.repartitionById(num_tasks, "_task")

    def _bucket(self, num_buckets: int) -> Column:
        return pmod(xxhash64(self.key[0]), lit(num_buckets))

    @property
    def _part(self) -> Column:
        return col("year") * NUM_BUCKETS + self._bucket(NUM_BUCKETS)

    def _parts_of(self, df: DataFrame) -> list[int]:
        return [
            partition for (partition,) in df.select(self._part).distinct().collect()
        ]

    def _merged_parts(
        self, versions: list[tuple[int, str]], partitions: list[int]
    ) -> DataFrame:
        snapshot_df = self._snapshot(*versions[0], partitions) if versions else None
        return self._merged(versions, snapshot_df).filter(self._part.isin(partitions))

    def _compact(self, versions: list[tuple[int, str]]) -> None:
        version = versions[-1][0]
        if not paths.is_complete(self.spark, self._folder(version, PATCH)):
            changes_df = self.spark.read.schema(self.schema).parquet(
                *(folder for _, folder in versions[1:])
            )
            self._write(
                self._merged_parts(versions, self._parts_of(changes_df)), version, PATCH
            )

    def _write(self, df: DataFrame, version: int, kind: str) -> str:
        if kind == CHANGES:
            return super()._write(df, version, kind)
        folder = self._folder(version, kind)
        if not set(PLACEMENT_COLUMNS) <= set(df.columns):
            df = df.select(*self.schema.names, self._part.alias("part")).hint(
                "rebalance", "part"
            )
        output_df = df.select(*self.schema.names, "part")
        output_df.write.options(**paths.SUCCESS_MARKER_OPTIONS).parquet(
            folder, mode="overwrite", partitionBy="part"
        )
        return folder

    def _snapshot(
        self, version: int, folder: str, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Read each requested partition from the latest patch or snapshot that contains it."""
        latest_paths, versions = {}, [(version, folder)]
        while versions:
            version, folder = versions[0]
            for name in paths.list_names(self.spark, folder):
                if name.startswith("part="):
                    latest_paths.setdefault(
                        int(name.removeprefix("part=")), f"{folder}/{name}"
                    )
            found_all = folder.endswith(SNAPSHOT) or (
                partitions is not None and latest_paths.keys() >= set(partitions)
            )
            versions = [] if found_all else self._live_versions(before=version)
        selected_paths = [
            path
            for partition, path in latest_paths.items()
            if partitions is None or partition in partitions
        ]
        if not selected_paths:
            return create_literal_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*selected_paths)
