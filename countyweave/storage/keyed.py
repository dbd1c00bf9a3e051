"""Upserts on plain Parquet."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from countyweave.operators.frames import create_literal_df, union_by_name
from countyweave.operators.ordering import latest_per_key
from countyweave.storage import paths

SNAPSHOT = "snapshot"
CHANGES = "changes"


class KeyedTable:
    """A merge-on-read table with one current row per key, stored as a snapshot plus subsequent changes.

    An upsert writes only the changed rows to a versioned directory, and every ``snapshot_every``
    versions the changes are compacted into a new snapshot. Writes never modify an earlier version
    and readers skip incomplete directories, so an interrupted upsert is safe to retry.
    Directories older than the latest snapshot are no longer read and may be expired.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        snapshot_every: int = 16,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = list(key)
        self.snapshot_every = snapshot_every

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self._live_versions())

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current rows, or the table's state prior to version ``before``."""
        return self._merged(self._live_versions(before))

    def upsert(self, changes_df: DataFrame, version: int | None = None) -> DataFrame:
        """Upsert ``changes_df``, which must be unique by key, and return the changes as stored.

        ``version`` defaults to the next version number.
        """
        prior_versions = self._live_versions(before=version)
        if version is None:
            version = prior_versions[-1][0] + 1 if prior_versions else 0
        new_entry = (
            version,
            self._write(changes_df, version, CHANGES if prior_versions else SNAPSHOT),
        )
        if len(prior_versions) >= self.snapshot_every:
            self._compact([*prior_versions, new_entry])
        return (
            self.spark.read.schema(self.schema)
            .parquet(new_entry[1])
            .select(self.schema.names)
        )

    def restate(self, df: DataFrame) -> None:
        """Write ``df`` as a full snapshot that replaces the contents of the latest version."""
        live_versions = self._live_versions()
        self._write(df, live_versions[-1][0] if live_versions else 0, SNAPSHOT)

    def _folder(self, version: int, kind: str) -> str:
        return f"{self.path}/{version:010d}-{kind}"

    def _write(self, df: DataFrame, version: int, kind: str) -> str:
        folder = self._folder(version, kind)
        df.select(self.schema.names).write.options(
            **paths.SUCCESS_MARKER_OPTIONS
        ).parquet(folder, mode="overwrite")
        return folder

    def _compact(self, versions: list[tuple[int, str]]) -> None:
        if not paths.is_complete(self.spark, self._folder(versions[-1][0], SNAPSHOT)):
            self._write(self._merged(versions), versions[-1][0], SNAPSHOT)

    def _snapshot(self, version: int, folder: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(folder)

    def _merged(
        self, versions: list[tuple[int, str]], snapshot_df: DataFrame | None = None
    ) -> DataFrame:
        """Merge later changes into a snapshot. Small change sets are broadcast, so the snapshot is not shuffled."""
        if not versions:
            return create_literal_df(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema)
        snapshot_df = (
            self._snapshot(*versions[0]) if snapshot_df is None else snapshot_df
        )
        if len(versions) == 1:
            return snapshot_df
        changes_df = union_by_name(
            reader.parquet(folder).withColumn("_version", lit(version))
            for version, folder in versions[1:]
        )
        latest_df = (
            latest_per_key(changes_df, self.key, ["_version"])
            if len(versions) > 2
            else changes_df
        )
        join_conditions = [expr(f"kept.{name} <=> changed.{name}") for name in self.key]
        unchanged_df = snapshot_df.alias("kept").join(
            changes_df.alias("changed"), join_conditions, "left_anti"
        )
        return unchanged_df.unionByName(latest_df.drop("_version"))

    def _live_versions(self, before: int | None = None) -> list[tuple[int, str]]:
        """Return ``(version, folder)`` for the latest committed snapshot and the committed changes after it."""
        versions = []
        for name in reversed(paths.list_names(self.spark, self.path)):
            version, _, kind = name.partition("-")
            folder = f"{self.path}/{name}"
            if not version.isdigit() or (before is not None and int(version) >= before):
                continue
            if paths.is_complete(self.spark, folder):
                versions.append((int(version), folder))
                if kind != CHANGES:
                    break
        return versions[::-1]
