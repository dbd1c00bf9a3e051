"""Run streaming queries that write to a table store, with checkpoints stored alongside the tables."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from countyweave.operators.frames import create_literal_df, lookup_by_key
from countyweave.session import defaults
from countyweave.storage import paths
from countyweave.storage.keyed import KeyedTable
from countyweave.storage.partitioned import PartitionedTable
from countyweave.storage.store import TableStore

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
# Rows can arrive arbitrarily late, so state is never evicted and must be kept off the JVM heap.
# Tracking the number of state rows would cost a lookup on every write.
ROCKSDB_STATE_CONFIG = {
    STATE_STORE_SETTING: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings for a streaming query.

    Attributes:
        files_per_batch: Maximum number of files per micro-batch. Defaults to all available files.
        interval: Processing-time trigger interval, such as '1 minute'. If unset, the stream
            processes all available data and stops; the next run resumes from the checkpoint.
    """

    files_per_batch: int | None = None
    interval: str | None = None


AVAILABLE_NOW = TriggerConfig()


class StreamTarget:
    """A sink table maintained by a single stream."""

    def __init__(
        self,
        store: TableStore,
        name: str,
        trigger_config: TriggerConfig = AVAILABLE_NOW,
    ):
        self.store = store
        self.name = name
        self.pace = trigger_config

    def append_once(self, stream: DataFrame, id_column: str) -> DataFrame:
        """Append deduplicated rows and return the table. Rows with the same id are assumed to be identical.

        Each micro-batch writes its own partition, which a restart may overwrite. Rows are deduplicated
        against the table itself: streaming ``dropDuplicates`` would store every id again in the state
        store, and would shuffle all duplicates of a row to one task.
        """
        spark = self.store.spark
        table_path = self.store.path(self.name)

        def read_target() -> DataFrame:
            return spark.read.schema(stream.schema).parquet(table_path)

        def append_batch(batch_df: DataFrame, batch_id: int) -> None:
            new_rows = batch_df.distinct()
            if batch_id > 0:
                # Ids increase over time, so filtering on their range lets the scan skip most of the table.
                min_id, max_id = batch_df.agg(
                    F.min(id_column), F.max(id_column)
                ).first()
                existing = read_target().filter(
                    (col("batch") < batch_id) & col(id_column).between(min_id, max_id)
                )
                new_rows = new_rows.join(
                    lookup_by_key(existing, batch_df, [id_column]),
                    id_column,
                    "left_anti",
                )
            self.store.replace(f"{self.name}/batch={batch_id}", new_rows)

        self.for_each_batch(stream, append_batch)
        return (
            read_target().drop("batch")
            if paths.exists(spark, table_path)
            else create_literal_df(spark, [], stream.schema)
        )

    def upsert(self, aggregate: DataFrame, key_columns: Sequence[str]) -> DataFrame:
        """Upsert the groups updated by each micro-batch and return the table."""
        table = KeyedTable(
            self.store.spark, self.store.path(self.name), aggregate.schema, key_columns
        )
        self.for_each_batch(aggregate, table.upsert)
        return table.read()

    def for_each_batch(
        self, stream: DataFrame, process_batch: Callable[[DataFrame, int], object]
    ) -> None:
        """Call ``process_batch`` with each micro-batch's new or updated rows and id. A restart may replay a batch."""
        trigger = (
            {"processingTime": self.pace.interval}
            if self.pace.interval
            else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        with defaults(self.store.spark, ROCKSDB_STATE_CONFIG):
            query = writer.start(
                checkpointLocation=self.store.path(f"_streams/{self.name}")
            )
        try:
            query.awaitTermination()
        finally:
            query.stop()


class Rollup(ABC):
    """An incremental aggregate over upserted detail rows, which a single streaming query cannot maintain.

    The latest detail rows are stored in a separate table, so the stream itself is stateless. Each
    micro-batch is merged into that table, and the affected rollup rows are recomputed.
    Both tables are partitioned, and a micro-batch reads only the partitions that it touches.
    """

    detail_key: Sequence[str]
    key: Sequence[str]

    def __init__(self, stream: DataFrame, target: StreamTarget):
        self.arrivals = stream
        self.target = target
        spark = target.store.spark
        table_path = target.store.path(target.name)
        self.details = PartitionedTable(
            spark, f"{table_path}_details", stream.schema, self.detail_key
        )
        self.table = PartitionedTable(
            spark,
            table_path,
            self.summarize(self.details.read(before=0)).schema,
            self.key,
        )

    @abstractmethod
    def merge(self, details: DataFrame) -> DataFrame:
        """Return the latest detail row per key. The result must not depend on row order or duplicates."""

    @abstractmethod
    def summarize(self, details: DataFrame) -> DataFrame:
        """Aggregate detail rows into rollup rows."""

    @abstractmethod
    def revise(self, changed: DataFrame) -> DataFrame:
        """Recompute the rollup rows affected by ``changed`` from the detail table."""

    def merge_first(self, details: DataFrame) -> DataFrame:
        """Merge the first micro-batch, which is stored as a partitioned snapshot. Defaults to ``merge``."""
        return self.merge(details)

    def maintain(self) -> DataFrame:
        """Run the stream and return the rollup."""
        self.target.for_each_batch(self.arrivals, self._apply)
        return self.table.read()

    def rebuild(self) -> None:
        """Recompute the entire rollup from the detail table."""
        self.table.restate(self.summarize(self.details.read()))

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id == 0:
            self.table.upsert(
                self.summarize(
                    self.details.upsert(self.merge_first(batch_df), batch_id)
                ),
                batch_id,
            )
            return
        updates = self.merge(batch_df).persist()
        try:
            existing = lookup_by_key(
                self.details.read_near(updates, before=batch_id),
                updates,
                self.detail_key,
            )
            changed = self.details.upsert(
                self.merge(existing.unionByName(updates)), batch_id
            )
        finally:
            updates.unpersist()
        self.table.upsert(self.revise(changed), batch_id)
