"""A directory of named Parquet tables."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from countyweave.storage import paths
from countyweave.storage.scratch import scratch_dir

INCOMING_DIR = "_incoming"
REPLACED_DIR = "_replaced"


class TableStore:
    """The output location of a job: one subdirectory per table, plus ``quarantine/`` and ``reports/``.

    ``root`` defaults to a new directory in the shared scratch space. Every write reads the table back
    and returns it, so downstream steps use the persisted data.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or scratch_dir(spark, "output")).rstrip("/")

    def path(self, name: str) -> str:
        """Return the table's path."""
        return f"{self.root}/{name}"

    def has(self, name: str) -> bool:
        """Return whether the table has been fully written."""
        return paths.is_complete(self.spark, self.path(name))

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a table, in the column order of ``schema`` if given. Fails if the table is missing or incomplete."""
        if not self.has(name):
            raise FileNotFoundError(f"No complete table at {self.path(name)}")
        self._finish_swaps(name)
        if schema is None:
            return self.spark.read.parquet(self.path(name))
        if isinstance(schema, str):
            schema = StructType.fromDDL(schema)
        df = self.spark.read.schema(schema).parquet(self.path(name))
        return df if df.columns == schema.names else df.select(schema.names)

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the whole table with ``df``, including its schema and any partitions not present in ``df``."""
        writer = df.write.options(
            partitionOverwriteMode="static", **paths.SUCCESS_MARKER_OPTIONS
        )
        writer.parquet(
            self.path(name), mode="overwrite", partitionBy=list(partition_by)
        )
        return self.read(name, df.schema)

    def append(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Append ``df`` to a table with the same columns."""
        writer = df.write.options(**paths.SUCCESS_MARKER_OPTIONS)
        writer.parquet(self.path(name), mode="append", partitionBy=list(partition_by))
        return self.read(name, df.schema)

    def replace_year(self, name: str, df: DataFrame, year: int) -> DataFrame:
        """Overwrite one partition of a table partitioned by year, leaving the other partitions untouched.

        The new rows are staged under ``_incoming`` and swapped in only once the write completes, so a
        failed write changes nothing. The old partition is retained under ``_replaced``, which readers ignore.
        """
        self.read(name, df.schema)
        swap_id = f"{year:d}_{uuid.uuid4().hex}"
        df.filter(col("year") == year).drop("year").write.parquet(
            self.path(f"{name}/{INCOMING_DIR}/{swap_id}")
        )
        partition_path = self.path(f"{name}/year={year:d}")
        if paths.exists(self.spark, partition_path):
            paths.rename(
                self.spark,
                partition_path,
                self.path(f"{name}/{REPLACED_DIR}/{swap_id}"),
            )
        paths.rename(
            self.spark, self.path(f"{name}/{INCOMING_DIR}/{swap_id}"), partition_path
        )
        return self.read(name, df.schema)

    def quarantine(self, name: str, rejected_df: DataFrame) -> DataFrame:
        """Overwrite the quarantine table for ``name`` with its rejected rows, each with a ``reason``."""
        return self.replace(
            f"quarantine/{name}", rejected_df.select(lit(name).alias("table_name"), "*")
        )

    def report(self, name: str, metrics_df: DataFrame) -> DataFrame:
        """Write a job's audit metrics, overwriting the previous report."""
        return self.replace(f"reports/{name}", metrics_df)

    def _finish_swaps(self, name: str) -> None:
        """Complete any partition swap that was interrupted after the old partition was moved to ``_replaced``."""
        for swap_id in paths.list_names(
            self.spark, self.path(f"{name}/{INCOMING_DIR}")
        ):
            if paths.exists(self.spark, self.path(f"{name}/{REPLACED_DIR}/{swap_id}")):
                year = swap_id.partition("_")[0]
                paths.rename(
                    self.spark,
                    self.path(f"{name}/{INCOMING_DIR}/{swap_id}"),
                    self.path(f"{name}/year={year}"),
                )
