"""Intermediate tables in the cluster's shared checkpoint directory."""

import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar
from functools import cache, wraps
from typing import ParamSpec, TypeVar

from pyspark.sql import DataFrame, SparkSession

from countyweave.session import is_local_mode
from countyweave.storage import paths

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

Arguments = ParamSpec("Arguments")
Result = TypeVar("Result")

# Directories created by materialize() during the innermost call to a @tidies_up function.
_scratch_tables: ContextVar[dict[str, SparkSession]] = ContextVar("scratch_tables")


def shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local mode can fall back to a temporary directory."""
    root = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root is None and not is_local_mode(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_SETTING} to a folder that the whole cluster shares."
        )
    return (root or _get_local_scratch_root()).rstrip("/")


def scratch_dir(spark: SparkSession, label: str) -> str:
    """Return a unique directory path that every executor can access."""
    return f"{shared_folder(spark)}/countyweave/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Eagerly write ``df`` to the shared scratch directory and return the written table.

    Unlike a cache, the table survives executor loss and truncates the lineage. It also has a known size,
    so Spark chooses between broadcast and shuffle joins from actual statistics instead of estimates.
    """
    spark = df.sparkSession
    folder = scratch_dir(spark, label)
    df.write.parquet(folder)
    _scratch_tables.get({})[folder] = spark
    return spark.read.schema(df.schema).parquet(folder)


def tidies_up(function: Callable[Arguments, Result]) -> Callable[Arguments, Result]:
    """Decorate ``function`` to delete the tables it materializes, except those that its result still reads.

    The result must be a DataFrame or a tuple containing DataFrames. Ownership of retained tables passes
    to the enclosing ``@tidies_up`` call, if any. On failure, all of the tables are deleted.
    """

    @wraps(function)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> Result:
        created_tables, result = {}, None
        token = _scratch_tables.set(created_tables)
        try:
            result = function(*args, **kwargs)
            return result
        finally:
            _scratch_tables.reset(token)
            referenced_folders = _get_input_folders(result) if created_tables else set()
            for folder, spark in created_tables.items():
                if folder.rpartition("/")[2] in referenced_folders:
                    _scratch_tables.get({})[folder] = spark
                else:
                    paths.remove(spark, folder)

    return wrapper


def _get_input_folders(result: object) -> set[str]:
    dfs = [
        item
        for item in (result if isinstance(result, tuple) else [result])
        if isinstance(item, DataFrame)
    ]
    return {file.split("/")[-2] for df in dfs for file in df.inputFiles()}


@cache
def _get_local_scratch_root() -> str:
    return tempfile.mkdtemp(prefix="countyweave-")
