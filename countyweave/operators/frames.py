"""Helpers to create, union, pivot and count DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lit, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``ValueError`` listing any required columns missing from ``df``."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise ValueError(f"Needed columns are absent: {', '.join(missing)}")


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows that has size statistics and needs no Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_labels(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union as in :func:`union_by_name`, with each DataFrame's name in a leading ``label_col`` column."""
    return union_by_name(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def merge_single_rows(dfs: Iterable[DataFrame]) -> DataFrame:
    """Merge single-row DataFrames with different columns into one row."""
    unioned = union_by_name(dfs)
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))


def has_same_rows(left: DataFrame, right: DataFrame) -> bool:
    """Return whether both DataFrames contain the same rows, including duplicate counts."""
    signed = union_by_name(
        [left.withColumn("_sign", lit(1)), right.withColumn("_sign", lit(-1))]
    )
    return (
        signed.groupBy(left.columns)
        .agg(expr("sum(_sign) AS _balance"))
        .where("_balance <> 0")
        .isEmpty()
    )


def lookup_by_key(stored: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the stored rows whose key appears in the batch.

    If the batch comes from small files, Spark broadcasts its keys and scans the table without shuffling it.
    A direct outer or anti join from the batch to the table would always shuffle the whole table.
    """
    return stored.join(batch.select(*key).distinct(), list(key), "left_semi")


def pivot_mean(
    df: DataFrame,
    index: Sequence[str],
    by: str,
    value: str,
    aliases: Mapping[str | int, str],
) -> DataFrame:
    """Pivot to one row per ``index``, with the mean ``value`` for each label of ``by`` in ``aliases[label]``.

    Conditional aggregation needs one shuffle, whereas ``DataFrame.pivot`` needs two.
    """
    pivot_col, value_col = col(by), col(value)
    means = [
        avg(when(pivot_col == label, value_col)).alias(name)
        for label, name in aliases.items()
    ]
    return df.groupBy(*index).agg(*means)


def count_table_rows(**metrics: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows of multiple tables in one job.

    Each keyword argument becomes a column and maps each ``table_name`` to the DataFrame to count. A table
    that is empty or absent from a mapping has a count of 0.
    """
    pairs = [(metric, name) for metric, tables in metrics.items() for name in tables]
    tagged = union_by_name(
        metrics[metric][name].selectExpr(f"{i} AS tag")
        for i, (metric, name) in enumerate(pairs)
    )
    counts = tagged.selectExpr(
        *(f"count_if(tag = {i}) AS count_{i}" for i in range(len(pairs)))
    )
    count_cols = dict(zip(pairs, counts.columns, strict=True))

    def build_row_sql(name: str) -> str:
        fields = ", ".join(
            f"{count_cols.get((metric, name), '0L')} AS {metric}" for metric in metrics
        )
        return f"struct('{name}' AS table_name, {fields})"

    table_names = dict.fromkeys(name for _, name in pairs)
    return counts.selectExpr(
        f"inline(array({', '.join(map(build_row_sql, table_names))}))"
    )
