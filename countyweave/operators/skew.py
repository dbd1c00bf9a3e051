"""Skew-resistant joins and group aggregates for data with hot keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    try_element_at,
    when,
    xxhash64,
)

# A hot key must hold more than 1 / HOT_KEY_LIMIT of the rows, so this also bounds the number of hot keys.
HOT_KEY_LIMIT = 1000
# Salt buckets per task's worth of a hot key's rows. More than one, because hashing distributes salts unevenly.
SALTS_PER_TASK = 4


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Equi-join ``skewed_df``, which may have hot keys, to ``lookup_df``, which has few rows per key.

    Unless either side is broadcastable, one job first counts the keys of ``skewed_df``. Each hot key gets salt
    buckets in proportion to its row count, and only hot keys are replicated in ``lookup_df``. The salt is a hash of
    the row's values and partition ID, so it can spread even exact duplicates and is stable across task retries.
    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    num_salts = (
        None if is_broadcastable(lookup_df) else _salts_per_key(skewed_df, join_keys)
    )
    if num_salts is None:
        return skewed_df.join(lookup_df, list(join_keys), how)
    replicated = lookup_df.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return (
        _with_salt(skewed_df, num_salts, spark_partition_id())
        .join(replicated, [*join_keys, "_salt"], how)
        .drop("_salt")
    )


def fan_out_join(
    left_df: DataFrame, skewed_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left join with salting, where one ``left_df`` row may match a large share of the distinct ``skewed_df`` rows.

    Adaptive execution cannot split the right side of a left join. Each left row is replicated only for
    the salts that its key actually uses, since any other salt would produce a spurious unmatched row.
    """
    num_salts = _salts_per_key(skewed_df, join_keys)
    if num_salts is None:
        return left_df.join(skewed_df, list(join_keys), "left")
    salted = _with_salt(skewed_df, num_salts)
    used_salts = salted.filter(num_salts > 1).select(*join_keys, "_salt").distinct()
    replicated = left_df.join(used_salts, list(join_keys), "left").fillna(0, "_salt")
    return replicated.join(salted, [*join_keys, "_salt"], "left").drop("_salt")


def with_group_totals(
    df: DataFrame, group_cols: Sequence[str], *aggs: Column
) -> DataFrame:
    """Add group aggregates to each row, without shuffling a whole group to one task as a window would.

    Rows with a null key match no group and get null aggregates.
    """
    return salted_join(df, df.groupBy(*group_cols).agg(*aggs), group_cols, "left")


def repartition_evenly(df: DataFrame, id_col: str) -> DataFrame:
    """Repartition by ``id_col`` across all shuffle partitions, for compute-heavy work on small data.

    Without an explicit partition count, adaptive execution would coalesce the small partitions into a few long tasks.
    """
    return df.repartition(get_shuffle_partitions(df), id_col)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether every leaf relation in the plan of ``df`` is within the auto-broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return all(
        int(str(leaves.apply(i).stats().sizeInBytes())) <= threshold
        for i in range(leaves.size())
    )


def _salts_per_key(df: DataFrame, join_keys: Sequence[str]) -> Column | None:
    """Return an expression for each key's salt count (1 unless hot), or None if no salting is needed."""
    if is_broadcastable(df):
        return None
    key_hash = xxhash64(
        *(col(name).cast(df.schema[name].dataType) for name in join_keys)
    )
    key_counts = df.select(key_hash.alias("key")).rollup("key").count()
    top_counts = dict(key_counts.orderBy(desc("count")).limit(HOT_KEY_LIMIT).collect())
    total_rows = top_counts.pop(None, 0)
    num_partitions = get_shuffle_partitions(df)
    entries = [
        f"{hash_value}L, {min(count, math.ceil(SALTS_PER_TASK * num_partitions * count / total_rows))}"
        for hash_value, count in top_counts.items()
        if count > max(1, total_rows / min(num_partitions, HOT_KEY_LIMIT))
    ]
    return (
        coalesce(try_element_at(expr(f"map({', '.join(entries)})"), key_hash), lit(1))
        if entries
        else None
    )


def _with_salt(df: DataFrame, num_salts: Column, *extra_cols: Column) -> DataFrame:
    # A recomputed sum of doubles may differ in its last bits, and maps and variants cannot be hashed.
    excluded_types = ("double", "float", "map<", "variant")
    stable_cols = [
        name
        for name, dtype in df.dtypes
        if not any(excluded in dtype for excluded in excluded_types)
    ]
    salt = when(
        num_salts > 1, pmod(xxhash64(*stable_cols, *extra_cols), num_salts)
    ).otherwise(0)
    return df.withColumn("_salt", salt.cast("int"))
