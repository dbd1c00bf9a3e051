"""Row numbering, ranking and top-N selection for groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
)

from countyweave.operators.frames import create_literal_df
from countyweave.operators.skew import get_shuffle_partitions, salted_join
from countyweave.storage.scratch import materialize

TOP_SALTS = 256
# For limits up to this threshold, Spark applies a partial top-N in each task before the window shuffle.
GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_cols: Sequence[str], **aggs: Column
) -> DataFrame:
    """Deduplicate on ``key``, keeping the greatest row by ``order_cols``. Columns in ``aggs`` are aggregated instead.

    Uses an aggregation, so hot keys are reduced map-side before the shuffle.
    """
    other_cols = [name for name in df.columns if name not in (*key, *order_cols, *aggs)]
    agg_exprs = [agg.alias(name) for name, agg in aggs.items()]
    latest = df.groupBy(*key).agg(
        F.max(struct(*order_cols, *other_cols)).alias("_latest"), *agg_exprs
    )
    return latest.select(
        [name if name in (*key, *aggs) else f"_latest.{name}" for name in df.columns]
    )


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    count: int,
    id_col: str,
) -> DataFrame:
    """Return the top ``count`` rows of each group, with their 1-based rank in ``place``.

    A partial top-N runs first, so a whole group is never shuffled to one task. Spark does this per input
    partition; if ``count`` exceeds its window group limit threshold, groups are salted by a hash of ``id_col``.
    """
    partition_specs = [group_cols]
    if count > int(df.sparkSession.conf.get(GROUP_LIMIT_SETTING)):
        partition_specs.insert(0, [*group_cols, pmod(xxhash64(id_col), lit(TOP_SALTS))])
    for partition_cols in partition_specs:
        rank = row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_cols)
        )
        df = df.withColumn("place", rank).filter(f"place <= {count:d}")
    return df


def sort_into_partitions(
    df: DataFrame, order_cols: Sequence[Column | str], tie_cols: Sequence[str] = ()
) -> DataFrame:
    """Sort globally, adding the partition ID (``_slice``) and a sequence number within it (``_serial``).

    The result is materialized because range boundaries are sampled and would differ on recomputation.
    If ``tie_cols`` names a prefix of ``order_cols``, also add ``_mirror``: the same sequence as ``_serial``,
    but reversed within each run of tied rows. The mean of the two is the midpoint of the run.
    """
    # Tied rows compress so well that adaptive execution would coalesce their partitions into a few large tasks.
    partition_args = [get_shuffle_partitions(df)] if tie_cols else []
    sorted_df = df.repartitionByRange(
        *partition_args, *order_cols
    ).sortWithinPartitions(*order_cols)
    indexed = sorted_df.selectExpr(
        "*",
        "spark_partition_id() AS _slice",
        "monotonically_increasing_id() AS _serial",
    )
    if tie_cols:
        # A window over the tied rows would shuffle them again whenever one of the columns is a double.
        indexed = indexed.sortWithinPartitions(*tie_cols, desc("_serial"))
        indexed = indexed.withColumn("_mirror", monotonically_increasing_id())
    return materialize(indexed, "sorted")


def _partition_extents(
    sorted_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    return sorted_df.groupBy(*group_cols, "_slice").agg(
        expr("count(*) AS _rows"), expr("min(_serial) AS _first")
    )


def with_sequential_ids(
    df: DataFrame, order_cols: Sequence[str], first_id: int = 1
) -> DataFrame:
    """Prepend a gapless sequential ``id`` column, ordered by ``order_cols``."""
    return number_sorted_rows(sort_into_partitions(df, order_cols), first_id)


def number_sorted_rows(sorted_df: DataFrame, first_id: int = 1) -> DataFrame:
    """Prepend a sequential ``id`` to the output of :func:`sort_into_partitions`, or a contiguous range of it.

    Only one row per shuffle partition is collected and broadcast.
    """
    offsets, next_id = [], first_id
    for partition_id, row_count, first_serial in sorted(
        _partition_extents(sorted_df).collect()
    ):
        offsets.append((partition_id, next_id - first_serial))
        next_id += row_count
    offsets_df = broadcast(
        create_literal_df(sorted_df.sparkSession, offsets, "_slice int, _shift bigint")
    )
    columns = [name for name in sorted_df.columns if name not in ("_slice", "_serial")]
    return sorted_df.join(offsets_df, "_slice").selectExpr(
        "_serial + _shift AS id", *columns
    )


def with_row_numbers(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str]
) -> DataFrame:
    """Add each row's 1-based ``position`` in its group and the ``group_size``. Group keys must not be null.

    A large group spans many sorted partitions; the windows process only one summary row per partition.
    """
    sorted_df = sort_into_partitions(df, [*group_cols, *order_cols])
    group_window = Window.partitionBy(*group_cols)
    running_count = F.sum("_rows").over(group_window.orderBy("_slice"))
    offsets = _partition_extents(sorted_df, group_cols).select(
        *group_cols,
        "_slice",
        (running_count - expr("_rows + _first - 1")).alias("_shift"),
        F.sum("_rows").over(group_window).alias("group_size"),
    )
    joined = sorted_df.join(offsets, [*group_cols, "_slice"])
    return joined.select(
        *df.columns, expr("_serial + _shift AS position"), "group_size"
    )


def with_mean_ranks(
    df: DataFrame, group_cols: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Add a per-group ``<value>_rank`` for each column in ``values``. Ties share their mean rank.

    Rows with a null in any ranked column are dropped. Each ranked column costs one sort, which shuffles
    the rows with all their columns; ranks are then assigned in the sorted partitions.
    """
    for name in values:
        df = _with_mean_rank(df, group_cols, name)
    for name in values:
        df = df.filter(isnotnull(name))
    return df


def _with_mean_rank(df: DataFrame, group_cols: Sequence[str], value: str) -> DataFrame:
    tie_cols = [*group_cols, value]
    partition_keys = [*group_cols, "_slice"]
    # Adding the source partition ID to the sort key lets a hot value span many partitions.
    sorted_df = sort_into_partitions(
        df.withColumn("_source", spark_partition_id()), [*tie_cols, "_source"], tie_cols
    )
    bounds = sorted_df.groupBy(partition_keys).agg(
        expr("count(*) AS _rows"),
        expr(f"min_by({value}, _serial) AS _low"),
        expr("min(_serial) AS _low_from"),
        expr("min_by(_mirror, _serial) AS _low_to"),
        expr(f"max_by({value}, _serial) AS _high"),
        expr("max_by(_mirror, _serial) AS _high_from"),
        expr("max(_serial) AS _high_to"),
    )
    running_count = F.sum("_rows").over(
        Window.partitionBy(*group_cols).orderBy("_slice")
    )
    bounds = materialize(
        bounds.withColumn("_shift", running_count - col("_high_to")), "slice-ends"
    )

    # Only a partition's min and max values can cross a boundary, so there are fewer such ties than partitions.
    boundary_runs = f"stack(2, _low, _low_from, _low_to, _high, _high_from, _high_to) AS ({value}, _from, _to)"
    spanning_ties = (
        bounds.selectExpr(*partition_keys, "_shift", boundary_runs)
        .groupBy(tie_cols)
        .agg(
            expr("(min(_from + _shift) + max(_to + _shift)) / 2 AS _shared_rank"),
            expr("min(_slice) < max(_slice) AS _spans"),
        )
        .filter("_spans")
    )
    joined = salted_join(
        sorted_df, bounds.select(*partition_keys, "_shift"), partition_keys
    ).join(broadcast(spanning_ties), tie_cols, "left")
    rank_expr = (
        f"coalesce(_shared_rank, (_serial + _mirror + 2 * _shift) / 2) AS {value}_rank"
    )
    return joined.select(*df.columns, expr(rank_expr))


def median_and_mad(df: DataFrame, group_cols: Sequence[str], value: str) -> DataFrame:
    """Compute each group's exact ``median`` and median absolute deviation (``median_deviation``).

    Expects a low-precision decimal column. Both statistics come from a histogram whose size is bounded
    by the decimal type, regardless of group size.
    """
    group_window = Window.partitionBy(*group_cols)

    def with_median(histogram: DataFrame, input_col: str, output_col: str) -> DataFrame:
        midpoint_offset = 2 * F.sum("_rows").over(
            group_window.orderBy(input_col)
        ) - F.sum("_rows").over(group_window)
        lower = expr(f"min(if(_past_half >= 0, {input_col}, NULL))").over(group_window)
        upper = expr(f"min(if(_past_half > 0, {input_col}, NULL))").over(group_window)
        return histogram.withColumn("_past_half", midpoint_offset).withColumn(
            output_col, (lower + upper) * expr("0.5BD")
        )

    histogram = (
        df.dropna(subset=value)
        .groupBy(*group_cols, value)
        .agg(expr("count(*) AS _rows"))
    )
    deviations = with_median(histogram, value, "median").withColumn(
        "_gap", expr(f"abs({value} - median)")
    )
    return (
        with_median(deviations, "_gap", "median_deviation")
        .select(*group_cols, "median", "median_deviation")
        .distinct()
    )
