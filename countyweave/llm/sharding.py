"""Sharding by weighted rendezvous hashing (Thaler and Ravishankar, 1998; Schindelhauer and Schomaker, 2005)."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    expr,
    floor,
    log,
    row_number,
    struct,
    transform,
)

from countyweave.llm.records import nest_row, unnest_row, uniform
from countyweave.operators.skew import get_shuffle_partitions

# Approximate number of hash buckets (runs) per task when numbering slots.
RUNS_PER_TASK = 16


def uniform_shard_weights(num_shards: int) -> dict[int, float]:
    """Return equal weights for shards 0 to ``num_shards`` - 1."""
    return dict.fromkeys(range(num_shards), 1.0)


def rendezvous_shard(key: Column, weights: Mapping[int, float]) -> Column:
    """Return the highest-scoring shard for ``key``. Shards receive keys in proportion to their weights.

    A score depends only on the key and that shard. Adding a shard or raising its weight therefore only moves keys
    into it, and removing it or lowering its weight only moves keys out of it. Null is treated as a regular key.
    """
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError(
            "At least one shard is needed, and every weight must be a positive number."
        )
    shards_sql = ", ".join(
        f"struct({shard:d} AS shard, {float(weight)}D AS weight)"
        for shard, weight in weights.items()
    )

    def score_shard(candidate: Column) -> Column:
        score = log(uniform(key, candidate.shard)) / candidate.weight
        return struct(score.alias("score"), candidate.shard.alias("shard"))

    return array_max(transform(expr(f"array({shards_sql})"), score_shard)).shard


def assign_shards(
    docs: DataFrame, weights: Mapping[int, float], key: str = "doc_id"
) -> DataFrame:
    """Add a ``shard`` based on the ``key`` column, and a ``slot``, the contiguous zero-based index within the shard.

    Slots are ordered by the hash of ``doc_id``, giving each shard a deterministic pseudorandom order. Rows are
    numbered within hash buckets and offset by the cumulative bucket sizes, so neither a whole shard nor a hot key
    ends up in a single task. Rows with the same id, or a null id, still do.

    Null keys share a shard. Duplicate rows and rows that share an id get adjacent slots. The text is not
    inspected. Empty input returns no rows.
    """
    shard = rendezvous_shard(col(key), weights)
    num_buckets = RUNS_PER_TASK * get_shuffle_partitions(docs)
    if key == "doc_id":
        num_buckets = math.ceil(
            num_buckets * max(weights.values()) / sum(weights.values())
        )
    id_hash = uniform(col("doc_id"))
    bucketed = nest_row(
        docs,
        "doc_id",
        shard.alias("shard"),
        id_hash.alias("draw"),
        floor(id_hash * num_buckets).alias("run"),
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("shard").orderBy("run")
    ) - col("count")
    bucket_offsets = (
        bucketed.groupBy("shard", "run")
        .count()
        .select("shard", "run", preceding_count.alias("start"))
    )
    index_in_bucket = (
        row_number().over(Window.partitionBy("shard", "run").orderBy("draw", "doc_id"))
        - 1
    )
    numbered = bucketed.withColumn("in_run", index_in_bucket).join(
        bucket_offsets, ["shard", "run"]
    )
    return unnest_row(numbered, shard=col("shard"), slot=col("start") + col("in_run"))


def find_reassigned_documents(
    docs: DataFrame,
    old_weights: Mapping[int, float],
    new_weights: Mapping[int, float],
    key: str = "doc_id",
) -> DataFrame:
    """Return the documents that change shard under the new weights, with their ``old_shard`` and new ``shard``."""
    assignments = nest_row(
        docs,
        rendezvous_shard(col(key), old_weights).alias("old"),
        rendezvous_shard(col(key), new_weights).alias("new"),
    )
    return unnest_row(
        assignments.filter("old <> new"), old_shard=col("old"), shard=col("new")
    )


def write_shards(
    docs: DataFrame, weights: Mapping[int, float], path: str, key: str = "doc_id"
) -> None:
    """Write the documents to a new Parquet table with one ``shard=N`` partition per non-empty shard.

    Adaptive query execution splits a large shard into evenly sized files, each written by its own task.
    """
    sharded = docs.withColumn("shard", rendezvous_shard(col(key), weights))
    sharded.hint("rebalance", "shard").write.parquet(path, partitionBy="shard")
