"""Pack token pieces into training sequences using best-fit decreasing, with lower bounds to certify the result."""

import math
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)

from countyweave.llm.batches import sizes_to_offsets
from countyweave.operators.frames import union_by_name
from countyweave.storage.scratch import materialize, tidies_up

# Number of Fekete-Schepers rounding functions to evaluate for the lower bound.
ROUNDINGS = 20
PLACEMENTS_SCHEMA = "item long, length long, bin long, offset long, load long, part long, offered long, sequences long, bound long"


class PackingResult(NamedTuple):
    """The ``pieces`` with their sequence assignments, and per-partition optimality ``certificates``.

    Each certificate holds the round (``turn``), partition (``part``), piece count (``pieces``), sequence counts
    before (``offered``) and after (``sequences``) packing, and a lower ``bound`` on the sequence count.
    """

    pieces: DataFrame
    certificates: DataFrame


@tidies_up
def pack(
    pieces: DataFrame, capacity: int, partition_pieces: int = 32_768, exchanges: int = 3
) -> PackingResult:
    """Bin-pack rows by ``length`` into sequences of ``capacity``, assigning each a ``sequence_id`` and ``offset``.

    Full-length pieces form their own sequences and skip the shuffle. The rest are hash-partitioned into groups of
    about ``partition_pieces`` and packed. A partition that reaches its lower bound is optimal and final. Other
    partitions keep their full sequences, while their underfilled sequences are repartitioned and repacked, up to
    ``exchanges`` times or until the count stops improving. A repacking that needs more sequences is discarded.

    Every row is placed independently, including duplicates; the order of equal-length pieces is unspecified.
    Pieces with a null or non-positive length are left unassigned, and a piece longer than ``capacity`` raises
    ``ValueError``. Empty input returns no rows.
    """
    passthrough_cols = {f"carried_{i}": name for i, name in enumerate(pieces.columns)}
    indexed = pieces.select(
        monotonically_increasing_id(), col("length").cast("long"), "*"
    )
    items = materialize(indexed.toDF("item", "length", *passthrough_cols), "pieces")
    is_short = col("length").between(1, capacity - 1)
    num_pending, max_length = items.agg(count_if(is_short), F.max("length")).first()
    if (max_length or 0) > capacity:
        raise ValueError(
            f"A piece of {max_length} tokens doesn't fit a sequence of {capacity}."
        )

    needs_repack = (col("sequences") > col("bound")) & (col("load") < capacity)
    pending = items.filter(is_short).selectExpr(
        "item", "length", "item AS bin", "0L AS offset"
    )
    rounds = []
    while True:
        rounds.append(
            _repack(
                pending,
                math.ceil(num_pending / partition_pieces),
                capacity,
                len(rounds),
            )
        )
        pending_parts_expr = count_distinct(when(needs_repack, col("part")))
        num_pending, num_pending_parts, improved = (
            rounds[-1]
            .agg(
                count_if(needs_repack),
                pending_parts_expr,
                expr("any(sequences < offered)"),
            )
            .first()
        )
        if len(rounds) > exchanges or num_pending_parts < 2 or not improved:
            break
        pending = rounds[-1].filter(needs_repack).select(pending.columns)

    placements = union_by_name(
        [*(round_df.filter(~needs_repack) for round_df in rounds[:-1]), rounds[-1]]
    ).select("item", "bin", "offset")
    is_full = col("length").eqNullSafe(capacity)
    # Placements scale with the corpus, so never broadcast them. A shuffle hash join avoids sorting the wide piece rows.
    packed = items.filter(~is_full).join(
        placements.hint("shuffle_hash"), "item", "left"
    )
    packed = packed.unionByName(
        items.filter(is_full).selectExpr("*", "item AS bin", "0L AS offset")
    )
    placement_cols = {"bin": "sequence_id", "offset": "offset"}
    output_cols = {
        alias: name
        for alias, name in passthrough_cols.items()
        if name.lower() not in placement_cols.values()
    } | placement_cols
    certificates = (
        union_by_name(rounds)
        .groupBy("turn", "part", "offered", "sequences", "bound")
        .agg(F.count("*").alias("pieces"))
    )
    return PackingResult(
        packed.select(*output_cols).toDF(*output_cols.values()), certificates
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence, with concatenated ``ids``, ``doc_ids`` and ``offsets``.

    Group size is bounded by the sequence capacity.
    """
    parts = expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS parts")
    sequences = (
        packed_pieces.dropna(subset="sequence_id")
        .groupBy("sequence_id")
        .agg(parts, F.sum("length").alias("length"))
    )
    concat_ids_expr = "aggregate(parts.ids, binary(''), (earlier, more) -> concat(earlier, more)) AS ids"
    return sequences.selectExpr(
        "sequence_id",
        "length",
        concat_ids_expr,
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )


def sequence_count_lower_bound(pieces: DataFrame, capacity: int) -> int:
    """Return a lower bound on the sequence count for ``pieces``. Collects one row per length to the driver."""
    length_counts = np.zeros(capacity + 1, np.int64)
    for length, count in (
        pieces.filter(col("length").between(1, capacity))
        .groupBy("length")
        .count()
        .collect()
    ):
        length_counts[length] = count
    return bin_count_lower_bound(length_counts)


def bin_count_lower_bound(length_counts: np.ndarray) -> int:
    """Return a lower bound on the bin count for ``length_counts[n]`` items of each length ``n``.

    The last index is the bin capacity. A dual-feasible function maps lengths so that items that fit in a bin still
    fit, so the mapped total divided by the mapped capacity is also a lower bound. This evaluates the rounding
    functions of Fekete and Schepers (2001) at every threshold: items shorter than the threshold are ignored, and
    items longer than ``capacity - threshold`` count as a full bin.
    """
    capacity = len(length_counts) - 1
    lengths = np.arange(capacity + 1)
    thresholds = np.arange(capacity // 2 + 1)
    large_counts = (
        length_counts.sum() - sizes_to_offsets(length_counts)[capacity - thresholds + 1]
    )
    length_mappings = [lengths]
    for steps in range(1, ROUNDINGS + 1):
        quotient, remainder = np.divmod((steps + 1) * lengths, capacity)
        length_mappings.append(
            np.where(remainder == 0, lengths * steps, quotient * capacity)
        )
    best_bound = 0
    for mapped in length_mappings:
        prefix_sums = sizes_to_offsets(length_counts * mapped)
        medium_totals = prefix_sums[capacity - thresholds + 1] - prefix_sums[thresholds]
        best_bound = max(
            best_bound, int((large_counts - (-medium_totals // mapped[capacity])).max())
        )
    return best_bound


def best_fit(lengths: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item, in order, to the fullest bin that can hold it.

    Returns each item's bin ID (the index of the bin's first item) and its offset within that bin.
    """
    bins_by_free_space = defaultdict(list)
    free_space_mask = 0
    bins = []
    offsets = []
    for i, length in enumerate(lengths):
        # Bit n of ``free_space_mask`` is set if some bin has exactly n free slots.
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, bin_id = capacity, i
        bins.append(bin_id)
        offsets.append(capacity - free_space)
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << (free_space - length)
    return bins, offsets


def _repack(
    placements: DataFrame, num_partitions: int, capacity: int, round_idx: int
) -> DataFrame:
    def repack(partition: pa.Table) -> pa.Table:
        return _pack_partition(partition, capacity)

    partitioned = placements.withColumn(
        "part", pmod(xxhash64("bin", lit(round_idx)), lit(max(num_partitions, 1)))
    )
    packed = partitioned.groupBy("part").applyInArrow(repack, PLACEMENTS_SCHEMA)
    return materialize(packed.withColumn("turn", lit(round_idx)), "placements")


def _pack_partition(partition: pa.Table, capacity: int) -> pa.Table:
    sorted_partition = partition.sort_by(
        [("length", "descending"), ("item", "ascending")]
    )
    items, lengths, bins, offsets, part = (
        column.to_numpy() for column in sorted_partition.columns
    )
    initial_bin_count = len(np.unique(bins))
    first_item_indices, new_offsets = best_fit(lengths.tolist(), capacity)
    if len(set(first_item_indices)) <= initial_bin_count:
        bins = items[first_item_indices]
        offsets = np.array(new_offsets)
    _, bin_indices = np.unique(bins, return_inverse=True)
    loads = np.bincount(bin_indices, lengths).astype(np.int64)
    lower_bound = bin_count_lower_bound(np.bincount(lengths, minlength=capacity + 1))
    stats = {
        "offered": initial_bin_count,
        "sequences": len(loads),
        "bound": lower_bound,
    }
    placements = {
        "item": items,
        "length": lengths,
        "bin": bins,
        "offset": offsets,
        "load": loads[bin_indices],
        "part": part,
    }
    return pa.table(
        placements | {name: np.full(len(items), value) for name, value in stats.items()}
    )
