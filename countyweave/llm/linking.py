"""Clustering of near duplicates from locality-sensitive hashing (LSH) buckets, without dropping any matches."""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from countyweave.llm.bloom import bloom_filter_join
from countyweave.operators.components import connected_components
from countyweave.operators.skew import repartition_evenly, salted_join
from countyweave.storage.scratch import materialize, tidies_up

# Takes node contents, probe indices and target indices, and returns a boolean matrix indicating
# which (probe, target) pairs are near duplicates.
Verifier = Callable[[list, np.ndarray, np.ndarray], np.ndarray]

EDGES_PER_BATCH = 10_000


@tidies_up
def collisions(entries: DataFrame) -> DataFrame:
    """Return the (``node``, ``bucket``) entries in buckets with multiple members, adding the bucket ``size``.

    Near duplicates tend to collide in many hash tables, so buckets with identical node sets are deduplicated.
    """
    aggregations = count("*").alias("size"), bit_xor(xxhash64("node")).alias("nodes")
    shared_buckets = entries.groupBy("bucket").agg(*aggregations).filter("size > 1")
    distinct_buckets = (
        shared_buckets.groupBy("size", "nodes")
        .agg(F.min("bucket").alias("bucket"))
        .drop("nodes")
    )
    members = bloom_filter_join(
        entries,
        materialize(distinct_buckets, "buckets"),
        ["bucket"],
        "inner",
        hot_keys=True,
    )
    return materialize(members, "collisions")


@tidies_up
def verified_components(
    members: DataFrame, verify: Verifier, block_size: int
) -> DataFrame:
    """Map each linked ``node`` to its component ``root``, equivalent to verifying all pairs in every bucket.

    ``members`` is the output of :func:`collisions` plus each node's ``content``. Roots have no output row. Candidate
    pairs are never shuffled: each task verifies blocks of about ``block_size`` nodes and emits only a spanning forest.

    Large buckets are first linked within each block. Block assignments differ between hash tables, so this pass
    alone connects a large near-duplicate cluster in linear time. Only the nodes still outside their bucket's
    largest component (counted in ``strays``) are then compared against every block in the bucket.
    """
    intra_block_tiles = _assign_tiles(
        members, lit(0), _block_id("size", block_size), probe=True, target=True
    )
    roots = _compute_components(_build_spanning_forests(intra_block_tiles, verify))

    large_buckets = members.filter(col("size") > block_size).join(roots, "node", "left")
    large_buckets = materialize(
        large_buckets.withColumn("root", coalesce("root", "node")), "large-buckets"
    )
    component_sizes = large_buckets.groupBy("bucket", "root").count()
    aggregations = expr("max(struct(count, root)).root AS main"), expr(
        "sum(count) - max(count) AS strays"
    )
    disconnected_buckets = materialize(
        component_sizes.groupBy("bucket").agg(*aggregations).filter("strays > 0"),
        "torn-buckets",
    )
    if disconnected_buckets.isEmpty():
        return roots

    candidates = salted_join(large_buckets, disconnected_buckets, ["bucket"])
    probes = candidates.filter("root <> main").withColumn(
        "other", _explode_block_ids("size", block_size)
    )
    targets = candidates.withColumn("other", _explode_block_ids("strays", block_size))
    tiles = _assign_tiles(
        probes,
        _block_id("strays", block_size),
        col("other"),
        probe=True,
        target=False,
        node="root",
    ).union(
        _assign_tiles(
            targets,
            col("other"),
            _block_id("size", block_size),
            probe=False,
            target=True,
            node="root",
        )
    )
    cross_component_edges = _build_spanning_forests(tiles, verify)
    return (
        roots
        if cross_component_edges.isEmpty()
        else _compute_components(roots.union(cross_component_edges))
    )


def _compute_components(edges: DataFrame) -> DataFrame:
    return materialize(connected_components(edges), "roots")


def _block_id(count_col: str, block_size: int) -> Column:
    return pmod(xxhash64("bucket", "node"), ceil(col(count_col) / block_size))


def _explode_block_ids(count_col: str, block_size: int) -> Column:
    return explode(sequence(lit(0).cast("long"), ceil(col(count_col) / block_size) - 1))


def _assign_tiles(
    df: DataFrame,
    probe_block: Column,
    target_block: Column,
    probe: bool,
    target: bool,
    node: str = "node",
) -> DataFrame:
    """Assign each row to a tile of its bucket. Within a tile, every probe is verified against every target."""
    tile = xxhash64("bucket", probe_block, target_block).alias("tile")
    return df.select(
        tile, node, lit(probe).alias("probe"), lit(target).alias("target"), "content"
    )


def _build_spanning_forests(tiles: DataFrame, verify: Verifier) -> DataFrame:
    sorted_tiles = repartition_evenly(tiles, "tile").sortWithinPartitions("tile")
    return materialize(
        sorted_tiles.mapInArrow(
            partial(_link_tiles, verify=verify), "node long, root long"
        ),
        "links",
    )


def _link_tiles(
    batches: Iterator[pa.RecordBatch], verify: Verifier
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    edges = set()
    for _, tile in groupby(rows, itemgetter(0)):
        _, nodes, is_probe, is_target, contents = zip(*tile, strict=True)
        probes = np.flatnonzero(is_probe)
        targets = np.flatnonzero(is_target)
        left, right = np.nonzero(verify(list(contents), probes, targets))
        roots = _find_component_roots(len(nodes), probes[left], targets[right])
        edges.update(
            (node, nodes[root])
            for node, root in zip(nodes, roots, strict=True)
            if node != nodes[root]
        )
        if len(edges) >= EDGES_PER_BATCH:
            yield _edge_batch(edges)
            edges = set()
    if edges:
        yield _edge_batch(edges)


def _edge_batch(edges: set[tuple[int, int]]) -> pa.RecordBatch:
    return pa.record_batch(
        [list(endpoints) for endpoints in zip(*edges, strict=True)],
        names=["node", "root"],
    )


def _find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest index in each node's connected component, given edges between ``left`` and ``right``."""
    roots = np.arange(num_nodes)
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
