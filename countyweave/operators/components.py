"""Connected components of a graph represented as an edge list."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from countyweave.operators.skew import salted_join, with_group_totals
from countyweave.storage.scratch import materialize, tidies_up

# Approximate number of nodes a task buffers before it flushes and resets its union-find state.
MERGED_NODES = 250_000


@tidies_up
def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Root nodes have no row of their own. Large-star and small-star steps (Kiveris et al., 2014) shorten paths
    geometrically, so long paths converge quickly, and no step collects a node's neighbours in a single task.
    Before each iteration, the edges within each partition are merged locally with union-find.
    """
    star_edges = _merged(edges.toDF("node", "root").filter("node <> root"))
    while not _all_stars(star_edges):
        star_edges = _merged(_small_star(_is_star_forest(star_edges)))
    return star_edges.distinct()


def _is_star_forest(edges: DataFrame) -> DataFrame:
    """Apply the large-star step: repoint each edge to the smallest root of its current root."""
    min_roots = (
        edges.groupBy("node")
        .agg(expr("min(root) AS smallest"))
        .withColumnRenamed("node", "root")
    )
    return salted_join(edges, min_roots, ["root"], "left").selectExpr(
        "node", "coalesce(smallest, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Apply the small-star step: connect each node and its other roots to its smallest root."""
    with_min_root = with_group_totals(edges, ["node"], expr("min(root) AS smallest"))
    return with_min_root.selectExpr(
        "if(root = smallest, node, root) AS node", "smallest AS root"
    )


def _all_stars(edges: DataFrame) -> bool:
    """Return whether every node has exactly one root, treating each root as its own root."""
    memberships = edges.selectExpr("explode(array(node, root)) AS member", "root")
    return (
        memberships.groupBy("member")
        .agg(expr("min(root) < max(root) AS torn"))
        .filter("torn")
        .isEmpty()
    )


def _merged(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.distinct().mapInArrow(_merge_within_task, edges.schema), "components"
    )


def _merge_within_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parents = {}
    for batch in batches:
        for edge in zip(*batch.to_pydict().values(), strict=True):
            min_root, max_root = sorted(_find_root(parents, node) for node in edge)
            if min_root != max_root:
                parents[max_root] = min_root
        if len(parents) >= MERGED_NODES:
            yield _build_star_edges(parents, batch.schema)
            parents = {}
    if parents:
        yield _build_star_edges(parents, batch.schema)


def _build_star_edges(parents: dict, schema: pa.Schema) -> pa.RecordBatch:
    roots = [_find_root(parents, node) for node in parents]
    return pa.RecordBatch.from_pydict({"node": list(parents), "root": roots}, schema)


def _find_root(parents: dict, node):
    path = []
    while node in parents:
        path.append(node)
        node = parents[node]
    for member in path:
        parents[member] = node
    return node
