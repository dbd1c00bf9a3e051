"""Exact k-nearest-neighbour search in low-dimensional space."""

import itertools
import pickle
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number

from countyweave.operators.ordering import top_per_group
from countyweave.operators.skew import salted_join
from countyweave.storage.scratch import materialize

SAMPLE_PER_CELL = 16
MAX_SAMPLE = 200_000
MAX_DISTANCES_PER_BLOCK = 2_000_000


class Cut(NamedTuple):
    """A k-d tree split node. Each child is either another split or a leaf cell ID."""

    axis: int
    at: float
    below: "Cut | int"
    above: "Cut | int"


def nearest_neighbours(
    points: DataFrame,
    id_col: str,
    feature_cols: Sequence[str],
    count: int,
    cell_size: int = 256,
) -> DataFrame:
    """Return each point's ``count`` nearest neighbours: 1-based ``place``, ``neighbour`` and Euclidean ``distance``.

    A k-d tree built on the medians of a bounded sample partitions the space into cells of about ``cell_size``
    points, so dense regions get smaller cells. Oversized cells are resampled and split again. A point's home
    cell gives an upper bound on the distance to its neighbours, and only cells within that radius are searched.
    Sampling only affects load balancing; the result is exact, with ties broken by the smaller ID.
    """
    feature_cols = list(feature_cols)
    points = points.select(col(id_col).alias("point"), *feature_cols)
    # No split can separate points with identical coordinates, but only the first count + 1 can be neighbours.
    representatives = materialize(
        top_per_group(points, feature_cols, ["point"], count + 1, "point").drop(
            "place"
        ),
        "points",
    )
    duplicates = points.join(representatives, "point", "left_anti")
    coincident_pairs = salted_join(
        duplicates,
        representatives.selectExpr(*feature_cols, "point AS neighbour"),
        feature_cols,
    )
    candidates = _search_neighbours(
        representatives, feature_cols, count, cell_size
    ).unionByName(coincident_pairs.selectExpr("point", "neighbour", "0D AS distance"))
    rank = row_number().over(
        Window.partitionBy("point").orderBy("distance", "neighbour")
    )
    ranked = candidates.select(
        col("point").alias(id_col), rank.alias("place"), "neighbour", "distance"
    )
    return ranked.where(col("place") <= count)


def _search_neighbours(
    points: DataFrame, feature_cols: list[str], count: int, cell_size: int
) -> DataFrame:
    cuts = _plan_cells(points, feature_cols, count, cell_size)

    def replicate_to_candidate_cells(cell_points: pd.DataFrame) -> pd.DataFrame:
        coords = cell_points[feature_cols].to_numpy()
        radii = np.full(len(coords), np.inf)
        if len(coords) > count:
            radii = np.concatenate(
                [
                    np.partition(block, count)[:, count]
                    for block in _iter_distance_blocks(coords, coords)
                ]
            )
        cell_ids, indices = zip(*_cells_within_radius(cuts, coords, radii), strict=True)
        return cell_points.iloc[np.concatenate(indices)].assign(
            cell=np.repeat(cell_ids, list(map(len, indices)))
        )

    def search_cell(query_points: pd.DataFrame) -> pd.DataFrame:
        cell_points = query_points[
            query_points["home"] == query_points["cell"]
        ].sort_values("point")
        nearest, distances = [], []
        for block in _iter_distance_blocks(
            query_points[feature_cols].to_numpy(), cell_points[feature_cols].to_numpy()
        ):
            nearest.append(np.argsort(block, kind="stable")[:, : count + 1])
            distances.append(np.take_along_axis(block, nearest[-1], axis=1))
        nearest = np.concatenate(nearest)
        return pd.DataFrame(
            {
                "point": query_points["point"].to_numpy().repeat(nearest.shape[1]),
                "neighbour": cell_points["point"].to_numpy()[nearest.ravel()],
                "distance": np.concatenate(distances).ravel(),
            }
        )

    schema_ddl = ", ".join(f"{name} {dtype}" for name, dtype in points.dtypes)
    id_type = dict(points.dtypes)["point"]
    return (
        _with_home_cell(points, feature_cols, cuts)
        .groupBy("home")
        .applyInPandas(
            replicate_to_candidate_cells, f"{schema_ddl}, home bigint, cell bigint"
        )
        .groupBy("cell")
        .applyInPandas(
            search_cell, f"point {id_type}, neighbour {id_type}, distance double"
        )
        .where("point <> neighbour")
    )


def _with_home_cell(
    points: DataFrame, feature_cols: list[str], cuts: Cut | int
) -> DataFrame:
    def assign_home_cell(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(home=_home_cells(cuts, batch[feature_cols].to_numpy()))

    single_cell_df = points.selectExpr("*", "0L AS home")
    return (
        points.mapInPandas(assign_home_cell, single_cell_df.schema)
        if isinstance(cuts, Cut)
        else single_cell_df
    )


def _plan_cells(
    points: DataFrame, feature_cols: list[str], count: int, cell_size: int
) -> Cut | int:
    """Build the k-d tree by splitting a sample of each oversized cell, repeating while any sample was too small.

    Splits are computed on the executors; only the resulting subtrees are collected to the driver.
    """
    samples_per_cell = max(SAMPLE_PER_CELL, 2 * (count + 1))

    def build_subtree(coords: np.ndarray) -> tuple | None:
        """Recursively split at the median while both sides have more than ``count`` points."""
        if len(coords) > samples_per_cell:
            p10, median, p90 = np.quantile(coords, [0.1, 0.5, 0.9], axis=0)
            for axis in np.argsort(p10 - p90):
                for threshold in (median[axis], np.nextafter(median[axis], np.inf)):
                    is_below = coords[:, axis] < threshold
                    if count < is_below.sum() < len(coords) - count:
                        return (
                            int(axis),
                            float(threshold),
                            build_subtree(coords[is_below]),
                            build_subtree(coords[~is_below]),
                        )
        return None

    def plan_splits(sample: pd.DataFrame) -> pd.DataFrame:
        return (
            sample[["home", "wanted"]]
            .head(1)
            .assign(plan=[pickle.dumps(build_subtree(sample[feature_cols].to_numpy()))])
        )

    cuts = 0
    for depth in itertools.count():
        assigned = _with_home_cell(points, feature_cols, cuts)
        oversized = assigned.groupBy("home").count().where(col("count") > 2 * cell_size)
        sample_sizes = oversized.selectExpr(
            "home", "count", f"{samples_per_cell} * ceil(count / {cell_size}) AS wanted"
        )
        is_sampled = (
            f"pmod(xxhash64(point, {depth}), count) < least(wanted, {MAX_SAMPLE})"
        )
        samples = (
            salted_join(assigned, sample_sizes, ["home"])
            .where(is_sampled)
            .groupBy("home")
        )
        plans = samples.applyInPandas(
            plan_splits, "home bigint, wanted bigint, plan binary"
        ).collect()
        subtrees = {row.home: pickle.loads(row.plan) for row in plans}
        cuts = _replace_leaves(cuts, subtrees, itertools.count())
        if not any(row.wanted > MAX_SAMPLE and subtrees[row.home] for row in plans):
            return cuts


def _replace_leaves(
    region: tuple | int | None,
    subtrees: dict[int, tuple | None],
    cell_ids: Iterator[int],
) -> Cut | int:
    """Replace the leaf cells of ``region`` with their ``subtrees`` and renumber all cells."""
    if isinstance(region, int):
        region = subtrees.get(region)
    if region is None:
        return next(cell_ids)
    axis, threshold, below, above = region
    return Cut(
        axis,
        threshold,
        _replace_leaves(below, subtrees, cell_ids),
        _replace_leaves(above, subtrees, cell_ids),
    )


def _home_cells(cuts: Cut | int, coords: np.ndarray) -> np.ndarray:
    cell_ids = np.empty(len(coords), dtype=np.int64)
    if isinstance(cuts, int):
        cell_ids[:] = cuts
    elif len(coords):
        is_below = coords[:, cuts.axis] < cuts.at
        cell_ids[is_below] = _home_cells(cuts.below, coords[is_below])
        cell_ids[~is_below] = _home_cells(cuts.above, coords[~is_below])
    return cell_ids


def _cells_within_radius(
    cuts: Cut | int, coords: np.ndarray, reach: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each cell ID with the indices of the points whose search radius (``reach``) overlaps that cell.

    ``offsets`` tracks the per-axis distance from each point to the current region.
    """
    squared_radii = np.square(reach) * (1 + 1e-9)
    stack = [(cuts, np.arange(len(coords)), np.zeros_like(coords))]
    while stack:
        region, indices, offsets = stack.pop()
        if isinstance(region, int):
            yield region, indices
            continue
        signed_distance = coords[indices, region.axis] - region.at
        for child, axis_offset in (
            (region.below, signed_distance),
            (region.above, -signed_distance),
        ):
            child_offsets = offsets.copy()
            child_offsets[:, region.axis] = np.maximum(
                offsets[:, region.axis], axis_offset
            )
            in_radius = np.square(child_offsets).sum(axis=1) <= squared_radii[indices]
            if in_radius.any():
                stack.append((child, indices[in_radius], child_offsets[in_radius]))


def _iter_distance_blocks(
    origins: np.ndarray, targets: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the origin-to-target distance matrix in row blocks to bound memory use."""
    rows_per_block = max(1, MAX_DISTANCES_PER_BLOCK // max(len(targets), 1))
    for start in range(0, len(origins), rows_per_block):
        coords_by_axis = zip(
            origins[start : start + rows_per_block].T, targets.T, strict=True
        )
        yield np.sqrt(
            sum(
                np.square(np.subtract.outer(origin, target))
                for origin, target in coords_by_axis
            )
        )
