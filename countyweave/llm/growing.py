"""Seed-and-extend matching of near-duplicate spans, vectorized over blocks with one shingle window per seed."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SHINGLES_PER_BLOCK = 2**19
# Out-of-bounds sentinels for the query and reference texts, distinct from all shingle codes and from each other.
BEYOND_OWN, BEYOND_THEIRS = -1, -2


class SeedContext(NamedTuple):
    """Concatenated text ``shingles``, with each seed's ``start`` offset and extension bounds ``[first, last)``."""

    shingles: np.ndarray
    start: np.ndarray
    first: np.ndarray
    last: np.ndarray


def extend_seeds(
    query: SeedContext,
    ref: SeedContext,
    gaps: np.ndarray,
    width: int,
    reach: int,
    least: int,
    similarity: float,
) -> np.ndarray:
    """Extend seeds of ``width`` shingles to the longest span pairs that meet the Jaccard ``similarity`` threshold.

    Each output row holds the seed index and the left and right extension lengths, first in the query and then in
    the reference. Extensions are at most ``reach`` shingles per direction and at least ``least`` in total. When the
    reference precedes the query in the same text, ``gaps`` limits their combined extension toward each other.
    """
    # Encode the reference first, so shingles missing from it get higher codes and can be ruled out without a search.
    codes = (
        pa.array(np.concatenate([ref.shingles, query.shingles]))
        .dictionary_encode()
        .indices.to_numpy()
    )
    ref_codes, query_codes = np.split(codes, [len(ref.shingles)])
    offsets = np.arange(-reach, width + reach)
    matches = [np.empty((0, 5), np.int64)]
    block_size = max(SHINGLES_PER_BLOCK // len(offsets), 1)

    def extract_windows(
        context: SeedContext, encoded: np.ndarray, block: slice, sentinel: int
    ) -> np.ndarray:
        positions = context.start[block, None] + offsets
        in_bounds = (positions >= context.first[block, None]) & (
            positions < context.last[block, None]
        )
        return np.where(in_bounds, encoded.take(positions, mode="clip"), sentinel)

    for start in range(0, len(gaps), block_size):
        block = slice(start, start + block_size)
        windows = extract_windows(
            query, query_codes, block, BEYOND_OWN
        ), extract_windows(ref, ref_codes, block, BEYOND_THEIRS)
        for seeds, extents in _find_longest_matches(
            *windows, gaps[block], reach, least, similarity
        ):
            matches.append(np.column_stack([start + seeds, *extents]))
    return np.concatenate(matches)


def _find_longest_matches(
    query: np.ndarray,
    ref: np.ndarray,
    gaps: np.ndarray,
    reach: int,
    least: int,
    similarity: float,
) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Test each pair of left and right boundaries per seed, skipping spans contained in an earlier match."""
    right_bounds = _shared_run_boundaries(query[:, -reach:], ref[:, -reach:])
    best_right = np.full(len(query), -1)
    for left, ref_left in _shared_run_boundaries(
        query[:, reach - 1 :: -1], ref[:, reach - 1 :: -1]
    ):
        for right, ref_right in right_bounds:
            meets_min_length = np.minimum(left + right, ref_left + ref_right) >= least
            seeds = np.flatnonzero(
                (left >= 0)
                & (right > best_right)
                & meets_min_length
                & (left + ref_right <= gaps)
            )
            if len(seeds):
                query_spans = _mask_outside_span(
                    query[seeds], left[seeds], right[seeds], reach
                )
                ref_spans = _mask_outside_span(
                    ref[seeds], ref_left[seeds], ref_right[seeds], reach
                )
                union_size = _count_distinct_per_row(
                    np.hstack([query_spans, ref_spans])
                )
                seeds = seeds[
                    (
                        _count_distinct_per_row(query_spans)
                        + _count_distinct_per_row(ref_spans)
                        - union_size
                    )
                    / union_size
                    >= similarity
                ]
                best_right[seeds] = right[seeds]
                yield seeds, [
                    extent[seeds] for extent in (left, right, ref_left, ref_right)
                ]


def _shared_run_boundaries(query: np.ndarray, ref: np.ndarray) -> np.ndarray:
    """Return the query and reference end offsets of each run of shared shingles, farthest first, padded with -1."""
    num_seeds, reach = query.shape
    rows = np.arange(num_seeds)
    ref = np.pad(ref, [(0, 0), (0, 1)], constant_values=BEYOND_THEIRS)
    is_shared = np.zeros((reach + 2, num_seeds), bool)
    ref_offsets = np.zeros((reach + 1, num_seeds), np.int32)
    is_shared[0], max_ref_code = True, ref.max(axis=1)
    for i, shingle in enumerate(np.ascontiguousarray(query.T), 1):
        is_shared[i] = ref[rows, ref_offsets[i - 1]] == shingle
        ref_offsets[i] = ref_offsets[i - 1] + is_shared[i]
        mismatched = np.flatnonzero(
            ~is_shared[i] & (shingle != BEYOND_OWN) & (shingle <= max_ref_code)
        )
        first_match = (ref[mismatched] == shingle[mismatched, None]).argmax(axis=1)
        found = ref[mismatched, first_match] == shingle[mismatched]
        realigned = mismatched[found]
        is_shared[i, realigned], ref_offsets[i, realigned] = True, np.maximum(
            ref_offsets[i, realigned], first_match[found] + 1
        )

    row, reverse_idx = np.nonzero((is_shared[:-1] & ~is_shared[1:])[::-1].T)
    rank = np.arange(len(row)) - np.searchsorted(row, row)
    boundaries = np.full((rank.max() + 1, 2, num_seeds), -1, np.int32)
    boundaries[rank, 0, row], boundaries[rank, 1, row] = (
        reach - reverse_idx,
        ref_offsets[reach - reverse_idx, row],
    )
    return boundaries


def _mask_outside_span(
    windows: np.ndarray, left: np.ndarray, right: np.ndarray, reach: int
) -> np.ndarray:
    """Replace shingles outside the span with the seed's first shingle, which is already in the span's shingle set."""
    positions = np.arange(windows.shape[1], dtype=np.int32)
    in_span = (positions >= reach - left[:, None]) & (
        positions < len(positions) - reach + right[:, None]
    )
    return np.where(in_span, windows, windows[:, [reach]])


def _count_distinct_per_row(rows: np.ndarray) -> np.ndarray:
    sorted_rows = np.sort(rows)
    return 1 + np.count_nonzero(sorted_rows[:, 1:] != sorted_rows[:, :-1], axis=1)
