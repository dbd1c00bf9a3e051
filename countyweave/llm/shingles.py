"""Word shingling and shingle-based sketches for batches of texts."""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from countyweave.llm.batches import sizes_to_offsets, to_binary_array, get_text_buffers

# The golden-ratio increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
SHINGLES_PER_PRODUCT = 8192


class Words(NamedTuple):
    """The flattened words of a batch: their hashes, byte ranges, and the word indices of text and line boundaries."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_offsets: np.ndarray
    text_bounds: np.ndarray
    line_bounds: np.ndarray


class Banding(NamedTuple):
    """MinHash LSH parameters: two sets collide if their signatures match in all ``rows`` of any of the ``bands``."""

    bands: int
    rows: int

    def collision_chance(self, similarity: float) -> float:
        """Return the probability that two sets with the given Jaccard similarity collide."""
        return 1 - (1 - similarity**self.rows) ** self.bands


def tune_banding(similarity: float, recall: float, max_hashes: int) -> Banding:
    """Find the most selective banding within ``max_hashes`` that achieves ``recall`` at exactly ``similarity``."""
    for rows in range(max_hashes, 0, -1):
        for bands in range(1, max_hashes // rows + 1):
            if Banding(bands, rows).collision_chance(similarity) >= recall:
                return Banding(bands, rows)
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {similarity}."
    )


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, hashing each distinct word in the batch once."""
    content, offsets = get_text_buffers(texts)
    is_word_byte = (content != ord(" ")) & (
        (content < ord("\t")) | (content > ord("\r"))
    )
    continues_word = np.zeros(len(content) + 1, bool)
    continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    encoded = to_binary_array(
        content[is_word_byte], sizes_to_offsets(ends - starts)
    ).dictionary_encode()
    vocab_hashes = np.fromiter(
        map(xxhash.xxh32_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)),
        np.uint32,
    )
    text_bounds = np.searchsorted(starts, offsets)
    line_bounds = np.union1d(
        text_bounds, np.searchsorted(starts, np.flatnonzero(content == ord("\n")))
    )
    return Words(
        vocab_hashes[encoded.indices.to_numpy()],
        starts,
        ends,
        offsets,
        text_bounds,
        line_bounds,
    )


def shingle_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash for each shingle of ``width`` consecutive words."""
    num_shingles = max(len(word_hashes) - width + 1, 0)
    hashes = np.zeros(num_shingles, np.uint64)
    for offset in range(width):
        hashes = (hashes + word_hashes[offset : offset + num_shingles]) * GOLDEN_GAMMA
    return _mix64(hashes)


def band_hashes(
    shingles: np.ndarray, starts: np.ndarray, ends: np.ndarray, banding: Banding
) -> np.ndarray:
    """Compute one hash per MinHash band for each range of ``shingles``. Ranges must be disjoint and non-empty."""
    keys = np.append(shingles.astype(np.uint32), np.uint32(0))
    ranges = np.column_stack([starts, ends]).ravel()
    permutations = (
        _mix64(np.arange(1, math.prod(banding) + 1, dtype=np.uint64) * GOLDEN_GAMMA)
        .view(np.uint32)
        .reshape(-1, 2)
    )
    hashes = np.tile(
        np.arange(banding.bands, dtype=np.uint64) * GOLDEN_GAMMA, (len(starts), 1)
    )
    for i, (multiplier, increment) in enumerate(permutations):
        min_hashes = np.minimum.reduceat(keys * (multiplier | 1) + increment, ranges)[
            ::2
        ]
        hashes[:, i // banding.rows] = _mix64(hashes[:, i // banding.rows] + min_hashes)
    return hashes.view(np.int64)


def window_minima(shingles: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum hash in each sliding window of ``width`` shingles, taking the first on ties."""
    minima = shingles >> 32 << 32 | np.arange(len(shingles), dtype=np.uint64)
    window_size = 1
    while window_size < width:
        step = min(window_size, width - window_size)
        minima = np.minimum(minima[:-step], minima[step:])
        window_size = window_size + step
    return minima.astype(np.uint32).astype(np.int64)


def jaccard(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact pairwise Jaccard similarity between the non-empty ``sets`` indexed by ``left`` and ``right``."""
    sizes = np.array([len(members) for members in sets])
    _, element_ids, frequencies = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = frequencies[element_ids] > 1
    set_idx = np.repeat(np.arange(len(sets)), sizes)[is_shared]
    col_idx = (np.cumsum(frequencies > 1) - 1)[element_ids[is_shared]]
    intersections = np.zeros((len(left), len(right)))
    num_cols = int(col_idx.max(initial=-1)) + 1
    for block_start in range(0, num_cols, SHINGLES_PER_PRODUCT):
        in_block = (col_idx >= block_start) & (
            col_idx < block_start + SHINGLES_PER_PRODUCT
        )
        incidence = np.zeros(
            (len(sets), min(SHINGLES_PER_PRODUCT, num_cols - block_start)), np.float32
        )
        incidence[set_idx[in_block], col_idx[in_block] - block_start] = 1
        intersections += incidence[left] @ incidence[right].T
    return np.where(
        left[:, None] == right,
        1.0,
        intersections / (sizes[left, None] + sizes[right] - intersections),
    )


def _mix64(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 30) * MIX_MULTIPLIERS[0]
    values = (values ^ values >> 27) * MIX_MULTIPLIERS[1]
    return values ^ values >> 31
