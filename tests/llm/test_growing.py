"""Tests for extending seeds into near-duplicate spans. Each letter represents a shingle, and ``#`` is the seed."""

import numpy as np
import pytest

from countyweave.llm import growing


def make_side(texts):
    bounds = np.cumsum([0, *map(len, texts)])
    seeds = bounds[:-1] + [text.index("#") for text in texts]
    return growing.SeedContext(
        np.array(list("".join(texts).encode()), np.uint64),
        seeds,
        bounds[:-1],
        bounds[1:],
    )


@pytest.mark.parametrize("block", [1, 20, 1000])
def test_seeds_extend_while_contexts_are_similar(monkeypatch, block):
    monkeypatch.setattr(growing, "SHINGLES_PER_BLOCK", block)
    # Each case: source shingles, match shingles, the gap between them, and the expected extents on each side.
    cases = [
        ("abcde#fghij", "abcde#fghij", 8, [(4, 4, 4, 4)]),
        ("ab#c", "ab#c", 8, [(2, 1, 2, 1)]),
        ("a#c", "a#c", 8, []),
        ("abc#dxe", "abc#de", 8, [(3, 3, 3, 2)]),
        ("abc#dxe", "abc#dye", 8, [(3, 1, 3, 1)]),
        ("axb#cyd", "ab#cd", 8, [(1, 3, 1, 2), (3, 1, 2, 1)]),
        ("#abab", "#baba", 8, [(0, 4, 0, 4)]),
        ("ab#cd", "ab#cd", 3, []),
    ]
    source_texts, match_texts, gaps, expected = zip(*cases, strict=True)
    actual = growing.extend_seeds(
        make_side(source_texts),
        make_side(match_texts),
        np.array(gaps),
        width=1,
        reach=4,
        least=3,
        similarity=0.8,
    )
    assert sorted(actual.tolist()) == [
        [i, *extent] for i, extents in enumerate(expected) for extent in extents
    ]
