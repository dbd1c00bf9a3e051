"""Tests for SimHash near-duplicate clustering against a brute-force reference."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from countyweave.llm import queries, simhash
from countyweave.operators.frames import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_clashing_columns_preserved,
    make_documents,
    brute_force_components,
    text,
    with_clashing_columns,
)
from tests.support import assert_same_rows


def reference_fingerprint(content):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), content or ""),
    )
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def are_near_duplicates(left, right):
    return ((left ^ right) % 2**64).bit_count() <= 3


@pytest.mark.parametrize("distance", range(4))
def test_masks_cover_all_bit_flips_at_hamming_distance(distance):
    masks = np.array(simhash.covering_masks(distance)).view(np.uint64)
    flips = np.array(
        [sum(1 << bit for bit in bits) for bits in combinations(range(64), distance)],
        np.uint64,
    )
    assert (flips[:, None] & masks == 0).any(axis=1).all()
    assert np.bitwise_count(masks).min() >= 32


def test_job_matches_brute_force(spark, data_root):
    input_dir = str(data_root / "sf0.001")
    hashes = {
        row.doc_id: reference_fingerprint(row.text)
        for row in queries.read_documents(spark, input_dir).collect()
    }
    clusters = brute_force_components(
        hashes,
        (
            pair
            for pair in combinations(hashes, 2)
            if are_near_duplicates(*map(hashes.get, pair))
        ),
    )
    expected = [
        (doc_id, f"{value:016x}", clusters[doc_id]) for doc_id, value in hashes.items()
    ]
    assert_same_rows(queries.near_duplicates(spark, input_dir), expected)


def test_links_all_fingerprints_when_buckets_exceed_block_size(spark):
    rng = random.Random(1)
    hashes = {
        sum(1 << bit for bit in rng.sample(range(0, 44, 2), rng.randint(4, 6))) - 2**63
        for _ in range(300)
    }
    expected = brute_force_components(
        hashes, (pair for pair in combinations(hashes, 2) if are_near_duplicates(*pair))
    )
    assert 20 < len(set(expected.values())) < 250
    roots = simhash.link_fingerprints(
        create_literal_df(spark, [(value,) for value in hashes], "value long"),
        block_size=3,
    )
    assert_same_rows(
        roots, [(node, root) for node, root in expected.items() if node != root]
    )


def test_edge_case_fingerprints_match_reference(spark):
    actual = make_documents(
        spark, [*EDGE_CASE_ROWS, (1, "Two Words"), (2, "É a b c")]
    ).select("text", simhash.simhash("text"))
    assert all(
        value % 2**64 == reference_fingerprint(content)
        for content, value in actual.collect()
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_keeps_first_document_per_duplicate_cluster(spark):
    original = text("original", 4_000)
    rows = [
        (2, original),
        (1, f"{original} more"),
        (3, text("other", 300)),
        *((i, "A copy") for i in range(4, 50)),
    ]
    deduped = simhash.drop_near_duplicates(
        with_clashing_columns(make_documents(spark, [*rows, *EDGE_CASE_ROWS]))
    ).collect()
    assert_same_rows(
        [row[:1] for row in deduped],
        [(i,) for i in (1, 3, 4, 9001, 9004, 9005, 9005, 9006, 9006, None)],
    )
    assert_clashing_columns_preserved(deduped)


def test_empty_input(spark):
    assert simhash.near_duplicate_classes(make_documents(spark, [])).isEmpty()
