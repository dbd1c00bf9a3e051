"""Tests for tokenization and sequence packing."""

import random
import zlib
from collections import defaultdict
from itertools import permutations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from countyweave.llm import packing, queries, tokens
from countyweave.operators.frames import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_clashing_columns_preserved,
    make_documents,
    with_clashing_columns,
)

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\u00a0",
    "\u2003",
    "\x1c",
    "'s",
    "the",
    "7",
    ".",
    "é",
    "語",
    "😀",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=[queries.TOKENIZER, "word_bpe_49k.json"])
def encoder(request):
    return tokens.BatchEncoder(
        Path(tokens.tokenizer_path(request.param)).read_text("utf-8")
    )


def assert_packed(rows, capacity):
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans), strict=True)
        assert (
            list(offsets) == [0, *np.cumsum(lengths)[:-1]] and sum(lengths) <= capacity
        )
    return len(sequences)


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        max_size=5,
    )
)
def test_batch_encoder_matches_tokenizer(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]
    assert [
        ids[start:end].tolist()
        for start, end in zip(offsets, offsets[1:], strict=False)
    ] == expected


def test_lower_bound_is_valid_and_tighter_than_volume_bound():
    rng = random.Random(3)
    improved_count = 0
    tight_count = 0
    for _ in range(60):
        capacity = rng.choice([12, 13])
        lengths = [rng.randint(1, capacity) for _ in range(6)]
        optimum = min(
            len(set(packing.best_fit(order, capacity)[0]))
            for order in permutations(lengths)
        )
        bound = packing.bin_count_lower_bound(
            np.bincount(lengths, minlength=capacity + 1)
        )
        assert -(-sum(lengths) // capacity) <= bound <= optimum
        improved_count += bound > -(-sum(lengths) // capacity)
        tight_count += bound == optimum
    assert improved_count and tight_count >= 57


def test_best_fit_selects_fullest_bin_that_fits():
    assert packing.best_fit([6, 5, 4, 3, 2], 10) == ([0, 1, 0, 1, 1], [0, 0, 6, 5, 8])


def test_repacking_across_partitions_reduces_sequence_count(spark):
    rng = random.Random(4)
    pieces = create_literal_df(
        spark, [(rng.randint(20, 70),) for _ in range(3_000)], "length long"
    )
    packed = packing.pack(pieces, 100, partition_pieces=100)
    certificates = packed.certificates.collect()
    assert all(row.bound <= row.sequences <= row.offered for row in certificates)
    initial_count = sum(row.sequences for row in certificates if row.turn == 0)
    rows = packed.pieces.collect()
    assert (
        len(rows) == 3_000
        and packing.sequence_count_lower_bound(pieces, 100)
        <= assert_packed(rows, 100)
        < initial_count
    )


def test_pack_handles_edge_case_lengths_and_clashing_columns(spark):
    pieces = create_literal_df(
        spark,
        [(length, "old") for length in (None, 0, 4, 4, 8)],
        "length int, Offset string",
    )
    rows = packing.pack(with_clashing_columns(pieces), 8).pieces.collect()
    assert {row.length for row in rows if row.sequence_id is None} == {None, 0}
    assert assert_packed([row for row in rows if row.length], 8) == 2
    assert_clashing_columns_preserved(rows)
    with pytest.raises(ValueError, match="8 tokens"):
        packing.pack(pieces, 7)


@pytest.mark.usefixtures("like_a_cluster")
def test_edge_case_documents_round_trip_through_packing(spark):
    path = tokens.tokenizer_path(queries.TOKENIZER)
    pieces = tokens.tokenize_into_pieces(
        with_clashing_columns(make_documents(spark, EDGE_CASE_ROWS)).coalesce(2),
        path,
        2,
        64,
    )
    actual = []
    for sequence in packing.assemble_sequences(
        packing.pack(pieces, 64).pieces
    ).collect():
        parts = np.split(np.frombuffer(sequence.ids, "<u4"), sequence.offsets[1:])
        actual += [
            (doc_id, part.tolist())
            for doc_id, part in zip(sequence.doc_ids, parts, strict=True)
        ]
    tokenizer = Tokenizer.from_file(path)
    expected = []
    for doc_id, text in EDGE_CASE_ROWS:
        ids = [*tokenizer.encode(text or "").ids, 2]
        expected += [
            (doc_id, ids[max(end - 64, 0) : end]) for end in range(len(ids), 0, -64)
        ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_job_packs_all_tokens_near_optimally(spark, data_root):
    input_dir = str(data_root / "sf0.001")
    capacity = queries.SEQUENCE_TOKENS
    rows = queries.packed_pieces(spark, input_dir).collect()
    tokenizer = Tokenizer.from_file(tokens.tokenizer_path(queries.TOKENIZER))
    ids = {
        doc.doc_id: [*tokenizer.encode(doc.text).ids, 2]
        for doc in queries.read_documents(spark, input_dir).collect()
    }
    for row in rows:
        assert row.ids_crc32 == zlib.crc32(
            np.array(ids[row.doc_id][row.start : row.start + row.length], "<u4")
        )
        assert row.piece == -(-row.start // capacity) and (
            row.piece == 0 or row.length == capacity
        )
    total_tokens = sum(map(len, ids.values()))
    assert sum(row.length for row in rows) == total_tokens
    assert assert_packed(rows, capacity) <= 1.03 * total_tokens / capacity


def test_empty_input(spark):
    packed = packing.pack(create_literal_df(spark, [], "length long"), 8)
    assert packed.pieces.isEmpty() and packed.certificates.isEmpty()
