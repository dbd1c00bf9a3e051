"""Tests for the homomorphic multiset hash."""

import pytest
from pyspark.sql.functions import col, lit

from countyweave.llm import fingerprints
from countyweave.llm.fingerprints import fingerprint
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, with_clashing_columns


def of(text):
    return fingerprint(lit(text).cast("string"))


def evaluate(spark, *columns):
    return list(spark.range(1).select(*columns).first())


def test_fingerprint_depends_only_on_paragraph_multiset(spark):
    original, reordered, *others = evaluate(
        spark, *map(of, ["a\nb\na", "\nb\n\na\na", "a\nb", "a b\na", "a\nb\nb"])
    )
    assert original == reordered
    assert len({tuple(lanes) for lanes in [original, *others]}) == 4


def test_texts_without_paragraphs_have_zero_fingerprint(spark):
    assert (
        evaluate(spark, of(None), of(""), of("\n\n")) == [[0] * fingerprints.LANES] * 3
    )


def test_incremental_updates_match_full_recompute(spark):
    updated = fingerprints.remove_paragraphs(
        fingerprints.add_paragraphs(of("a\nb\nc"), lit("d\nb")), lit("c\na")
    )
    actual, expected = evaluate(spark, updated, of("b\nb\nd"))
    assert actual == expected


def test_lanes_wrap_on_overflow_and_round_trip_through_hex(spark):
    boundary_values = [2**31 - 1, -(2**31)] * (fingerprints.LANES // 2)
    encoded = fingerprints.to_hex(
        fingerprints.add_paragraphs(lit(boundary_values), lit("a"))
    )
    assert evaluate(
        spark, fingerprints.remove_paragraphs(fingerprints.from_hex(encoded), lit("a"))
    ) == [boundary_values]


def test_similarity_approximates_paragraph_overlap(spark):
    def fingerprint_range(start):
        return of("\n".join(map(str, range(start, start + 200))))

    pairs = [
        (fingerprint_range(0), fingerprint_range(shift)) for shift in (0, 1, 100, 200)
    ] + [(of(""), of(None)), (of(""), of("a"))]
    identical, near_duplicate, half_overlap, disjoint, both_empty, one_empty = evaluate(
        spark, *(fingerprints.fingerprint_similarity(*pair) for pair in pairs)
    )
    assert (identical, both_empty, one_empty) == (1, 1, 0)
    assert (
        0.98 < near_duplicate < 1
        and half_overlap == pytest.approx(0.5, abs=0.2)
        and 0 <= disjoint < 0.25
    )


def test_group_fingerprint_is_sum_of_document_fingerprints(spark):
    docs = with_clashing_columns(make_documents(spark, EDGE_CASE_ROWS))
    concatenated = make_documents(
        spark, [(1, "\n".join(text or "" for _, text in reversed(EDGE_CASE_ROWS)))]
    )
    assert (
        fingerprints.group_fingerprints(docs).first()[0]
        == concatenated.select(fingerprint(col("text"))).first()[0]
    )
    by_id = dict(fingerprints.group_fingerprints(docs, ["doc_id"]).collect())
    assert [by_id[None], by_id[9005]] == evaluate(
        spark, of(EDGE_CASE_ROWS[8][1]), of(f"{EDGE_CASE_ROWS[4][1]}\n" * 2)
    )


def test_empty_input(spark):
    assert (
        fingerprints.group_fingerprints(make_documents(spark, [])).first()[0]
        == [0] * fingerprints.LANES
    )
    assert fingerprints.group_fingerprints(
        make_documents(spark, []), ["doc_id"]
    ).isEmpty()
