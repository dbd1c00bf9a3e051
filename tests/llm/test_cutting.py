"""Tests for removing marked spans from text."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from countyweave.llm.cutting import Spans, remove_marked_spans
from countyweave.llm.records import MAX_ID

MARKS_SCHEMA = (
    "array<struct<start int, end int, is_anchor boolean, kept_in long, kept_here boolean, kept_at int,"
    " kept_words binary>>"
)


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 29), st.integers(1, 6))))
def test_merges_overlapping_and_adjacent_spans_within_each_text(raw_spans):
    words_per_text = 10
    indexed_spans = [
        (start // words_per_text, start, length) for start, length in raw_spans
    ]
    spans = [
        (text_idx, start, min(start + length, (text_idx + 1) * words_per_text), start)
        for text_idx, start, length in indexed_spans
    ]
    covered = {word for _, start, end, _ in spans for word in range(start, end)}
    starts = sorted(
        word
        for word in covered
        if word % words_per_text == 0 or word - 1 not in covered
    )
    ends = sorted(
        word + 1
        for word in covered
        if (word + 1) % words_per_text == 0 or word + 1 not in covered
    )
    merged = Spans(*np.array(spans, np.int64).reshape(-1, 4).T).united()
    assert (merged.start.tolist(), merged.end.tolist(), merged.kept_in.tolist()) == (
        starts,
        ends,
        starts,
    )


def test_removed_spans_use_code_point_offsets_and_respect_text_boundaries(spark):
    def make_mark(start, end, kept_in, is_anchor=False):
        return start, end, is_anchor, kept_in, False, 0, None

    cases = [
        (
            "é𝔴 b\nc ü",
            [make_mark(1, 2, 7), make_mark(3, 4, 8)],
            ("é𝔴\nc", [(3, 4, 7), (7, 8, 8)], 2, 2),
        ),
        (
            "𝔴 b c d e",
            [make_mark(0, 2, MAX_ID, is_anchor=True)],
            ("d e", [(0, 5, None)], 3, 1),
        ),
        (None, None, (None, [], 0, 0)),
        ("a b c", [make_mark(1, 3, 5, is_anchor=True)], ("", [(0, 5, 5)], 3, 1)),
        ("left alone", [], (None, [], 0, 0)),
    ]
    marked_df = spark.createDataFrame(
        [case[:2] for case in cases], f"text string, marks {MARKS_SCHEMA}"
    ).coalesce(1)
    results = marked_df.select(
        remove_marked_spans(col("text"), col("marks"), anchor_words=2, reach=1)
    ).collect()
    assert [result for (result,) in results] == [case[2] for case in cases]
