"""Remove marked spans from texts. Span expansion and merging are vectorized over each slice of texts."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from countyweave.llm.batches import get_text_buffers, slice_texts
from countyweave.llm.records import MAX_ID
from countyweave.llm.shingles import Words, split_words

RESULT_SCHEMA = "text string, removed array<struct<start long, end long, kept_in long>>, removed_words long, shared long"


class Spans(NamedTuple):
    """Word ranges in a slice of texts. ``owner`` is the text index; ``kept_in`` is the document retaining the span."""

    owner: np.ndarray
    start: np.ndarray
    end: np.ndarray
    kept_in: np.ndarray

    def take(self, indexer: np.ndarray) -> "Spans":
        """Select spans by index array or boolean mask."""
        return Spans(*(values[indexer] for values in self))

    def united(self) -> "Spans":
        """Sort and merge overlapping or adjacent spans per text. Each merged span uses its first span's ``kept_in``."""
        spans = self.take(np.lexsort((self.kept_in, self.end, self.start)))
        running_max_end = np.maximum.accumulate(spans.end)
        is_group_start = np.ones(len(running_max_end), bool)
        is_group_start[1:] = (spans.start[1:] > running_max_end[:-1]) | (
            spans.owner[1:] != spans.owner[:-1]
        )
        return spans.take(is_group_start)._replace(
            end=running_max_end[np.roll(is_group_start, -1)]
        )


def remove_marked_spans(
    text: Column, marks: Column, anchor_words: int, reach: int
) -> Column:
    """Remove the spans in ``marks`` from ``text`` and return a ``RESULT_SCHEMA`` struct.

    A mark covers the word range [``start``, ``end``). Its retained occurrence is in document ``kept_in`` at word
    offset ``kept_at``; ``kept_here`` is true if that is the same text. A mark with ``is_anchor`` set is extended by
    up to ``reach`` words on each side while they match ``kept_words``, the word hashes around the retained
    occurrence. A null ``kept_words`` means all words match. The result's text is null if nothing was removed.
    """
    schema = StructType.fromDDL(RESULT_SCHEMA)
    result_type = to_arrow_type(schema)

    @arrow_udf(schema)
    def remove_passages(texts: pa.Array, marks: pa.Array) -> pa.Array:
        results = [
            _build_removal_results(texts[chunk], marks[chunk], anchor_words, reach)
            for chunk in slice_texts(texts)
        ]
        return pa.chunked_array(
            [result.cast(result_type) for result in results], result_type
        ).combine_chunks()

    return remove_passages(text, marks)


def _build_removal_results(
    texts: pa.Array, marks_by_text: pa.ListArray, anchor_words: int, reach: int
) -> pa.StructArray:
    words = split_words(texts)
    marks = marks_by_text.flatten()
    text_indices = np.repeat(
        np.arange(len(texts)), marks_by_text.value_lengths().fill_null(0).to_numpy()
    )
    shared_spans = _expand_spans(words, text_indices, marks, reach)

    kept_here, kept_at, mark_start = _extract_fields(
        marks, "kept_here", "kept_at", "start"
    )
    protected_end = np.where(
        kept_here, words.text_bounds[text_indices] + kept_at + anchor_words, 0
    )
    is_retained = kept_here & (kept_at == mark_start)
    removals = (
        shared_spans._replace(start=np.maximum(shared_spans.start, protected_end))
        .take(~is_retained)
        .united()
    )

    removed_words = np.bincount(
        removals.owner, removals.end - removals.start, len(texts)
    ).astype(np.int64)
    shared_counts = np.bincount(shared_spans.united().owner, minlength=len(texts))
    columns = [*_remove_spans(texts, words, removals), removed_words, shared_counts]
    return pa.StructArray.from_arrays(
        columns, ["text", "removed", "removed_words", "shared"]
    )


def _extract_fields(marks: pa.StructArray, *names: str) -> list[np.ndarray]:
    return [marks.field(name).to_numpy(zero_copy_only=False) for name in names]


def _expand_spans(
    words: Words, text_indices: np.ndarray, marks: pa.StructArray, reach: int
) -> Spans:
    """Convert marks to spans, extending anchors over adjacent words that match the retained occurrence."""
    start, end, is_anchor, kept_at, kept_in = _extract_fields(
        marks, "start", "end", "is_anchor", "kept_at", "kept_in"
    )
    text_start = words.text_bounds[text_indices]
    text_end = words.text_bounds[text_indices + 1]
    start, end = text_start + start, text_start + end
    left, right = (
        np.minimum(available, reach) * is_anchor
        for available in (start - text_start, text_end - end)
    )

    data, byte_offsets = get_text_buffers(marks.field("kept_words"))
    context_hashes = data.view(words.hashes.dtype)
    word_offsets = byte_offsets // context_hashes.itemsize
    prefix_length = np.minimum(kept_at, reach)
    shift = word_offsets[:-1] + prefix_length - start

    def count_matches(origin: np.ndarray, step: int, limit: np.ndarray) -> np.ndarray:
        counts = np.zeros_like(limit)
        active = np.arange(len(limit))
        while len(active := active[counts[active] < limit[active]]):
            positions = origin[active] + step * counts[active]
            active = active[
                words.hashes[positions] == context_hashes[positions + shift[active]]
            ]
            counts[active] += 1
        return counts

    has_context = np.diff(word_offsets) > 0
    left = np.where(
        has_context,
        count_matches(start - 1, -1, np.minimum(left, prefix_length) * has_context),
        left,
    )
    right = np.where(
        has_context,
        count_matches(
            end, 1, np.minimum(right, word_offsets[1:] - shift - end) * has_context
        ),
        right,
    )
    return Spans(text_indices, start - left, end + right, kept_in)


def _remove_spans(
    texts: pa.Array, words: Words, spans: Spans
) -> tuple[pa.Array, pa.ListArray]:
    """Return each text with ``spans`` removed (null if unchanged), and its removed ranges as code point offsets."""
    data, offsets = get_text_buffers(texts)
    byte_ranges = np.column_stack(
        [words.starts[spans.start], words.ends[spans.end - 1]]
    )
    span_offsets = np.searchsorted(spans.owner, np.arange(len(texts) + 1))

    encoded = data.tobytes()
    cleaned_texts = [None] * len(texts)
    for i, (lo, hi) in enumerate(pairwise(span_offsets.tolist())):
        if lo < hi:
            boundaries = [
                offsets[i],
                *byte_ranges[lo:hi].ravel().tolist(),
                offsets[i + 1],
            ]
            retained_ranges = zip(boundaries[::2], boundaries[1::2], strict=True)
            cleaned_texts[i] = _join_segments(
                [encoded[start:end] for start, end in retained_ranges]
            )

    continuation_bytes = np.flatnonzero(data >> 6 == 0b10)
    char_ranges, char_offsets = (
        pos - np.searchsorted(continuation_bytes, pos) for pos in (byte_ranges, offsets)
    )
    start, end = char_ranges.T - char_offsets[spans.owner]
    kept_in = pa.array(spans.kept_in, mask=spans.kept_in == MAX_ID)
    removed = pa.StructArray.from_arrays(
        [start, end, kept_in], ["start", "end", "kept_in"]
    )
    return pa.array(cleaned_texts, pa.string()), pa.ListArray.from_arrays(
        span_offsets, removed
    )


def _join_segments(segments: list[bytes]) -> bytes:
    """Join stripped segments with a newline if the whitespace between them contained one, otherwise a space."""
    parts, gap = [], b""
    for segment in segments:
        stripped = segment.strip()
        gap += segment[: len(segment) - len(segment.lstrip())]
        if stripped:
            parts += [b"\n" if b"\n" in gap else b" ", stripped]
            gap = segment[len(segment.rstrip()) :]
    return b"".join(parts[1:])
