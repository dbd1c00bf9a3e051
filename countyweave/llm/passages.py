"""Substring deduplication: remove repeated passages, keeping only their first occurrence in the corpus.

Paragraphs (lines of text) are compared using MinHash LSH banding (Broder, 1997). Candidate pairs are verified by
exact Jaccard similarity and grouped into connected components, and the first paragraph of each component is kept.

Paragraph matching misses passages that are embedded in a longer paragraph or split across short lines. To find
them, each text is also sampled for anchors: content-defined word n-grams (Groot Koerkamp and Pibiri, 2024),
selected so that two texts sharing a passage also share an anchor within it. Identical anchors are grouped along
with identical paragraphs, then extended word by word until the text diverges from the anchor's first occurrence.

A near-duplicate passage may have an edit in every anchor, but it still shares a seed: a shorter n-gram sampled the
same way. A seed's context is compared with that of its first occurrence, ignoring line breaks, and only spans that
meet the exact Jaccard similarity threshold are removed. Adjacent seeds need largely the same context from the
source text, so it is split into fixed-size pages that are each shuffled once per text that needs them.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    inline,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
)

from countyweave.llm import shingles
from countyweave.llm.batches import (
    limit_arrow_batch_size,
    get_text_buffers,
    slice_texts,
)
from countyweave.llm.bloom import bloom_filter_join
from countyweave.llm.cutting import remove_marked_spans
from countyweave.llm.growing import SeedContext, extend_seeds
from countyweave.llm.linking import collisions, verified_components
from countyweave.llm.records import nest_row, document_key_columns, unnest_row
from countyweave.operators.skew import (
    get_shuffle_partitions,
    salted_join,
    with_group_totals,
)
from countyweave.session import defaults
from countyweave.storage.scratch import materialize, tidies_up

TEXT_KEY = ["doc", "version"]
# Offsets are in words. Paragraphs have LSH bands; anchors and seeds have a context hash (``setting``).
UNITS_SCHEMA = "doc long, version long, start int, end int, digest long, setting int, is_seed boolean, bands array<long>"
# ``key`` is the page number within the text for pages, and the unit's digest for all other excerpts.
EXCERPTS_SCHEMA = "doc long, version long, is_page boolean, key long, content binary"
NEAR_DUPLICATES_SCHEMA = "doc long, version long, start long, end long, kept_in long, kept_here boolean, kept_at long"
PAGE_WORDS = 64
# Every step is materialized, so clean up shuffle files eagerly. By default, Spark keeps them until garbage collection.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class NearDuplicate(NamedTuple):
    """A match extended from word offset ``seed``, with its spans in the text at index ``owner`` and the source text."""

    owner: int
    kept_in: int
    kept_version: int
    seed: int
    start: int
    end: int
    kept_at: int
    kept_end: int


@dataclass(frozen=True)
class PassageRules:
    """Thresholds and tuning parameters for detecting repeated passages.

    Paragraphs of at least ``min_words`` are duplicates if their sets of ``shingle_words``-word shingles meet the
    Jaccard ``similarity`` threshold. LSH banding uses at most ``max_hashes`` and is tuned to reach ``recall`` for
    pairs at the threshold; more similar pairs have higher recall. Exact matches of ``min_words`` are found at any
    position. Shorter matches may be found too, but none below :attr:`anchor_words` (about two thirds as long).
    Near duplicates of ``min_words`` that span lines or cover only part of one use the same ``similarity`` threshold.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    recall: float = 0.999
    max_hashes: int = 64
    block_size: int = 256

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or self.stride < 1:
            raise ValueError(
                "A shingle needs a word, and a passage two words more than a shingle."
            )

    @property
    def stride(self) -> int:
        """Maximum distance between adjacent anchors, in words."""
        return (self.min_words - self.shingle_words + 1) // 3

    @property
    def anchor_words(self) -> int:
        """Anchor length in words."""
        return 2 * self.stride + self.shingle_words

    @property
    def reach(self) -> int:
        """Maximum number of words a shared passage can extend beyond its outermost anchors."""
        return self.stride - 1

    @property
    def seed_stride(self) -> int:
        """Maximum distance between adjacent seeds: a third of the consecutive shingles near duplicates must share.

        Each gap between matching runs changes shingles in both texts, so more gaps require more shared shingles.
        """
        num_shingles = self.min_words - self.shingle_words + 1
        mismatches_per_gap = 2 * (self.shingle_words - 1)
        min_shared = 2 * num_shingles * self.similarity / (1 + self.similarity)
        shared_per_gap = (
            mismatches_per_gap * self.similarity / (1 - self.similarity)
            if self.similarity < 1
            else 2 * num_shingles
        )
        min_run_length = min(
            max(min_shared, num_gaps * shared_per_gap) / (num_gaps + 1)
            for num_gaps in range(num_shingles)
        )
        return max(math.ceil(min_run_length) // 3, 1)

    @cached_property
    def seed_words(self) -> int:
        """Seed length in words."""
        return 2 * self.seed_stride + self.shingle_words


@tidies_up
def remove_repeated_passages(
    docs: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Remove passages from each document's ``text`` that occur earlier in the corpus or in the same text.

    ``removed`` lists the removed spans as code point offsets into the original text, each with the document that
    retains the passage (``kept_in``). ``removed_words`` counts the removed words, and ``shared_passages`` counts the
    text's repeated passages, including first occurrences. Documents are ordered by ascending ID, nulls last. Only
    texts involved in a match are shuffled.

    Null, empty and short texts are unchanged; long texts are processed in full. A text may end up empty. Rows with
    the same ID and text are treated as one document and get the same result. Empty input returns no rows.
    """
    limit_arrow_batch_size(docs.sparkSession)
    with defaults(docs.sparkSession, SHUFFLE_CLEANUP_CONF):
        marks = _find_marks(docs.select(*document_key_columns(), "text"), rules)
    marked = bloom_filter_join(
        nest_row(docs, *document_key_columns()), marks, TEXT_KEY, "left"
    )
    marked_text = when(isnotnull("marks"), col("row.text"))
    deduplicated = marked.select(
        "row",
        remove_marked_spans(
            marked_text, col("marks"), rules.anchor_words, rules.reach
        ).alias("outcome"),
    )
    return unnest_row(
        deduplicated,
        text=coalesce("outcome.text", "row.text"),
        removed=coalesce("outcome.removed", array()),
        removed_words=coalesce("outcome.removed_words", lit(0)),
        shared_passages=coalesce("outcome.shared", lit(0)),
    )


@tidies_up
def _find_marks(texts: DataFrame, rules: PassageRules) -> DataFrame:
    """Return the matched spans (``marks``) for every text that contains a repeated passage."""
    occurrences, lsh_collisions = _find_candidates(texts, rules)
    firsts = _first_occurrences(occurrences)
    excerpts, pages = _extract_excerpts(texts, firsts, rules)

    bucket_members = lsh_collisions.join(
        excerpts.withColumnRenamed("digest", "node"), "node"
    )
    components = verified_components(
        bucket_members,
        partial(_meets_similarity_threshold, rules=rules),
        rules.block_size,
    )
    seeds = _seeds_with_pages(
        occurrences.filter("is_seed"), firsts.filter("first.is_seed"), pages, rules
    )
    near_duplicates = _find_near_duplicates(texts, seeds, rules)
    return _build_marks(
        occurrences.filter("NOT is_seed"),
        firsts.filter("NOT first.is_seed"),
        components,
        excerpts,
        near_duplicates,
    )


@tidies_up
def _find_candidates(
    texts: DataFrame, rules: PassageRules
) -> tuple[DataFrame, DataFrame]:
    """Return candidate duplicate units and paragraph LSH collisions. The much larger units table is dropped on exit."""
    banding = shingles.tune_banding(rules.similarity, rules.recall, rules.max_hashes)
    units = materialize(
        texts.mapInArrow(
            partial(_extract_units, rules=rules, banding=banding), UNITS_SCHEMA
        ),
        "units",
    )
    paragraphs = materialize(
        units.filter("bands IS NOT NULL").select("digest", "bands").distinct(),
        "signatures",
    )
    lsh_collisions = collisions(
        paragraphs.selectExpr("digest AS node", "explode(bands) AS bucket")
    )
    return (
        _find_repeated_occurrences(units.drop("bands"), lsh_collisions),
        lsh_collisions,
    )


def _find_repeated_occurrences(
    units: DataFrame, lsh_collisions: DataFrame
) -> DataFrame:
    """Filter to repeated paragraphs and anchors, seeds with multiple contexts, and paragraphs with LSH collisions."""
    occurrence_count = count("*").alias("places")
    non_seed_counts = (
        units.filter("NOT is_seed")
        .groupBy("digest")
        .agg(occurrence_count, expr("count(*) > 1 AS recurs"))
    )
    seed_counts = (
        units.filter("is_seed")
        .groupBy("digest")
        .agg(occurrence_count, expr("min(setting) < max(setting) AS recurs"))
    )
    repeated = (
        non_seed_counts.union(seed_counts)
        .filter("recurs")
        .selectExpr("digest", "places", "false AS collides")
    )
    by_digest = repeated.union(lsh_collisions.selectExpr("node", "1L", "true")).groupBy(
        "digest"
    )
    candidates = materialize(
        by_digest.agg(expr("max(places) AS places"), expr("max(collides) AS collides")),
        "repeated",
    )
    occurrences = bloom_filter_join(
        units,
        candidates.drop("places"),
        ["digest"],
        "inner",
        hot_keys=_has_hot_digest(candidates),
    )
    return materialize(occurrences, "occurrences")


def _has_hot_digest(counted: DataFrame) -> bool:
    """Check whether any digest exceeds one shuffle partition's share of rows. If not, joins can skip skew detection."""
    max_count, total_count = counted.agg(F.max("places"), F.sum("places")).first()
    return (
        total_count is not None
        and max_count * get_shuffle_partitions(counted) > total_count
    )


def _join_on_digest(
    occurrences: DataFrame, sources: DataFrame, counted: DataFrame
) -> DataFrame:
    if _has_hot_digest(counted):
        return salted_join(occurrences, sources, ["digest"])
    return occurrences.join(sources, "digest")


def _first_occurrences(occurrences: DataFrame) -> DataFrame:
    """Return the ``first`` occurrence and the occurrence count (``places``) for each digest.

    ``recurs`` flags digests found at multiple positions, and ``needed`` flags those that require an excerpt.
    """
    position_hash = "xxhash64(doc, version, start)"
    aggregations = (
        expr("count(*) AS places"),
        expr("min(struct(doc, version, start, end, setting, is_seed)) AS first"),
        expr(f"min({position_hash}) < max({position_hash}) AS recurs"),
        expr("max(collides) OR min(setting) < max(setting) AS needed"),
    )
    return materialize(occurrences.groupBy("digest").agg(*aggregations), "firsts")


def _extract_excerpts(
    texts: DataFrame, firsts: DataFrame, rules: PassageRules
) -> tuple[DataFrame, DataFrame]:
    """Extract word hashes (``content``) as two DataFrames: unit excerpts and seed context pages.

    Unit excerpts cover paragraphs with LSH collisions and the words around anchors that have multiple contexts.
    """
    margin = f"if(setting IS NULL, 0, {rules.reach})"
    required = firsts.filter("needed").select("digest", "first.*")
    units = required.filter("NOT is_seed").selectExpr(
        *TEXT_KEY,
        "false AS is_page",
        "digest AS key",
        f"greatest(start - {margin}, 0) AS start",
        f"end + {margin} AS end",
    )
    pages = required.filter("is_seed").withColumn(
        "page", _explode_context_pages("start", rules)
    )
    pages = pages.selectExpr(
        *TEXT_KEY, "true", "page", f"page * {PAGE_WORDS}", f"(page + 1) * {PAGE_WORDS}"
    )
    requested_spans = units.union(pages.distinct()).groupBy(TEXT_KEY)
    requested_spans = requested_spans.agg(
        expr("collect_list(struct(is_page, key, start, end)) AS wishes")
    )
    source_texts = bloom_filter_join(
        texts, materialize(requested_spans, "wishes"), TEXT_KEY, "inner"
    ).dropDuplicates(TEXT_KEY)
    excerpts = materialize(
        source_texts.mapInArrow(_excerpt_batches, EXCERPTS_SCHEMA), "excerpts"
    )
    return (
        excerpts.filter("NOT is_page").selectExpr("key AS digest", "content"),
        excerpts.filter("is_page").selectExpr(
            "doc AS kept_in", "version AS kept_version", "key AS page", "content"
        ),
    )


def _explode_context_pages(start: str, rules: PassageRules) -> Column:
    """Explode to one row per page overlapping the context window of the seed at word offset ``start``."""
    first_word = f"greatest({start} - {rules.min_words}, 0)"
    last_word = f"({start} + {rules.seed_words + rules.min_words - 1})"
    return expr(
        f"explode(sequence({first_word} DIV {PAGE_WORDS}, {last_word} DIV {PAGE_WORDS}))"
    )


def _get_canonical_occurrences(firsts: DataFrame, components: DataFrame) -> DataFrame:
    """Map each duplicate digest to its canonical occurrence: the first in its connected component."""
    paragraphs = firsts.filter("first.setting IS NULL").join(
        components.toDF("digest", "root"), "digest", "left"
    )
    with_roots = materialize(
        paragraphs.withColumn("root", coalesce("root", "digest")), "paragraphs"
    )
    with_canonical = with_group_totals(
        with_roots,
        ["root"],
        F.min("first").alias("keeper"),
        count("*").alias("variants"),
    )
    anchors = firsts.filter(
        "first.setting IS NOT NULL AND NOT first.is_seed AND recurs"
    ).select("digest", "first")
    return (
        with_canonical.filter("recurs OR variants > 1")
        .select("digest", "keeper")
        .union(anchors)
    )


@tidies_up
def _seeds_with_pages(
    seeds: DataFrame, firsts: DataFrame, pages: DataFrame, rules: PassageRules
) -> DataFrame:
    """Collect each text's ``seeds`` whose context differs from their first occurrence, with sorted source ``pages``."""
    sources = firsts.selectExpr(
        "digest",
        "first.doc AS kept_in",
        "first.version AS kept_version",
        "first.start AS kept_at",
        "first.setting AS kept_setting",
    )
    seed_matches = _join_on_digest(seeds, sources, firsts).filter(
        "setting <> kept_setting"
    )
    is_same_text = "kept_in = doc AND kept_version = version AS kept_here"
    seeds_agg = expr(
        f"collect_set(struct(start, kept_in, kept_version, kept_at, {is_same_text})) AS seeds"
    )
    seeds_by_text = materialize(seed_matches.groupBy(TEXT_KEY).agg(seeds_agg), "seeds")

    page_key = ["kept_in", "kept_version", "page"]
    required_pages = seeds_by_text.select(*TEXT_KEY, inline("seeds")).withColumn(
        "page", _explode_context_pages("kept_at", rules)
    )
    required_pages = materialize(
        required_pages.select(*TEXT_KEY, *page_key).distinct(), "wanted-pages"
    )
    sorted_pages = sort_array(collect_list(struct(*page_key, "content"))).alias("pages")
    pages_by_text = (
        salted_join(required_pages, pages, page_key).groupBy(TEXT_KEY).agg(sorted_pages)
    )
    return materialize(seeds_by_text.join(pages_by_text, TEXT_KEY), "seeds-with-pages")


def _find_near_duplicates(
    texts: DataFrame, seeds: DataFrame, rules: PassageRules
) -> DataFrame:
    """Return a ``mark`` for each near-duplicate passage around a seed, and one for the source passage it matches."""
    texts_with_seeds = bloom_filter_join(texts, seeds, TEXT_KEY, "inner")
    return texts_with_seeds.mapInArrow(
        partial(_near_duplicate_batches, rules=rules), NEAR_DUPLICATES_SCHEMA
    ).selectExpr(
        *TEXT_KEY,
        "struct(int(start) AS start, int(end) AS end, false AS is_anchor, kept_in, kept_here,"
        " int(kept_at) AS kept_at, binary(NULL) AS kept_words) AS mark",
    )


def _build_marks(
    occurrences: DataFrame,
    firsts: DataFrame,
    components: DataFrame,
    excerpts: DataFrame,
    near_duplicates: DataFrame,
) -> DataFrame:
    """Collect each text's duplicate spans, attaching the canonical context words to anchors whose context differs."""
    sources = (
        _get_canonical_occurrences(firsts, components)
        .join(excerpts, "digest", "left")
        .selectExpr(
            "digest", "keeper", "if(keeper.setting IS NULL, NULL, content) AS content"
        )
    )
    mark = struct(
        "start",
        "end",
        expr("setting IS NOT NULL AS is_anchor"),
        expr("keeper.doc AS kept_in"),
        expr("keeper.doc = doc AND keeper.version = version AS kept_here"),
        expr("keeper.start AS kept_at"),
        expr("if(setting <> keeper.setting, content, NULL) AS kept_words"),
    )
    marks = (
        _join_on_digest(occurrences, sources, firsts)
        .select(*TEXT_KEY, mark.alias("mark"))
        .union(near_duplicates)
    )
    return materialize(
        marks.groupBy(TEXT_KEY).agg(collect_set("mark").alias("marks")), "marks"
    )


def _extract_units(
    batches: Iterator[pa.RecordBatch], rules: PassageRules, banding: shingles.Banding
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_texts(batch["text"]):
            yield from _extract_batch_units(batch[chunk], rules, banding)


def _extract_batch_units(
    batch: pa.RecordBatch, rules: PassageRules, banding: shingles.Banding
) -> Iterator[pa.RecordBatch]:
    words = shingles.split_words(batch["text"])
    hashes = shingles.shingle_hashes(words.hashes, rules.shingle_words)
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes)])
    word_to_row = np.repeat(np.arange(len(batch)), np.diff(words.text_bounds))
    shingle_overlap = rules.shingle_words - 1

    def hash_spans(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (prefix_sums[ends - shingle_overlap] - prefix_sums[starts]).view(
            np.int64
        )

    def build_batch(
        starts: np.ndarray,
        ends: np.ndarray,
        context_hashes: pa.Array,
        bands: pa.Array,
        is_seed: bool,
    ) -> pa.RecordBatch:
        row_idx = word_to_row[starts]
        start, end = (
            (offsets - words.text_bounds[row_idx]).astype(np.int32)
            for offsets in (starts, ends)
        )
        columns = {
            "start": start,
            "end": end,
            "digest": hash_spans(starts, ends) ^ is_seed,
            "setting": context_hashes,
        }
        columns |= {"is_seed": np.full(len(starts), is_seed), "bands": bands}
        return pa.record_batch(
            {name: batch[name].take(row_idx) for name in TEXT_KEY} | columns
        )

    long_lines = np.flatnonzero(np.diff(words.line_bounds) >= rules.min_words)
    starts, ends = words.line_bounds[long_lines], words.line_bounds[long_lines + 1]
    band_keys = shingles.band_hashes(hashes, starts, ends - shingle_overlap, banding)
    bands = pa.FixedSizeListArray.from_arrays(band_keys.ravel(), banding.bands).cast(
        pa.list_(pa.int64())
    )
    yield build_batch(
        starts, ends, pa.nulls(len(starts), pa.int32()), bands, is_seed=False
    )

    for stride, margin, is_seed in (rules.stride, rules.reach, False), (
        rules.seed_stride,
        rules.min_words,
        True,
    ):
        minima = shingles.window_minima(hashes, 3 * stride)
        windows = np.flatnonzero(
            word_to_row[: len(minima)] == word_to_row[len(word_to_row) - len(minima) :]
        )
        starts = np.flatnonzero(
            np.bincount(windows + (minima[windows] - windows) % stride)
        )
        ends = starts + 2 * stride + rules.shingle_words
        context_starts = np.maximum(
            starts - margin, words.text_bounds[word_to_row[starts]]
        )
        context_ends = np.minimum(
            ends + margin, words.text_bounds[word_to_row[starts] + 1]
        )
        context_hashes = (
            hash_spans(context_starts, context_ends) + starts - context_starts
        ).astype(np.int32)
        yield build_batch(
            starts,
            ends,
            pa.array(context_hashes),
            pa.nulls(len(starts), bands.type),
            is_seed,
        )


def _excerpt_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_texts(batch["text"]):
            words = shingles.split_words(batch["text"][chunk])
            hashes_by_row = np.split(words.hashes, words.text_bounds[1:-1])
            row_idx, is_page, key, starts, ends = _flatten_struct_lists(
                batch["wishes"][chunk], "is_page", "key", "start", "end"
            )
            spans = zip(row_idx.tolist(), starts.tolist(), ends.tolist(), strict=True)
            content = pa.array(
                [hashes_by_row[i][start:end].tobytes() for i, start, end in spans],
                pa.binary(),
            )
            columns = {"is_page": is_page, "key": key, "content": content}
            yield pa.record_batch(
                {name: batch[name][chunk].take(row_idx) for name in TEXT_KEY} | columns
            )


def _flatten_struct_lists(lists: pa.ListArray, *names: str) -> list[np.ndarray]:
    """Flatten ``lists`` of structs into an array of parent row indices, followed by one array per named field."""
    row_idx = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    structs = lists.flatten()
    return [
        row_idx,
        *(structs.field(name).to_numpy(zero_copy_only=False) for name in names),
    ]


def _near_duplicate_batches(
    batches: Iterator[pa.RecordBatch], rules: PassageRules
) -> Iterator[pa.RecordBatch]:
    names = [column.split()[0] for column in NEAR_DUPLICATES_SCHEMA.split(",")]
    for batch in batches:
        for chunk in slice_texts(batch["text"]):
            words, marks = shingles.split_words(batch["text"][chunk]), set()
            text_keys = list(
                zip(*(batch[name][chunk].to_pylist() for name in TEXT_KEY), strict=True)
            )
            word_counts = np.diff(words.text_bounds).tolist()
            matches = _extend_seed_matches(
                words, batch["seeds"][chunk], batch["pages"][chunk], rules
            )
            for (row_idx, _, _), pair_matches in groupby(
                matches, attrgetter("owner", "kept_in", "kept_version")
            ):
                marks.update(
                    _near_duplicate_marks(
                        text_keys[row_idx], word_counts[row_idx], pair_matches, rules
                    )
                )
            if marks:
                yield pa.record_batch(
                    [list(column) for column in zip(*marks, strict=True)], names=names
                )


def _extend_seed_matches(
    words: shingles.Words, seeds: pa.ListArray, pages: pa.ListArray, rules: PassageRules
) -> Iterator[NearDuplicate]:
    """Extend each seed in a batch to its maximal near-duplicate spans, ordered by text, source text and seed."""
    shingle_overlap = rules.shingle_words - 1
    margin = rules.min_words
    seed_length = rules.seed_words
    fields = "start", "kept_in", "kept_version", "kept_at", "kept_here"
    row_idx, start, source_doc, source_version, source_start, is_same_text = (
        _flatten_struct_lists(seeds, *fields)
    )
    text_start = words.text_bounds[row_idx]
    text_end = words.text_bounds[row_idx + 1]
    context = SeedContext(
        shingles.shingle_hashes(words.hashes, rules.shingle_words),
        text_start + start,
        text_start,
        text_end - shingle_overlap,
    )

    content, offsets = get_text_buffers(pages.flatten().field("content"))
    source_words = content.view(words.hashes.dtype)
    page_bounds = offsets // source_words.itemsize
    page_lookup = {
        key: i
        for i, key in enumerate(
            _rows(*_flatten_struct_lists(pages, "kept_in", "kept_version", "page"))
        )
    }
    page_idx = np.array(
        [
            page_lookup[key]
            for key in _rows(
                row_idx, source_doc, source_version, source_start // PAGE_WORDS
            )
        ]
    )
    # A seed's context pages are contiguous. Pages that extend past the end of the text are truncated or empty.
    seed_offset = page_bounds[page_idx] + source_start % PAGE_WORDS
    context_end = page_bounds[
        page_idx
        + (source_start % PAGE_WORDS + seed_length + margin - 1) // PAGE_WORDS
        + 1
    ]
    source_context = SeedContext(
        shingles.shingle_hashes(source_words, rules.shingle_words),
        seed_offset,
        seed_offset - source_start,
        context_end - shingle_overlap,
    )

    max_extension = np.where(
        is_same_text, start - source_start - seed_length, 2 * margin
    )
    extensions = extend_seeds(
        context,
        source_context,
        max_extension,
        seed_length - shingle_overlap,
        margin,
        rules.min_words - seed_length,
        rules.similarity,
    )
    seed_idx, left, right, source_left, source_right = extensions.T
    sort_keys = (
        row_idx[seed_idx],
        source_doc[seed_idx],
        source_version[seed_idx],
        start[seed_idx],
    )
    spans = start[seed_idx] - left, start[seed_idx] + seed_length + right
    source_spans = (
        source_start[seed_idx] - source_left,
        source_start[seed_idx] + seed_length + source_right,
    )
    return map(
        NearDuplicate,
        *np.stack([*sort_keys, *spans, *source_spans])[
            :, np.lexsort(sort_keys[::-1])
        ].tolist(),
    )


def _rows(*columns: np.ndarray) -> Iterator[tuple]:
    return zip(*(column.tolist() for column in columns), strict=True)


def _near_duplicate_marks(
    text_key: tuple, length: int, matches: Iterator[NearDuplicate], rules: PassageRules
) -> Iterator[tuple]:
    """Yield ``NEAR_DUPLICATES_SCHEMA`` rows for a text pair, skipping seeds whose context is already fully marked."""
    matches_by_seed = [
        (seed, list(seed_matches))
        for seed, seed_matches in groupby(matches, attrgetter("seed"))
    ]
    covered = bytearray(length)
    # Process uncovered seeds first so that the second pass emits few additional marks.
    for ordered_seeds, margin in (matches_by_seed, 0), (
        matches_by_seed[::-1],
        rules.min_words,
    ):
        for seed, seed_matches in ordered_seeds:
            if (
                0
                not in covered[max(seed - margin, 0) : seed + rules.seed_words + margin]
            ):
                continue
            for match in seed_matches:
                source_key = match.kept_in, match.kept_version
                covered[match.start : match.end] = b"\1" * (match.end - match.start)
                yield *text_key, match.start, match.end, match.kept_in, text_key == source_key, match.kept_at
                yield *source_key, match.kept_at, match.kept_end, match.kept_in, True, match.kept_at


def _meets_similarity_threshold(
    contents: list[bytes], probes: np.ndarray, targets: np.ndarray, rules: PassageRules
) -> np.ndarray:
    paragraphs = (np.frombuffer(content, np.uint32) for content in contents)
    shingle_sets = [
        np.unique(shingles.shingle_hashes(words, rules.shingle_words))
        for words in paragraphs
    ]
    return shingles.jaccard(shingle_sets, probes, targets) >= rules.similarity
