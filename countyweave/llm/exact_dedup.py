"""Exact deduplication by two-pass Bloom filtering."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, count, regexp_replace, sha2

from countyweave.llm import bloom
from countyweave.llm.records import (
    WHITESPACE_CHARS,
    nest_row,
    text_or_empty,
    unnest_row,
)
from countyweave.operators.ordering import top_per_group
from countyweave.operators.skew import with_group_totals
from countyweave.storage.scratch import materialize, tidies_up

# Matches any whitespace run except a single space, which is by far the most common and needs no replacement.
IRREGULAR_WHITESPACE_PATTERN = (
    rf"[{WHITESPACE_CHARS}](?:[{WHITESPACE_CHARS}]+|(?<!\x20))"
)


def text_digest() -> Column:
    """Return the SHA-256 hex digest of a document's text, with each whitespace run collapsed to one space."""
    return sha2(regexp_replace(text_or_empty(), IRREGULAR_WHITESPACE_PATTERN, " "), 256)


@tidies_up
def copy_groups(docs: DataFrame, filter_bytes: int = bloom.MAX_BYTES) -> DataFrame:
    """Return each document's duplicate group: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    The first pass adds the digests to a counting Bloom filter. The second shuffles and groups only the
    candidate duplicates; all other rows form singleton groups and skip the shuffle.
    ``filter_bytes`` caps the size of the broadcast filter and does not affect the result.

    Null text is treated as empty, and texts are hashed in full regardless of length. The smallest id in each
    group is kept, with nulls ordered last. Duplicate input rows all count towards ``group_size`` and produce
    identical output rows. Empty input returns no rows. Other columns are ignored.
    """
    unique_df, candidates = _split_duplicate_candidates(docs, filter_bytes)
    aggregates = F.min("doc_id").alias("keep_id"), count("*").alias("group_size")
    candidate_groups = with_group_totals(
        materialize(candidates, "suspects"), ["text_sha256"], *aggregates
    )
    groups = candidate_groups.unionByName(
        unique_df.selectExpr("*", "doc_id AS keep_id", "1L AS group_size")
    )
    return groups.selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id <=> keep_id AS kept", "text_sha256"
    )


@tidies_up
def drop_copies(docs: DataFrame, filter_bytes: int = bloom.MAX_BYTES) -> DataFrame:
    """Return the documents kept by :func:`copy_groups` with all columns, retaining only one of any duplicate rows.

    Documents known to be unique are neither rehashed nor shuffled. For large duplicate groups, each task
    shuffles only its top-ranked row.
    """
    _, candidates = _split_duplicate_candidates(docs, filter_bytes)
    candidate_filter = bloom.build_bloom_filter(candidates, "doc_id", filter_bytes)
    unique_df, candidate_docs = candidate_filter.split(
        nest_row(docs, "doc_id"), "doc_id"
    )
    hashed_df = nest_row(
        unnest_row(candidate_docs), "doc_id", text_digest().alias("digest")
    )
    deduplicated_df = top_per_group(
        hashed_df, ["digest"], [asc_nulls_last("doc_id")], 1, "doc_id"
    )
    return unnest_row(unique_df).union(unnest_row(deduplicated_df))


def _split_duplicate_candidates(
    docs: DataFrame, filter_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Split document ids and digests into those known to be unique and candidate duplicates."""
    digests = materialize(
        docs.select("doc_id", text_digest().alias("text_sha256")), "digests"
    )
    return bloom.filter_of_repeats(digests, "text_sha256", filter_bytes).split(
        digests, "text_sha256"
    )
