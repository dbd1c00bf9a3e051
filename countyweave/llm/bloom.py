"""A Bloom filter built from DataFrame operations, and a join that uses it to avoid shuffling most rows."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    broadcast,
    col,
    explode,
    expr,
    get,
    shiftrightunsigned,
    when,
    xxhash64,
)

from countyweave.operators.skew import is_broadcastable, salted_join
from countyweave.storage.scratch import materialize, tidies_up

# Each key hashes to one 64-bit word and sets one bit in each of its four 16-bit lanes.
LANES = 4
KEYS_PER_WORD = 4
WORDS_PER_PAGE = 16
MAX_BYTES = 32 * 2**20


class BloomFilter(NamedTuple):
    """A blocked Bloom filter of ``words`` 64-bit words, stored as its non-empty ``pages``.

    The filter is sized by key count and capped at ``max_bytes``, which bounds the broadcast size. The false
    positive rate is about 1 in 200 at 2 bytes per key, and 1 in 30 at 1 byte per key. With less space the
    filter saturates and prunes fewer rows, but it never produces false negatives.
    """

    pages: DataFrame
    words: int

    def split(self, rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into those whose ``key`` is definitely absent from the filter and those that may match."""
        word_index = _word_index(self.words)
        mask = _bit_mask()
        hashed_df = rows.withColumn("_hash", xxhash64(key)).withColumn(
            "_page", _page_index(word_index)
        )
        probed_df = hashed_df.join(broadcast(self.pages), "_page", "left")
        stored_word = get("_words", (word_index % WORDS_PER_PAGE).cast("int"))
        might_contain = stored_word.bitwiseAND(mask).eqNullSafe(mask)
        return probed_df.filter(~might_contain).select(rows.columns), probed_df.filter(
            might_contain
        ).select(rows.columns)


def build_bloom_filter(
    rows: DataFrame, key: str, max_bytes: int = MAX_BYTES
) -> BloomFilter:
    """Build a Bloom filter containing every value of the ``key`` column, including null."""
    masks = rows.select(xxhash64(key).alias("_hash")).select(
        _word_index(2**48).alias("word"), _bit_mask().alias("bits")
    )
    return _fold_filter(masks, max_bytes)


@tidies_up
def filter_of_repeats(
    rows: DataFrame, key: str, max_bytes: int = MAX_BYTES
) -> BloomFilter:
    """Build a Bloom filter containing every duplicated value of ``key``.

    All keys are added to a distributed counting Bloom filter with one word of counters per row, pre-aggregated
    map-side. Only counters of two or more are retained, so the result is sized by the number of duplicated keys.
    """
    num_words = _next_power_of_two(max(rows.count(), WORDS_PER_PAGE))
    hashes = rows.select(xxhash64(key).alias("_hash"))
    counters = hashes.select(
        _word_index(num_words).alias("word"), explode(array(_lane_bits())).alias("bit")
    )
    repeated_bits = counters.groupBy("word", "bit").count().filter("count > 1")
    masks = (
        repeated_bits.groupBy("word")
        .agg(bit_or("bit").alias("bits"))
        .filter(bit_count("bits") >= LANES)
    )
    return _fold_filter(materialize(masks, "repeat-marks"), max_bytes)


def bloom_filter_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    hot_keys: bool = False,
) -> DataFrame:
    """Perform a selective join of ``rows`` to ``lookup_df``, shuffling only the rows that may match.

    ``lookup_df`` should be materialized. If it is small, Spark broadcasts it; otherwise ``rows`` is pre-filtered
    with a Bloom filter on the first join key. Set ``hot_keys`` to use a salted join when ``rows`` may be skewed.
    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    if is_broadcastable(lookup_df):
        return rows.join(lookup_df, list(keys), how)
    unmatched, candidates = build_bloom_filter(lookup_df, keys[0]).split(rows, keys[0])
    joined = (
        salted_join(candidates, lookup_df, keys, how)
        if hot_keys
        else candidates.join(lookup_df, list(keys), how)
    )
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if how in ("left", "left_anti")
        else joined
    )


def _fold_filter(masks: DataFrame, max_bytes: int) -> BloomFilter:
    """Fold a large, sparse filter into a smaller one by OR-ing the words that map to the same index."""
    num_words = min(
        _next_power_of_two(masks.count() // KEYS_PER_WORD),
        _next_power_of_two(max_bytes // 8 + 1) // 2,
    )
    num_words = max(num_words, WORDS_PER_PAGE)
    word_index = col("word") % num_words
    page_words = [
        bit_or(when(word_index % WORDS_PER_PAGE == i, col("bits")))
        for i in range(WORDS_PER_PAGE)
    ]
    pages = masks.groupBy(_page_index(word_index).alias("_page")).agg(
        array(page_words).alias("_words")
    )
    return BloomFilter(materialize(pages, "bloom-filter"), num_words)


def _lane_bits() -> list[Column]:
    return [
        expr(f"shiftleft(1L, {16 * lane} + int(shiftright(_hash, {4 * lane}) & 15))")
        for lane in range(LANES)
    ]


def _bit_mask() -> Column:
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), _lane_bits())


def _word_index(num_words: int) -> Column:
    return shiftrightunsigned("_hash", 4 * LANES).bitwiseAND(num_words - 1)


def _page_index(word_index: Column) -> Column:
    return (word_index / WORDS_PER_PAGE).cast("long")


def _next_power_of_two(n: int) -> int:
    return 1 << max(n - 1, 0).bit_length()
