"""Document fingerprinting with a homomorphic multiset hash (Bellare and Micciancio, 1997).

Each paragraph is hashed to a vector, and a text's fingerprint is the element-wise sum of those vectors modulo
2**32. Fingerprints are therefore independent of paragraph order and can be updated incrementally as paragraphs
are added or removed, without rereading the text. The same applies to the documents of a source or a whole corpus.

A paragraph is a non-empty line of any length, hashed without normalization; duplicates count once per occurrence.
Null or empty text has an all-zero fingerprint. The hash detects accidental changes but is not tamper-proof.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_remove,
    array_repeat,
    coalesce,
    col,
    conv,
    expr,
    greatest,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sha2,
    shiftleft,
    shiftright,
    split,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

LANES = 128
LANE_BITS = 32
# Paragraph vector entries are signed and much narrower than a lane, so overflow doesn't distort a sum's direction.
ENTRY_BITS = 16
HEX_DIGITS = LANE_BITS // 4


def fingerprint(text: Column) -> Column:
    """Compute the fingerprint of a text as an array of signed integers, without a shuffle."""
    paragraphs = array_remove(split(coalesce(text, lit("")), "\n"), "")
    digests = transform(paragraphs, lambda paragraph: unhex(sha2(paragraph, 256)))

    def add_paragraph(sums: Column, digest: Column) -> Column:
        return transform(
            sums,
            lambda total, lane: total
            + shiftright(xxhash64(lane, digest), 64 - ENTRY_BITS),
        )

    zero = array_repeat(lit(0).cast("long"), LANES)
    return aggregate(
        digests, zero, add_paragraph, lambda sums: transform(sums, _wrap_to_int32)
    )


def add_paragraphs(current: Column, paragraphs: Column) -> Column:
    """Update the ``current`` fingerprint by adding the lines in ``paragraphs``, regardless of their position."""
    return zip_with(
        current,
        fingerprint(paragraphs),
        lambda total, added: _wrap_to_int32(total.cast("long") + added),
    )


def remove_paragraphs(current: Column, paragraphs: Column) -> Column:
    """Update the ``current`` fingerprint by removing the lines in ``paragraphs``."""
    return zip_with(
        current,
        fingerprint(paragraphs),
        lambda total, removed: _wrap_to_int32(total.cast("long") - removed),
    )


def fingerprint_similarity(first: Column, second: Column) -> Column:
    """Estimate the fraction of paragraphs shared by two fingerprinted texts, from 0 to 1.

    Vectors of distinct paragraphs are nearly orthogonal, giving an estimation error of about 0.09. The result is 1
    only for identical fingerprints.
    """

    def dot(left: Column, right: Column) -> Column:
        products = zip_with(left, right, lambda x, y: x.cast("double") * y)
        return aggregate(products, lit(0.0), lambda total, product: total + product)

    overlap = 2 * dot(first, second) / (dot(first, first) + dot(second, second))
    return when(first == second, 1.0).otherwise(greatest(overlap, lit(0.0)))


def group_fingerprints(docs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute a combined ``fingerprint`` for each group, or for the whole corpus if ``by`` is empty.

    The result is independent of row order and partitioning, and hot keys are aggregated map-side. Null keys form
    their own group. Empty input returns no rows when grouped, and an all-zero fingerprint otherwise.
    """
    keys = [col(name).alias(f"key_{i}") for i, name in enumerate(by)]
    fingerprints = docs.select(*keys, fingerprint(col("text")).alias("lanes"))
    totals = [
        f"nvl(bigint(sum(CAST(lanes[{lane}] AS decimal(20))) % {2**LANE_BITS}), 0)"
        for lane in range(LANES)
    ]
    aggregated = fingerprints.groupBy(fingerprints.columns[:-1]).agg(
        transform(expr(f"array({', '.join(totals)})"), _wrap_to_int32)
    )
    return aggregated.toDF(*by, "fingerprint")


def to_hex(lanes: Column) -> Column:
    """Encode a fingerprint as a lowercase hex string."""
    digits = transform(
        lanes,
        lambda lane: lpad(F.hex(lane.bitwiseAND(2**LANE_BITS - 1)), HEX_DIGITS, "0"),
    )
    return lower(array_join(digits, ""))


def from_hex(hex_string: Column) -> Column:
    """Decode a fingerprint from a hex string produced by :func:`to_hex`."""
    parts = regexp_extract_all(hex_string, lit(f".{{{HEX_DIGITS}}}"), 0)
    return transform(
        parts, lambda part: _wrap_to_int32(conv(part, 16, 10).cast("long"))
    )


def _wrap_to_int32(total: Column) -> Column:
    return shiftright(shiftleft(total, 64 - LANE_BITS), 64 - LANE_BITS).cast("int")
