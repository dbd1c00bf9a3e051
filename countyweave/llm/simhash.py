"""Near-duplicate detection with SimHash (Charikar, 2002) and covering locality-sensitive hashing (Pagh, 2016)."""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, posexplode

from countyweave.llm.batches import limit_arrow_batch_size
from countyweave.llm.bloom import bloom_filter_join
from countyweave.llm.linking import collisions, verified_components
from countyweave.llm.records import nest_row, document_key_columns, unnest_row
from countyweave.operators.skew import salted_join, with_group_totals
from countyweave.storage.scratch import materialize, tidies_up

BITS = 64
HASH_SEED = 42
# The number of LSH tables doubles with each additional bit of Hamming distance.
MAX_HAMMING_DISTANCE = 8
SHINGLE_BATCH_SIZE = 2**16 - 1
BLOCK_SIZE = 1024


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit SimHash as a signed long. A bit is set if over half of the shingle hashes have it set.

    ASCII letters are lowercased, and repeated shingles count each time. A text with fewer than ``shingle_words``
    words forms a single shingle. Null texts and texts with no words have fingerprint 0.
    """

    @arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        encoded = texts.fill_null("").cast(pa.large_binary())
        return pa.array(
            [_compute_simhash(text.as_py(), shingle_words) for text in encoded],
            pa.int64(),
        )

    return simhash_udf(text)


def covering_masks(distance: int) -> list[int]:
    """Build bit masks, as signed longs, such that any set of ``distance`` bits is excluded by at least one mask.

    Each bit position is labelled with a non-zero binary vector of length ``distance`` + 1. The mask for a non-zero
    vector selects the bits whose label has an odd dot product with it. The labels of any ``distance`` bits cannot
    span the vector space, so some vector is orthogonal to all of them, and its mask excludes those bits.
    """
    if not 0 <= distance <= MAX_HAMMING_DISTANCE:
        raise ValueError(f"The distance must be from 0 to {MAX_HAMMING_DISTANCE} bits.")
    vectors = range(1, 2 ** (distance + 1))
    labels = sorted(
        vectors, key=lambda vector: xxhash.xxh64_intdigest(str(vector).encode())
    )
    masks = [
        sum(
            1 << bit
            for bit in range(BITS)
            if (labels[bit % len(labels)] & vector).bit_count() % 2
        )
        for vector in vectors
    ]
    return [mask - (mask >> (BITS - 1) << BITS) for mask in masks]


def near_duplicate_classes(
    docs: DataFrame,
    shingle_words: int = 3,
    distance: int = 3,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its cluster.

    Clusters are the connected components of fingerprints that differ in at most ``distance`` bits, with no false
    negatives. Fingerprints are deduplicated first, so exact duplicates add no search cost.

    Null and empty texts have fingerprint 0 and are clustered normally; long texts are not truncated.
    ``component_id`` is null only if all ids in the component are null. Duplicate rows get the same result.
    Empty input returns no rows. Other columns are ignored.
    """
    return _assign_components(docs, shingle_words, distance, block_size).select(
        "doc_id", "fingerprint", "component_id"
    )


@tidies_up
def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    distance: int = 3,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Keep the document with the smallest id in each :func:`near_duplicate_classes` cluster, preserving all columns.

    All rows in the cluster with that id are kept, including duplicates. Texts with no near-duplicate are not shuffled.
    """
    components = _assign_components(docs, shingle_words, distance, block_size)
    duplicate_keys = materialize(
        components.filter("NOT doc_id <=> component_id").select("doc", "version"),
        "surplus",
    )
    return unnest_row(
        bloom_filter_join(
            nest_row(docs, *document_key_columns()),
            duplicate_keys,
            ["doc", "version"],
            "left_anti",
        )
    )


@tidies_up
def link_fingerprints(
    fingerprints: DataFrame, distance: int = 3, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Cluster a column of distinct fingerprints, mapping each linked ``node`` to its component's minimum, ``root``."""
    masks = posexplode(lit(covering_masks(distance)).cast("array<long>")).alias(
        "table", "mask"
    )
    bucketed = (
        fingerprints.toDF("node")
        .select("node", masks)
        .selectExpr("xxhash64(table, node & mask) bucket", "node")
    )
    candidates = collisions(bucketed).withColumn("content", col("node"))
    return verified_components(
        candidates, partial(_within_hamming_distance, distance=distance), block_size
    )


@tidies_up
def _assign_components(
    docs: DataFrame, shingle_words: int, distance: int, block_size: int
) -> DataFrame:
    limit_arrow_batch_size(docs.sparkSession)
    fingerprint = simhash(col("text"), shingle_words).alias("fingerprint")
    doc_fingerprints = materialize(
        docs.select("doc_id", *document_key_columns(), fingerprint), "fingerprints"
    )
    deduplicated = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
        "distinct",
    )
    roots = link_fingerprints(
        deduplicated.select("fingerprint"), distance, block_size
    ).toDF("fingerprint", "root")
    with_roots = deduplicated.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    components = with_group_totals(
        materialize(with_roots, "rooted"),
        ["root"],
        F.min("first_id").alias("component_id"),
    )
    return salted_join(
        doc_fingerprints,
        components.select("fingerprint", "component_id"),
        ["fingerprint"],
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words)))),
            strict=False,
        ),
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))
    votes = np.zeros(BITS, np.int64)
    while hash_batch := b"".join(islice(hashes, SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(hash_batch, np.uint8)).reshape(-1, BITS)
        votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(bits)
    return int.from_bytes(np.packbits(votes > 0).tobytes(), "big", signed=True)


def _within_hamming_distance(
    contents: list[int], probes: np.ndarray, targets: np.ndarray, distance: int
) -> np.ndarray:
    fingerprints = np.array(contents, np.int64).view(np.uint64)
    return (
        np.bitwise_count(fingerprints[probes, None] ^ fingerprints[targets]) <= distance
    )
