"""Language identification using hyperdimensional computing (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random vector of +1 and -1. A trigram vector is the element-wise product (binding) of its
letter vectors, each rotated by its position. Text profiles and language prototypes are sums (bundles) of trigram
vectors. The predicted language is the one whose prototype has the highest cosine similarity to the text's profile.

Trigrams are weighted by the square root of their count, so frequent words and heavily duplicated documents don't
dominate. Weights are integers, which keeps sums exact regardless of partitioning.

Cosine similarity increases with text length, measured as breadth: the sum of the trigram weights divided by their
norm. This is roughly the square root of the distinct trigram count, so repeating a text doesn't change it.
"""

import hashlib
import unicodedata
from collections.abc import Collection, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, expr, greatest, lit, posexplode

from countyweave.llm.batches import limit_arrow_batch_size, slice_by_size, slice_texts
from countyweave.llm.records import nest_row, unnest_row

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
CODE_POINT_BITS = 21
WEIGHT_STEPS = 4
# Limits on the number of characters, texts and trigrams that a task processes at once.
BLOCK_CHARACTERS = 2**19
BLOCK_TEXTS = 512
BLOCK_TRIGRAMS = 512
# Minimum number of distinct texts needed to estimate the median score of a length bucket.
TEXTS_PER_LENGTH = 8


class LanguagePrototypes(NamedTuple):
    """The fitted ``languages`` in code point order, with one unit-length row per language in ``vectors``.

    :func:`calibrate_thresholds` sets ``floors``: per language, a row of ascending breadths and a row of minimum scores.
    """

    languages: tuple[str, ...]
    vectors: np.ndarray
    floors: tuple[np.ndarray, ...] = ()


def fit_language_prototypes(
    docs: DataFrame, dimensions: int = 2048
) -> LanguagePrototypes:
    """Fit one prototype vector per ``lang``, ignoring rows with a null ``lang`` or no letters.

    Trigram counts are pre-aggregated in each task, so a dominant language doesn't cause skew. Only the prototypes
    are collected to the driver. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` languages.
    """
    if dimensions < 32 or dimensions % 8:
        raise ValueError("The dimensions must be a multiple of 8, and at least 32.")
    limit_arrow_batch_size(docs.sparkSession)
    labelled = docs.select("lang", "text").dropna()
    counts = labelled.mapInArrow(
        _count_trigrams, "lang string, trigram long, count long"
    )
    totals = counts.groupBy("lang", "trigram").agg(F.sum("count").alias("count"))
    partial_sums = totals.mapInArrow(
        partial(_sum_language_vectors, dimensions=dimensions),
        "lang string, share array<long>",
    )
    elements = (
        partial_sums.select("lang", posexplode("share"))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("value"))
    )
    vector = expr("sort_array(collect_list(struct(pos, value))).value")
    prototype_rows = sorted(
        elements.groupBy("lang").agg(vector).limit(MAX_LANGUAGES + 1).collect()
    )
    if len(prototype_rows) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values.")
    vectors = np.array([values for _, values in prototype_rows], float).reshape(
        len(prototype_rows), dimensions
    )
    return LanguagePrototypes(
        tuple(language for language, _ in prototype_rows), _normalize_rows(vectors)
    )


def calibrate_thresholds(
    docs: DataFrame, prototypes: LanguagePrototypes, share: float = 0.6
) -> LanguagePrototypes:
    """Add score thresholds (``floors``) at ``share`` times each language's median score per length bucket.

    An unseen language in a known script scores well above chance, but far below a fitted language at equal length.
    Thresholds are lowered by three standard errors of the random vectors to avoid rejecting very short texts.
    Duplicates count once. Thresholds are interpolated between buckets with enough texts, taper off below that range
    and are constant above it. A language with too few texts has no threshold.
    """
    if not prototypes.languages:
        return prototypes
    limit_arrow_batch_size(docs.sparkSession)
    scored = (
        docs.select("lang", "text")
        .dropna()
        .select("lang", _predict_language(prototypes).alias("nearest"))
    )
    # Null out the label of misclassified rows; filtering on the prediction would make Spark evaluate the UDF twice.
    masked = scored.selectExpr(
        "if(lang = nearest.language, lang, NULL) AS lang",
        "nearest.breadth",
        "nearest.score",
    )
    length_buckets = masked.distinct().groupBy("lang", expr("floor(2 * log2(breadth))"))
    medians = expr("median(round(breadth, 1)) AS breadth"), expr(
        "median(round(score, 3)) AS score"
    )
    noise_margin = 3 / np.sqrt(prototypes.vectors.shape[1])
    curves = {language: [(0.0, -noise_margin)] for language in prototypes.languages}
    for row in length_buckets.agg(count("*").alias("texts"), *medians).collect():
        if row.lang in curves and row.texts >= TEXTS_PER_LENGTH:
            curves[row.lang].append((row.breadth, share * row.score - noise_margin))
    return prototypes._replace(
        floors=tuple(np.array(sorted(curve)).T for curve in curves.values())
    )


def identify_languages(docs: DataFrame, prototypes: LanguagePrototypes) -> DataFrame:
    """Add ``lang_pred``, predicted from the full text only, and its cosine similarity ``score`` from 0 to 1.

    Requires no shuffle. Texts that are null or have no letters get ``und`` with a score of 0, as do all texts
    if no languages were fitted. Ties resolve to the first language. Duplicate rows get the same prediction, and
    empty input returns no rows.
    """
    limit_arrow_batch_size(docs.sparkSession)
    scored = nest_row(docs, _predict_language(prototypes).alias("nearest"))
    return unnest_row(
        scored, lang_pred=col("nearest.language"), score=col("nearest.score")
    )


def filter_by_language(
    docs: DataFrame,
    prototypes: LanguagePrototypes,
    languages: Collection[str] | None = None,
    min_score: float = 0.08,
) -> DataFrame:
    """Return the documents identified as one of ``languages`` (by default, any fitted language), unchanged.

    The default ``min_score`` is just above the chance score for a text in an unknown script at 2,048 dimensions.
    To also reject unseen languages in a known script, pass prototypes from :func:`calibrate_thresholds`.
    If no languages were fitted, every text containing a letter is retained.
    """
    if not prototypes.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    limit_arrow_batch_size(docs.sparkSession)
    prediction = _predict_language(prototypes)
    allowed = list(prototypes.languages if languages is None else languages)
    return docs.filter(
        prediction.language.isin(allowed)
        & (prediction.score >= greatest(prediction.floor, lit(min_score)))
    )


def compute_profiles(texts: list[str], dimensions: int) -> np.ndarray:
    """Return one profile row per text: the weighted sum of its trigram vectors."""
    return _compute_profiles_and_weights(texts, dimensions)[0]


def _compute_profiles_and_weights(
    texts: list[str], dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's profile vector and total trigram weight."""
    profiles = np.zeros((len(texts), dimensions))
    totals = np.zeros(len(texts))
    for text_ids, chunks in _iter_text_blocks(texts):
        trigrams, chunk_ids = _extract_trigrams(chunks)
        encoded = pa.array(trigrams).dictionary_encode()
        vocabulary = encoded.dictionary.to_numpy()
        flat_indices, counts = np.unique(
            encoded.indices.to_numpy() * len(text_ids) + chunk_ids, return_counts=True
        )
        for start in range(0, len(vocabulary), BLOCK_TRIGRAMS):
            vectors = trigram_vectors(
                vocabulary[start : start + BLOCK_TRIGRAMS], dimensions
            )
            weights = np.zeros((len(vectors), len(text_ids)), np.float32)
            block = slice(
                *np.searchsorted(
                    flat_indices,
                    [start * len(text_ids), start * len(text_ids) + weights.size],
                )
            )
            weights.flat[flat_indices[block] - start * len(text_ids)] = (
                _sublinear_weights(counts[block])
            )
            profiles[list(text_ids)] += weights.T @ vectors
            totals[list(text_ids)] += weights.sum(axis=0)
    return profiles, totals


def trigram_vectors(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Encode each trigram as a row of +1 and -1. Signs are bit-packed, so XOR computes their product."""
    sign_bits = np.zeros((len(trigrams), dimensions // 8), np.uint8)
    for pos in range(3):
        letters, inverse = np.unique(
            (trigrams >> pos * CODE_POINT_BITS) % 2**CODE_POINT_BITS,
            return_inverse=True,
        )
        digests = b"".join(
            hashlib.shake_128(chr(letter).encode()).digest(dimensions // 8)
            for letter in letters
        )
        sign_bits ^= np.roll(
            np.frombuffer(digests, np.uint8).reshape(len(letters), -1), pos, axis=1
        )[inverse]
    return (1 - 2 * np.unpackbits(sign_bits, axis=1).view(np.int8)).astype(np.float32)


def _iter_text_blocks(
    texts: list[str],
) -> Iterator[tuple[tuple[int, ...], tuple[str, ...]]]:
    """Yield the text indices and contents of each block, splitting texts larger than a block into chunks."""
    chunks = [
        (text_id, text[start : start + BLOCK_CHARACTERS])
        for text_id, text in enumerate(texts)
        for start in range(0, len(text), BLOCK_CHARACTERS)
    ]
    sizes = np.array(
        [max(len(text), BLOCK_CHARACTERS // BLOCK_TEXTS) for _, text in chunks]
    )
    return (
        tuple(zip(*chunks[block], strict=True))
        for block in slice_by_size(sizes, BLOCK_CHARACTERS)
    )


def _extract_trigrams(texts: Collection[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the trigram centred on each letter, packed into an integer, and the index of its source text.

    Letters are lowercased and Unicode marks count as letters. Any other character is a word boundary, encoded as 0.
    """
    code_points = np.frombuffer(
        f" {' '.join(texts)} ".encode("utf-32-le", "replace"), "<i4"
    )
    lookup = np.bincount(code_points)
    for code_point in np.flatnonzero(lookup):
        lookup[code_point] = (
            ord(chr(code_point).lower()[0])
            if unicodedata.category(chr(code_point))[0] in "LM"
            else 0
        )
    symbols = lookup[code_points]
    is_letter = symbols[1:-1] > 0
    trigrams = (
        symbols[:-2] << CODE_POINT_BITS | symbols[1:-1]
    ) << CODE_POINT_BITS | symbols[2:]
    text_ids = np.repeat(
        np.arange(len(texts), dtype=np.int32), [len(text) + 1 for text in texts]
    )
    return trigrams[is_letter], text_ids[:-1][is_letter]


def _sublinear_weights(counts: np.ndarray) -> np.ndarray:
    return np.rint(WEIGHT_STEPS * np.sqrt(counts))


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def _split_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            yield language, batch.filter(pc.equal(batch["lang"], language))


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for language, batch in _split_by_language(batches):
        for block in slice_texts(batch["text"], BLOCK_CHARACTERS):
            for _, chunks in _iter_text_blocks(batch["text"][block].to_pylist()):
                trigrams, counts = pc.value_counts(
                    _extract_trigrams(chunks)[0]
                ).flatten()
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(counts)),
                        "trigram": trigrams,
                        "count": counts,
                    }
                )


def _sum_language_vectors(
    batches: Iterator[pa.RecordBatch], dimensions: int
) -> Iterator[pa.RecordBatch]:
    for language, batch in _split_by_language(batches):
        partial_sum = np.zeros(dimensions)
        for start in range(0, len(batch), BLOCK_TRIGRAMS):
            block = batch.slice(start, BLOCK_TRIGRAMS)
            partial_sum += _sublinear_weights(
                block["count"].to_numpy()
            ) @ trigram_vectors(block["trigram"].to_numpy(), dimensions)
        yield pa.record_batch(
            {"lang": [language], "share": [partial_sum.astype(np.int64)]}
        )


def _predict_language(prototypes: LanguagePrototypes) -> Column:
    labels = np.array([*prototypes.languages, UNDETERMINED], object)

    @arrow_udf("struct<language string, score double, breadth double, floor double>")
    def nearest_language(texts: pa.Array) -> pa.Array:
        label_ids, (scores, breadths, thresholds) = np.full(len(texts), -1), np.zeros(
            (3, len(texts))
        )
        sizes = np.maximum(
            pc.utf8_length(texts).fill_null(0).to_numpy(),
            BLOCK_CHARACTERS // BLOCK_TEXTS,
        )
        for block in (
            slice_by_size(sizes, BLOCK_CHARACTERS) if prototypes.languages else ()
        ):
            indexed_texts = enumerate(texts[block].to_pylist(), block.start)
            valid_texts = {
                i: text
                for i, text in indexed_texts
                if text and any(map(str.isalpha, text))
            }
            profiles, weights = _compute_profiles_and_weights(
                list(valid_texts.values()), prototypes.vectors.shape[1]
            )
            cosines = (_normalize_rows(profiles) @ prototypes.vectors.T).round(9)
            label_ids[list(valid_texts)], scores[list(valid_texts)] = cosines.argmax(
                axis=1
            ), cosines.max(axis=1).clip(0, 1)
            breadths[list(valid_texts)] = weights / np.maximum(
                np.sqrt(np.square(profiles).mean(axis=1)), 1
            )
        for i, curve in enumerate(prototypes.floors):
            thresholds[label_ids == i] = np.interp(breadths[label_ids == i], *curve)
        columns = [
            pa.array(labels[label_ids], pa.string()),
            scores,
            breadths,
            thresholds,
        ]
        return pa.StructArray.from_arrays(
            columns, ["language", "score", "breadth", "floor"]
        )

    return nearest_language("text")
