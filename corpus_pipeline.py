"""Pipeline from raw documents to packed training sequences: filter by language, deduplicate, mix and pack."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from countyweave.llm import exact_dedup, language, mixing, queries, simhash
from countyweave.storage.scratch import materialize, tidies_up

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches none of the languages in ``lang``.

    Each text is checked against a threshold calibrated on texts of that length in its closest language.
    If no document has a ``lang`` label, every text that contains a letter is kept.
    """
    return language.filter_by_language(
        docs,
        language.calibrate_thresholds(docs, language.fit_language_prototypes(docs)),
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace differences and keeping the smallest id. Null is treated as empty."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster. Texts without words form one cluster."""
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_HAMMING_DISTANCE
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Repeated rows keep their ids; null is its own source."""
    return mixing.mix(
        docs,
        mixing.cyclic_weights(queries.SOURCE_WEIGHTS),
        max_copies=queries.MAX_COPIES,
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token chunks and their packed positions for all rows, including duplicates. Null text yields one end token."""
    return queries.pack_documents(docs, with_ids=True)


STAGES: list[tuple[str, Stage]] = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``. Empty input produces an empty result.

    Each stage is materialized as Parquet in the shared directory, so a lost executor reruns at most one stage's
    tasks. Once a stage is written, its upstream intermediate tables are deleted.
    """
    return _run_stages(spark, sf_dir, STAGES)


@tidies_up
def _run_stages(
    spark: SparkSession, sf_dir: str, stages: Sequence[tuple[str, Stage]]
) -> DataFrame:
    if not stages:
        return queries.read_documents(spark, sf_dir)
    *upstream_stages, (name, stage) = stages
    return materialize(
        stage(spark, _run_stages(spark, sf_dir, upstream_stages), sf_dir), name
    )
