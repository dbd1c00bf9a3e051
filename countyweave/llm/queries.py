"""Jobs that run the operators with production settings on the ``documents`` table of an input directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
)

from countyweave.llm import (
    exact_dedup,
    language,
    mixing,
    packing,
    passages,
    sanitising,
    sharding,
    simhash,
    tokens,
)
from countyweave.llm.identifiers import IDENTIFIER_KINDS
from countyweave.llm.records import text_or_empty
from countyweave.sources.raw import read_table

SOURCE_WEIGHTS = (1, 2, 3)
MAX_COPIES = 3
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2
SEQUENCE_TOKENS = 1024
NUM_SHARDS = 40

DUPLICATE_GROUPS_SQL = r"""
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = keep_id AS kept, text_sha256
FROM (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
WINDOW copies AS (PARTITION BY text_sha256)
"""


def read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the ``documents`` table."""
    return read_table(spark, input_dir, "documents")


def repeated_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove repeated passages and near-duplicate paragraphs from each document and report the removed spans."""
    return passages.remove_repeated_passages(
        read_documents(spark, input_dir).select("doc_id", "text")
    )


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the number of words sampled from each document, with source weights cycling through 1, 2 and 3."""
    docs = read_documents(spark, input_dir)
    plan = mixing.plan_mix(
        docs, mixing.cyclic_weights(SOURCE_WEIGHTS), max_copies=MAX_COPIES
    )
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each document's SimHash fingerprint and near-duplicate cluster."""
    clusters = simhash.near_duplicate_classes(
        read_documents(spark, input_dir), SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), simhash.BITS // 4, "0"))
    )


def pack_documents(docs: DataFrame, with_ids: bool) -> DataFrame:
    """Tokenize documents and pack the pieces into training sequences, with a checksum of each piece's token IDs."""
    pieces = tokens.tokenize_into_pieces(
        docs, tokens.tokenizer_path(TOKENIZER), END_OF_DOCUMENT, SEQUENCE_TOKENS
    )
    with_checksum = pieces.withColumn("ids_crc32", crc32("ids"))
    return packing.pack(
        with_checksum if with_ids else with_checksum.drop("ids"), SEQUENCE_TOKENS
    ).pieces


def packed_pieces(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return pack_documents(read_documents(spark, input_dir), with_ids=False)


def exact_copies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign each document to its exact-duplicate group after normalizing whitespace."""
    return exact_dedup.copy_groups(read_documents(spark, input_dir))


def shard_assignment(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign each document a shard and slot, and report its shard after scaling out by one shard."""
    record_header_bytes = 16
    records = read_documents(spark, input_dir).select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + record_header_bytes).alias(
            "size"
        ),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("key").alias("law"),
    )
    scaled_out_shard = sharding.rendezvous_shard(
        col("doc_id"), sharding.uniform_shard_weights(NUM_SHARDS + 1)
    )
    return sharding.assign_shards(
        records, sharding.uniform_shard_weights(NUM_SHARDS)
    ).withColumn("grown_shard", scaled_out_shard)


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit language prototypes on a 75% training split and predict for all documents, flagging the holdout set."""
    docs = read_documents(spark, input_dir).withColumn(
        "held_out", expr("crc32(string(doc_id)) % 4 <=> 2")
    )
    prototypes = language.fit_language_prototypes(docs.filter("NOT held_out"))
    return language.identify_languages(docs, prototypes).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def personal_data(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each document's PII identifiers and list their spans, along with those of terms that could reveal them."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return sanitising.sanitise(
        read_documents(spark, input_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in IDENTIFIER_KINDS
        ),
        sha2(format_spans(filter_spans(*IDENTIFIER_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
