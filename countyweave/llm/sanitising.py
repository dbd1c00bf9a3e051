"""Information-theoretic sanitisation of personal data (Sánchez and Batet, 2016).

Masking an identifier is not enough if it can be inferred from the surrounding terms. An entity that occurs in
``n`` of ``N`` documents has information content (IC) ``log(N / n)``. The information a term leaks about it is their
pointwise mutual information (PMI), estimated from document-level co-occurrence in the corpus. The term's
disclosure is PMI / IC, which is 1 if the term never occurs without the entity.
"""

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_xor,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    isnotnull,
    lit,
    log,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from countyweave.llm.batches import limit_arrow_batch_size, slice_texts
from countyweave.llm.bloom import build_bloom_filter, bloom_filter_join
from countyweave.llm.identifiers import Span, find_identifiers
from countyweave.llm.records import nest_row, document_key_columns, unnest_row
from countyweave.operators.skew import salted_join
from countyweave.storage.scratch import materialize, tidies_up

TERM_PATTERN = re.compile(r"\w+")
# A task flushes its partial counts once it has buffered this many distinct terms.
MAX_BUFFERED_TERMS = 400_000
MENTIONS_SCHEMA = "doc long, version long, entities array<long>, terms array<long>"
RESULT_SCHEMA = "text string, spans array<struct<kind string, start long, end long, replacement string>>"


@dataclass(frozen=True)
class RedactionPolicy:
    """Configuration of the protected entities and the disclosure threshold.

    All direct identifiers are protected, as are the lowercase ``protected_terms``, such as names or diagnoses.
    A term reveals an entity if its disclosure reaches ``max_disclosure`` and the two co-occur, at any distance,
    in at least ``min_texts`` distinct texts. The default is one text, because most people are mentioned only
    once and a unique surname still identifies them. A revealing term is generalised to its entry in
    ``broader_terms``, falling back to its first ``prefix_length`` characters. If the generalised form also
    reveals an entity in the text, the term is removed.
    """

    max_disclosure: float = 0.9
    min_texts: int = 1
    prefix_length: int = 2
    protected_terms: frozenset[str] = frozenset()
    broader_terms: Mapping[str, str] = field(default_factory=dict)

    def generalised(self, term: str) -> str:
        """Return the configured broader term, or a masked prefix if there is none."""
        return self.broader_terms.get(term) or f"{term[: self.prefix_length]}*"

    def with_broader_forms(self, terms: set[str]) -> set[str]:
        """Return the terms plus their generalised forms, which also count as occurring in the text."""
        prefixes = {
            term[: self.prefix_length] for term in terms - self.broader_terms.keys()
        }
        mapped_terms = {
            self.broader_terms[term] for term in self.broader_terms.keys() & terms
        }
        return terms.union(mapped_terms, (f"{prefix}*" for prefix in prefixes))


@tidies_up
def sanitise(docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()) -> DataFrame:
    """Redact protected entities, and the terms that reveal them, from each document's ``text``.

    ``spans`` lists the edits in order, with code point offsets into the original text, a ``replacement`` and a
    ``kind``: an identifier type, ``protected``, ``generalised`` or ``removed``. A revealing term is replaced
    throughout every text that contains its entity; texts without a protected entity are not modified or shuffled.
    Counts are corpus-wide. Intermediate tables store hashes of entities and terms, never their plaintext.

    Null and empty texts pass through with no spans; long texts are not truncated. Duplicate rows and texts count
    as separate documents but one distinct text, and get the same result regardless of id, including null ids.
    An entity that occurs in every document cannot be revealed. Empty input returns no rows.
    """
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(*document_key_columns(), "text")
    total_docs = docs.count()
    mentions = materialize(
        texts.mapInArrow(partial(_extract_mentions, policy=policy), MENTIONS_SCHEMA),
        "mentions",
    )
    distinct_mentions = materialize(
        mentions.groupBy("version", "entities", "terms").count(), "contents"
    )
    pairs = _candidate_pairs(docs.select("text"), distinct_mentions, total_docs, policy)
    findings = materialize(
        _build_findings(
            mentions, pairs, _find_revealing_terms(pairs, total_docs, policy)
        ),
        "findings",
    )

    joined = bloom_filter_join(
        nest_row(docs, *document_key_columns()), findings, ["doc", "version"], "left"
    )
    redaction = _redact_column(when(isnotnull("revealing"), col("row.text")), policy)
    redacted = joined.select("row", redaction.alias("outcome"))
    return unnest_row(
        redacted,
        text=coalesce("outcome.text", "row.text"),
        spans=coalesce("outcome.spans", array()),
    )


def _exceeds_disclosure_threshold(
    joint_freq: Column, entity_freq: Column, total_docs: int, policy: RedactionPolicy
) -> Column:
    """Check whether a term's disclosure reaches the threshold. Reads its document frequency from ``with_term``."""
    information_content = log(total_docs / entity_freq)
    pmi = information_content + log(joint_freq / col("with_term"))
    return (information_content > 0) & (
        pmi >= policy.max_disclosure * information_content
    )


def _get_entity_counts(
    text_entities: DataFrame, total_docs: int, policy: RedactionPolicy
) -> DataFrame:
    """Return the document frequency of each entity that can be revealed.

    Entities that occur in exactly the same texts are revealed by the same terms, so only one representative is
    kept. This avoids a quadratic number of pairs for long lists of addresses and names.
    """
    entity_stats = text_entities.groupBy("entity").agg(
        count("*").alias("texts"),
        F.sum("count").alias("with_entity"),
        bit_xor(xxhash64("version")).alias("versions"),
    )
    at_risk = entity_stats.where(
        (col("texts") >= policy.min_texts) & (col("with_entity") < total_docs)
    )
    representatives = at_risk.groupBy("versions", "with_entity").agg(
        F.min("entity").alias("entity")
    )
    return materialize(representatives.drop("versions"), "with_entity")


def _candidate_pairs(
    texts: DataFrame,
    distinct_mentions: DataFrame,
    total_docs: int,
    policy: RedactionPolicy,
) -> DataFrame:
    """Pair each ``entity`` in a text with each ``term`` rare enough to reveal it, with both document frequencies.

    A term is pruned only if it would stay below the threshold even if it occurred in all of the entity's documents.
    """

    def may_disclose(entity_freq: Column) -> Column:
        return _exceeds_disclosure_threshold(
            entity_freq, entity_freq, total_docs, policy
        )

    text_entities = distinct_mentions.select(
        "version", "count", explode("entities").alias("entity")
    )
    entity_counts = _get_entity_counts(text_entities, total_docs, policy)
    max_entity_freq = entity_counts.agg(F.max("with_entity")).first()[0]

    text_terms = distinct_mentions.select(
        "version", "count", explode("terms").alias("term")
    )
    partial_counts = texts.mapInArrow(
        partial(_count_terms, policy=policy), "term long, count long"
    )
    _, candidate_counts = build_bloom_filter(
        materialize(text_terms.select("term").distinct(), "terms"), "term"
    ).split(partial_counts, "term")
    term_counts = candidate_counts.groupBy("term").agg(
        F.sum("count").alias("with_term")
    )
    rare_terms = materialize(
        term_counts.where(may_disclose(lit(max_entity_freq).cast("long"))), "with_term"
    )

    pairs = bloom_filter_join(
        text_terms, rare_terms, ["term"], "inner", hot_keys=True
    ).join(
        salted_join(text_entities.drop("count"), entity_counts, ["entity"]), "version"
    )
    return materialize(pairs.where(may_disclose(col("with_entity"))), "pairs")


def _find_revealing_terms(
    pairs: DataFrame, total_docs: int, policy: RedactionPolicy
) -> DataFrame:
    """Return the (``term``, ``entity``) pairs that meet the minimum support and the disclosure threshold."""
    aggregates = count("*").alias("texts"), F.sum("count").alias("with_both")
    cooccurrences = pairs.groupBy("term", "entity", "with_term", "with_entity").agg(
        *aggregates
    )
    supported_pairs = cooccurrences.where(col("texts") >= policy.min_texts)
    revealing_pairs = supported_pairs.where(
        _exceeds_disclosure_threshold(
            col("with_both"), col("with_entity"), total_docs, policy
        )
    )
    return materialize(revealing_pairs.select("term", "entity"), "revealing")


def _build_findings(
    mentions: DataFrame, pairs: DataFrame, revealing_pairs: DataFrame
) -> DataFrame:
    """Return each document that contains protected entities, with the terms that reveal them in ``revealing``."""
    matched_pairs = bloom_filter_join(
        pairs, revealing_pairs, ["term", "entity"], "left_semi", hot_keys=True
    )
    terms_by_text = matched_pairs.groupBy("version").agg(
        collect_set("term").alias("revealing")
    )
    findings = salted_join(
        mentions.select("doc", "version").distinct(), terms_by_text, ["version"], "left"
    )
    return findings.withColumn("revealing", coalesce("revealing", array()))


def _hash_strings(values: Iterable[str]) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, map(str.encode, values)), np.uint64
    ).view(np.int64)


def _non_identifier_ranges(
    text: str, identifiers: list[Span]
) -> Iterator[tuple[int, int]]:
    """Yield the (start, end) ranges before, between and after a text's identifiers."""
    cursor = 0
    for identifier in identifiers:
        yield cursor, identifier.start
        cursor = max(cursor, identifier.end)
    yield cursor, len(text)


def _extract_entities_and_terms(
    text: str, policy: RedactionPolicy
) -> tuple[list[Span], list[Span]]:
    """Return the spans of a text's protected entities and of its remaining terms."""
    entities = find_identifiers(text)
    matches = (
        match
        for gap in _non_identifier_ranges(text, entities)
        for match in TERM_PATTERN.finditer(text, *gap)
    )
    terms = [Span("term", *match.span(), match[0].lower()) for match in matches]
    entities += [
        term._replace(kind="protected")
        for term in terms
        if term.value in policy.protected_terms
    ]
    return entities, [
        term for term in terms if term.value not in policy.protected_terms
    ]


def _terms_outside_identifiers(text: str, identifiers: list[Span]) -> set[str]:
    return set().union(
        *(
            map(str.lower, TERM_PATTERN.findall(text, *gap))
            for gap in _non_identifier_ranges(text, identifiers)
        )
    )


def _extract_all_terms(
    text: str, identifiers: list[Span], policy: RedactionPolicy
) -> set[str]:
    """Return the terms used for (co-)occurrence counts, including those inside identifiers and generalised forms."""
    terms = _terms_outside_identifiers(text, identifiers)
    for identifier in identifiers:
        terms.update(
            map(str.lower, TERM_PATTERN.findall(text, identifier.start, identifier.end))
        )
    return policy.with_broader_forms(terms)


def _extract_mentions(
    batches: Iterator[pa.RecordBatch], policy: RedactionPolicy
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for batch_slice in slice_texts(batch["text"]):
            rows = [
                {"doc": doc, "version": version} | hashes
                for doc, version, text in zip(
                    *batch[batch_slice].to_pydict().values(), strict=True
                )
                if (hashes := _hash_entities_and_terms(text or "", policy))
            ]
            if rows:
                yield pa.RecordBatch.from_pylist(rows)


def _hash_entities_and_terms(
    text: str, policy: RedactionPolicy
) -> dict[str, np.ndarray]:
    """Return sorted hashes of a text's ``entities`` and ``terms``, or an empty dict if it has no entities."""
    identifiers = find_identifiers(text)
    entities = {f"{identifier.kind}:{identifier.value}" for identifier in identifiers}
    if policy.protected_terms:
        entities.update(
            f"protected:{term}"
            for term in _terms_outside_identifiers(text, identifiers)
            & policy.protected_terms
        )
    if not entities:
        return {}
    return {
        "entities": np.sort(_hash_strings(entities)),
        "terms": np.sort(_hash_strings(_extract_all_terms(text, identifiers, policy))),
    }


def _count_terms(
    batches: Iterator[pa.RecordBatch], policy: RedactionPolicy
) -> Iterator[pa.RecordBatch]:
    counts = Counter()

    def flush_counts() -> pa.RecordBatch:
        counts_batch = pa.record_batch(
            {
                "term": _hash_strings(counts),
                "count": np.fromiter(counts.values(), np.int64),
            }
        )
        counts.clear()
        return counts_batch

    for batch in batches:
        for text in map(str, batch["text"].drop_null()):
            counts.update(_extract_all_terms(text, find_identifiers(text), policy))
            if len(counts) >= MAX_BUFFERED_TERMS:
                yield flush_counts()
    yield flush_counts()


def _redact_column(text: Column, policy: RedactionPolicy) -> Column:
    schema = StructType.fromDDL(RESULT_SCHEMA)
    result_type = to_arrow_type(schema)

    @arrow_udf(schema)
    def redact_udf(texts: pa.Array, revealing_hashes: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), revealing_hashes.to_pylist(), strict=True)
        return pa.array(
            [text and _redact_text(text, set(hashes), policy) for text, hashes in rows],
            result_type,
        )

    return redact_udf(text, "revealing")


def _redact_text(
    text: str, revealing_hashes: set[int], policy: RedactionPolicy
) -> dict:
    entities, terms = _extract_entities_and_terms(text, policy)
    edits = [
        (kind, start, end, f"[{kind.upper()}]") for kind, start, end, _ in entities
    ]
    for term, term_hash in zip(
        terms, _hash_strings(term.value for term in terms).tolist(), strict=True
    ):
        if term_hash in revealing_hashes:
            broader_term = policy.generalised(term.value)
            can_generalise = (
                _hash_strings([broader_term])[0] not in revealing_hashes
                and broader_term != f"{term.value}*"
            )
            kind, replacement = (
                ("generalised", broader_term)
                if can_generalise
                else ("removed", "[REMOVED]")
            )
            edits.append((kind, term.start, term.end, replacement))
    edits.sort(key=lambda edit: edit[1])
    parts, cursor = [], 0
    for _, start, end, replacement in edits:
        if end > cursor:
            parts += [text[cursor:start], replacement]
            cursor = end
    return {"text": "".join([*parts, text[cursor:]]), "spans": edits}
