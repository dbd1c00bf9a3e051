"""Tests for PII redaction. All addresses, numbers, names and diagnoses are fictitious."""

import hashlib
import math
import random
import re
from collections import Counter
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from countyweave.llm import queries
from countyweave.llm.identifiers import find_identifiers
from countyweave.llm.sanitising import RedactionPolicy, sanitise
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_clashing_columns_preserved,
    make_documents,
    with_clashing_columns,
)

FRAGMENTS = [
    *"@.-+ (a0\n",
    "a@b.c",
    "1.2.",
    "255",
    "256",
    "4111111111111111",
    "+1 555",
    "0100 123",
    "٣",
]


def passes_luhn(digits):
    return (
        sum(digits[::-2]) + sum(2 * digit - 9 * (digit > 4) for digit in digits[-2::-2])
    ) % 10 == 0


def reference_spans(text):
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value, digits: 14 <= len(digits) <= 19 and passes_luhn(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value, digits: 10 <= len(digits) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], [int(digit) for digit in re.findall("[0-9]", match[0])])
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(deadline=None, database=None, derandomize=True, max_examples=1_000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_find_identifiers_returns_leftmost_valid_matches(text):
    assert [span[:3] for span in find_identifiers(text)] == reference_spans(text)


def test_scans_long_character_runs_in_linear_time():
    text = "a" * 300_000 + " @ " + "1" * 300_000 + " " + "0" * 9_000 + ".1.1.1 a@b.c"
    assert [span.kind for span in find_identifiers(text)] == ["ip", "email"]


ROWS = [
    (1, "Write to ann@mail.example about the Thornbury ørn lesson."),
    (2, "The ørn lesson in Thornbury: ANN@mail.example"),
    (3, "A quirky lesson from bob@mail.example"),
    (4, "A quirky lesson from bob@mail.example"),
    (5, "The lesson on flux needs Cortexol."),
    (6, "Cortexol is the cure of flux."),
    (7, "Call +1 555 010 0199 or 10.0.0.1@mail.example"),
    *((100 + i, "The lesson is about a medicine.") for i in range(30)),
    (None, "ann@mail.example"),
    *EDGE_CASE_ROWS,
]


@pytest.fixture(scope="module")
def sanitised(spark):
    policy = RedactionPolicy(
        min_texts=2,
        protected_terms=frozenset({"flux"}),
        broader_terms={"cortexol": "medicine"},
    )
    return sanitise(
        with_clashing_columns(make_documents(spark, ROWS)), policy
    ).collect()


@pytest.mark.parametrize(
    ("doc_id", "expected"),
    [
        (1, "Write to [EMAIL] about the th* [REMOVED] lesson."),
        (2, "The [REMOVED] lesson in th*: [EMAIL]"),
        (3, "A quirky lesson from [EMAIL]"),
        (5, "The lesson on [PROTECTED] needs medicine."),
        (7, "Call [PHONE] or [EMAIL]"),
        (None, "[EMAIL]"),
    ],
)
def test_quasi_identifiers_are_generalised_or_removed(sanitised, doc_id, expected):
    assert expected in [row.text for row in sanitised if row.doc_id == doc_id]


def test_span_offsets_refer_to_original_text(sanitised):
    [spans] = [row.spans for row in sanitised if row.doc_id == 1]
    actual = [(span.kind, ROWS[0][1][span.start : span.end]) for span in spans]
    assert actual == [
        ("email", "ann@mail.example"),
        ("generalised", "Thornbury"),
        ("removed", "ørn"),
    ]


def test_clean_and_edge_case_rows_are_unchanged(sanitised):
    unredacted_rows = [row[:2] for row in sanitised if not row.spans]
    assert sorted(unredacted_rows, key=repr) == sorted(
        [*ROWS[7:37], *EDGE_CASE_ROWS], key=repr
    )
    assert_clashing_columns_preserved(sanitised)


FILLER = "the lesson is about a medicine " * 5


def run_with_filler_documents(spark, texts, plain):
    rows = sanitise(
        make_documents(spark, enumerate([*texts, *[FILLER] * plain]))
    ).collect()
    return sorted(rows)[: len(texts)]


def test_redacts_name_in_heading_linked_to_email_in_signature(spark):
    rows = run_with_filler_documents(
        spark, [f"Thornbury\n{FILLER}\nann@mail.example"] * 3, plain=30
    )
    assert [row.text for row in rows] == [f"th*\n{FILLER}\n[EMAIL]"] * 3


def test_redacts_quasi_identifier_in_exactly_the_documents_containing_its_entity(spark):
    texts = [
        *["Thornbury ann@mail.example"] * 9,
        f"Thornbury {FILLER}ann@mail.example",
        f"Thornbury {FILLER}",
    ]
    *adjacent_rows, distant_row, no_entity_row = run_with_filler_documents(
        spark, texts, plain=500
    )
    assert [row.text for row in adjacent_rows] == ["th* [EMAIL]"] * 9
    assert (distant_row.text, distant_row.spans[0]) == (
        f"th* {FILLER}[EMAIL]",
        ("generalised", 0, 9, "th*"),
    )
    assert (no_entity_row.text, no_entity_row.spans) == (texts[-1], [])


def test_name_inside_email_counts_as_cooccurrence(spark):
    texts = [
        "Thornbury: thornbury@mail.example",
        *[f"{FILLER}thornbury@mail.example"] * 5,
    ]
    assert run_with_filler_documents(spark, texts, plain=30)[0].text == "th*: [EMAIL]"


def test_redacted_terms_match_brute_force_scoring(spark, like_a_cluster):
    rng, texts = random.Random(1), []
    for _ in range(150):
        people = [int(rng.paretovariate(0.6)) for _ in range(rng.randint(0, 3))]
        words = [f"name{person}" for person in people if rng.random() < 0.7]
        words += [f"word{int(rng.paretovariate(0.5))}" for _ in range(30)]
        texts += [
            " ".join([*words, *(f"p{person}@mail.example" for person in people)])
        ] * rng.randint(1, 2)
    word_sets = [set(text.split()) for text in texts]
    doc_freq = Counter(word for words in word_sets for word in words)
    pair_freq = Counter(pair for words in word_sets for pair in product(words, words))

    def is_quasi_identifier(term, entity):
        return (
            1
            + math.log(pair_freq[term, entity] / doc_freq[term])
            / math.log(len(texts) / doc_freq[entity])
            >= 0.9
        )

    for text, words, row in zip(
        texts, word_sets, run_with_filler_documents(spark, texts, plain=0), strict=True
    ):
        entities = {word for word in words if "@" in word}
        expected = {
            term
            for term, entity in product(words, entities)
            if is_quasi_identifier(term, entity)
        }
        assert {text[span.start : span.end] for span in row.spans} == expected


def test_empty_input(spark):
    assert sanitise(make_documents(spark, [])).isEmpty()


def test_job_reports_all_identifiers_and_redacts_terms_only_in_documents_with_pii(
    spark, data_root, conf
):
    conf({"spark.sql.autoBroadcastJoinThreshold": -1})
    input_dir = str(data_root / "sf0.01")
    extra_span_doc_count = 0
    results = {
        row.doc_id: row for row in queries.personal_data(spark, input_dir).collect()
    }
    for doc in queries.read_documents(spark, input_dir).collect():
        row, spans = results[doc.doc_id], [
            ":".join(map(str, span)) for span in reference_spans(doc.text)
        ]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(spans)
        assert set(spans) <= set(row.spans.split(",")) and bool(spans) == bool(
            row.spans
        )
        extra_span_doc_count += row.spans != ",".join(spans)
    assert extra_span_doc_count
