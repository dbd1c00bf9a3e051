"""Tests for language identification."""

import zlib
from collections import Counter

import numpy as np
import pytest

from countyweave.llm import language, queries
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_clashing_columns_preserved,
    make_documents,
    random_words,
    with_clashing_columns,
)

ALPHABETS = {"aa": "abcdefg", "bb": "defghij", "el": "αβγδεζη"}


def make_language_text(lang, seed, num_words=80):
    return " ".join(random_words(seed, num_words, ALPHABETS[lang]))


@pytest.fixture(scope="module")
def prototypes(spark):
    rows = [
        (i, make_language_text(lang, i), lang) for lang in ALPHABETS for i in range(20)
    ]
    rows += [
        (1, None, "zz"),
        (2, "123", "zz"),
        (3, "unlabelled", None),
        *[(4, "abc abc abc", "aa")] * 40,
    ]
    return language.fit_language_prototypes(
        with_clashing_columns(make_documents(spark, rows, "lang string"))
    )


def test_held_out_documents_are_identified(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    labels = {
        doc.doc_id: doc.lang
        for doc in queries.read_documents(spark, data_dir).collect()
    }
    predictions = queries.document_languages(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        and 0 <= row.score <= 1
        for row in predictions
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        >= 0.98
    )


def test_profile_is_weighted_sum_of_trigram_vectors(monkeypatch):
    monkeypatch.setattr(language, "BLOCK_TRIGRAMS", 2)
    counts = Counter(["\0ab", "ab\0"] * 4 + ["\0ba", "baé", "aé\0"])
    codes = np.array(
        [
            (ord(first) << 42) + (ord(second) << 21) + ord(third)
            for first, second, third in counts
        ]
    )
    expected = 4 * np.sqrt(list(counts.values())) @ language.trigram_vectors(codes, 64)
    assert (
        language.compute_profiles(["other", "ab, Ab 1ab\nAB baÉ"], 64)[1].tolist()
        == expected.tolist()
    )


def test_profile_depends_on_letter_order():
    profile, reversed_profile = language.compute_profiles(["abc", "cba"], 4096)
    assert abs(profile @ reversed_profile) < 0.1 * (profile @ profile)


def test_handles_edge_case_rows(spark, prototypes):
    rows = [
        (1, make_language_text("el", "new").upper()),
        (2, make_language_text("bb", "long", 200_000)),
        (3, "12 + 3!"),
        *EDGE_CASE_ROWS,
    ]
    predictions = language.identify_languages(
        with_clashing_columns(make_documents(spark, rows)), prototypes
    ).collect()
    assert (
        prototypes.languages == tuple(ALPHABETS)
        and [row[:2] for row in predictions] == rows
    )
    assert [row.lang_pred for row in predictions[:2]] == ["el", "bb"]
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            row.lang_pred in ALPHABETS
            if has_letter
            else (row.lang_pred, row.score) == ("und", 0)
        )
    assert_clashing_columns_preserved(predictions)


def test_filters_out_unknown_scripts_and_excluded_languages(spark, prototypes):
    texts = [
        make_language_text("aa", "new"),
        make_language_text("bb", "new"),
        " ".join(random_words(1, 80, "абвгдеж")),
        "123",
        None,
    ]
    docs = make_documents(spark, enumerate(texts))
    assert [
        row.doc_id for row in language.filter_by_language(docs, prototypes).collect()
    ] == [0, 1]
    assert [
        row.doc_id
        for row in language.filter_by_language(docs, prototypes, ["bb"]).collect()
    ] == [1]


def test_empty_training_set(spark):
    empty_prototypes = language.fit_language_prototypes(
        make_documents(spark, [], "lang string")
    )
    docs = make_documents(spark, [(1, "word"), (2, "1")])
    assert [
        row[2:] for row in language.identify_languages(docs, empty_prototypes).collect()
    ] == [("und", 0)] * 2
    assert [
        row.doc_id
        for row in language.filter_by_language(docs, empty_prototypes).collect()
    ] == [1]
    assert language.identify_languages(
        make_documents(spark, []), empty_prototypes
    ).isEmpty()
