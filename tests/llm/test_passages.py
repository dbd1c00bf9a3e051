"""Tests for passage-level deduplication."""

import random
from pathlib import Path
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import pytest

from countyweave.llm import passages, queries, shingles
from countyweave.llm.passages import PassageRules, remove_repeated_passages
from countyweave.storage.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_clashing_columns_preserved,
    make_documents,
    random_words,
    text,
    with_clashing_columns,
)

PASSAGE = text("passage", 51)
PARAGRAPH = random_words("paragraph", 120)


def perturb_words(words, positions):
    return " ".join(
        f"{word}x" if i in positions else word for i, word in enumerate(words)
    )


def hash_shingles(content, width):
    words = content.split()
    return [hash(tuple(words[i : i + width])) for i in range(len(words) - width + 1)]


ROWS = [
    (1, f"{text(1, 90)} {PASSAGE} {text(2, 70)}"),
    (2, f"{text(3, 33)} {PASSAGE} {text(4, 200)}"),
    (3, f"{text(5, 3)}\n" + PASSAGE.replace(" ", "\n") + f" {text(6, 4)}"),
    (4, f"{text(7, 60)} {' '.join(PASSAGE.split()[:30])} {text(8, 60)}"),
    (10, f"{text(9, 10)}\n{perturb_words(PARAGRAPH, ())}"),
    (11, f"{perturb_words(PARAGRAPH, (24, 48, 72, 96))}\n{text(10, 10)}"),
    (12, f"{text(11, 5)}\n{perturb_words(PARAGRAPH, (24, 72))}\n{text(12, 5)}"),
    (13, perturb_words(PARAGRAPH, range(5, 120, 20))),
    (20, f"{text(13, 55)} {text(14, 5)} {text(13, 55)}"),
    (21, "again " * 500),
    *((100 + i, PASSAGE) for i in range(40)),
    *(
        (200 + i, perturb_words(random_words("template", 300), {i * 7}))
        for i in range(40)
    ),
    (300, text(15, 80)),
    (300, text(15, 80)),
    (None, f"{PASSAGE}\nend"),
    *EDGE_CASE_ROWS,
]


@pytest.fixture(scope="module")
def cleaned(spark):
    return remove_repeated_passages(
        with_clashing_columns(make_documents(spark, ROWS)), PassageRules(block_size=8)
    ).collect()


@pytest.fixture(scope="module")
def by_id(cleaned):
    return {row.doc_id: row for row in cleaned}


def test_removes_exact_duplicate_span_and_keeps_first_occurrence(by_id):
    assert (by_id[1].text, by_id[1].removed, by_id[1].shared_passages) == (
        ROWS[0][1],
        [],
        1,
    )
    assert (by_id[2].text, by_id[2].removed_words) == (
        f"{text(3, 33)} {text(4, 200)}",
        51,
    )
    [(start, end, kept_in)] = by_id[2].removed
    assert (ROWS[1][1][start:end], kept_in) == (PASSAGE, 1)


def test_detects_passage_across_short_lines(by_id):
    assert by_id[3].text == f"{text(5, 3)}\n{text(6, 4)}"


def test_clusters_paragraphs_transitively(by_id):
    assert [by_id[i].text for i in (10, 11, 12)] == [
        ROWS[4][1],
        text(10, 10),
        f"{text(11, 5)}\n{text(12, 5)}",
    ]
    assert by_id[11].removed[0].kept_in == 10


def test_keeps_passages_below_length_or_similarity_threshold(by_id):
    assert [(by_id[i].removed, by_id[i].shared_passages) for i in (4, 13)] == [
        ([], 0)
    ] * 2


def test_keeps_first_occurrence_within_document(by_id):
    assert by_id[20].text == f"{text(13, 55)} {text(14, 5)}"
    assert by_id[21].text.split() == ["again"] * PassageRules().anchor_words


def test_keeps_one_copy_per_large_duplicate_cluster(by_id):
    assert [i for i in (*range(100, 140), *range(200, 240)) if by_id[i].text] == [200]


def test_handles_edge_case_rows(cleaned):
    expected = [*EDGE_CASE_ROWS, (300, text(15, 80)), (None, "end")]
    assert len(cleaned) == len(ROWS) and {row[:2] for row in cleaned} >= set(expected)
    assert_clashing_columns_preserved(cleaned)


def test_removes_near_duplicates_regardless_of_line_breaks(spark):
    def wrap_words(words, width):
        return "\n".join(
            " ".join(words[i : i + width]) for i in range(0, len(words), width)
        )

    # Each case: word count, words per line (original, copy), replaced word range (start, end), replacement length.
    cases = [
        (60, 20, 20, 30, 31, 1),
        (60, 60, 7, 30, 31, 1),
        (60, 9, 13, 28, 29, 0),
        (60, 1, 60, 31, 31, 2),
    ]
    cases += [(50, 11, 17, i, i + 1, 1) for i in range(5, 45)]
    cases += [(49, 20, 20, 24, 25, 1), (60, 20, 20, 28, 32, 4)]
    rows, expected = [], []
    for i, (word_count, width, copy_width, start, end, added_count) in enumerate(cases):
        original = random_words(("original", i), word_count)
        copy = [
            *original[:start],
            *random_words(("edit", i), added_count),
            *original[end:],
        ]
        prefix = text(("before", i), 3)
        suffix = text(("after", i), 4)
        first = f"{text(('title', i), 8)}\n{wrap_words(original, width)}"
        second = f"{prefix} {wrap_words(copy, copy_width)}\n{suffix}"
        left, right = (
            set(hash_shingles(" ".join(words), 5)) for words in (original, copy)
        )
        is_match = word_count >= 50 and len(left & right) / len(left | right) >= 0.8
        rows += [(2 * i, first), (2 * i + 1, second)]
        expected += [
            (first, [], int(is_match)),
            (f"{prefix}\n{suffix}", [2 * i], 1) if is_match else (second, [], 0),
        ]
    repeated_words = random_words("twice", 60)
    rows.append(
        (
            999,
            f"{wrap_words(repeated_words, 20)}\n{wrap_words(perturb_words(repeated_words, {30}).split(), 15)}",
        )
    )
    expected.append((wrap_words(repeated_words, 20), [999], 1))
    actual = sorted(remove_repeated_passages(make_documents(spark, rows)).collect())
    assert [
        (row.text, [span.kept_in for span in row.removed], row.shared_passages)
        for row in actual
    ] == expected


def test_long_near_duplicates_use_bounded_scratch_space(spark, conf, monkeypatch):
    conf({"spark.sql.autoBroadcastJoinThreshold": -1})
    cleanup_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    sizes = {}
    files = {}
    tables_on_disk = {}
    cleanup_values = set()

    def materialize_spy(df, label):
        table = materialize(df, label)
        sizes[label], files[label] = table.toArrow().nbytes, Path(
            urlsplit(table.inputFiles()[0]).path
        )
        tables_on_disk[label] = {name for name, file in files.items() if file.exists()}
        cleanup_values.add(spark.conf.get(cleanup_key))
        return table

    monkeypatch.setattr(passages, "materialize", materialize_spy)
    original = random_words("long", 3_000)
    copies = [
        perturb_words(original, range(30 + i, 2_950, 80)).replace(" ", "\n")
        for i in range(5)
    ]
    rows = list(enumerate([" ".join(original), *copies]))
    actual = sorted(remove_repeated_passages(make_documents(spark, rows)).collect())
    assert [row.removed_words for row in actual] == [0] + [3_000] * 5
    assert max(sizes.values()) < 3 * sum(len(content) for _, content in rows)
    assert "units" not in tables_on_disk["firsts"]
    assert cleanup_values == {"true"} and spark.conf.get(cleanup_key, None) is None


def test_empty_input(spark):
    assert remove_repeated_passages(make_documents(spark, [])).isEmpty()


def test_job_removes_long_duplicates_and_preserves_clean_documents(
    spark, data_root, conf
):
    conf({"spark.sql.autoBroadcastJoinThreshold": -1})
    input_dir = str(data_root / "sf0.01")
    results = {
        row.doc_id: row for row in queries.repeated_passages(spark, input_dir).collect()
    }
    seen, duplicate_doc_count = set(), 0
    for doc in sorted(queries.read_documents(spark, input_dir).collect()):
        result, short_shingles = results[doc.doc_id], hash_shingles(doc.text, 20)
        assert len(doc.text.split()) - len(result.text.split()) == result.removed_words
        bounds = [
            0,
            *(offset for span in result.removed for offset in span[:2]),
            len(doc.text),
        ]
        for start, end in zip(bounds[::2], bounds[1::2], strict=True):
            assert seen.isdisjoint(hash_shingles(doc.text[start:end], 50))
        if seen.isdisjoint(short_shingles) and len(set(short_shingles)) == len(
            short_shingles
        ):
            assert result.text == doc.text
        duplicate_doc_count += not seen.isdisjoint(hash_shingles(doc.text, 50))
        seen.update(short_shingles, hash_shingles(doc.text, 50))
    assert duplicate_doc_count > 50


def test_lsh_banding_meets_target_recall_at_threshold():
    banding = shingles.tune_banding(0.8, 0.99, 64)
    hashes = np.random.default_rng(0).integers(
        2**63, size=(3_000, 100), dtype=np.uint64
    )
    starts = np.arange(len(hashes)) * 90
    sets_at_threshold = hashes[:, :90].ravel(), hashes[:, 10:].ravel()
    left, right = (
        shingles.band_hashes(sets, starts, starts + 90, banding)
        for sets in sets_at_threshold
    )
    assert (left == right).any(axis=1).mean() >= 0.985
    assert not (left[1:] == right[:-1]).any()


def test_jaccard_is_exact(monkeypatch):
    monkeypatch.setattr(shingles, "SHINGLES_PER_PRODUCT", 7)
    rng = random.Random(2)
    sets = [set(rng.sample(range(60), rng.randint(1, 40))) for _ in range(6)]
    actual = shingles.jaccard(
        [np.array(list(members)) for members in sets], np.arange(3), np.arange(6)
    )
    assert actual.tolist() == [
        [len(left & right) / len(left | right) for right in sets] for left in sets[:3]
    ]


def test_split_words_respects_text_boundaries():
    words = shingles.split_words(pa.array(["unused", "a b", None, "b\n\na ", ""])[1:])
    assert words.text_bounds.tolist() == [
        0,
        2,
        2,
        4,
        4,
    ] and words.line_bounds.tolist() == [0, 2, 3, 4]
    assert words.hashes.tolist() == words.hashes[::-1].tolist()
