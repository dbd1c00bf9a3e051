"""Tests for the corpus pipeline, from raw documents to packed sequences."""

from collections import Counter

from pyspark.sql.functions import expr

import corpus_pipeline
from countyweave.llm.queries import read_documents
from countyweave.storage.scratch import materialize
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, text, with_clashing_columns

EXTRA_COLUMNS = "lang string, source string"
LOREM_IPSUM = (
    "Lorem ipsum dolor sit amet, consectetur adipiscing elit, sed do eiusmod tempor incididunt ut labore et dolore "
    "magna aliqua. Ut enim ad minim veniam, quis nostrud exercitation ullamco laboris nisi ut aliquip ex ea commodo "
    "consequat. Duis aute irure dolor in reprehenderit in voluptate velit esse cillum dolore eu fugiat nulla pariatur. "
    "Excepteur sint occaecat cupidatat non proident, sunt in culpa qui officia deserunt mollit anim id est laborum."
)


def test_each_stage_processes_previous_stage_output(spark):
    original = text("original", 4_000)
    rows = [
        *((i, text(i, 400), "xx", "b") for i in range(20)),
        (20, original, "xx", "b"),
        (21, original.replace(" ", "\n"), None, "b"),
        (22, f"{original} more", "xx", "b"),
        (23, "1 2 3", "xx", "b"),
        *((*row, "xx", None) for row in EDGE_CASE_ROWS),
    ]
    docs, stage_counts = (
        with_clashing_columns(make_documents(spark, rows, EXTRA_COLUMNS)),
        [],
    )
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, ""), name)
        stage_counts.append(
            Counter(row.doc_id for row in docs.select("doc_id").collect())
        )
    lang_filtered, exact_deduped, near_deduped, mixed, packed = stage_counts
    assert lang_filtered.keys() >= set(range(23)) and not lang_filtered.keys() & {
        23,
        9001,
        9002,
        9003,
    }
    assert lang_filtered.keys() - exact_deduped.keys() == {21}
    assert exact_deduped - near_deduped == Counter([22])
    assert {mixed[i] for i in range(21)} == {2, 3}
    assert packed.keys() == mixed.keys()
    assert Counter(row.doc_id for row in docs.filter("piece = 0").collect()) == mixed


def test_drops_unknown_language_in_known_script_and_keeps_known_languages_at_any_length(
    spark, data_root
):
    labelled_df = read_documents(spark, str(data_root / "sf0.01")).select(
        "doc_id", "text", "lang"
    )
    longest_per_lang = (
        labelled_df.groupBy("lang")
        .agg(expr("max_by(text, length(text)) AS text"))
        .collect()
    )
    known_texts = [
        " ".join(row.text.split()[:count])
        for row in longest_per_lang
        for count in (15, 70, 1_000)
    ]
    known_texts.append(f"{known_texts[0]}\n" * 200)
    unlabelled = [(-1, content, None) for content in [LOREM_IPSUM, *known_texts]]
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, labelled_df.union(make_documents(spark, unlabelled, "lang string")), ""
    )
    rows = filtered_df.collect()
    assert sorted(row.text for row in rows if row.doc_id == -1) == sorted(known_texts)
    assert len(rows) - len(known_texts) >= 0.99 * labelled_df.count()


def test_empty_input_yields_no_pieces_and_leaves_one_scratch_table(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "countyweave.storage.scratch.shared_folder",
        lambda spark: str(tmp_path / "shared"),
    )
    make_documents(spark, [], EXTRA_COLUMNS).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
    assert len(list((tmp_path / "shared").glob("*/*"))) == 1
