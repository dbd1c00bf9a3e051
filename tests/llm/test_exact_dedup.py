"""Tests for exact deduplication."""

from collections import Counter

import duckdb
import pytest

from countyweave.llm import queries
from countyweave.llm.exact_dedup import copy_groups, drop_copies
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_clashing_columns_preserved,
    make_documents,
    with_clashing_columns,
)
from tests.support import assert_same_rows, get_physical_plan

ROWS = [
    (5, "a  b\r\n\tc"),
    (3, "a b\x0bc"),
    (4, "a b c "),
    (6, "A b c"),
    (7, "a\u00a0b c"),
    *((100 + i, "a hot\ntext") for i in range(60)),
    *EDGE_CASE_ROWS,
]


def run_reference_sql(table):
    with duckdb.connect() as connection:
        connection.register("documents", table)
        return connection.sql(queries.DUPLICATE_GROUPS_SQL).fetchall()


def test_job_matches_reference_sql(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    groups = queries.exact_copies(spark, data_dir)
    assert_same_rows(
        groups, run_reference_sql(queries.read_documents(spark, data_dir).toArrow())
    )
    assert "Python" not in get_physical_plan(groups)


@pytest.mark.usefixtures("like_a_cluster")
def test_edge_cases_match_reference_sql_with_smallest_bloom_filter(spark):
    docs = with_clashing_columns(make_documents(spark, ROWS))
    expected = [
        (*row[:3], row[0] == row[1], row[4])
        for row in run_reference_sql(make_documents(spark, ROWS).toArrow())
    ]
    assert_same_rows(copy_groups(docs, filter_bytes=1), expected)


@pytest.mark.usefixtures("like_a_cluster")
def test_keeps_one_row_per_distinct_text(spark):
    deduplicated = drop_copies(
        with_clashing_columns(make_documents(spark, ROWS))
    ).collect()
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        [3, 4, 6, 7, 100, 9001, 9003, 9004, 9005, 9006, 9006, None]
    )
    assert_clashing_columns_preserved(deduplicated)


def test_empty_input(spark):
    assert copy_groups(make_documents(spark, [])).isEmpty()
