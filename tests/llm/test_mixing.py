"""Tests for source mixing with dependent rounding."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from countyweave.llm import mixing, queries
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_clashing_columns_preserved,
    make_documents,
    with_clashing_columns,
)
from tests.support import assert_same_rows


def group_by_source(plan):
    rows_by_source = defaultdict(list)
    for row in plan.collect():
        rows_by_source[row.source].append(row)
    return rows_by_source


def assert_near_targets(rows_by_source):
    for rows in rows_by_source.values():
        rate = rows[0].target / rows[0].source_size
        assert {row.copies for row in rows} <= {math.floor(rate), math.ceil(rate)}
        assert (
            abs(sum(row.size * row.copies for row in rows) - rows[0].target)
            <= max(row.size for row in rows) / 2
        )


def test_targets_are_capped_and_excess_is_redistributed(spark):
    sizes = {"B": 790, "a": 10, "z": 100, "é": 0, None: 100}
    rows = [(i, "w " * size, source) for i, (source, size) in enumerate(sizes.items())]
    plan = mixing.plan_mix(
        make_documents(spark, rows, "source string"), mixing.cyclic_weights((1, 2, 3))
    )
    targets = {row.source: row.target for row in plan.collect()}
    assert targets == pytest.approx({"B": 370, "a": 30, "z": 300, "é": 0, None: 300})


@pytest.mark.usefixtures("like_a_cluster")
def test_multilevel_rounding_preserves_totals_without_size_bias(spark, monkeypatch):
    monkeypatch.setattr(mixing, "FAN_IN", 20)
    docs = spark.range(9_000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'few', 'hot') source", "1 + id % 2 * 9 words"
    )
    weighting = mixing.named_weights({"hot": 1}, others=4)
    plan = mixing.plan_mix(docs, weighting, col("words"))
    rows_by_source = group_by_source(plan)
    assert_near_targets(rows_by_source)
    for size in (1, 10):
        copies = [row.copies for row in rows_by_source["hot"] if row.size == size]
        assert sum(copies) / len(copies) == pytest.approx(0.3, abs=0.03)
    assert_same_rows(
        mixing.plan_mix(docs.repartition(3), weighting, col("words")), plan
    )


def test_mix_replicates_edge_case_rows_as_planned(spark):
    rows = [
        *((i, "w " * (i % 7), f"s{i % 3}") for i in range(90)),
        *((*row, None) for row in EDGE_CASE_ROWS),
    ]
    docs = with_clashing_columns(make_documents(spark, rows, "source string"))
    weighting = mixing.named_weights({"s0": 1, "s1": 2, "s2": -1, None: 1200})
    planned_copies = Counter()
    for row in mixing.plan_mix(docs, weighting).collect():
        planned_copies[row.doc_id, row.source] += row.copies
    mixed_rows = mixing.mix(docs, weighting).collect()
    assert Counter((row.doc_id, row.source) for row in mixed_rows) == +planned_copies
    assert {row.source for row in mixed_rows} == {"s0", "s1", None}
    assert_clashing_columns_preserved(mixed_rows)


def test_job_meets_every_target(spark, data_root):
    rows_by_source = group_by_source(
        queries.source_mix(spark, str(data_root / "sf0.01"))
    )
    assert_near_targets(rows_by_source)
    first_rows = [rows_by_source[source][0] for source in sorted(rows_by_source)]
    weights = [1 + i % 3 for i in range(len(first_rows))]
    size_per_weight = sum(row.source_size for row in first_rows) / sum(weights)
    assert [row.target for row in first_rows] == pytest.approx(
        [size_per_weight * weight for weight in weights]
    )


@pytest.mark.parametrize("rows", [[], [(1, None, "a"), (2, "", None)]])
def test_empty_input_or_text_yields_no_copies(spark, rows):
    plan = mixing.plan_mix(
        make_documents(spark, rows, "source string"), mixing.cyclic_weights([1])
    )
    assert [(row.target, row.copies) for row in plan.collect()] == [(0, 0)] * len(rows)
