"""Test distributed operators against brute-force references, using skewed keys and many partitions."""

import math
import random
import statistics
from collections import Counter
from decimal import Decimal
from fractions import Fraction
from itertools import pairwise, product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from countyweave.operators import allocation, neighbours, ordering, regression, skew
from countyweave.operators.components import connected_components
from countyweave.operators.frames import (
    count_table_rows,
    create_literal_df,
    merge_single_rows,
)
from countyweave.operators.fuzzy import one_edit_matches
from countyweave.operators.neighbours import nearest_neighbours
from countyweave.operators.skew import fan_out_join, salted_join
from tests.support import assert_same_rows, get_physical_plan, collect_rows

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def chance() -> random.Random:
    return random.Random(7)


@pytest.fixture
def scores(chance) -> pd.DataFrame:
    """Return skewed data: one team has most of the rows, and one score dominates each team."""
    rows = [
        (chance.choice("aaaab"), i, chance.choice([5, 5, chance.randrange(40)]))
        for i in range(300)
    ]
    return pd.DataFrame([*rows, ("alone", 300, 1)], columns=["team", "member", "score"])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    large_df = spark.range(200).selectExpr(
        "nullif(if(id < 100, 0, id % 9), 8) AS key", "id % 50 AS payload"
    )
    small_df = create_literal_df(
        spark,
        [(0, "a"), (0, "b"), (3, "c"), (None, "d"), (99, "e")],
        "key bigint, label string",
    )
    assert_same_rows(
        salted_join(large_df, small_df, ["key"], how),
        large_df.join(small_df, "key", how),
    )


def test_fan_out_join_matches_left_join(spark):
    large_df = spark.range(200).selectExpr(
        "nullif(if(id < 190, 0, id % 9), 8) AS key", "id AS payload"
    )
    small_df = create_literal_df(
        spark,
        [(0, "a"), (0, "b"), (3, "c"), (None, "d"), (99, "e")],
        "key bigint, label string",
    )
    assert_same_rows(
        fan_out_join(small_df, large_df, ["key"]),
        small_df.join(large_df, "key", "left"),
    )


def test_salted_join_distributes_duplicate_rows_across_partitions(spark):
    duplicates_df = spark.range(0, 6400, 1, 64).selectExpr("id DIV 6400 AS key")
    joined_df = salted_join(duplicates_df, spark.range(3).toDF("key"), ["key"])
    assert (
        max(
            Counter(collect_rows(joined_df.selectExpr("spark_partition_id()"))).values()
        )
        < 6400 * 2 / 3
    )


def test_salted_join_distributes_duplicate_rows_when_joined_to_own_aggregate(
    spark, conf
):
    conf(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    skewed_df = spark.range(0, 200_000, 1, 8).selectExpr(
        "if(id % 2000 = 0, id, 1) AS key"
    )
    joined_df = salted_join(
        skewed_df, skewed_df.groupBy("key").count(), ["key"], "left"
    )
    rows_per_task = (
        joined_df.selectExpr("spark_partition_id() AS task", "count")
        .toPandas()["task"]
        .value_counts()
    )
    assert rows_per_task.sum() == 200_000 and rows_per_task.max() < 100_000


def test_only_hot_keys_are_salted_and_salt_count_scales_with_partitions(spark, conf):
    conf({"spark.sql.shuffle.partitions": 64})
    lookup_df = spark.range(6_000).toDF("key")
    assert "_salt" not in get_physical_plan(
        salted_join(
            spark.range(6_000).selectExpr("id % 3000 AS key"), lookup_df, ["key"]
        )
    )
    skewed_df = spark.range(6_000).selectExpr(
        "int(if(id % 3 = 0, 0, id)) AS key", "id AS payload"
    )
    rows = (
        salted_join(skewed_df, lookup_df, ["key"])
        .selectExpr("key", "spark_partition_id() AS task")
        .collect()
    )
    assert len(rows) == 6_000 and len({row.task for row in rows if row.key == 0}) > 32
    salt_counts_df = lookup_df.groupBy(col("key") == 0).agg(
        F.max(skew._salts_per_key(skewed_df, ["key"]))
    )
    assert dict(salt_counts_df.collect()) == {
        False: 1,
        True: math.ceil(skew.SALTS_PER_TASK * 64 / 3),
    }


def test_cell_size_stays_bounded_with_undersized_sample(spark, conf, monkeypatch):
    conf({"spark.sql.execution.arrow.maxRecordsPerBatch": 1_000})
    monkeypatch.setattr(neighbours, "MAX_SAMPLE", 150)
    points = np.random.default_rng(1).normal(size=(3_000, 2))
    df = create_literal_df(
        spark,
        [(i, *point) for i, point in enumerate(points)],
        "point int, x double, y double",
    )
    splits = neighbours._plan_cells(df, ["x", "y"], count=3, cell_size=30)
    assert np.bincount(neighbours._home_cells(splits, points)).max() < 100


def test_sequential_ids_follow_sort_order_without_gaps(spark, scores):
    numbered_df = ordering.with_sequential_ids(
        spark.createDataFrame(scores), ["score", "member"], first_id=11
    )
    expected = scores.sort_values(["score", "member"]).itertuples(index=False)
    assert_same_rows(
        numbered_df, [(row_id, *row) for row_id, row in enumerate(expected, 11)]
    )


def test_row_numbers_are_assigned_per_group(spark, scores):
    numbered_df = ordering.with_row_numbers(
        spark.createDataFrame(scores), ["team"], [desc("score"), "member"]
    )
    teams = scores.sort_values(["score", "member"], ascending=[False, True]).groupby(
        "team"
    )["member"]
    expected = scores.assign(
        position=teams.cumcount() + 1, size=teams.transform("size")
    )
    assert_same_rows(numbered_df, list(expected.itertuples(index=False)))


def test_tied_values_share_their_mean_rank(spark, scores):
    ranked_df = ordering.with_mean_ranks(
        spark.createDataFrame(scores), ["team"], ["score"]
    )
    expected = scores.groupby("team")["score"].rank()
    assert_same_rows(
        ranked_df.select("member", "score_rank"),
        list(zip(scores["member"], expected, strict=True)),
    )


def test_mean_ranks_handle_duplicates_nulls_and_special_doubles(spark, chance):
    ascending = [None, -math.inf, -1.5, 0.0, 1e-300, 2.0, math.inf, math.nan]
    samples = [
        (chance.choice(["a", "a", "b", None]), chance.randrange(8), chance.randrange(8))
        for _ in range(400)
    ]
    rows = [
        (team, x, y, ascending[x], -0.0 if y == 3 and x % 2 else ascending[y])
        for team, x, y in samples
    ]
    df = create_literal_df(
        spark, rows, "team string, x_at int, y_at int, x double, y double"
    ).repartition(5)
    indices = pd.DataFrame(samples, columns=["team", "x_at", "y_at"]).dropna()
    expected = indices.join(indices.groupby("team").rank(), rsuffix="_rank").query(
        "x_at > 0 and y_at > 0"
    )
    ranked_df = ordering.with_mean_ranks(df, ["team"], ["x", "y"])
    assert_same_rows(
        ranked_df.select(*indices.columns, "x_rank", "y_rank"),
        list(expected.itertuples(index=False)),
    )
    assert ordering.with_mean_ranks(df.limit(0), ["team"], ["x"]).isEmpty()


def test_mean_ranks_split_skewed_value_across_partitions_without_reshuffling(
    spark, conf
):
    conf({"spark.sql.autoBroadcastJoinThreshold": "16k"})
    df = spark.range(0, 40_000, 1, 32).selectExpr(
        "'a' AS team", "double(if(id % 2 = 0, 20000, id)) AS score"
    )
    ranked_df = ordering.with_mean_ranks(df, ["team"], ["score"])
    assert "SortMergeJoin" not in get_physical_plan(ranked_df)
    sorted_df = spark.read.parquet(
        *(file for file in ranked_df.inputFiles() if "/sorted-" in file)
    )
    assert (
        max(size for _, size in sorted_df.groupBy("_slice").count().collect()) < 10_000
    )
    result = ranked_df.toPandas()
    assert len(result) == 40_000 and result["score_rank"].equals(result["score"].rank())


@pytest.mark.parametrize(
    ("group_limit", "reduction"), [(1000, "4, Partial"), (3, "xxhash64")]
)
def test_top_per_group_returns_top_n_using_partial_reduction(
    spark, conf, scores, group_limit, reduction
):
    conf({ordering.GROUP_LIMIT_SETTING: group_limit})
    top_df = ordering.top_per_group(
        spark.createDataFrame(scores), ["team"], ["score", "member"], 4, "member"
    )
    assert reduction in get_physical_plan(top_df)
    expected = scores.sort_values(["score", "member"]).groupby("team").head(4)
    assert_same_rows(
        top_df,
        list(
            expected.assign(place=expected.groupby("team").cumcount() + 1).itertuples(
                index=False
            )
        ),
    )


def test_latest_per_key_preserves_nulls_in_latest_row(spark):
    versions = [("a", "x", 1), ("a", None, 2), (None, "y", 1), (None, "y", 1)]
    df = create_literal_df(spark, versions, "k string, v string, t int")
    assert_same_rows(
        ordering.latest_per_key(df, ["k"], ["t"]), [("a", None, 2), (None, "y", 1)]
    )


def test_median_and_mad_are_exact(spark, chance):
    groups = {
        size: [Decimal(chance.randrange(-300, 300)) / 100 for _ in range(size)]
        for size in (1, 2, 5, 6, 400)
    }
    rows = [
        (size, value) for size, values in groups.items() for value in [*values, None]
    ]
    expected = []
    for size, values in groups.items():
        median = statistics.median(values)
        expected.append(
            (size, median, statistics.median(abs(value - median) for value in values))
        )
    result_df = ordering.median_and_mad(
        create_literal_df(spark, rows, "g int, v decimal(5,2)"), ["g"], "v"
    )
    assert sorted(map(tuple, result_df.collect())) == expected


def test_apportion_uses_largest_remainder_method(spark, chance):
    totals = {"hot": 1000, "none": 0, "few": 2, "huge": 2**31 - 1}
    sizes = {"hot": 120, "none": 2, "few": 5, "huge": 3}
    links = [
        (s, t, chance.choice([1, 7, 7, 10**9]), totals[s])
        for s, size in sizes.items()
        for t in range(size)
    ]
    expected = Counter()
    for source, total in totals.items():
        weights = {target: weight for s, target, weight, _ in links if s == source}
        quotas = {
            target: Fraction(total * weight, sum(weights.values()))
            for target, weight in weights.items()
        }
        unallocated = total - sum(map(math.floor, quotas.values()))
        for rank, target in enumerate(
            sorted(quotas, key=lambda target: (-(quotas[target] % 1), target))
        ):
            expected[source, target] = math.floor(quotas[target]) + (rank < unallocated)
    df = create_literal_df(spark, links, "s string, t int, weight bigint, total int")
    result = allocation.apportion(df, "s", "t", "weight", "total").collect()
    assert {(row.s, row.t): row.portion for row in result} == dict(expected)


def test_fit_rates_matches_iterative_reference_and_preserves_total(spark, chance):
    totals = {0: 900, 1: 0, 2: 35, 3: 1}
    pairs = {(chance.choice([0, 0, 1, 2, 3]), chance.randrange(25)) for _ in range(45)}
    rows = [(s, t, chance.randrange(1, 99), totals[s]) for s, t in pairs]
    links = pd.DataFrame(rows, columns=["s", "t", "w", "total"])
    rates = pd.Series(1.0, links["t"].unique())
    for _ in range(3):
        weights = links["w"] * links["t"].map(rates)
        allocated = (
            (links["total"] * weights / weights.groupby(links["s"]).transform("sum"))
            .groupby(links["t"])
            .sum()
        )
        rates = allocated / links.groupby("t")["w"].sum()
    fitted_df = allocation.fit_rates(
        spark.createDataFrame(links), "s", "t", "w", "total", passes=3
    )
    assert_same_rows(
        fitted_df.select("t", "received", "rate"),
        list(zip(rates.index, allocated, rates, strict=True)),
    )
    assert allocated.sum() == pytest.approx(sum(totals.values()))


def test_connected_components_handle_long_chains_stars_and_cycles(spark, chance):
    nodes = [f"n{number:04d}" for number in chance.sample(range(400), 400)]
    chain = nodes[:250]
    star = nodes[250:380]
    cycle = nodes[380:399]
    edges = [
        *pairwise(chain),
        *((star[0], node) for node in star),
        *pairwise([*cycle, *cycle]),
        (nodes[399],) * 2,
    ]
    result_df = connected_components(
        create_literal_df(spark, edges, "a string, b string")
    )
    assert_same_rows(
        result_df,
        [
            (node, min(comp))
            for comp in (chain, star, cycle)
            for node in comp
            if node != min(comp)
        ],
    )


def test_one_edit_matches_agree_with_brute_force(spark):
    names = [
        "".join(letters)
        for length in range(5)
        for letters in product("aé🌲", repeat=length)
    ]

    def levenshtein(a: str, b: str) -> int:
        if not a or not b:
            return len(a + b)
        return min(
            levenshtein(a[1:], b[1:]) + (a[0] != b[0]),
            levenshtein(a[1:], b) + 1,
            levenshtein(a, b[1:]) + 1,
        )

    lookup_names = [name for name in names if len(name) <= 2]
    left_df = create_literal_df(
        spark, [(1, name) for name in names] + [(2, "a")], "block int, name string"
    )
    right_df = create_literal_df(
        spark, [(1, name) for name in lookup_names * 2], "block int, name string"
    )
    expected = [
        (1, a, b, levenshtein(a, b))
        for a in names
        for b in lookup_names
        if levenshtein(a, b) <= 1
    ]
    assert_same_rows(
        one_edit_matches(left_df, right_df, ["block"], "name", longest_right=2),
        expected,
    )


@pytest.mark.parametrize("size", [0, 1, 4, 700])
def test_nearest_neighbours_agree_with_brute_force(spark, conf, chance, size):
    conf({"spark.sql.execution.arrow.maxRecordsPerBatch": 100})

    def sample_point() -> tuple[float, float]:
        grid_point = (float(chance.randrange(9)), float(chance.randrange(9)))
        return chance.choice(
            [(0.0, 0.0), grid_point, (chance.gauss(0, 0.01), chance.paretovariate(0.5))]
        )

    points = {f"p{i:03d}": sample_point() for i in range(size)}
    expected = []
    for name, (x, y) in points.items():
        others = [
            (math.sqrt((x - a) ** 2 + (y - b) ** 2), other)
            for other, (a, b) in points.items()
            if other != name
        ]
        expected += [
            (name, rank, other, distance)
            for rank, (distance, other) in enumerate(sorted(others)[:5], 1)
        ]
    df = create_literal_df(
        spark,
        [(name, *point) for name, point in points.items()],
        "name string, x double, y double",
    )
    assert_same_rows(
        nearest_neighbours(df, "name", ["x", "y"], 5, cell_size=20), expected
    )


def test_linear_regression_requires_three_rows_and_nonconstant_regressor(spark):
    groups = {
        "fit": [(0, 1), (1, 3), (2, 4), (4, 10)],
        "short": [(0, 1), (1, 2)],
        "flat_x": [(1, 1), (1, 2), (1, 3)],
    }
    groups["flat_y"] = [(0, 2), (1, 2), (2, 2)]
    df = create_literal_df(
        spark,
        [(g, *pair) for g, pairs in groups.items() for pair in pairs],
        "g string, x int, y int",
    )
    x, y = np.transpose(groups["fit"])
    (slope, intercept), covariance = np.polyfit(x, y, 1, cov=True)
    fit = map(
        float, (slope, intercept, np.corrcoef(x, y)[0, 1] ** 2, covariance[0, 0] ** 0.5)
    )
    expected = [("fit", 4, *fit), ("short", 2, *[None] * 4), ("flat_x", 3, *[None] * 4)]
    expected.append(("flat_y", 3, 0.0, 2.0, None, 0.0))
    assert_same_rows(regression.fit_linear_regressions(df, ["g"], "x", "y"), expected)


def fit_dummy_variable_regression(panel: pd.DataFrame) -> tuple[int, int, float, float]:
    """Fit OLS with unit and period dummies; return row count, unit count, slope and clustered standard error."""
    dummies = pd.get_dummies(panel[["unit", "period"]].astype(str)).to_numpy(float)
    values = panel[["x", "y"]].to_numpy()
    x_resid, y_resid = (values - dummies @ np.linalg.lstsq(dummies, values)[0]).T
    slope = x_resid @ y_resid / (x_resid @ x_resid)
    scores = (
        pd.Series(x_resid * (y_resid - slope * x_resid))
        .groupby(panel["unit"].to_numpy())
        .sum()
    )
    return (
        len(panel),
        len(scores),
        float(slope),
        float(np.linalg.norm(scores) / (x_resid @ x_resid)),
    )


def test_two_way_fixed_effects_match_dummy_variable_regression(spark, chance):
    panel_keys = [
        (unit, period)
        for unit in range(30)
        for period in range(6)
        if chance.random() < 0.7
    ]
    panel_keys += [(50, 20), (50, 21), (51, 20), (51, 21), (52, 30)]
    rows = [
        ("gaps", unit, period, chance.gauss(period, 2), chance.gauss(unit, 3))
        for unit, period in panel_keys
    ]
    absorbed_rows = [
        ("absorbed", unit, period, float(unit + period**2), chance.random())
        for unit, period in panel_keys
    ]
    panel = pd.DataFrame(
        rows + absorbed_rows, columns=["g", "unit", "period", "x", "y"]
    )
    fit = fit_dummy_variable_regression(panel[panel["g"] == "gaps"])
    result_df = regression.fit_two_way_effects(
        spark.createDataFrame(panel), "g", "unit", "period", "x", "y"
    )
    assert_same_rows(result_df, [("gaps", *fit), ("absorbed", *fit[:2], None, None)])


def test_bootstrap_matches_reference_cluster_bootstrap(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(150, 1)) + rng.normal(scale=0.3, size=(150, 5))
    y = 0.5 * x + rng.normal(size=(150, 1))
    resamples = rng.integers(150, size=(4000, 150))
    draws = [
        np.corrcoef(x[units].ravel(), y[units].ravel())[0, 1] for units in resamples
    ]
    df = spark.createDataFrame(
        pd.DataFrame({"unit": np.arange(150).repeat(5), "a": x.ravel(), "b": y.ravel()})
    )
    result = regression.bootstrap_pearson(df, "unit", "a", "b", 1000, seed=1).first()
    assert result[:3] == (
        750,
        150,
        pytest.approx(np.corrcoef(x.ravel(), y.ravel())[0, 1]),
    )
    assert result.standard_error == pytest.approx(np.std(draws), rel=0.1)
    assert [result.low, result.high] == pytest.approx(
        np.quantile(draws, [0.025, 0.975]), abs=np.std(draws) / 2
    )
    assert (
        regression.bootstrap_pearson(
            df.repartition(3), "unit", "a", "b", 1000, seed=1
        ).first()
        == result
    )
    assert (
        regression.bootstrap_pearson(df, "unit", "a", "b", 1000, seed=2).first()
        != result
    )


@pytest.mark.parametrize(
    ("unit", "y", "units"), [("id % 2", "id * id", 2), ("id", "4", 9)]
)
def test_bootstrap_requires_three_units_and_nonzero_variance(spark, unit, y, units):
    df = spark.range(9).selectExpr(f"{unit} AS unit", "id AS a", f"{y} AS b")
    assert collect_rows(
        regression.bootstrap_pearson(df, "unit", "a", "b", 50, seed=0)
    ) == [(9, units, *[None] * 4)]


def test_count_table_rows_includes_empty_tables(spark):
    counts_df = count_table_rows(
        kept={"a": spark.range(3), "b": spark.range(0)}, lost={"a": spark.range(1)}
    )
    assert_same_rows(counts_df, [("a", 3, 1), ("b", 0, 0)])


def test_merge_single_rows_concatenates_columns(spark):
    dfs = [
        spark.range(4).selectExpr("count(*) AS a"),
        spark.range(0).selectExpr("max(id) AS b", "array(1, 2) AS c"),
    ]
    assert collect_rows(merge_single_rows(dfs)) == [(4, None, [1, 2])]
