"""Test jobs that have no reference SQL query against exact results computed in memory."""

from collections import Counter

import numpy as np
import pytest

from countyweave.jobs import analysis, health
from countyweave.operators.frames import create_literal_df
from countyweave.plans.health import draw_stratified_sample
from countyweave.plans.panel import OUTCOMES
from tests import awkward
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    run_reference_query,
    collect_rows,
    write_raw,
)
from tests.test_operators import fit_dummy_variable_regression


@pytest.fixture(scope="module", params=["ordinary", "awkward"])
def input_dir(request, data_root, tmp_path_factory) -> str:
    if request.param == "ordinary":
        return str(data_root / "sf0.01")
    return awkward.write_random_tables(tmp_path_factory.mktemp("awkward"), seed=4)


@pytest.mark.parametrize("tables", ["large", "awkward"])
def test_approx_county_coverage_is_within_tolerance_for_every_subtotal(
    spark, data_root, tmp_path, tables
):
    input_dir = (
        data_root / "sf0.1"
        if tables == "large"
        else awkward.write_random_tables(tmp_path, seed=4)
    )
    with connect_duckdb(input_dir) as connection:
        staged = run_reference_query("stage_health", input_dir).select(
            ["measure_id", "state_abbr", "year", "county_fips"]
        )
        connection.register("staged", staged.drop_null())
        exact_counts = connection.sql(
            "SELECT measure_id, state_abbr, year, count(*), count(DISTINCT county_fips) "
            "FROM staged GROUP BY CUBE (measure_id, state_abbr, year)"
        ).fetchall()
    actual = {
        row[:4]: row[4]
        for row in collect_rows(health.approx_county_coverage(spark, str(input_dir)))
    }
    assert actual == {
        row[:4]: pytest.approx(row[4], rel=0.03, abs=1) for row in exact_counts
    }


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, input_dir):
    groups = dict(
        list(
            run_reference_query("stage_health", input_dir)
            .to_pandas()
            .groupby(["measure_id", "year"])["data_value"]
        )
    )
    actual = sorted(collect_rows(health.approx_health_quantiles(spark, input_dir)))
    assert [row[:3] for row in actual] == [
        (*group, percentile)
        for group in sorted(groups)
        for percentile in (5, 25, 50, 75, 95)
    ]
    for measure, year, percentile, size, value in actual:
        values = groups[measure, year].to_numpy()
        assert size == len(values) and value in values
        assert (values < value).sum() <= (percentile + 0.2) / 100 * size + 1
        assert (values <= value).sum() >= (percentile - 0.2) / 100 * size - 1


def test_stratified_sample_is_uniform_and_deterministic_per_seed(spark):
    input_df = spark.range(40_000).selectExpr(
        "id AS row_id", "id DIV 10 AS state_abbr", "'m' AS measure_id"
    )

    def sample_row_ids(df, seed: int) -> set[int]:
        return {row.row_id for row in draw_stratified_sample(df, 2, seed).collect()}

    baseline_ids = sample_row_ids(input_df, 1)
    assert list(
        Counter(row_id % 10 for row_id in baseline_ids).values()
    ) == pytest.approx([800] * 10, rel=0.12)
    assert (
        sample_row_ids(input_df.repartition(5), 1)
        == baseline_ids
        != sample_row_ids(input_df, 2)
    )


@pytest.mark.parametrize("count", [0, 1, 5, 1500])
@pytest.mark.usefixtures("like_a_cluster")
def test_stratified_sample_selects_lowest_hashes_despite_duplicates_and_nulls(
    spark, count
):
    groups = [("hot", "m")] * 2000 + [
        (f"s{size}", "m") for size in range(1, 15) for _ in range(size)
    ]
    groups += [(None, "m"), ("hot", None), ("", "")]
    rows = [
        ((i - 50) * 7**15, *group, None if i % 3 else "name")
        for i, group in enumerate(groups)
    ]
    schema = "row_id bigint, state_abbr string, measure_id string, county_name string"
    input_df = create_literal_df(spark, rows + rows[::2] + rows[-1:] * 500, schema)
    strata = {}
    for _, *row in sorted(
        set(collect_rows(input_df.selectExpr("xxhash64(3L, row_id)", "*")))
    ):
        if None not in row[1:3]:
            strata.setdefault(tuple(row[1:3]), []).append(row)
    expected = [
        (*row, len(stratum)) for stratum in strata.values() for row in stratum[:count]
    ]
    assert_same_rows(draw_stratified_sample(input_df, count, 3), expected)


def test_fixed_effects_match_dummy_variable_regression(spark, input_dir):
    panel = run_reference_query("panel_outcomes", input_dir).to_pandas().dropna()
    panel = panel.rename(
        columns={
            "county_fips": "unit",
            "year": "period",
            "growth_pct": "x",
            "value": "y",
        }
    )
    expected = [
        (outcome, *fit_dummy_variable_regression(group))
        for outcome, group in panel.groupby("outcome")
    ]
    assert_same_rows(analysis.fixed_effects_regression(spark, input_dir), expected)


def test_bootstrap_interval_matches_county_cluster_bootstrap(spark, data_root):
    pairs = run_reference_query("growth_health_pairs", data_root / "sf0.01").to_pandas()
    counties = [
        group[["x", "y"]].to_numpy() for _, group in pairs.groupby("county_fips")
    ]
    resamples = np.random.default_rng(0).integers(
        len(counties), size=(3000, len(counties))
    )
    replicates = [
        np.corrcoef(np.concatenate([counties[i] for i in indices]).T)[0, 1]
        for indices in resamples
    ]
    actual = analysis.bootstrap_correlation(spark, str(data_root / "sf0.01")).first()
    assert actual[:3] == (
        len(pairs),
        len(counties),
        pytest.approx(pairs["x"].corr(pairs["y"])),
    )
    assert actual.standard_error == pytest.approx(np.std(replicates), rel=0.1)
    assert [actual.low, actual.high] == pytest.approx(
        np.quantile(replicates, [0.025, 0.975]), abs=np.std(replicates) / 2
    )


def test_peer_counties_match_exact_nearest_neighbors(spark, input_dir):
    feature_columns = ["poor_mental_health_pct", "growth_pct", "population"]
    panel = (
        run_reference_query("county_year_panel", input_dir)
        .to_pandas()
        .query("year == 2023")
    )
    features = panel.set_index("county_fips").sort_index()[feature_columns].dropna()
    features["population"] = np.log(features["population"])
    z_scores = ((features - features.mean()) / features.std(ddof=0)).to_numpy()
    distances = np.linalg.norm(z_scores[:, None] - z_scores, axis=2) + np.diag(
        [np.inf] * len(z_scores)
    )
    expected = [
        (county, rank, features.index[neighbor], float(row[neighbor]))
        for county, row in zip(features.index, distances, strict=True)
        for rank, neighbor in enumerate(row.argsort(kind="stable")[:5], 1)
    ]
    assert_same_rows(analysis.peer_counties(spark, input_dir), expected)


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (health.approx_county_coverage, []),
        (health.approx_health_quantiles, []),
        (health.sample_staged_health, []),
        (analysis.peer_counties, []),
        (analysis.bootstrap_correlation, [(0, 0, None, None, None, None)]),
        (
            analysis.fixed_effects_regression,
            [(outcome, 0, 0, None, None) for outcome in OUTCOMES],
        ),
    ],
)
def test_empty_tables(spark, tmp_path, job, expected):
    assert_same_rows(job(spark, write_raw(tmp_path)), expected)
