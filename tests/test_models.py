"""Model tests: holdout-year accuracy, target leakage, and sparse or empty input."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from countyweave.jobs import modelling
from countyweave.models import features
from countyweave.models.clustering import assign_clusters
from countyweave.models.fitting import Model, fit_classifier, fit_regression
from countyweave.operators.frames import create_literal_df
from countyweave.storage.scratch import materialize
from countyweave.storage.store import TableStore
from tests import awkward
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    run_reference_query,
    collect_rows,
    write_raw,
)

JOBS = [
    modelling.predict_mental_health,
    modelling.impute_sleep,
    modelling.predict_homelessness_rise,
    modelling.forecast_hpi_growth,
    modelling.cluster_housing_markets,
]


@pytest.fixture
def input_dir(data_root) -> str:
    return str(data_root / "sf0.1")


def pivot_by_year(
    query_name: str, input_dir: str, key: str, value: str
) -> pd.DataFrame:
    return (
        run_reference_query(query_name, input_dir)
        .to_pandas()
        .pivot(index=key, columns="year", values=value)
        .astype(float)
    )


def report(output_dir: Path) -> dict:
    (path,) = (output_dir / "reports").iterdir()
    return pd.read_parquet(path).iloc[0].to_dict()


def error(predicted, actual) -> float:
    return (predicted - actual).abs().mean()


def test_mental_health_model_outperforms_both_baselines(spark, input_dir, tmp_path):
    observed = pivot_by_year(
        "county_year_panel", input_dir, "county_fips", "poor_mental_health_pct"
    )
    holdout = observed[[2022, 2023]].dropna()
    result = (
        modelling.predict_mental_health(spark, input_dir, str(tmp_path))
        .toPandas()
        .set_index("county_fips")
    )
    assert result["actual"].sort_index().equals(holdout[2023])
    model_mae = error(result["predicted"], holdout[2023])
    prev_year_mae = error(holdout[2022], holdout[2023])
    mean_mae = error(np.nanmean(observed.loc[:, :2022]), holdout[2023])
    assert model_mae < min(mean_mae / 2, prev_year_mae)
    errors = {
        "model_error": model_mae,
        "overall_mean_error": mean_mae,
        "previous_year_error": prev_year_mae,
    }
    assert report(tmp_path) == pytest.approx({"test_rows": len(holdout), **errors})


def test_sleep_imputation_outperforms_mean_baseline_on_holdout_year(
    spark, input_dir, tmp_path
):
    fact = (
        run_reference_query("load_fact_health", input_dir)
        .to_pandas()
        .set_index(["county_fips", "year"])
        .sort_index()
    )
    sleep = fact["poor_sleep_pct"].astype(float)
    to_impute = sleep.isna() | (sleep.index.get_level_values("year") == 2020)
    result = (
        modelling.impute_sleep(spark, input_dir, str(tmp_path))
        .toPandas()
        .set_index(["county_fips", "year"])
    )
    assert result["actual"].sort_index().equals(sleep[to_impute])
    assert result["predicted"].between(0, 100).all()
    model_mae = error(result["predicted"], result["actual"])
    mean_mae = error(sleep[~to_impute].mean(), result["actual"])
    assert model_mae < 0.55 * mean_mae
    metrics = {
        "test_rows": result["actual"].count(),
        "model_error": model_mae,
        "overall_mean_error": mean_mae,
    }
    assert report(tmp_path) == pytest.approx(metrics)


def test_homelessness_classifier_exceeds_auc_threshold(spark, input_dir, tmp_path):
    totals = pivot_by_year(
        "backfill_homelessness", input_dir, "coc_code", "total_homeless_count"
    )[[2022, 2023]].dropna()
    result = (
        modelling.predict_homelessness_rise(spark, input_dir, str(tmp_path))
        .toPandas()
        .set_index("coc_code")
    )
    assert result["rose"].sort_index().equals(totals[2023] > totals[2022])
    pos_scores, neg_scores = (
        result.loc[result["rose"] == label, "probability"].to_numpy()
        for label in (True, False)
    )
    auc = (1 + np.sign(pos_scores[:, None] - neg_scores).mean()) / 2
    assert auc > 0.6
    assert report(tmp_path)["area_under_roc"] == pytest.approx(auc, abs=1e-4)


def test_hpi_forecast_outperforms_no_growth_baseline(spark, input_dir, tmp_path):
    growth = pivot_by_year("hpi_growth", input_dir, "county_fips", "growth_pct").dropna(
        subset=2023
    )
    result = (
        modelling.forecast_hpi_growth(spark, input_dir, str(tmp_path))
        .toPandas()
        .set_index("county_fips")
    )
    assert result["actual"].sort_index().equals(growth[2024])
    model_mae = error(result["predicted"], result["actual"])
    no_growth_mae = error(0, result["actual"])
    assert (
        model_mae < 0.85 * no_growth_mae
        and result["predicted"].corr(result["actual"]) > 0.3
    )
    metrics = {
        "test_rows": growth[2024].count(),
        "model_error": model_mae,
        "no_growth_error": no_growth_mae,
    }
    assert report(tmp_path) == pytest.approx(metrics)


def test_market_cluster_inertia_does_not_exceed_quartile_baseline(
    spark, input_dir, tmp_path
):
    points = (
        pivot_by_year("hpi_growth", input_dir, "county_fips", "growth_pct")
        .loc[:, 2019:2023]
        .dropna()
    )
    result = modelling.cluster_housing_markets(
        spark, input_dir, str(tmp_path)
    ).toPandas()
    result = result.set_index("county_fips").sort_index()
    centroids = points.groupby(result["cluster"]).mean()
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [1, 2, 3, 4]
    assert result["distance"].to_numpy() == pytest.approx(
        distances[np.arange(len(points)), result["cluster"] - 1]
    )
    assert (distances.argmin(axis=1) + 1 == result["cluster"]).mean() >= 0.98
    bins = pd.qcut(points.sum(axis=1), 4, labels=False)
    assert (result["distance"] ** 2).sum() <= (
        (points - points.groupby(bins).transform("mean")) ** 2
    ).to_numpy().sum()
    stored = (
        pd.read_parquet(tmp_path / "housing_market_types")
        .set_index("cluster")
        .sort_index()
    )
    assert stored.pop("size").sum() == len(points)
    assert stored.to_numpy() == pytest.approx(centroids.to_numpy())


@pytest.mark.parametrize(
    ("job", "table", "column", "held_out"),
    [
        (
            modelling.predict_mental_health,
            "health_measures",
            "data_value",
            "data_year = '2023'",
        ),
        (
            modelling.impute_sleep,
            "health_measures",
            "data_value",
            "data_year = '2020' AND measure_id ILIKE 'sleep%'",
        ),
        (
            modelling.predict_homelessness_rise,
            "pit_counts",
            "overall_homeless",
            "sheet_year = 2023",
        ),
        (modelling.forecast_hpi_growth, "county_hpi", "hpi", "hpi_year = '2024'"),
    ],
)
def test_holdout_values_do_not_leak_into_predictions(
    spark, data_root, tmp_path, job, table, column, held_out
):
    source_dir = data_root / "sf0.01"
    for path in source_dir.iterdir():
        if path.stem != table:
            (tmp_path / path.name).symlink_to(path)
    in_range = f"TRY_CAST({column} AS DOUBLE) BETWEEN 1 AND 999"
    perturbed_expr = (
        f"if({held_out} AND {in_range}, (1 + row_id % 90)::VARCHAR, {column})"
    )
    with connect_duckdb(source_dir) as connection:
        relation = connection.sql(
            f"SELECT * REPLACE ({perturbed_expr} AS {column}) FROM {table}"
        )
        relation.write_parquet(str(tmp_path / f"{table}.parquet"))
    before_df = job(spark, str(source_dir))
    after_df = job(spark, str(tmp_path))
    assert set(collect_rows(before_df.drop("predicted", "probability"))) != set(
        collect_rows(after_df.drop("predicted", "probability"))
    )
    assert_same_rows(after_df.drop("actual", "rose"), before_df.drop("actual", "rose"))


@pytest.mark.parametrize("job", JOBS)
def test_results_are_finite_for_random_input_and_empty_for_empty_input(
    spark, tmp_path, job
):
    last_column = [
        row[-1]
        for row in collect_rows(
            job(spark, awkward.write_random_tables(tmp_path / "awkward", seed=5))
        )
    ]
    assert last_column and np.isfinite(last_column).all()
    assert job(spark, write_raw(tmp_path / "empty")).isEmpty()


def test_saved_model_round_trips_and_is_robust_to_outlier_label(spark, tmp_path):
    label_expr = "if(id = 7, 900, id DIV 10 + id % 2) * 1D AS y"
    train_df = spark.range(200).selectExpr(
        "id % 2 AS unit", "id DIV 10 AS x", label_expr
    )
    store = TableStore(spark, str(tmp_path))
    model = fit_regression(train_df, ["x"], "y", "unit").save(store, "line")
    test_df = create_literal_df(
        spark, [(0, 4), (1, 4), (9, 4), (9, None), (9, 10**15)], "unit bigint, x bigint"
    )
    assert_same_rows(Model.load(store, "line").predict(test_df), model.predict(test_df))
    predictions = sorted(row.predicted for row in model.predict(test_df).collect())
    assert predictions == pytest.approx([4, 4.5, 5, 10, 32.8], abs=0.1)


def test_regression_fits_large_magnitude_labels_and_features(spark):
    df = spark.range(200).selectExpr("5000 + id * 100 AS x", "2000D + id * 10 AS y")
    result = fit_regression(df, ["x"], "y").predict(df).collect()
    assert [row.predicted for row in result] == pytest.approx(
        [row.y for row in result], abs=0.1
    )


def test_regression_learns_sparse_feature_among_noise_features(spark):
    county_df = spark.range(600).selectExpr(
        "id AS county_fips", "2018 AS year", "if(id < 21, id, 10) * 1D AS rare"
    )
    noise_expr = "inline(transform(sequence(1, 40), m -> (string(m), pmod(xxhash64(county_fips, m), 9) * 1D)))"
    noise_df = county_df.selectExpr(
        "county_fips", "year", f"{noise_expr} AS (measure_id, value)"
    )
    measures_df = noise_df.union(
        county_df.where("county_fips < 21").selectExpr(
            "county_fips", "year", "'rare'", "rare"
        )
    )
    fact_df = county_df.selectExpr(
        "county_fips", "year", "20 + rare + county_fips % 2 AS poor_sleep_pct"
    )
    train_df, feature_cols = features.build_sleep_examples(fact_df, measures_df, 2020)
    train_df = materialize(train_df, "examples")
    result = (
        fit_regression(train_df, feature_cols, "actual")
        .predict(train_df.where("county_fips < 21"))
        .toPandas()
    )
    assert len(feature_cols) == 42 and error(result["predicted"], result["actual"]) < 1


@pytest.mark.parametrize(("label", "chance"), [("true", 1.0), ("false", 0.0)])
def test_single_class_training_data_yields_constant_probability(spark, label, chance):
    df = spark.range(5).selectExpr("id AS x", f"{label} AS label")
    assert {
        row.predicted
        for row in fit_classifier(df, ["x"], "label").predict(df).collect()
    } == {chance}


def test_few_distinct_points_populate_all_clusters_regardless_of_partitioning(spark):
    x_expr = "CASE id WHEN 0 THEN 1e9 WHEN 1 THEN 1e5 WHEN 2 THEN 1D ELSE 0D END AS x"
    points_df = spark.range(400).selectExpr("id", x_expr)
    clustered_df = assign_clusters(points_df, "id", ["x"], 4, seed=0)
    assert sorted(
        row.cluster for row in clustered_df.drop("id").distinct().collect()
    ) == [1, 2, 3, 4]
    assert_same_rows(
        assign_clusters(points_df.repartition(3), "id", ["x"], 4, seed=0), clustered_df
    )
