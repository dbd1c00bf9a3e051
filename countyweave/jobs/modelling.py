"""Modelling jobs: predictions evaluated on a held-out year, and housing market clustering.

Fitted models are saved under ``models/`` and their evaluation metrics under ``reports/``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, isnull, lit

from countyweave.dataset import Dataset
from countyweave.models import clustering, features
from countyweave.models.fitting import fit_classifier, fit_regression
from countyweave.models.scoring import area_under_roc, mean_absolute_errors
from countyweave.operators.frames import pivot_mean
from countyweave.plans import homelessness
from countyweave.settings import DEFAULT_SETTINGS, Settings
from countyweave.storage.scratch import materialize, tidies_up
from countyweave.storage.store import TableStore


def predict_mental_health(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    year: int = 2023,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Predict each county's poor mental health rate in ``year`` from prior years and home price growth."""
    store = TableStore(spark, output_dir)
    examples = materialize(
        features.build_mental_health_examples(
            Dataset(spark, input_dir, settings).panel, year
        ),
        "examples",
    )
    train_df = examples.filter(col("year") < year)
    model = fit_regression(
        train_df, features.MENTAL_HEALTH_FEATURES, "actual", "county_fips"
    ).save(store, "mental_health")
    predictions = model.predict(
        examples.filter(col("year") == year).dropna(subset="previous")
    )
    overall_mean = lit(train_df.agg(avg("actual")).first()[0])
    errors = mean_absolute_errors(
        predictions, overall_mean=overall_mean, previous_year=col("previous")
    )
    store.report("mental_health_errors", errors)
    return predictions.select("county_fips", "actual", "predicted")


@tidies_up
def impute_sleep(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    held_out_year: int = 2020,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Impute missing poor sleep rates, and predict a held-out year to evaluate the model."""
    data = Dataset(spark, input_dir, settings)
    store = TableStore(spark, output_dir)
    measures = materialize(
        features.aggregate_non_sleep_measures(data.health), "measures"
    )
    examples, feature_cols = features.build_sleep_examples(
        data.fact_health, measures, held_out_year
    )
    examples = materialize(examples, "examples")
    needs_prediction = isnull("actual") | (col("year") == held_out_year)
    train_df = examples.filter(~needs_prediction)
    model = fit_regression(train_df, feature_cols, "actual", "county_fips").save(
        store, "sleep"
    )
    predictions = model.predict(examples.filter(needs_prediction)).selectExpr(
        "county_fips",
        "year",
        "actual",
        "least(greatest(predicted, 0), 100) AS predicted",
    )
    overall_mean = lit(train_df.agg(avg("actual")).first()[0])
    store.report(
        "sleep_errors", mean_absolute_errors(predictions, overall_mean=overall_mean)
    )
    return predictions


def predict_homelessness_rise(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    year: int = 2023,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Predict the probability that each CoC's count rises in ``year``, from past counts and local home prices."""
    data = Dataset(spark, input_dir, settings)
    store = TableStore(spark, output_dir)
    growth = homelessness.compute_weighted_coc_means(
        data.geography.bridge.accepted, data.price_growth, ["growth_pct"]
    )
    examples = features.build_homelessness_examples(
        data.homelessness_history.accepted, growth
    )
    examples = materialize(
        examples.dropna(subset="rose").withColumn("outcome_year", col("year") + 1),
        "examples",
    )
    model = fit_classifier(
        examples.filter(col("outcome_year") < year),
        features.HOMELESSNESS_FEATURES,
        "rose",
    )
    predictions = model.save(store, "homelessness_rise").predict(
        examples.filter(col("outcome_year") == year)
    )
    store.report(
        "homelessness_rise_scores", area_under_roc(predictions, "outcome_year", "rose")
    )
    return predictions.selectExpr("coc_code", "rose", "predicted AS probability")


def forecast_hpi_growth(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, year: int = 2024
) -> DataFrame:
    """Forecast each county's home price growth in ``year`` from the price history of prior years."""
    examples = materialize(
        features.build_price_growth_examples(Dataset(spark, input_dir).price_growth),
        "examples",
    )
    train_df = examples.filter(col("year") < year - 1).dropna(subset="actual")
    model = fit_regression(train_df, features.PRICE_GROWTH_FEATURES, "actual")
    predictions = model.predict(examples.filter(col("year") == year - 1))
    TableStore(spark, output_dir).report(
        "price_growth_errors", mean_absolute_errors(predictions, no_growth=lit(0))
    )
    return predictions.select("county_fips", "actual", "predicted")


def cluster_housing_markets(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    first_year: int = 2019,
    last_year: int = 2023,
    count: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Cluster counties by annual home price growth, excluding those with a missing year in the range."""
    col_by_year = {year: f"growth_{year}" for year in range(first_year, last_year + 1)}
    feature_cols = list(col_by_year.values())
    growth = Dataset(spark, input_dir).price_growth_in(col_by_year.keys())
    features_df = pivot_mean(
        growth, ["county_fips"], "year", "growth_pct", col_by_year
    ).dropna()
    assignments = clustering.assign_clusters(
        features_df, "county_fips", feature_cols, count, seed
    )
    centroids = TableStore(spark, output_dir).replace(
        "housing_market_types", clustering.cluster_means(assignments, feature_cols)
    )
    return clustering.with_centroid_distance(
        assignments, centroids, feature_cols
    ).select("county_fips", "cluster", "distance")
