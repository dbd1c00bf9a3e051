"""Linear and logistic regression that handle missing values, outliers and insufficient training data."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from countyweave.storage.store import TableStore

# Values more than this many interdecile ranges from the median may be data errors, so their influence is capped.
OUTLIER_RANGE_MULTIPLIER = 1.5
SIGNIFICANT_BITS = 12
IRLS_ITERATIONS = 2
# A small ridge penalty to handle collinear features.
RIDGE_PENALTY = 1e-3
# Each group's offset is shrunk as if the group had this many additional zero residuals.
OFFSET_PRIOR = 0.2


class ColumnStats(NamedTuple):
    """A column's median and outlier bounds."""

    low: float
    median: float
    high: float

    def clamp(self, value: str) -> str:
        """Return SQL that clamps the value to the bounds and imputes nulls with the median."""
        return f"least(greatest(coalesce({value}, {self.median!r}D), {self.low!r}D), {self.high!r}D)"

    def trust(self, value: str) -> str:
        """Return SQL for the Huber weight: 1 within the bounds, then decreasing with distance from the median."""
        distance = f"abs({value} - ({self.median!r}D))"
        threshold = f"{self.high - self.median!r}D"
        return f"if({distance} > {threshold} AND {threshold} > 0, {threshold} / {distance}, 1D)"


def compute_column_stats(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, ColumnStats]:
    """Compute the median and outlier bounds of each column that has non-null values.

    Percentiles are exact to keep fits deterministic. Values are first rounded to a few significant
    digits, which bounds the size of the aggregate's histogram regardless of the column's scale.
    """
    step = f"pow(2, floor(log2(abs(double({{0}})))) - {SIGNIFICANT_BITS})"
    rounded = f"coalesce(rint(try_divide({{0}}, {step})) * {step}, double({{0}}))"
    summary = df.selectExpr(
        *(
            f"percentile({rounded.format(name)}, array(0, 0.1, 0.5, 0.9, 1))"
            for name in columns
        )
    )
    column_stats = {}
    for name, percentiles in zip(columns, summary.first(), strict=True):
        if percentiles is not None:
            minimum, p10, median, p90, maximum = percentiles
            threshold = OUTLIER_RANGE_MULTIPLIER * (p90 - p10) or maximum - minimum
            column_stats[name] = ColumnStats(
                median - threshold, median, median + threshold
            )
    return column_stats


@dataclass(frozen=True)
class Model:
    """A fitted pipeline and, for panel data, a per-group ``offset`` added to its predictions."""

    pipeline: PipelineModel
    offsets: DataFrame | None = None

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted``, which is finite even if inputs are missing. A classifier predicts a probability."""
        scored = self.pipeline.transform(df)
        if "class_chances" in scored.columns:
            scored = scored.withColumn(
                "predicted", vector_to_array(col("class_chances"))[1]
            )
        if self.offsets is not None:
            scored = scored.join(self.offsets, self.offsets.columns[0], "left")
            scored = scored.withColumn(
                "predicted", expr("predicted + coalesce(offset, 0)")
            )
        return scored.select(*df.columns, "predicted")

    def save(self, store: TableStore, name: str) -> "Model":
        """Save the model under ``models/`` and return it with its offsets reloaded from storage."""
        self.pipeline.write().overwrite().save(store.path(f"models/{name}/pipeline"))
        if self.offsets is None:
            return self
        return Model(
            self.pipeline, store.replace(f"models/{name}/offsets", self.offsets)
        )

    @classmethod
    def load(cls, store: TableStore, name: str) -> "Model":
        """Load a saved model."""
        offsets_table = f"models/{name}/offsets"
        pipeline = PipelineModel.load(store.path(f"models/{name}/pipeline"))
        return cls(
            pipeline, store.read(offsets_table) if store.has(offsets_table) else None
        )


def fit_regression(
    training: DataFrame,
    features: Sequence[str],
    label: str,
    group_col: str | None = None,
) -> Model:
    """Fit a linear regression on all labelled rows, using Huber loss to limit the influence of outlier labels.

    The fit is approximated by iteratively reweighted least squares (IRLS), starting from the median. If
    ``group_col`` is set, each group's weighted mean residual becomes its offset, as in a random-intercept model.
    """
    training = training.dropna(subset=label)
    column_stats = compute_column_stats(training, [*features, label])
    residual_stats = column_stats.pop(label, ColumnStats(0.0, 0.0, 0.0))
    if residual_stats.low == residual_stats.high or not column_stats:
        return _constant_model(residual_stats.median)
    estimator = LinearRegression(
        labelCol=label,
        predictionCol="predicted",
        weightCol="trust",
        regParam=RIDGE_PENALTY,
        solver="normal",
    )
    residuals = training.withColumn("residual", col(label))
    for remaining in reversed(range(IRLS_ITERATIONS)):
        weighted = residuals.selectExpr(
            *training.columns, f"{residual_stats.trust('residual')} AS trust"
        )
        pipeline = Pipeline(stages=[*_feature_stages(column_stats), estimator]).fit(
            weighted
        )
        if group_col is None and not remaining:
            return Model(pipeline)
        residuals = pipeline.transform(training).selectExpr(
            *training.columns, f"{label} - predicted AS residual"
        )
        residual_stats = compute_column_stats(residuals, ["residual"])["residual"]
    # Groups are too small to absorb even a capped outlier, so square the weight to make influence decay with distance.
    weight = f"pow({residual_stats.trust('residual')}, 2)"
    offset = expr(
        f"sum({weight} * residual) / (sum({weight}) + {OFFSET_PRIOR}D) AS offset"
    )
    return Model(pipeline, residuals.groupBy(group_col).agg(offset))


def fit_classifier(training: DataFrame, features: Sequence[str], label: str) -> Model:
    """Fit a logistic regression on a boolean ``label``."""
    training = training.withColumn(label, col(label).cast("double"))
    column_stats = compute_column_stats(training, [*features, label])
    label_stats = column_stats.pop(label, ColumnStats(0.5, 0.5, 0.5))
    if label_stats.low == label_stats.high or not column_stats:
        return _constant_model(label_stats.median)
    estimator = LogisticRegression(
        labelCol=label, probabilityCol="class_chances", regParam=RIDGE_PENALTY, tol=1e-4
    )
    return Model(
        Pipeline(stages=[*_feature_stages(column_stats), estimator]).fit(training)
    )


def _feature_stages(
    column_stats: dict[str, ColumnStats],
) -> list[SQLTransformer | VectorAssembler]:
    clamped = ", ".join(
        f"{stats.clamp(name)} AS {name}_input" for name, stats in column_stats.items()
    )
    return [
        SQLTransformer(statement=f"SELECT *, {clamped} FROM __THIS__"),
        VectorAssembler(
            inputCols=[f"{name}_input" for name in column_stats], outputCol="features"
        ),
    ]


def _constant_model(value: float) -> Model:
    return Model(
        PipelineModel(
            [
                SQLTransformer(
                    statement=f"SELECT *, {value!r}D AS predicted FROM __THIS__"
                )
            ]
        )
    )
