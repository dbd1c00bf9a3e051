"""Model evaluation metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr

# Probabilities that are equal when rounded to this many decimal places count as tied.
PROBABILITY_PLACES = 5


def mean_absolute_errors(predictions: DataFrame, **baselines: Column) -> DataFrame:
    """Return one row with the labelled row count (``test_rows``), the ``model_error`` and each baseline's MAE."""
    pred_cols = {"model": col("predicted"), **baselines}
    errors = [
        avg(F.abs(pred - col("actual"))).alias(f"{name}_error")
        for name, pred in pred_cols.items()
    ]
    return predictions.agg(count("actual").alias("test_rows"), *errors)


def area_under_roc(predictions: DataFrame, group_col: str, label: str) -> DataFrame:
    """Return ``test_rows`` and ROC AUC (the probability that a positive outranks a negative) per ``group_col``.

    Ties count as half. The window runs over a bounded-size histogram of the ``predicted`` probabilities.
    """
    histogram = predictions.groupBy(
        group_col, F.round("predicted", PROBABILITY_PLACES).alias("level")
    ).agg(expr(f"count_if({label}) AS hits"), expr(f"count_if(NOT {label}) AS misses"))
    negatives_below = (
        F.sum("misses").over(Window.partitionBy(group_col).orderBy("level"))
        - col("misses") / 2
    )
    return (
        histogram.withColumn("beaten", negatives_below)
        .groupBy(group_col)
        .agg(
            expr("sum(hits + misses) AS test_rows"),
            expr(
                "try_divide(sum(hits * beaten), double(sum(hits)) * sum(misses)) AS area_under_roc"
            ),
        )
    )
