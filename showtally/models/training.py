"""Train linear models and evaluate them on held-out data.

Linear models need no sampling, so their predictions do not depend on how the data is partitioned.
"""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showtally.functions.columns import safe_divide
from showtally.operators.frames import literal_frame
from showtally.operators.running import with_running_aggregates
from showtally.workspace import make_unique_path

logger = logging.getLogger(__name__)

# Adds a ``prediction`` column to a DataFrame that has a ``features`` column.
Predictor = Callable[[DataFrame], DataFrame]

# L2 regularization strength as a pseudo-count of examples, with a floor to keep the fit stable.
_PRIOR_EXAMPLES = 5
_MIN_REG_PARAM = 1e-3
# Further digits are nondeterministic because they depend on the merge order of partial sums.
_ROUND_DIGITS = 6


@dataclass(frozen=True)
class EvaluationResult:
    """Predictions and their evaluation metrics on held-out data."""

    predictions: DataFrame
    quality: Mapping[str, float | None]

    def report(self, model_name: str) -> DataFrame:
        """Log the metrics, write them to the shared directory, and return the predictions."""
        spark = self.predictions.sparkSession
        path = make_unique_path(spark, f"{model_name}-quality")
        rows = [(model_name, metric, value) for metric, value in self.quality.items()]
        literal_frame(
            spark, rows, "model string, measure string, value double"
        ).write.parquet(path)
        logger.info(
            "%s on held-out data: %s, stored at %s",
            model_name,
            dict(self.quality),
            path,
        )
        return self.predictions


def _with_feature_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("vector", array_to_vector("features"))


def _prepare_training_data(
    examples: DataFrame, label: Column
) -> tuple[DataFrame, dict | None]:
    """Return Spark ML training data and estimator params (None if labels are constant or absent)."""
    train_df = _with_feature_vector(examples).select(
        "vector", label.cast("double").alias("label")
    )
    count, min_label, max_label = train_df.agg(
        F.count("*"), F.min("label"), F.max("label")
    ).first()
    if min_label == max_label:
        return train_df, None
    reg_param = max(_MIN_REG_PARAM, _PRIOR_EXAMPLES / count)
    return train_df, {"featuresCol": "vector", "regParam": reg_param}


def _constant_predictor(train_df: DataFrame, estimate: Column) -> Predictor:
    value = F.lit(train_df.agg(estimate).first()[0])
    return lambda df: df.withColumn("prediction", value)


def fit_classifier(examples: DataFrame, label_col: str) -> Predictor:
    """Fit logistic regression, or use the smoothed positive rate given fewer than two classes."""
    train_df, params = _prepare_training_data(examples, F.col(label_col))
    if params is None:
        return _constant_predictor(
            train_df, (F.count_if(F.col("label") > 0) + 1) / (F.count("*") + 2)
        )
    model = LogisticRegression(tol=1e-5, **params).fit(train_df)
    probability = F.round(vector_to_array("probability")[1], _ROUND_DIGITS).alias(
        "prediction"
    )
    return lambda df: model.transform(_with_feature_vector(df)).select(
        *df.columns, probability
    )


def fit_regressor(examples: DataFrame, target: Column) -> Predictor:
    """Fit ridge regression, or predict the target if it is constant and 0 if there is no data."""
    train_df, params = _prepare_training_data(examples, target)
    if params is None:
        return _constant_predictor(train_df, F.coalesce(F.avg("label"), F.lit(0.0)))
    model = LinearRegression(solver="normal", **params).fit(train_df)
    prediction = F.round("prediction", _ROUND_DIGITS).alias("prediction")
    return lambda df: model.transform(_with_feature_vector(df)).select(
        *df.columns, prediction
    )


def evaluate_classifier(
    predictions: DataFrame, label_col: str
) -> dict[str, float | None]:
    """Compute ROC AUC and Brier score for ``probability``, plus a constant baseline's Brier score.

    AUC is the probability that a positive row outranks a negative one, with ties counting half.
    """
    label_counts = predictions.groupBy("probability").agg(
        F.count_if(label_col).cast("double").alias("yes"),
        F.count_if(~F.col(label_col)).cast("double").alias("no"),
    )
    positives = F.col("yes")
    negatives = F.col("no")
    probability = F.col("probability")
    cumulative_counts = with_running_aggregates(
        label_counts.withColumn("no_so_far", negatives),
        [],
        "probability",
        {"no_so_far": F.sum},
        block=F.floor(probability * 1000),
    )
    pair_count = F.sum(positives) * F.sum(negatives)
    row_count = F.sum(positives + negatives)
    metrics = cumulative_counts.agg(
        row_count.alias("rows"),
        safe_divide(
            F.sum(positives * (F.col("no_so_far") - negatives / 2)), pair_count
        ).alias("area_under_roc"),
        safe_divide(
            F.sum(positives * (1 - probability) ** 2 + negatives * probability**2),
            row_count,
        ).alias("squared_error"),
        safe_divide(pair_count, row_count**2).alias("constant_squared_error"),
    )
    return metrics.first().asDict()
