"""Ridge (L2-regularised) regression on one-hot encoded categorical features."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

import pyarrow as pa
from pyspark.ml import Estimator, Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tundish.functions import ColumnOrName, as_column
from tundish.functions.rates import is_true
from tundish.sources.scratch import materialized

# Models are trained on data before this date and evaluated on the rest.
HOLDOUT_START_DATE = date(2025, 9, 1)

# Spark's maximum vector size, so that rare features are never dropped from the vocabulary.
_MAX_FEATURES = 2**31 - 1

Penalty = Callable[[int], float]


def make_prior_penalty(strength: float) -> Penalty:
    """Return a penalty equivalent to a fixed prior, so it decreases as the row count grows."""
    return lambda n_rows: strength / n_rows


# Gaussian prior: log-odds differences of about 0.3 between feature values are plausible a priori.
EFFECT_PRIOR = make_prior_penalty(1 / 0.3**2)


def is_before(date_col: str, cutoff: date) -> Column:
    """Check whether a date or timestamp is non-null and earlier than ``cutoff``."""
    return is_true(F.col(date_col).cast("date") < cutoff)


def log2_bucket(count: Column) -> Column:
    """Bucket a count on a log2 scale: 0, 1 to 2, 3 to 6 and so on. Returns null if negative."""
    return F.floor(F.log2(count + 1))


def trait(name: ColumnOrName, value: ColumnOrName) -> Column:
    """Hash a feature name and value into a 64-bit ID. Null is treated as its own category."""
    return F.xxhash64(F.concat_ws("=", name, as_column(value).cast("string")))


def traits(*names: str, **derived: Column) -> list[Column]:
    """Build hashed features from column names and named expressions."""
    columns = {**{name: F.col(name) for name in names}, **derived}
    return [trait(F.lit(name), value) for name, value in columns.items()]


@dataclass(frozen=True)
class LinearFeatureModel:
    """A fitted intercept and a table with the ``weight`` of each hashed feature (``trait``).

    If the training label was constant, ``weights`` is None and the intercept is that label.
    """

    intercept: float
    weights: DataFrame | None = None
    is_logistic: bool = False

    def predict(
        self, df: DataFrame, features: Sequence[Column], output_col: str
    ) -> DataFrame:
        """Add the prediction as ``output_col``. Feature values unseen in training contribute 0."""
        raw_prediction, scored = F.lit(self.intercept), df
        if self.weights is not None:
            # Rows with identical features share a prediction, so score each combination once.
            scored = df.withColumn("_cell", F.array(*features))
            combinations = (
                scored.select("_cell")
                .distinct()
                .withColumn("trait", F.explode("_cell"))
            )
            effects = combinations.join(self.weights, "trait").groupBy("_cell")
            scored = scored.join(
                effects.agg(F.sum("weight").alias("_effect")), "_cell", "left"
            )
            raw_prediction += F.coalesce("_effect", F.lit(0.0))
        prediction = (
            1 / (1 + F.exp(-raw_prediction)) if self.is_logistic else raw_prediction
        )
        return scored.select(*df.columns, prediction.alias(output_col))


def fit_logistic_regression(
    df: DataFrame,
    features: Sequence[Column],
    label: str,
    penalty: Penalty = EFFECT_PRIOR,
    weight: str | None = None,
    tolerance: float = 1e-5,
) -> LinearFeatureModel:
    """Fit a logistic regression on a boolean label, with an optional frequency ``weight`` column.

    Minimises the mean log loss plus half the penalty times the sum of squared coefficients. The
    intercept is not regularised. Predictions converge long before individual coefficients do, so
    only callers that report coefficients need a tighter ``tolerance``.
    """
    target = F.col(label).cast("double").alias("target")
    aggregated = df.groupBy(F.array(*features).alias("traits"), target).agg(
        F.sum(weight or F.lit(1)).alias("count")
    )
    return _fit(
        aggregated,
        LogisticRegression(family="binomial", maxIter=500, tol=tolerance),
        penalty,
    )


def fit_linear_regression(
    df: DataFrame, features: Sequence[Column], label: Column, penalty: Penalty
) -> LinearFeatureModel:
    """Fit a regularised least-squares regression on a numeric label."""
    aggregated = df.groupBy(F.array(*features).alias("traits")).agg(
        F.avg(label).alias("target"), F.count("*").alias("count")
    )
    return _fit(aggregated, LinearRegression(), penalty)


def _fit(
    aggregated: DataFrame, estimator: Estimator, penalty: Penalty
) -> LinearFeatureModel:
    observation = Observation()
    aggregated = materialized(
        aggregated.withColumn("traits", F.col("traits").cast("array<string>")).observe(
            observation,
            F.sum("count").alias("n_rows"),
            F.min("target").alias("lowest"),
            F.max("target").alias("highest"),
        )
    )
    label_stats = observation.get
    if label_stats["lowest"] == label_stats["highest"]:
        return LinearFeatureModel(label_stats["lowest"] or 0.0)

    estimator.setParams(
        labelCol="target",
        weightCol="count",
        regParam=penalty(label_stats["n_rows"]),
        standardization=False,
    )
    vectorizer = CountVectorizer(
        inputCol="traits", outputCol="features", vocabSize=_MAX_FEATURES
    )
    encoder, model = Pipeline(stages=[vectorizer, estimator]).fit(aggregated).stages
    weights = pa.table(
        {
            "trait": list(map(int, encoder.vocabulary)),
            "weight": model.coefficients.toArray(),
        }
    )
    return LinearFeatureModel(
        model.intercept,
        aggregated.sparkSession.createDataFrame(weights),
        isinstance(estimator, LogisticRegression),
    )
