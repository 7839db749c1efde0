"""Helpers for fitting MLlib models on plain columns, with fallbacks for degenerate data."""

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, exp, lit, xxhash64

from tillroll.functions.columns import ColumnOrName
from tillroll.workspace import materialize

_RIDGE = 1e-4

_INVERSE_LINKS = {
    "gaussian": lambda x: x,
    "poisson": exp,
    "binomial": lambda x: 1 / (1 + exp(-x)),
}


def fit_linear_model(
    examples: DataFrame,
    features: Sequence[Column],
    label: Column,
    family: str,
    fallback: Column,
    weight: Column | None = None,
) -> Column:
    """Fit a generalized linear model and return its prediction as an expression of `features`.

    The optimum is unique, so the fit does not depend on how the examples are partitioned. Constant
    features would break uniqueness and are dropped. Returns `fallback` if the label or all
    features are constant.
    """
    feature_cols = {
        f"x{i}": feature.cast("double") for i, feature in enumerate(features)
    }
    training_df = materialize(
        examples.select(
            *[feature.alias(name) for name, feature in feature_cols.items()],
            label.cast("double").alias("label"),
            (lit(1.0) if weight is None else weight).alias("weight"),
        )
    )
    has_variance = training_df.agg(
        *[_is_non_constant(name).alias(name) for name in training_df.columns]
    ).first()
    selected_features = [name for name in feature_cols if has_variance[name]]
    if not (has_variance["label"] and selected_features):
        return fallback
    model = _build_estimator(family).fit(
        training_df.withColumn("features", array_to_vector(array(*selected_features)))
    )
    terms = (
        feature_cols[name] * float(coef)
        for name, coef in zip(selected_features, model.coefficients)
    )
    return _INVERSE_LINKS[family](sum(terms, lit(model.intercept)))


def _build_estimator(family: str) -> Estimator:
    if family == "binomial":
        # The GLM solver takes full Newton steps and diverges on heavily weighted outcomes.
        return LogisticRegression(regParam=_RIDGE, weightCol="weight")
    return GeneralizedLinearRegression(
        family=family, regParam=_RIDGE, weightCol="weight"
    )


def with_cluster(
    df: DataFrame, num_clusters: int, distance_measure: str = "euclidean"
) -> DataFrame:
    """Replace the vector column `features` with `cluster`, a zero-based k-means cluster ID."""
    df = materialize(df)
    if not df.agg(_is_non_constant(xxhash64("features"))).first()[0]:
        return df.withColumn("cluster", lit(0)).drop("features")
    kmeans = KMeans(
        k=num_clusters,
        distanceMeasure=distance_measure,
        predictionCol="cluster",
        maxIter=50,
        tol=0.01,
        seed=1,
    )
    return kmeans.fit(df).transform(df).drop("features")


def _is_non_constant(column: ColumnOrName) -> Column:
    return F.min(column) < F.max(column)
