"""Anomaly detection for invoices."""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    greatest,
    lit,
    log,
    log1p,
    sqrt,
    struct,
    when,
)

from tillroll.functions.numbers import finite_amount, is_positive_finite, sum_money
from tillroll.operators.admission import drop_blank_keys
from tillroll.operators.skew import aggregate_by_partition, lookup_join
from tillroll.sources.tables import read_table
from tillroll.workspace import materialize

# Invoice feature names, as reported in `main_reason`.
FEATURES = ("size", "value", "price", "quantity", "product_mix")

# Square root of a chi-square quantile: with five normally distributed features, 1 in 10,000
# invoices scores above this threshold.
REVIEW_THRESHOLD = 25.745**0.5

# Added to every variance so that a near-constant feature cannot dominate the score.
_VARIANCE_FLOOR = 0.01


def score_invoices(
    lines: DataFrame, review_threshold: float = REVIEW_THRESHOLD
) -> DataFrame:
    """Return each invoice's anomaly score, top contributing feature and review flag.

    The score is the Mahalanobis distance based on the feature means and covariances. It can be read
    as a number of standard deviations and accounts for correlations, such as between line count and
    invoice value.
    """
    invoices = materialize(_build_invoice_features(lines))
    terms = _fit_mahalanobis_terms(invoices)
    score = sqrt(greatest(sum(terms), lit(0.0)))
    contributions = [
        struct(term.alias("part"), lit(name).alias("trait"))
        for term, name in zip(terms, FEATURES)
    ]
    return invoices.select(
        "invoice_no",
        "line_count",
        "revenue",
        F.round(score, 4).alias("anomaly_score"),
        greatest(*contributions)["trait"].alias("main_reason"),
    ).withColumn("needs_review", col("anomaly_score") > review_threshold)


def _build_invoice_features(lines: DataFrame) -> DataFrame:
    """Build log-scale invoice features, with prices and quantities relative to product means."""

    def log_abs(col_name: str) -> Column:
        return when(is_positive_finite(F.abs(col_name)), log(F.abs(col_name)))

    line_features = drop_blank_keys(lines, "invoice_no").select(
        "invoice_no",
        coalesce("stock_code", lit("")).alias("product"),
        finite_amount().alias("amount"),
        log_abs("unit_price").alias("log_price"),
        log_abs("quantity").alias("log_quantity"),
    )
    product_stats = line_features.groupBy("product").agg(
        avg("log_price").alias("usual_price"),
        avg("log_quantity").alias("usual_quantity"),
        log(count("*")).alias("commonness"),
    )
    enriched_lines = lookup_join(line_features, materialize(product_stats), "product")
    return aggregate_by_partition(
        enriched_lines, ["invoice_no"], _aggregate_invoice_features, like=line_features
    )


def _aggregate_invoice_features(compared: DataFrame) -> DataFrame:
    def zero_if_null(value: Column) -> Column:
        return coalesce(value, lit(0.0))

    return compared.groupBy("invoice_no").agg(
        count("*").alias("line_count"),
        sum_money("amount").alias("revenue"),
        log(count("*")).alias("size"),
        log1p(zero_if_null(F.sum(F.abs("amount")))).alias("value"),
        zero_if_null(F.max(F.abs(col("log_price") - col("usual_price")))).alias(
            "price"
        ),
        zero_if_null(F.max(col("log_quantity") - col("usual_quantity"))).alias(
            "quantity"
        ),
        avg("commonness").alias("product_mix"),
    )


def _fit_mahalanobis_terms(invoices: DataFrame) -> list[Column]:
    """Fit the mean and covariance, and return each feature's term of the squared distance."""
    moments = invoices.agg(
        array(*[avg(feature) for feature in FEATURES]),
        array(*[array(*[covar_pop(a, b) for b in FEATURES]) for a in FEATURES]),
    ).first()
    means, covariance = (
        np.nan_to_num(np.array(values, dtype=float)) for values in moments
    )
    precision = np.linalg.inv(covariance + _VARIANCE_FLOOR * np.eye(len(FEATURES)))
    deviations = [
        col(feature) - mean for feature, mean in zip(FEATURES, means.tolist())
    ]
    return [
        deviation * sum(other * weight for other, weight in zip(deviations, weights))
        for deviation, weights in zip(deviations, precision.tolist())
    ]


def unusual_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score invoices for anomalous size, prices or product mix, and flag outliers for review."""
    return score_invoices(read_table(spark, data_dir, "invoice_lines"))
