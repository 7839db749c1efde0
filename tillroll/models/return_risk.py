"""Return risk scoring for purchases, keyed by customer, product and day."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    lit,
    log,
    log1p,
    month,
    rint,
    when,
)

from tillroll.functions.columns import sum_if
from tillroll.functions.numbers import is_positive_finite
from tillroll.models.fitting import fit_linear_model
from tillroll.operators.admission import movements
from tillroll.operators.skew import lookup_join
from tillroll.sources.tables import read_table
from tillroll.workspace import materialize

DEFAULT_CUTOFF = date(2023, 9, 1)
DEFAULT_LAST_DAY = date(2023, 11, 30)
RETURN_DAYS = 30

# Pseudo-count for smoothing customer and product return rates towards the global rate.
_PRIOR_PURCHASES = 50
_FEATURE_BIN_WIDTH = 0.25


def score_return_risk(lines: DataFrame, cutoff: date, last_day: date) -> DataFrame:
    """Score the purchases from `cutoff` through `last_day` and flag those that were returned.

    Fits a logistic regression on historical customer and product return rates and the purchase's
    units and price. Training uses only purchases whose return window closed before the cutoff.
    """
    sale_date = col("sale_date")
    is_training = sale_date < cutoff - timedelta(RETURN_DAYS)
    is_scoring = sale_date.between(cutoff, last_day)
    labeled_df = _label_purchases(lines).filter(is_training | is_scoring)
    labeled_df = materialize(
        labeled_df.withColumn("fold", when(is_training, month(sale_date)).otherwise(0))
    )
    num_returns, num_purchases = (
        labeled_df.filter(is_training).agg(count_if("returned"), count("*")).first()
    )
    global_rate = (num_returns + 1) / (num_purchases + 2)

    features_df = labeled_df
    for key, name in [("customer_id", "customer_rate"), ("stock_code", "product_rate")]:
        rates = _compute_out_of_fold_rates(labeled_df, key, global_rate).toDF(
            key, "fold", name
        )
        features_df = lookup_join(features_df, materialize(rates), [key, "fold"])

    # Bin the log features so that any number of purchases aggregates to a few weighted examples.
    log_features = {
        name: log(name) for name in ("customer_rate", "product_rate", "units")
    }
    log_features["price"] = log1p("price")
    features_df = features_df.withColumns(
        {
            name: rint(feature / _FEATURE_BIN_WIDTH) * _FEATURE_BIN_WIDTH
            for name, feature in log_features.items()
        }
    )
    score = fit_linear_model(
        features_df.filter(is_training).groupBy(*log_features, "returned").count(),
        features=[col(name) for name in log_features],
        label=col("returned"),
        family="binomial",
        fallback=lit(global_rate),
        weight=col("count"),
    )
    return features_df.filter(is_scoring).select(
        "customer_id",
        "stock_code",
        sale_date.alias("purchase_date"),
        score.alias("return_score"),
        "returned",
    )


def _label_purchases(lines: DataFrame) -> DataFrame:
    is_sale = col("units") > 0
    price = when(
        is_sale & is_positive_finite("unit_price"), col("unit_price")
    ).otherwise(0.0)
    date_desc_window = Window.partitionBy("customer_id", "stock_code").orderBy(
        desc("sale_date")
    )
    next_return_date = F.min(when(col("has_return"), col("sale_date"))).over(
        date_desc_window
    )
    in_return_period = datediff(next_return_date, "sale_date") <= RETURN_DAYS
    return (
        movements(lines)
        .groupBy("customer_id", "stock_code", "sale_date")
        .agg(
            sum_if(is_sale, "units").alias("units"),
            F.max(price).alias("price"),
            bool_or(~is_sale).alias("has_return"),
        )
        .withColumn("returned", coalesce(in_return_period, lit(False)))
        .filter(is_sale)
    )


def _compute_out_of_fold_rates(
    labeled_df: DataFrame, key: str, global_rate: float
) -> DataFrame:
    """Compute the smoothed return rate per key and fold from training purchases in other folds.

    Excluding an example's own fold prevents target leakage. Fold 0 holds the purchases to be
    scored, which do not contribute to any rate.
    """
    is_training = col("fold") > 0
    fold_counts = labeled_df.groupBy(key, "fold").agg(
        count_if(is_training & col("returned")).alias("returns"),
        count_if(is_training).alias("count"),
    )
    num_returns, num_purchases = (
        F.sum(name).over(Window.partitionBy(key)) - col(name)
        for name in ("returns", "count")
    )
    rate = (num_returns + _PRIOR_PURCHASES * global_rate) / (
        num_purchases + _PRIOR_PURCHASES
    )
    return fold_counts.select(key, "fold", rate)


def return_risk_scores(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    last_day: date = DEFAULT_LAST_DAY,
) -> DataFrame:
    """Predict which purchases will be returned within 30 days."""
    return score_return_risk(
        read_table(spark, data_dir, "invoice_lines"), cutoff, last_day
    )
