"""Churn and spend predictions per known customer for the quarter starting at a cutoff date.

The models are trained on snapshots taken one to four quarters before the cutoff, whose outcomes
are already known, and are then applied to the snapshot at the cutoff.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    log1p,
    when,
)

from tillroll.functions.columns import sum_if
from tillroll.functions.numbers import finite_amount, round_money
from tillroll.models.fitting import fit_linear_model
from tillroll.operators.admission import aggregate_purchases
from tillroll.sources.tables import read_table
from tillroll.workspace import materialize

DEFAULT_CUTOFF = date(2023, 10, 1)
QUARTER_DAYS = 92
YEAR_DAYS = 365

_SNAPSHOT_OFFSET_DAYS = [0, QUARTER_DAYS, 2 * QUARTER_DAYS, 3 * QUARTER_DAYS, YEAR_DAYS]


def _build_snapshots(lines: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Return historical and current snapshots of customer features and next-quarter outcomes."""
    daily_spend = (
        aggregate_purchases(lines, spend=greatest(finite_amount(), lit(0.0)))
        .groupBy("customer_id", "sale_date")
        .agg(F.sum("spend").alias("spend"))
    )
    age_days = datediff(lit(cutoff), "sale_date") - col("days_back")
    is_past = age_days > 0
    is_next_quarter = age_days.between(1 - QUARTER_DAYS, 0)
    snapshots = materialize(
        daily_spend.withColumn("days_back", explode(lit(_SNAPSHOT_OFFSET_DAYS)))
        .groupBy("customer_id", "days_back")
        .agg(
            F.min(when(is_past, age_days)).alias("recency"),
            F.max(age_days).alias("tenure"),
            count_if(is_past).alias("visits"),
            sum_if(is_past, exp(-age_days / 60)).alias("latest_visits"),
            sum_if(is_past, exp(-age_days / 240)).alias("recent_visits"),
            sum_if(is_past, "spend").alias("past_spend"),
            count_if(is_next_quarter).alias("next_visits"),
            sum_if(is_next_quarter, "spend").alias("next_spend"),
        )
        .filter(col("visits") > 0)
    )
    return snapshots.filter(col("days_back") > 0), snapshots.filter(
        col("days_back") == 0
    )


def _build_features(max_tenure_days: int | None) -> list[Column]:
    tenure = least("tenure", lit(max_tenure_days))
    missed_visits = col("recency") * col("visits") / (tenure + 30)
    is_same_season = col("days_back") % YEAR_DAYS == 0
    return [
        log1p("recency"),
        log1p(tenure),
        log("visits"),
        log(col("latest_visits") + 0.05),
        log(col("recent_visits") + 0.05),
        log1p(missed_visits),
        is_same_season.cast("double"),
    ]


def predict_churn(
    lines: DataFrame, cutoff: date, max_tenure_days: int | None = 2 * YEAR_DAYS
) -> DataFrame:
    """Return each customer's churn probability from a logistic regression, and the actual outcome.

    Churn means no purchase in the quarter. Tenure is capped at `max_tenure_days`, because one
    timestamp from a reset clock could inflate it by decades. Pass None to disable the cap.
    """
    training_df, scoring_df = _build_snapshots(lines, cutoff)
    churned = col("next_visits") == 0
    features = _build_features(max_tenure_days)
    score = fit_linear_model(
        training_df, features, churned, "binomial", fallback=lit(0.5)
    )
    return scoring_df.select(
        "customer_id", score.alias("churn_score"), churned.alias("churned")
    )


def predict_spend(
    lines: DataFrame, cutoff: date, max_tenure_days: int | None = 2 * YEAR_DAYS
) -> DataFrame:
    """Return each customer's predicted and actual spend for the quarter.

    A Poisson regression predicts the number of purchase days, which is multiplied by the
    customer's average spend per purchase day. Regressing on spend directly would let the largest
    customer dominate the fit. See `predict_churn` for `max_tenure_days`.
    """
    training_df, scoring_df = _build_snapshots(lines, cutoff)
    features = _build_features(max_tenure_days)
    predicted_visits = fit_linear_model(
        training_df,
        features,
        col("next_visits"),
        "poisson",
        fallback=col("latest_visits"),
    )
    predicted_spend = predicted_visits * col("past_spend") / col("visits")
    return scoring_df.select(
        "customer_id",
        predicted_spend.alias("predicted_spend"),
        round_money("next_spend").alias("actual_spend"),
    )


def customer_churn_scores(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict which known customers will make no purchase in the next quarter."""
    return predict_churn(read_table(spark, data_dir, "invoice_lines"), cutoff)


def customer_spend_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict what each known customer will spend in the next quarter."""
    return predict_spend(read_table(spark, data_dir, "invoice_lines"), cutoff)
