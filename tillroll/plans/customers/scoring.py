"""Customer segmentation by activity decile and RFM score."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, datediff, expr

from tillroll.functions.numbers import finite_amount, sum_money
from tillroll.functions.text import null_if_empty
from tillroll.operators.admission import aggregate_purchases
from tillroll.operators.ordering import with_position, with_ranks
from tillroll.operators.totals import customer_lines, ranking_order
from tillroll.sources.tables import read_table
from tillroll.workspace import materialize


def with_recency(customers: DataFrame) -> DataFrame:
    """Replace `last_day` with `recency_days`, relative to the latest purchase by any customer."""
    customers = materialize(customers)
    latest_date = customers.agg(F.max("last_day")).scalar()
    return customers.withColumn("recency_days", datediff(latest_date, "last_day")).drop(
        "last_day"
    )


def activity_deciles(lines: DataFrame) -> DataFrame:
    """Summarize invoice line counts by customer decile; decile 1 is the most active."""
    counts = customer_lines(lines).toDF("customer_id", "lines")
    ranked = with_position(counts, ranking_order(counts), cumulate=["lines"])
    decile = expr("1 + 10 * (position - 1) div group_size").cast("int")
    return ranked.groupBy(decile.alias("decile")).agg(
        count("*").alias("customer_count"),
        F.sum("lines").alias("line_count"),
        F.min("lines").alias("min_lines"),
        F.max("lines").alias("max_lines"),
        (F.sum("lines") / F.max("overall_lines")).alias("line_share"),
        (F.max("running_lines") / F.max("overall_lines")).alias("cumulative_share"),
    )


def compute_rfm_scores(lines: DataFrame) -> DataFrame:
    """Compute RFM quintile scores from 1 (worst) to 5 (best); ties get the same score."""
    customers = with_recency(
        aggregate_purchases(lines, "invoice_no", amount=finite_amount())
        .groupBy("customer_id")
        .agg(
            F.max("sale_date").alias("last_day"),
            count_distinct(null_if_empty("invoice_no")).alias("invoice_count"),
            sum_money("amount").alias("spend"),
        )
    )
    # Rank worst first, so a customer's rank is 1 plus the number of customers with a worse value.
    rank_measures = {
        "r": col("recency_days"),
        "f": -col("invoice_count"),
        "m": 0 - col("spend"),
    }
    scores = [
        expr(f"1 + 5 * ({name} - 1) div group_size").cast("int").alias(f"{name}_score")
        for name in rank_measures
    ]
    ranked = with_ranks(customers, "customer_id", **rank_measures)
    return ranked.select(
        "customer_id", "recency_days", "invoice_count", "spend", *scores
    )


def customer_long_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantify the long tail of the customer ranking by decile."""
    return activity_deciles(read_table(spark, data_dir, "invoice_lines"))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score customers by recency, frequency and monetary value (RFM)."""
    return compute_rfm_scores(read_table(spark, data_dir, "invoice_lines"))
