"""Frequent product pairs, itemsets and sequences. A basket is the products sold on one invoice."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, count_distinct, size

from tillroll.operators.admission import purchases, sold
from tillroll.operators.cooccurrence import pair_counts
from tillroll.operators.counters import compute_min_support
from tillroll.operators.itemsets import association_rules, frequent_itemsets
from tillroll.operators.sequences import frequent_sequences
from tillroll.operators.skew import aggregate_by_partition
from tillroll.sources.tables import read_table
from tillroll.workspace import materialize

MIN_SHARED_BASKETS = 5


def basket_items(lines: DataFrame) -> DataFrame:
    """Materialize distinct invoice number and stock code pairs as `(basket, item)` rows."""
    sales = sold(lines, "invoice_no", "stock_code").select("invoice_no", "stock_code")
    items = aggregate_by_partition(sales, ["invoice_no"], lambda df: df.distinct())
    return materialize(items.toDF("basket", "item"))


def compute_pair_lift(
    lines: DataFrame, min_shared_baskets: int = MIN_SHARED_BASKETS
) -> DataFrame:
    """Compute co-occurrence counts and lift for product pairs that share baskets."""
    items = basket_items(lines)
    total_baskets = items.agg(count_distinct("basket")).scalar()
    lift = col("shared") / col("count_a") * total_baskets / col("count_b")
    pairs = pair_counts(items, min_shared_baskets).withColumn("lift", lift)
    return pairs.toDF(
        "stock_code_a",
        "stock_code_b",
        "shared_baskets",
        "baskets_a",
        "baskets_b",
        "lift",
    )


def mine_rules(
    lines: DataFrame,
    min_baskets: int = 10,
    min_share: float = 0.002,
    min_confidence: float = 0.3,
) -> DataFrame:
    """Mine association rules from itemsets of any size; antecedent codes are joined by `|`."""
    items = basket_items(lines)
    total_baskets = items.select("basket").distinct().count()
    itemsets = frequent_itemsets(
        items, compute_min_support(total_baskets, min_baskets, min_share)
    )
    return (
        association_rules(itemsets, total_baskets, min_confidence)
        .withColumn("antecedent", array_join("antecedent", "|"))
        .withColumnRenamed("baskets", "basket_count")
    )


def mine_sequences(
    lines: DataFrame, min_customers: int = 5, min_share: float = 0.03
) -> DataFrame:
    """Mine frequent purchase sequences of two or three products; stock codes are joined by `>`."""
    events = purchases(lines, "stock_code").select(
        "customer_id", "stock_code", "sale_date"
    )
    return frequent_sequences(
        events.toDF("owner", "item", "day"), min_customers, min_share
    ).select(
        array_join("sequence", ">").alias("stock_codes"),
        size("sequence").alias("step_count"),
        col("owners").alias("customer_count"),
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the invoices shared by product pairs and compute each pair's lift."""
    return compute_pair_lift(read_table(spark, data_dir, "invoice_lines"))


def basket_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules between products bought on the same invoice."""
    return mine_rules(read_table(spark, data_dir, "invoice_lines"))


def purchase_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that are bought in sequence on different days, for follow-up offers."""
    return mine_sequences(read_table(spark, data_dir, "invoice_lines"))
