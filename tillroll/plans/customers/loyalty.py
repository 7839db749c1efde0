"""Customer retention and activity over time.

Lines are first reduced to one row per customer and day or month. Each window partition is then
bounded by the date range, even for a reseller with a large share of all lines.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    explode,
    lag,
    lead,
    least,
    lit,
    median,
    row_number,
    sequence,
)

from tillroll.functions.columns import sum_if
from tillroll.functions.dates import month_index
from tillroll.operators.admission import (
    aggregate_by_invoice_date,
    drop_blank_keys,
    aggregate_purchases,
)
from tillroll.plans.customers.scoring import with_recency
from tillroll.sources.tables import read_table

ACTIVITY_WINDOW_DAYS = (1, 7, 30)


def compute_cohort_retention(lines: DataFrame) -> DataFrame:
    """Compute monthly active customers and retention, with cohorts by month of first purchase."""
    first_month = F.min("month_start").over(Window.partitionBy("customer_id"))
    months_since = month_index("month_start") - month_index("cohort_month")
    cohort_activity = (
        aggregate_purchases(lines)
        .select("customer_id", "month_start")
        .distinct()
        .withColumn("cohort_month", first_month)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(count("*").alias("active_customers"))
    )
    # The whole cohort is active in its first month, so the maximum equals the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohort_activity.withColumns(
        {"cohort_size": cohort_size, "retention": col("active_customers") / cohort_size}
    )


def compute_purchase_intervals(lines: DataFrame) -> DataFrame:
    """Summarize each repeat customer's purchase intervals and days since their last purchase."""
    previous_day = lag("sale_date").over(
        Window.partitionBy("customer_id").orderBy("sale_date")
    )
    customers = with_recency(
        aggregate_purchases(lines)
        .select("customer_id", "sale_date")
        .distinct()
        .withColumn("gap", datediff("sale_date", previous_day))
        .groupBy("customer_id")
        .agg(
            count("*").alias("purchase_days"),
            median("gap").alias("median_gap"),
            F.max("gap").alias("max_gap"),
            F.max("sale_date").alias("last_day"),
        )
    )
    return (
        customers.filter(col("purchase_days") > 1)
        .withColumnRenamed("recency_days", "silent_days")
        .withColumn("overdue", col("silent_days") > col("max_gap"))
    )


def active_customers_by_day(lines: DataFrame) -> DataFrame:
    """Compute new customers and exact rolling active customer counts for each trading day.

    On any day, only a customer's latest visit counts. Each visit is therefore valid until the
    next one, and plain sums over the currently valid visits replace distinct counts.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("sale_date")
    days_until_next = datediff(lead("sale_date").over(customer_window), "sale_date")
    visits = (
        aggregate_by_invoice_date(drop_blank_keys(lines, "customer_id"), "customer_id")
        .select("customer_id", "sale_date")
        .distinct()
        .withColumn(
            "stands_for", least(days_until_next, lit(max(ACTIVITY_WINDOW_DAYS)))
        )
        .withColumn("is_first", row_number().over(customer_window) == 1)
        .groupBy("sale_date", "stands_for", "is_first")
        .count()
    )
    age_days = col("age")
    return (
        visits.withColumn("age", explode(sequence(lit(0), col("stands_for") - 1)))
        .groupBy(date_add("sale_date", age_days).alias("activity_date"))
        .agg(
            sum_if(col("is_first") & (age_days == 0), "count").alias("new_customers"),
            *[
                sum_if(age_days < days, "count").alias(f"active_{days}d")
                for days in ACTIVITY_WINDOW_DAYS
            ],
        )
        .filter(col("active_1d") > 0)
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retention for each monthly cohort of new customers."""
    return compute_cohort_retention(read_table(spark, data_dir, "invoice_lines"))


def repurchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure purchase intervals and flag customers whose inactivity exceeds their longest gap."""
    return compute_purchase_intervals(read_table(spark, data_dir, "invoice_lines"))


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new customers and daily, weekly and monthly active customers for every trading day."""
    return active_customers_by_day(read_table(spark, data_dir, "invoice_lines"))
