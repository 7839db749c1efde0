"""Match returns to the same customer's purchases of the same product.

To avoid joining each return to all earlier purchases, both are aggregated to one row per customer,
product and minute. Window size is therefore bounded by the time range, not by the line count.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    desc,
    greatest,
    lead,
    lit,
    posexplode,
    struct,
    when,
)

from tillroll.functions.columns import sum_if
from tillroll.operators.admission import movements
from tillroll.operators.skew import lookup_join
from tillroll.sources.tables import read_table
from tillroll.workspace import materialize

ACCOUNT_KEYS = ("customer_id", "stock_code")


def _movements_with_returns(lines: DataFrame) -> DataFrame:
    """Return movements for the few customer-product pairs that have at least one return."""
    return_keys = materialize(
        lines.filter(col("units") < 0).select(*ACCOUNT_KEYS).distinct()
    )
    return movements(lookup_join(lines, return_keys, ACCOUNT_KEYS, "semi"))


def match_latest_purchases(lines: DataFrame) -> DataFrame:
    """As-of join each return to the latest purchase at or before it, with nulls if none exists.

    Ties are broken by highest invoice number, then highest price. The lookup is partitioned by
    customer, product and month, and falls back to the latest purchase from earlier months.
    """
    month_keys = [*ACCOUNT_KEYS, "month_start"]
    events = _movements_with_returns(lines)
    events = materialize(
        events.select(*month_keys, "units", "sold_at", "invoice_no", "unit_price")
    )
    is_return = col("units") < 0
    latest_purchase = F.max(
        when(~is_return, struct("sold_at", "invoice_no", "unit_price"))
    )
    per_minute = events.groupBy(*month_keys, "sold_at").agg(
        latest_purchase.alias("latest"), bool_or(is_return).alias("has_return")
    )
    month_window = Window.partitionBy(*ACCOUNT_KEYS).orderBy("month_start")
    fallback = F.max(latest_purchase).over(
        month_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    latest_in_month = F.max("latest").over(
        Window.partitionBy(*month_keys).orderBy("sold_at")
    )
    lookup = materialize(
        per_minute.withColumn("latest", latest_in_month)
        .filter("has_return")
        .join(events.groupBy(*month_keys).agg(fallback.alias("earlier")), month_keys)
        .select(
            *ACCOUNT_KEYS, "sold_at", coalesce("latest", "earlier").alias("purchase")
        )
    )
    matched = lookup_join(
        events.filter(is_return), lookup, [*ACCOUNT_KEYS, "sold_at"], "left"
    )
    return matched.select(
        *ACCOUNT_KEYS,
        "units",
        col("sold_at").alias("returned_at"),
        col("invoice_no").alias("return_invoice_no"),
        col("unit_price").alias("refund_price"),
        col("purchase.sold_at").alias("purchased_at"),
        col("purchase.invoice_no").alias("purchase_invoice_no"),
        col("purchase.unit_price").alias("purchase_price"),
    )


def allocate_fifo(lines: DataFrame) -> DataFrame:
    """Allocate returned units to earlier purchase lots in FIFO order.

    Units are numbered in purchase order per customer and product. Each lot and each return then
    covers an interval of cumulative units, and an allocation is the overlap of two intervals.
    """
    units = col("units")
    per_minute = (
        _movements_with_returns(lines)
        .groupBy(*ACCOUNT_KEYS, "sold_at")
        .agg(
            sum_if(units > 0, units).alias("lot"),
            (-sum_if(units < 0, units)).alias("claim"),
        )
    )
    time_window = Window.partitionBy(*ACCOUNT_KEYS).orderBy("sold_at")
    # Returned units with no earlier lot are never allocated; they total the running max shortfall.
    shortfall = greatest(
        F.max(col("claimed") - col("bought")).over(time_window), lit(0)
    )
    running_totals = per_minute.withColumns(
        {
            "bought": F.sum("lot").over(time_window),
            "claimed": F.sum("claim").over(time_window),
        }
    ).withColumn("taken", col("claimed") - shortfall)

    # Assign each interval to the first minute at which the running total reached its upper bound.
    interval_ends = (
        running_totals.select(
            *ACCOUNT_KEYS, "sold_at", posexplode(array("bought", "taken"))
        )
        .groupBy(*ACCOUNT_KEYS, col("col").alias("end"))
        .agg(
            F.min(when(col("pos") == 0, col("sold_at"))).alias("lot_time"),
            F.min(when(col("pos") == 1, col("sold_at"))).alias("return_time"),
        )
        .filter(col("end") > 0)
    )
    desc_window = Window.partitionBy(*ACCOUNT_KEYS).orderBy(desc("end"))
    overlaps = interval_ends.select(
        *ACCOUNT_KEYS,
        F.min("return_time").over(desc_window).alias("returned_at"),
        F.min("lot_time").over(desc_window).alias("purchased_at"),
        (col("end") - lead("end", 1, 0).over(desc_window)).alias("units_allocated"),
    )
    return overlaps.filter(col("returned_at").isNotNull())


def match_returns_to_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return to a purchase to validate refunds and find unmatched returns."""
    return match_latest_purchases(read_table(spark, data_dir, "invoice_lines"))


def allocate_returns_fifo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate returned units to purchases so they count against the original sale period."""
    return allocate_fifo(read_table(spark, data_dir, "invoice_lines"))
