"""Point-in-time sales report for each month end, using only the data received by that date.

Instead of replicating a line for every month in which it is valid, emit a positive delta when it
takes effect and a negative one if it is superseded. Running sums of the deltas give monthly totals.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    isnull,
    last_day,
    lead,
    lit,
    make_ym_interval,
    posexplode,
    sequence,
    struct,
    trunc,
    when,
)

from tillroll.functions.dates import utc_day
from tillroll.functions.numbers import is_finite, magnitude, round_money
from tillroll.operators.admission import (
    drop_blank_keys,
    drop_malformed_numbers,
    with_line_revenue,
)
from tillroll.operators.skew import lookup_join
from tillroll.plans.maintenance.restatements import get_latest_revisions
from tillroll.sources.tables import read_table
from tillroll.workspace import materialize


def sales_at_month_ends(lines: DataFrame, restated: DataFrame) -> DataFrame:
    """Return line count and revenue per country as of the end of each month in which data arrived."""
    month_end = last_day(utc_day("received_at"))
    lines, restated = (df.withColumn("received", month_end) for df in (lines, restated))
    month_ends = lines.select("received").union(restated.select("received")).distinct()
    month_ends = materialize(month_ends.toDF("as_of"))

    validity_intervals = materialize(_compute_validity_intervals(restated))
    superseded = materialize(
        validity_intervals.groupBy("invoice_no").agg(F.min("since").alias("until"))
    )
    original_lines = lookup_join(lines, superseded, "invoice_no", "left")
    revised_lines = lookup_join(
        restated, validity_intervals.filter(~col("voids")), ["invoice_no", "revision"]
    )
    history = original_lines.unionByName(revised_lines, allowMissingColumns=True)
    history = drop_malformed_numbers(
        drop_blank_keys(history, "country"), ["quantity", "unit_price"]
    )

    running_sums = _compute_running_sums(
        with_line_revenue(history).withColumn("since", greatest("since", "received"))
    )
    last_month_end = month_ends.agg(F.max("as_of")).scalar()
    interval_end = coalesce(add_months("next_change", -1), last_month_end)
    months = sequence(
        trunc("change", "month"), interval_end, make_ym_interval(months=lit(1))
    )
    snapshots = running_sums.filter(col("lines") > 0).withColumn(
        "month", explode(months)
    )
    return (
        lookup_join(
            snapshots.withColumn("as_of", last_day("month")),
            month_ends,
            "as_of",
            "semi",
        )
        .groupBy("as_of", "country")
        .agg(
            F.sum("lines").alias("line_count"),
            round_money(F.sum(coalesce("non_finite", "revenue"))).alias("revenue"),
        )
    )


def _compute_validity_intervals(restated: DataFrame) -> DataFrame:
    """Return the month-end interval [`since`, `until`) in which a revision was its invoice's highest.

    If a later row of the same revision voids the invoice, a second interval with `voids` set
    starts in that month.
    """
    invoice_window = Window.partitionBy("invoice_no").orderBy("received")
    version = struct("revision", "voided")
    previous_max = F.max(version).over(
        invoice_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    monthly_revisions = get_latest_revisions(restated, "received").withColumn(
        "before", previous_max
    )
    return monthly_revisions.filter(
        isnull("before") | (version > col("before"))
    ).select(
        "invoice_no",
        "revision",
        col("voided").alias("voids"),
        col("received").alias("since"),
        lead("received").over(invoice_window).alias("until"),
    )


def _compute_running_sums(history: DataFrame) -> DataFrame:
    """Compute cumulative `lines` and `revenue` at each `change` date, per country and amount bucket.

    NaN and infinite amounts cannot be subtracted from a running sum, so they are bucketed by
    `non_finite` and only counted.
    """
    finite_revenue = when(is_finite("revenue"), col("revenue"))
    non_finite_revenue = when(finite_revenue.isNull(), col("revenue"))
    bucket_columns = {
        "magnitude": magnitude(finite_revenue),
        "non_finite": non_finite_revenue,
    }
    sign = 1 - 2 * col("leaves")
    deltas = (
        history.filter(isnull("until") | (col("since") < col("until")))
        .withColumns(bucket_columns)
        .select("*", posexplode(array("since", "until")).alias("leaves", "change"))
        .filter(isnotnull("change"))
        .groupBy("country", *bucket_columns, "change")
        .agg(F.sum(sign).alias("lines"), F.sum(sign * finite_revenue).alias("revenue"))
    )
    bucket_window = Window.partitionBy("country", *bucket_columns).orderBy("change")
    running_sums = {
        name: F.sum(name).over(bucket_window) for name in ("lines", "revenue")
    }
    return deltas.withColumns(
        {**running_sums, "next_change": lead("change").over(bucket_window)}
    )


def sales_report_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the sales report as of every month end for auditing."""
    lines = read_table(spark, data_dir, "invoice_lines")
    return sales_at_month_ends(lines, read_table(spark, data_dir, "restated_lines"))
