"""Classify raw lines as accepted or rejected by each of the three reports, in a single pass."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, isnull, lit, struct, when

from tillroll.functions.text import has_text
from tillroll.operators import parsing, totals
from tillroll.operators.admission import with_line_revenue
from tillroll.workspace import materialize

REPORT_KEYS = {
    "sales": "country",
    "products": "description",
    "customers": "customer_id",
}


def _rejection_reasons() -> dict[str, Column]:
    """Return each report's first matching rejection reason, which is null for accepted lines."""
    format_reason = when(parsing.is_header(), "header").when(
        parsing.is_short(), "short"
    )
    return {
        "sales": format_reason.when(isnull("quantity"), "bad_quantity")
        .when(isnull("unit_price"), "bad_price")
        .when(~has_text("country"), "blank_key"),
        "products": format_reason.when(isnull("units"), "bad_quantity")
        .when(~has_text("description"), "blank_key")
        .when(col("units") <= 0, "not_positive"),
        "customers": format_reason.when(~has_text("customer_id"), "blank_key"),
    }


def compute_line_outcomes(raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one row per raw line and `report`, with the line's `key` and rejection `reason`.

    `keep` lists additional columns to retain, from `raw_df` or from the parsed fields.
    """
    outcomes = [
        struct(
            lit(report).alias("report"),
            col(REPORT_KEYS[report]).alias("key"),
            reason.alias("reason"),
        )
        for report, reason in _rejection_reasons().items()
    ]
    parsed_df = parsing.parse_typed_fields(parsing.split_quoted_fields(raw_df))
    return parsed_df.select(*keep, inline(array(*outcomes)))


def compute_all_totals(raw_df: DataFrame) -> dict[totals.Total, DataFrame]:
    """Materialize the `(key, total)` rows of all three totals in a single scan of `raw_df`."""
    valid_df = compute_line_outcomes(
        raw_df, ["quantity", "unit_price", "units"]
    ).filter(isnull("reason"))
    totals_df = materialize(
        with_line_revenue(valid_df)
        .groupBy("report", "key")
        .agg(
            F.sum("revenue").alias("revenue"),
            F.sum("units").alias("units_sold"),
            count("*").alias("purchase_count"),
        )
    )

    def select_total(report: str, total_col: str) -> DataFrame:
        report_df = totals_df.filter(col("report") == report)
        return report_df.select(col("key").alias(REPORT_KEYS[report]), total_col)

    return {
        totals.country_revenue: select_total("sales", "revenue"),
        totals.product_units: select_total("products", "units_sold"),
        totals.customer_lines: select_total("customers", "purchase_count"),
    }
