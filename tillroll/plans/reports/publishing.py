"""Build the three core reports from CSV input and publish them as TSV files."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache, reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillroll import folders
from tillroll.functions.columns import ColumnOrName
from tillroll.functions.numbers import round_money
from tillroll.functions.text import sanitize_tsv_field
from tillroll.operators import totals
from tillroll.operators.ordering import with_row_number
from tillroll.operators.outcomes import compute_all_totals
from tillroll.sources.invoice_csv import read_text_lines, unpack_deliveries
from tillroll.sources.tsv import write_report
from tillroll.workspace import materialize, generate_unique_path


def publish_by_key(per_key: DataFrame, output: str, files: int | None = 1) -> DataFrame:
    """Publish unrounded `(key, total)` rows sorted by key and return them with a `position`."""
    folders.require_absent(per_key.sparkSession, output)
    key_col, total_col = per_key.columns[:2]
    return _publish(
        materialize(per_key.select(key_col, total_col)), output, [key_col], files
    )


def publish_ranking(
    per_key: DataFrame, output: str, files: int | None = 1
) -> DataFrame:
    """Save `(key, total)` rows in `<output>_totals`, publish their ranking and return its rows.

    The totals are written as sorted part files. If that write fails, the ranking is not published.
    Nothing is written if either folder already exists.
    """
    totals_folder = f"{output.rstrip('/')}_totals"
    folders.require_absent(per_key.sparkSession, totals_folder, output)
    per_key = materialize(per_key)
    write_report(per_key, totals_folder, per_key.columns[:1])
    display_totals = totals.trim_display_keys(per_key)
    return _publish(display_totals, output, totals.ranking_order(display_totals), files)


def _publish(
    df: DataFrame, output: str, sort_cols: Sequence[ColumnOrName], files: int | None
) -> DataFrame:
    """Number rows with one parallel sort and write them. Write tasks only order by `position`."""
    numbered = with_row_number(df, sort_cols)
    write_report(numbered, output, ["position"], files)
    return numbered.select("position", *df.columns)


@dataclass(frozen=True)
class Report:
    """Definition of a named report: its aggregation and its publish function."""

    purpose: str
    total: totals.Total
    publish: Callable[..., DataFrame]


# Keep these command names stable: scheduled jobs and scripts depend on them.
REPORTS = {
    "salespercountry": Report(
        "net revenue per country", totals.country_revenue, publish_by_key
    ),
    "mostsoldproducts": Report(
        "products by units sold", totals.product_units, publish_ranking
    ),
    "mostactivecustomers": Report(
        "customers by lines", totals.customer_lines, publish_ranking
    ),
}


@dataclass(frozen=True)
class ReportRun:
    """Result of a report run: `(position, key, total)` rows on success, or `error` on failure."""

    name: str
    folder: str
    rows: DataFrame | None = None
    error: Exception | None = None

    @property
    def succeeded(self) -> bool:
        """Whether the report was published."""
        return self.error is None


def check_report_names(names: Sequence[str]) -> None:
    """Raise a ValueError listing the valid names if `names` is empty or has an unknown name."""
    unknown = [name for name in names if name not in REPORTS]
    if unknown or not names:
        message = f"Unknown report {unknown[0]!r}" if unknown else "No report was named"
        raise ValueError(f"{message}. Valid names: {', '.join(REPORTS)}")


def run_reports(
    spark: SparkSession,
    names: Sequence[str],
    csv_path: str,
    output: str,
    files: int | None = 1,
) -> list[ReportRun]:
    """Publish the named reports to `<output>/<name>`. A failed report does not stop the others.

    By default, each report is a single file regardless of size. Set `files` to write more, or to
    None to let Spark decide. Multiple reports share one CSV scan, which dominates their cost.
    """
    check_report_names(names)
    reports = {name: REPORTS[name] for name in names}
    get_shared_totals = cache(
        lambda: compute_all_totals(read_text_lines(spark, csv_path))
    )

    def compute_totals(aggregation: totals.Total) -> DataFrame:
        if len(reports) > 1:
            return get_shared_totals()[aggregation]
        return totals.compute_total_from_raw(
            aggregation, read_text_lines(spark, csv_path)
        )

    def run_report(name: str, report: Report) -> ReportRun:
        folder = f"{output}/{name}"
        try:
            folders.require_absent(spark, folder)
            return ReportRun(
                name,
                folder,
                report.publish(compute_totals(report.total), folder, files),
            )
        except (OSError, PySparkException, Py4JJavaError) as error:
            return ReportRun(name, folder, error=error)

    return [run_report(name, report) for name, report in reports.items()]


def _publish_from_deliveries(
    spark: SparkSession, data_dir: str, name: str, output: str | None
) -> DataFrame:
    output = output or generate_unique_path(spark, name)
    folders.require_absent(spark, output)
    raw_lines = read_text_lines(spark, unpack_deliveries(spark, data_dir))
    return REPORTS[name].publish(
        totals.compute_total_from_raw(REPORTS[name].total, raw_lines), output
    )


def sales_per_country(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish net revenue per country from the delivered CSV files."""
    revenue = _publish_from_deliveries(spark, data_dir, "salespercountry", output)
    return revenue.select("country", round_money("revenue").alias("revenue"))


def most_sold_products(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the full ranking of products by gross units from the delivered CSV files."""
    return _publish_from_deliveries(spark, data_dir, "mostsoldproducts", output)


def most_active_customers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the full ranking of known customers by line count from the delivered CSV files."""
    return _publish_from_deliveries(spark, data_dir, "mostactivecustomers", output)


def run_reports_by_name(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run all three reports by command name and return all published rows."""
    csv_path = unpack_deliveries(spark, data_dir)
    published = []
    for run in run_reports(
        spark, list(REPORTS), csv_path, output or generate_unique_path(spark, "reports")
    ):
        if not run.succeeded:
            raise run.error
        df = run.rows.toDF("position", "key", "total")
        published.append(df.withColumn("report", lit(run.name)))
    return reduce(DataFrame.unionByName, published).select(
        "report",
        "position",
        sanitize_tsv_field("key").alias("label"),
        round_money("total").alias("total"),
    )
