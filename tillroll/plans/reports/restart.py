"""Ranking jobs that can resume after an interruption.

Each ranking has two stages, `<output>/<report>/totals` and `<output>/<report>/ranking`. Each stage
attempt writes to a new `attempt-<n>` folder, and only completed attempts are used. A restart
therefore recomputes partial output without deleting anything or modifying completed output.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillroll import folders
from tillroll.operators.outcomes import compute_all_totals
from tillroll.operators.totals import RANKED_TOTALS, ranking_order
from tillroll.sources import tsv
from tillroll.sources.invoice_csv import read_text_lines, unpack_deliveries
from tillroll.workspace import generate_unique_path


def save_totals(spark: SparkSession, csv_path: str, output: str) -> None:
    """Save totals for reports that lack complete totals, reading the CSV only if needed."""
    pending_reports = _find_reports_missing_totals(spark, output)
    totals = (
        compute_all_totals(read_text_lines(spark, csv_path)) if pending_reports else {}
    )
    for report in pending_reports:
        per_key = totals[RANKED_TOTALS[report]]
        folder = _next_attempt_path(spark, f"{output}/{report}/totals")
        tsv.write_report(per_key, folder, per_key.columns[:1])


def rank_totals(spark: SparkSession, output: str) -> dict[str, str]:
    """Rank the saved totals that have no complete ranking, and return each ranking's folder."""
    if pending_reports := _find_reports_missing_totals(spark, output):
        raise FileNotFoundError(
            f"{output} has no complete totals for {', '.join(pending_reports)}"
        )
    ranking_folders = {}
    for report in RANKED_TOTALS:
        stage_dir = f"{output}/{report}/ranking"
        if not _find_completed_attempt(spark, stage_dir):
            totals = tsv.read_totals(
                spark, _find_completed_attempt(spark, f"{output}/{report}/totals")
            )
            tsv.write_report(
                totals, _next_attempt_path(spark, stage_dir), ranking_order(totals)
            )
        ranking_folders[report] = _find_completed_attempt(spark, stage_dir)
    return ranking_folders


def finish_rankings(spark: SparkSession, csv_path: str, output: str) -> dict[str, str]:
    """Run any incomplete stages and return the folder of each completed ranking."""
    save_totals(spark, csv_path, output)
    return rank_totals(spark, output)


def _find_reports_missing_totals(spark: SparkSession, output: str) -> list[str]:
    stage_dirs = {report: f"{output}/{report}/totals" for report in RANKED_TOTALS}
    return [
        report
        for report, stage_dir in stage_dirs.items()
        if not _find_completed_attempt(spark, stage_dir)
    ]


def _find_completed_attempt(spark: SparkSession, stage_dir: str) -> str | None:
    attempts = (f"{stage_dir}/{name}" for name in folders.list_names(spark, stage_dir))
    return next((folder for folder in attempts if tsv.is_complete(spark, folder)), None)


def _next_attempt_path(spark: SparkSession, stage_dir: str) -> str:
    attempts = (f"{stage_dir}/attempt-{number}" for number in count(1))
    return next(folder for folder in attempts if not folders.exists(spark, folder))


def restart_rankings_after_stop(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the totals, resume both rankings from them and return the published rows."""
    output = output or generate_unique_path(spark, "rankings")
    if _find_reports_missing_totals(spark, output):
        save_totals(spark, unpack_deliveries(spark, data_dir), output)
    # As in a real restart, the ranking stage relies only on the state persisted in `output`.
    published = [
        tsv.parse_totals(tsv.read_numbered_lines(spark, folder)).select(
            lit(report).alias("report"), "position", col("key").alias("label"), "total"
        )
        for report, folder in rank_totals(spark, output).items()
    ]
    return reduce(DataFrame.unionByName, published)
