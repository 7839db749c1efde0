"""Tests for physical plan properties that affect job scalability."""

import pytest

from tests.helpers import get_physical_plan
from tillroll.operators import totals
from tillroll.plans.products import rankings
from tillroll.plans.reports import audit, typed_totals
from tillroll.plans.revenue import summaries, trends
from tillroll.sources.tables import read_table


@pytest.mark.parametrize(
    "total", [totals.country_revenue, totals.product_units, totals.customer_lines]
)
def test_report_parses_once_and_partially_aggregates_before_one_shuffle(
    spark, small_tables, total
):
    plan = get_physical_plan(
        totals.compute_total_from_raw(
            total, read_table(spark, small_tables, "invoice_csv")
        )
    )
    assert plan.count("regexp_extract_all(") == plan.count(" split(") == 1
    assert plan.count("hashpartitioning") == 1
    assert "partial_" in plan and "Python" not in plan


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_tables):
    plan = get_physical_plan(
        totals.product_units(read_table(spark, small_tables, "invoice_lines"))
    )
    assert "GreaterThan(units,0)" in plan
    assert "ReadSchema: struct<description:string,units:int>" in plan


def test_top_products_apply_limit_before_final_sort(spark, small_tables):
    assert "TakeOrderedAndProject" in get_physical_plan(
        typed_totals.top_products(spark, small_tables)
    )
    assert "5, Partial" in get_physical_plan(
        rankings.top_products_per_country_month(spark, small_tables)
    )


@pytest.mark.parametrize("job", [summaries.revenue_cube, trends.daily_revenue_trend])
def test_dates_are_parsed_once(spark, small_tables, job):
    assert get_physical_plan(job(spark, small_tables)).count("gettimestamp(") == 1


def test_run_summary_scans_input_once(spark, small_tables):
    assert (
        get_physical_plan(audit.run_summary(spark, small_tables)).count("ReadSchema")
        == 1
    )
