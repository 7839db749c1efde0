"""Tests that each estimate is within its error bound of the exact result."""

import math
import random

import pytest

from tests.helpers import (
    assert_same_rows,
    concurrent,
    create_df,
    line,
    query_rows,
    collect_rows,
)
from tillroll.plans.estimates import sampling, sketches


@concurrent
@pytest.mark.parametrize("kind", ["awkward", "medium"])
def test_distinct_counts_are_within_five_percent(spark, tables, kind):
    exact = query_rows(
        tables[kind],
        """SELECT coalesce(country, ''), coalesce(strftime(month_start, '%Y-%m'), 'all'),
                  count(DISTINCT nullif(customer_id, '')), count(DISTINCT nullif(description, '')),
                  count(DISTINCT nullif(invoice_no, ''))
           FROM sale_lines WHERE country <> '' AND sold_at IS NOT NULL
           GROUP BY CUBE (country, month_start)""",
    )
    estimated = collect_rows(sketches.approx_distinct_keys(spark, tables[kind]))
    for estimate, expected in zip(sorted(estimated), sorted(exact), strict=True):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


@concurrent
@pytest.mark.parametrize("kind", ["awkward", "medium"])
def test_quantiles_are_within_half_a_percentile(spark, tables, kind):
    invoice_totals = query_rows(
        tables[kind],
        """SELECT country, list(value ORDER BY value) FROM (
               SELECT country, round(sum(amount), 4) AS value FROM sale_lines
               WHERE invoice_no <> '' AND country <> '' AND quantity > 0 AND amount IS NOT NULL
               GROUP BY country, invoice_no)
           GROUP BY country""",
    )
    quantiles = collect_rows(sketches.approx_invoice_quantiles(spark, tables[kind]))
    assert len(quantiles) == 5 * len(invoice_totals)
    for country, percentile, count, value in quantiles:
        values = dict(invoice_totals)[country]
        min_rank = max(1, math.floor(count * (percentile - 0.5) / 100))
        max_rank = math.ceil(count * (percentile + 0.5) / 100)
        assert (
            count == len(values)
            and values[min_rank - 1] <= value <= values[max_rank - 1]
        )


def test_finds_all_heavy_hitters_despite_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(sketches, "_COUNTERS_PER_ROW", 4)
    units = {"BIG": 70, "EDGE": 10, "UNDER": 9, **{f"SMALL {i}": 1 for i in range(11)}}
    lines = create_df(
        spark, [line(description=d, units=u) for d, u in units.items()], "invoice_lines"
    )
    assert_same_rows(
        sketches.find_heavy_hitters(lines, 0.1), [("BIG", 70, 100), ("EDGE", 10, 100)]
    )


@concurrent
@pytest.mark.parametrize("kind", ["awkward", "medium"])
def test_sampled_revenue_is_within_four_standard_errors(spark, tables, kind):
    exact = query_rows(
        tables[kind],
        """SELECT country, count(*), sum(amount), coalesce(stddev_samp(amount), 0) FROM sale_lines
           WHERE country <> '' AND amount IS NOT NULL GROUP BY country""",
    )
    estimated = sorted(
        collect_rows(sampling.sampled_sales_estimate(spark, tables[kind]))
    )
    for estimate, (country, n, revenue, stddev) in zip(
        estimated, sorted(exact), strict=True
    ):
        m = min(n, 2000)
        assert estimate[:3] == (country, n, m)
        assert (
            abs(estimate[3] - revenue) <= 4 * stddev * math.sqrt(n * (n - m) / m) + 1e-4
        )


@concurrent
def test_sampling_is_deterministic_per_seed_and_samples_duplicates_individually(
    spark, tmp_path
):
    population = [line(units=1)] * 500 + [line(units=2 + i) for i in range(500)]

    def draw_sample(
        name: str, rows: list[dict], num_files: int, seed: int
    ) -> list[tuple]:
        df = create_df(spark, rows, "invoice_lines").repartition(num_files)
        df.write.parquet(f"{tmp_path}/{name}/invoice_lines.parquet")
        output_path = f"{tmp_path}/{name}/sample"
        sampling.sampled_sales_estimate(
            spark, f"{tmp_path}/{name}", output_path, size=100, seed=seed
        )
        return sorted(collect_rows(spark.read.parquet(output_path).select("units")))

    sample = draw_sample("first", population, num_files=1, seed=1)
    assert len(sample) == 100 and 30 < sample.count((1,)) < 70
    assert sample == draw_sample("rewritten", population[::-1], num_files=3, seed=1)
    assert sample != draw_sample("reseeded", population, num_files=1, seed=2)
