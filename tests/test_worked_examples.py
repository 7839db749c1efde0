"""Small edge-case tests for each job, with hand-calculated expected results."""

import math
from datetime import UTC, date, datetime

import pytest

from tests.awkward import HEADER
from tests.helpers import (
    assert_same_rows,
    concurrent,
    line,
    collect_rows,
    write_source_table,
)
from tillroll.jobs import discover_jobs

pytestmark = concurrent

NOON = datetime(2024, 1, 1, 12, tzinfo=UTC)
NORTH = "Northland"


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    """Return a function that runs a job by name on the given `invoice_lines` and other tables."""
    jobs = discover_jobs()

    def run_job(name: str, lines=(), **tables) -> list[tuple]:
        data_dir = tmp_path_factory.mktemp(name)
        for table, rows in {"invoice_lines": lines, **tables}.items():
            write_source_table(data_dir, table, rows)
        return collect_rows(jobs[name](spark, str(data_dir)))

    return run_job


def day(month: int, day_of_month: int = 1, year: int = 2023) -> date:
    return date(year, month, day_of_month)


def make_dated_line(
    month: int, day_of_month: int = 1, year: int = 2023, at: str = "9:00", **overrides
) -> dict:
    return line(invoice_date=f"{month}/{day_of_month}/{year} {at}", **overrides)


def make_csv_rows(file_id: int, *csv_lines: str) -> list[tuple]:
    return [
        (file_id, line_no, NOON, text)
        for line_no, text in enumerate(csv_lines, start=1)
    ]


def test_revenue_bridge_effects_sum_to_revenue_change(run):
    prior_sales = [("kept", 10, 2.0), ("dropped", 1, 7.0), ("kept", -1, 2.0)]
    current_sales = [("kept", 15, 3.0), ("new", 2, 4.0), ("kept", -2, 3.0)]
    lines = [
        make_dated_line(3, year=year, stock_code=code, units=units, unit_price=price)
        for year, sales in [(2022, prior_sales), (2023, current_sales)]
        for code, units, price in sales
    ]
    ((month, prior_revenue, *effects, revenue),) = run(
        "revenue_bridge", [*lines, make_dated_line(4)]
    )
    assert (month, prior_revenue, effects, revenue) == (
        day(3),
        25,
        [10, 15, 8, -7, -4],
        47,
    )
    assert prior_revenue + sum(effects) == revenue


def test_reconciliation_excludes_redelivered_file_and_counts_repaired_line_once(run):
    # The unquoted comma is synthetic test data.
    csv_lines = [
        "1,A,MUG,2,1/5/2024 9:00,5,7,Northland",
        "2,B,JUG, RED,1,1/5/2024 9:00,3,7,Northland",
    ]
    duplicated_rows = make_csv_rows(1, *csv_lines) + make_csv_rows(2, *csv_lines)
    actual = run("reconciled_sales_per_country", invoice_csv=duplicated_rows)
    assert actual == [(NORTH, 20, 10, 3, 13)]


def test_product_ranking_consolidates_spelling_variants(run):
    sales = [
        ("RED MUG", 4),
        ("red  mug", 4),
        ('"RED MUG"', 1),
        ("JUG", 8),
        ("BOWL", 8),
        (" ", 50),
    ]
    actual = run(
        "consolidated_product_ranking", [line(description=d, units=n) for d, n in sales]
    )
    assert_same_rows(
        actual, [(1, "RED MUG", 9, 3, 5), (2, "BOWL", 8, 1, 0), (3, "JUG", 8, 1, 0)]
    )


def test_ties_share_rank_and_total_beyond_int64_is_still_ranked(run):
    runs = {1: ["A\t5", "B\t5", "C\t1"], 7: ["C\t3", "C\t3", f"D\t{2**63 - 1}", "D\t1"]}
    saved_totals = [
        ("products", day(month), text) for month in runs for text in runs[month]
    ]
    expected = [("A", None, None, 5, 1), ("B", None, None, 5, 1), ("C", 6, 2, 1, 3)]
    expected.append(("D", None, 1, None, None))
    actual = run("ranking_changes", totals_tsv=saved_totals)
    assert_same_rows(actual, [("products", day(7), *row) for row in expected])


def test_delivery_audit_assigns_each_line_one_category(run):
    # The malformed lines are synthetic test data.
    csv_lines = [
        "",
        HEADER,
        "1,2,3,4,5,6,7,",
        '1,2,"3,3",4,5,6,7,8',
        "1,2,3,4,5,6,7,8,9",
        'a"b',
    ]
    actual = run(
        "delivery_audit",
        invoice_csv=make_csv_rows(1, *csv_lines) + make_csv_rows(2, HEADER),
    )
    assert_same_rows(
        actual, [(1, 6, 1, False, 3, 1, 1, 1), (2, 1, 1, True, 0, 0, 0, 0)]
    )


def test_only_malformed_lines_with_valid_date_are_repaired(run):
    # The malformed lines are synthetic test data.
    names = ["SOUND", " JUG, RED ", 'TRAY 9"']
    csv_lines = [f"1,A,{name},2,1/5/2024 9:00,3,,Northland" for name in names]
    csv_lines.append("1,A,JUG, RED,2,2/30/2024 9:00,3,,Northland")
    actual = run("repair_broken_lines", invoice_csv=make_csv_rows(1, *csv_lines))
    shared_fields = ("2", "1/5/2024 9:00", "3", "", NORTH)
    expected = [
        (1, 2, "1", "A", "JUG, RED", *shared_fields),
        (1, 3, "1", "A", 'TRAY 9"', *shared_fields),
    ]
    assert_same_rows(actual, expected)


def test_null_blank_and_invalid_values_are_counted_separately(run):
    dates = [
        None,
        " \t",
        "2/30/2023 9:00",
        "1/1/2023 9:00",
        " 1/1/2023 9:00",
        "1/1/2023 9:00",
    ]
    prices = [None, 0.0, -0.0, math.nan, math.nan, math.inf]
    lines = [
        line(invoice_date=text, unit_price=price) for text, price in zip(dates, prices)
    ]
    actual = run("column_profile", lines)
    assert len(actual) == 9
    assert {("invoice_date", 6, 1, 1, 2, 4), ("unit_price", 6, 1, 0, 3, 3)} < set(
        actual
    )


def test_duplicate_detection_is_null_safe_and_distinguishes_null_from_empty(run):
    lines = [line(customer_id=None, units=2), line(customer_id="", units=2)]
    lines += [line(customer_id=None, units=2, received_at=NOON)] * 2
    assert run("repeated_line_impact", lines) == [(NORTH, 4, 2, 8, 4, 4)]


def test_preferred_spelling_is_chosen_by_frequency_then_sort_order(run):
    keys = [("7.0", "CAFÉ"), ("7.0", "café"), ("7", "MUG"), ("7.0.0", "MUG")]
    actual = run(
        "key_spelling_variants", [line(customer_id=c, description=d) for c, d in keys]
    )
    expected = [("customer_id", "7.0", 2, "7.0"), ("customer_id", "7", 1, "7.0")]
    expected += [("description", name, 1, "CAFÉ") for name in ("CAFÉ", "café")]
    assert_same_rows(actual, expected)


def test_invoice_conflict_flags_ignore_missing_values(run):
    lines = [
        make_dated_line(1, 2, customer_id="9", units=3),
        make_dated_line(1, 1, stock_code="B", units=-1),
    ]
    incomplete_invoice = {"invoice_no": "C2", "invoice_date": "", "unit_price": None}
    lines += [
        line(customer_id=customer, **incomplete_invoice) for customer in ("", "7")
    ]
    expected = [
        ("1", 2, 2, datetime(2023, 1, 1, 9), "7", NORTH, 2, True, True),
        ("C2", 2, 1, None, "7", NORTH, 0, False, False),
    ]
    assert sorted(run("invoice_summary", lines)) == expected


def test_country_ranking_breaks_ties_by_name(run):
    sales = [("B", 6, "7"), ("B", -2, None), ("A", 4, ""), ("C", 2, "7")]
    lines = [line(country=country, units=n, customer_id=c) for country, n, c in sales]
    assert sorted(run("country_revenue_breakdown", lines)) == [
        ("A", 1, 4, 4, 0, 4, 0.4, 0.4),
        ("B", 2, 4, 6, -2, -2, 0.4, 0.8),
        ("C", 3, 2, 2, 0, 0, 0.2, 1.0),
    ]


def test_cube_subtotals_count_distinct_customers(run):
    actual = run(
        "revenue_cube",
        [
            make_dated_line(1, units=3),
            make_dated_line(2, units=-1),
            make_dated_line(2, customer_id=None),
        ],
    )
    periods = [("2023-01", 3, 3, 1, 0, 1), ("2023-02", 0, 1, 2, 1, 1)]
    periods += [(period, 3, 4, 3, 1, 1) for period in ("2023", "all")]
    assert set(actual) == {
        (country, *period) for country in (NORTH, "") for period in periods
    }


def test_growth_requires_positive_revenue_in_prior_period(run):
    lines = [
        make_dated_line(1, year=2022, units=4),
        make_dated_line(12, year=2022, units=-1),
        make_dated_line(1, units=5),
    ]
    actual = run(
        "monthly_revenue_growth",
        [*lines, make_dated_line(2, units=10), make_dated_line(4, units=1)],
    )
    assert [row[2:] for row in sorted(actual)] == [
        (4, 4, None, None),
        (-1, 3, None, None),
        (5, 5, None, 0.25),
        (10, 15, 1.0, None),
        (1, 16, None, None),
    ]


def test_revenue_trend_windows_look_back_exactly_6_and_28_days(run):
    actual = run(
        "daily_revenue_trend",
        [make_dated_line(1, n, units=28) for n in (1, 7, 8, 29, 30)],
    )
    expected = [(4, 0, None), (8, 1, 28), (8, 2, 14), (4, 3, 28 / 3), (8, 3, 28 / 3)]
    assert [row[3:] for row in sorted(actual)] == expected


def test_top_products_are_limited_to_five_rows_despite_ties(run):
    lines = [
        make_dated_line(1, description=name, units=5 if name == "F" else 1)
        for name in "FEDCBA"
    ]
    actual = run(
        "top_products_per_country_month",
        [*lines, make_dated_line(1, description="F", units=-5)],
    )
    expected = [
        (1, "F", 5, 0.5),
        *[(2 + i, name, 1, 0.1) for i, name in enumerate("ABCD")],
    ]
    assert sorted(actual) == [(NORTH, day(1), *row) for row in expected]


def test_abc_class_changes_when_preceding_share_reaches_80_and_95_percent(run):
    sales = [("A", 80), ("B", 5), ("C", 5), ("D", 5), ("E", 5)]
    actual = run(
        "product_abc_classes", [line(stock_code=code, units=n) for code, n in sales]
    )
    expected = [(0.8, "A"), (0.85, "B"), (0.9, "B"), (0.95, "B"), (1.0, "C")]
    assert [row[3:] for row in sorted(actual)] == expected


def test_returns_affect_only_net_rank(run):
    transactions = [("A", 4), ("A", -6), ("B", 4), ("C", -1), ("D", 0)]
    actual = run(
        "product_return_rates", [line(description=d, units=n) for d, n in transactions]
    )
    expected = [
        ("A", 4, 6, -2, 1.5, 1, 3),
        ("B", 4, 0, 4, 0, 1, 1),
        ("C", 0, 1, -1, None, 3, 2),
    ]
    assert sorted(actual) == expected


def test_product_master_uses_most_frequent_name_and_median_price(run):
    sales = [
        (1, " MUG ", 1.0),
        (2, "MUG", 2.0),
        (3, "CUP", 4.0),
        (4, "CUP", 9.0),
        (5, "", 0.0),
    ]
    actual = run(
        "product_master",
        [make_dated_line(m, description=d, unit_price=p) for m, d, p in sales],
    )
    assert actual == [("A", "CUP", 2, 3.0, day(1), day(5), 5)]


def test_stock_codes_are_grouped_transitively_by_non_empty_names(run):
    names = [("C", "X"), ("B", " X"), ("B", "Y"), ("A", "Y"), ("A", ""), ("D", "")]
    actual = run(
        "product_identity_groups", [line(stock_code=c, description=d) for c, d in names]
    )
    expected = [
        ("A", "A", 3, 2, 5),
        ("B", "A", 3, 2, 5),
        ("C", "A", 3, 1, 5),
        ("D", "D", 1, 1, 1),
    ]
    assert sorted(actual) == expected


def test_price_history_breaks_ties_by_higher_price_and_opens_new_interval_on_revert(
    run,
):
    prices = [(1, 2.0), (5, 2.0), (6, 2.0), (6, 3.0), (9, 2.0)]
    assert sorted(
        run(
            "price_history",
            [make_dated_line(1, n, unit_price=price) for n, price in prices],
        )
    ) == [
        ("A", day(1, 1), day(1, 6), 2, 2),
        ("A", day(1, 6), day(1, 9), 3, 1),
        ("A", day(1, 9), None, 2, 1),
    ]


def test_price_at_exactly_four_times_lower_median_is_not_an_outlier(run):
    prices = [0.5, 1.0, 4.0, 4.0, 4.0, 5.0, 5.0, 5.0, 16.0, 17.0]
    lines = [line(unit_price=price) for price in prices]
    lines += [line(stock_code="too few", unit_price=price) for price in prices[:9]]
    expected = [("1", "A", 1, 0.5, 4, 0.125), ("1", "A", 1, 17, 4, 4.25)]
    assert sorted(run("price_outliers", lines)) == expected


def test_elasticity_is_minus_one_when_doubling_price_halves_units(run):
    sales = [(1.0, 4), (2.0, 2), (4.0, 1)] * 10
    lines = [line(unit_price=p, units=n) for p, n in sales]
    lines += [line(stock_code="flat", unit_price=p) for p, _ in sales]
    lines += [line(stock_code="few", unit_price=p, units=n) for p, n in sales[1:]]
    expected = [("A", 30, -1, round(math.log(4), 6), 1), ("flat", 30, 0, 0, None)]
    assert sorted(run("price_elasticity", lines)) == expected


def test_four_customers_populate_four_deciles(run):
    actual = run(
        "customer_long_tail", [line(customer_id=c) for c in [*"aaaaabbbcd", ""]]
    )
    deciles = [(1, 5, 0.5, 0.5), (3, 3, 0.3, 0.8), (6, 1, 0.1, 0.9), (8, 1, 0.1, 1.0)]
    assert sorted(actual) == [
        (decile, 1, n, n, n, *shares) for decile, n, *shares in deciles
    ]


def test_tied_customers_get_equal_rfm_scores(run):
    transactions = [(1, "a", 1), (11, "b", 1), (20, "b", -1)]
    lines = [
        make_dated_line(1, n, customer_id=c, units=units)
        for n, c, units in transactions
    ]
    lines += [
        make_dated_line(1, 11, customer_id="c", invoice_no=number)
        for number in ("2", "3")
    ]
    expected = [
        ("a", 10, 1, 1, 1, 1, 1),
        ("b", 0, 1, 1, 2, 1, 1),
        ("c", 0, 2, 2, 2, 4, 4),
    ]
    assert sorted(run("customer_rfm_scores", lines)) == expected


def test_cohort_retention_skips_inactive_months_and_ignores_returns(run):
    lines = [make_dated_line(12, 31, 2022, customer_id=c) for c in "ab"] + [
        make_dated_line(2, customer_id=c) for c in "aac"
    ]
    actual = run(
        "cohort_retention", [*lines, make_dated_line(1, customer_id="c", units=-1)]
    )
    december = day(12, 1, 2022)
    assert sorted(actual) == [
        (december, 0, 2, 2, 1),
        (december, 2, 1, 2, 0.5),
        (day(2), 0, 1, 1, 1),
    ]


def test_inactivity_equal_to_longest_gap_is_not_overdue(run):
    days = {"a": (1, 1, 3, 10), "b": (3, 9), "c": (17,)}
    actual = run(
        "repurchase_gaps",
        [make_dated_line(1, n, customer_id=c) for c in days for n in days[c]],
    )
    assert sorted(actual) == [("a", 3, 4.5, 7, 7, False), ("b", 2, 6, 6, 8, True)]


def test_active_customer_windows_span_exactly_7_and_30_days(run):
    purchases = [("a", 1), ("b", 7), ("b", 8), ("c", 30), ("c", 31)]
    actual = run(
        "rolling_active_customers",
        [make_dated_line(1, n, customer_id=c) for c, n in purchases],
    )
    expected = [(1, 1, 1, 1), (1, 1, 2, 2), (0, 1, 1, 2), (1, 1, 1, 3), (0, 1, 1, 2)]
    assert [row[1:] for row in sorted(actual)] == expected


def test_return_matches_highest_invoice_number_in_same_minute(run):
    lines = [
        make_dated_line(1, 5, invoice_no=number, unit_price=2.0)
        for number in ("8", "9", None)
    ]
    lines += [
        make_dated_line(1, 6),
        make_dated_line(1, 5, invoice_no="C", units=-3),
        make_dated_line(1, 4, invoice_no="C", units=-1),
    ]
    jan_4 = datetime(2023, 1, 4, 9)
    jan_5 = datetime(2023, 1, 5, 9)
    assert sorted(run("match_returns_to_purchases", lines)) == [
        ("7", "A", -3, jan_5, "C", 1, jan_5, "9", 2),
        ("7", "A", -1, jan_4, "C", 1, None, None, None),
    ]


def test_sequence_requires_five_customers_and_strictly_increasing_dates(run):
    purchases = [(1, "A"), (1, "B"), (2, "B"), (3, "A")]
    lines = [
        make_dated_line(1, n, customer_id=c, stock_code=code)
        for c in "vwxyz"
        for n, code in purchases
    ]
    lines += [make_dated_line(1, 4, customer_id=c, stock_code="C") for c in "wxyz"]
    expected = [
        (codes, codes.count(">") + 1, 5)
        for codes in "A>A A>B A>B>A B>A B>B B>B>A".split()
    ]
    assert sorted(run("purchase_sequences", lines)) == expected


def test_consecutive_invoice_ranges_are_merged_across_blocks(run):
    numbers = ["7", "C008", "9", " 10", "c10", "9" * 18, "1" * 19]
    numbers += [2**15 - 1, 2**15, 2**45 - 1, 2**45]
    actual = run(
        "missing_invoice_numbers",
        [line(invoice_no=str(n)) for n in [*numbers, 7, 12, 14]],
    )
    assert [row[:4] for row in sorted(actual)] == [
        (7, 9, 2, 4),
        (12, 12, 1, 1),
        (14, 14, 2**15 - 16, 1),
        (2**15 - 1, 2**15, 2**45 - 2**15 - 2, 2),
        (2**45 - 1, 2**45, 10**18 - 2**45 - 2, 2),
        (10**18 - 1, 10**18 - 1, None, 1),
    ]


def test_invalid_amount_affects_as_of_report_only_until_restated(run):
    def make_received_line(month: int, invoice_no: str, **overrides) -> dict:
        received_at = datetime(2023, month, 28, 23, 59, tzinfo=UTC)
        return line(
            invoice_no=invoice_no,
            received_at=received_at,
            **{"voided": False, **overrides},
        )

    lines = [
        make_received_line(1, "1", unit_price=0.1),
        make_received_line(1, "2", unit_price=math.nan),
    ]
    lines += [make_received_line(1, "2", quantity=5e18), make_received_line(6, "2")]
    restated = [
        make_received_line(2, "2", revision=2, units=3),
        make_received_line(4, "2", revision=1, units=50),
    ]
    restated += [
        make_received_line(4, "2", revision=2, units=4),
        make_received_line(5, "2", revision=2, voided=True),
    ]
    expected = [(1, 31, 3, math.nan), (2, 28, 2, 3.1), (4, 30, 3, 7.1)]
    expected += [(5, 31, 1, 0.1), (6, 30, 1, 0.1)]
    actual = run("sales_report_as_of", lines, restated_lines=restated)
    assert_same_rows(
        actual,
        [
            (day(month, last_day), NORTH, *metrics)
            for month, last_day, *metrics in expected
        ],
    )


def test_gap_of_exactly_30_minutes_keeps_session_open_across_midnight(run):
    lines = [
        make_dated_line(1, 1, at="23:45", units=2),
        make_dated_line(1, 2, at="0:15", units=-1),
        make_dated_line(1, 2, at="0:46"),
    ]
    times = [datetime(2023, 1, *time) for time in [(1, 23, 45), (2, 0, 15), (2, 0, 46)]]
    expected = [("7", times[0], times[1], 2, 2), ("7", times[2], times[2], 1, 1)]
    assert sorted(run("stream_customer_sessions", lines)) == expected


def test_quick_return_window_includes_exactly_24_hours(run):
    lines = [make_dated_line(1, 1, units=2), make_dated_line(1, 2, units=-2)]
    lines += [
        make_dated_line(1, 2, at="9:01", units=-2),
        make_dated_line(1, 2, units=-1),
    ]
    expected = [("7", "A", datetime(2023, 1, 2, 9), 2, datetime(2023, 1, 1, 9))]
    assert run("stream_quick_returns", lines) == expected


def test_sales_six_days_apart_share_one_sliding_window(run):
    actual = run(
        "stream_top_products",
        [make_dated_line(1, 7, units=2), make_dated_line(1, 13, units=3)],
    )
    expected_units = [2] * 6 + [5] + [3] * 6
    assert sorted(actual) == [
        (day(1, 1 + i), 1, "MUG", units) for i, units in enumerate(expected_units)
    ]


def test_deduplication_keeps_line_exactly_30_days_late_unchanged(run):
    on_time, late = (
        datetime(2023, 1, 31, 9, 0, second, tzinfo=UTC) for second in (0, 1)
    )
    lines = [make_dated_line(1, unit_price=-0.0, received_at=on_time)] * 2 + [
        make_dated_line(1, received_at=late)
    ]
    assert [repr(row[6]) for row in run("stream_drop_repeated_lines", lines)] == [
        "-0.0"
    ]


def test_delay_of_exactly_three_days_is_not_late(run):
    on_time, late = (
        datetime(2023, 1, 4, 9, 59, second, tzinfo=UTC) for second in (0, 1)
    )
    lines = [
        make_dated_line(1, at="9:59", received_at=on_time),
        make_dated_line(1, at="9:59", units=5, received_at=late),
    ]
    assert run("stream_hourly_revenue", lines) == [
        (NORTH, datetime(2023, 1, 1, 9), 1, 1, 1, 5)
    ]


def test_latest_country_uses_event_time_not_arrival_time(run):
    lines = [
        make_dated_line(1, country="Old", received_at=NOON),
        make_dated_line(2, country="New"),
        make_dated_line(3, country=""),
    ]
    expected = [("7", 4, datetime(2023, 1, 1, 9), datetime(2023, 3, 1, 9), "New")]
    assert (
        run("stream_customer_activity", [*lines, line(invoice_date="soon")]) == expected
    )


def test_csv_streams_parse_lines_like_batch_reports(run):
    csv_lines = [
        HEADER,
        '1,A,"MUG, RED",2.0,1/5/2024 9:00,1.5,7,Northland',
        "too,short",
    ]
    assert run(
        "stream_sales_per_country", invoice_csv=make_csv_rows(4, *csv_lines)
    ) == [(NORTH, 3, 1)]
    parsed_row = (4, 2, "1", "A", "MUG, RED", 2, None, "1/5/2024 9:00", 1.5, "7", NORTH)
    assert run("stream_ingest_csv", invoice_csv=make_csv_rows(4, *csv_lines)) == [
        parsed_row
    ]
