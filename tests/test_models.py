"""Tests that models beat baselines on a holdout period, avoid leakage, and handle edge cases."""

import random
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from tests.helpers import (
    assert_same_rows,
    concurrent,
    create_df,
    line,
    query_rows,
    collect_rows,
)
from tillroll.models import (
    anomalies,
    categories,
    demand,
    fitting,
    next_quarter,
    recommendations,
    return_risk,
    segments,
)
from tillroll.operators.admission import filter_valid_dates
from tillroll.sources.tables import read_table

pytestmark = concurrent

OCTOBER = date(2023, 10, 1)

NEXT_QUARTER_SQL = """
SELECT customer_id, NOT bool_or(later),
       round(coalesce(sum(amount) FILTER (later AND amount > 0), 0), 4),
       coalesce(sum(amount) FILTER (earlier AND amount > 0), 0)
FROM (SELECT *, sale_date BETWEEN '2023-07-01' AND '2023-09-30' AS earlier,
                sale_date BETWEEN '2023-10-01' AND '2023-12-31' AS later FROM purchase_lines)
GROUP BY customer_id
HAVING min(sale_date) < '2023-10-01'
"""


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_classifier_fits_with_large_sample_weights(spark):
    rates = {x: 1 / (1 + np.exp(4 - x)) for x in np.linspace(-2, 2, 9).tolist()}
    rows = [(x, y, 1e9 * (p if y else 1 - p)) for x, p in rates.items() for y in (0, 1)]
    train_df = create_df(spark, rows, "x double, hit int, count double")
    score = fitting.fit_linear_model(
        train_df, [col("x")], col("hit"), "binomial", lit(0.5), weight=col("count")
    )
    assert dict(collect_rows(train_df.select("x", score))) == pytest.approx(
        rates, rel=0.05
    )


def test_segments_form_compact_clusters(spark, medium_tables):
    result = segments.customer_segments(spark, medium_tables)
    features_sql = """SELECT customer_id, max(max(sale_date)) OVER () - max(sale_date), count(*),
                         CAST(sum(units) AS BIGINT) FROM purchase_lines GROUP BY customer_id"""
    assert_same_rows(result.drop("segment"), query_rows(medium_tables, features_sql))

    data = np.array(collect_rows(result.drop("customer_id")))
    log_features = np.log1p(data[:, :3])
    labels = data[:, 3]
    scaled = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    centroids = np.array(
        [scaled[labels == cluster_id].mean(axis=0) for cluster_id in range(5)]
    )
    nearest_centroid = ((scaled[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_centroid == labels).mean() >= 0.95
    assert ((scaled - centroids[labels]) ** 2).sum() <= 0.35 * (scaled**2).sum()


def test_churn_scores_meet_auc_threshold(spark, medium_tables):
    result = next_quarter.customer_churn_scores(spark, medium_tables)
    ground_truth = query_rows(medium_tables, NEXT_QUARTER_SQL)
    assert_same_rows(result.drop("churn_score"), [row[:2] for row in ground_truth])
    scores_pdf = result.toArrow().to_pandas()
    assert scores_pdf.churn_score.between(0, 1).all()
    assert area_under_curve(scores_pdf.churn_score, scores_pdf.churned) >= 0.75


def test_spend_forecast_beats_previous_quarter_mean(spark, medium_tables):
    result = next_quarter.customer_spend_forecast(spark, medium_tables)
    ground_truth = query_rows(medium_tables, NEXT_QUARTER_SQL)
    assert_same_rows(
        result.drop("predicted_spend"), [(row[0], row[2]) for row in ground_truth]
    )
    predicted, actual = np.array(collect_rows(result.drop("customer_id"))).T
    baseline = np.mean([row[3] for row in ground_truth])
    assert abs(predicted - actual).sum() <= 0.85 * abs(baseline - actual).sum()
    assert predicted.min() >= 0 and 0.5 <= predicted.sum() / actual.sum() <= 2


def test_demand_forecast_beats_naive_last_week_baseline(spark, medium_tables):
    sales_sql = """SELECT stock_code, CAST(date_trunc('week', sold_at) AS DATE), sum(units)
               FROM sale_lines WHERE units > 0 AND stock_code <> '' AND sale_date >= '2023-07-10'
               GROUP BY ALL"""
    units = Counter(
        {
            (code, week): int(sold)
            for code, week, sold in query_rows(medium_tables, sales_sql)
        }
    )
    codes = {code for code, week in units if week < OCTOBER}
    weeks = [date(2023, 10, day) for day in (2, 9, 16, 23)]
    result = demand.product_demand_forecast(spark, medium_tables)
    expected = [(code, week, units[code, week]) for code in codes for week in weeks]
    assert_same_rows(result.drop("forecast_units"), expected)

    forecast, actual = np.array(
        collect_rows(result.select("forecast_units", "actual_units"))
    ).T
    baseline_error = sum(
        abs(units[code, date(2023, 9, 25)] - sold) for code, _, sold in expected
    )
    assert abs(forecast - actual).sum() < baseline_error
    assert forecast.min() >= 0 and 0.5 <= forecast.sum() / actual.sum() <= 2


def test_return_scores_meet_auc_threshold(spark, medium_tables):
    labels_sql = """
        SELECT DISTINCT customer_id, stock_code, sale_date,
               EXISTS (FROM sale_lines AS r
                       WHERE r.customer_id = p.customer_id AND r.stock_code = p.stock_code
                         AND r.units < 0 AND r.sale_date - p.sale_date BETWEEN 0 AND 30)
        FROM purchase_lines AS p
        WHERE stock_code <> '' AND sale_date BETWEEN '2023-09-01' AND '2023-11-30'"""
    result = return_risk.return_risk_scores(spark, medium_tables)
    assert_same_rows(result.drop("return_score"), query_rows(medium_tables, labels_sql))
    scores_pdf = result.toArrow().to_pandas()
    assert scores_pdf.return_score.between(0, 1).all()
    assert area_under_curve(scores_pdf.return_score, scores_pdf.returned) >= 0.6


@pytest.mark.parametrize("kind", ["awkward", "medium", "large"])
def test_recommendations_are_unseen_complete_and_meet_popularity_baseline(
    spark, tables, kind
):
    data_dir = tables[kind]
    query = "SELECT customer_id, stock_code, sale_date FROM purchase_lines WHERE stock_code <> ''"
    history = defaultdict(set)
    holdout = defaultdict(set)
    recommended = defaultdict(dict)
    for customer, code, day in query_rows(data_dir, query):
        (history if day < OCTOBER else holdout)[customer].add(code)
    buyer_counts = Counter(code for codes in history.values() for code in codes)
    popular = sorted(buyer_counts, key=lambda code: (-buyer_counts[code], code))
    for customer, rank, code in collect_rows(
        recommendations.product_recommendations(spark, data_dir)
    ):
        recommended[customer][code] = rank

    assert recommended.keys() <= history.keys()
    hits = baseline_hits = 0
    for customer, purchased in history.items():
        candidates = [code for code in popular if code not in purchased]
        assert recommended[customer].keys() <= set(candidates)
        assert sorted(recommended[customer].values()) == list(
            range(1, len(candidates[:10]) + 1)
        )
        hits += len(holdout[customer] & recommended[customer].keys())
        baseline_hits += len(holdout[customer] & set(candidates[:10]))
    assert (len(history) >= 2000) == (kind == "large")
    assert hits >= baseline_hits * (1.1 if kind == "large" else 1)


def test_top_k_search_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    user_factors = rng.normal(size=(20, 16))
    item_factors = rng.normal(size=(5000, 16)) / np.arange(1, 5001)[:, None] ** 0.5
    item_factors[4500] *= 20
    purchased = [(0, position) for position in range(1, 4997)] + [
        (c, c) for c in range(1, 20)
    ]
    scores = np.rint(user_factors @ item_factors.T * 100_000)
    scores[tuple((np.array(purchased) - [0, 1]).T)] = -np.inf
    expected = [
        (customer, int(index) + 1, rank)
        for customer, row in enumerate(scores)
        for rank, index in enumerate(np.argsort(-row, kind="stable")[:10], start=1)
        if row[index] > -np.inf
    ]
    products = [
        (index + 1, vector, 0.0) for index, vector in enumerate(item_factors.tolist())
    ]
    result = recommendations.recommend_top_k(
        create_df(
            spark,
            enumerate(user_factors.tolist()),
            "customer long, tastes array<double>",
        ),
        create_df(spark, products, "position long, traits array<double>, bonus double"),
        create_df(spark, purchased, "customer long, position long"),
        offers=10,
    )
    assert_same_rows(result.drop("score"), expected)


@pytest.mark.parametrize(
    "predict",
    [
        next_quarter.predict_churn,
        next_quarter.predict_spend,
        demand.forecast_demand,
        recommendations.recommend_products,
    ],
)
def test_holdout_data_does_not_leak_into_predictions(spark, awkward_tables, predict):
    lines = read_table(spark, awkward_tables, "invoice_lines")
    history_df = (
        filter_valid_dates(lines)
        .where(col("sale_date") < OCTOBER)
        .select(*lines.columns)
        .repartition(3)
    )
    label_cols = ["churned", "actual_spend", "actual_units"]
    predictions = collect_rows(predict(lines, OCTOBER).drop(*label_cols))
    assert predictions
    assert all(0 <= row[-1] < 1e12 for row in predictions if isinstance(row[-1], float))
    assert_same_rows(predict(history_df, OCTOBER).drop(*label_cols), predictions)


def test_other_holdout_lines_do_not_leak_into_return_scores(spark, awkward_tables):
    lines = read_table(spark, awkward_tables, "invoice_lines")
    period = return_risk.DEFAULT_CUTOFF, return_risk.DEFAULT_LAST_DAY
    is_target = (col("customer_id") == "7") & (col("units") > 0)
    subset_df = (
        filter_valid_dates(lines)
        .where((col("sale_date") < period[0]) | is_target)
        .select(*lines.columns)
    )
    scores_df = return_risk.score_return_risk(lines, *period).where("customer_id = '7'")
    expected = collect_rows(scores_df.drop("returned"))
    assert expected
    assert_same_rows(
        return_risk.score_return_risk(subset_df, *period).drop("returned"), expected
    )


def test_models_handle_single_row_input(spark):
    lines = create_df(
        spark, [line(invoice_date="9/30/2023 9:00", unit_price=None)], "invoice_lines"
    )
    assert collect_rows(next_quarter.predict_churn(lines, OCTOBER)) == [
        ("7", 0.5, True)
    ]
    assert collect_rows(next_quarter.predict_spend(lines, OCTOBER)) == [("7", 0.0, 0.0)]
    assert collect_rows(segments.segment_customers(lines)) == [("7", 0, 1, 1, 0)]
    assert collect_rows(anomalies.score_invoices(lines).select("anomaly_score")) == [
        (0.0,)
    ]


def test_flags_only_injected_anomalies_for_review(spark):
    rng = random.Random(8)

    def make_sale(invoice: str, **overrides) -> dict:
        product = rng.randint(1, 10)
        defaults = {
            "stock_code": str(product),
            "units": rng.randint(2, 6),
            "unit_price": product,
        }
        return line(invoice_no=invoice, **(defaults | overrides))

    rows = [make_sale(str(i)) for i in range(1000) for _ in range(rng.randint(3, 6))]
    rows += [make_sale("quantity", quantity=5e12, units=None, unit_price=0.0)]
    rows += [
        make_sale("price", unit_price=0.01),
        make_sale("1", unit_price=float("nan")),
        make_sale(""),
    ]
    rows += [make_sale(invoice) for invoice in ("price", "quantity") for _ in range(4)]
    rows += [make_sale("product_mix", stock_code=f"rare {i}") for i in range(4)]
    rows += [make_sale("size") for _ in range(400)]
    flagged_df = anomalies.score_invoices(
        create_df(spark, rows, "invoice_lines")
    ).where("needs_review")
    expected = [
        (reason, reason) for reason in ("price", "quantity", "product_mix", "size")
    ]
    assert_same_rows(flagged_df.select("invoice_no", "main_reason"), expected)


def test_categorizes_by_co_purchased_product_type_not_colour(spark):
    product_types = ["MUG", "CANDLE", "TEA TOWEL"]
    colours = ["RED", "BLUE", "GREEN"]
    rows = [
        line(
            invoice_no=f"{name} {i}",
            stock_code=f"{name} {n}",
            description=f"{c} {name}",
            units=n,
        )
        for name in product_types
        for n, c in enumerate(colours, start=1)
        for i in range(5)
    ]
    lines = create_df(
        spark, [*rows, line(stock_code="nameless", description=None)], "invoice_lines"
    )
    expected = [
        (f"{name} {n}", name, 4 - n, n / 6) for name in product_types for n in (1, 2, 3)
    ]
    result = categories.categorize_products(lines)
    actual = result.select(
        "stock_code", "category_name", "rank_in_category", "category_share"
    )
    assert_same_rows(actual, [*expected, ("nameless", "OTHER", 1, 1.0)])


def word(prefix: str, index: int) -> str:
    return prefix + str(index).translate(str.maketrans("0123456789", "ABCDEFGHIJ"))


def test_infers_synthetic_categories_and_their_count_regardless_of_partitioning(spark):
    rng = random.Random(9)
    rows = []
    product_families = []
    templates = [
        "{c} {b} {m} {k}",
        "{b} {k} {c}",
        "{m} {k} {b} {c}",
        "BOX OF 4 {b} {k}, {c}",
    ]
    for i in range(270):
        category = word("KIND", i % 45)
        category = f"{word('USE', i % 45)} DISH" if i % 45 < 4 else category
        parts = {
            "k": category,
            "b": word("BRAND", i),
            "m": word("MATERIAL", rng.randrange(8)),
        }
        template, colours = rng.choice(templates), rng.sample(
            range(20), rng.randint(2, 6)
        )
        product_families.append(
            [(category, template.format(c=word("COLOUR", c), **parts)) for c in colours]
        )
    for invoice in range(1500):
        for variants in rng.sample(product_families, 3):
            for category, description in rng.sample(variants, rng.randint(1, 2)):
                product = {
                    "stock_code": f"{category}/{description}",
                    "description": description,
                }
                rows.append(line(invoice_no=str(invoice), **product))

    lines = create_df(spark, rows, "invoice_lines")
    assignments = collect_rows(categories.categorize_products(lines))
    assert np.mean([row[0].startswith(f"{row[3]}/") for row in assignments]) >= 0.98
    assert len({row[2] for row in assignments}) == 45
    assert_same_rows(
        categories.categorize_products(lines.repartition(5, "invoice_no")), assignments
    )


def test_rare_shared_tokens_become_category_names(spark):
    names = {str(i): word("KIND", i // 2) for i in range(10_000)}
    rows = [
        line(invoice_no=code, stock_code=code, description=names[code])
        for code in names
    ]
    result = categories.categorize_products(create_df(spark, rows, "invoice_lines"))
    assert result.where("category_name = description").count() == 10_000


def test_flags_very_large_invoices_with_low_overall_review_rate(spark, tables):
    scores_pdf = (
        anomalies.unusual_invoices(spark, tables["large"]).toArrow().to_pandas()
    )
    large_pdf = scores_pdf[scores_pdf.line_count >= 700]
    assert (
        len(large_pdf)
        and large_pdf.needs_review.all()
        and scores_pdf.needs_review.mean() < 0.01
    )
