"""Tests of market basket analysis against brute-force enumeration of every basket."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tests.helpers import assert_same_rows, concurrent, create_df, line
from tillroll.operators import graphs
from tillroll.plans.baskets import network
from tillroll.workspace import materialize

# Baskets mostly stay within one of three product groups; a few hold nearly the whole catalogue.
_rng = random.Random(5)
CODES = [f"{letter}{number}" for letter in "abc" for number in range(4)]
BASKETS = [
    {*_rng.sample(CODES[start : start + 4], _rng.randint(1, 4)), _rng.choice(CODES)}
    for start in _rng.choices([0, 4, 8], k=150)
] + [{*CODES[i:], "rare", "scarce", f"only{i}"} for i in range(5)]


def count_itemsets(size: int) -> Counter:
    return Counter(
        itemset for basket in BASKETS for itemset in combinations(sorted(basket), size)
    )


def build_cooccurrence_graph(min_jaccard: float = 0.0) -> dict[str, dict[str, int]]:
    item_counts = count_itemsets(1)
    neighbours = defaultdict(dict)
    for (a, b), pair_count in count_itemsets(2).items():
        if (
            pair_count >= 5
            and pair_count / (item_counts[a,] + item_counts[b,] - pair_count)
            >= min_jaccard
        ):
            neighbours[a][b] = neighbours[b][a] = pair_count
    return neighbours


@pytest.fixture(scope="module")
def lines(spark):
    sales = [
        line(invoice_no=str(basket_id), stock_code=code)
        for basket_id, basket in enumerate(BASKETS)
        for code in sorted(basket)
    ]
    blank_keys = [
        line(**{key: blank})
        for key in ("invoice_no", "stock_code")
        for blank in ("", None)
    ]
    non_sales = [line(invoice_no="none sold", units=units) for units in (0, -1, None)]
    return materialize(
        create_df(spark, sales + sales[:50] + blank_keys + non_sales, "invoice_lines")
    )


def test_centrality_matches_weighted_pagerank_with_salted_hubs(lines, monkeypatch):
    monkeypatch.setattr(graphs, "EDGES_PER_SALT", 4)
    graph = build_cooccurrence_graph()
    scores = dict.fromkeys(graph, 1 / len(graph))
    for _ in range(20):
        score_per_weight = {
            code: scores[code] / sum(graph[code].values()) for code in graph
        }
        scores = {
            code: 0.15 / len(graph)
            + 0.85 * sum(score_per_weight[n] * w for n, w in graph[code].items())
            for code in graph
        }
    expected = [(code, len(graph[code]), score) for code, score in scores.items()]
    assert_same_rows(network.rank_by_centrality(lines), expected)


@pytest.mark.parametrize(("min_overlap", "steps"), [(0.05, 10), (0.2, 2)])
def test_communities_match_weighted_label_propagation(
    lines, monkeypatch, min_overlap, steps
):
    monkeypatch.setattr(graphs, "EDGES_PER_SALT", 4)
    graph = build_cooccurrence_graph(min_overlap)
    labels = {code: code for code in graph}

    def choose_label(code: str) -> str:
        votes = Counter({labels[code]: max(graph[code].values())})
        for neighbour, weight in graph[code].items():
            votes[labels[neighbour]] += weight
        return min(votes, key=lambda label: (-votes[label], label))

    for _ in range(steps):
        labels = {code: choose_label(code) for code in graph}
    sizes = Counter(labels.values())
    expected = [(code, label, sizes[label]) for code, label in labels.items()]
    assert_same_rows(network.detect_communities(lines, min_overlap, steps), expected)


@concurrent
def test_connected_components_of_long_chain_star_and_ring(spark):
    nodes = random.Random(6).sample(range(1000), 160)
    chain = nodes[:100]
    star = nodes[100:150]
    ring = nodes[150:]
    edges = [
        *zip(chain, chain[1:]),
        *[(max(star), node) for node in star],
        *zip(ring, ring[1:] + ring[:1]),
    ]
    expected = [
        (n, min(component))
        for component in (chain, star, ring)
        for n in component
        if n != min(component)
    ]
    assert_same_rows(
        graphs.connected_components(create_df(spark, edges, "a int, b int")), expected
    )
