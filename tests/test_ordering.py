"""Tests for positions, ranks and medians across partitions, using a plain Python reference."""

import random
import statistics

import pytest
from pyspark.sql.functions import col, desc

from tests.helpers import assert_same_rows, create_df
from tillroll.operators.medians import compute_median_bounds
from tillroll.operators.ordering import (
    with_row_number,
    with_position,
    with_rank,
    with_ranks,
)

pytestmark = pytest.mark.usefixtures("as_if_large")

SCHEMA = "id int, team string, score int"

# Skew the data towards one team, and one score within it, so both span several partitions.
_rng = random.Random(2)
ROWS = [
    (i, _rng.choice("aaaaaaaaaaaabcdefg"), _rng.choice([5, 5, 5, _rng.randint(-9, 20)]))
    for i in range(600)
] + [(600, "h", 1), (601, "i", 1), (602, "i", 2)]


def team_of(row):
    return [other for other in ROWS if other[1] == row[1]]


@pytest.mark.parametrize("groups", [[], ["team"]])
def test_row_numbers_are_consecutive_across_partitions(spark, groups):
    result = with_row_number(create_df(spark, ROWS, SCHEMA), [desc("id")], groups)
    get_peers = team_of if groups else lambda row: ROWS
    assert_same_rows(
        result, [(*row, sum(peer >= row for peer in get_peers(row))) for row in ROWS]
    )


@pytest.mark.parametrize("groups", [[], ["team"]])
def test_positions_and_running_totals(spark, groups):
    result = with_position(
        create_df(spark, ROWS, SCHEMA), [desc("score"), "id"], groups, ["score"]
    )
    expected = []
    for row in ROWS:
        peers = sorted(team_of(row) if groups else ROWS, key=lambda r: (-r[2], r[0]))
        position = peers.index(row) + 1
        scores = [peer[2] for peer in peers]
        expected.append(
            (row[0], position, len(peers), sum(scores[:position]), sum(scores))
        )
    columns = ["id", "position", "group_size", "running_score", "overall_score"]
    assert_same_rows(result.select(*columns), expected)


def test_ties_share_rank_across_partitions(spark):
    result = with_rank(create_df(spark, ROWS, SCHEMA), "score", "id", ["team"])
    expected = [
        (*row, 1 + sum(peer[2] > row[2] for peer in team_of(row)), len(team_of(row)))
        for row in ROWS
    ]
    assert_same_rows(result, expected)


def test_adds_multiple_rank_columns(spark):
    result = with_ranks(
        create_df(spark, ROWS, SCHEMA), "id", top=col("score"), last=-col("score")
    )
    expected = [
        (
            i,
            1 + sum(row[2] > score for row in ROWS),
            1 + sum(row[2] < score for row in ROWS),
        )
        for i, _, score in ROWS
    ]
    assert_same_rows(result.select("id", "top", "last"), expected)


def test_computes_median_bounds_per_group(spark):
    scores_by_team = {row[1]: [peer[2] for peer in team_of(row)] for row in ROWS}
    expected = [
        (
            team,
            len(scores),
            statistics.median_low(scores),
            statistics.median_high(scores),
        )
        for team, scores in scores_by_team.items()
    ]
    assert_same_rows(
        compute_median_bounds(create_df(spark, ROWS, SCHEMA), "team", "score"), expected
    )


def test_with_position_handles_empty_input(spark):
    assert with_position(create_df(spark, [], SCHEMA), ["id"]).isEmpty()
