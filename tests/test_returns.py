"""Tests for FIFO allocation of returns to purchase lots, using a queue-based reference."""

from collections import defaultdict, deque
from datetime import datetime

import pytest

from tests.helpers import assert_same_rows, concurrent, create_df, line, query_rows
from tillroll.plans.returns import matching

pytestmark = concurrent

UNITS_PER_MINUTE_SQL = """
SELECT customer_id, stock_code, sold_at,
       CAST(sum(greatest(units, 0)) AS BIGINT), CAST(-sum(least(units, 0)) AS BIGINT)
FROM sale_lines
WHERE customer_id <> '' AND stock_code <> '' AND sold_at IS NOT NULL AND units IS NOT NULL
GROUP BY ALL
ORDER BY sold_at
"""


@pytest.mark.parametrize("kind", ["awkward", "medium"])
def test_allocates_returns_in_fifo_order(spark, tables, kind):
    data_dir = tables[kind]
    lots_by_key, expected = defaultdict(deque), []
    for *key, event_time, purchased_units, unallocated_units in query_rows(
        data_dir, UNITS_PER_MINUTE_SQL
    ):
        lots = lots_by_key[tuple(key)]
        if purchased_units:
            lots.append((event_time, purchased_units))
        while unallocated_units and lots:
            purchased_at, available_units = lots.popleft()
            allocated_units = min(unallocated_units, available_units)
            expected.append((*key, event_time, purchased_at, allocated_units))
            unallocated_units -= allocated_units
            if available_units > allocated_units:
                lots.appendleft((purchased_at, available_units - allocated_units))
    assert_same_rows(matching.allocate_returns_fifo(spark, data_dir), expected)


def test_unmatched_returns_are_not_allocated_to_later_lots(spark):
    transactions = [(1, -4), (2, 3), (3, -5), (4, 2), (4, -1), (5, 6), (6, -3)]
    rows = [
        line(invoice_date=f"1/{day}/2023 0:00", units=units)
        for day, units in transactions
    ]
    result = matching.allocate_fifo(create_df(spark, rows, "invoice_lines"))
    expected = [
        (
            "7",
            "A",
            datetime(2023, 1, return_day),
            datetime(2023, 1, purchase_day),
            units,
        )
        for return_day, purchase_day, units in [
            (3, 2, 3),
            (4, 4, 1),
            (6, 4, 1),
            (6, 5, 2),
        ]
    ]
    assert_same_rows(result, expected)
