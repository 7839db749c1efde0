"""Helpers for tables of counts."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit


def fill_missing_counts(
    counts: DataFrame, key: str, expected_keys: Sequence[str]
) -> DataFrame:
    """Return one row per expected key, filling missing counts with zero, even for empty input."""
    keys_df = counts.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(expected_keys))).alias(key)
    )
    return keys_df.join(counts, key, "left").fillna(0)


def compute_min_support(total: int, min_count: int, min_share: float) -> int:
    """Return the smallest count that meets both `min_count` and `min_share` of `total`.

    Uses exact arithmetic to avoid floating-point rounding errors.
    """
    return max(min_count, math.ceil(Fraction(str(min_share)) * total))
