"""Sequential pattern mining for sequences of two or three items on strictly increasing days.

An owner supports a > b if their first a precedes their last b, so one row per owner and item is
enough, regardless of the number of events. They support a > b > c if they support b > c in the
days after their first a. Both checks reduce to comparing pairs within a group, which are
enumerated in tiles and partially aggregated before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    col,
    collect_set,
    count,
    explode,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from tillroll.operators.counters import compute_min_support
from tillroll.operators.skew import lookup_join
from tillroll.operators.tiles import both_ways, cut_tiles, large_groups
from tillroll.workspace import materialize


def frequent_sequences(
    events: DataFrame, min_owners: int, min_share: float
) -> DataFrame:
    """Return each frequent `sequence` in `(owner, item, day)` rows and its support, `owners`."""
    days = sort_array(collect_set("day")).alias("days")
    histories = materialize(events.groupBy("owner", "item").agg(days))
    min_support = compute_min_support(
        histories.select("owner").distinct().count(), min_owners, min_share
    )

    frequent_items = (
        histories.groupBy("item").count().filter(col("count") >= min_support)
    )
    item_ids = materialize(
        frequent_items.select("item", monotonically_increasing_id().alias("id"))
    )
    span = struct(
        "id", array_min("days").alias("first"), array_max("days").alias("last")
    )
    spans = lookup_join(histories, item_ids, "item").select(
        "owner", span.alias("member"), "days"
    )
    spans = materialize(spans)

    def find_frequent(df: DataFrame, *sequence_cols: str) -> DataFrame:
        counts = df.groupBy(*sequence_cols).agg(count("*").alias("owners"))
        return materialize(counts.filter(col("owners") >= min_support))

    ordered_pairs = _find_ordered_pairs(spans, ["owner"], "a", "b")
    frequent_pairs = find_frequent(ordered_pairs, "a", "b")
    frequent_triples = find_frequent(
        _find_ordered_pairs(
            _find_candidate_extensions(ordered_pairs, frequent_pairs, spans),
            ["owner", "a"],
            "b",
            "c",
        ),
        *"abc",
    )

    patterns = frequent_pairs.unionByName(frequent_triples, allowMissingColumns=True)
    for step in ("a", "b", "c"):
        patterns = lookup_join(
            patterns, item_ids.toDF(f"item_{step}", step), step, "left"
        )
    sequence = array_compact(array("item_a", "item_b", "item_c"))
    return patterns.select(sequence.alias("sequence"), "owners")


def _find_ordered_pairs(
    spans: DataFrame, group_keys: list[str], earlier_col: str, later_col: str
) -> DataFrame:
    """Find ID pairs per group where one item's first day (`since`) precedes the other's last."""
    return (
        both_ways(cut_tiles(spans, group_keys, large_groups(spans, group_keys)))
        .withColumn("y", explode("columns"))
        .filter(col("x.first") < col("y.last"))
        .select(*group_keys, "x.id", "y.id", "x.first")
        .toDF(*group_keys, earlier_col, later_col, "since")
    )


def _find_candidate_extensions(
    ordered_pairs: DataFrame, frequent_pairs: DataFrame, spans: DataFrame
) -> DataFrame:
    """Return date spans of items that frequently follow a, clipped to after each owner's first a.

    Only these items can be second or third in a frequent sequence that starts with a.
    """
    matched_pairs = lookup_join(
        ordered_pairs, frequent_pairs.select("a", "b"), ["a", "b"], "semi"
    )
    pairs_with_days = lookup_join(
        matched_pairs, spans.withColumn("b", col("member.id")), ["owner", "b"]
    )
    first_day_after = array_min(F.filter("days", lambda day: day > col("since")))
    member = col("member").withField("first", first_day_after).alias("member")
    return materialize(pairs_with_days.select("owner", "a", member))
