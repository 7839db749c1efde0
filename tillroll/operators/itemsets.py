"""Frequent itemset and association rule mining using pattern growth on DataFrames.

Itemsets grow by one item per iteration. Each frequent itemset in a basket is split into a prefix
and its last item (`member`), then grouped by basket and prefix. Any two members of a group form a
candidate one item longer, so each iteration enumerates the pairs within groups, in tiles. MLlib's
FP-growth is not used because it builds a tree as deep as the largest basket in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    col,
    concat,
    count,
    explode,
    get,
    size,
)

from tillroll.operators.skew import lookup_join
from tillroll.operators.tiles import cut_tiles, large_groups, unordered_pairs
from tillroll.workspace import IterationScratch, materialize

_GROUP_KEYS = ["basket", "prefix"]
_CANDIDATE_KEYS = ["prefix", "low", "high"]


def frequent_itemsets(items: DataFrame, min_baskets: int) -> DataFrame:
    """Return each sorted `itemset` that occurs in at least `min_baskets` baskets.

    `items` must be materialized and contain distinct `(basket, item)` rows.
    """
    counts = items.groupBy("item").agg(count("*").alias("baskets"))
    frequent_items = materialize(counts.filter(col("baskets") >= min_baskets))
    itemsets = frequent_items.select(array("item").alias("itemset"), "baskets")
    members = lookup_join(items, frequent_items.select("item"), "item", "semi").select(
        "basket",
        F.slice(array("item"), 1, 0).alias("prefix"),
        col("item").alias("member"),
    )
    scratch = IterationScratch(items.sparkSession)
    large_groups_df = large_groups(members, _GROUP_KEYS)
    tiles = scratch.keep(_build_pair_tiles(members, large_groups_df))
    has_large_groups = not large_groups_df.isEmpty()
    while True:
        counts = (
            unordered_pairs(tiles)
            .groupBy(*_CANDIDATE_KEYS)
            .agg(count("*").alias("baskets"))
        )
        frequent = materialize(counts.filter(col("baskets") >= min_baskets))
        if frequent.isEmpty():
            return materialize(itemsets)
        itemsets = itemsets.union(
            frequent.select(concat("prefix", array("low", "high")), "baskets")
        )
        with scratch.next():
            occurrences = lookup_join(
                unordered_pairs(tiles), frequent, _CANDIDATE_KEYS, "semi"
            )
            members = occurrences.select(
                "basket", array_append("prefix", col("low")), "high"
            )
            members = members.toDF(*_GROUP_KEYS, "member")
            # Groups only shrink, so skip the size check once no large groups remain.
            large_groups_df = (
                large_groups(members, _GROUP_KEYS) if has_large_groups else None
            )
            has_large_groups = has_large_groups and not large_groups_df.isEmpty()
            tiles = scratch.keep(_build_pair_tiles(members, large_groups_df))


def _build_pair_tiles(
    members: DataFrame, large_groups_df: DataFrame | None
) -> DataFrame:
    return cut_tiles(members, _GROUP_KEYS, large_groups_df).filter(
        ~col("diagonal") | (size("rows") > 1)
    )


def association_rules(
    itemsets: DataFrame, total_baskets: int, min_confidence: float
) -> DataFrame:
    """Derive `antecedent` -> `consequent` rules from the output of `frequent_itemsets`."""
    rules = (
        itemsets.filter(size("itemset") > 1)
        .withColumn("consequent", explode("itemset"))
        .withColumn("antecedent", array_except("itemset", array("consequent")))
    )
    item_counts = itemsets.filter(size("itemset") == 1).select(
        get("itemset", 0), "baskets"
    )
    rules = lookup_join(
        rules, itemsets.toDF("antecedent", "with_antecedent"), "antecedent"
    )
    rules = lookup_join(
        rules, item_counts.toDF("consequent", "with_consequent"), "consequent"
    )
    confidence = col("baskets") / col("with_antecedent")
    return rules.filter(confidence >= min_confidence).select(
        "antecedent",
        "consequent",
        "baskets",
        confidence.alias("confidence"),
        (confidence * total_baskets / col("with_consequent")).alias("lift"),
    )
