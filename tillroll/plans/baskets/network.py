"""Product co-purchase graph, with edges weighted by the number of shared baskets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tillroll.operators.cooccurrence import pair_counts
from tillroll.operators.graphs import page_rank, propagate_labels
from tillroll.operators.skew import lookup_join
from tillroll.plans.baskets.affinity import MIN_SHARED_BASKETS, basket_items
from tillroll.sources.tables import read_table
from tillroll.workspace import materialize


def build_product_edges(lines: DataFrame, min_jaccard: float = 0.0) -> DataFrame:
    """Materialize `(a, b, weight)` edges with a Jaccard similarity of at least `min_jaccard`."""
    union_count = col("count_a") + col("count_b") - col("shared")
    pairs = pair_counts(basket_items(lines), MIN_SHARED_BASKETS)
    similar_pairs = pairs.filter(col("shared") / union_count >= min_jaccard)
    return materialize(
        similar_pairs.select("item_a", "item_b", "shared").toDF("a", "b", "weight")
    )


def rank_by_centrality(lines: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute the weighted PageRank of every product with a neighbour; the scores sum to 1."""
    return page_rank(build_product_edges(lines), iterations).toDF(
        "stock_code", "neighbour_count", "score"
    )


def detect_communities(
    lines: DataFrame, min_jaccard: float = 0.05, iterations: int = 10
) -> DataFrame:
    """Detect product communities using label propagation.

    Weak edges are pruned; otherwise best sellers would merge everything into one community.
    """
    labels = propagate_labels(build_product_edges(lines, min_jaccard), iterations)
    labels = labels.toDF("stock_code", "community")
    sizes = materialize(
        labels.groupBy("community").agg(count("*").alias("community_size"))
    )
    return lookup_join(labels, sizes, "community").select(
        *labels.columns, "community_size"
    )


def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by centrality in the co-purchase graph, as a complement to units sold."""
    return rank_by_centrality(read_table(spark, data_dir, "invoice_lines"))


def product_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster products that sell together, for bundles and catalogue layout."""
    return detect_communities(read_table(spark, data_dir, "invoice_lines"))
