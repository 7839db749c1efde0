"""Graph algorithms built on iterative joins and aggregations.

The input is a materialized list of unique undirected edges `(a, b)`, with a `weight` where needed.
The edges of high-degree nodes (hubs) are split across tasks to avoid skew.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillroll.operators.skew import (
    aggregate_by_partition,
    lookup_join,
    task_count_for_rows,
)
from tillroll.workspace import IterationScratch, materialize

EDGES_PER_SALT = 100_000

# In every iteration, each task shuffles one partial sum per target node, so use few, large tasks.
_ARCS_PER_TASK = 8_000_000

# Iterations between checkpoints of node values. Bounds plan size and recomputation after a failure.
_CHECKPOINT_INTERVAL = 5


def page_rank(edges: DataFrame, steps: int, damping: float = 0.85) -> DataFrame:
    """Return `(node, degree, score)` after `steps` synchronous iterations of weighted PageRank."""
    # Iterate on numeric IDs, which are much faster to join and group by than strings.
    node_id = monotonically_increasing_id().alias("number")
    node_lookup = materialize(
        _compute_node_degrees(_symmetrize_edges(edges)).select("*", node_id)
    )
    for endpoint in ("a", "b"):
        edges = lookup_join(
            edges, node_lookup.select(col("node").alias(endpoint), "number"), endpoint
        )
        edges = edges.withColumn(endpoint, col("number")).drop("number")
    arcs = _symmetrize_edges(materialize(edges))
    nodes = node_lookup.select(col("number").alias("node"), "degree", "strength")
    num_nodes = max(nodes.count(), 1)

    def aggregate_messages(messages: DataFrame) -> DataFrame:
        contribution_sum = F.sum(col("score") * col("weight") / col("strength"))
        score = (1 - damping) / num_nodes + damping * contribution_sum
        messages_by_node = messages.groupBy(col("target").alias("node"))
        return messages_by_node.agg(count("*").alias("degree"), score.alias("score"))

    scores = _propagate(
        arcs, nodes, lit(1 / num_nodes).alias("score"), aggregate_messages, steps
    )
    scores = scores.select(col("node").alias("number"), "score")
    return node_lookup.join(scores, "number").select("node", "degree", "score")


def propagate_labels(edges: DataFrame, steps: int) -> DataFrame:
    """Return `(node, label)` after `steps` synchronous iterations of label propagation.

    Each node starts as its own label. Neighbour votes are weighted by edge weight, and ties go to
    the smallest label. Each node also gets a self-loop with its maximum edge weight, which prevents
    labels from oscillating between two nodes.
    """
    arcs = _symmetrize_edges(edges)
    self_loops = arcs.groupBy("node").agg(F.max("weight").alias("weight"))
    arcs = arcs.unionByName(self_loops.withColumn("target", col("node")))

    def aggregate_messages(messages: DataFrame) -> DataFrame:
        votes = messages.groupBy(col("target").alias("node"), "label").agg(
            F.sum("weight").alias("votes"), count("*").alias("voters")
        )
        top_label = F.min(struct(-col("votes"), "label"))["label"]
        return votes.groupBy("node").agg(
            F.sum("voters").alias("degree"), top_label.alias("label")
        )

    labels = _propagate(
        arcs,
        _compute_node_degrees(arcs),
        col("node").alias("label"),
        aggregate_messages,
        steps,
    )
    return labels.select("node", "label")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `(node, root)` for each non-root node, where `root` is its component's smallest node.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), so a chain of length n converges in O(log n) iterations.
    """
    links = edges.filter(col("a") != col("b"))
    links = links.select(greatest("a", "b").alias("high"), least("a", "b").alias("low"))
    scratch = IterationScratch(edges.sparkSession)
    links = scratch.keep(links.distinct())
    while True:
        with scratch.next():
            parents = _find_min_neighbours(links)
            links_with_parent = lookup_join(
                links, parents.toDF("low", "parent", "forked"), "low", "left"
            )
            chains = links_with_parent.filter(col("parent").isNotNull()).select("high")
            if chains.union(parents.filter("forked").select("high")).isEmpty():
                return links.select(col("high").alias("node"), col("low").alias("root"))

            # Large-star: connect each node's larger neighbours to its neighbourhood's minimum.
            large_star = materialize(
                links_with_parent.select("high", coalesce("parent", "low").alias("low"))
            )
            # Small-star: connect each node and its smaller neighbours to the smallest of them.
            child = when(col("low") == col("parent"), col("high")).otherwise(col("low"))
            small_star = lookup_join(
                large_star, _find_min_neighbours(large_star), "high"
            )
            small_star = small_star.select(
                child.alias("high"), col("parent").alias("low")
            )
            links = scratch.keep(small_star.distinct())


def _find_min_neighbours(links: DataFrame) -> DataFrame:
    has_multiple_parents = (count("*") > 1).alias("forked")
    return materialize(
        links.groupBy("high").agg(F.min("low").alias("parent"), has_multiple_parents)
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    forward = edges.select("a", "b", "weight")
    return forward.union(edges.select("b", "a", "weight")).toDF(
        "node", "target", "weight"
    )


def _compute_node_degrees(arcs: DataFrame) -> DataFrame:
    degree = count("*").alias("degree")
    weighted_degree = F.sum("weight").alias("strength")
    return materialize(arcs.groupBy("node").agg(degree, weighted_degree))


def _propagate(
    arcs: DataFrame,
    nodes: DataFrame,
    start: Column,
    aggregate_messages: Callable[[DataFrame], DataFrame],
    steps: int,
) -> DataFrame:
    """Run `steps` iterations of message passing, with `start` as each node's initial value.

    Each node sends its value along its arcs (directed edges), and `aggregate_messages` computes
    the new values. The arcs are grouped into adjacency lists, partitioned once and cached, so only
    node values are shuffled. A hub's arcs are salted in proportion to its degree, and its value is
    replicated to each salt. Salting is skipped if the graph has no hubs.
    """
    num_salts = ceil(col("degree") / EDGES_PER_SALT)
    hubs, join_keys = nodes.filter(num_salts > 1).select("node", "degree"), ["node"]
    if not hubs.isEmpty():
        salt = coalesce(pmod(xxhash64("target"), num_salts), lit(0))
        arcs = lookup_join(arcs, materialize(hubs), "node", "left").withColumn(
            "salt", salt
        )
        join_keys = ["node", "salt"]
    num_arcs = nodes.agg(F.sum("degree")).first()[0] or 0
    num_partitions = task_count_for_rows(arcs.sparkSession, num_arcs, _ARCS_PER_TASK)

    def build_adjacency_lists(df: DataFrame) -> DataFrame:
        arc_lists = df.groupBy(*join_keys).agg(
            collect_list(struct("target", "weight")).alias("arcs")
        )
        return arc_lists.select(*join_keys, "arcs.target", "arcs.weight").toDF(
            *join_keys, "targets", "weights"
        )

    def copartition_with_arcs(node_df: DataFrame) -> DataFrame:
        replicated = node_df.withColumn(
            "salt", explode(sequence(lit(0), num_salts - 1))
        )
        replicated = replicated.select(
            *join_keys, *node_df.drop("node", "degree").columns
        )
        return replicated.repartition(num_partitions, *join_keys).hint("shuffle_hash")

    adjacency_lists = aggregate_by_partition(
        arcs, join_keys, build_adjacency_lists
    ).repartition(num_partitions, *join_keys)
    graph = adjacency_lists.join(copartition_with_arcs(nodes), join_keys)
    scratch = IterationScratch(arcs.sparkSession)
    try:
        # Cache eagerly. Spark would reshuffle the arcs if they were not cached yet, or if the node
        # values had a different partition count.
        graph.persist().count()
        node_values = nodes.select("node", "degree", start)
        for step in range(1, steps + 1):
            messages = graph.join(copartition_with_arcs(node_values), join_keys)
            messages = messages.select(
                "*", posexplode("targets").alias("arc", "target")
            )
            node_values = aggregate_messages(
                messages.withColumn("weight", get("weights", "arc"))
            )
            if step % _CHECKPOINT_INTERVAL == 0 or step == steps:
                with scratch.next():
                    node_values = scratch.keep(node_values)
        return node_values
    finally:
        graph.unpersist()
