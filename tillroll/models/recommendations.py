"""Product recommendations from purchase history, using implicit-feedback ALS.

The exact top-k is found without scoring every customer-product pair. Products are scanned in order
of popularity, and a customer's search stops once no remaining product can outscore their current
top-k, as in Fagin's threshold algorithm.
"""

from datetime import date
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    isnull,
    lit,
    log1p,
    pmod,
    rint,
    row_number,
    sequence,
    sqrt,
    xxhash64,
)

from tillroll.operators.admission import purchases
from tillroll.operators.ordering import with_row_number
from tillroll.operators.skew import lookup_join, task_count_for_rows
from tillroll.operators.totals import ranking
from tillroll.sources.tables import create_empty_df, read_table
from tillroll.workspace import materialize

DEFAULT_CUTOFF = date(2023, 10, 1)

_FACTORS = 16
_ITERATIONS = 6
_RIDGE = 0.2
_POPULARITY_WEIGHT = 0.25

# Each ALS iteration shuffles every factor vector to nearly every block, so use the largest blocks
# that fit in a task.
_RATINGS_PER_BLOCK = 10_000_000

# Number of products scored in the first pass. Each later pass searches 8 times as deep.
_INITIAL_SEARCH_DEPTH = 512
_DEPTH_GROWTH_FACTOR = 8

# Each task scores one tile of the customer-product matrix, in batches to limit memory use.
_CUSTOMERS_PER_TILE = 16_384
_TILE_PRODUCTS = 32_768
_SCORES_PER_BATCH = 1 << 18

# Scale and round scores so that ties do not depend on floating-point summation order.
_SCORE_SCALE = 100_000


def recommend_products(lines: DataFrame, cutoff: date, offers: int = 10) -> DataFrame:
    """Return the top `offers` unpurchased products per customer, based on history before `cutoff`.

    The score is the ALS predicted preference plus a small popularity bonus, proportional to the
    share of customers who bought the product. Ties are broken by popularity.
    """
    history = purchases(lines, "stock_code").filter(col("sale_date") < cutoff)
    purchase_counts = materialize(history.groupBy("customer_id", "stock_code").count())
    if purchase_counts.isEmpty():
        return create_empty_df(
            lines.sparkSession, "customer_id string, rank int, stock_code string"
        )
    customers = with_row_number(
        purchase_counts.select("customer_id").distinct(), ["customer_id"]
    )
    customers = materialize(customers.toDF("customer_id", "customer"))
    products = materialize(
        ranking(purchase_counts.groupBy("stock_code").agg(F.count("*").alias("buyers")))
    )
    ratings = lookup_join(
        lookup_join(purchase_counts, customers, "customer_id"), products, "stock_code"
    )
    ratings = materialize(
        ratings.select("customer", "position", log1p("count").alias("rating"))
    )

    user_factors, item_factors = _factorize(ratings)
    popularity_bonus = (_POPULARITY_WEIGHT * col("buyers") / customers.count()).alias(
        "bonus"
    )
    item_factors = materialize(
        item_factors.join(products, "position").select(
            "position", "traits", popularity_bonus
        )
    )
    top_k = recommend_top_k(
        materialize(user_factors), item_factors, ratings.drop("rating"), offers
    )
    recommendations = lookup_join(
        lookup_join(top_k, customers, "customer"), products, "position"
    )
    return recommendations.select("customer_id", "rank", "stock_code")


def _factorize(owned: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fit ALS and return the user factors (`tastes`) and item factors (`traits`).

    Their dot product is the predicted preference.
    """
    num_blocks = task_count_for_rows(
        owned.sparkSession, owned.count(), _RATINGS_PER_BLOCK
    )
    als = ALS(
        userCol="customer",
        itemCol="position",
        implicitPrefs=True,
        rank=_FACTORS,
        maxIter=_ITERATIONS,
        regParam=_RIDGE,
        numUserBlocks=num_blocks,
        numItemBlocks=num_blocks,
        checkpointInterval=-1,
        seed=1,
    )
    model = als.fit(owned)
    user_factors = model.userFactors.toDF("customer", "tastes")
    return user_factors, model.itemFactors.toDF("position", "traits")


def recommend_top_k(
    tastes: DataFrame, traits: DataFrame, owned: DataFrame, offers: int
) -> DataFrame:
    """Return each customer's top `offers` products with their `rank`, excluding those in `owned`.

    `tastes` and `traits` hold the user and item factors. Products are identified by `position`,
    their popularity rank.
    """
    rank_window = Window.partitionBy("customer").orderBy(desc("score"), "position")
    results, searched_depth, depth, num_products = (
        [],
        0,
        _INITIAL_SEARCH_DEPTH,
        traits.count(),
    )
    tastes = tastes.withColumn("to_beat", lit(None).cast("double"))

    def select_top_k(scores: DataFrame) -> DataFrame:
        ranked = scores.withColumn("rank", row_number().over(rank_window))
        return materialize(ranked.filter(col("rank") <= offers))

    while searched_depth < num_products and not tastes.isEmpty():
        scores = _scores(
            tastes, traits, owned, searched_depth + 1, min(depth, num_products), offers
        )
        results = [
            select_top_k(
                reduce(
                    DataFrame.union,
                    [previous.drop("rank") for previous in results],
                    scores,
                )
            )
        ]
        searched_depth = depth
        depth = depth * _DEPTH_GROWTH_FACTOR
        remaining_products = traits.filter(col("position") > searched_depth)
        max_norm, max_bonus = remaining_products.agg(
            F.max(sqrt(_dot("traits", "traits"))), F.max("bonus")
        ).first()
        upper_bound = rint(
            (sqrt(_dot("tastes", "tastes")) * max_norm + max_bonus) * _SCORE_SCALE
        )
        kth_scores = (
            results[0].filter(col("rank") == offers).select("customer", "score")
        )
        can_improve = isnull("score") | (col("score") < upper_bound)
        tastes = tastes.join(kth_scores, "customer", "left").filter(can_improve)
        tastes = materialize(
            tastes.select("customer", "tastes", col("score").alias("to_beat"))
        )
    return results[0]


def _scores(
    tastes: DataFrame,
    traits: DataFrame,
    owned: DataFrame,
    first: int,
    last: int,
    offers: int,
) -> DataFrame:
    """Score the products at positions `first` through `last` and return the top-k candidates.

    Every product in the range is scored, but each tile emits only a customer's top `offers` scores
    above their `to_beat` threshold.
    """

    def score_tile(customers: pa.Table, products: pa.Table) -> pa.Table:
        def to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
            return (
                pc.list_flatten(vectors).to_numpy().astype(float).reshape(-1, _FACTORS)
            )

        products = products.sort_by("position")
        positions = products["position"].to_numpy()
        popularity_bonus = products["bonus"].to_numpy()
        item_factors = to_matrix(products["traits"]).T
        candidates = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        batch_size = _SCORES_PER_BATCH // max(len(products), 1)
        for start in range(0, len(customers) if len(products) else 0, batch_size):
            batch = customers.slice(start, batch_size)
            customer_ids = batch["customer"].to_numpy()
            thresholds = batch["to_beat"].fill_null(-np.inf).to_numpy()
            scores = np.rint(
                (to_matrix(batch["tastes"]) @ item_factors + popularity_bonus)
                * _SCORE_SCALE
            )
            purchased_rows = pc.list_parent_indices(batch["held"]).to_numpy()
            purchased_cols = np.searchsorted(
                positions, pc.list_flatten(batch["held"]).to_numpy()
            )
            scores[purchased_rows, purchased_cols] = -np.inf
            for _ in range(offers):
                # On ties, argmax returns the first index, which is the more popular product.
                top_indices = np.arange(len(batch)), scores.argmax(axis=1)
                above_threshold = scores[top_indices] > thresholds
                if not above_threshold.any():
                    break
                candidates.append(
                    (
                        customer_ids[above_threshold],
                        positions[top_indices[1][above_threshold]],
                        scores[top_indices][above_threshold],
                    )
                )
                scores[top_indices] = -np.inf
        return pa.table(
            list(map(np.concatenate, zip(*candidates))),
            ["customer", "position", "score"],
        )

    num_user_blocks = task_count_for_rows(
        tastes.sparkSession, tastes.count(), _CUSTOMERS_PER_TILE
    )
    num_item_blocks = (last - first) // _TILE_PRODUCTS + 1
    in_range = col("position").between(first, last)
    item_block = (
        ((col("position") - first) / _TILE_PRODUCTS).cast("int").alias("stretch")
    )

    def explode_range(count: int) -> Column:
        return explode(sequence(lit(0), lit(count - 1)))

    def group_by_tile(df: DataFrame, *columns: str) -> GroupedData:
        tile = (
            (col("block") * num_item_blocks + col("stretch")).cast("int").alias("tile")
        )
        tiled = df.select(tile, *columns).repartitionById(
            num_user_blocks * num_item_blocks, col("tile")
        )
        return tiled.groupBy("tile")

    purchases_by_block = owned.filter(in_range).groupBy("customer", item_block)
    purchased_positions = purchases_by_block.agg(collect_list("position").alias("held"))
    customers = (
        tastes.withColumn("stretch", explode_range(num_item_blocks))
        .join(purchased_positions, ["customer", "stretch"], "left")
        .withColumn("block", pmod(xxhash64("customer"), lit(num_user_blocks)))
    )
    products = traits.filter(in_range).select(
        "*", item_block, explode_range(num_user_blocks).alias("block")
    )
    return (
        group_by_tile(customers, "customer", "tastes", "held", "to_beat")
        .cogroup(group_by_tile(products, "position", "traits", "bonus"))
        .applyInArrow(score_tile, "customer long, position long, score double")
    )


def _dot(left: str, right: str) -> Column:
    return sum(col(left)[i].cast("double") * col(right)[i] for i in range(_FACTORS))


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Recommend ten products that each customer has not bought yet."""
    return recommend_products(read_table(spark, data_dir, "invoice_lines"), cutoff)
