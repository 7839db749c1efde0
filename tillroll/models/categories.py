"""Infer product categories from description words and co-purchases.

A product name mixes the category with a colour, a material and a design name. Three signals
separate them without a predefined vocabulary or number of categories:

* Colour variants of a design are bought together, so colour words have low co-occurrence within
  baskets (they are not `steady`).
* A design name is specific to one design, while a category or material spans several (`general`).
* The category is usually the last general word in a name (the `head` word).

All three signals are per-word counts, so the method scales to any vocabulary size and the result
does not depend on how the input is partitioned.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    greatest,
    lag,
    lit,
    posexplode,
    regexp_extract_all,
    split,
    struct,
    upper,
    when,
    xxhash64,
)

from tillroll.operators.admission import sold
from tillroll.operators.ordering import with_row_number, with_position
from tillroll.operators.skew import aggregate_by_partition, lookup_join
from tillroll.plans.baskets.affinity import basket_items
from tillroll.plans.products.catalogue import get_most_common_descriptions
from tillroll.sources.tables import read_table
from tillroll.workspace import materialize

UNCATEGORIZED = -1
UNCATEGORIZED_NAME = "OTHER"

# Pseudocount of purchases used to smooth a word's co-occurrence rate towards the mean.
_PRIOR_PURCHASES = 5
# A property is attributed to a word if it holds for at least this fraction of the word's products.
_BASELINE_QUANTILE = 0.75
# Sentinel word added to every product to count total purchases.
_WILDCARD_WORD = "*"


def categorize_products(lines: DataFrame) -> DataFrame:
    """Return each sold product with its category, and its rank and unit share in that category.

    Category IDs are assigned in name order. Products that share no words with any other product
    are assigned to `UNCATEGORIZED`.
    """
    sales = sold(lines, "stock_code")
    units = sales.groupBy("stock_code").agg(F.sum("units").alias("units_sold"))
    products = materialize(
        units.join(get_most_common_descriptions(sales), "stock_code", "left")
    )
    words = _extract_shared_words(products)
    words = lookup_join(
        words, _flag_cooccurring_words(words, basket_items(lines)), "word", "left"
    )
    categories = materialize(
        _derive_category_names(
            materialize(_with_design_key(words.fillna({"steady": True})))
        )
    )

    category_ids = with_row_number(
        categories.select("category_name").distinct(), ["category_name"]
    )
    category_ids = materialize(category_ids.toDF("category_name", "category"))
    categories = lookup_join(categories, category_ids, "category_name")
    categorized = products.join(categories, "stock_code", "left")
    categorized = categorized.fillna(
        {"category": UNCATEGORIZED, "category_name": UNCATEGORIZED_NAME}
    )
    rank_order = [desc("units_sold"), "stock_code"]
    return with_position(
        categorized, rank_order, groups=["category"], cumulate=["units_sold"]
    ).select(
        "stock_code",
        "description",
        "category",
        "category_name",
        "units_sold",
        col("position").alias("rank_in_category"),
        (col("units_sold") / col("overall_units_sold")).alias("category_share"),
    )


def _extract_shared_words(products: DataFrame) -> DataFrame:
    """Return each `word` shared by multiple products, with its position (`place`) in each name."""
    tokens = regexp_extract_all(upper("description"), lit(r"[\p{L}\p{M}]{3,}"), 0)
    exploded_words = posexplode(array_distinct(tokens)).alias("place", "word")
    words = products.select("stock_code", exploded_words)
    shared_words = materialize(words.groupBy("word").count().filter(col("count") > 1))
    return materialize(lookup_join(words, shared_words, "word", "semi"))


def _flag_cooccurring_words(words: DataFrame, items: DataFrame) -> DataFrame:
    """Flag words whose above-chance basket co-occurrence rate is at least a third of the mean.

    The rate is derived from the number of products with the word in each basket, which avoids
    generating pairs. Each purchase is shuffled by basket as one row and only then split into words.
    """
    name = concat_ws(" ", collect_list("word")).alias("name")
    names = materialize(words.groupBy(col("stock_code").alias("item")).agg(name))
    purchases = lookup_join(items, names, "item", "left").select("basket", "name")
    words_per_name = max(words.count() / (names.count() or 1), 1)
    basket_counts = aggregate_by_partition(
        purchases, ["basket"], _count_words_per_basket, items, words_per_name
    )
    # Sum as decimals so that the result does not depend on row order.
    cooccurrence = col("count") * (col("count") - 1) / (col("size") - 1)
    word_stats = basket_counts.groupBy("word").agg(
        F.sum(cooccurrence.cast("decimal(24, 6)")).alias("sharing"),
        F.sum("count").alias("purchases"),
    )
    word_stats = materialize(word_stats)
    total_purchases = word_stats.filter(col("word") == _WILDCARD_WORD).agg(
        F.sum("purchases")
    )
    expected_rate = col("purchases") / (total_purchases.first()[0] or 1)
    excess = (col("sharing") - expected_rate * col("purchases")).cast("decimal(24, 6)")
    word_stats = word_stats.filter(col("word") != _WILDCARD_WORD).withColumn(
        "excess", excess
    )
    mean_expr = F.sum(greatest("excess", lit(0))) / F.sum("purchases")
    mean_rate = float(word_stats.agg(mean_expr).first()[0] or 0)
    smoothed_rate = (col("excess") + _PRIOR_PURCHASES * mean_rate) / (
        col("purchases") + _PRIOR_PURCHASES
    )
    return word_stats.select("word", (smoothed_rate >= mean_rate / 3).alias("steady"))


def _count_words_per_basket(bought: DataFrame) -> DataFrame:
    """Return each multi-product basket's `size` and its product `count` per `word`."""
    with_size = bought.withColumn("size", count("*").over(Window.partitionBy("basket")))
    exploded_words = explode(split(concat_ws(" ", lit(_WILDCARD_WORD), "name"), " "))
    words = with_size.filter(col("size") > 1).withColumn("word", exploded_words)
    return words.groupBy("basket", "size", "word").count()


def _with_design_key(words: DataFrame) -> DataFrame:
    """Add `design`, a hash of the product's `steady` words, and `before`, the preceding word."""
    product_window = Window.partitionBy("stock_code")
    design_key = bit_xor(when(col("steady"), xxhash64("word"))).over(product_window)
    previous_word = lag("word").over(product_window.orderBy("place"))
    return words.withColumns({"design": design_key, "before": previous_word})


def _derive_category_names(words: DataFrame) -> DataFrame:
    """Derive each product's `category_name` from its head word, or else its last `steady` word.

    The preceding word is included to form a bigram, such as SOAP DISH, if it rarely occurs
    elsewhere and is either `general` itself or present in most names with this head word.
    """
    design_counts = words.groupBy("word", "steady", "design").count()
    is_general = col("steady") & (F.max("count") < _BASELINE_QUANTILE * F.sum("count"))
    word_stats = design_counts.groupBy("word", "steady").agg(
        is_general.alias("general"), F.sum("count").alias("products")
    )
    word_stats = materialize(word_stats.drop("steady"))

    is_last = col("place") == F.max("place").over(Window.partitionBy("stock_code"))
    general_words = lookup_join(
        words, word_stats.filter("general"), "word", "semi"
    ).withColumn("last", is_last)
    head_flags = general_words.groupBy("word").agg(
        (count_if("last") > count("*") / 2).alias("head")
    )
    candidates = lookup_join(words, materialize(head_flags), "word", "left").fillna(
        {"head": False}
    )
    best_candidate = F.max(struct("head", "steady", "place", "word", "before")).alias(
        "best"
    )
    category_words = (
        candidates.groupBy("stock_code")
        .agg(best_candidate)
        .select("stock_code", "best.word", "best.before")
    )
    category_words = materialize(category_words)

    bigrams = lookup_join(
        category_words.groupBy("word", "before").count(),
        word_stats.drop("general"),
        "word",
    )
    bigrams = lookup_join(
        bigrams, word_stats.toDF("before", "general", "with_before"), "before"
    )
    is_collocation = col("count") >= _BASELINE_QUANTILE * col("with_before")
    is_informative = col("general") | (
        col("count") >= _BASELINE_QUANTILE * col("products")
    )
    phrase = concat_ws(" ", "before", "word").alias("phrase")
    bigrams = materialize(
        bigrams.filter(is_collocation & is_informative).select("word", "before", phrase)
    )
    with_bigrams = lookup_join(category_words, bigrams, ["word", "before"], "left")
    return with_bigrams.select(
        "stock_code", coalesce("phrase", "word").alias("category_name")
    )


def product_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer product categories and rank the best sellers in each."""
    return categorize_products(read_table(spark, data_dir, "invoice_lines"))
