"""Detect spelling variants that split a single total across multiple keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, regexp_replace, struct, when

from tillroll.functions.text import normalize_text
from tillroll.operators.edit_distance import find_similar_pairs
from tillroll.operators.outcomes import REPORT_KEYS
from tillroll.operators.skew import lookup_join
from tillroll.sources.tables import read_table
from tillroll.workspace import materialize


def find_spelling_variants(lines: DataFrame) -> DataFrame:
    """Return report keys that share a normalized form, with the most frequent spelling of each.

    Normalization also strips the trailing `.0` that spreadsheets add to customer IDs.
    """
    spellings = (
        lines.unpivot([], list(REPORT_KEYS.values()), "column_name", "spelling")
        .filter(col("spelling").isNotNull())
        .groupBy("column_name", "spelling")
        .agg(count("*").alias("line_count"))
        .withColumn("form", normalize_text("spelling"))
    )
    normalized_id = when(
        col("column_name") == "customer_id", regexp_replace("form", r"\.0\z", "")
    )
    spellings = materialize(
        spellings.withColumn("form", normalized_id.otherwise(col("form")))
    )
    most_common = F.min(struct(-col("line_count"), "spelling"))["spelling"]
    shared_forms = (
        spellings.filter(col("form") != "")
        .groupBy("column_name", "form")
        .agg(most_common.alias("preferred"), count("*").alias("variants"))
        .filter(col("variants") > 1)
    )
    variants = lookup_join(
        spellings, materialize(shared_forms), ["column_name", "form"]
    )
    return variants.select("column_name", "spelling", "line_count", "preferred")


def find_description_typos(lines: DataFrame, min_length: int = 10) -> DataFrame:
    """Return pairs of descriptions with an edit distance of 1 or 2.

    Descriptions shorter than `min_length` are skipped because they often match by chance.
    """
    description_counts = (
        lines.filter(length("description") >= min_length)
        .groupBy("description")
        .agg(count("*").alias("lines"))
    )
    pairs = find_similar_pairs(description_counts, "description")
    return pairs.select(
        "description_a", "description_b", "distance", "lines_a", "lines_b"
    )


def key_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find report keys that differ only in case, spacing, quotes or number format."""
    return find_spelling_variants(read_table(spark, data_dir, "invoice_lines"))


def similar_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely typos in product names, which the ranking counts as separate products."""
    return find_description_typos(read_table(spark, data_dir, "invoice_lines"))
