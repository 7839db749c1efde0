"""Helpers for keying document rows and filtering them by an operator's results.

`doc_id` may be duplicated or null, so operators join their results back on `ROW_KEY`, a composite
key of the id and a hash of the text.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    nullif,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from tillroll.llm.sieve import bloom_filter_join
from tillroll.workspace import materialize

ROW_KEY = ["doc", "text_key"]
NULL_ID_SENTINEL = 2**63 - 1


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all rows and columns of the Parquet table `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(col(column), lit(""))


def text_bytes(column: str = "text") -> Column:
    """Return the column as UTF-8 bytes aliased to `text`, treating null as empty."""
    return text_or_empty(column).cast("binary").alias("text")


def fill_null_id(column: str) -> Column:
    """Cast an id column to long and replace nulls with a sentinel that sorts last."""
    return coalesce(col(column).cast("long"), lit(NULL_ID_SENTINEL))


def restore_null_id(column: str | Column) -> Column:
    """Convert the sentinel back to null, reversing `fill_null_id`."""
    return nullif(column, lit(NULL_ID_SENTINEL))


def row_key() -> list[Column]:
    """Return the column expressions for a document's `ROW_KEY`."""
    return [
        fill_null_id("doc_id").alias("doc"),
        xxhash64(text_or_empty()).alias("text_key"),
    ]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each row's `ROW_KEY` and UTF-8 `text`, all non-null."""
    return docs.select(*row_key(), text_bytes())


def select_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select the `ROW_KEY` and nest all input columns in a `row` struct to avoid name collisions."""
    return docs.select(*row_key(), struct("*").alias("row"))


def number_duplicates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select `columns` and number duplicates from 1 in `repeat`, without a window function."""
    counts_df = df.groupBy(*columns).agg(count("*").alias("repeat"))
    return counts_df.withColumn("repeat", explode(sequence(lit(1), "repeat")))


def drop_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Drop the rows of `docs` whose `ROW_KEY` is in `excluded_df`, preserving all columns."""
    excluded_keys = materialize(excluded_df.select(ROW_KEY).distinct())
    return bloom_filter_join(
        select_keyed_rows(docs), excluded_keys, ROW_KEY, "anti"
    ).select("row.*")


def keep_documents(docs: DataFrame, flags_df: DataFrame) -> DataFrame:
    """Return the rows of `docs` marked `kept` in `flags_df`, which must cover every `ROW_KEY`.

    Rows with the same id and text share a key. If only some of them are marked `kept`, they are
    deduplicated to the row whose other columns sort first.
    """
    any_kept = bool_or("kept").alias("some")
    all_kept = bool_and("kept").alias("every")
    affected_keys = materialize(
        flags_df.groupBy(ROW_KEY).agg(any_kept, all_kept).filter(~col("every"))
    )
    keyed_df = select_keyed_rows(docs)
    result_df = bloom_filter_join(keyed_df, affected_keys, ROW_KEY, "anti")
    duplicate_keys = affected_keys.filter("some")
    if not duplicate_keys.isEmpty():
        result_df = result_df.unionByName(
            select_first_per_key(keyed_df, duplicate_keys, ROW_KEY)
        )
    return result_df.select("row.*")


def select_first_per_key(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the first row of `df` for each key in `keys_df`, ordered by the row's JSON encoding.

    `df` comes from `select_keyed_rows`, and `keys_df` must be materialized.
    """
    first_row = min_by("row", to_json("row")).alias("row")
    return bloom_filter_join(df, keys_df, keys, "semi").groupBy(*keys).agg(first_row)
