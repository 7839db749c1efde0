"""Jobs that run each corpus operator on a full stored table with production settings.

Each job takes `(spark, data_dir)` and returns one compact row per document or page, with metrics
and digests instead of full text, for monitoring a corpus and comparing runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    get,
    lit,
    sha2,
    size,
    transform,
    when,
)

from tillroll.llm.decontamination import flag_contamination
from tillroll.llm.documents import ROW_KEY, read_corpus_table
from tillroll.llm.exact_dedup import find_exact_duplicates
from tillroll.llm.html_extraction import extract_main_text
from tillroll.llm.mixing import plan_mix
from tillroll.llm.quality import classify_quality
from tillroll.llm.secret_scan import BASE_RULES, scan_secrets
from tillroll.llm.simhash import find_near_duplicates
from tillroll.llm.substring_dedup import remove_repeated_words
from tillroll.llm.suffix_dedup import remove_repeated_bytes
from tillroll.llm.warc import assemble_captures, read_records, write_warc_files
from tillroll.operators.skew import lookup_join
from tillroll.workspace import materialize, write_scratch

# Weights are assigned to sources round-robin. The budget is 150% of the corpus word count, with at
# most two epochs per source.
MIX_CONFIG = {"weights": (3, 1, 2), "budget": 1.5, "max_epochs": 2}


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash fingerprint and near-duplicate group."""
    return find_near_duplicates(read_corpus_table(spark, data_dir, "documents")).drop(
        *ROW_KEY
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to an exact-duplicate group and flag the one to keep per group."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir, "documents")).drop(
        *ROW_KEY
    )


def repeated_word_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words removed per document by deduplicating 50-word spans against earlier documents."""
    deduplicated = remove_repeated_words(
        read_corpus_table(spark, data_dir, "documents")
    )
    digest = sha2("text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", _units_removed(), digest)


def repeated_byte_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes removed per document by deduplicating 50-byte spans against earlier documents."""
    deduplicated = remove_repeated_bytes(
        read_corpus_table(spark, data_dir, "documents")
    )
    num_spans = size("removed").cast("long").alias("n_spans")
    digest = sha2("text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_bytes", _units_removed(), num_spans, digest)


def _units_removed() -> Column:
    total = aggregate(
        "removed", lit(0), lambda acc, span: acc + span["stop"] - span["start"]
    )
    return total.cast("long").alias("n_removed")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, even with some words replaced."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return flag_contamination(docs, read_corpus_table(spark, data_dir, "benchmark"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the training mix."""
    return plan_mix(read_corpus_table(spark, data_dir, "documents"), **MIX_CONFIG).drop(
        *ROW_KEY
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pages to WARC archives, then read them back and return the captures."""
    pages = read_corpus_table(spark, data_dir, "pages")
    if output:
        write_warc_files(pages, output)
    else:
        output = write_scratch(
            spark, lambda scratch_dir: write_warc_files(pages, scratch_dir)
        )
    records = read_records(spark, output).drop(
        "payload", "http_head", "target_uri", "date"
    )
    page_id = get("metadata", 0)["fields"]["page-id"].cast("long")
    payload_record = coalesce("original", "response")
    captures = assemble_captures(records).select(
        "capture_id",
        page_id.alias("page_id"),
        payload_record["payload_bytes"].alias("payload_bytes"),
        payload_record["payload_sha256"].alias("payload_digest"),
        "response.record_type",
        payload_record["record_id"].alias("stored_in"),
    )
    return _with_original_pages(captures)


def _with_original_pages(captures: DataFrame) -> DataFrame:
    captures = materialize(captures)
    pages = captures.select(
        col("capture_id").alias("stored_in"), col("page_id").alias("first")
    )
    refers_to = when(col("record_type") == "revisit", col("first")).alias("refers_to")
    return lookup_join(captures, pages, "stored_in").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", refers_to
    )


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the one-third holdout set used to measure accuracy."""
    return coalesce(crc32(doc_id.cast("string")) % 3 == 1, lit(False))


def filter_training_labels(labels: DataFrame) -> DataFrame:
    """Return the training labels, excluding the holdout set."""
    return labels.filter(~is_held_out(col("doc_id")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scores = classify_quality(
        docs, filter_training_labels(read_corpus_table(spark, data_dir, "labels"))
    )
    held_out = is_held_out(col("doc_id")).alias("held_out")
    return scores.select("doc_id", held_out, "score", "predicted")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the credentials in each document."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scan_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
