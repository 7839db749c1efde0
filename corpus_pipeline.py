"""Build a training mix from raw documents: filter, deduplicate, decontaminate and mix.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` contains the `documents`, `labels` and
`benchmark` tables. The first four stages only filter rows and leave all columns unchanged.
Null texts are treated as empty, null ids sort last, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.decontamination import drop_contaminated
from tillroll.llm.documents import read_corpus_table
from tillroll.llm.exact_dedup import drop_exact_duplicates
from tillroll.llm.jobs import MIX_CONFIG, filter_training_labels
from tillroll.llm.mixing import mix_sources
from tillroll.llm.quality import drop_low_quality
from tillroll.llm.simhash import drop_near_duplicates
from tillroll.workspace import IterationScratch


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by a classifier trained on the labels. Without labels, keep all rows."""
    return drop_low_quality(
        docs, filter_training_labels(read_corpus_table(spark, sf_dir, "labels"))
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping one row with the smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the smallest id, per connected component of SimHash near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that overlap a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, with one row per sampled copy, numbered in `epoch`."""
    return mix_sources(docs, **MIX_CONFIG)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_to_weights),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents`, materializing each stage's output as Parquet for the next.

    Outputs are written to the cluster's shared directory and deleted once the next stage finishes.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    scratch = IterationScratch(spark)
    for _, stage in STAGES:
        with scratch.next():
            docs = scratch.keep(stage(spark, docs, sf_dir))
    return docs
