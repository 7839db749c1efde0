"""Text quality classification using an additive model with pairwise feature interactions.

Features are computed once per document and materialized. The model is fitted on a bounded sample
of the labelled documents, and each task then scores its rows by summing lookup table entries.
Scores depend only on the text.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from tillroll.llm.additive_model import (
    AdditiveModel,
    BoostingParams,
    fit_additive_model,
)
from tillroll.llm.documents import ROW_KEY, drop_documents, restore_null_id
from tillroll.llm.text_features import FEATURES, extract_text_features
from tillroll.operators.skew import lookup_join
from tillroll.workspace import materialize

MAX_TRAINING_ROWS = 50_000
DEFAULT_THRESHOLD = 0.5


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Train on `labels` (`doc_id`, `quality`) and score every row with `score_quality`."""
    features = materialize(extract_text_features(docs))
    return score_quality(
        features, fit_quality_model(features, labels, max_training_rows), threshold
    )


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Drop the rows that `classify_quality` predicts as low quality, preserving all columns."""
    scores = classify_quality(docs, labels, max_training_rows, threshold)
    return drop_documents(docs, scores.filter(col("predicted") == 0))


def fit_quality_model(
    features: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    params: BoostingParams = BoostingParams(),
) -> AdditiveModel:
    """Fit a model on a hash-based sample of at most `max_training_rows` labelled rows.

    `features` is the output of `extract_text_features`. Labels other than 0 and 1, labels with a
    null id and conflicting labels are ignored. If no labels remain, every text scores 0.5.
    """
    valid_labels = (
        labels.filter(col("doc_id").isNotNull() & col("quality").isin(0, 1))
        .groupBy(col("doc_id").cast("long").alias("doc"))
        .agg(F.min("quality").alias("label"), F.max("quality").alias("highest"))
        .filter(col("label") == col("highest"))
    )
    valid_labels = materialize(valid_labels.select("doc", "label"))
    labelled = lookup_join(features, valid_labels, "doc").withColumn(
        "drawn", xxhash64(*ROW_KEY)
    )
    # Pre-filter to twice the required fraction so that the final sort handles few rows.
    sample_fraction = 2 * max_training_rows / max(labelled.count(), 1)
    sample = (
        labelled.filter(col("drawn") / 2.0**64 + 0.5 <= sample_fraction)
        .orderBy("drawn")
        .limit(max_training_rows)
        .toArrow()
    )
    return fit_additive_model(
        _to_feature_matrix(sample), sample["label"].to_numpy(), params
    )


def score_quality(
    features: DataFrame, model: AdditiveModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Score the output of `extract_text_features`.

    Returns per row: `doc_id`, `score`, `predicted` and the `ROW_KEY`. The score is the probability
    of label 1, and `predicted` is 1 when the score is at least `threshold`. Null and empty texts
    are scored normally, using all-zero features.
    """

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(model.probabilities(_to_feature_matrix(batch)))
            yield batch.select(ROW_KEY).append_column("score", scores)

    return features.mapInArrow(
        score_batches, "doc long, text_key long, score double"
    ).select(
        restore_null_id("doc").alias("doc_id"),
        "score",
        (col("score") >= threshold).cast("int").alias("predicted"),
        *ROW_KEY,
    )


def _to_feature_matrix(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.array([table[name].to_numpy() for name in FEATURES], np.float64).T
