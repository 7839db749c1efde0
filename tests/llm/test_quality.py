"""Tests for text features, the additive model, and its accuracy on held-out labels."""

import numpy as np
import pytest

from tests.helpers import assert_same_rows, concurrent, create_df, collect_rows
from tests.llm import brute_force
from tests.llm.corpus import SCHEMAS, documents, generate_text, read_table_rows
from tillroll.llm import jobs, quality
from tillroll.llm.additive_model import BoostingParams, fit_additive_model
from tillroll.llm.text_features import FEATURES, extract_text_features


@concurrent
def test_features_are_computed_per_document(spark):
    rows = [(1, "GO! GO! GO!\nok 12"), (2, "12 ok"), (3, None)]
    actual = (
        extract_text_features(documents(spark, rows).coalesce(1))
        .orderBy("doc")
        .toArrow()
        .to_pylist()
    )
    expected = {
        "upper_bytes": 6 / 17,
        "digit_bytes": 2 / 17,
        "words_ending_in_exclamation": 3 / 5,
        "words": 5,
        "words_per_line": 2.5,
        "words_said_twice": 2 / 5,
        "distinct_words": 3 / 5,
        "top_word": 3 / 5,
        "top_trigram": 1 / 3,
    }
    assert {name: actual[0][name] for name in expected} == pytest.approx(expected)
    assert actual[1]["words_said_twice"] == actual[1]["distinct_trigrams"] == 0
    assert not any(actual[2][name] for name in FEATURES)


def test_pairwise_terms_learn_feature_interactions():
    features = np.random.default_rng(0).random((4000, 5))
    labels = ((features[:, 1] > 0.5) != (features[:, 3] > 0.5)).astype(int)

    def accuracy(pairs: int) -> float:
        model = fit_additive_model(
            features[:3000], labels[:3000], BoostingParams(pairs=pairs)
        )
        assert [term.features for term in model.terms[5:]] == [(1, 3)][:pairs]
        return ((model.probabilities(features[3000:]) >= 0.5) == labels[3000:]).mean()

    assert accuracy(pairs=0) < 0.6 and accuracy(pairs=1) > 0.95


@concurrent
def test_held_out_recall_is_high_for_both_classes(spark, medium_tables):
    labels = dict(read_table_rows(medium_tables, "labels"))
    scores = collect_rows(jobs.quality_scores(spark, medium_tables).filter("held_out"))
    for label in (0, 1):
        is_correct = [
            predicted == label for i, *_, predicted in scores if labels.get(i) == label
        ]
        assert len(is_correct) >= 10 and np.mean(is_correct) >= 0.95


@concurrent
def test_held_out_labels_are_excluded_from_training(spark, medium_tables):
    labels = spark.read.parquet(f"{medium_tables}/labels.parquet")
    training_ids = {
        doc_id for doc_id, *_ in collect_rows(jobs.filter_training_labels(labels))
    }
    labels_by_id = dict(read_table_rows(medium_tables, "labels"))
    assert training_ids == {
        doc_id for doc_id in labels_by_id if not brute_force.is_held_out(doc_id)
    }


def test_training_sample_is_bounded_and_independent_of_partitioning(spark, monkeypatch):
    samples = []
    monkeypatch.setattr(
        quality, "fit_additive_model", lambda features, *_: samples.append(features)
    )
    docs = documents(spark, [(i, generate_text(i, 20)) for i in range(400)])
    labels = create_df(spark, [(i, i % 2) for i in range(400)], SCHEMAS["labels"])
    for num_partitions in (1, 5):
        quality.fit_quality_model(
            extract_text_features(docs.repartition(num_partitions)), labels, 50
        )
    assert len(samples[0]) == 50 and (samples[0] == samples[1]).all()


@concurrent
def test_keeps_every_document_when_labels_are_uninformative(spark):
    labels = create_df(
        spark, [(1, 0), (1, 1), (2, None), (None, 0), (2, 7)], SCHEMAS["labels"]
    )
    scores = quality.classify_quality(
        documents(spark, [(1, "a"), (2, ""), (None, "b")]), labels
    )
    assert_same_rows(scores.select("score", "predicted"), [(0.5, 1)] * 3)
