"""Tests for detecting benchmark contamination despite word substitutions."""

from itertools import combinations

import pytest

from tests.helpers import assert_same_rows, concurrent, create_df, collect_rows
from tests.llm.corpus import SCHEMAS, documents, replace_words, generate_text
from tillroll.llm import decontamination
from tillroll.llm.decontamination import OverlapRule, flag_contamination

BENCHMARK_ITEM = " ".join(f"w{number}" for number in range(13))


def get_contaminated_ids(
    spark, texts: list[str], items: list[str], **options
) -> list[int]:
    benchmark = create_df(spark, enumerate(items), SCHEMAS["benchmark"])
    flagged_df = flag_contamination(
        documents(spark, list(enumerate(texts))), benchmark, **options
    )
    return sorted(
        doc_id
        for (doc_id,) in collect_rows(
            flagged_df.filter("contaminated").select("doc_id")
        )
    )


@concurrent
def test_matches_any_two_substitutions_but_never_three(spark):
    two_subs, three_subs = (list(combinations(range(13), count)) for count in (2, 3))
    texts = [
        f"{generate_text(1, 5)} {replace_words(BENCHMARK_ITEM, *positions)}"
        for positions in two_subs + three_subs
    ]
    assert get_contaminated_ids(
        spark, texts, [f"before {BENCHMARK_ITEM} after"]
    ) == list(range(len(two_subs)))


@concurrent
def test_matching_ignores_case_and_punctuation(spark):
    item = "Écoute: what is the capital of Northland?"
    texts = [
        "“ÉCOUTE” — what is\nthe capital, of Northland",
        "what is the capital of Northland",
    ]
    assert get_contaminated_ids(spark, [*texts, "too short"], [item, "too short"]) == [
        0
    ]


@concurrent
def test_overlap_does_not_cross_document_boundaries(spark):
    words = BENCHMARK_ITEM.split()
    assert (
        get_contaminated_ids(
            spark, [" ".join(words[:7]), " ".join(words[7:])] * 6, [BENCHMARK_ITEM]
        )
        == []
    )


def test_handles_saturated_bitmap_filter_and_skewed_passage(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", 6)
    items = [(7, generate_text(1, 20)), (8, generate_text(2, 40))]
    rows = [
        (i, f"{generate_text(10 + i, 20)} {items[0][1] * (i % 3 == 0)}")
        for i in range(30)
    ]
    docs = documents(spark, [*rows, (30, f"{items[0][1]} {items[1][1]}")])
    expected = [(i, False, 0, None) if i % 3 else (i, True, 1, 7) for i in range(30)]
    flagged_df = flag_contamination(docs, create_df(spark, items, SCHEMAS["benchmark"]))
    assert_same_rows(flagged_df, [*expected, (30, True, 2, 8)])


@pytest.mark.parametrize(
    "settings",
    [{"masks": ["######"]}, {"substitutions": 3}, {"masks": ["-#"]}, {"length": 40}],
)
def test_rejects_rule_that_could_miss_overlaps(settings):
    with pytest.raises(ValueError):
        OverlapRule(**settings)
