"""End-to-end tests of the jobs and the pipeline on typical, edge-case and empty tables."""

from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from tests.helpers import assert_same_rows, concurrent, collect_rows
from tests.llm import brute_force
from tests.llm.corpus import read_table_rows
from tillroll.llm import jobs
from tillroll.workspace import materialize

pytestmark = [concurrent, pytest.mark.parametrize("kind", ["odd", "small", "empty"])]


def test_each_stage_drops_rows_rejected_by_its_operator(spark, corpora, kind):
    data_dir = corpora[kind]
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    input_dtypes = docs.dtypes
    benchmark = read_table_rows(data_dir, "benchmark")
    stage_inputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage_inputs.append(collect_rows(docs.select("doc_id", "text")))
        docs = materialize(stage(spark, docs, data_dir))

    raw, filtered, exact_deduped, near_deduped, decontaminated = stage_inputs
    accepted = (
        jobs.quality_scores(spark, data_dir).filter("predicted = 1").select("doc_id")
    )
    assert_same_rows(accepted, [row[:1] for row in filtered])
    assert Counter(filtered) <= Counter(raw)
    dedup_results = brute_force.exact_duplicate_groups(filtered)
    assert_same_rows(
        exact_deduped,
        [row for row, result in zip(filtered, dedup_results) if result[3]],
    )
    dedup_results = brute_force.near_duplicate_groups(exact_deduped)
    assert Counter(row[0] for row in near_deduped) == Counter(
        r[0] for r in dedup_results if r[3]
    )
    assert_same_rows(
        decontaminated,
        [
            row
            for row in near_deduped
            if not brute_force.find_overlapping_items(row[1], benchmark)
        ],
    )
    mix_counts = Counter(collect_rows(docs.select("doc_id", "text")))
    assert mix_counts.keys() <= set(decontaminated) and set(mix_counts.values()) == (
        {1, 2} if raw else set()
    )
    if kind == "small":
        assert_same_rows(
            corpus_pipeline.run_pipeline(spark, data_dir), collect_rows(docs)
        )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (jobs.exact_duplicate_groups, "documents"),
        (jobs.near_duplicate_groups, "documents"),
        (jobs.repeated_word_runs, "documents"),
        (jobs.repeated_byte_runs, "documents"),
        (jobs.secret_findings, "documents"),
        (jobs.archived_pages, "pages"),
    ],
)
def test_job_matches_brute_force(spark, corpora, kind, job, table):
    expected = getattr(brute_force, job.__name__)(read_table_rows(corpora[kind], table))
    assert_same_rows(job(spark, corpora[kind]).drop("spans"), expected)


def test_contamination_matches_brute_force(spark, corpora, kind):
    docs, benchmark = (
        read_table_rows(corpora[kind], name) for name in ("documents", "benchmark")
    )
    actual = jobs.benchmark_contamination(spark, corpora[kind]).select(
        "doc_id", "contaminated"
    )
    assert_same_rows(
        actual,
        [
            (row[0], bool(brute_force.find_overlapping_items(row[1], benchmark)))
            for row in docs
        ],
    )


def test_each_source_is_within_half_a_document_of_its_target(spark, corpora, kind):
    docs = read_table_rows(corpora[kind], "documents")
    sizes = [len(brute_force.WORD_PATTERN.findall(text or "")) for _, text, _ in docs]
    sizes_by_source = defaultdict(list)
    for (_, _, source), size in zip(docs, sizes):
        sizes_by_source[source].append(size)
    sorted_sources = sorted(
        sizes_by_source, key=lambda source: (source is None, source)
    )
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    totals = {
        source: sum(source_sizes) for source, source_sizes in sizes_by_source.items()
    }
    targets = brute_force.targets(totals, weights, 1.5, 2)

    mix = collect_rows(jobs.source_mix(spark, corpora[kind]))
    expected = [
        (i, size, totals[s], float(targets[s])) for (i, _, s), size in zip(docs, sizes)
    ]
    assert_same_rows([row[:4] for row in mix], expected)
    for source, target in targets.items():
        source_rows = [
            (size, sampled)
            for _, size, _, _, sampled, _, name in mix
            if name == source and size
        ]
        epochs = target // totals[source]
        assert all(
            epochs * size <= sampled <= min(epochs + 1, 2) * size
            for size, sampled in source_rows
        )
        assert (
            abs(sum(sampled for _, sampled in source_rows) - target)
            <= max(sizes_by_source[source]) / 2
        )


def test_every_document_gets_a_score(spark, corpora, kind):
    scores = collect_rows(jobs.quality_scores(spark, corpora[kind]))
    ids = [row[0] for row in read_table_rows(corpora[kind], "documents")]
    assert_same_rows(
        [row[:2] for row in scores], [(i, brute_force.is_held_out(i)) for i in ids]
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for *_, score, predicted in scores
    )


def test_extracts_text_for_every_page(spark, corpora, kind):
    texts = collect_rows(jobs.page_texts(spark, corpora[kind]))
    pages = read_table_rows(corpora[kind], "pages")
    assert_same_rows([row[:2] for row in texts], [row[:2] for row in pages])
    assert all(len(text) == n_chars for *_, text, n_chars in texts)
