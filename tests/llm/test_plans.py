"""Tests for the predefined plans and the corpus pipeline on the sample corpus, synthetic cases and empty tables."""

from __future__ import annotations

import random
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyhouse.llm import plans
from tallyhouse.llm.plans import read_table
from tallyhouse.sources.stored import StoredTable
from tests.comparison import assert_matches_sql
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    apply_random_edits,
    frame,
    generate_words,
    with_conflicting_columns,
)

SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "labels": "doc_id long, quality int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}


@pytest.mark.parametrize(
    "plan, statement",
    [
        (plans.warc_round_trip, "archived_payloads"),
        (plans.jaccard_components, "jaccard_components"),
    ],
)
def test_plan_matches_reference_sql(spark, small_dir, plan, statement):
    assert (
        assert_matches_sql(
            plan(spark, small_dir), statement, small_dir, plans.__package__
        )
        > 0
    )


def test_quality_classifier_accuracy_on_held_out_labels(spark, medium_dir):
    scores_df = plans.quality_scores(spark, medium_dir).filter("held_out")
    labelled_df = scores_df.join(read_table(spark, medium_dir, "labels"), "doc_id")
    assert labelled_df.agg(F.expr("avg(int(predicted = quality))")).first()[0] >= 0.96


def test_flags_only_documents_containing_a_benchmark_item(spark, small_dir):
    items = [row.text for row in read_table(spark, small_dir, "benchmark").collect()]
    doc_rows = (
        read_table(spark, small_dir, "documents").select("doc_id", "text").collect()
    )
    report_df = plans.benchmark_contamination(spark, small_dir).select(
        "doc_id", "contaminated"
    )
    assert dict(report_df.collect()) == {
        doc_id: any(item in text for item in items) for doc_id, text in doc_rows
    }


def test_pipeline_and_plans_handle_empty_tables(spark, tmp_path):
    for name, schema in SCHEMAS.items():
        frame(spark, schema, []).write.parquet(str(tmp_path / f"{name}.parquet"))
    entry_points = [
        corpus_pipeline.run,
        plans.warc_round_trip,
        plans.quality_rule_ledger,
        plans.fair_source_mix,
        plans.personal_data_spans,
        plans.jaccard_components,
        plans.page_main_text,
        plans.maximal_chats,
        plans.token_file_index,
        plans.quality_scores,
        plans.benchmark_contamination,
    ]
    with ThreadPoolExecutor(4) as pool:
        assert not any(
            pool.map(lambda plan: plan(spark, str(tmp_path)).collect(), entry_points)
        )


def test_pipeline_applies_each_stage_and_is_idempotent(spark, tmp_path):
    rng = random.Random(1)
    clean_docs = [generate_words(rng, 200) for _ in range(60)]
    item = " ".join(generate_words(rng, 30))
    rows = [
        (doc_id, " ".join(words), rng.choice(["a", "b", None]))
        for doc_id, words in enumerate(clean_docs)
    ]
    # Add synthetic low-quality documents, duplicates and a benchmark leak.
    rows += [
        (doc_id, "$$$ ".join(generate_words(rng, 200)).upper(), "a")
        for doc_id in range(100, 130)
    ]
    rows += [
        (200, rows[1][1], "b"),
        (201, " ".join(apply_random_edits(rng, clean_docs[2], 2)), "a"),
    ]
    rows += [
        (300, " ".join([*generate_words(rng, 150), item]), "a"),
        rows[3],
        (None, " ".join(generate_words(rng, 200)), "a"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, (400, None, "a"), (401, "", None)])
    )
    labels_df = frame(
        spark, SCHEMAS["labels"], [(doc_id, int(doc_id < 100)) for doc_id in range(130)]
    )
    benchmark_df = frame(spark, SCHEMAS["benchmark"], [(1, item)])
    for name, df in {
        "documents": docs_df,
        "labels": labels_df,
        "benchmark": benchmark_df,
    }.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))

    output_dir = str(tmp_path / "output")
    index = sorted(corpus_pipeline.run(spark, str(tmp_path), output_dir).collect())
    stage_dfs = [
        StoredTable(spark, f"{output_dir}/{name}").read()
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs)
    filtered, deduplicated, decontaminated, mixed = (
        sorted(row.doc_id for row in df.filter("doc_id < 400").collect())
        for df in stage_dfs
    )
    assert set(filtered) == {*range(60), 200, 201, 300}
    assert (deduplicated, decontaminated) == ([*range(60), 300], list(range(60)))
    assert len(mixed) == 90 and set(mixed) <= set(decontaminated)
    assert [row.doc_id for row in index] == mixed
    assert (
        sorted(corpus_pipeline.run(spark, str(tmp_path), output_dir).collect()) == index
    )
