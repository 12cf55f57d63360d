"""Tests for the built-in jobs and the corpus pipeline, run against the generated sample tables."""

import random
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from phenoloom.llm import jobs, jobs_sql
from phenoloom.sources.scratch import materialize
from tests.llm.support import (
    DOCS_SCHEMA,
    assert_columns_preserved,
    count_row_occurrences,
    generate_text,
    run_corpus_sql,
    with_clashing_columns,
)
from tests.support import assert_same_rows

REFERENCE_SQL_BY_JOB = {
    jobs.exact_copies: jobs_sql.EXACT_DUPLICATES,
    jobs.benchmark_overlap: jobs_sql.BENCHMARK_OVERLAP,
    jobs.near_copy_groups: jobs_sql.NEAR_DUPLICATE_GROUPS,
    jobs.archived_pages: jobs_sql.ARCHIVED_PAGES,
}


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB)
def test_job_matches_reference_sql(spark, data_dirs, job):
    assert_same_rows(
        job(spark, data_dirs["medium"]),
        run_corpus_sql(data_dirs["medium"], REFERENCE_SQL_BY_JOB[job]),
    )


def test_toxicity_recall_and_precision_on_held_out_labels(spark, data_dirs):
    labels = jobs.read_corpus_table(spark, data_dirs["large"], "labels")
    rows = (
        jobs.toxicity_scores(spark, data_dirs["large"]).join(labels, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out]
    true_positives = sum(row.toxic and row.predicted for row in held_out_rows)
    assert true_positives / sum(row.toxic for row in held_out_rows) > 0.88
    assert true_positives / sum(row.predicted for row in held_out_rows) > 0.95


def test_detects_declared_licenses(spark, data_dirs):
    docs = jobs.read_corpus_table(spark, data_dirs["medium"], "documents")
    licenses_df = jobs.document_licenses(spark, data_dirs["medium"]).join(
        docs, "doc_id"
    )
    has_notice = (
        F.col("text").rlike(r"(?m)^Released under the MIT License\.$").alias("notice")
    )
    confusion_matrix = count_row_occurrences(
        licenses_df.select(
            has_notice, F.array_contains("licenses", "MIT").alias("found")
        ),
        "notice",
        "found",
    )
    assert confusion_matrix[True, True] > 0 == confusion_matrix[True, False]


def test_each_stage_removes_expected_documents(spark, table, data_dirs):
    data_dir = data_dirs["medium"]
    rng = random.Random(0)
    benchmark_text = jobs.read_corpus_table(spark, data_dir, "benchmark").first().text
    sample_docs = jobs.read_corpus_table(spark, data_dir, "documents")
    toxic_text = (
        sample_docs.join(jobs.toxicity_scores(spark, data_dir), "doc_id")
        .orderBy(F.desc("score"))
        .first()
        .text
    )
    text_a = generate_text(rng, 200)
    text_b = generate_text(rng, 200)
    long_text = generate_text(rng, 50_000)
    texts = [
        toxic_text,
        text_a,
        text_a.upper(),
        text_b,
        f"{text_b} more",
        f"quiz {benchmark_text}",
        f"{long_text} {benchmark_text}",
        None,
        "",
    ]
    input_docs = docs = with_clashing_columns(
        table(DOCS_SCHEMA, [*enumerate(texts), (3, text_b), (None, "no id")])
    )

    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, ([0], [1, 3, 7], [4], [5]), strict=False
    ):
        previous_docs, docs = docs, materialize(stage(spark, docs, data_dir))
        assert_columns_preserved(docs, input_docs)
        assert (
            sorted(
                doc_id
                for (doc_id,) in (
                    count_row_occurrences(previous_docs, "doc_id")
                    - count_row_occurrences(docs, "doc_id")
                ).elements()
            )
            == removed_ids
        )
    assert benchmark_text not in docs.filter("doc_id = 6").first().text
    assert (
        count_row_occurrences(
            corpus_pipeline.pack(spark, docs, data_dir), "doc_id"
        ).keys()
        == count_row_occurrences(docs, "doc_id").keys()
    )


def test_stages_accept_empty_table(spark, table, data_dirs):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, table(DOCS_SCHEMA, []), data_dirs["small"]).count() == 0


def test_pipeline_packs_complete_documents_with_little_padding(spark, data_dirs):
    pieces = corpus_pipeline.run(spark, data_dirs["small"])
    assert all(row.ids_crc32 == zlib.crc32(row.token_ids) for row in pieces.collect())
    packed_docs = (
        pieces.groupBy("doc_id", "doc_tokens")
        .agg(F.sum("length").alias("tokens"))
        .collect()
    )
    assert all(row.doc_tokens == row.tokens for row in packed_docs)
    assert 100 < len(packed_docs) < 200
    assert sum(row.tokens for row in packed_docs) > 0.97 * 2048 * len(
        count_row_occurrences(pieces, "sequence_id")
    )
