"""Tests for physical plan properties that affect scalability but are not visible in query results."""

import contextlib
import inspect
import io
import re

import pytest
from pyspark.sql import functions as F

from phenoloom.learning.sizing import MAX_DENSE_WEIGHTS, plan_fit_layout
from phenoloom.operators import feature_audit, vectors
from phenoloom.operators.features import build_feature_table
from phenoloom.plans import cohorts, feature_analysis, features, scoring
from phenoloom.plans.inputs import Inputs
from tests.awkward_data import CUTOFF


def get_query_plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def count_plan_nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


@pytest.fixture
def plan(spark, data_dirs):
    """Return a function that gets a job's query plan, before any materialization of its result."""
    return lambda job: get_query_plan(inspect.unwrap(job)(spark, data_dirs["awkward"]))


def test_all_features_uses_two_shuffles_and_prunes_columns(plan):
    query_plan = plan(features.all_features)
    assert count_plan_nodes(query_plan, "Exchange") == 2
    assert (
        "Join" not in query_plan
        and "charttime" not in query_plan
        and "received_at" not in query_plan
    )


def test_received_at_filter_is_pushed_down_to_all_three_scans(spark, data_dirs):
    _, newer_tables = Inputs(spark, data_dirs["awkward"]).clinical.split_at(
        CUTOFF.date()
    )
    assert (
        get_query_plan(build_feature_table(newer_tables)).count(
            "GreaterThanOrEqual(received_at"
        )
        == 3
    )


def test_cohorts_shuffle_only_anchor_matches(plan):
    query_plan = plan(cohorts.anchor_cohorts)
    assert (
        count_plan_nodes(query_plan, "BroadcastHashJoin"),
        count_plan_nodes(query_plan, "Exchange"),
    ) == (1, 1)
    assert "isnotnull(lower" not in query_plan


@pytest.mark.parametrize(
    "job",
    [
        cohorts.anchor_rows,
        cohorts.untrainable_phenotypes,
        cohorts.cohort_sizes,
        cohorts.cohort_overlap,
    ],
    ids=lambda job: job.__name__,
)
def test_terms_are_scanned_once_and_joined_to_anchors_before_shuffle(
    spark, data_dirs, job
):
    plan_lines = (
        job(spark, data_dirs["awkward"])
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
        .splitlines()
    )
    (scan_idx,) = (
        idx
        for idx, line in enumerate(plan_lines)
        if "FileScan" in line and "drug#" in line
    )
    join_idx = max(
        idx
        for idx in range(scan_idx)
        if "BroadcastHashJoin [feature" in plan_lines[idx]
    )
    assert not any("Exchange" in line for line in plan_lines[join_idx:scan_idx])


def test_admission_labels_use_single_scan(plan):
    assert plan(cohorts.admission_labels).count("prescriptions.parquet") == 1


def test_feature_statistics_and_population_count_share_single_scan(plan, monkeypatch):
    materialized_plans = []
    original_materialize = feature_audit.materialize

    def materialize_spy(df):
        materialized_plans.append(get_query_plan(df))
        return original_materialize(df)

    monkeypatch.setattr(feature_audit, "materialize", materialize_spy)
    assert (
        "".join([plan(feature_analysis.feature_statistics), *materialized_plans]).count(
            "prescriptions.parquet"
        )
        == 1
    )


def test_scoring_uses_single_scan_and_applies_top_k_limit_before_shuffle(plan):
    query_plan = plan(scoring.hidden_cases)
    assert query_plan.count("prescriptions.parquet") == 1
    assert count_plan_nodes(query_plan, "WindowGroupLimit") == 2


def test_filter_on_parsed_lines_does_not_repeat_parsing(plan):
    assert plan(features.short_feature_lines).count("split(") == 1


@pytest.mark.parametrize(
    "job",
    [
        cohorts.patient_labels,
        cohorts.cohort_overlap,
        feature_analysis.code_drug_associations,
        scoring.auc_scores,
    ],
    ids=lambda job: job.__name__,
)
@pytest.mark.usefixtures("nothing_is_small")
def test_large_inputs_avoid_broadcasts_cartesian_joins_and_python_udfs(plan, job):
    assert not re.search("Broadcast|Cartesian|Python", plan(job))


def test_small_fits_run_concurrently_and_large_fits_run_sequentially():
    assert plan_fit_layout(
        fits=10, entries=4_000_000, dense_weights=10_000, cores=8
    ) == (10, 1)
    assert plan_fit_layout(
        fits=1, entries=4_000_000, dense_weights=10_000, cores=8
    ) == (1, 4)
    assert plan_fit_layout(
        fits=10, entries=16 * 10**11, dense_weights=10_000, cores=8000
    ) == (1, 100_000)
    assert (
        plan_fit_layout(
            fits=10, entries=4_000_000, dense_weights=MAX_DENSE_WEIGHTS // 2, cores=8
        ).at_once
        == 2
    )


def test_vector_entries_per_partition_are_bounded_across_phenotypes(
    spark, table, monkeypatch
):
    monkeypatch.setattr(vectors, "_VECTOR_ENTRIES_PER_TASK", 1000)
    features_df = spark.range(5000).selectExpr(
        "string(id div 5) AS patient_id", "string(id % 50) AS feature", "1D AS value"
    )
    dictionary = table(
        "phenotype string, anchor string",
        [(f"phenotype {n}", str(n)) for n in range(6)],
    )
    examples_df = vectors.build_labelled_vectors(
        features_df, vectors.build_vocabulary(features_df), dictionary
    )
    sizes_df = examples_df.select(
        F.spark_partition_id().alias("task"),
        F.size("features.indices").alias("entries"),
    )
    entries_per_partition = [
        entries for _, entries in sizes_df.groupBy("task").sum("entries").collect()
    ]
    assert sum(entries_per_partition) == 6 * 4900 and max(entries_per_partition) < 2000
