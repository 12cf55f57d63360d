"""Jobs for maintaining the anchor dictionary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phenoloom.operators import anchor_curation, code_matching
from phenoloom.operators.anchor_cover import greedy_cover
from phenoloom.operators.cohorts import join_anchors, build_cohorts, diff_cohorts
from phenoloom.operators.dictionary import apply_edits, check_dictionary
from phenoloom.plans.inputs import Inputs
from phenoloom.sources.cohort_store import CohortStore
from phenoloom.sources.dictionary import read_dictionary
from phenoloom.sources.scratch import materialize, new_scratch_folder
from phenoloom.sources.versions import publish


def anchor_dictionary_check(
    spark: SparkSession, data_dir: str, dictionary_path: str | None = None
) -> DataFrame:
    """Flag likely errors in the dictionary in ``data_dir``, or at ``dictionary_path`` if given."""
    return check_dictionary(_dictionary(Inputs(spark, data_dir), dictionary_path))


def dictionary_usage(
    spark: SparkSession, data_dir: str, dictionary_path: str | None = None
) -> DataFrame:
    """Return each phenotype's ``anchors`` and the number of matching ``records``."""
    inputs = Inputs(spark, data_dir)
    dictionary = _dictionary(inputs, dictionary_path)
    match_counts = (
        join_anchors(inputs.events.select("feature"), dictionary)
        .groupBy("phenotype")
        .count()
    )
    anchor_lists = dictionary.groupBy("phenotype").agg(
        F.sort_array(F.collect_list("anchor")).alias("anchors")
    )
    return anchor_lists.join(match_counts, "phenotype", "left").select(
        *anchor_lists.columns, F.zeroifnull("count").alias("records")
    )


def _dictionary(inputs: Inputs, path: str | None) -> DataFrame:
    return read_dictionary(inputs.spark, path) if path else inputs.dictionary


def dictionary_edit_relabel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply pending edits, update the stored cohorts, and return the patients who ``entered`` or ``left``.

    Changes are computed against the stored cohorts, so the job is idempotent: a rerun finds no changes.
    """
    inputs = Inputs(spark, data_dir)
    base_dir = output_dir or new_scratch_folder(spark)
    store = CohortStore(spark, f"{base_dir}/cohorts")
    if not store.exists():
        store.replace(build_cohorts(inputs.events, inputs.dictionary))
    updated_dictionary = publish(
        apply_edits(inputs.dictionary, inputs.table("anchor_edits")),
        f"{base_dir}/dictionary",
    )
    membership_changes = materialize(
        diff_cohorts(store.read(), build_cohorts(inputs.events, updated_dictionary))
    )
    store.move(membership_changes)
    return membership_changes


def anchor_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each anchor's coverage of its cohort, including anchors that match no patients."""
    inputs = Inputs(spark, data_dir)
    return anchor_curation.coverage(inputs.events, inputs.dictionary)


def anchor_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes that an anchor covers but does not match exactly, which cause label leakage."""
    inputs = Inputs(spark, data_dir)
    return code_matching.find_leaking_codes(inputs.events, inputs.dictionary)


def anchor_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 codes and drugs most strongly associated with each cohort as candidate anchors."""
    inputs = Inputs(spark, data_dir)
    return anchor_curation.candidates(inputs.terms, inputs.dictionary)


def anchor_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each anchor list over five iterations, each adding the term most predictive of the current cohort."""
    inputs = Inputs(spark, data_dir)
    return anchor_curation.expand_anchors(inputs.terms, inputs.dictionary)


def minimal_anchor_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select anchors for each cohort by greedy set cover, ordered by the number of patients each adds."""
    inputs = Inputs(spark, data_dir)
    return greedy_cover(inputs.events, inputs.dictionary)
