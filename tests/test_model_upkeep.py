"""Test incremental rescoring after data deliveries, recalibration and case-control matching."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from phenoloom.learning.recalibration import fit_recalibration
from phenoloom.operators.matching import match_controls
from phenoloom.plans import cohorts, ingest_sql, scoring, scoring_sql
from phenoloom.plans.inputs import Inputs
from phenoloom.plans.inputs_sql import build_query
from phenoloom.rescoring import RescoringJob
from phenoloom.sources.csv_files import CLINICAL_FILES
from phenoloom.sources.tables import ClinicalTables
from phenoloom.sources.versions import get_published_path
from tests.planted import fit_newton
from tests.support import to_sorted_rows, run_sql, write_tables


def predictions(data_dir):
    """Return the reference (label, margin, prediction) for each patient-phenotype pair."""
    rows = to_sorted_rows(
        run_sql(data_dir, scoring_sql.PREDICTIONS).drop_columns("probability")
    )
    return {row[:2]: (row[2], pytest.approx(row[3]), row[4]) for row in rows}


def build_data_folder_with_deliveries(source_dir, target_dir):
    """Write a data directory with the valid extract lines appended to their clinical tables."""
    lines = run_sql(source_dir, ingest_sql.EXTRACT_LINE_OUTCOMES).to_pylist()
    tables = {
        name: to_sorted_rows(run_sql(source_dir, f"FROM {name}"))
        for name in ("anchors", "imported_weights")
    }
    for name, file_name in zip(ClinicalTables._fields, CLINICAL_FILES, strict=True):
        rows = to_sorted_rows(run_sql(source_dir, f"FROM {name}"))
        new_rows = [
            line["fields"]
            for line in lines
            if (line["table_name"], line["status"]) == (file_name, "ok")
        ]
        tables[name] = rows + [
            (*fields, *[None] * (len(rows[0]) - len(fields))) for fields in new_rows
        ]
    return write_tables(target_dir, **tables)


class TestRescoring:
    @pytest.mark.parametrize(
        ("dataset", "any_change"), [("awkward", False), ("small", True)]
    )
    def test_changes_match_diff_between_full_runs(
        self, spark, data_dirs, tmp_path, dataset, any_change
    ):
        old = predictions(data_dirs[dataset])
        new = predictions(
            build_data_folder_with_deliveries(data_dirs[dataset], tmp_path)
        )
        expected = []
        for key, after in sorted(new.items()):
            before = old.get(key, (None,) * 3)
            if before[::2] != after[::2]:
                expected.append(
                    (
                        *key,
                        *(
                            value
                            for pair in zip(before, after, strict=True)
                            for value in pair
                        ),
                    )
                )
        assert bool(expected) == any_change
        assert (
            to_sorted_rows(scoring.delivery_rescoring(spark, data_dirs[dataset]))
            == expected
        )

    def test_interrupted_partial_and_replayed_deliveries_reach_same_state(
        self, spark, data_dirs, tmp_path
    ):
        inputs = Inputs(spark, data_dirs["small"])
        extracts_df = inputs.table("extract_files")

        def create_job():
            return RescoringJob(
                spark, str(tmp_path / "job"), inputs.clinical, inputs.saved_models
            )

        create_job().apply(extracts_df.where(F.crc32("file_path") % 2 == 0))
        changes = to_sorted_rows(create_job().apply(extracts_df))
        max((tmp_path / "job" / "predictions").glob("*/_SUCCESS")).unlink()
        assert (
            to_sorted_rows(create_job().apply(extracts_df))
            == to_sorted_rows(create_job().apply(extracts_df))
            == changes
        )

        job = create_job()
        merged_dir = build_data_folder_with_deliveries(
            data_dirs["small"], tmp_path / "whole"
        )
        assert {
            row[:2]: row[2:] for row in to_sorted_rows(job.predictions.read())
        } == predictions(merged_dir)
        assert to_sorted_rows(job.features.read()) == to_sorted_rows(
            run_sql(merged_dir, build_query("FROM features"))
        )
        assert not job.deliveries.quarantine().isEmpty()


class TestRecalibration:
    def test_saved_calibrations_minimize_loss_and_reproduce_probabilities(
        self, spark, data_dirs, tmp_path
    ):
        fits = scoring.recalibrate_models(
            spark, data_dirs["small"], str(tmp_path)
        ).collect()
        published = spark.read.parquet(
            get_published_path(spark, f"{tmp_path}/probabilities")
        ).toPandas()
        scores = (
            run_sql(data_dirs["small"], scoring_sql.PREDICTIONS)
            .to_pandas()
            .sort_values("patient_id")
        )
        assert (
            {fit.phenotype for fit in fits}
            == set(scores.phenotype)
            > set(published.phenotype)
            != set()
        )
        for fit in fits:
            phenotype_scores = scores[scores.phenotype == fit.phenotype]
            x = phenotype_scores[["margin"]].to_numpy()
            y = phenotype_scores.label.to_numpy()
            assert (fit.positives, fit.negatives) == (y.sum(), len(y) - y.sum())
            assert fit.loss_before == pytest.approx(
                np.logaddexp(0, (1 - 2 * y) * x[:, 0]).mean()
            )
            if fit.slope is not None:
                exact = fit_newton(x, y, reg_param=0.0)
                actual = (
                    published[published.phenotype == fit.phenotype]
                    .sort_values("patient_id")
                    .probability
                )
                assert fit[3:5] + (fit.loss_after,) == pytest.approx(
                    (*exact.weights, *exact[1:]), rel=1e-7
                )
                assert actual.to_numpy() == pytest.approx(exact.probabilities(x))

    def test_fits_calibration_only_when_classes_overlap(self, table):
        margins = {
            "apart": ([1, 2], [0]),
            "touching": ([0, 1], [1, 2]),
            "constant": ([1], [1]),
            "one class": ([], [-900, 900]),
            "far out": ([5000, 5001, 5001, 5001], [5000, 5000, 5000, 5001]),
        }
        rows = [
            (name, 1 - i, float(x))
            for name in margins
            for i, xs in enumerate(margins[name])
            for x in xs
        ]
        fits_df = fit_recalibration(
            table("phenotype string, label int, margin double", rows)
        )
        fits = {row.phenotype: row for row in fits_df.collect()}
        assert [name for name in fits if fits[name].loss_after is not None] == [
            "far out"
        ]
        assert fits["far out"][3:5] == pytest.approx((np.log(9), -5000.5 * np.log(9)))
        assert fits["one class"].loss_before == 450


class TestMatching:
    def test_pairs_respect_cohorts_and_strata(self, spark, data_dirs):
        demographics = {
            row[0]: row[1:]
            for row in to_sorted_rows(
                run_sql(data_dirs["small"], build_query("FROM people"))
            )
        }
        members = {
            row
            for row in to_sorted_rows(
                run_sql(data_dirs["small"], build_query("FROM members"))
            )
            if row[1] in demographics
        }
        pairs = cohorts.matched_controls(spark, data_dirs["small"]).collect()
        assert sorted(row[:2] for row in pairs) == sorted(members)
        for row in pairs:
            stratum = {
                patient
                for patient in demographics
                if demographics[patient]
                == demographics[row.patient_id]
                == (row.age, row.sex)
            }
            candidates = {
                patient
                for patient in stratum
                if (row.phenotype, patient) not in members
            }
            assigned_controls = [
                other.control_id for other in pairs if other.phenotype == row.phenotype
            ]
            assert row.candidates == len(candidates)
            if row.control_id is None:
                assert candidates <= set(assigned_controls)
            else:
                assert (
                    row.control_id in candidates
                    and assigned_controls.count(row.control_id) == 1
                )

    def test_sampling_is_uniform_and_independent_of_partitioning(self, table, request):
        demographics_df = table(
            "patient_id string, sex int, age int",
            [(f"{n:04d}", n % 2, 3) for n in range(4000)],
        )
        cases = [("few", f"{n:04d}") for n in range(0, 4000, 5)] + [
            ("many", f"{n:04d}") for n in range(4000) if n % 5
        ]
        members_df = table("phenotype string, patient_id string", cases)
        pairs = to_sorted_rows(match_controls(members_df, demographics_df))
        matched = [
            (name, case < "2000", control < "2000")
            for name, case, *_, control in pairs
            if control
        ]
        assert len(matched) == 1600
        assert all(150 < count < 250 for count in Counter(matched).values())

        request.getfixturevalue("nothing_is_small")
        assert (
            to_sorted_rows(
                match_controls(
                    members_df.union(members_df), demographics_df.repartition(7)
                )
            )
            == pairs
        )


@pytest.mark.parametrize(
    "job",
    [scoring.delivery_rescoring, scoring.recalibrate_models, cohorts.matched_controls],
)
def test_empty_input_returns_no_rows(spark, data_dirs, job):
    assert job(spark, data_dirs["empty"]).isEmpty()
