"""End-to-end CLI tests using synthetic patients."""

import csv
import json

import pytest

from phenoloom.cli import get_available_jobs, main
from phenoloom.sources.versions import get_published_path
from tests.planted import ANCHORS, to_feature_rows, generate_synthetic_records
from tests.support import read_report_lines, to_sorted_rows, read_output_lines

pytestmark = pytest.mark.usefixtures("spark")

RECORDS = generate_synthetic_records(400, seed=4)


@pytest.fixture(autouse=True)
def keep_the_test_session(spark, monkeypatch):
    monkeypatch.setattr("phenoloom.cli.build_session", lambda master: spark)


@pytest.fixture
def learn(tmp_path):
    dictionary_path = tmp_path / "anchors.json"
    dictionary_path.write_text(
        json.dumps({name: sorted(anchors) for name, anchors in ANCHORS.items()})
    )
    return lambda *args: main(
        ["learn", "--dictionary", str(dictionary_path), *map(str, args)]
    )


@pytest.fixture
def csv_folder(tmp_path):
    terms = [
        (patient_id, name.upper())
        for patient_id, name, _ in to_feature_rows(RECORDS)
        if name.islower()
    ]
    rows_by_table = {
        "patients": [
            ("subject_id", "gender", "dob"),
            *((patient_id, "F", "1970-01-01") for patient_id in RECORDS),
        ],
        "admissions": [("subject_id", "admittime"), ("p0", "2020-01-01")],
        "diagnostics": [("subject_id", "icd9_code"), *terms[::2]],
        "prescriptions": [("subject_id", "drug"), *terms[1::2]],
    }
    for name, rows in rows_by_table.items():
        with open(tmp_path / f"{name}.csv", "w", newline="") as file:
            csv.writer(file).writerows(rows)
    return tmp_path


def test_learn_from_csv_writes_report_and_reusable_feature_store(
    learn, csv_folder, tmp_path
):
    assert learn("--csv", csv_folder, "--output", tmp_path / "first") == 0
    report = read_report_lines(tmp_path / "first")
    assert len(report) == 43
    assert report[0].startswith("(Lung,cough,") and report[20].startswith(
        "(Lung,AUC,0."
    )
    assert report[42] == "(Nobody,Nan,0.0)"

    reuse_args = [
        "--csv",
        "/no/such/folder",
        "--store",
        tmp_path / "first" / "features",
    ]
    assert (
        learn(*reuse_args, "--output", tmp_path / "second", "--phenotype", "Mood") == 0
    )
    assert read_report_lines(tmp_path / "second") == report[21:42]


def test_learn_from_text_store_quarantines_invalid_lines(spark, learn, tmp_path):
    lines = [
        f"{patient_id}${name}${value}"
        for patient_id, name, value in to_feature_rows(RECORDS)
    ]
    (tmp_path / "store.txt").write_text(
        "\r\n".join([*lines, "p1$cough$n/a", "cut", "p2$Age$1e999"])
    )
    assert (
        learn("--text-store", tmp_path / "store.txt", "--output", tmp_path, "--top", 1)
        == 0
    )

    names = [line.split(",")[1] for line in read_report_lines(tmp_path)]
    assert names == ["cough", "AUC", "insomnia", "AUC", "Nan"]
    quarantine_df = spark.read.parquet(
        get_published_path(spark, f"{tmp_path}/quarantine")
    )
    assert dict(to_sorted_rows(quarantine_df.select("status", "line_text"))) == {
        "bad_value": "p1$cough$n/a",
        "overflow": "p2$Age$1e999",
    }


def test_invalid_arguments_fail_fast(learn, csv_folder, tmp_path, capsys):
    (tmp_path / "taken" / "report").mkdir(parents=True)
    (tmp_path / "taken" / "report" / "_SUCCESS").touch()
    assert learn("--csv", csv_folder, "--output", tmp_path / "taken") == 1
    assert (
        learn("--csv", csv_folder, "--output", tmp_path / "new", "--phenotype", "lung")
        == 1
    )
    assert learn("--csv", tmp_path / "nowhere", "--output", tmp_path / "new") == 1

    stderr = capsys.readouterr().err
    assert all(
        message in stderr
        for message in (
            "refusing to overwrite",
            "unknown phenotype 'lung'",
            "not found",
        )
    )
    assert not list(tmp_path.glob("*/features"))


def test_truncated_line_fails_run_unless_quarantine_is_enabled(
    learn, csv_folder, tmp_path, capsys
):
    with open(csv_folder / "prescriptions.csv", "a") as file:
        file.write("deliberately cut\n")
    args = ["--csv", csv_folder, "--output", tmp_path / "run", "--phenotype", "Nobody"]
    assert learn(*args) == 1
    assert "prescriptions.csv: deliberately cut" in capsys.readouterr().err
    assert learn(*args, "--quarantine") == 0


def test_tuned_model_predictions_match_after_reload(spark, learn, csv_folder, tmp_path):
    run_dir = tmp_path / "run"
    assert learn("--csv", csv_folder, "--output", run_dir, "--tuned") == 0
    assert [line.split(",")[1] for line in read_report_lines(run_dir)[::21]] == [
        "cough",
        "insomnia",
        "Nan",
    ]
    assert [
        len(read_output_lines(partition_dir))
        for partition_dir in run_dir.glob("labels/*/name=*")
    ] == [len(RECORDS) - 1] * 3

    anchor_lines = (
        f"{name},{anchor}\n" for name in ANCHORS for anchor in ANCHORS[name]
    )
    (csv_folder / "anchors.csv").write_text(
        "phenotype,anchor\n" + "".join(anchor_lines)
    )
    args = [
        "--data",
        csv_folder,
        "--models-dir",
        run_dir / "models",
        "--result",
        tmp_path / "again",
    ]
    assert main(["run", "predict_labels", *map(str, args)]) == 0
    held_out_predictions = to_sorted_rows(
        spark.read.parquet(get_published_path(spark, f"{run_dir}/predictions"))
    )
    reloaded_predictions = {
        row[:2]: row[2:]
        for row in to_sorted_rows(spark.read.parquet(f"{tmp_path}/again"))
    }
    assert 50 < len(held_out_predictions) < 110
    assert all(
        row[2:] == pytest.approx(reloaded_predictions[row[:2]], abs=2e-6)
        for row in held_out_predictions
    )


def test_builtin_job_writes_result(spark, data_dirs, tmp_path):
    args = [
        "--data",
        data_dirs["awkward"],
        "--phenotype",
        "marsh Lung ",
        "--result",
        f"{tmp_path}/result",
    ]
    assert main(["run", "one_cohort", *args]) == 0
    assert spark.read.parquet(f"{tmp_path}/result").count() == 4
    assert main(["run", "cohort_sizes", *args]) == 1


def test_fitted_models_can_be_saved_and_used_for_prediction(spark, data_dirs, tmp_path):
    data_args = ["--data", data_dirs["awkward"]]
    models_dir = f"{tmp_path}/models"
    predict_args = [
        "run",
        "predict_labels",
        *data_args,
        "--models-dir",
        models_dir,
        "--result",
        f"{tmp_path}/result",
    ]
    assert main(predict_args) == 1
    assert (
        main(["run", "fit_and_save_models", *data_args, "--output-dir", models_dir])
        == 0
    )
    assert main(predict_args) == 0
    predictions = spark.read.parquet(f"{tmp_path}/result").collect()
    assert {row.phenotype for row in predictions} == {
        "Marsh lung",
        "marsh Lung ",
        "Mood",
    }
    assert sum(row.prediction == row.label for row in predictions) > 0.8 * len(
        predictions
    )


def test_lists_all_jobs_with_descriptions(capsys):
    assert main(["jobs"]) == 0
    listed_jobs = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert listed_jobs.keys() == get_available_jobs().keys()
