"""Worked example with six synthetic patients whose features, cohorts and vectors can be verified by hand."""

import pytest
from pyspark.ml.linalg import SparseVector

from phenoloom.operators import vectors
from phenoloom.operators.cohorts import build_cohorts
from phenoloom.operators.dictionary import collect_phenotype_names, select_phenotype
from phenoloom.operators.features import build_feature_table
from phenoloom.sources.csv_files import read_clinical_csv
from phenoloom.sources.scratch import materialize
from phenoloom.sources.training_sets import TrainingSetStore
from tests.support import to_sorted_rows

FILES = {
    "patients.csv": """subject_id,gender,dob
p1,M,2050-01-01 00:00:00
p2,F,2000-01-01 00:00:00
p3,m,2100-06-01 00:00:00
p4,F,2070-03-15 00:00:00
p5,M,not-a-date
""",
    "admissions.csv": """ADMITTIME,WARD,SUBJECT_ID
2101-03-05 10:30:00,a,p1
2112-02-01 08:00:00,b,p1
2009-12-29 00:00:00,c,p2
2100-05-31 23:00:00,d,p3
2120-01-01 00:00:00,e,p5
2120-01-01 00:00:00,f,p9
""",
    "diagnostics.csv": "subject_id,icd9_code\np1,486\np1,486\np1,4280\np2,V5861\np2,008\np3,\np4,486\np5,311\n"
    "p6,25000",
    "prescriptions.csv": 'subject_id,drug\r\np1,Aspirin\r\np1,ASPIRIN\r\np2,"Aspirin "\r\np2,"Saline, Flush"\r\n'
    "p5,FFP\r\n",
}


@pytest.fixture(scope="module")
def features(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("csv")
    for name, text in FILES.items():
        (folder / name).write_bytes(text.encode())
    return materialize(build_feature_table(read_clinical_csv(spark, str(folder))))


@pytest.fixture(scope="module")
def dictionary(table):
    anchors = {
        "Lung": ["486", ""],
        "Mood": ["311"],
        "Thin blood": ["ffp", "v58.61"],
        "Heart": ["428", "250"],
    }
    return table(
        "phenotype string, anchor string",
        [(name, anchor) for name in anchors for anchor in anchors[name]],
    )


def test_builds_expected_features(features):
    expected = {
        "p1": {"486": 1, "4280": 1, "aspirin": 1, "Age": 6, "Sex": 1},
        "p2": {
            "v5861": 1,
            "008": 1,
            "aspirin ": 1,
            "saline, flush": 1,
            "Age": 1,
            "Sex": 0,
        },
        "p3": {"": 1, "Age": 0, "Sex": 0},
        "p4": {"486": 1},
        "p5": {"311": 1, "ffp": 1, "Age": 0, "Sex": 1},
        "p6": {"25000": 1},
    }
    assert to_sorted_rows(features) == sorted(
        (id_, *entry) for id_ in expected for entry in expected[id_].items()
    )


def test_anchors_do_not_match_child_or_undotted_codes(features, dictionary):
    expected = [
        ("Lung", "p1"),
        ("Lung", "p3"),
        ("Lung", "p4"),
        ("Mood", "p5"),
        ("Thin blood", "p5"),
    ]
    assert to_sorted_rows(build_cohorts(features, dictionary)) == expected


@pytest.mark.parametrize("name", ["lung", "Lung ", ""])
def test_select_phenotype_requires_exact_name(dictionary, name):
    with pytest.raises(ValueError, match="unknown phenotype"):
        select_phenotype(dictionary, name)


def test_entry_blocks_do_not_exceed_width(features):
    blocks_df = vectors.build_entry_blocks(
        features, vectors.build_vocabulary(features), width=4
    ).filter("patient_id = 'p1'")
    assert to_sorted_rows(blocks_df.select("block", "entries.idx")) == [
        (1, [4, 5, 6, 7]),
        (2, [8]),
    ]


def test_training_examples_round_trip_as_mllib_vectors(
    spark, features, dictionary, tmp_path
):
    vocabulary = vectors.build_vocabulary(features)
    store = TrainingSetStore(spark, str(tmp_path))
    store.write(
        vectors.build_labelled_vectors(features, vocabulary, dictionary),
        vectors.build_phenotype_indexes(vocabulary, dictionary),
        collect_phenotype_names(dictionary),
    )

    feature_names = [
        "008",
        "25000",
        "311",
        "4280",
        "Age",
        "Sex",
        "aspirin",
        "aspirin ",
        "ffp",
        "saline, flush",
        "v5861",
    ]
    assert to_sorted_rows(store.index("Lung")) == [
        (name, idx) for idx, name in enumerate(feature_names)
    ]
    assert {
        row.patient_id: (row.label, row.features)
        for row in store.examples("Lung").collect()
    } == {
        "p1": (1, SparseVector(11, [3, 4, 5, 6], [1, 6, 1, 1])),
        "p2": (0, SparseVector(11, [0, 4, 5, 7, 9, 10], [1, 1, 0, 1, 1, 1])),
        "p3": (1, SparseVector(11, [4, 5], [0, 0])),
        "p5": (0, SparseVector(11, [2, 4, 5, 8], [1, 0, 1, 1])),
        "p6": (0, SparseVector(11, [1], [1])),
    }
    assert store.examples("Heart").isEmpty()
