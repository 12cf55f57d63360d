"""Tests for file I/O and recovery from interrupted writes. All malformed files are synthetic."""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from phenoloom.operators.features import build_feature_table
from phenoloom.plans import anchors, cohorts, features, ingest, scoring
from phenoloom.sources import csv_files, extracts, scratch
from phenoloom.sources.cohort_store import CohortStore
from phenoloom.sources.dictionary import read_dictionary
from phenoloom.sources.feature_store import FeatureStore
from phenoloom.sources.feature_text import write_feature_text
from phenoloom.sources.files import exists, to_folder_name
from phenoloom.sources.versions import (
    KeyedTable,
    VersionedFolder,
    latest,
    publish,
    get_published_path,
)
from tests.awkward_data import EXTRACT_FILES
from tests.support import read_report_lines, to_sorted_rows, read_output_lines

FEATURES_SCHEMA = "patient_id string, feature string, value double"
EXTRACTS_SCHEMA = "file_path string, file_text string"
MALFORMED_LINES = ['p1,2" tape', 'p2,"never closed', "p3", "p4,saline, flush"]


def simulate_interrupted_write(folder: Path) -> None:
    """Delete the latest version's _SUCCESS marker, leaving its data files in place."""
    max(folder.glob("*/_SUCCESS")).unlink()


class TestCsv:
    @pytest.fixture(params=["whole", "split"])
    def reader(self, spark, request):
        """Return a session that reads a file as either one partition or several."""
        session = spark.newSession()
        session.conf.set(
            "spark.sql.files.maxPartitionBytes",
            "1m" if request.param == "whole" else "40",
        )
        return session

    @pytest.mark.parametrize("with_line_breaks", [False, True])
    def test_round_trip_preserves_special_characters(
        self, reader, table, tmp_path, with_line_breaks
    ):
        texts = [
            "007",
            " padded ",
            "a,b",
            '2"',
            '"',
            "\\",
            '\\"',
            "",
            "#",
            "null",
            "µ\U0001f48a",
            "\t",
            "a",
        ]
        texts += ["a\nb", "\r", "\r\n", '"\n"'] if with_line_breaks else []
        rows = [(text, other) for text in texts for other in (text, "b")]
        options = csv_files.write_csv(
            table("a string, b string", rows), str(tmp_path / "x.csv")
        )
        assert options.multiline == with_line_breaks
        assert to_sorted_rows(
            csv_files.read_csv(reader, str(tmp_path / "x.csv"), options=options)
        ) == sorted(rows)

    @pytest.mark.parametrize("multiline", [False, True])
    def test_accepts_mixed_line_endings_and_skips_blank_lines(
        self, reader, tmp_path, multiline
    ):
        (tmp_path / "x.csv").write_bytes(
            '\ufeff"id",drug\r\np1,aspirin\np2,b\r\n   \n\n#3,c\rp4,\r\n'.encode()
        )
        df = csv_files.read_csv(
            reader,
            str(tmp_path / "x.csv"),
            ["id", "drug"],
            csv_files.CsvOptions(multiline),
        )
        assert to_sorted_rows(df) == [
            ("#3", "c"),
            ("p1", "aspirin"),
            ("p2", "b"),
            ("p4", ""),
        ]

    @pytest.mark.parametrize("multiline", [False, True])
    @pytest.mark.parametrize("line", MALFORMED_LINES)
    def test_malformed_record_fails_regardless_of_selected_columns(
        self, spark, tmp_path, line, multiline
    ):
        (tmp_path / "x.csv").write_text(f"id,drug\n{line}\np9,aspirin\n")
        with pytest.raises(Exception, match=f"damaged record in .*x.csv: {line}"):
            csv_files.read_csv(
                spark, str(tmp_path / "x.csv"), ["id"], csv_files.CsvOptions(multiline)
            ).count()

    def test_quarantines_malformed_records_and_keeps_file_splittable(
        self, reader, tmp_path, request
    ):
        (tmp_path / "x.csv").write_text(
            "id,drug\n" + "".join(f"{line}\np9,aspirin\n" for line in MALFORMED_LINES)
        )
        options = csv_files.CsvOptions(quarantine_dir=f"{tmp_path}/held")
        valid_df = csv_files.read_csv(reader, str(tmp_path / "x.csv"), options=options)
        assert to_sorted_rows(valid_df) == [("p9", "aspirin")] * len(MALFORMED_LINES)
        assert (valid_df.select(F.spark_partition_id()).distinct().count() > 1) == (
            "[split]" in request.node.name
        )
        quarantined_df = reader.read.parquet(
            get_published_path(reader, f"{tmp_path}/held/x.csv")
        )
        assert [
            record for (record,) in to_sorted_rows(quarantined_df.select("record"))
        ] == MALFORMED_LINES

    def test_ignores_bom_and_unnamed_or_duplicate_extra_columns(self, spark, tmp_path):
        (tmp_path / "x.csv").write_text("\ufeffdrug,,ward,Ward\naspirin,0,a,b\n")
        assert to_sorted_rows(
            csv_files.read_csv(spark, str(tmp_path / "x.csv"), ["drug"])
        ) == [("aspirin",)]

    @pytest.mark.parametrize("multiline", [False, True])
    def test_rejects_mismatched_headers_within_folder(self, spark, tmp_path, multiline):
        (tmp_path / "1.csv").write_text("a,b\n1,2\n")
        (tmp_path / "2.csv").write_text("b,a\n2,1\n")
        with pytest.raises(Exception, match="header does not conform"):
            csv_files.read_csv(
                spark, str(tmp_path), options=csv_files.CsvOptions(multiline)
            ).collect()

    def test_missing_file_error_includes_file_name(self, spark, tmp_path):
        with pytest.raises(FileNotFoundError, match="patients.csv"):
            csv_files.read_clinical_csv(spark, str(tmp_path))

    def test_missing_column_error_includes_column_name(self, spark, tmp_path):
        (tmp_path / "patients.csv").write_text("subject_id,gender\np1,M\n")
        with pytest.raises(ValueError, match=r"lacks the column\(s\) dob"):
            csv_files.read_clinical_csv(spark, str(tmp_path))

    def test_view_name_is_inferred_from_file_name_unless_overridden(
        self, spark, tmp_path
    ):
        path = tmp_path / "lab-results.csv"
        path.write_text("id,value.raw\n007,\n")
        assert csv_files.register_csv(spark, str(path)) == "results"
        assert csv_files.register_csv(spark, str(path), "my labs") == "my labs"
        assert (
            to_sorted_rows(
                spark.sql("SELECT * FROM results UNION ALL SELECT * FROM `my labs`")
            )
            == [("007", "")] * 2
        )

    def test_load_clinical_tables_registers_sql_views(self, spark, data_dirs):
        ingest.load_clinical_tables(spark, data_dirs["awkward"], view_prefix="csv_")
        assert to_sorted_rows(
            spark.sql("SELECT dob FROM csv_patients WHERE subject_id = 'cash$id'")
        ) == [("",)]


class TestDictionaryFiles:
    PAIRS = [("Lung", ""), ("Lung", "008"), ("Mood, low ", "311")]

    def test_reads_csv(self, spark, tmp_path):
        (tmp_path / "a.csv").write_text(
            'anchor,phenotype\n,Lung\n008,Lung\n008,Lung\n311,"Mood, low "\n'
        )
        assert (
            to_sorted_rows(read_dictionary(spark, str(tmp_path / "a.csv")))
            == self.PAIRS
        )

    def test_reads_json(self, spark, tmp_path):
        (tmp_path / "a.json").write_text(
            json.dumps({"Lung": ["", "008"], "Mood, low ": ["311"]}, indent=2)
        )
        assert (
            to_sorted_rows(read_dictionary(spark, str(tmp_path / "a.json")))
            == self.PAIRS
        )

    def test_custom_dictionary_overrides_default(
        self, spark, table, data_dirs, tmp_path
    ):
        table("phenotype string, anchor string", self.PAIRS).write.parquet(
            str(tmp_path / "mine")
        )
        result_df = anchors.anchor_dictionary_check(
            spark, data_dirs["awkward"], str(tmp_path / "mine")
        )
        assert to_sorted_rows(result_df.select("phenotype", "anchor")) == self.PAIRS


class TestVersions:
    def test_interrupted_publish_preserves_previous_version(
        self, spark, table, tmp_path
    ):
        for value in (1, 2):
            publish(table("n int", [(value,)]), str(tmp_path))
        simulate_interrupted_write(tmp_path)
        assert to_sorted_rows(
            spark.read.parquet(get_published_path(spark, str(tmp_path)))
        ) == [(1,)]

        publish(table("n int", [(3,)]), str(tmp_path))
        assert to_sorted_rows(
            spark.read.parquet(get_published_path(spark, str(tmp_path)))
        ) == [(3,)]
        assert len(VersionedFolder(spark, str(tmp_path)).superseded()) == 2

    def test_upserts_deletes_and_replays_match_reference_dict_across_compactions(
        self, spark, table, tmp_path
    ):
        keyed_table = KeyedTable(
            spark, str(tmp_path), "k int, v int", ["k"], {"v": latest}, compact_after=3
        )
        expected = {}
        for version in range(6):
            changes = [
                (key, version, (key + version) % 3 == 0)
                for key in range(version, version + 3)
            ]
            for _ in range(1 + version % 2):
                keyed_table.upsert(
                    table("k int, v int, deleted boolean", changes), version
                )
            expected |= {
                key: None if deleted else value for key, value, deleted in changes
            }
            assert to_sorted_rows(keyed_table.read()) == [
                item for item in sorted(expected.items()) if item[1] is not None
            ]
            assert len(keyed_table.folder.current()) <= 3

    def test_small_upserts_do_not_rewrite_large_table(self, spark, table, tmp_path):
        keyed_table = KeyedTable(
            spark, str(tmp_path), "k bigint", ["k"], {}, compact_after=3
        )
        keyed_table.replace(spark.range(50_000).toDF("k"))
        for key in range(4):
            keyed_table.upsert(table("k bigint", [(-key,)]))
        assert keyed_table.folder.superseded() == []

    def test_upsert_rejects_stale_version(self, spark, table, tmp_path):
        keyed_table = KeyedTable(spark, str(tmp_path), "k int", ["k"], {})
        keyed_table.upsert(table("k int", [(1,)]), version=5)
        with pytest.raises(ValueError, match="past 0"):
            keyed_table.upsert(table("k int", [(2,)]), version=0)


class TestFeatureStore:
    def test_reuses_complete_store_without_reading_raw_tables(
        self, spark, data_dirs, tmp_path
    ):
        expected = to_sorted_rows(
            features.build_feature_store(spark, data_dirs["awkward"], str(tmp_path))
        )
        assert (
            to_sorted_rows(
                features.build_feature_store(spark, "/no/such/folder", str(tmp_path))
            )
            == expected
        )

    def test_rebuilds_partially_written_store(self, spark, table, tmp_path):
        store = FeatureStore(spark, str(tmp_path))
        store.ensure(lambda: table(FEATURES_SCHEMA, [("p", "partial", 1.0)]))
        simulate_interrupted_write(tmp_path)
        assert store.ensure(lambda: table(FEATURES_SCHEMA, [("p", "whole", 1.0)]))
        assert to_sorted_rows(store.rows()) == [("p", "whole", 1.0)]

    def test_refresh_rebuilds_complete_store(self, spark, table, tmp_path):
        store = FeatureStore(spark, str(tmp_path))
        store.ensure(lambda: table(FEATURES_SCHEMA, [("p", "stale", 1.0)]))
        store.ensure(
            lambda: table(FEATURES_SCHEMA, [("p", "fresh", 1.0)]), refresh=True
        )
        assert to_sorted_rows(store.rows()) == [("p", "fresh", 1.0)]

    def test_merge_is_atomic_and_idempotent(self, spark, table, tmp_path):
        existing_rows = [("p", "Age", 3.0), ("q", "Age", 5.0)]
        updates_df = table(
            FEATURES_SCHEMA, [("p", "Age", 4.0), ("q", "Age", 1.0), ("r", "x", 1.0)]
        )
        store = FeatureStore(spark, str(tmp_path))
        store.replace(table(FEATURES_SCHEMA, existing_rows))
        store.merge(updates_df)
        simulate_interrupted_write(tmp_path)
        assert to_sorted_rows(store.read()) == existing_rows

        assert to_sorted_rows(store.merge(updates_df)) == [
            ("p", "Age", 4.0, 3.0, "updated"),
            ("q", "Age", 5.0, 5.0, "unchanged"),
            ("r", "x", 1.0, None, "inserted"),
        ]
        assert {row.merge_result for row in store.merge(updates_df).collect()} == {
            "unchanged"
        }


class TestTextOutputs:
    def test_single_file_feature_export_replaces_previous_export(
        self, spark, table, tmp_path
    ):
        write_feature_text(
            table(FEATURES_SCHEMA, [("old", "$", 1.0), ("old", "x", 1.0)]),
            str(tmp_path),
        )
        features_df = table(
            FEATURES_SCHEMA,
            [("p", "", 1.0), ("p", "Age", -3.0), ("q", "Sex", 0.0), ("q", "a\nb", 1.0)],
        )
        export = write_feature_text(
            features_df.repartition(4), str(tmp_path), single_file=True
        )

        assert export.lines_path == get_published_path(spark, f"{tmp_path}/lines")
        assert len(list(Path(export.lines_path).glob("part-*"))) == 1
        assert sorted(read_output_lines(export.lines_path)) == [
            "p$$1.0",
            "p$Age$-3.0",
            "q$Sex$0.0",
        ]
        assert to_sorted_rows(export.rejected) == [("q", "a\nb", 1.0)]

    def test_quarantines_lines_without_numeric_value(self, spark, data_dirs, tmp_path):
        parsed_df = features.feature_store_read(
            spark, data_dirs["awkward"], str(tmp_path)
        )
        quarantined_df = spark.read.parquet(get_published_path(spark, str(tmp_path)))
        assert to_sorted_rows(quarantined_df.select("line_id")) == to_sorted_rows(
            parsed_df.filter("value IS NULL").select("line_id")
        )
        assert ("e5$x$NaN",) in to_sorted_rows(quarantined_df.select("line_text"))

    def test_label_export_is_partitioned_by_phenotype(self, spark, data_dirs, tmp_path):
        labels = cohorts.label_export(
            spark, data_dirs["awkward"], str(tmp_path)
        ).collect()
        output_path = get_published_path(spark, str(tmp_path))
        for phenotype in {row.phenotype for row in labels}:
            expected = sorted(
                row.line_text for row in labels if row.phenotype == phenotype
            )
            assert (
                sorted(
                    read_output_lines(f"{output_path}/name={to_folder_name(phenotype)}")
                )
                == expected
            )

    def test_similar_names_map_to_distinct_folders(self):
        assert (
            len(
                {
                    to_folder_name(name).lower()
                    for name in ("A/b", "a/b", "a/b ", "a b", "", "..")
                }
            )
            == 6
        )

    def test_report_is_written_in_rank_order_and_never_overwritten(
        self, spark, data_dirs, tmp_path
    ):
        report = to_sorted_rows(
            scoring.imported_model_report(spark, data_dirs["awkward"], str(tmp_path))
        )
        lines = [line[1:-1].rsplit(",", 1) for line in read_report_lines(tmp_path)]
        assert [(names, float(value)) for names, value in lines] == [
            (f"{phenotype},{feature}", value)
            for phenotype, _, _, feature, value in report
        ]
        with pytest.raises(FileExistsError):
            scoring.imported_model_report(spark, data_dirs["awkward"], str(tmp_path))

    def test_interrupted_report_can_be_retried_and_is_saved_as_table(
        self, spark, data_dirs, tmp_path
    ):
        report = to_sorted_rows(
            scoring.imported_model_report(spark, data_dirs["awkward"], str(tmp_path))
        )
        simulate_interrupted_write(tmp_path / "report" / "lines")
        scoring.imported_model_report(spark, data_dirs["awkward"], str(tmp_path))
        assert len(read_report_lines(tmp_path)) == len(report)
        assert (
            to_sorted_rows(
                spark.read.parquet(
                    get_published_path(spark, f"{tmp_path}/report/table")
                )
            )
            == report
        )

    def test_report_lines_are_read_back(self, spark, data_dirs):
        lines = to_sorted_rows(
            scoring.imported_report_lines(spark, data_dirs["awkward"])
        )
        assert {("(Marsh lung,Nan,5.0)",), ("(Not in the dictionary,Nan,0.0)",)} <= set(
            lines
        )


class TestExtracts:
    FIRST = [
        ("1/diagnostics.csv", "icd9_code,subject_id\n008,p1\nbroken\n"),
        ("1/patients.csv", "subject_id"),
    ]
    SECOND = [("2/diagnostics.csv", "subject_id,icd9_code\np2,\n")]

    def test_loads_each_file_exactly_once_despite_interrupted_write(
        self, spark, table, tmp_path
    ):
        tables = extracts.ExtractTables(spark, str(tmp_path))
        tables.load(table(EXTRACTS_SCHEMA, self.FIRST))
        tables.load(table(EXTRACTS_SCHEMA, self.FIRST + self.SECOND))
        simulate_interrupted_write(tmp_path)
        for _ in range(2):
            tables.load(table(EXTRACTS_SCHEMA, self.FIRST + self.SECOND))

        assert to_sorted_rows(tables.table("diagnostics")) == [
            ("p1", "008", "1/diagnostics.csv", 2),
            ("p2", "", "2/diagnostics.csv", 2),
        ]
        assert to_sorted_rows(tables.quarantine()) == [
            ("1/diagnostics.csv", 3, "diagnostics", "malformed", "broken")
        ]
        assert to_sorted_rows(build_feature_table(tables.clinical())) == [
            ("p1", "008", 1.0),
            ("p2", "", 1.0),
        ]
        assert tables.table("patients").isEmpty()

    def test_line_numbers_are_contiguous_across_blocks(self, table, monkeypatch):
        monkeypatch.setattr(extracts, "LINES_PER_BLOCK", 4)
        text = "subject_id,drug\n" + "".join(
            f"{line_no},x\n" for line_no in range(2, 15)
        )
        parsed_df = extracts.parse_extracts(
            table(EXTRACTS_SCHEMA, [("prescriptions.csv", text)])
        ).filter("status = 'ok'")
        assert to_sorted_rows(parsed_df.select("line_no", "fields")) == [
            (n, [str(n), "x"]) for n in range(2, 15)
        ]

    def test_registers_extract_file_under_inferred_view_name(self, spark, tmp_path):
        (tmp_path / "clinic").mkdir()
        (tmp_path / "clinic" / "late-visits.csv").write_text(
            'Ward,id\n"East, annex",1\nshort\n'
        )
        extracts_df = extracts.read_extract_folder(spark, str(tmp_path))
        assert (
            extracts.register_extract(extracts_df, extracts_df.first().file_path)
            == "visits"
        )
        assert to_sorted_rows(spark.sql("SELECT id, ward FROM visits")) == [
            ("1", "East, annex")
        ]


@pytest.mark.parametrize("path", [path for path, _ in EXTRACT_FILES])
def test_extract_is_queryable_even_if_malformed(spark, table, path):
    view = extracts.register_extract(table(EXTRACTS_SCHEMA, EXTRACT_FILES), path)
    assert spark.table(csv_files.quoted(view)).count() < 4


def test_dictionary_edits_update_stored_cohorts_idempotently(
    spark, data_dirs, tmp_path
):
    changes = to_sorted_rows(
        anchors.dictionary_edit_relabel(spark, data_dirs["awkward"], str(tmp_path))
    )
    stored_rows = set(to_sorted_rows(CohortStore(spark, f"{tmp_path}/cohorts").read()))
    assert {change_type for *_, change_type in changes} == {"entered", "left"}
    assert all(
        ((name, patient) in stored_rows) == (change_type == "entered")
        for name, patient, change_type in changes
    )

    assert anchors.dictionary_edit_relabel(
        spark, data_dirs["awkward"], str(tmp_path)
    ).isEmpty()
    assert (
        set(to_sorted_rows(CohortStore(spark, f"{tmp_path}/cohorts").read()))
        == stored_rows
    )


class TestScratch:
    def test_materializes_to_configured_checkpoint_dir(
        self, spark, tmp_path, monkeypatch
    ):
        monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "phenoloom.test.shared")
        session = spark.newSession()
        session.conf.set("phenoloom.test.shared", str(tmp_path))
        materialized_df, aggregates = scratch.materialize_with_aggregates(
            session.range(5), total=F.sum("id")
        )
        assert aggregates == {"total": 10}
        assert all(str(tmp_path) in path for path in materialized_df.inputFiles())

    def test_iteration_retains_only_latest_state(self, spark):
        state = scratch.IterationState()
        first_df, _ = state.advance(spark.range(3), total=F.sum("id"))
        first_files = first_df.inputFiles()
        second_df, aggregates = state.advance(
            first_df.selectExpr("id + 1 AS id"), total=F.sum("id")
        )
        assert (to_sorted_rows(second_df), aggregates) == (
            [(1,), (2,), (3,)],
            {"total": 6},
        )
        assert not any(exists(spark, path) for path in first_files)

    def test_cluster_requires_shared_checkpoint_dir(self, spark, monkeypatch):
        monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "phenoloom.test.unset")
        monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
        monkeypatch.setattr(spark.sparkContext, "master", "yarn")
        with pytest.raises(RuntimeError, match="every executor"):
            scratch.new_scratch_folder(spark)


def test_self_cleaning_deletes_intermediate_files_and_keeps_result(spark):
    intermediate_files = []

    @scratch.self_cleaning
    def double_ids(df):
        materialized_df = scratch.materialize(df)
        intermediate_files.extend(materialized_df.inputFiles())
        return materialized_df.selectExpr("2 * id AS id")

    assert to_sorted_rows(double_ids(spark.range(2))) == [(0,), (2,)]
    assert intermediate_files and not any(
        exists(spark, path) for path in intermediate_files
    )


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (features.diagnosis_features, "diagnoses"),
        (features.medication_features, "prescriptions"),
    ],
)
def test_job_requires_only_its_source_table(spark, data_dirs, tmp_path, job, name):
    (tmp_path / f"{name}.parquet").symlink_to(f"{data_dirs['awkward']}/{name}.parquet")
    assert to_sorted_rows(job(spark, str(tmp_path))) == to_sorted_rows(
        job(spark, data_dirs["awkward"])
    )
