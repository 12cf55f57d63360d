"""Incremental updates of stored features and predictions from delivered files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phenoloom.operators.features import build_feature_table
from phenoloom.operators.joins import lookup_join
from phenoloom.operators.scoring import ModelSet, score_with_labels, with_predictions
from phenoloom.sources.extracts import ExtractTables
from phenoloom.sources.feature_store import FeatureStore
from phenoloom.sources.scratch import materialize, scratch_scope
from phenoloom.sources.tables import ClinicalTables
from phenoloom.sources.versions import (
    KeyedTable,
    VersionedFolder,
    latest,
    publish,
    get_published_path,
)

_KEY_COLUMNS = ["phenotype", "patient_id"]
_OUTCOME_COLUMNS = ["label", "margin", "prediction"]


class RescoringJob:
    """Maintains ``features``, ``predictions``, the loaded ``deliveries`` and the latest ``changes`` under ``path``.

    ``base`` holds the records for the initial build. Only patients that appear in a delivery are rescored.
    Predictions are written last, and their version records how many loads have been processed, so an update is
    idempotent and safe to retry after an interruption. New models or anchors require a new ``path``.
    """

    def __init__(
        self, spark: SparkSession, path: str, base: ClinicalTables, model_set: ModelSet
    ):
        self.features = FeatureStore(spark, f"{path}/features")
        self.predictions = KeyedTable(
            spark,
            f"{path}/predictions",
            "phenotype string, patient_id string, label int, margin double, prediction int",
            keys=_KEY_COLUMNS,
            merge=dict.fromkeys(_OUTCOME_COLUMNS, latest),
        )
        self.deliveries = ExtractTables(spark, f"{path}/deliveries")
        self._changes = VersionedFolder(spark, f"{path}/changes")
        self._spark = spark
        self._base = base
        self._model_set = model_set

    def apply(self, extracts: DataFrame) -> DataFrame:
        """Load new files and return the patients who are new or whose label or prediction changed.

        If there are no new records, return the changes from the previous update.
        """
        self.features.ensure(lambda: build_feature_table(self._base))
        if not self.predictions.exists():
            self.predictions.replace(self._predict(self.features.read()))
        processed_loads = self.predictions.folder.next_number() - 1
        total_loads = self.deliveries.load(extracts)
        with scratch_scope(self._spark):
            pending = self.deliveries.clinical(after_loads=processed_loads)
            affected_patients = materialize(_get_distinct_subjects(pending))
            if not (affected_patients.isEmpty() and self._changes.current()):
                self._update(pending, affected_patients, version=total_loads)
        return self._spark.read.parquet(
            get_published_path(self._spark, self._changes.path)
        )

    def _update(
        self, pending: ClinicalTables, affected_patients: DataFrame, version: int
    ) -> None:
        def filter_affected(df: DataFrame, join_key: str = "patient_id") -> DataFrame:
            return lookup_join(
                df, affected_patients.toDF(join_key), join_key, "left_semi"
            )

        # New patient and admission records must also join against previously loaded ones.
        def read_history(name: str) -> DataFrame:
            df = getattr(self._base, name).unionByName(
                self.deliveries.table(name), allowMissingColumns=True
            )
            return filter_affected(df, "subject_id")

        tables = pending._replace(
            patients=read_history("patients"), admissions=read_history("admissions")
        )
        self.features.upsert(build_feature_table(tables))
        rescored = materialize(self._predict(self.features.read(filter_affected)))
        publish(
            _diff_predictions(self.predictions.read(filter_affected), rescored),
            self._changes.path,
        )
        self.predictions.upsert(rescored, version)

    def _predict(self, features: DataFrame) -> DataFrame:
        return with_predictions(score_with_labels(features, self._model_set)).select(
            *_KEY_COLUMNS, *_OUTCOME_COLUMNS
        )


def _get_distinct_subjects(tables: ClinicalTables) -> DataFrame:
    patients, admissions, diagnoses, prescriptions = (
        table.select("subject_id") for table in tables
    )
    return patients.union(admissions).union(diagnoses).union(prescriptions).distinct()


def _diff_predictions(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    columns = [
        F.col(f"{side}.{name}").alias(f"{side}_{name}")
        for name in _OUTCOME_COLUMNS
        for side in ("old", "new")
    ]
    joined_df = (
        new_df.alias("new")
        .join(old_df.alias("old"), _KEY_COLUMNS, "left")
        .select(*_KEY_COLUMNS, *columns)
    )
    return joined_df.filter(
        "NOT (old_label <=> new_label AND old_prediction <=> new_prediction)"
    )
