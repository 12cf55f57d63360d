"""Input tables from a data directory, and the derived DataFrames shared by most jobs."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phenoloom.operators.dictionary import select_phenotype
from phenoloom.operators.features import (
    build_demographic_features,
    aggregate_demographics,
    build_feature_table,
    get_patient_terms,
)
from phenoloom.operators.records import to_term_events
from phenoloom.operators.scoring import (
    ModelSet,
    build_scoring_features,
    load_imported_models,
    score_with_labels,
    load_stored_models,
)
from phenoloom.sources.csv_files import open_table
from phenoloom.sources.feature_text import parse_feature_lines
from phenoloom.sources.model_store import ModelStore
from phenoloom.sources.tables import ClinicalTables

# Used by single-phenotype jobs when no phenotype is specified.
DEFAULT_PHENOTYPE = "Marsh lung"


@dataclass(frozen=True)
class Inputs:
    """Loads tables lazily, so a data directory only needs the tables that its jobs read."""

    spark: SparkSession
    data_dir: str
    models_dir: str | None = None

    def table(self, name: str) -> DataFrame:
        """Read a raw table from Parquet or CSV."""
        return open_table(self.spark, self.data_dir, name)

    def anchors_of(self, phenotype: str | None) -> DataFrame:
        """Return one phenotype's anchors, or the full dictionary for ``None``.

        The default phenotype may be missing from the dictionary, in which case it matches no patients.
        Any other unknown name raises ``ValueError``.
        """
        if phenotype == DEFAULT_PHENOTYPE:
            return self.dictionary.filter(F.col("phenotype") == phenotype)
        return select_phenotype(self.dictionary, phenotype)

    @cached_property
    def clinical(self) -> ClinicalTables:
        """The patients, admissions, diagnoses and prescriptions tables."""
        return ClinicalTables(*map(self.table, ClinicalTables._fields))

    @cached_property
    def dictionary(self) -> DataFrame:
        """The anchors of all phenotypes."""
        return self.table("anchors")

    @cached_property
    def events(self) -> DataFrame:
        """All diagnosis code and drug events."""
        return to_term_events(self.table("diagnoses"), self.table("prescriptions"))

    @cached_property
    def terms(self) -> DataFrame:
        """Each patient's distinct codes and drugs."""
        return get_patient_terms(self.events)

    @cached_property
    def people(self) -> DataFrame:
        """The age and sex of each registered patient who has been admitted."""
        return aggregate_demographics(self.table("patients"), self.table("admissions"))

    @cached_property
    def features(self) -> DataFrame:
        """Term, age and sex features, with one row per patient and feature."""
        return build_feature_table(self.clinical)

    @cached_property
    def occurrences(self) -> DataFrame:
        """Features with one row per term event (not deduplicated), so jobs can filter before shuffling."""
        terms_df = self.events.select(
            "patient_id", "feature", F.lit(1.0).alias("value")
        )
        return terms_df.unionByName(build_demographic_features(self.people))

    @cached_property
    def external_lines(self) -> DataFrame:
        """The parsed lines of an external hospital's text feature store."""
        return parse_feature_lines(self.table("feature_lines"))

    @cached_property
    def saved_models(self) -> ModelSet:
        """The models in ``models_dir`` if it is set, otherwise those in the ``imported_weights`` table."""
        if self.models_dir:
            return load_stored_models(
                ModelStore(self.spark, self.models_dir).load_all(), self.dictionary
            )
        return load_imported_models(self.table("imported_weights"), self.dictionary)

    @cached_property
    def scored_features(self) -> DataFrame:
        """The features, reduced to what is needed for scoring with the saved models."""
        return build_scoring_features(self.events, self.people, self.saved_models)

    @cached_property
    def saved_scores(self) -> DataFrame:
        """The margin and anchor label for each patient and saved model."""
        return score_with_labels(self.scored_features, self.saved_models)
