"""Training examples for all phenotypes, prepared once and shared by every fit."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phenoloom.functions.numeric import round_margin, indicator
from phenoloom.functions.sampling import Split
from phenoloom.functions.sparse import sparse_vector, with_vector_type
from phenoloom.learning.sizing import (
    MAX_DENSE_WEIGHTS,
    num_assembly_partitions,
    needs_model_batching,
)
from phenoloom.learning.specs import FitSpec
from phenoloom.learning.units import FeatureScales
from phenoloom.operators.cohorts import anchor_counts, join_anchors, with_phenotypes
from phenoloom.operators.dictionary import group_phenotypes_by_anchor
from phenoloom.operators.joins import lookup_join
from phenoloom.operators.scoring import ModelMetadata, ModelSet, score
from phenoloom.operators.vectors import (
    Vocabulary,
    build_vocabulary,
    indexed,
    collect_sorted_entries,
)
from phenoloom.sources.feature_store import FeatureStore
from phenoloom.sources.scratch import materialize, materialize_with_aggregates


class ClassCounts(NamedTuple):
    """A phenotype's positive patient count and example counts by label. Patients with only anchors are not examples."""

    positives: int
    positive_examples: int
    negative_examples: int


@dataclass(frozen=True)
class TrainingData:
    """Materialized features, their vocabulary, and the patient records used to derive each phenotype's examples.

    The dictionary defines the anchors masked from each phenotype's models. Each row of ``records`` lists the
    phenotypes the patient is ``anchored_for`` and ``positive_for``, and those for which masking leaves no features
    (``emptied_by``). If the vocabulary is small enough, the row also includes the patient's ``features`` vector.
    Anchored patients then have one extra row per phenotype (``censored_for``) with its anchors removed, while
    other patients have a single row shared by all phenotypes. Panels (batches of models) mask anchors themselves,
    so data large enough to require batched fitting (``in_panels_only``) has no censored rows.
    """

    features: DataFrame
    entries: int
    vocabulary: Vocabulary
    dictionary: DataFrame
    records: DataFrame
    units: FeatureScales
    in_panels_only: bool = False

    @classmethod
    def prepare(
        cls,
        features: DataFrame,
        dictionary: DataFrame,
        max_dense_weights: int = MAX_DENSE_WEIGHTS,
    ) -> Self:
        """Build training data from one row per patient and feature. Anchored patients are labelled positive."""
        materialized_df, stats = materialize_with_aggregates(
            features, entries=F.count("*"), largest=F.max(F.abs("value"))
        )
        return cls._of_stored(
            materialized_df, materialized_df, dictionary, max_dense_weights, **stats
        )

    @classmethod
    def from_store(
        cls,
        store: FeatureStore,
        dictionary: DataFrame,
        max_dense_weights: int = MAX_DENSE_WEIGHTS,
    ) -> Self:
        """Build training data from a feature store, avoiding a copy and a deduplication shuffle."""
        rows = store.rows()
        num_entries, max_abs_value = rows.agg(
            F.count("*"), F.max(F.abs("value"))
        ).first()
        return cls._of_stored(
            store.read(),
            rows,
            dictionary,
            max_dense_weights,
            num_entries,
            max_abs_value,
        )

    @classmethod
    def _of_stored(
        cls,
        features: DataFrame,
        rows: DataFrame,
        dictionary: DataFrame,
        max_dense_weights: int,
        entries: int,
        largest: float | None,
    ) -> Self:
        """Build from stored ``rows``, which may have duplicate patient-feature pairs; ``features`` keeps the max."""
        vocabulary = build_vocabulary(rows)
        scales = FeatureScales.of(rows, largest)
        in_panels_only = False
        if vocabulary.size <= max_dense_weights:
            num_phenotypes = (
                join_anchors(vocabulary.table, dictionary)
                .select("phenotype")
                .distinct()
                .count()
            )
            in_panels_only = needs_model_batching(
                num_phenotypes, entries, vocabulary.size
            )
            joined_df = lookup_join(
                scales.divide(rows, "value"),
                group_phenotypes_by_anchor(dictionary),
                "feature",
                "left",
            )
            partitioned_df = _by_patient(indexed(joined_df, vocabulary), entries)
            records = _records_with_vectors(
                partitioned_df, vocabulary.size, censored_copies=not in_panels_only
            )
        else:
            features = features if features is rows else materialize(features)
            records = _records_without_vectors(features, dictionary)
        labelled_df = records.withColumn("positive_for", F.col("anchored_for"))
        return cls(
            features,
            entries,
            vocabulary,
            dictionary,
            _store(labelled_df),
            scales,
            in_panels_only,
        )

    def relabelled(self, positives_df: DataFrame) -> Self:
        """Return a copy that uses the given ``(phenotype, patient_id)`` pairs as the positives."""
        labelled_df = with_phenotypes(self.records.drop("positive_for"), positives_df)
        records = _by_patient(
            labelled_df.withColumnRenamed("phenotypes", "positive_for"), self.entries
        )
        return replace(self, records=_store(records))

    @property
    def spark(self) -> SparkSession:
        """The SparkSession of the underlying DataFrames."""
        return self.features.sparkSession

    @property
    def has_vectors(self) -> bool:
        """Whether the records include assembled feature vectors."""
        return "features" in self.records.columns

    @property
    def patients(self) -> DataFrame:
        """One ``(patient_id, positive_for, emptied_by)`` row per patient."""
        return self.records.filter("censored_for IS NULL").select(
            "patient_id", "positive_for", "emptied_by"
        )

    @cached_property
    def counts(self) -> dict[str, ClassCounts]:
        """Class counts for every phenotype in the dictionary."""
        name = F.col("phenotype")
        is_positive = _label(name) == 1
        # Explode only positive or excluded patients by phenotype; derive the negative count by subtraction.
        positive_or_excluded = F.expr(
            "array_union(ifnull(positive_for, array()), ifnull(emptied_by, array()))"
        )
        total = self.patients.agg(F.count("*")).scalar()
        counts_df = (
            self.patients.withColumn("phenotype", F.explode(positive_or_excluded))
            .unionByName(self.dictionary.select("phenotype"), allowMissingColumns=True)
            .groupBy("phenotype")
            .agg(
                F.count_if(is_positive),
                F.count_if(is_positive & _is_example(name)),
                total - F.count("patient_id"),
            )
        )
        return {
            phenotype: ClassCounts(*sizes) for phenotype, *sizes in counts_df.collect()
        }

    def trainable(self, each_class: int = 0) -> list[str]:
        """Return the phenotypes with at least one positive patient and at least ``each_class`` examples per class."""
        return sorted(
            name
            for name, counts in self.counts.items()
            if counts.positives
            and min(counts.positive_examples, counts.negative_examples) >= each_class
        )

    def anchors_of(self, phenotype: str) -> DataFrame:
        """Filter the anchor dictionary to one phenotype."""
        return self.dictionary.filter(F.col("phenotype") == phenotype)

    def labels(self, phenotypes: list[str]) -> DataFrame:
        """Return ``(phenotype, patient_id, label)`` for every example of the given phenotypes."""
        df = self.patients.withColumn(
            "phenotype", F.explode(F.lit(phenotypes).cast("array<string>"))
        )
        name = F.col("phenotype")
        return df.filter(_is_example(name)).select(
            "phenotype", "patient_id", _label(name).alias("label")
        )

    def training_rows(self, fit: FitSpec) -> DataFrame:
        """Return a fit's ``(patient_id, label, row_weight)`` rows, plus censored ``features`` if materialized."""
        name = F.lit(fit.phenotype)
        df = self.records.filter(_is_example(name)).withColumn("label", _label(name))
        if self.has_vectors and not self.in_panels_only:
            matches_phenotype = F.col("censored_for").eqNullSafe(
                F.when(F.array_contains("anchored_for", name), name)
            )
            df = df.filter(matches_phenotype).select("patient_id", "label", "features")
        else:
            df = df.select("patient_id", "label")
        train_df = df if fit.trains_on is None else df.filter(fit.trains_on)
        return train_df.withColumn(
            "row_weight", F.lit(1.0) if fit.row_weight is None else fit.row_weight
        )

    def panel_rows(self, fits: Sequence[FitSpec]) -> DataFrame:
        """Return each patient's uncensored ``indices`` and ``values``, and a signed row weight per fit (``stakes``).

        The weight is negated for label 0, and is 0 if the patient is not in the fit's training set.
        """
        df = self.records.filter("censored_for IS NULL")
        for name in dict.fromkeys(fit.phenotype for fit in fits):
            weight_cols = [
                _signed_row_weight(fit).alias(f"stake{i}")
                for i, fit in enumerate(fits)
                if fit.phenotype == name
            ]
            df = df.withColumn("label", _label(F.lit(name))).select("*", *weight_cols)
        vector = F.unwrap_udt("features")
        weights = F.array(*(f"stake{i}" for i in range(len(fits))))
        return df.select(
            vector["indices"].alias("indices"),
            vector["values"].alias("values"),
            weights.alias("stakes"),
        )

    def hidden_positions(self) -> dict[str, list[int]]:
        """Collect the ``idx`` of each phenotype's anchors in the vocabulary. The dictionary size bounds the result."""
        anchors_df = join_anchors(self.vocabulary.table, self.dictionary)
        return dict(
            anchors_df.groupBy("phenotype").agg(F.collect_list("idx")).collect()
        )

    def coordinates(self, features: DataFrame) -> DataFrame:
        """Convert the given features to ``(patient_id, idx, value)`` rows, scaled for training."""
        return indexed(self.units.divide(features, "value"), self.vocabulary)

    def scores(
        self,
        model_set: ModelSet,
        id_filter: Column | None = None,
        by_fold: Split | None = None,
    ) -> DataFrame:
        """Return the ``margin`` and ``label`` for each model's examples; ``id_filter`` selects patients by id.

        With ``by_fold``, models come in consecutive groups of one per fold, and each scores only its own ``fold``.
        """
        folds = by_fold.folds if by_fold else 1
        records = self.records.filter("censored_for IS NULL").withColumn(
            "fold", by_fold.fold() if by_fold else F.lit(0)
        )
        records = records if id_filter is None else records.filter(id_filter)
        # Score each group of fold models as one model by treating every (feature, fold) pair as a distinct feature.
        features = self._entries_of(records).selectExpr(
            "patient_id", f"idx * {folds}L + fold AS feature", "value"
        )
        weights = self.units.multiply(model_set.weights, "weight").selectExpr(
            f"model div {folds} AS model",
            "phenotype",
            f"idx * {folds}L + model % {folds} AS feature",
            "weight",
        )
        merged_models = ModelSet(
            [ModelMetadata(model.phenotype) for model in model_set.models[::folds]],
            weights,
            weights.limit(0),
        )
        intercepts = F.lit([model.intercept for model in model_set.models]).cast(
            "array<double>"
        )
        name = F.col("phenotype")
        model = F.col("model") * folds + F.col("fold")
        # Force a sort-merge join: without vectors the records look broadcastable, which would collect every patient.
        return (
            score(features, merged_models)
            .join(records.drop("features").hint("merge"), "patient_id")
            .filter(_is_example(name))
            .select(
                "patient_id",
                model.alias("model"),
                "phenotype",
                "fold",
                round_margin(F.col("margin") + F.get(intercepts, model)).alias(
                    "margin"
                ),
                (indicator(F.array_contains("anchored_for", name)) == 1).alias(
                    "anchored"
                ),
                _label(name).alias("label"),
            )
        )

    def _entries_of(self, records: DataFrame) -> DataFrame:
        """Return ``(patient_id, fold, idx, value)`` for each feature of the given uncensored records."""
        if not self.has_vectors:
            return lookup_join(
                self.coordinates(self.features),
                records.select("patient_id", "fold"),
                "patient_id",
            )
        vector = F.unwrap_udt("features")
        entries = F.inline(F.arrays_zip(vector["indices"], vector["values"])).alias(
            "idx", "value"
        )
        return records.select("patient_id", "fold", entries)


def _label(phenotype: Column) -> Column:
    return indicator(F.array_contains("positive_for", phenotype))


def _is_example(phenotype: Column) -> Column:
    return indicator(F.array_contains("emptied_by", phenotype)) == 0


def _signed_row_weight(fit: FitSpec) -> Column:
    is_example = _is_example(F.lit(fit.phenotype))
    signed_weight = (2.0 * F.col("label") - 1) * (
        1.0 if fit.row_weight is None else fit.row_weight
    )
    return F.when(
        is_example if fit.trains_on is None else fit.trains_on & is_example,
        signed_weight,
    ).otherwise(0.0)


def _records_with_vectors(
    entries: DataFrame, size: int, censored_copies: bool
) -> DataFrame:
    """Assemble ``(patient_id, idx, value, anchor_of)`` rows into patient vectors, keeping the max value per index."""

    def anchor_indices_sql(phenotype: str) -> str:
        return f"filter(hits, hit -> array_contains(hit.anchor_of, {phenotype})).idx"

    hits = F.collect_set(
        F.when(
            F.isnotnull("anchor_of"),
            F.struct(F.col("idx").cast("int").alias("idx"), "anchor_of"),
        )
    )
    censor_sql = "IF(size(hidden) = 0, entries, filter(entries, entry -> NOT array_contains(hidden, entry.idx)))"
    vector = sparse_vector(F.lit(size), F.col("visible.idx"), F.col("visible.value"))
    dedup_sql = (
        "filter(listed, (entry, at) -> NOT entry.idx <=> get(listed, at + 1).idx)"
    )
    records = (
        entries.groupBy("patient_id")
        .agg(collect_sorted_entries().alias("listed"), hits.alias("hits"))
        .selectExpr(
            "patient_id",
            "hits",
            f"IF(size(array_distinct(listed.idx)) = size(listed), listed, {dedup_sql}) AS entries",
            "array_sort(array_distinct(flatten(hits.anchor_of))) AS anchored_for",
        )
        .withColumn(
            "emptied_by",
            F.expr(
                f"filter(anchored_for, name -> size({anchor_indices_sql('name')}) = size(entries))"
            ),
        )
    )
    if censored_copies:
        # The row with a null phenotype is the uncensored one.
        records = (
            records.withColumn(
                "censored_for",
                F.explode(F.expr("array_append(anchored_for, string(NULL))")),
            )
            .withColumn("hidden", F.expr(anchor_indices_sql("censored_for")))
            .withColumn("visible", F.expr(censor_sql))
        )
    else:
        records = records.withColumns(
            {"censored_for": F.expr("string(NULL)"), "visible": F.col("entries")}
        )
    return records.select(
        "patient_id",
        "anchored_for",
        "emptied_by",
        "censored_for",
        vector.alias("features"),
    )


def _records_without_vectors(features: DataFrame, dictionary: DataFrame) -> DataFrame:
    feature_counts_df = features.groupBy("patient_id").agg(
        F.count("*").alias("entries")
    )
    return feature_counts_df.join(
        anchor_counts(features, dictionary), "patient_id", "left"
    ).selectExpr(
        "patient_id",
        "map_keys(anchors) AS anchored_for",
        "map_keys(map_filter(anchors, (name, held) -> held = entries)) AS emptied_by",
        "string(NULL) AS censored_for",
    )


def _by_patient(rows: DataFrame, entries: int) -> DataFrame:
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(num_assembly_partitions(entries, parallelism), "patient_id")


def _store(records: DataFrame) -> DataFrame:
    """Materialize records in a deterministic order so that fits do not depend on the input layout."""
    sorted_df = records.sortWithinPartitions("patient_id", "censored_for")
    return materialize(sorted_df, with_vector_type(sorted_df.schema))
