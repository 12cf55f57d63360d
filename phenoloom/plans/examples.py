"""Jobs that prepare training examples from features: anchor removal, indexing, labelling and splitting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phenoloom.functions.sampling import DEFAULT_SPLIT
from phenoloom.operators import vectors
from phenoloom.operators.cohorts import join_anchors, remove_anchor_features
from phenoloom.operators.dictionary import collect_phenotype_names
from phenoloom.operators.features import (
    compute_feature_support,
    count_patients,
    get_population,
)
from phenoloom.operators.splitting import assign_splits
from phenoloom.plans.inputs import DEFAULT_PHENOTYPE, Inputs
from phenoloom.sources.scratch import materialize, new_scratch_folder
from phenoloom.sources.training_sets import TrainingSetStore


def censored_features(
    spark: SparkSession, data_dir: str, phenotype: str = DEFAULT_PHENOTYPE
) -> DataFrame:
    """Return the input features for one phenotype's model, excluding its own anchors."""
    inputs = Inputs(spark, data_dir)
    return remove_anchor_features(inputs.features, inputs.anchors_of(phenotype))


def censored_vocabulary(
    spark: SparkSession, data_dir: str, phenotype: str = DEFAULT_PHENOTYPE
) -> DataFrame:
    """Return the distinct feature names and their patient counts, excluding the phenotype's anchors."""
    return compute_feature_support(censored_features(spark, data_dir, phenotype))


def feature_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a contiguous, deterministic feature index for each trainable phenotype, excluding its anchors."""
    inputs = Inputs(spark, data_dir)
    return vectors.build_phenotype_indexes(
        vectors.build_vocabulary(inputs.features), inputs.dictionary
    )


def indexed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature matrix, including anchors, in coordinate (COO) format with indices instead of names."""
    features = materialize(Inputs(spark, data_dir).features)
    return vectors.indexed(features, vectors.build_vocabulary(features)).select(
        "patient_id", "idx", "value"
    )


def patient_feature_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's ascending feature indices and their values, including anchors, grouped into blocks."""
    features = materialize(Inputs(spark, data_dir).features)
    return vectors.build_entry_blocks(
        features, vectors.build_vocabulary(features)
    ).select(
        "patient_id",
        "block",
        F.col("entries.idx").alias("indices"),
        F.col("entries.value").alias("feature_values"),
    )


def training_set(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    phenotype: str = DEFAULT_PHENOTYPE,
) -> DataFrame:
    """Write one phenotype's labelled sparse vectors and its index, and return the vectors as plain arrays."""
    inputs = Inputs(spark, data_dir)
    anchors = inputs.anchors_of(phenotype)
    features = materialize(inputs.features)
    vocabulary = vectors.build_vocabulary(features)
    examples = vectors.build_single_phenotype_vectors(features, vocabulary, anchors)
    saved_examples = _write_training_sets(examples, vocabulary, anchors, output_dir)
    return saved_examples.select(
        "patient_id",
        "label",
        F.col("features.size").alias("vector_size"),
        "features.indices",
        F.col("features.values").alias("feature_values"),
    )


def training_sets_all_phenotypes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every trainable phenotype's vectors and index, and return each set's size and class balance."""
    inputs = Inputs(spark, data_dir)
    features = materialize(inputs.features)
    vocabulary = vectors.build_vocabulary(features)
    examples = vectors.build_labelled_vectors(features, vocabulary, inputs.dictionary)
    saved_examples = _write_training_sets(
        examples, vocabulary, inputs.dictionary, output_dir
    )
    trainable = join_anchors(vocabulary.table, inputs.dictionary)
    return vectors.summarize_training_sets(
        saved_examples, trainable, count_patients(features)
    )


def _write_training_sets(
    examples: DataFrame,
    vocabulary: vectors.Vocabulary,
    dictionary: DataFrame,
    output_dir: str | None,
) -> DataFrame:
    spark = examples.sparkSession
    store = TrainingSetStore(spark, output_dir or new_scratch_folder(spark))
    return store.write(
        examples,
        vectors.build_phenotype_indexes(vocabulary, dictionary),
        collect_phenotype_names(dictionary),
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split patients 90/10 into train and test sets, assigning training folds and row IDs within each split."""
    return assign_splits(
        materialize(get_population(Inputs(spark, data_dir).clinical)), DEFAULT_SPLIT
    )


def example_row_ids(
    spark: SparkSession, data_dir: str, phenotype: str = DEFAULT_PHENOTYPE
) -> DataFrame:
    """Apply the same split as :func:`train_test_split` to one phenotype's examples, with contiguous row IDs."""
    examples = (
        censored_features(spark, data_dir, phenotype).select("patient_id").distinct()
    )
    return assign_splits(materialize(examples), DEFAULT_SPLIT)
