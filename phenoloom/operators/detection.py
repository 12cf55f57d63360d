"""Backtest when models would first have flagged each patient if scored after every charted code or drug."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from phenoloom.functions.numeric import round_margin
from phenoloom.operators.features import AGE, SEX
from phenoloom.operators.joins import lookup_join, materialize_for_size_estimate
from phenoloom.operators.scoring import ModelSet
from phenoloom.sources.scratch import materialize


def compute_detection_times(
    events: DataFrame, demographics: DataFrame, model_set: ModelSet
) -> DataFrame:
    """Return ``(phenotype, patient_id, flagged_at, onset, lead_hours)`` for patients with either timestamp.

    ``flagged_at`` is when the margin first exceeds 0, and ``onset`` is when the first anchor was charted. The margin
    uses the terms charted so far and the patient's final age and sex. Rows without a timestamp are ignored.

    The margin changes only at the first occurrence of a term in the model's vocabulary. Events are reduced to
    those first occurrences before sorting, so the work per patient is bounded by the size of the models.
    """
    timestamped_events = events.filter("charttime IS NOT NULL").select(
        "patient_id", "feature", "charttime"
    )
    vocabulary = model_set.known_features().withColumn("term", F.col("feature"))
    first_occurrences = materialize(
        lookup_join(timestamped_events, vocabulary, "feature", "left")
        .groupBy("patient_id", F.col("term").alias("feature"))
        .agg(F.min("charttime").alias("moment"))
    )
    # The intercept is the weight of the constant feature 'One', capitalized to avoid colliding with a term.
    static_features = (
        first_occurrences.groupBy("patient_id")
        .agg(F.min("moment").alias("moment"))
        .join(demographics, "patient_id", "left")
        .selectExpr(
            "patient_id",
            "moment",
            f"stack(3, '{AGE}', age, '{SEX}', sex, 'One', 1) AS (feature, value)",
        )
    )
    feature_events = first_occurrences.selectExpr(
        "*", "1 AS value", "true AS is_term"
    ).unionByName(static_features, allowMissingColumns=True)

    cumulative_window = Window.partitionBy("phenotype", "patient_id").orderBy("moment")
    lead_seconds = (
        (F.col("onset") - F.col("flagged_at")).cast("decimal(20, 6)").cast("double")
    )
    return (
        lookup_join(feature_events, _build_feature_effects(model_set), "feature")
        .withColumn(
            "margin",
            round_margin(
                F.sum(F.col("weight") * F.col("value")).over(cumulative_window)
            ),
        )
        .groupBy("phenotype", "patient_id")
        .agg(
            F.expr("min(moment) FILTER (WHERE margin > 0) AS flagged_at"),
            F.expr("min(moment) FILTER (WHERE is_anchor AND is_term) AS onset"),
        )
        .dropna(how="all", subset=["flagged_at", "onset"])
        .withColumn("lead_hours", lead_seconds / 3600)
    )


def _build_feature_effects(model_set: ModelSet) -> DataFrame:
    """Build a lookup table of ``(phenotype, feature)`` rows, each with a ``weight`` or an ``is_anchor`` flag."""
    has_model = F.col("phenotype").isin([model.phenotype for model in model_set.models])
    intercepts = (
        model_set.heads()
        .filter("intercept != 0")
        .selectExpr("phenotype", "'One'", "intercept")
    )
    weights = (
        model_set.visible_weights()
        .select("phenotype", "feature", "weight")
        .union(intercepts)
    )
    anchors = model_set.hidden.filter(has_model).withColumn("is_anchor", F.lit(True))
    return materialize_for_size_estimate(
        weights.unionByName(anchors, allowMissingColumns=True)
    )
