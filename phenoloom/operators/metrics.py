"""Binary classification metrics, computed from scores with ``label`` and ``margin`` columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phenoloom.functions.numeric import probability
from phenoloom.operators.joins import lookup_join
from phenoloom.operators.ordering import add_running_totals, top_k
from phenoloom.sources.scratch import materialize

BY_PHENOTYPE = ("phenotype",)
CALIBRATION_BINS = 10
SUMMARY_QUANTILES = 1000

# Margins have six decimal places, so a bucket holds at most 62,500 distinct values regardless of patient count.
_BUCKETS_PER_MARGIN_UNIT = 16


def compute_confusion_matrix(
    scores: DataFrame, group_cols: Sequence[str] = BY_PHENOTYPE
) -> DataFrame:
    """Count ``tp``, ``fp``, ``tn`` and ``fn`` per group, predicting label 1 when the margin is above 0."""
    return scores.groupBy(*group_cols).agg(
        F.expr("count_if(label = 1 AND margin > 0) AS tp"),
        F.expr("count_if(label = 0 AND margin > 0) AS fp"),
        F.expr("count_if(label = 0 AND margin <= 0) AS tn"),
        F.expr("count_if(label = 1 AND margin <= 0) AS fn"),
    )


def _sensitivity() -> Column:
    return F.expr("try_divide(tp, tp + fn)")


def _specificity() -> Column:
    return F.expr("try_divide(tn, tn + fp)")


def compute_hard_auc(
    scores: DataFrame, group_cols: Sequence[str] = BY_PHENOTYPE
) -> DataFrame:
    """Add the ROC AUC of the 0/1 predictions to :func:`compute_confusion_matrix`; null if a class is missing."""
    return compute_confusion_matrix(scores, group_cols).withColumn(
        "auc", (_sensitivity() + _specificity()) / 2
    )


def compute_error_rates(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute each group's patient count, positive count, sensitivity and specificity."""
    return compute_confusion_matrix(scores, group_cols).select(
        *group_cols,
        F.expr("tp + fp + tn + fn AS patients"),
        F.expr("tp + fn AS positives"),
        _sensitivity().alias("sensitivity"),
        _specificity().alias("specificity"),
    )


def compute_margin_histogram(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count ``positives`` and ``negatives`` per group and distinct ``margin``."""
    counts = F.expr("count_if(label = 1) AS positives"), F.expr(
        "count_if(label = 0) AS negatives"
    )
    return scores.groupBy(*group_cols, "margin").agg(*counts)


def _margin_bucket() -> Column:
    return F.rint(F.col("margin") * _BUCKETS_PER_MARGIN_UNIT)


def compute_roc_auc(
    scores: DataFrame, group_cols: Sequence[str] = BY_PHENOTYPE
) -> DataFrame:
    """Compute the exact ROC AUC as the fraction of concordant positive-negative pairs, counting ties as half.

    Pairs are counted within narrow margin buckets and then across buckets, so no single task sorts all of a
    group's scores. ``auc`` is null if a class is missing.
    """
    positives = F.col("positives").cast("double")
    negatives = F.col("negatives")
    sums = [F.sum(name).alias(name) for name in ("positives", "negatives", "wins")]
    negatives_below_in_bucket = (
        F.sum(negatives).over(Window.partitionBy(*group_cols, "band").orderBy("margin"))
        - negatives / 2
    )
    negatives_in_lower_buckets = (
        F.sum(negatives).over(Window.partitionBy(*group_cols).orderBy("band"))
        - negatives
    )
    return (
        compute_margin_histogram(scores, group_cols)
        .withColumn("band", _margin_bucket())
        .withColumn("wins", positives * negatives_below_in_bucket)
        .groupBy(*group_cols, "band")
        .agg(*sums)
        .withColumn("wins", F.col("wins") + positives * negatives_in_lower_buckets)
        .groupBy(*group_cols)
        .agg(*sums)
        .select(
            *group_cols,
            "positives",
            "negatives",
            F.try_divide("wins", positives * negatives).alias("auc"),
        )
    )


def _compute_threshold_counts(scores: DataFrame) -> DataFrame:
    """Return the margin histogram with cumulative positives (``tp``) and negatives (``fp``) at or above each margin."""
    histogram = materialize(compute_margin_histogram(scores, BY_PHENOTYPE))
    measures = {"tp": F.col("positives"), "fp": F.col("negatives")}
    return add_running_totals(
        histogram, BY_PHENOTYPE, -_margin_bucket(), [F.desc("margin")], measures
    )


def compute_threshold_curve(scores: DataFrame) -> DataFrame:
    """Compute each phenotype's ROC and precision-recall curves, using every distinct margin as a threshold."""
    return _compute_threshold_counts(scores).selectExpr(
        "phenotype",
        "CAST(margin AS decimal(20, 6)) AS threshold",
        "tp",
        "fp",
        "try_divide(tp, tp_total) AS sensitivity",
        "try_divide(fp, fp_total) AS false_positive_rate",
        "tp / (tp + fp) AS ppv",
    )


def select_best_cutoffs(curve: DataFrame, min_ppv: float) -> DataFrame:
    """Select each phenotype's :func:`compute_threshold_curve` point with the highest recall at ``ppv >= min_ppv``."""
    candidates = curve.filter(F.col("ppv") >= min_ppv)
    return top_k(candidates, BY_PHENOTYPE, [F.desc("tp"), "fp"], 1).drop("rank")


def compute_auc_with_standard_error(scores: DataFrame) -> DataFrame:
    """Compute each phenotype's ROC AUC and its ``standard_error`` (DeLong, DeLong and Clarke-Pearson, 1988).

    A patient's *placement value* is the fraction of the other class that they are correctly ranked against. The
    AUC is either class's mean placement value, and its variance is the sum of the variances of those two means.
    """
    placements = _compute_threshold_counts(scores).withColumns(
        {
            "of_positive": F.expr("1 - try_divide(fp - negatives / 2, fp_total)"),
            "of_negative": F.expr("try_divide(tp - positives / 2, tp_total)"),
        }
    )

    def variance_of_mean(placement_col: str, count_col: str) -> Column:
        size = F.sum(count_col)
        total = F.expr(f"sum({count_col} * {placement_col})")
        sum_of_squares = F.expr(
            f"sum({count_col} * {placement_col} * {placement_col})"
        ) - F.try_divide(total * total, size)
        return F.try_divide(F.try_divide(F.abs(sum_of_squares), size - 1), size)

    variance = variance_of_mean("of_positive", "positives") + variance_of_mean(
        "of_negative", "negatives"
    )
    return placements.groupBy("phenotype").agg(
        F.expr("try_divide(sum(positives * of_positive), sum(positives)) AS auc"),
        F.sqrt(variance).alias("standard_error"),
    )


def compute_calibration(scores: DataFrame) -> DataFrame:
    """Compare predicted and observed positive rates in equal-width probability bins."""
    predicted_prob = probability("margin")
    bin_index = F.least(
        F.floor(predicted_prob * CALIBRATION_BINS), F.lit(CALIBRATION_BINS - 1)
    ).cast("int")
    return (
        scores.groupBy("phenotype", bin_index.alias("bin"))
        .agg(
            F.count("*").alias("patients"),
            F.sum("label").alias("positives"),
            F.avg(predicted_prob).alias("mean_probability"),
        )
        .withColumn("positive_rate", F.try_divide("positives", "patients"))
    )


def estimate_corrected_prevalence(scores: DataFrame) -> DataFrame:
    """Estimate prevalence, correcting for cases without an anchor (Elkan and Noto, KDD 2008).

    The positives' mean probability estimates the ``anchor_rate``: the fraction of true cases with an anchor.
    Each unlabeled patient is then weighted by their probability divided by that rate, capped at 1.
    """
    predictions = materialize(
        scores.select("phenotype", "label", probability("margin").alias("chance"))
    )
    anchor_rates = (
        predictions.filter("label = 1")
        .groupBy("phenotype")
        .agg(F.avg("chance").alias("anchor_rate"))
    )
    case_weight = F.when(F.col("label") == 1, 1.0).otherwise(
        F.expr("least(1, try_divide(chance, anchor_rate))")
    )
    estimated_cases = F.when(F.col("anchor_rate") > 0, F.sum(case_weight))
    return (
        lookup_join(predictions, materialize(anchor_rates), "phenotype")
        .groupBy("phenotype", "anchor_rate")
        .agg(
            F.sum("label").alias("positives"),
            estimated_cases.alias("estimated_cases"),
            (estimated_cases / F.count("*")).alias("prevalence"),
        )
        .select(
            "phenotype", "positives", "anchor_rate", "estimated_cases", "prevalence"
        )
    )


def summarize_scores(scores: DataFrame) -> DataFrame:
    """Compute the number of ``patients`` and evenly spaced margin ``quantiles`` per phenotype and label.

    The quantiles approximate each class's distribution to within ``1 / SUMMARY_QUANTILES``, regardless of its shape.
    """
    levels = ", ".join(
        f"{(step + 0.5) / SUMMARY_QUANTILES}D" for step in range(SUMMARY_QUANTILES)
    )
    quantiles = F.percentile_approx(
        "margin", F.expr(f"array({levels})"), 2 * SUMMARY_QUANTILES
    )
    return scores.groupBy("phenotype", "label").agg(
        F.count("*").alias("patients"), quantiles.alias("quantiles")
    )


def estimate_auc_from_summary(summary: DataFrame) -> DataFrame:
    """Estimate the ROC AUC from the output of :func:`summarize_scores`, to within ``2 / SUMMARY_QUANTILES``."""
    aucs = compute_roc_auc(summary.withColumn("margin", F.explode("quantiles"))).select(
        "phenotype", "auc"
    )
    class_counts = summary.groupBy("phenotype").agg(
        F.expr("sum(patients * label) AS positives"),
        F.expr("sum(patients * (1 - label)) AS negatives"),
    )
    return class_counts.join(aucs, "phenotype")
