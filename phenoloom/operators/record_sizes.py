"""Check whether positives have longer records than negatives, a confounder that a model could learn."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from phenoloom.functions.numeric import indicator
from phenoloom.operators.cohorts import anchor_counts
from phenoloom.operators.dictionary import explode_phenotypes

PERCENTILES = (25, 50, 75, 90, 99)


def compute_size_percentiles(
    terms: DataFrame, dictionary: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute percentiles of the non-anchor term count per patient, by label, for each phenotype with a cohort.

    The percentiles are exact and computed from a histogram, which stays small because ``n`` distinct record sizes
    require about ``n * n / 2`` terms.
    """
    num_anchors = F.col("anchors")[F.col("phenotype")]
    histogram = (
        terms.groupBy("patient_id")
        .agg(F.count("*").alias("terms"))
        .join(anchor_counts(terms, dictionary), "patient_id", "left")
        .groupBy("terms", "anchors")
        .count()
        .select("*", explode_phenotypes(dictionary))
        .groupBy(
            "phenotype",
            indicator(num_anchors > 0).alias("label"),
            (F.col("terms") - F.zeroifnull(num_anchors)).alias("record_size"),
        )
        .agg(F.sum("count").alias("count"))
    )
    group_window = Window.partitionBy("phenotype", "label")
    return (
        histogram.withColumn(
            "has_cohort", F.max("label").over(Window.partitionBy("phenotype")) == 1
        )
        .filter("has_cohort")
        .withColumn("patients", F.sum("count").over(group_window))
        .withColumn(
            "no_larger", F.sum("count").over(group_window.orderBy("record_size"))
        )
        .withColumn("percentile", F.explode(F.lit(list(percentiles))))
        .filter(
            "(no_larger - count) * 100 < percentile * patients AND percentile * patients <= no_larger * 100"
        )
        .select("phenotype", "label", "percentile", "patients", "record_size")
    )
