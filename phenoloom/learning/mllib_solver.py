"""MLlib solver for vocabularies whose weight vector is small enough to broadcast."""

import math

import numpy as np
import pyarrow as pa
from pyspark.errors import IllegalArgumentException
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phenoloom.learning.specs import SATURATED_MARGIN, Settings, Solution

# Approximate fan-in of the tree aggregation that sums the dense per-partition gradients.
_GRADIENTS_PER_TASK = 32


def solve(rows: DataFrame, settings: Settings, partitions: int) -> Solution:
    """Fit a model to ``(label, row_weight, features)`` rows, coalesced to at most ``partitions`` partitions."""
    estimator = LogisticRegression(
        weightCol="row_weight",
        family="binomial",
        regParam=settings.reg_param,
        fitIntercept=settings.fit_intercept,
        maxIter=settings.max_iter,
        tol=settings.tol,
        aggregationDepth=max(2, math.ceil(math.log(partitions, _GRADIENTS_PER_TASK))),
    )
    try:
        model = estimator.fit(rows.coalesce(partitions))
    except IllegalArgumentException:
        # MLlib rejects empty input. Checking up front would add a Spark job to every fit.
        if not rows.isEmpty():
            raise
        return Solution.constant(rows.sparkSession, intercept=0.0, objective=None)
    intercept = model.intercept
    if math.isinf(intercept):
        intercept = math.copysign(SATURATED_MARGIN, intercept)
    weights = weights_to_dataframe(rows.sparkSession, model.coefficients.toArray())
    return Solution(weights, intercept, model.summary.objectiveHistory[-1])


def weights_to_dataframe(spark: SparkSession, weights: np.ndarray) -> DataFrame:
    """Convert a weight vector to a DataFrame of ``(idx, weight)`` rows."""
    vector_df = spark.createDataFrame(pa.table({"weights": [weights]}))
    return vector_df.select(F.posexplode("weights").alias("idx", "weight"))
