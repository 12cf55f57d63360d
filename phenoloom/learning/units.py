"""Rescale features with very large values to avoid floating-point overflow during fitting.

Fitting scales each feature by its standard deviation, so the result does not depend on the feature's unit.
However, computing the standard deviation requires squared values, which overflow long before the values do.
"""

from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phenoloom.operators.joins import lookup_join
from phenoloom.sources.scratch import materialize

_MAX_SAFE_MAGNITUDE = 1e100


class FeatureScales(NamedTuple):
    """A ``table`` of ``(feature, unit)`` scale factors for features that need rescaling, or ``None`` if none do."""

    table: DataFrame | None

    @classmethod
    def of(cls, features: DataFrame, max_abs_value: float | None) -> Self:
        """Compute the scale factors for a feature table, given its maximum absolute value."""
        if (max_abs_value or 0) <= _MAX_SAFE_MAGNITUDE:
            return cls(None)
        large_values = features.filter(F.abs("value") > _MAX_SAFE_MAGNITUDE)
        return cls(
            materialize(
                large_values.groupBy("feature").agg(F.max(F.abs("value")).alias("unit"))
            )
        )

    def divide(self, df: DataFrame, column: str) -> DataFrame:
        """Divide a column by the scale factor of each row's ``feature``."""
        return self._apply(df, column, "/")

    def multiply(self, df: DataFrame, column: str) -> DataFrame:
        """Multiply a column by the scale factor of each row's ``feature``."""
        return self._apply(df, column, "*")

    def _apply(self, df: DataFrame, column: str, operator: str) -> DataFrame:
        if self.table is None:
            return df
        joined = lookup_join(df, self.table, "feature", "left")
        return joined.withColumn(
            column, F.expr(f"{column} {operator} coalesce(unit, 1D)")
        ).drop("unit")
