"""Persisted long-format patient feature table, built once and reused by later runs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phenoloom.sources.versions import KeyedTable


class FeatureStore(KeyedTable):
    """Table of ``(patient_id, feature, value)``. :meth:`read` returns the maximum value per patient and feature.

    Every feature is a maximum over a patient's records, so features from new records can be merged in
    without rereading the old records, and merging is idempotent.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = "patient_id string, feature string, value double"
        super().__init__(
            spark, path, schema, keys=["patient_id", "feature"], merge={"value": F.max}
        )

    def ensure(self, build_fn: Callable[[], DataFrame], refresh: bool = False) -> bool:
        """Write ``build_fn()`` if no complete store exists or ``refresh`` is set. Return whether it was built."""
        needs_build = refresh or not self.exists()
        if needs_build:
            self.replace(build_fn())
        return needs_build

    def rows(self) -> DataFrame:
        """Return the stored rows without deduplicating by key."""
        return self.written_rows().select("patient_id", "feature", "value")

    def merge(self, features: DataFrame) -> DataFrame:
        """Upsert ``features`` and return the full table with each row's ``old_value`` and ``merge_result``."""
        version = self.upsert(features)
        old_value = F.when(F.col("version") < version, F.col("value"))
        merge_result = (
            F.when(F.isnull("old_value"), "inserted")
            .when(F.col("value") != F.col("old_value"), "updated")
            .otherwise("unchanged")
        )
        return (
            self.written_rows()
            .groupBy("patient_id", "feature")
            .agg(F.max("value").alias("value"), F.max(old_value).alias("old_value"))
            .withColumn("merge_result", merge_result)
        )
