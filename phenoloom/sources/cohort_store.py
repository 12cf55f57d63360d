"""Persisted cohort membership, kept in sync with changes to the anchor dictionary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phenoloom.sources.versions import KeyedTable


class CohortStore(KeyedTable):
    """Cohort membership table keyed by ``(phenotype, patient_id)``."""

    def __init__(self, spark: SparkSession, path: str):
        keys = ["phenotype", "patient_id"]
        super().__init__(
            spark, path, "phenotype string, patient_id string", keys=keys, merge={}
        )

    def move(self, changes: DataFrame) -> None:
        """Apply membership changes: insert rows whose ``movement`` is ``entered`` and delete those marked ``left``."""
        self.upsert(changes.withColumn("deleted", F.col("movement") == "left"))
