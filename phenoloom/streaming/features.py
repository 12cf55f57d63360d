"""Streaming jobs that maintain feature tables.

Columns are merged with min and max, which are order-independent and idempotent. The streams therefore
need no state or watermark, and late rows are never dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phenoloom.operators.features import aggregate_demographics
from phenoloom.operators.joins import broadcast_if_small
from phenoloom.sources.versions import KeyedTable
from phenoloom.streaming.inbox import Inbox
from phenoloom.streaming.job import StreamingJob, read_term_stream


class TermFeatures(StreamingJob):
    """Maintains each patient's code and drug features, with their ``first_received`` timestamps."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._table = KeyedTable(
            spark,
            f"{path}/features",
            "patient_id string, feature string, value double, first_received timestamp_ntz",
            keys=["patient_id", "feature"],
            merge={"value": F.max, "first_received": F.min},
        )

    def changes(self, inbox: Inbox) -> DataFrame:
        return read_term_stream(inbox).select("patient_id", "feature", "received_at")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        first_events = batch_df.groupBy("patient_id", "feature").agg(
            F.min("received_at").alias("first_received")
        )
        self._table.upsert(first_events.withColumn("value", F.lit(1.0)), batch_id)

    def result(self) -> DataFrame:
        return self._table.read()


class DemographicFeatures(StreamingJob):
    """Maintains ``age`` (in decades) and ``sex`` for each registered patient with an admission."""

    reads = ("admissions",)

    def __init__(self, spark: SparkSession, path: str, patients: DataFrame):
        super().__init__(spark, path)
        self._patients = patients
        self._table = KeyedTable(
            spark,
            f"{path}/demographics",
            "patient_id string, age int, sex int",
            keys=["patient_id"],
            merge={"age": F.max, "sex": F.max},
        )

    def changes(self, inbox: Inbox) -> DataFrame:
        return inbox.stream("admissions").select("subject_id", "admittime")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        admitted_ids = broadcast_if_small(batch_df.select("subject_id").distinct())
        admitted_patients = self._patients.join(admitted_ids, "subject_id", "left_semi")
        self._table.upsert(
            aggregate_demographics(admitted_patients, batch_df), batch_id
        )

    def result(self) -> DataFrame:
        return self._table.read()
