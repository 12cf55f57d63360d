"""Streaming jobs that maintain cohort membership and weekly patient counts from anchor events."""

from datetime import timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from phenoloom.functions.dates import week_start
from phenoloom.operators.cohorts import join_anchors
from phenoloom.sources.versions import (
    CHANGES,
    KeyedTable,
    VersionedFolder,
    latest,
    read_parquet_folders,
)
from phenoloom.streaming.inbox import Inbox
from phenoloom.streaming.job import StreamingJob, read_term_stream


class CohortRegistry(StreamingJob):
    """Tracks each cohort member's ``onset``, ``first_anchor`` and ``anchors_seen`` count."""

    def __init__(self, spark: SparkSession, path: str, dictionary: DataFrame):
        super().__init__(spark, path)
        self._dictionary = dictionary
        self._registry = KeyedTable(
            spark,
            f"{path}/registry",
            "phenotype string, patient_id string, feature string, charttime timestamp_ntz",
            keys=["phenotype", "patient_id", "feature"],
            merge={"charttime": F.min},
        )

    def changes(self, inbox: Inbox) -> DataFrame:
        return join_anchors(
            read_term_stream(inbox).select("patient_id", "feature", "charttime"),
            self._dictionary,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        first_events = batch_df.groupBy("phenotype", "patient_id", "feature").agg(
            F.min("charttime").alias("charttime")
        )
        self._registry.upsert(first_events, batch_id)

    def result(self) -> DataFrame:
        nulls_last_sort_key = F.struct(F.isnull("charttime"), "charttime", "feature")
        return (
            self._registry.read()
            .groupBy("phenotype", "patient_id")
            .agg(
                F.min("charttime").alias("onset"),
                F.min_by("feature", nulls_last_sort_key).alias("first_anchor"),
                F.count("*").alias("anchors_seen"),
            )
        )


class WeeklyAnchorCounts(StreamingJob):
    """Maintains exact counts of distinct patients with anchor events, per phenotype and week of ``charttime``.

    An event is quarantined if it lacks a timestamp or was received more than ``allowed_delay`` after it was charted.
    A watermark would make lateness depend on other rows, so batch boundaries or a single future-dated row
    would change the counts. Each batch recomputes only the range of weeks that it affects.
    """

    _HIT_SCHEMA = "phenotype string, patient_id string, feature string, charttime timestamp_ntz, received_at timestamp_ntz"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        dictionary: DataFrame,
        allowed_delay: timedelta = timedelta(hours=168),
    ):
        super().__init__(spark, path)
        self._dictionary = dictionary
        self._allowed_delay = allowed_delay
        self._set_aside = VersionedFolder(spark, f"{path}/set_aside")
        self._members = KeyedTable(
            spark,
            f"{path}/members",
            "week_start date, phenotype string, patient_id string",
            keys=["week_start", "phenotype", "patient_id"],
            merge={},
        )
        self._counts = KeyedTable(
            spark,
            f"{path}/counts",
            "phenotype string, week_start date, patients bigint",
            keys=["phenotype", "week_start"],
            merge={"patients": latest},
        )

    def changes(self, inbox: Inbox) -> DataFrame:
        events = read_term_stream(inbox).select(
            "patient_id", "feature", "charttime", "received_at"
        )
        is_on_time = F.col("received_at") <= F.col("charttime") + F.lit(
            self._allowed_delay
        )
        return join_anchors(events, self._dictionary).withColumn(
            "counted", F.coalesce(is_on_time, F.lit(False))
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._set_aside.write(
            batch_df.filter("NOT counted").drop("counted").write.format("parquet"),
            CHANGES,
            batch_id,
        )
        bounds = Observation()
        weekly_members = (
            batch_df.filter("counted")
            .select(
                week_start(F.col("charttime")).alias("week_start"),
                "phenotype",
                "patient_id",
            )
            .distinct()
            .observe(
                bounds,
                F.min("week_start").alias("first"),
                F.max("week_start").alias("last"),
            )
        )
        self._members.upsert(weekly_members, batch_id)
        affected = self._members.read().filter(
            F.col("week_start").between(bounds.get["first"], bounds.get["last"])
        )
        self._counts.upsert(
            affected.groupBy("phenotype", "week_start").agg(
                F.count("*").alias("patients")
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self._counts.read()

    def set_aside(self) -> DataFrame:
        """Read the quarantined anchor events, which are excluded from the counts."""
        paths = [version.path for version in self._set_aside.current()]
        return read_parquet_folders(self.spark, paths, self._HIT_SCHEMA)
